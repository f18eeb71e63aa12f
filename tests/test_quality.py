"""Boundary tests for the data quality checks."""

import logging
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from rentmill.operators.bounded import create_small_dataframe
from rentmill.quality import checks
from rentmill.quality.rules import apply_quality_rules
from rentmill.quality.runs import build_freshness_report
from rentmill.quality.suite import DataTest, run_data_tests
from rentmill.settings import QualityRule
from tests.support.compare import assert_same_rows
from tests.support.inputs import at


@pytest.mark.parametrize(
    ("rows", "action", "status"),
    [(100, "raise_error", "pass"), (99, "raise_error", "error"), (99, None, "warn")],
)
def test_minimum_row_count(spark, rows, action, status):
    assert (
        checks.min_row_count(spark.range(rows), action=action).first().status == status
    )


@pytest.mark.parametrize(("nulls", "status"), [(20, "pass"), (21, "warn")])
def test_null_rate_warns_only_above_20_percent(spark, nulls, status):
    df = spark.range(100).select(when(col("id") >= nulls, "").alias("locality"))
    assert checks.null_rate(df, "locality").first() == (nulls, nulls / 100, status)


@pytest.mark.parametrize(
    ("stored", "written", "before", "status"),
    [(5, 3, 2, "pass"), (5, 3, 0, "warn"), (0, 0, 0, "error")],
)
def test_row_count_reconciliation_includes_existing_rows(
    spark, stored, written, before, status
):
    assert (
        checks.reconcile_row_count(spark.range(stored), written, before).first().status
        == status
    )


def test_contract_requires_rows_columns_and_non_null_values(spark):
    df = create_small_dataframe(spark, [(1, None)], "a int, b int")
    assert checks.check_contract(df, ["b"], ["a"]).first() == (1, "", 0, "pass")
    assert checks.check_contract(df, ["c"], ["b", "d"]).first() == (
        1,
        "c,d",
        1,
        "error",
    )
    assert checks.check_contract(df.limit(0), ["a"]).first() == (0, "", 0, "error")


def test_freshness_thresholds_are_exclusive(spark):
    epsilon = timedelta(microseconds=1)
    cases = {
        "from the future": (-epsilon, "pass"),
        "25 hours": (checks.WARN_AFTER, "pass"),
        "over 25": (checks.WARN_AFTER + epsilon, "warn"),
        "48 hours": (checks.ERROR_AFTER, "warn"),
        "over 48": (checks.ERROR_AFTER + epsilon, "error"),
    }
    loads = [(name, at(9) - age) for name, (age, _) in cases.items()]
    bronze_df = create_small_dataframe(
        spark, loads, "_source_file string, _ingested_at timestamp"
    )
    statuses = dict(
        build_freshness_report(bronze_df, at(9))
        .select("_source_file", "status")
        .collect()
    )
    assert statuses == {
        None: "pass",
        **{name: status for name, (_, status) in cases.items()},
    }
    never_loaded_df = build_freshness_report(bronze_df.limit(0), at(9))
    assert never_loaded_df.collect() == [("table", None, None, None, "error")]


def test_row_rules_warn_in_order_and_invalid_rules_are_logged(spark, caplog):
    rules = [
        QualityRule("second", "not_empty_string", "price", action="raise_error"),
        QualityRule("first", "not_null", "price"),
        QualityRule("lost", "not_null", "bond"),
        QualityRule("strange", "matches_pattern", "price"),
    ]
    df = create_small_dataframe(spark, [("1",), ("\u00a0",), (None,)], "price string")
    with caplog.at_level(logging.WARNING):
        warnings = [
            row._dq_warnings for row in apply_quality_rules(df, rules).collect()
        ]
    empty_warning = "WARN:second:empty_price"
    assert warnings == ["", empty_warning, f"{empty_warning}|WARN:first:null_price"]
    assert "lost" in caplog.text and "strange" in caplog.text


def test_data_tests_count_failures_per_test_type(spark):
    values = [None, None, None, "ok", "ok", "bad", "bad", "bad", "", "worse", "worst"]
    df = create_small_dataframe(spark, zip(values), "value string")
    expected_failures = {"not_null": 3, "unique": 2, "accepted_values": 4}
    tests = [
        DataTest(name, "value", test_type, ("ok",))
        for name in ("full", "empty")
        for test_type in expected_failures
    ]
    assert_same_rows(
        run_data_tests({"full": df, "empty": df.limit(0)}, tests).drop("column_name"),
        [
            ("full", test_type, failures, "fail")
            for test_type, failures in expected_failures.items()
        ]
        + [("empty", test_type, 0, "pass") for test_type in expected_failures],
    )
    with pytest.raises(ValueError, match="positive"):
        run_data_tests({"full": df}, [DataTest("full", "value", "positive")])
