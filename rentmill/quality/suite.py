"""Declarative data tests for the Silver and Gold tables, with reports of the failing rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from rentmill.concurrency import run_concurrently
from rentmill.functions.labels import MARKET_SIGNALS, PRICE_TIERS, UNKNOWN_TIER
from rentmill.listing import STATES
from rentmill.operators.bounded import create_small_dataframe
from rentmill.operators.grouping import count_by_group
from rentmill.plans.gold import GOLD_INPUTS
from rentmill.plans.layout import GOLD_MODELS, SILVER_MODEL
from rentmill.plans.silver import read_silver
from rentmill.quality.checks import check_accepted_values, check_unique
from rentmill.settings import read_yaml
from rentmill.workspace import materialize_result, snapshot


@dataclass(frozen=True)
class DataTest:
    """A column-level test: ``not_null``, ``unique`` or ``accepted_values``."""

    table: str
    column: str
    kind: str
    values: tuple = ()

    def suspects(self) -> Column:
        """Return a predicate matching the rows that could fail this test."""
        value = col(self.column)
        match self.kind:
            case "not_null":
                return value.isNull()
            case "unique":
                return value.isNotNull()
            case "accepted_values":
                return value.isNotNull() & ~value.isin(*self.values)
        raise ValueError(
            f"Unknown data test {self.kind!r} on {self.table}.{self.column}."
        )


NOT_NULL_COLUMNS = {
    "silver_rentals": (
        "_pipeline_run_id",
        "_ingested_at",
        "price_tier",
        "property_type",
        "locality",
        "has_valid_price",
        "has_valid_locality",
    ),
    "gold_suburb_summary": (
        "locality",
        "state",
        "total_listings",
        "avg_weekly_rent",
        "market_signal",
        "rent_rank_in_state",
    ),
    "gold_property_type": ("property_type", "state"),
    "gold_state_summary": (
        "state",
        "total_listings",
        "national_rent_rank",
        "pct_of_national_market",
    ),
}

DECLARED_TESTS = (
    *(
        DataTest(t, column, "not_null")
        for t in NOT_NULL_COLUMNS
        for column in NOT_NULL_COLUMNS[t]
    ),
    DataTest(
        "silver_rentals", "price_tier", "accepted_values", (*PRICE_TIERS, UNKNOWN_TIER)
    ),
    DataTest("gold_suburb_summary", "market_signal", "accepted_values", MARKET_SIGNALS),
    DataTest("gold_state_summary", "state", "unique"),
)


def load_data_tests_from_yaml(path: str | Path) -> list[DataTest]:
    """Load the data tests nested under ``models``, ``columns`` and ``tests`` in a YAML file.

    Each entry is a test name or a mapping from the name to its ``values``, optionally nested under
    ``arguments``.
    """

    def parse_test(table: str, column: str, entry: str | Mapping) -> DataTest:
        if isinstance(entry, str):
            return DataTest(table, column, entry)
        ((kind, options),) = entry.items()
        return DataTest(
            table, column, kind, tuple(options.get("arguments", options)["values"])
        )

    return [
        parse_test(model["name"], column["name"], entry)
        for model in read_yaml(path)["models"]
        for column in model.get("columns", ())
        for entry in column.get("tests", ())
    ]


def run_data_tests(
    tables: Mapping[str, DataFrame], tests: Sequence[DataTest] = DECLARED_TESTS
) -> DataFrame:
    """Return one row per test with its ``failures`` and ``status``, scanning each table once.

    ``failures`` counts null rows for ``not_null``, duplicated values for ``unique`` and distinct
    invalid values for ``accepted_values``.
    """
    table_names = dict.fromkeys(test.table for test in tests)
    candidates_df = reduce(
        DataFrame.union,
        (_extract_failure_candidates(tables[t], t, tests) for t in table_names),
    )
    counts_df = (
        count_by_group(candidates_df, ["test", "value"], "rows")
        .groupBy("test")
        .agg(
            F.sum("rows").alias("not_null"),
            count_if(col("rows") > 1).alias("unique"),
            count("*").alias("accepted_values"),
        )
    )
    tests_df = create_small_dataframe(
        candidates_df.sparkSession,
        (
            (index, test.table, test.column, test.kind)
            for index, test in enumerate(tests)
        ),
        "test int, table_name string, column_name string, test_name string",
    )
    counts_by_kind = [
        when(col("test_name") == kind, col(kind)) for kind in counts_df.columns[1:]
    ]
    failure_count = coalesce(*counts_by_kind, lit(0))
    return tests_df.join(counts_df, "test", "left").select(
        "table_name",
        "column_name",
        "test_name",
        failure_count.alias("failures"),
        when(failure_count == 0, "pass").otherwise("fail").alias("status"),
    )


def _extract_failure_candidates(
    df: DataFrame, table: str, tests: Sequence[DataTest]
) -> DataFrame:
    candidate_structs = [
        when(
            test.suspects(),
            struct(
                lit(index).alias("test"), col(test.column).cast("string").alias("value")
            ),
        )
        for index, test in enumerate(tests)
        if test.table == table
    ]
    return df.select(inline(array(*candidate_structs))).where(col("test").isNotNull())


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared data tests on Silver and the three Gold tables and report each result."""
    required_columns = dict.fromkeys(
        [*NOT_NULL_COLUMNS[SILVER_MODEL.name], *GOLD_INPUTS]
    )

    def build_report() -> DataFrame:
        silver = snapshot(read_silver(spark, data_dir).select(*required_columns))
        gold_dfs = run_concurrently(
            spark, [partial(model.build, silver) for model in GOLD_MODELS]
        )
        gold_tables = {
            model.name: df for model, df in zip(GOLD_MODELS, gold_dfs, strict=True)
        }
        return run_data_tests({SILVER_MODEL.name: silver, **gold_tables})

    return materialize_result(spark, build_report)


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Silver rows that fail not-null tests, with their run ID and source.

    ``state`` is also checked because its nulls cause the downstream Gold tests to fail.
    """
    tested_columns = (*NOT_NULL_COLUMNS[SILVER_MODEL.name], "state")
    null_columns = array(*(when(col(name).isNull(), name) for name in tested_columns))
    return (
        read_silver(spark, data_dir)
        .withColumn("column_name", explode(null_columns))
        .where(col("column_name").isNotNull())
        .select(
            "row_id",
            "column_name",
            "_pipeline_run_id",
            "_source_file",
            "locality",
            "source_url",
        )
    )


def unique_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate source URLs, which inflate Gold counts, with their distinct run counts."""
    run_count = count_distinct("_pipeline_run_id").alias("n_runs")
    return check_unique(read_silver(spark, data_dir), "source_url", run_count)


def accepted_values_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List Silver ``state`` values that are not Australian state codes, with their row counts."""
    return check_accepted_values(read_silver(spark, data_dir), "state", STATES)
