"""Compare DataFrame operators with brute-force results on data with skewed and null keys."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from rentmill.operators import columns, ranking
from rentmill.operators.bounded import collect_bounded, create_small_dataframe
from rentmill.operators.distribution import (
    compute_exact_median,
    compute_exact_quantiles,
)
from rentmill.operators.grouping import get_latest_rows, summarise_value_counts
from rentmill.operators.joins import attach, join_on
from rentmill.operators.sequences import collapse_into_periods, with_previous
from rentmill.operators.trailing import compute_rolling_statistics
from tests.support.compare import assert_same_rows
from tests.support.inputs import at

KEYS = ["hot"] * 6 + ["a", "b", "", None]


def grouped(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(1)
    samplers = (
        lambda: rng.lognormvariate(6, 2),
        lambda: rng.uniform(-3, 3),
        lambda: 500.0,
    )
    rows = [(rng.choice(KEYS), rng.choice(samplers)()) for _ in range(3000)] + [
        ("one", 7.0)
    ]
    probabilities = {"least": 0, "low": 0.25, "middle": 0.5, "high": 0.999, "most": 1}
    df = create_small_dataframe(
        spark, [*rows, ("hot", None), ("none", None)], "key string, value double"
    )
    expected = [
        (key, *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in grouped(rows).items()
    ]
    assert_same_rows(
        compute_exact_quantiles(df.repartition(5), ["key"], "value", probabilities),
        expected,
    )


def test_decimal_median_is_exact(spark):
    values = [(Decimal("999999999999.000001"),), (Decimal("999999999999.000002"),)]
    median_df = compute_exact_median(
        create_small_dataframe(spark, values, "value decimal(18,6)"),
        [],
        "value",
        "median",
    )
    assert median_df.first().median == Decimal("999999999999.0000015")


def test_rolling_statistics_match_brute_force(spark):
    rng = random.Random(2)
    rents = [*range(495, 505), 1, 90_000]
    rows = [
        (rng.choice(KEYS), at(1, 24 * rng.randrange(60)).date(), rng.choice(rents))
        for _ in range(500)
    ]
    expected = []
    for key, entries in grouped(rows).items():
        for window_end in {day for day, _ in entries}:
            window = [
                float(value)
                for day, value in entries
                if 0 <= (window_end - day).days < 7
            ]
            mean = statistics.mean(window)
            median = statistics.median(window)
            expected.append((key, window_end, len(window), mean, median))
    df = create_small_dataframe(spark, rows, "key string, day date, value int")
    assert_same_rows(
        compute_rolling_statistics(df, ["key"], "day", "value", 7), expected
    )


def test_with_previous_handles_hour_boundaries_and_ties(spark):
    rng = random.Random(3)
    rows = [(rng.choice(KEYS), at(1, rng.randrange(60) / 4), n) for n in range(600)]
    expected = []
    for entries in grouped(rows).values():
        ids = [row_id for _, row_id in sorted(entries)]
        expected += zip(ids, [None, *ids])
    df = create_small_dataframe(spark, rows, "key string, time timestamp, id int")
    result_df = with_previous(df, "key", "time", "id", ["id"])
    assert_same_rows(result_df.select("id", "previous.id"), expected)


@pytest.mark.parametrize(
    "values", [[1, 2, 3], [1] * 15 + [2]], ids=["restless", "steady"]
)
def test_periods_span_hour_boundaries(spark, values):
    rng = random.Random(4)
    rows = [(rng.choice(KEYS), at(1, n / 12), rng.choice(values)) for n in range(900)]
    expected = []
    for key, entries in grouped(rows).items():
        runs = [
            list(run)
            for _, run in itertools.groupby(entries, key=lambda entry: entry[1])
        ]
        run_starts = [(None, None), *(run[0] for run in runs), (None, None)]
        for prev_start, run, next_start in zip(run_starts, runs, run_starts[2:]):
            expected.append(
                (key, run[0][0], next_start[0], run[0][1], prev_start[1], len(run))
            )
    df = create_small_dataframe(
        spark, rows, "key string, time timestamp, value int"
    ).repartition(4)
    assert_same_rows(collapse_into_periods(df, "key", "time", "value"), expected)


def test_value_counts_skip_nulls_and_break_ties_by_code_point(spark):
    counts = Counter(
        {("a", None): 5, ("a", "unit"): 2, ("a", "Villa"): 2, (None, None): 1}
    )
    df = create_small_dataframe(spark, counts.elements(), "key string, value string")
    assert_same_rows(
        summarise_value_counts(df, ["key"], "value"),
        [("a", 2, "Villa", 2), (None, 0, None, 0)],
    )


def test_get_latest_rows_returns_whole_row_and_treats_null_as_oldest(spark):
    rows = [
        ("a", None, 9, "x"),
        ("a", 1, 1, "y"),
        ("a", 1, 2, None),
        (None, None, 3, "z"),
    ]
    df = create_small_dataframe(
        spark, rows, "key string, time int, id int, value string"
    )
    assert_same_rows(get_latest_rows(df, ["key"], ["time", "id"]), rows[2:])


@pytest.mark.parametrize("join", [join_on, attach])
def test_joins_are_null_safe(spark, join):
    left_df = create_small_dataframe(spark, [(None,), ("",), ("a",)], "key string")
    right_df = create_small_dataframe(
        spark, [(None, 1), ("", 2)], "key string, fact int"
    )
    assert_same_rows(
        join(left_df, right_df, ["key"], "left"), [(None, 1), ("", 2), ("a", None)]
    )


def test_rank_leaves_gaps_after_ties_and_treats_null_as_largest(spark):
    df = create_small_dataframe(spark, [(5,), (None,), (3,), (5,)], "value int")
    ranked_df = ranking.sort_rows(ranking.rank_global(df, "value", "rank"), "value")
    assert ranked_df.collect() == [(3, 4), (5, 2), (5, 2), (None, 1)]


def test_map_columns_matches_headers_exactly_and_keeps_first_duplicate(spark):
    raw_df = create_small_dataframe(
        spark, [list("12345")], "a string, b string, c string, d string, e string"
    )
    raw_df = raw_df.toDF("state", "State", "state", "propertytype", "no.`1`")
    headers = {
        "kind": "propertyType",
        "first": "state",
        "capital": "State",
        "odd": "no.`1`",
    }
    mapped_df = columns.pad_missing_columns(
        columns.map_columns(raw_df, headers), headers
    )
    assert mapped_df.columns == list(headers)
    assert mapped_df.collect() == [(None, "1", "2", "5")]


def test_names_are_normalised_and_audit_columns_are_not_stripped(spark):
    raw_df = create_small_dataframe(
        spark, [(" a ", " b ", 1)], "a string, b string, c int"
    )
    normalised_df = columns.normalize_column_names(
        raw_df.toDF("Agency Name\t", " State", "No. Beds")
    )
    stripped = columns.strip_whitespace(normalised_df).first().asDict()
    assert stripped == {"agency_name": "a", "_state": " b ", "no._beds": 1}


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


@pytest.mark.parametrize("operator", [ranking.rank_within, ranking.share_within])
def test_group_exceeding_max_rows_raises(spark, operator):
    df = create_small_dataframe(
        spark, [("a", 1), ("a", 1), ("a", 1), ("b", 2)], "key string, value int"
    )
    assert len(operator(df, ["key"], "value", "result", max_rows=3).collect()) == 4
    with pytest.raises(SparkRuntimeException, match="at most 2 rows per group"):
        operator(df, ["key"], "value", "result", max_rows=2).collect()
