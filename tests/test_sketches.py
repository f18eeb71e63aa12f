"""Tests that approximate aggregates stay within their documented error bounds."""

import random
from collections import Counter, defaultdict

from pyspark.sql.functions import col, floor, lit, timestamp_seconds

from rentmill.catalog import sql_definition
from rentmill.market import sketches
from rentmill.operators.bounded import create_small_dataframe
from tests.support.compare import assert_same_rows, query
from tests.support.inputs import read_rows


def assert_ranks_are_close(quantiles: list, rows: list[tuple]) -> None:
    rents_by_group = defaultdict(list)
    for *key, rent in rows:
        rents_by_group[tuple(key)].append(rent)
    assert len(quantiles) == len(rents_by_group) * len(sketches.PERCENTILES)
    for *key, percentile, count, estimate in quantiles:
        rents = rents_by_group[tuple(key)]
        assert count == len(rents) and estimate in rents
        assert (
            sum(rent < estimate for rent in rents)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(rent <= estimate for rent in rents)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_approx_rent_quantiles_are_within_rank_error(spark, awkward_dir):
    priced_sql = sql_definition("priced_history")
    rows = query(awkward_dir, f"SELECT state, property_type, rent FROM ({priced_sql})")
    assert_ranks_are_close(
        sketches.approx_rent_quantiles(spark, awkward_dir).collect(), rows
    )


def test_approx_quantiles_for_group_much_larger_than_sketch(spark):
    rng = random.Random(8)
    rows = [("NSW", rng.lognormvariate(6, 1)) for _ in range(60_000)]
    df = create_small_dataframe(
        spark, rows, "state string, weekly_rent double"
    ).repartition(7)
    assert_ranks_are_close(
        sketches.compute_approx_quantiles(df, ["state"]).collect(), rows
    )


def test_approx_distinct_listings_monthly_and_cumulative(spark, awkward_dir, warehouse):
    columns = "state, date_trunc('month', make_timestamp(epoch_us(_ingested_at)))::DATE, source_url"
    silver_sql = sql_definition("silver_history")
    rows = query(
        awkward_dir, f"SELECT {columns} FROM ({silver_sql}) WHERE source_url <> ''"
    )
    estimates = sketches.approx_distinct_listings(
        spark, awkward_dir, warehouse.root
    ).collect()
    assert {row[:2]: row.sightings for row in estimates} == Counter(
        row[:2] for row in rows
    )
    for state, month, _, monthly, cumulative in estimates:
        for estimate, in_period in (
            (monthly, month.__eq__),
            (cumulative, month.__ge__),
        ):
            exact = len({url for s, m, url in rows if s == state and in_period(m)})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
    assert warehouse.scan("gold", "listing_sketches").count() == len(estimates)


def test_sketches_merge_across_months_at_high_cardinality(spark):
    month = floor(col("id") / 100_000)
    silver_df = spark.range(300_000).select(
        lit("NSW").alias("state"),
        timestamp_seconds(month * 32 * 86_400).alias("_ingested_at"),
        (col("id") - month * 50_000).cast("string").alias("source_url"),
    )
    estimates_df = sketches.estimate_distinct_listings(
        sketches.listing_sketches(silver_df)
    )
    for row, exact in zip(
        sorted(estimates_df.collect()), [100_000, 150_000, 200_000], strict=True
    ):
        assert abs(row.approx_listings_to_date / exact - 1) <= 0.05


def test_finds_all_heavy_hitters_with_exact_counts(spark, awkward_dir):
    rows = read_rows(awkward_dir, "bronze_rentals")
    counts = Counter(
        (name, row[name]) for row in rows for name in sketches.PROFILED_COLUMNS
    )
    expected = [
        (*key, n) for key, n in counts.items() if key[1] and n * 250 >= len(rows)
    ]
    assert_same_rows(sketches.approx_dominant_values(spark, awkward_dir), expected)
