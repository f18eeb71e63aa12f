"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    exp,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    when,
)

from rentmill.jobs.file_loads import bronze_ingest_files, ingest_deliveries
from rentmill.market.rankings import state_leaderboard
from rentmill.operators.distribution import build_histogram, add_cumulative_counts
from rentmill.operators.grouping import count_by_group
from rentmill.operators.joins import attach, join_on
from rentmill.operators.ranking import top_n_per_group
from rentmill.operators.sequences import collapse_into_periods, with_previous
from rentmill.operators.trailing import compute_rolling_statistics
from rentmill.plans.bronze import feed_to_bronze
from rentmill.plans.layout import GOLD_MODELS
from rentmill.plans.silver import read_silver, silver_rows
from rentmill.settings import DEFAULT_RUN, DatasetSpec
from rentmill.sources.inputs import read_input
from tests.support.inputs import delivery, frame
from tests.support.plans import get_max_output_rows, get_physical_plan

NUM_ROWS = 60_000


@pytest.fixture
def hot(spark, configure) -> DataFrame:
    """Return skewed data: a third of the rows share one key; values and timestamps are unique."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    row_id = col("id")
    return spark.range(NUM_ROWS).select(
        row_id,
        when(row_id % 3 == 0, -1).otherwise(row_id % 5000).alias("key"),
        (200 + row_id / 20).alias("value"),
        timestamp_seconds(row_id * 20).alias("time"),
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: add_cumulative_counts(
            build_histogram(df, ["key"], "value"), ["key"], "value"
        ),
        lambda df: with_previous(df, "key", "time", "id", ["value"]),
        lambda df: collapse_into_periods(df, "key", "time", "value"),
    ],
    ids=["running counts", "previous row", "periods"],
)
def test_hot_key_is_not_sorted_in_single_partition(hot, operator):
    partition_sizes = (
        operator(hot).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    )
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 8


def test_join_splits_skewed_partition(hot, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = join_on(hot, count_by_group(hot, ["key"]), ["key"])
    assert len(joined_df.collect()) == NUM_ROWS
    assert "skew=true" in get_physical_plan(joined_df)


def test_attach_broadcasts_only_below_threshold(hot, configure):
    counts_df = count_by_group(hot, ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(
        attach(hot, counts_df, ["key"], "left")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert "Broadcast" not in get_physical_plan(attach(hot, counts_df, ["key"], "left"))


def test_top_n_applies_partial_limit_before_shuffle(hot):
    plan = get_physical_plan(top_n_per_group(hot, ["key"], ["-value"], 1000))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_bronze_and_silver_avoid_shuffles_and_python_udfs(spark, small_dir):
    plan = get_physical_plan(
        silver_rows(feed_to_bronze(read_input(spark, small_dir, "listing_feed")))
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_file_ingestion_scans_contents_once_without_joins(
    spark, small_dir, written_plans
):
    bronze_ingest_files(spark, small_dir)
    plans = "".join(written_plans)
    assert len(re.findall(r"FileScan [^\n]*file_bytes", plans)) == 1
    assert "Join" not in plans and "Python" not in plans


def test_rolling_statistics_scale_linearly_with_history(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})

    def measure_peak_rows(years: int) -> int:
        day = date_from_unix_date((col("id") / 40).cast("int")).alias("day")
        rent = exp(5 + pmod(F.hash("id"), lit(1000)) / 400).alias("rent")
        df = spark.range(years * 365 * 40).select(lit("Ryde").alias("key"), day, rent)
        return get_max_output_rows(
            compute_rolling_statistics(df, ["key"], "day", "rent", 90)
        )

    one_year_peak = measure_peak_rows(1)
    assert one_year_peak < 4 * 365 * 40 and measure_peak_rows(3) < 3.5 * one_year_peak


def test_rolling_statistics_bound_partition_size_as_group_count_grows(
    spark, monkeypatch
):
    monkeypatch.setattr("rentmill.operators.trailing.CELLS_PER_TASK", 200)
    cores = spark.sparkContext.defaultParallelism

    def get_max_partition_size(num_rows: int) -> int:
        day = date_from_unix_date((col("id") % 20).cast("int")).alias("day")
        df = spark.range(num_rows).select(floor(col("id") / 20).alias("key"), day, "id")
        rolling_df = compute_rolling_statistics(df, ["key"], "day", "id", 7)
        return max(map(len, rolling_df.rdd.glom().collect()))

    assert (
        get_max_partition_size(200 * cores) < 300
        and get_max_partition_size(600 * cores) < 300
    )


def test_large_file_is_parsed_and_written_in_parallel(spark, warehouse, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    large_csv = b"town,text\n" + b"".join(
        b"%d,%s\n" % (n, b"x" * 300) for n in range(NUM_ROWS)
    )
    files_df = frame(
        spark, "listing_files", [delivery(1, large_csv), delivery(2, b"town\nRyde")]
    )
    specs = [DatasetSpec("agency_direct", {"locality": "town"})]
    bronze_df = ingest_deliveries(files_df, specs, warehouse, DEFAULT_RUN).read()
    rows_per_task = [
        row["count"] for row in bronze_df.groupBy("_metadata").count().collect()
    ]
    assert (
        bronze_df.select("locality").distinct().count()
        == sum(rows_per_task)
        == NUM_ROWS + 1
    )
    assert max(rows_per_task) < NUM_ROWS / 4


def test_state_leaderboard_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(state_leaderboard(spark, small_dir))
    (columns,) = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert columns == "price_display_raw:string,locality:string,state:string"


@pytest.mark.parametrize("model", GOLD_MODELS, ids=lambda model: model.name)
def test_gold_scans_materialized_silver_once(
    spark, small_dir, warehouse, written_plans, model
):
    silver_df = warehouse.materialize(read_silver(spark, small_dir), "silver", "rows")
    model.rebuild(silver_df, warehouse)
    (scan,) = re.findall(r"FileScan [^\n]*has_valid_price.*", "".join(written_plans))
    assert "EqualTo(has_valid_price,true)" in scan and "description" not in scan
