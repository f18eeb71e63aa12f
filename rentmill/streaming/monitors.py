"""Feed monitoring: hourly data quality metrics and per-source outage detection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lead, lit
from pyspark.sql.streaming import DataStreamWriter

from rentmill.functions.calendar import hours_between, utc_day, utc_hour
from rentmill.functions.text import is_filled
from rentmill.quality.checks import null_rate_status, freshness_status
from rentmill.settings import DEFAULT_RUN
from rentmill.sources.warehouse import Warehouse
from rentmill.streaming.feed import arrivals_to_bronze, replay
from rentmill.streaming.ingest import is_late
from rentmill.streaming.sinks import KeyedTable, write_batches


def hourly_quality_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of invalid and late record counts per scrape hour."""
    return KeyedTable(warehouse.table("quality", "feed_hours"), ["hour_start"])


def track_hourly_quality(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert hourly quality metrics as records arrive, however late they are."""
    quality_table = hourly_quality_table(warehouse)
    scraped_at = col("scraped_at")
    received_at = col("_ingested_at")
    metrics_df = (
        arrivals_to_bronze(feed, "scraped_at")
        .groupBy(utc_hour(coalesce(scraped_at, received_at)).alias("hour_start"))
        .agg(
            count("*").alias("total_rows"),
            count_if(col("locality").isNull()).alias("null_localities"),
            count_if(~is_filled(col("price_display_raw"))).alias("empty_prices"),
            count_if(is_late(scraped_at, received_at)).alias("late_rows"),
        )
        .withColumn(
            "status", null_rate_status(col("null_localities"), col("total_rows"))
        )
    )
    return write_batches(
        metrics_df, quality_table.table, quality_table.upsert, "update"
    )


def stream_hourly_quality(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Monitor null localities, empty prices and late records per scrape hour."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(data_dir, track_hourly_quality, warehouse)
    return hourly_quality_table(warehouse).read()


def activity_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of first and last arrival times per source and day."""
    return KeyedTable(warehouse.table("quality", "feed_activity"), ["dataset", "day"])


def track_activity(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track only each source's first and last daily arrival, as intraday gaps are never outages."""
    activity = activity_table(warehouse)
    daily_df = feed.groupBy("dataset", utc_day(col("received_at")).alias("day")).agg(
        F.min("received_at").alias("first_arrival"),
        F.max("received_at").alias("last_arrival"),
    )
    return write_batches(daily_df, activity.table, activity.upsert, "update")


def find_outages(activity_df: DataFrame, as_of: datetime) -> DataFrame:
    """Find arrival gaps that exceed the freshness threshold, including any ongoing at ``as_of``.

    Outages are computed at read time because an idle feed triggers no micro-batch to report them.
    """
    gap_start = col("silent_from")
    gap_end = coalesce("resumed_at", lit(as_of))
    next_arrival = lead("first_arrival").over(
        Window.partitionBy("dataset").orderBy("day")
    )
    return (
        activity_df.select(
            "dataset",
            col("last_arrival").alias("silent_from"),
            next_arrival.alias("resumed_at"),
        )
        .withColumn("silent_hours", hours_between(gap_start, gap_end))
        .withColumn("status", freshness_status(gap_start, gap_end))
        .where(col("status") != "pass")
    )


def stream_feed_outages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN.ingested_at,
) -> DataFrame:
    """Report periods in which a source sent no records for longer than the freshness threshold."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(data_dir, track_activity, warehouse)
    return find_outages(activity_table(warehouse).read(), as_of)
