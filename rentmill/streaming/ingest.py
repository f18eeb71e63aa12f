"""Streaming ingestion: Bronze and Silver loads, deduplication and latest-listing upserts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from rentmill.functions.calendar import duration_exceeds
from rentmill.operators.columns import decimals_to_doubles
from rentmill.operators.filters import filter_filled
from rentmill.operators.grouping import get_latest_rows
from rentmill.plans.layout import SILVER_MODEL, bronze_table
from rentmill.plans.silver import silver_rows
from rentmill.quality.checks import WARN_AFTER
from rentmill.sources.warehouse import Batch, Table, Warehouse
from rentmill.streaming.feed import arrivals_to_bronze, arrivals_to_silver, replay
from rentmill.streaming.sinks import KeyedTable, append_batch, write_batches

RECORD_COLUMNS = (
    "record_id",
    "dataset",
    "scraped_at",
    "received_at",
    "url",
    "price_display",
)
LATEST_DETAILS = (
    "weekly_rent",
    "price_tier",
    "property_type",
    "locality",
    "state",
    "bedrooms",
)


def is_late(scraped_at: Column, received_at: Column) -> Column:
    """Return whether a record's arrival delay exceeds ``WARN_AFTER``. Never null."""
    return coalesce(duration_exceeds(scraped_at, received_at, WARN_AFTER), lit(False))


def land_in_layers(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append every incoming record to Bronze, and its typed form to Silver."""
    bronze = bronze_table(warehouse)
    silver = SILVER_MODEL.table(warehouse)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df.persist()
        try:
            append_batch(bronze, batch_df, batch)
            append_batch(silver, silver_rows(batch_df), batch)
        finally:
            batch_df.unpersist()

    return write_batches(arrivals_to_bronze(feed), silver, write_batch)


def stream_bronze_silver(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the feed into Bronze and Silver with exactly-once semantics, and return Silver."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(data_dir, land_in_layers, warehouse)
    return decimals_to_doubles(SILVER_MODEL.table(warehouse).read())


def deduplicated_records_table(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated feed records."""
    return warehouse.table("bronze", "feed_records")


def keep_first_deliveries(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append records deduplicated by ID. Duplicates can arrive any time, so state never expires."""
    table = deduplicated_records_table(warehouse)
    late_flag = is_late(col("scraped_at"), col("received_at")).alias("is_late")
    deduplicated_df = feed.select(*RECORD_COLUMNS, late_flag).dropDuplicates(
        ["record_id"]
    )
    return write_batches(deduplicated_df, table)


def stream_deduplicate_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once feed into a table and flag late records."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(data_dir, keep_first_deliveries, warehouse)
    return deduplicated_records_table(warehouse).read()


def latest_listing_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each listing's latest version, by scrape time, not arrival time."""
    table = warehouse.table("silver", "latest_listings")
    return KeyedTable(table, ["source_url"], newest_by=["scraped_at", "record_id"])


def track_latest_listings(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest record per listing URL from each micro-batch."""
    listings = latest_listing_table(warehouse)
    updates_df = filter_filled(arrivals_to_silver(feed), "source_url").select(
        "source_url", "record_id", "scraped_at", *LATEST_DETAILS
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        listings.upsert(
            get_latest_rows(batch_df, listings.keys, listings.newest_by), batch
        )

    return write_batches(updates_df, listings.table, upsert_batch)


def stream_latest_listing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest version of each listing by upserting from the stream."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(data_dir, track_latest_listings, warehouse)
    return decimals_to_doubles(latest_listing_table(warehouse).read())
