"""Load the current feed snapshot into Bronze using each load strategy."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rentmill.jobs.loading import load_batch
from rentmill.plans.bronze import feed_to_bronze
from rentmill.plans.layout import bronze_table
from rentmill.settings import FEED_SPEC, DatasetSpec, Run, resolve_run
from rentmill.sources.inputs import resolve_input_path, read_input
from rentmill.sources.warehouse import Table, Warehouse


def get_or_seed_bronze(warehouse: Warehouse, data_dir: str) -> Table:
    """Return the Bronze table, seeding it from the history in ``data_dir`` if it does not exist."""
    table = bronze_table(warehouse)
    if not table.exists():
        schema = read_input(warehouse.spark, data_dir, "bronze_rentals").schema
        table.adopt(resolve_input_path(data_dir, "bronze_rentals"), schema)
    return table


def load_feed(
    feed_df: DataFrame, table: Table, spec: DatasetSpec, run: Run, confirm: bool = False
) -> int:
    """Clean, validate and write a feed snapshot.

    Upserts keep the most recently scraped record per key. See ``load_upsert`` for ``confirm``.
    """
    if spec.load_strategy != "upsert":
        return load_batch(feed_to_bronze(feed_df, run, spec), spec, table, run.run_id)
    bronze_df = feed_to_bronze(feed_df, run, spec, keep=["scraped_at"])
    dedup_options = {"newest_by": ["scraped_at", "row_id"], "transient": ["scraped_at"]}
    return load_batch(
        bronze_df, spec, table, run.run_id, confirm=confirm, **dedup_options
    )


def bronze_full_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run | None = None,
    source_file: str = FEED_SPEC.source_file,
) -> DataFrame:
    """Run the daily load: overwrite Bronze with the cleaned, quality-flagged feed snapshot."""
    run = resolve_run(warehouse_dir, run)
    table = get_or_seed_bronze(Warehouse(spark, warehouse_dir), data_dir)
    spec = replace(FEED_SPEC, source_file=source_file)
    load_feed(read_input(spark, data_dir, "listing_feed"), table, spec, run)
    return table.read()


def bronze_refresh_keep_markup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Overwrite Bronze with the feed snapshot, preserving HTML and only trimming values."""
    run = resolve_run(warehouse_dir, run)
    table = bronze_table(Warehouse(spark, warehouse_dir))
    spec = replace(FEED_SPEC, strip_markup=False)
    load_feed(read_input(spark, data_dir, "listing_feed"), table, spec, run)
    return table.read()


def bronze_append_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Append the cleaned feed snapshot to the Bronze history without deduplicating."""
    run = resolve_run(warehouse_dir, run)
    table = get_or_seed_bronze(Warehouse(spark, warehouse_dir), data_dir)
    spec = replace(FEED_SPEC, load_strategy="append")
    load_feed(read_input(spark, data_dir, "listing_feed"), table, spec, run)
    return table.read()


def bronze_upsert_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Upsert the feed snapshot into Bronze by URL and verify that the merge is idempotent."""
    run = resolve_run(warehouse_dir, run)
    table = get_or_seed_bronze(Warehouse(spark, warehouse_dir), data_dir)
    feed_df = read_input(spark, data_dir, "listing_feed")
    spec = replace(FEED_SPEC, load_strategy="upsert")
    load_feed(feed_df, table, spec, run, confirm=True)
    return table.read()
