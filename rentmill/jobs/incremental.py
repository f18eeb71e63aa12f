"""Incrementally update Silver and the suburb table from a batch, without a full rebuild."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rentmill.concurrency import run_concurrently
from rentmill.jobs.build import read_formatted_model
from rentmill.jobs.loading import is_already_loaded
from rentmill.listing import SUBURB
from rentmill.operators.joins import join_on
from rentmill.plans.bronze import feed_to_bronze
from rentmill.plans.gold import rank_suburbs, compute_suburb_measures
from rentmill.plans.layout import SILVER_MODEL, SUBURB_MODEL
from rentmill.plans.silver import filter_priced, read_silver, batch_to_silver
from rentmill.settings import Run, resolve_run
from rentmill.sources.inputs import read_input
from rentmill.sources.warehouse import Batch, Warehouse
from rentmill.workspace import releasing_snapshots, snapshot


def apply_incremental_batch(
    batch_df: DataFrame, warehouse: Warehouse, run_id: str
) -> DataFrame:
    """Append a batch to Silver, update the suburb table, and return the affected suburb keys.

    Only affected suburbs are re-aggregated, using all their Silver rows so medians stay exact.
    All suburbs are then re-ranked. Each table write is idempotent per run, so a restart performs
    only the remaining writes.
    """
    batch = Batch(f"increment/{run_id}")
    silver = SILVER_MODEL.table(warehouse)
    suburbs = SUBURB_MODEL.table(warehouse)
    new_df = batch_to_silver(batch_df)
    snapshot_keys = partial(snapshot, filter_priced(new_df).select(*SUBURB).distinct())
    keys_df, _ = run_concurrently(
        silver.spark, [snapshot_keys, partial(silver.append, new_df, batch)]
    )
    if is_already_loaded(suburbs, batch):
        return keys_df
    with releasing_snapshots(silver.spark):
        updated_df = compute_suburb_measures(
            join_on(silver.read(), keys_df, SUBURB, "left_semi")
        )
        unchanged_df = join_on(suburbs.read(), keys_df, SUBURB, "left_anti").select(
            *updated_df.columns
        )
        suburbs.replace(rank_suburbs(updated_df.union(unchanged_df)), batch)
    return keys_df


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Apply the feed snapshot to Silver and the suburb table, flagging the affected suburbs."""
    run = resolve_run(warehouse_dir, run)
    warehouse = Warehouse(spark, warehouse_dir)
    silver = SILVER_MODEL.table(warehouse)
    suburbs = SUBURB_MODEL.table(warehouse)
    if not silver.exists():
        silver.replace(read_silver(spark, data_dir))
    if not suburbs.exists():
        SUBURB_MODEL.rebuild(silver.read(), warehouse)
    batch_df = feed_to_bronze(read_input(spark, data_dir, "listing_feed"), run)
    affected_df = apply_incremental_batch(batch_df, warehouse, run.run_id).withColumn(
        "touched", lit(True)
    )
    return join_on(
        read_formatted_model(SUBURB_MODEL, warehouse), affected_df, SUBURB, "left"
    ).fillna(False)
