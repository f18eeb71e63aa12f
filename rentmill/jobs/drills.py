"""Recovery drills that interrupt real jobs at critical points and then restart them.

Run them against a scratch folder on new storage to verify that restarts cause no data loss or
duplicates. Each drill produces the same tables as an uninterrupted run.
"""

from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rentmill.jobs.build import build_report, build_warehouse
from rentmill.jobs.feed_loads import get_or_seed_bronze
from rentmill.jobs.file_ledger import IncrementalLoader
from rentmill.plans.layout import GOLD_MODELS
from rentmill.settings import Run, resolve_run, load_specs_from_tables
from rentmill.sources.inputs import read_input
from rentmill.sources.warehouse import Warehouse

DEFAULT_FIRST_RUN_END = datetime(2026, 1, 8, tzinfo=UTC)


class SimulatedFailure(Exception):
    """Raised by a recovery drill to interrupt a job."""


def bronze_ingest_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run | None = None,
    first_run_end: datetime = DEFAULT_FIRST_RUN_END,
) -> DataFrame:
    """Interrupt and restart an incremental load, and report each file's outcome.

    The first run loads files received before ``first_run_end``. The second writes the remaining
    files' rows but stops before recording them in the ledger. The third completes the load.
    """
    run = resolve_run(warehouse_dir, run)
    files_df = read_input(spark, data_dir, "listing_files")
    loader = IncrementalLoader(
        Warehouse(spark, warehouse_dir), load_specs_from_tables(spark, data_dir)
    )
    loader.load(files_df.where(col("received_at") < lit(first_run_end)), run)
    loader.write_rows(files_df, run)
    loader.load(files_df, run)
    return loader.report()


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Build Silver and Gold, resuming after a simulated failure, and report the stored tables.

    In the first attempt only Silver and one Gold table succeed. The retry builds the other two.
    """
    run = resolve_run(warehouse_dir, run)
    warehouse = Warehouse(spark, warehouse_dir)
    bronze = get_or_seed_bronze(warehouse, data_dir)
    successful_model, *other_models = GOLD_MODELS
    failing_models = [replace(model, build=_simulate_failure) for model in other_models]
    with suppress(SimulatedFailure):
        build_warehouse(
            bronze, warehouse, run.run_id, [successful_model, *failing_models]
        )
    build_warehouse(bronze, warehouse, run.run_id)
    return build_report(warehouse)


def _simulate_failure(silver: DataFrame) -> DataFrame:
    raise SimulatedFailure
