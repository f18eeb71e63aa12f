"""Roll back Bronze rows written by failed runs, so that those runs can be retried."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from rentmill.functions.calendar import utc_month
from rentmill.jobs.feed_loads import get_or_seed_bronze
from rentmill.sources.inputs import read_input
from rentmill.sources.warehouse import Table, Warehouse


def roll_back_failed_runs(
    bronze: Table, quarantine: Table, run_log_df: DataFrame
) -> None:
    """Move the rows of runs logged as failed from ``bronze`` to ``quarantine``.

    Rows are copied before they are deleted, so a failure between the two steps loses no data.
    Rows that are already quarantined are not copied again.
    """
    failed_runs_df = run_log_df.where(col("run_status") == "failed").select(
        col("run_id").alias("_pipeline_run_id")
    )
    df = bronze.read()
    failed_rows_df = df.join(failed_runs_df, "_pipeline_run_id", "left_semi").select(
        *df.columns
    )
    if quarantine.exists():
        failed_rows_df = failed_rows_df.exceptAll(quarantine.read().select(*df.columns))
    quarantine.append(failed_rows_df)
    bronze.replace_keys(failed_runs_df)


def build_rollback_report(
    retained_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    """Count retained rows, quarantined rows and failed runs per source file and load month."""
    group_cols = ["_source_file", utc_month(col("_ingested_at")).alias("load_month")]
    failed_run_id = col("_pipeline_run_id")
    return (
        quarantined_df.select(*group_cols, failed_run_id)
        .unionByName(retained_df.select(*group_cols), allowMissingColumns=True)
        .groupBy("_source_file", "load_month")
        .agg(
            count_if(failed_run_id.isNull()).alias("kept_rows"),
            count(failed_run_id).alias("quarantined_rows"),
            count_distinct(failed_run_id).alias("failed_runs"),
        )
    )


def bronze_failed_run_rollback(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine Bronze rows from failed runs and report retained and quarantined row counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    bronze = get_or_seed_bronze(warehouse, data_dir)
    quarantine = warehouse.table("quality", "failed_run_rows")
    roll_back_failed_runs(bronze, quarantine, read_input(spark, data_dir, "load_runs"))
    return build_rollback_report(bronze.read(), quarantine.read())
