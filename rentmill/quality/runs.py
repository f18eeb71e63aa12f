"""Audits of Bronze ingestion runs: freshness, completeness and row count reconciliation."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from rentmill.functions.calendar import utc_month
from rentmill.functions.text import is_filled
from rentmill.operators.grouping import count_by_group
from rentmill.plans.silver import silver_columns, add_validity_flags
from rentmill.quality.checks import freshness, null_rate
from rentmill.sources.inputs import read_input

DEFAULT_CHECK_TIME = datetime(2026, 1, 1, tzinfo=UTC)


def build_freshness_report(
    bronze: DataFrame, as_of: datetime, **thresholds: timedelta
) -> DataFrame:
    """Report the age of the latest load per source and overall. An empty table is an error."""
    by_source_df = freshness(
        bronze, "_ingested_at", as_of, by=["_source_file"], **thresholds
    )
    overall_df = freshness(by_source_df, "last_ingested_at", as_of, **thresholds)
    return by_source_df.select(lit("source").alias("checked"), "*").unionByName(
        overall_df.withColumn("checked", lit("table")), allowMissingColumns=True
    )


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_CHECK_TIME
) -> DataFrame:
    """Check the freshness of the Bronze table and each of its sources."""
    return build_freshness_report(read_input(spark, data_dir, "bronze_rentals"), as_of)


def null_rate_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ``locality`` null rate per stored run, with a warning above 20%."""
    bronze = read_input(spark, data_dir, "bronze_rentals")
    report_df = null_rate(bronze, "locality", by=["_pipeline_run_id"])
    return report_df.withColumnRenamed("null_rows", "null_localities")


def reconcile_runs(bronze: DataFrame, run_log_df: DataFrame) -> DataFrame:
    """Compare logged and stored row counts for every run in either the run log or Bronze."""
    counts_df = count_by_group(
        bronze, [col("_pipeline_run_id").alias("run_id")], "stored_rows"
    )
    stored_rows = coalesce("stored_rows", lit(0))
    difference = stored_rows - col("rows_written")
    reconciliation_status = (
        when(col("run_status").isNull(), "unlogged")
        .when(stored_rows == 0, "empty")
        .when(difference.isNull(), "unreported")
        .when(difference != 0, "mismatch")
        .otherwise("match")
    )
    return run_log_df.join(counts_df, "run_id", "full").select(
        "run_id",
        "run_status",
        "rows_written",
        stored_rows.alias("stored_rows"),
        difference.alias("difference"),
        reconciliation_status.alias("verdict"),
    )


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's logged row count with its actual row count in Bronze."""
    bronze = read_input(spark, data_dir, "bronze_rentals")
    return reconcile_runs(bronze, read_input(spark, data_dir, "load_runs"))


def compute_layer_funnel(bronze: DataFrame) -> DataFrame:
    """Count the rows that pass each layer's filters by source and month, in a single scan."""
    in_silver = col("has_valid_locality")
    in_gold = in_silver & col("has_valid_price")
    return (
        add_validity_flags(bronze)
        .groupBy("_source_file", utc_month(col("_ingested_at")).alias("load_month"))
        .agg(
            count("*").alias("bronze_rows"),
            count_if(col("_dq_warnings") != "").alias("warned_rows"),
            count_if(in_silver).alias("silver_rows"),
            count_if(in_gold).alias("suburb_rows"),
            count_if(in_gold & col("property_type").isNotNull()).alias("type_rows"),
            count_if(in_gold & is_filled(silver_columns()["state"])).alias(
                "state_rows"
            ),
        )
    )


def lineage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many Bronze rows reach Silver and each Gold table, by source and month."""
    return compute_layer_funnel(read_input(spark, data_dir, "bronze_rentals"))
