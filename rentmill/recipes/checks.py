"""Standalone jobs that each run one data quality check on a stored table."""

from pyspark.sql import DataFrame, SparkSession

from rentmill.jobs.loading import REQUIRED_COLUMNS
from rentmill.listing import AUDIT_COLUMNS, STATES
from rentmill.quality import checks, rules
from rentmill.settings import STANDARD_RULES
from rentmill.sources.inputs import read_input


def locality_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null-locality warning, if any, for each Bronze row."""
    warning = rules.flag_null("not_null_locality", "locality")
    return read_input(spark, data_dir, "bronze_rentals").select(
        "row_id", warning.alias("warning")
    )


def price_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null or blank price warning, if any, for each Bronze row."""
    warning = rules.flag_blank("price_not_empty", "price_display_raw")
    return read_input(spark, data_dir, "bronze_rentals").select(
        "row_id", warning.alias("warning")
    )


def recomputed_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute warnings for the stored Bronze rows using the current standard rules."""
    bronze_df = read_input(spark, data_dir, "bronze_rentals")
    return rules.apply_quality_rules(bronze_df, STANDARD_RULES).select(
        "row_id", "_dq_warnings"
    )


def feed_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the feed snapshot meets the minimum row count for loading."""
    return checks.min_row_count(read_input(spark, data_dir, "listing_feed"))


def locality_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the locality null rate across Bronze exceeds the threshold."""
    return checks.null_rate(read_input(spark, data_dir, "bronze_rentals"), "locality")


def bronze_stage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that Bronze is non-empty and has its required columns and complete lineage."""
    bronze_df = read_input(spark, data_dir, "bronze_rentals")
    return checks.check_contract(bronze_df, REQUIRED_COLUMNS, AUDIT_COLUMNS)


def records_without_scrape_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records with a null ``scraped_at``."""
    failed_df = checks.check_not_null(
        read_input(spark, data_dir, "listing_feed"), "scraped_at"
    )
    return failed_df.select("record_id", "dataset", "received_at")


def duplicate_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ``record_id`` values in the feed."""
    return checks.check_unique(read_input(spark, data_dir, "listing_feed"), "record_id")


def invalid_feed_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state values in the raw feed that do not exactly match a state code."""
    feed_df = read_input(spark, data_dir, "listing_feed")
    return checks.check_accepted_values(feed_df, "state", STATES)
