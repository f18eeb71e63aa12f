"""Asking rent history for each listing as validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from rentmill.operators.columns import decimals_to_doubles
from rentmill.operators.filters import filter_filled
from rentmill.operators.sequences import collapse_into_periods
from rentmill.plans.silver import read_priced


def build_price_periods(priced_df: DataFrame) -> DataFrame:
    """Return one row per URL and period of unchanged rent, using its last row in each load."""
    rent_per_load_df = (
        filter_filled(priced_df, "source_url")
        .groupBy("source_url", "_ingested_at")
        .agg(max_by("weekly_rent", "row_id").alias("weekly_rent"))
    )
    periods_df = collapse_into_periods(
        rent_per_load_df, "source_url", "_ingested_at", "weekly_rent"
    )
    return periods_df.withColumnRenamed("previous", "previous_rent")


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listing's history of asking rents as periods without gaps or overlaps."""
    return decimals_to_doubles(build_price_periods(read_priced(spark, data_dir)))
