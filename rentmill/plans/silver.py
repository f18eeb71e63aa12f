"""Silver layer: cast, normalise and flag Bronze rows, dropping those without a locality.

The transformation is a single projection with no shuffle, so column pruning lets a job read only
the Bronze columns needed for the Silver columns it selects.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from rentmill.functions.labels import price_tier
from rentmill.functions.parsing import (
    parse_count,
    parse_decimal,
    parse_iso_date,
    starts_with_digit,
)
from rentmill.functions.text import (
    is_blank,
    lower_text,
    title_case,
    trim_text,
    upper_text,
)
from rentmill.listing import AUDIT_COLUMNS, LISTING_COLUMNS
from rentmill.operators.columns import prevent_inlining
from rentmill.operators.filters import filter_non_blank, filter_valid
from rentmill.plans.bronze import feed_to_bronze
from rentmill.sources.inputs import read_input

LINEAGE = ("_pipeline_run_id", "_ingested_at", "_source_file", "_dq_warnings")
VALIDITY_FLAGS = ("has_valid_price", "has_valid_locality", "has_valid_bedrooms")


@cache
def silver_columns() -> dict[str, Column]:
    """Map each derived Silver column name to its expression over Bronze columns."""
    rent = parse_decimal(col("price_display_raw"))
    return {
        "weekly_rent": rent,
        "price_tier": price_tier(rent),
        "property_type": lower_text(col("property_type")),
        "locality": title_case(col("locality")),
        "state": upper_text(col("state")),
        "postcode": trim_text(col("postcode")),
        "agency_name": trim_text(col("agency_name")),
        "amenities": trim_text(col("amenities_raw")),
        "description": trim_text(col("description_raw")),
        "source_url": trim_text(col("source_url")),
        "bedrooms": parse_count(col("bedrooms_raw")),
        "bathrooms": parse_count(col("bathrooms_raw")),
        "parking_spaces": parse_count(col("parking_raw")),
        "listed_date": parse_iso_date(col("listed_date_raw")),
        "has_valid_price": coalesce(rent > 0, lit(False)),
        "has_valid_locality": ~is_blank(col("locality")),
        "has_valid_bedrooms": coalesce(
            starts_with_digit(col("bedrooms_raw")), lit(False)
        ),
    }


def add_validity_flags(bronze: DataFrame) -> DataFrame:
    """Add non-null validity flags for price, locality and bedrooms to Bronze rows."""
    return bronze.withColumns({flag: silver_columns()[flag] for flag in VALIDITY_FLAGS})


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Transform Bronze to Silver, preserving ID columns. Invalid prices are flagged, not dropped."""
    id_columns = [
        name for name in bronze.columns if name not in LISTING_COLUMNS + AUDIT_COLUMNS
    ]
    derived_columns = [column.alias(name) for name, column in silver_columns().items()]
    return filter_non_blank(bronze, "locality").select(
        *id_columns, *LINEAGE, *derived_columns
    )


def batch_to_silver(batch: DataFrame) -> DataFrame:
    """Apply ``silver_rows`` to a Bronze batch whose cleaning steps are in the same query plan."""
    filter_columns = ("locality", "price_display_raw", "source_url")
    cleaned_df = batch.withColumn("_cleaned", prevent_inlining(struct(*filter_columns)))
    return silver_rows(
        cleaned_df.drop(*filter_columns).select("*", "_cleaned.*").drop("_cleaned")
    )


def filter_priced(silver: DataFrame) -> DataFrame:
    """Keep rows with a valid price for use in rent statistics."""
    return filter_valid(silver, "has_valid_price")


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored Bronze history and transform it to Silver."""
    return silver_rows(read_input(spark, data_dir, "bronze_rentals"))


def read_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Silver history, keeping only rows with a valid price."""
    return filter_priced(read_silver(spark, data_dir))


def read_feed_as_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current feed snapshot and transform it to Silver, preserving ``scraped_at``."""
    feed_df = read_input(spark, data_dir, "listing_feed")
    return batch_to_silver(feed_to_bronze(feed_df, keep=["scraped_at"]))
