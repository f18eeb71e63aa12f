"""Standalone jobs that each run one cleaning step between the raw feed and Silver."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rentmill.functions import parsing, text
from rentmill.functions.labels import price_tier
from rentmill.functions.rounding import round_half_up
from rentmill.listing import FEED_FIELDS, SUBURB
from rentmill.operators import columns, filters
from rentmill.plans.silver import VALIDITY_FLAGS, read_silver, add_validity_flags
from rentmill.settings import DEFAULT_RUN, FEED_SPEC, Run
from rentmill.sources.inputs import read_input

ROOM_COLUMNS = ("bedrooms_raw", "bathrooms_raw", "parking_raw")
FREE_TEXT_COLUMNS = (
    "postcode",
    "agency_name",
    "amenities_raw",
    "description_raw",
    "source_url",
)


def feed_with_normalized_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's listing fields with null tokens replaced by null."""
    return columns.null_tokens(_read_feed_fields(spark, data_dir))


def feed_without_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's listing fields with HTML tags removed."""
    return columns.strip_html(_read_feed_fields(spark, data_dir))


def trimmed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's listing fields with leading and trailing whitespace removed."""
    return columns.strip_whitespace(_read_feed_fields(spark, data_dir))


def feed_with_bronze_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename mapped feed fields to their Bronze column names and drop unmapped fields."""
    feed_df = read_input(spark, data_dir, "listing_feed")
    return columns.map_columns(feed_df, {"row_id": "record_id", **FEED_FIELDS})


def feed_with_bronze_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the feed to the stored Bronze schema, filling missing columns with null."""
    bronze_columns = read_input(spark, data_dir, "bronze_rentals").columns
    return columns.pad_missing_columns(
        feed_with_bronze_names(spark, data_dir), bronze_columns
    )


def feed_with_lineage(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Add the run's audit columns to each feed record."""
    feed_df = read_input(spark, data_dir, "listing_feed").select("record_id", "url")
    return columns.add_audit_columns(
        feed_df, FEED_SPEC.source_file, run.run_id, run.ingested_at
    )


def rows_with_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze rows that have a non-blank locality and therefore qualify for Silver."""
    bronze_df = read_input(spark, data_dir, "bronze_rentals")
    return filters.filter_non_blank(bronze_df, "locality").select("row_id", *SUBURB)


def gold_eligible_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver rows with both a valid price and a valid locality."""
    silver_df = read_silver(spark, data_dir)
    valid_df = filters.filter_valid(silver_df, "has_valid_price", "has_valid_locality")
    return columns.decimals_to_doubles(
        valid_df.select("row_id", *SUBURB, "weekly_rent")
    )


def rows_with_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver rows with a non-null property type."""
    filtered_df = filters.filter_not_null(read_silver(spark, data_dir), "property_type")
    return filtered_df.select("row_id", "property_type")


def row_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price, locality and bedroom validity flags for each Bronze row."""
    flagged_df = add_validity_flags(read_input(spark, data_dir, "bronze_rentals"))
    return flagged_df.select("row_id", *VALIDITY_FLAGS)


def trimmed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the Bronze free-text columns."""
    return _convert_bronze_columns(spark, data_dir, text.trim_text, *FREE_TEXT_COLUMNS)


def canonical_property_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize Bronze property types to lowercase."""
    return _convert_bronze_columns(spark, data_dir, text.lower_text, "property_type")


def canonical_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize Bronze states to uppercase."""
    return _convert_bronze_columns(spark, data_dir, text.upper_text, "state")


def canonical_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize Bronze localities to title case."""
    return _convert_bronze_columns(spark, data_dir, text.title_case, "locality")


def parsed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Bronze prices that are plain numeric strings."""
    return _convert_bronze_columns(
        spark, data_dir, parsing.parse_decimal, "price_display_raw"
    )


def parsed_room_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Bronze bedroom, bathroom and parking counts using the Silver rules."""
    return _convert_bronze_columns(spark, data_dir, parsing.parse_count, *ROOM_COLUMNS)


def parsed_listing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Bronze listing dates that are in ISO format."""
    return _convert_bronze_columns(
        spark, data_dir, parsing.parse_iso_date, "listed_date_raw"
    )


def row_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price tier of each Bronze row."""
    tier = price_tier(parsing.parse_decimal(col("price_display_raw")))
    return read_input(spark, data_dir, "bronze_rentals").select(
        "row_id", tier.alias("price_tier")
    )


def rounded_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each Silver rent to cents and to whole dollars."""
    rent = col("weekly_rent")
    rounded_df = read_silver(spark, data_dir).select(
        "row_id",
        round_half_up(rent, 2).alias("to_cents"),
        round_half_up(rent, 0).alias("to_dollars"),
    )
    return columns.decimals_to_doubles(rounded_df)


def _read_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "listing_feed").select(
        "record_id", *FEED_FIELDS.values()
    )


def _convert_bronze_columns(
    spark: SparkSession,
    data_dir: str,
    convert: Callable[[Column], Column],
    *column_names: str
) -> DataFrame:
    converted = [
        convert(col(name)).alias(name.removesuffix("_raw")) for name in column_names
    ]
    bronze_df = read_input(spark, data_dir, "bronze_rentals")
    return columns.decimals_to_doubles(bronze_df.select("row_id", *converted))
