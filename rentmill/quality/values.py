"""Value-level audits: column profiling and the effects of cleaning and type conversion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)

from rentmill.functions.parsing import ISO_DATE_SHAPE, starts_with_digit
from rentmill.functions.text import delete_tags, is_blank, is_token, strip_ends
from rentmill.listing import FEED_FIELDS, LISTING_COLUMNS
from rentmill.operators.grouping import summarise_value_counts
from rentmill.plans.bronze import feed_to_bronze
from rentmill.plans.silver import silver_columns
from rentmill.quality.rules import count_warnings
from rentmill.settings import load_rules_from_table
from rentmill.sources.inputs import read_input
from rentmill.sources.warehouse import Warehouse


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact null, empty and distinct counts and the mode of string columns in one scan."""
    value = col("value")
    occurrences = col("occurrences")
    profile_df = summarise_value_counts(
        df.unpivot([], list(columns), "column_name", "value"),
        ["column_name"],
        "value",
        F.sum(when(value.isNull(), occurrences)).alias("null_rows"),
        F.sum(when(value == "", occurrences)).alias("empty_rows"),
        F.max(length(value)).cast("bigint").alias("max_length"),
    )
    names_df = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    count_columns = ["null_rows", "empty_rows", "distinct_values"]
    return (
        names_df.join(profile_df, "column_name", "left")
        .fillna(0, [*count_columns, "top_rows"])
        .select("column_name", *count_columns, "max_length", "top_value", "top_rows")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every Bronze listing column, as a basis for mappings and quality rules."""
    return profile_columns(
        read_input(spark, data_dir, "bronze_rentals"), LISTING_COLUMNS
    )


def count_null_tokens(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count null tokens by field and token.

    Values that ingestion converts to null are counted separately from those that only match a
    token after cleaning and so remain as text.
    """
    value = col("value")
    is_null_token = is_token(value)
    token = when(is_null_token, value).otherwise(strip_ends(delete_tags(value)))
    return (
        raw_df.unpivot([], list(fields), "field_name", "value")
        .where(is_token(token))
        .groupBy("field_name", token.alias("null_token"))
        .agg(
            count_if(is_null_token).alias("nulled_rows"),
            count_if(~is_null_token).alias("surviving_rows"),
        )
    )


def null_token_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null tokens in each feed field, including those that ingestion leaves as text."""
    feed_df = read_input(spark, data_dir, "listing_feed")
    return count_null_tokens(feed_df, list(FEED_FIELDS.values()))


def warning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows flagged by each row-level rule and by any rule, per source."""
    batch = feed_to_bronze(
        read_input(spark, data_dir, "listing_feed"), keep=["dataset"]
    )
    return count_warnings(
        batch, load_rules_from_table(spark, data_dir), LISTING_COLUMNS
    )


def find_conversion_errors(bronze: DataFrame) -> DataFrame:
    """Return one row per blank locality, invalid price or failed type conversion in Bronze."""
    error_structs = [
        struct(
            lit(column).alias("column_name"),
            reason.alias("reason"),
            col(column).alias("raw_value"),
        )
        for column, reason in _build_error_reasons().items()
    ]
    exploded_df = bronze.select(
        "row_id", inline(array(*error_structs)), "_pipeline_run_id"
    )
    return exploded_df.where(col("reason").isNotNull())


def silver_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write Bronze-to-Silver conversion errors to the quarantine table and return them."""
    errors_df = find_conversion_errors(read_input(spark, data_dir, "bronze_rentals"))
    return Warehouse(spark, warehouse_dir).materialize(
        errors_df, "quality", "silver_quarantine"
    )


def _build_error_reasons() -> dict[str, Column]:
    silver_exprs = silver_columns()

    def flag_overflow(raw_col: str, parsed_col: str) -> Column:
        return when(
            starts_with_digit(col(raw_col)) & silver_exprs[parsed_col].isNull(),
            "overflow",
        )

    has_date_prefix = col("listed_date_raw").rlike(rf"\A{ISO_DATE_SHAPE}")
    return {
        "locality": when(is_blank(col("locality")), "no_locality"),
        "price_display_raw": when(is_blank(col("price_display_raw")), "no_price")
        .when(silver_exprs["has_valid_price"], None)
        .when(silver_exprs["weekly_rent"].isNull(), "bad_price")
        .otherwise("zero_price"),
        "bedrooms_raw": flag_overflow("bedrooms_raw", "bedrooms"),
        "bathrooms_raw": flag_overflow("bathrooms_raw", "bathrooms"),
        "parking_raw": flag_overflow("parking_raw", "parking_spaces"),
        "listed_date_raw": when(
            has_date_prefix & silver_exprs["listed_date"].isNull(), "bad_date"
        ),
    }
