"""Latest listing versions and change detection between snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from rentmill.operators.columns import decimals_to_doubles
from rentmill.operators.filters import filter_filled
from rentmill.operators.grouping import get_latest_rows
from rentmill.plans.silver import filter_priced, read_feed_as_silver, read_silver

LISTING_ATTRIBUTES = (
    "weekly_rent",
    "price_tier",
    "property_type",
    "locality",
    "state",
    "postcode",
    "agency_name",
    "amenities",
    "description",
    "bedrooms",
    "bathrooms",
    "parking_spaces",
    "listed_date",
    "has_valid_price",
)
TRACKED_ATTRIBUTES = ("property_type", "locality", "state", "bedrooms", "description")


def get_latest_versions(
    silver_df: DataFrame, columns: Sequence[str] = LISTING_ATTRIBUTES
) -> DataFrame:
    """Return the latest row per URL, pruning attributes to ``columns`` before the shuffle."""
    id_columns = ["source_url", "row_id", "_ingested_at"]
    return get_latest_rows(
        filter_filled(silver_df, "source_url").select(*id_columns, *columns),
        ["source_url"],
        ["_ingested_at", "row_id"],
        F.min("_ingested_at").alias("first_seen_at"),
        count("*").alias("sightings"),
    ).select(*id_columns, "first_seen_at", "sightings", *columns)


def read_current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns from the latest version of each listing."""
    return get_latest_versions(read_silver(spark, data_dir), columns)


def read_current_priced(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the rent and the given columns for listings whose latest version has a valid rent."""
    return filter_priced(
        read_current(spark, data_dir, "weekly_rent", "has_valid_price", *columns)
    )


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the append-only history, keeping the latest version of each listing."""
    return decimals_to_doubles(get_latest_versions(read_silver(spark, data_dir)))


def compare_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Label each URL in either snapshot ``new``, ``gone``, ``repriced``, ``edited`` or ``same``."""

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            "source_url",
            col("weekly_rent").alias(f"{prefix}_rent"),
            struct(*TRACKED_ATTRIBUTES).alias(f"{prefix}_details"),
        )

    change_kind = (
        when(col("old_details").isNull(), "new")
        .when(col("new_details").isNull(), "gone")
        .when(~col("old_rent").eqNullSafe(col("new_rent")), "repriced")
        .when(col("old_details") != col("new_details"), "edited")
        .otherwise("same")
    )
    joined_df = select_with_prefix(old_df, "old").join(
        select_with_prefix(new_df, "new"), "source_url", "full"
    )
    return joined_df.select(
        "source_url", change_kind.alias("change_kind"), "old_rent", "new_rent"
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed snapshot with the stored listings: new, gone, repriced, edited or same."""
    diff_columns = ("weekly_rent", *TRACKED_ATTRIBUTES)
    order_by = ["scraped_at", "row_id"]
    feed_df = filter_filled(read_feed_as_silver(spark, data_dir), "source_url")
    new_df = get_latest_rows(
        feed_df.select("source_url", *order_by, *diff_columns), ["source_url"], order_by
    )
    return decimals_to_doubles(
        compare_snapshots(read_current(spark, data_dir, *diff_columns), new_df)
    )
