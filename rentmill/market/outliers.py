"""Rent outliers, such as monthly or sale prices entered as weekly, and sigma-clipped means."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rentmill.listing import SUBURB
from rentmill.operators.clipping import sigma_clip
from rentmill.operators.columns import decimals_to_doubles
from rentmill.operators.distribution import compute_exact_quantiles
from rentmill.operators.joins import attach
from rentmill.plans.silver import read_priced

MIN_PEERS = 10
IQR_MULTIPLIER = Decimal("1.5")


def find_iqr_outliers(priced_df: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Return rows with rents outside Tukey's fences for their suburb and bedroom count."""
    peer_keys = (*SUBURB, "bedrooms")
    q1 = col("first")
    q3 = col("third")
    rent = col("weekly_rent")
    margin = (q3 - q1) * IQR_MULTIPLIER
    quartiles = compute_exact_quantiles(
        priced_df,
        peer_keys,
        "weekly_rent",
        {"first": 0.25, "third": 0.75},
        count_as="peers",
    )
    fences = quartiles.where(col("peers") >= min_peers).select(
        *peer_keys,
        "peers",
        (q1 - margin).alias("lower_fence"),
        (q3 + margin).alias("upper_fence"),
    )
    direction = when(rent < col("lower_fence"), "low").when(
        rent > col("upper_fence"), "high"
    )
    return (
        attach(priced_df, fences, peer_keys)
        .select(
            "row_id",
            rent,
            "peers",
            "lower_fence",
            "upper_fence",
            direction.alias("direction"),
        )
        .where(col("direction").isNotNull())
    )


def rent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rent outliers among dwellings with the same suburb and bedroom count."""
    return decimals_to_doubles(find_iqr_outliers(read_priced(spark, data_dir)))


def clipped_suburb_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each suburb's mean rent after sigma clipping until no outliers remain."""
    clipped = sigma_clip(read_priced(spark, data_dir), SUBURB, "weekly_rent")
    return decimals_to_doubles(clipped).withColumnsRenamed(
        {
            "total": "total_listings",
            "kept": "kept_listings",
            "mean": "clipped_mean_rent",
            "low": "min_kept_rent",
            "high": "max_kept_rent",
        }
    )
