"""Exact rent distributions: quartiles with subtotals, per-listing percentiles, and drift."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, lit, try_divide

from rentmill.listing import SUBURB
from rentmill.operators.columns import decimals_to_doubles
from rentmill.operators.distribution import (
    build_histogram,
    compute_histogram_quantiles,
    interpolate_quantile,
    add_cumulative_counts,
)
from rentmill.operators.joins import attach, join_on
from rentmill.plans.silver import filter_priced, read_feed_as_silver, read_priced
from rentmill.workspace import snapshot

# Maps each cube dimension to the flag that distinguishes subtotals from nulls in the data.
CUBE_DIMENSIONS = {
    "state": "by_state",
    "property_type": "by_type",
    "bedrooms": "by_bedrooms",
}
QUARTILES = {
    "p25_weekly_rent": 0.25,
    "median_weekly_rent": 0.5,
    "p75_weekly_rent": 0.75,
}


def build_rent_cube(df: DataFrame) -> DataFrame:
    """Compute listing and locality counts, mean rent and quartiles for every grouping set."""
    keys = [*CUBE_DIMENSIONS.values(), *CUBE_DIMENSIONS]
    listing_count = F.sum("occurrences")
    total_rent = F.sum(col("weekly_rent").cast("double") * col("occurrences"))
    rent_stats = compute_histogram_quantiles(
        _build_histogram_cube(df, "weekly_rent"),
        keys,
        "weekly_rent",
        QUARTILES,
        listing_count.alias("listings"),
        (total_rent / listing_count).alias("avg_weekly_rent"),
    )
    locality_counts = (
        _build_histogram_cube(df, "locality")
        .groupBy(*keys)
        .agg(count("*").alias("unique_localities"))
    )
    return join_on(rent_stats, locality_counts, keys).select(
        *keys, "listings", "unique_localities", "avg_weekly_rent", *QUARTILES
    )


def _build_histogram_cube(df: DataFrame, column: str) -> DataFrame:
    """Build a histogram per grouping set, pre-aggregating to avoid expanding the raw rows."""
    sizes = range(len(CUBE_DIMENSIONS) + 1)
    grouping_sets = [
        [*dims, column] for n in sizes for dims in combinations(CUBE_DIMENSIONS, n)
    ]
    flags = [
        (grouping(name) == 0).alias(flag) for name, flag in CUBE_DIMENSIONS.items()
    ]
    return (
        build_histogram(df, list(CUBE_DIMENSIONS), column)
        .groupingSets(grouping_sets, *CUBE_DIMENSIONS, column)
        .agg(*flags, F.sum("occurrences").alias("occurrences"))
    )


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of rent quartiles by state, type and bedrooms, with all subtotals."""
    return decimals_to_doubles(build_rent_cube(read_priced(spark, data_dir)))


def compute_rent_percentiles(df: DataFrame) -> DataFrame:
    """Compute the fraction of suburb, state and national rents at or below each row's rent.

    Percentiles are computed per distinct rent and joined back to avoid sorting the input rows.
    """
    histogram = snapshot(build_histogram(df, SUBURB, "weekly_rent"))

    def compute_cdf(keys: Sequence[str], output_col: str) -> DataFrame:
        counts = histogram.groupBy(*keys, "weekly_rent").agg(
            F.sum("occurrences").alias("occurrences")
        )
        fraction = col("occurrences_through") / col("occurrences_total")
        cumulative = add_cumulative_counts(counts, keys, "weekly_rent")
        return cumulative.select(*keys, "weekly_rent", fraction.alias(output_col))

    national = compute_cdf([], "national_percentile")
    state = join_on(
        compute_cdf(["state"], "state_percentile"), national, ["weekly_rent"]
    )
    suburb = join_on(
        compute_cdf(SUBURB, "suburb_percentile"), state, ["state", "weekly_rent"]
    )
    listings = df.select("row_id", "weekly_rent", *SUBURB)
    return attach(listings, suburb, [*SUBURB, "weekly_rent"]).drop(*SUBURB)


def listing_rent_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's rent percentile at suburb, state and national level."""
    return decimals_to_doubles(compute_rent_percentiles(read_priced(spark, data_dir)))


def compute_rent_drift(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Compare history and batch per state: row counts, medians and Kolmogorov-Smirnov distance."""
    sides = ("history", "batch")
    combined = history.select(
        "state", "weekly_rent", lit("history").alias("side")
    ).union(batch.select("state", "weekly_rent", lit("batch")))
    histogram = combined.groupBy("state", "weekly_rent").agg(
        *(count_if(col("side") == side).alias(side) for side in sides)
    )
    history_cdf, batch_cdf = (
        try_divide(f"{side}_through", f"{side}_total") for side in sides
    )
    return (
        add_cumulative_counts(histogram, ["state"], "weekly_rent", sides)
        .groupBy("state")
        .agg(
            *(F.sum(side).alias(f"{side}_rows") for side in sides),
            *(
                interpolate_quantile("weekly_rent", 0.5, side).alias(f"{side}_median")
                for side in sides
            ),
            F.max(F.abs(history_cdf - batch_cdf)).alias("max_share_gap"),
        )
    )


def rent_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feed's per-state rent drift from historical data before it is loaded."""
    batch = filter_priced(read_feed_as_silver(spark, data_dir))
    return decimals_to_doubles(compute_rent_drift(read_priced(spark, data_dir), batch))
