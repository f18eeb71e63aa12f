"""Standalone jobs that each compute one Gold measure from the priced Silver rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rentmill.functions import aggregates
from rentmill.functions.labels import AFFORDABLE_BELOW, LUXURY_ABOVE
from rentmill.functions.rounding import round_half_up
from rentmill.listing import SUBURB
from rentmill.operators import grouping, ranking
from rentmill.operators.columns import decimals_to_doubles
from rentmill.operators.distribution import compute_exact_median
from rentmill.plans.gold import (
    TIER_SHARES,
    aggregate_market_signal,
    build_headline_aggregates,
)
from rentmill.plans.silver import read_priced

STATE_KEYS = ("state",)
TYPE_STATE_KEYS = ("property_type", "state")


def suburb_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count priced listings per suburb."""
    return grouping.count_by_group(read_priced(spark, data_dir), SUBURB)


def suburb_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rent (2 decimal places) and room counts (1 decimal place) per suburb."""
    scales = {"weekly_rent": 2, "bedrooms": 1, "bathrooms": 1, "parking_spaces": 1}
    means = [
        aggregates.rounded_mean(col(c), n).alias(f"avg_{c}") for c, n in scales.items()
    ]
    return _aggregate_priced(spark, data_dir, SUBURB, *means)


def suburb_median_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median rent per suburb, rounded to cents."""
    medians_df = compute_exact_median(
        read_priced(spark, data_dir), SUBURB, "weekly_rent", "median"
    )
    rounded_median = round_half_up(col("median"), 2).alias("median_weekly_rent")
    return decimals_to_doubles(medians_df.select(*SUBURB, rounded_median))


def suburb_rent_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum rent per suburb."""
    return _aggregate_priced(
        spark, data_dir, SUBURB, *aggregates.min_max("weekly_rent")
    )


def suburb_rent_stddevs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of rent per suburb."""
    stddev = aggregates.sample_stddev(col("weekly_rent"))
    return _aggregate_priced(
        spark, data_dir, SUBURB, stddev.alias("stddev_weekly_rent")
    )


def suburb_annual_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualized mean rent per suburb."""
    annual_rent = aggregates.annualized_mean(col("weekly_rent"))
    return _aggregate_priced(
        spark, data_dir, SUBURB, annual_rent.alias("avg_annual_rent")
    )


def suburb_dominant_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent property type per suburb."""
    priced_df = read_priced(spark, data_dir)
    return grouping.compute_group_mode(
        priced_df, SUBURB, "property_type", "dominant_property_type"
    )


def suburb_tier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of listings in each price tier per suburb."""
    shares = aggregates.category_shares(col("price_tier"), TIER_SHARES)
    return _aggregate_priced(spark, data_dir, SUBURB, *shares)


def suburb_market_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each suburb by its demand and price level."""
    return _aggregate_priced(spark, data_dir, SUBURB, aggregate_market_signal())


def suburb_last_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingestion timestamp of priced listings per suburb."""
    latest = aggregates.latest_timestamp(col("_ingested_at"))
    return _aggregate_priced(spark, data_dir, SUBURB, latest.alias("last_ingested_at"))


def suburb_rent_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suburbs by mean rent within each state."""
    suburbs_df = _aggregate_priced(
        spark, data_dir, SUBURB, *build_headline_aggregates()
    )
    return ranking.rank_within(
        suburbs_df, STATE_KEYS, "avg_weekly_rent", "rent_rank_in_state"
    )


def suburbs_sorted_by_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort suburbs by state, then by descending mean rent."""
    suburbs_df = _aggregate_priced(
        spark, data_dir, SUBURB, *build_headline_aggregates()
    )
    return ranking.sort_rows(suburbs_df, "state", "-avg_weekly_rent", "locality")


def state_locality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct localities per state."""
    priced_df = read_priced(spark, data_dir)
    return grouping.count_distinct_by_group(
        priced_df, STATE_KEYS, "locality", "unique_localities"
    )


def state_sample_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last locality in sort order per state."""
    max_locality = aggregates.max_text(col("locality"))
    return _aggregate_priced(
        spark, data_dir, STATE_KEYS, max_locality.alias("sample_locality")
    )


def state_extreme_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of affordable and luxury listings per state."""
    rent = col("weekly_rent")
    pct_affordable = aggregates.threshold_share(rent < AFFORDABLE_BELOW).alias(
        "pct_affordable"
    )
    pct_luxury = aggregates.threshold_share(rent > LUXURY_ABOVE).alias("pct_luxury")
    return _aggregate_priced(spark, data_dir, STATE_KEYS, pct_affordable, pct_luxury)


def state_rent_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all state values, including null, by mean rent."""
    states_df = _aggregate_priced(
        spark, data_dir, STATE_KEYS, *build_headline_aggregates()
    )
    return ranking.rank_global(states_df, "avg_weekly_rent", "national_rent_rank")


def state_market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state value's percentage of all priced listings."""
    counts_df = grouping.count_by_group(read_priced(spark, data_dir), STATE_KEYS)
    return decimals_to_doubles(
        ranking.share_global(counts_df, "listings", "pct_of_market")
    )


def type_market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each property type's percentage of priced listings within each state."""
    counts_df = grouping.count_by_group(read_priced(spark, data_dir), TYPE_STATE_KEYS)
    return decimals_to_doubles(
        ranking.share_within(counts_df, STATE_KEYS, "listings", "pct_of_state")
    )


def type_rents_per_bedroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rent per bedroom by property type and state."""
    per_bedroom = aggregates.mean_ratio(col("weekly_rent"), col("bedrooms"))
    return _aggregate_priced(
        spark, data_dir, TYPE_STATE_KEYS, per_bedroom.alias("avg_rent_per_bedroom")
    )


def _aggregate_priced(
    spark: SparkSession, data_dir: str, group_keys: Sequence[str], *measures: Column
) -> DataFrame:
    return decimals_to_doubles(
        read_priced(spark, data_dir).groupBy(*group_keys).agg(*measures)
    )
