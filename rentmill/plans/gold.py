"""Gold layer: analytical summaries of Silver by suburb, property type and state.

Each table is built from a single scan of the listings, which are pre-aggregated into counts before
any shuffle. This avoids task skew even when one suburb or state holds a third of all listings.
Ranks and shares are computed last, over the aggregated rows.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, stddev_samp, try_multiply, try_sum, when

from rentmill.functions import aggregates
from rentmill.functions.labels import AFFORDABLE_BELOW, LUXURY_ABOVE, market_signal
from rentmill.functions.rounding import (
    round_half_up,
    rounded_ratio,
    rounded_stddev,
    squared_millionths,
)
from rentmill.listing import SUBURB
from rentmill.operators.filters import filter_non_blank, filter_not_null, filter_valid
from rentmill.operators.ranking import (
    rank_global,
    rank_within,
    share_global,
    share_within,
)
from rentmill.operators.summaries import summarise_groups

# Silver columns required by the Gold tables.
GOLD_INPUTS = (
    *SUBURB,
    "property_type",
    "weekly_rent",
    "price_tier",
    "bedrooms",
    "bathrooms",
    "parking_spaces",
    "has_valid_price",
    "has_valid_locality",
    "_ingested_at",
)

TIER_SHARES = {
    "pct_budget": "Budget",
    "pct_mid_range": "Mid-Range",
    "pct_premium": "Premium",
    "pct_luxury": "Luxury",
}
_RENT_COLUMNS = (
    "avg_weekly_rent",
    "median_weekly_rent",
    "min_weekly_rent",
    "max_weekly_rent",
)

SUBURB_COLUMNS = (
    "locality",
    "suburb",
    "state",
    "total_listings",
    *_RENT_COLUMNS,
    "stddev_weekly_rent",
    "avg_annual_rent",
    "property_type_count",
    "dominant_property_type",
    "avg_bedrooms",
    "avg_bathrooms",
    *TIER_SHARES,
    "market_signal",
    "last_ingested_at",
    "rent_rank_in_state",
)
PROPERTY_TYPE_COLUMNS = (
    "property_type",
    "state",
    "total_listings",
    *_RENT_COLUMNS,
    "avg_annual_rent",
    "avg_bedrooms",
    "avg_bathrooms",
    "avg_parking",
    "avg_rent_per_bedroom",
    "pct_of_state_market",
    "last_ingested_at",
    "rent_rank_in_state",
)
STATE_COLUMNS = (
    "state",
    "total_listings",
    "unique_localities",
    "property_types_available",
    *_RENT_COLUMNS,
    "avg_annual_rent",
    "pct_affordable_under_500",
    "pct_luxury_over_1200",
    "avg_bedrooms",
    "avg_bathrooms",
    "dominant_property_type",
    "sample_locality",
    "last_ingested_at",
    "national_rent_rank",
    "pct_of_national_market",
)


def build_headline_aggregates() -> list[Column]:
    """Return aggregate expressions for the listing count and rounded mean weekly rent."""
    return [
        count("*").alias("total_listings"),
        aggregates.rounded_mean(col("weekly_rent"), 2).alias("avg_weekly_rent"),
    ]


def aggregate_market_signal() -> Column:
    """Return an aggregate expression for the market signal of rows with a valid price."""
    return market_signal(count("*"), F.sum("weekly_rent") / count("*")).alias(
        "market_signal"
    )


def compute_suburb_measures(silver: DataFrame) -> DataFrame:
    """Compute all suburb summary columns except the rank, which depends on other suburbs."""
    valid_df = filter_valid(silver, "has_valid_price", "has_valid_locality")
    measures = [
        stddev_samp("weekly_rent").alias("rough_stddev"),
        *aggregates.category_shares(col("price_tier"), TIER_SHARES),
    ]
    listing_count = col("total_listings")
    total_rent = col("total_rent")
    stddev = rounded_stddev(
        listing_count, total_rent, col("squared_rents"), col("rough_stddev")
    )
    derived_columns = {
        "suburb": col("locality"),
        "stddev_weekly_rent": stddev,
        "market_signal": market_signal(listing_count, total_rent / listing_count),
        "property_type_count": col("property_type.distinct"),
        "dominant_property_type": col("property_type.commonest"),
    }
    summary_df = _summarise(valid_df, SUBURB, measures, "property_type")
    return summary_df.withColumns(derived_columns).select(*SUBURB_COLUMNS[:-1])


def rank_suburbs(measures_df: DataFrame) -> DataFrame:
    """Add each suburb's rank within its state by rounded mean rent."""
    ranked_df = rank_within(
        measures_df, ["state"], "avg_weekly_rent", "rent_rank_in_state"
    )
    return ranked_df.select(*SUBURB_COLUMNS)


def suburb_summary(silver: DataFrame) -> DataFrame:
    """Compute rent statistics, property mix, tier shares, market signal and rank per suburb."""
    return rank_suburbs(compute_suburb_measures(silver))


def property_type_summary(silver: DataFrame) -> DataFrame:
    """Compute rent, size, rent per bedroom, market share and rank by property type and state."""
    group_keys = ("property_type", "state")
    valid_df = filter_not_null(filter_valid(silver, "has_valid_price"), "property_type")
    rent_per_bedroom = aggregates.mean_ratio(col("weekly_rent"), col("bedrooms"))
    measures = [
        aggregates.rounded_mean(col("parking_spaces"), 1).alias("avg_parking"),
        rent_per_bedroom.alias("avg_rent_per_bedroom"),
    ]
    return (
        _summarise(valid_df, group_keys, measures)
        .transform(share_within, ["state"], "total_listings", "pct_of_state_market")
        .transform(rank_within, ["state"], "avg_weekly_rent", "rent_rank_in_state")
        .select(*PROPERTY_TYPE_COLUMNS)
    )


def filter_rows_with_state(silver: DataFrame) -> DataFrame:
    """Filter to the national market: rows with a valid price and locality and a non-blank state."""
    return filter_non_blank(
        filter_valid(silver, "has_valid_price", "has_valid_locality"), "state"
    )


def state_summary(silver: DataFrame) -> DataFrame:
    """Compute supply, rents, affordability, property mix, rank and market share per state."""
    rent = col("weekly_rent")
    measures = [
        aggregates.threshold_share(rent < AFFORDABLE_BELOW).alias(
            "pct_affordable_under_500"
        ),
        aggregates.threshold_share(rent > LUXURY_ABOVE).alias("pct_luxury_over_1200"),
    ]
    derived_columns = {
        "unique_localities": col("locality.distinct"),
        "sample_locality": col("locality.last"),
        "property_types_available": col("property_type.distinct"),
        "dominant_property_type": col("property_type.commonest"),
    }
    return (
        _summarise(
            filter_rows_with_state(silver),
            ["state"],
            measures,
            "property_type",
            "locality",
        )
        .withColumns(derived_columns)
        .transform(rank_global, "avg_weekly_rent", "national_rent_rank")
        .transform(share_global, "total_listings", "pct_of_national_market")
        .select(*STATE_COLUMNS)
    )


def build_state_leaderboard(states_df: DataFrame) -> DataFrame:
    """Rank states by descending mean rent, given any state summary with the headline aggregates."""
    headline_df = states_df.select("state", "avg_weekly_rent", "total_listings")
    ranked_df = rank_global(headline_df, "avg_weekly_rent", "national_rent_rank")
    return ranked_df.orderBy("national_rent_rank", "state")


@cache
def _build_common_measures() -> tuple[Column, ...]:
    return (
        count("*").alias("total_listings"),
        *aggregates.min_max("weekly_rent"),
        aggregates.rounded_mean(col("bedrooms"), 1).alias("avg_bedrooms"),
        aggregates.rounded_mean(col("bathrooms"), 1).alias("avg_bathrooms"),
        aggregates.latest_timestamp(col("_ingested_at")).alias("last_ingested_at"),
    )


def _summarise(
    df: DataFrame,
    group_keys: Sequence[str],
    measures: Sequence[Column],
    *category_cols: str
) -> DataFrame:
    rent = col("value")
    occurrences = col("occurrences")
    squares = try_multiply(squared_millionths(rent), occurrences)
    rent_sums = [
        F.sum(rent * occurrences).cast("decimal(28,6)").alias("total_rent"),
        when(count(squares) == count(rent), try_sum(squares)).alias("squared_rents"),
    ]
    df = df.select(*GOLD_INPUTS)
    measures = [*_build_common_measures(), *measures]
    summary_df = summarise_groups(
        df, group_keys, "weekly_rent", measures, category_cols, rent_sums
    )
    return summary_df.withColumns(_build_rent_columns())


@cache
def _build_rent_columns() -> dict[str, Column]:
    listing_count = col("total_listings")
    total_rent = col("total_rent")
    return {
        "avg_weekly_rent": rounded_ratio(total_rent, listing_count, 2),
        "avg_annual_rent": rounded_ratio(
            total_rent * aggregates.WEEKS_PER_YEAR, listing_count, 2
        ),
        "median_weekly_rent": round_half_up(col("median"), 2),
    }
