"""Classification of rents into price tiers and suburbs into market signals."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when

# Price tiers in ascending order, and the weekly rent boundaries between them.
PRICE_TIERS = ("Budget", "Mid-Range", "Premium", "Luxury")
TIER_BOUNDS = (400, 700, 1200)
UNKNOWN_TIER = "Unknown"

# Exclusive weekly rent thresholds for classifying a listing as affordable or luxury.
AFFORDABLE_BELOW = 500
LUXURY_ABOVE = 1200

# Market signals, the minimum listing count for each demand level, and the minimum mean rent for a
# premium market.
MARKET_SIGNALS = (
    "High Demand - Premium",
    "High Demand - Affordable",
    "Moderate Demand - Premium",
    "Moderate Demand - Affordable",
    "Low Demand",
    "Sparse Market",
)
HIGH_DEMAND_LISTINGS = 50
MODERATE_DEMAND_LISTINGS = 20
LOW_DEMAND_LISTINGS = 5
PREMIUM_MEAN_RENT = 600


def price_tier(
    rent: Column,
    bounds: Sequence[int] = TIER_BOUNDS,
    labels: Sequence[str] = PRICE_TIERS,
) -> Column:
    """Bucket a rent into a price tier. Lower bounds are inclusive; null maps to ``Unknown``."""
    tier = when(rent.isNull(), UNKNOWN_TIER)
    for bound, label in zip(bounds, labels[:-1], strict=True):
        tier = tier.when(rent < bound, label)
    return tier.otherwise(labels[-1])


def market_signal(listing_count: Column, mean_rent: Column) -> Column:
    """Classify a market's demand and price level from its listing count and unrounded mean rent."""
    price_level = when(mean_rent >= PREMIUM_MEAN_RENT, "Premium").otherwise(
        "Affordable"
    )
    demand = when(listing_count >= HIGH_DEMAND_LISTINGS, "High Demand").otherwise(
        "Moderate Demand"
    )
    return (
        when(listing_count < LOW_DEMAND_LISTINGS, "Sparse Market")
        .when(listing_count < MODERATE_DEMAND_LISTINGS, "Low Demand")
        .otherwise(concat_ws(" - ", demand, price_level))
    )
