"""Rankings of states and suburbs by rent, and of agencies by market share."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, upper, when

from rentmill.functions.labels import LOW_DEMAND_LISTINGS
from rentmill.history.current import read_current
from rentmill.listing import SUBURB
from rentmill.operators.columns import decimals_to_doubles
from rentmill.operators.filters import filter_filled
from rentmill.operators.grouping import count_by_group
from rentmill.operators.ranking import rank_within, top_n_per_group
from rentmill.plans.gold import (
    build_state_leaderboard,
    filter_rows_with_state,
    aggregate_market_signal,
    build_headline_aggregates,
)
from rentmill.plans.silver import read_silver


def state_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer which states are the most expensive to rent in."""
    df = filter_rows_with_state(read_silver(spark, data_dir))
    return decimals_to_doubles(
        build_state_leaderboard(df.groupBy("state").agg(*build_headline_aggregates()))
    )


def select_top_and_bottom_suburbs(suburbs: DataFrame, n: int = 10) -> DataFrame:
    """Return each state's top and bottom ``n`` suburbs by mean rent, excluding low-volume ones."""
    rent = col("avg_weekly_rent")
    candidates = (
        suburbs.where(col("total_listings") >= LOW_DEMAND_LISTINGS)
        .withColumn("list_name", explode(lit(["dearest", "cheapest"])))
        .withColumn(
            "standing", when(col("list_name") == "dearest", -rent).otherwise(rent)
        )
    )
    order_by = ["standing", "-total_listings", "locality"]
    return top_n_per_group(candidates, ["state", "list_name"], order_by, n).select(
        "state",
        "list_name",
        "place",
        "locality",
        "total_listings",
        rent,
        "market_signal",
    )


def top_suburbs_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive and ten cheapest suburbs in each state."""
    df = filter_rows_with_state(read_silver(spark, data_dir))
    suburbs = df.groupBy(*SUBURB).agg(
        *build_headline_aggregates(), aggregate_market_signal()
    )
    return decimals_to_doubles(select_top_and_bottom_suburbs(suburbs))


def with_agency(listings: DataFrame) -> DataFrame:
    """Filter to listings with an agency name and add the uppercased name as ``agency``."""
    return filter_filled(listings, "agency_name").withColumn(
        "agency", upper("agency_name")
    )


def compute_agency_shares(listings: DataFrame) -> DataFrame:
    """Compute agency market shares, ranks and the Herfindahl-Hirschman index per suburb."""
    count = col("listings").cast("double")
    suburb_window = Window.partitionBy(*SUBURB)
    total = F.sum(count).over(suburb_window)
    agency_counts = count_by_group(with_agency(listings), [*SUBURB, "agency"])
    return rank_within(agency_counts, SUBURB, "listings", "share_rank").select(
        *SUBURB,
        "agency",
        "listings",
        (count / total).alias("market_share"),
        "share_rank",
        (F.sum(count * count).over(suburb_window) / (total * total)).alias(
            "concentration"
        ),
    )


def agency_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agency's share and rank per suburb, with the suburb's market concentration."""
    return compute_agency_shares(read_current(spark, data_dir, *SUBURB, "agency_name"))
