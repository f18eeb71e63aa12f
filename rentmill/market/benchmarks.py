"""Rent benchmarks from comparable dwellings: suburb affordability and listing rent estimates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    flatten,
    get,
    shiftright,
    sort_array,
    struct,
)

from rentmill.functions.labels import AFFORDABLE_BELOW
from rentmill.history.current import read_current_priced
from rentmill.listing import SEGMENT, SUBURB
from rentmill.operators.columns import decimals_to_doubles
from rentmill.operators.distribution import compute_exact_median
from rentmill.operators.filters import filter_not_null
from rentmill.operators.joins import attach, join_on
from rentmill.operators.ranking import top_n_per_group
from rentmill.workspace import snapshot


def with_relative_rent(listings: DataFrame, peer_keys: Sequence[str]) -> DataFrame:
    """Add ``benchmark`` (peer group median rent) and ``relative_rent`` (rent / benchmark)."""
    listings = snapshot(listings)
    benchmarks = compute_exact_median(listings, peer_keys, "weekly_rent", "benchmark")
    relative_rent = col("weekly_rent").cast("double") / col("benchmark").cast("double")
    return attach(listings, benchmarks, peer_keys).withColumn(
        "relative_rent", relative_rent
    )


def compute_affordability(listings: DataFrame) -> DataFrame:
    """Compare each suburb's rents with the state median for the same bedroom count."""
    rent = col("weekly_rent")
    benchmarked = with_relative_rent(
        listings.select(*SUBURB, "bedrooms", rent), ["state", "bedrooms"]
    )
    shares = benchmarked.groupBy(*SUBURB).agg(
        count("*").alias("listings"),
        (count_if(rent < AFFORDABLE_BELOW) / count("*")).alias("share_under_500"),
        (count_if(rent < col("benchmark")) / count("*")).alias("share_below_benchmark"),
    )
    return join_on(
        shares,
        compute_exact_median(benchmarked, SUBURB, "relative_rent", "relative_rent"),
        SUBURB,
    )


def suburb_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each suburb's affordability against dwellings of the same size in its state."""
    return compute_affordability(
        read_current_priced(spark, data_dir, *SUBURB, "bedrooms")
    )


def estimate_rent_from_comparables(
    listings: DataFrame, n: int = 5, max_age_days: int = 180
) -> DataFrame:
    """Estimate each listing's rent as the median of the ``n`` latest prior listings in its segment.

    Listings with the same segment and date share their comparables, which must be among the ``n``
    latest listings on each of the previous ``n`` dates with data. This avoids a listing-level
    self-join: the window runs over one small array per date, regardless of segment size.
    """
    daily_keys = [*SEGMENT, "listed_date"]
    columns = ["source_url", "row_id", "weekly_rent", *daily_keys]
    listings = snapshot(filter_not_null(listings, *daily_keys).select(*columns))

    candidate = struct("listed_date", "row_id", "weekly_rent", "source_url")
    lookback_window = (
        Window.partitionBy(*SEGMENT).orderBy("listed_date").rowsBetween(-n, -1)
    )
    recent_candidates = F.filter(
        "earlier",
        lambda prior: datediff("listed_date", prior["listed_date"]) <= max_age_days,
    )
    estimates = (
        top_n_per_group(listings, daily_keys, ["-row_id"], n)
        .groupBy(*daily_keys)
        .agg(collect_list(candidate).alias("latest"))
        .withColumn("earlier", flatten(collect_list("latest").over(lookback_window)))
        .withColumn("chosen", F.slice(sort_array(recent_candidates, asc=False), 1, n))
        .select(
            *daily_keys,
            array_size("chosen").alias("comparables"),
            _array_median(col("chosen.weekly_rent")).alias("comparable_rent"),
            get("chosen.source_url", 0).alias("latest_comparable_url"),
        )
    )
    return join_on(listings, estimates, daily_keys).drop("row_id", *daily_keys)


def _array_median(values: Column) -> Column:
    ordered = sort_array(values)
    size = array_size(values)
    return (
        get(ordered, shiftright(size - 1, 1)) + get(ordered, shiftright(size, 1))
    ) / 2


def comparable_rent_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's rent from the five most recent comparable listings before it."""
    listings = read_current_priced(spark, data_dir, *SEGMENT, "listed_date")
    return decimals_to_doubles(estimate_rent_from_comparables(listings))
