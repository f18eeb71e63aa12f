"""Daily, monthly and quarterly trends in rents and market signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from rentmill.functions.calendar import utc_day, utc_quarter
from rentmill.history.current import read_current_priced
from rentmill.listing import SUBURB
from rentmill.operators.columns import decimals_to_doubles
from rentmill.operators.distribution import compute_exact_median
from rentmill.operators.filters import filter_not_null
from rentmill.operators.ranking import rank_within
from rentmill.operators.sequences import with_period_before
from rentmill.operators.trailing import compute_rolling_statistics
from rentmill.plans.gold import aggregate_market_signal, build_headline_aggregates
from rentmill.plans.silver import read_priced


def compute_monthly_medians(listings: DataFrame) -> DataFrame:
    """Compute median rent and its month-over-month ratio per state, type and listing month."""
    keys = ["state", "property_type"]
    dated_df = filter_not_null(listings, "listed_date").withColumn(
        "listed_month", trunc("listed_date", "month")
    )
    medians = compute_exact_median(
        dated_df,
        [*keys, "listed_month"],
        "weekly_rent",
        "median_weekly_rent",
        count_as="listings",
    )
    return (
        decimals_to_doubles(medians)
        .transform(
            with_period_before,
            keys,
            "listed_month",
            1,
            {"before": "median_weekly_rent"},
        )
        .withColumn("ratio_to_previous", col("median_weekly_rent") / col("before"))
        .drop("before")
    )


def monthly_rent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the median rent by listing month for each state and property type."""
    listings = read_current_priced(
        spark, data_dir, "state", "property_type", "listed_date"
    )
    return compute_monthly_medians(listings)


def compute_rolling_rents(priced_df: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute the trailing mean and median rent per suburb and load date, including that date."""
    dated_df = priced_df.withColumn("load_day", utc_day(col("_ingested_at")))
    return compute_rolling_statistics(
        dated_df, SUBURB, "load_day", "weekly_rent", window_days
    ).withColumnsRenamed(
        {
            "count": "window_listings",
            "mean": "avg_weekly_rent",
            "median": "median_weekly_rent",
        }
    )


def rolling_suburb_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each suburb's trailing 90-day mean and median rent for each of its load dates."""
    return decimals_to_doubles(compute_rolling_rents(read_priced(spark, data_dir)))


def compute_quarterly_signals(priced_df: DataFrame) -> DataFrame:
    """Compute each suburb's quarterly market signal and rent rank, with prior-quarter values."""
    lag_cols = {
        "previous_signal": "market_signal",
        "previous_rank": "rent_rank_in_state",
    }
    return (
        priced_df.groupBy(
            *SUBURB, utc_quarter(col("_ingested_at")).alias("quarter_start")
        )
        .agg(*build_headline_aggregates(), aggregate_market_signal())
        .transform(
            rank_within,
            ["state", "quarter_start"],
            "avg_weekly_rent",
            "rent_rank_in_state",
        )
        .transform(with_period_before, SUBURB, "quarter_start", 3, lag_cols)
        .select(
            *SUBURB,
            "quarter_start",
            "total_listings",
            "avg_weekly_rent",
            "market_signal",
            "previous_signal",
            "rent_rank_in_state",
            "previous_rank",
        )
    )


def market_signal_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarter-over-quarter changes in each suburb's market signal and rank."""
    return decimals_to_doubles(compute_quarterly_signals(read_priced(spark, data_dir)))
