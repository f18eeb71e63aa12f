"""Median rent forecasts by state, using a regularised trend fitted to the monthly medians."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    exp,
    explode,
    least,
    lit,
    log,
    months_between,
    try_divide,
)

from rentmill.functions.calendar import utc_month
from rentmill.models import training
from rentmill.operators.columns import decimals_to_doubles
from rentmill.operators.distribution import compute_exact_median
from rentmill.plans.gold import filter_rows_with_state
from rentmill.plans.silver import read_silver
from rentmill.sources.warehouse import Warehouse
from rentmill.workspace import snapshot

# A month's weight is its listing count, decayed by this factor per month of age, up to ten years.
MONTHLY_DECAY = 0.85
DECAY_MONTHS = 120

# Ridge penalty on the slope: the squared ratio of the noise in one log rent (0.7) to a plausible
# monthly drift (0.5%). It shrinks the trend of a sparse or short history, but not of a large one.
TREND_PENALTY = 20_000


def forecast_medians(
    priced_listings: DataFrame, cutoff: datetime, horizon_months: int = 3
) -> DataFrame:
    """Return forecast and actual medians by state and month, starting at the ``cutoff`` month.

    Fits a weighted linear trend to the log medians of the preceding months.
    """
    with_month = priced_listings.withColumn(
        "forecast_month", utc_month(col("_ingested_at"))
    )
    keys = ["state", "forecast_month"]
    monthly_medians = snapshot(
        decimals_to_doubles(
            compute_exact_median(
                with_month, keys, "weekly_rent", "actual_median", "listings"
            )
        )
    )

    first_month = utc_month(lit(cutoff))
    offset = F.round(months_between("forecast_month", first_month))
    log_median = log("actual_median")
    weight = col("listings") * F.pow(
        lit(MONTHLY_DECAY), least(-offset, lit(DECAY_MONTHS))
    )

    def weighted_avg(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    slope = (
        weighted_avg(offset * log_median)
        - weighted_avg(offset) * weighted_avg(log_median)
    ) / (
        weighted_avg(offset * offset)
        - weighted_avg(offset) * weighted_avg(offset)
        + TREND_PENALTY / F.sum(weight)
    )
    forecasts = (
        monthly_medians.where(offset < 0)
        .groupBy("state")
        .agg(
            slope.alias("slope"),
            (weighted_avg(log_median) - slope * weighted_avg(offset)).alias("start"),
        )
        .withColumn("ahead", explode(lit(list(range(horizon_months)))))
        .select(
            "state",
            add_months(first_month, "ahead").alias("forecast_month"),
            exp(col("start") + col("slope") * col("ahead")).alias("forecast_median"),
        )
    )
    return (
        forecasts.join(monthly_medians, keys, "left")
        .fillna(0, ["listings"])
        .select(*keys, "listings", "actual_median", "forecast_median")
    )


def compute_forecast_error(forecasts: DataFrame) -> DataFrame:
    """Compute unweighted and listing-weighted mean relative error over months with listings."""
    error = F.abs(col("forecast_median") / col("actual_median") - 1)
    weighted_error = try_divide(F.sum(error * col("listings")), F.sum("listings"))
    return forecasts.agg(
        count(error).alias("checked_months"),
        avg(error).alias("mean_relative_error"),
        weighted_error.alias("weighted_relative_error"),
    )


def state_rent_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = training.DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast each state's median rent three months ahead and compare it with the actuals."""
    forecasts = forecast_medians(
        filter_rows_with_state(read_silver(spark, data_dir)), cutoff
    )
    warehouse = Warehouse(spark, warehouse_dir)
    training.report_model_metrics(
        compute_forecast_error(forecasts), warehouse, "rent_forecast"
    )
    return forecasts
