"""Aggregate expressions with fixed-size state, which Spark partially aggregates before the shuffle.

Medians, modes and distinct counts need more state, so they are implemented as DataFrame operators
in ``rentmill.operators.distribution`` and ``rentmill.operators.grouping``.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, stddev_samp, try_sum, when

from rentmill.functions.rounding import (
    percentage,
    round_half_up,
    rounded_ratio,
    rounded_stddev,
    squared_millionths,
)

WEEKS_PER_YEAR = 52


def rounded_mean(value: Column, scale: int) -> Column:
    """Return the exactly rounded mean of non-null integers or decimals; null if there are none."""
    return rounded_ratio(F.sum(value), count(value), scale)


def annualized_mean(value: Column, periods: int = WEEKS_PER_YEAR) -> Column:
    """Multiply the unrounded mean by ``periods``, then round to cents."""
    return rounded_ratio(F.sum(value) * periods, count(value), 2)


def min_max(column: str) -> tuple[Column, Column]:
    """Return the unrounded minimum and maximum as ``min_<column>`` and ``max_<column>``."""
    return F.min(column).alias(f"min_{column}"), F.max(column).alias(f"max_{column}")


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation, exactly rounded to two places; null for one value."""
    sum_squares = try_sum(squared_millionths(value))
    return rounded_stddev(count(value), F.sum(value), sum_squares, stddev_samp(value))


def threshold_share(condition: Column) -> Column:
    """Return the percentage of rows in the group that satisfy ``condition``."""
    return percentage(count_if(condition), count("*"))


def category_shares(category: Column, labels: Mapping[str, str]) -> list[Column]:
    """Return a percentage column for each entry in ``labels``, which maps output name to label.

    Percentages are rounded independently, so they may not sum to 100.
    """
    return [
        threshold_share(category == label).alias(name) for name, label in labels.items()
    ]


def mean_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the mean per-row ratio, to two places, over rows with a positive denominator."""
    return round_half_up(avg(when(denominator > 0, numerator / denominator)), 2)


def max_text(text: Column) -> Column:
    """Return the maximum string in code point order."""
    return F.max(text)


def latest_timestamp(instant: Column) -> Column:
    """Return the latest timestamp in the group."""
    return F.max(instant)
