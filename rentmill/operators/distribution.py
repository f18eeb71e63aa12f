"""Exact quantiles and cumulative counts for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory, and a plain
cumulative window sorts the whole group in one task. This module first counts rows per value, then
assigns the values to narrow bins. Only a group's per-bin totals are shuffled to a single task, and
a few thousand bins cover the full range of amounts. Values are sorted only within their bin.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, when

from rentmill.operators.grouping import count_by_group

# Bin width is about 1/64 of the value's magnitude, e.g. $9 at a rent of $600.
BIN_RESOLUTION = 64


def assign_value_bin(value: Column, resolution: int = BIN_RESOLUTION) -> Column:
    """Return a log-scale bin index that is non-decreasing in ``value``."""
    double_value = value.cast("double")
    return floor(signum(double_value) * log1p(F.abs(double_value)) * resolution)


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``occurrences`` of each non-null value in each group."""
    return count_by_group(df, [*keys, value_col], "occurrences").where(
        col(value_col).isNotNull()
    )


def add_cumulative_counts(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_cols: Sequence[str] = ("occurrences",),
) -> DataFrame:
    """Add the cumulative sum ``<count>_through`` and group total ``<count>_total`` to a histogram.

    Each bin gets a temporary offset row with a null value, which sorts first and holds the summed
    counts of all lower bins.
    """
    binned_df = histogram_df.withColumn("_band", assign_value_bin(col(value_col)))
    group_window = Window.partitionBy(*keys).orderBy("_band")
    lower_bins_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bins_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        binned_df.groupBy(*keys, "_band")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            *keys,
            "_band",
            *(
                F.sum(name).over(all_bins_window).alias(f"{name}_total")
                for name in count_cols
            ),
            *(F.sum(name).over(lower_bins_window).alias(name) for name in count_cols),
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_counts = {
        f"{name}_through": F.sum(name).over(cumulative_window) for name in count_cols
    }
    totals = {
        f"{name}_total": F.max(f"{name}_total").over(cumulative_window)
        for name in count_cols
    }
    return (
        binned_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(cumulative_counts | totals)
        .where(col(value_col).isNotNull())
        .drop("_band")
    )


def interpolate_quantile(
    value_col: str, probability: float, count_col: str = "occurrences"
) -> Column:
    """Build a quantile aggregate over the output of ``add_cumulative_counts``.

    The quantile is the value at position ``probability * (n - 1)``, linearly interpolated between
    adjacent values. Decimals stay exact.
    """
    position = (col(f"{count_col}_total") - 1) * Decimal(str(probability))
    cumulative_count = when(col(count_col) > 0, col(f"{count_col}_through"))
    lower = F.min(when(cumulative_count > floor(position), col(value_col)))
    upper = F.min(when(cumulative_count > ceil(position), col(value_col)))
    return lower + (upper - lower) * (F.max(position) % 1).cast("decimal(7,6)")


def compute_histogram_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate a histogram to one row per group with the named quantiles and ``extra_aggs``."""
    quantiles = [
        interpolate_quantile(value_col, p).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        add_cumulative_counts(histogram_df, keys, value_col)
        .groupBy(*keys)
        .agg(*extra_aggs, *quantiles)
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    count_as: str | None = None,
) -> DataFrame:
    """Compute the named quantiles of each group that has a non-null value.

    If ``count_as`` is set, the number of non-null values is added under that name.
    """
    extra_aggs = [F.sum("occurrences").alias(count_as)] if count_as else []
    return compute_histogram_quantiles(
        build_histogram(df, keys, value_col),
        keys,
        value_col,
        probabilities,
        *extra_aggs,
    )


def compute_exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    count_as: str | None = None,
) -> DataFrame:
    """Compute the exact, unrounded median of each group that has a non-null value."""
    return compute_exact_quantiles(df, keys, value_col, {output_col: 0.5}, count_as)
