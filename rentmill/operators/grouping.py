"""Grouped aggregations that keep at most one row of state per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)


def count_by_group(
    df: DataFrame, keys: Sequence[str | Column], output_col: str = "listings"
) -> DataFrame:
    """Count rows per group. Null keys form their own group."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def summarise_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute ``distinct_values``, ``top_value`` and ``top_rows`` per group, ignoring nulls.

    Ties for the mode resolve to the smallest value. Rows are pre-aggregated by (group, value), so
    a high-cardinality group is distributed across tasks. ``extra_aggs`` are additional aggregates
    over those counts, which are in the ``occurrences`` column.
    """
    value = col(value_col)
    mode_sort_key = when(
        value.isNotNull(), struct((-col("occurrences")).alias("lead"), value)
    )
    return (
        count_by_group(df, [*keys, value_col], "occurrences")
        .groupBy(*keys)
        .agg(
            count(value).alias("distinct_values"),
            F.min(mode_sort_key)[value_col].alias("top_value"),
            coalesce(-F.min(mode_sort_key)["lead"], lit(0)).alias("top_rows"),
            *extra_aggs,
        )
    )


def count_distinct_by_group(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact number of distinct non-null values per group."""
    return summarise_value_counts(df, keys, value_col).select(
        *keys, col("distinct_values").alias(output_col)
    )


def compute_group_mode(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the most frequent non-null value per group. Ties resolve to the smallest value."""
    return summarise_value_counts(df, keys, value_col).select(
        *keys, col("top_value").alias(output_col)
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row of each group when sorted by ``order_by``, with nulls first.

    Uses an aggregation rather than a window, so each task shuffles only one row per key regardless
    of skew. ``extra_aggs`` are additional aggregates over the group.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*non_key_cols), struct(*order_by)).alias("_latest")
    # This is a sort-based aggregation, so a leading hash short-circuits most key comparisons.
    grouped_df = df.groupBy(xxhash64(*keys), *keys).agg(latest, *extra_aggs)
    return grouped_df.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns),
        *grouped_df.columns[len(keys) + 2 :],
    )
