"""Exact means and medians over a trailing window of days, for groups and histories of any size.

Exploding each row into every window that contains it would multiply the data by the window length.
Instead, each day's count per value bin is added to a running sum and subtracted when it expires.
These sums locate the bin that holds each window's median, and only that bin's values are examined.

Dates are split into blocks of the same length as the window. A window spans at most two blocks, so
blocks are processed independently and the cost scales linearly with the length of the history.

Daily counts are compact on disk and in a shuffle, but large once exploded over their windows. The
partition count therefore scales with the number of daily counts, which keeps task size stable.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    inline,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from rentmill.operators.distribution import build_histogram, assign_value_bin
from rentmill.operators.joins import attach
from rentmill.workspace import snapshot_with_metrics

# Wide bins (about 1/16 of the value) balance the cost of finding median bins and scanning them.
BIN_RESOLUTION = 16
# A cell is the row count for one (group, day, value) combination.
CELLS_PER_TASK = 50_000


def compute_rolling_statistics(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, window_days: int
) -> DataFrame:
    """Compute the rolling ``count``, ``mean`` and ``median`` for each group and date with data."""
    bucket_cols = {
        "band": assign_value_bin(col(value_col), BIN_RESOLUTION),
        "block": _assign_date_block(col(date_col), window_days),
    }
    cells_df = build_histogram(df, [*keys, date_col], value_col).withColumns(
        bucket_cols
    )
    cells_df, metrics = snapshot_with_metrics(cells_df, cells=count("*"))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(metrics["cells"] / CELLS_PER_TASK))
    window_cols = ("last_day", "count", "mean", "below")
    windows_by_bin_df = (
        _find_median_bins(
            cells_df, keys, date_col, value_col, window_days, num_partitions
        )
        .withColumn("block", explode(array(col("block") - 1, "block")))
        .repartition(num_partitions, *keys, "block", "band")
        .groupBy(*keys, "block", "band")
        .agg(collect_list(struct(*window_cols)).alias("windows"))
    )

    matching_windows = F.filter(
        "windows",
        lambda w: datediff(w["last_day"], date_col).between(0, window_days - 1),
    )
    cumulative_window = Window.partitionBy("last_day", *keys).orderBy(value_col)
    cumulative_count = F.min("below").over(cumulative_window) + F.sum(
        "occurrences"
    ).over(cumulative_window)
    lower, upper = (
        F.min(when(col("through") > position, col(value_col)))
        for position in _get_median_positions()
    )
    return (
        attach(cells_df, windows_by_bin_df, [*keys, "block", "band"], "left")
        .select(*keys, value_col, "occurrences", inline(matching_windows))
        .repartition(num_partitions, "last_day", *keys)
        .groupBy(*keys, *window_cols, value_col)
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("through", cumulative_count)
        .groupBy(*keys, "last_day", "count", "mean")
        .agg(((lower + upper) / 2).alias("median"))
        .withColumnRenamed("last_day", date_col)
    )


def _assign_date_block(date: Column, window_days: int) -> Column:
    return floor(unix_date(date) / window_days)


def _find_median_bins(
    cells_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    window_days: int,
    num_partitions: int,
) -> DataFrame:
    """Return each window's one or two median bins, with the row count ``below`` each bin."""
    cumulative_window = Window.partitionBy(*keys, "block", "last_day").orderBy("band")
    all_bins_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = col("rows")
    count_below = col("below")
    lower, upper = _get_median_positions()
    return (
        _build_rolling_histograms(
            cells_df, keys, date_col, value_col, window_days, num_partitions
        )
        .withColumns(
            {
                "count": F.sum(row_count).over(all_bins_window),
                "mean": F.sum("total").over(all_bins_window)
                / F.sum(row_count).over(all_bins_window),
                "below": F.sum(row_count).over(cumulative_window) - row_count,
            }
        )
        .where((count_below <= upper) & (count_below + row_count > lower))
    )


def _build_rolling_histograms(
    cells_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    window_days: int,
    num_partitions: int,
) -> DataFrame:
    """Compute ``rows`` and ``total`` per non-empty bin for the window ending on each ``last_day``.

    Each day's totals produce three deltas: an addition in their own block, a carry-over into the
    next block, and a subtraction there when they expire. A bin's running sums are valid from one
    delta until the next.
    """
    date, block = col(date_col), col("block")

    def build_delta(
        target_block: Column, effective_date: Column, sign: int, window_end: Column
    ) -> Column:
        amounts = ((sign * col(name)).alias(name) for name in ("rows", "total"))
        return struct(
            target_block.alias("block"),
            effective_date.alias("since"),
            *amounts,
            window_end.alias(date_col),
        )

    null_date = lit(None).cast("date")
    deltas = array(
        build_delta(block, date, 1, date),
        build_delta(block + 1, date, 1, null_date),
        build_delta(block + 1, date_add(date, window_days), -1, null_date),
    )
    bin_window = Window.partitionBy(*keys, "block", "band").orderBy("since")
    valid_until = coalesce(
        lead("since").over(bin_window), date_add("since", 2 * window_days)
    )
    covered_dates = F.filter(
        "last_days", lambda end: (end >= col("since")) & (end < col("until"))
    )
    return (
        cells_df.repartition(num_partitions, *keys, date_col, "band")
        .groupBy(*keys, "block", date_col, "band")
        .agg(
            F.sum("occurrences").alias("rows"),
            F.sum(col(value_col).cast("double") * col("occurrences")).alias("total"),
        )
        .select(*keys, "band", inline(deltas))
        .repartition(num_partitions, *keys, "block")
        .withColumn(
            "last_days", collect_set(date_col).over(Window.partitionBy(*keys, "block"))
        )
        .withColumns(
            {
                "until": valid_until,
                **{c: F.sum(c).over(bin_window) for c in ("rows", "total")},
            }
        )
        .where(
            (col("rows") > 0)
            & (_assign_date_block(date_sub("until", 1), window_days) >= block)
        )
        .select(
            *keys,
            "block",
            "band",
            "rows",
            "total",
            explode(covered_dates).alias("last_day"),
        )
    )


def _get_median_positions() -> tuple[Column, Column]:
    return floor((col("count") - 1) / 2), floor(col("count") / 2)
