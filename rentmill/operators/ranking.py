"""Ranks, shares and ordering. Nulls sort as the largest value throughout.

Ranks and shares use window functions and are meant for summaries with one row per suburb, type or
state. Each group is processed in a single task, so a group larger than ``max_rows`` raises an
error. To rank raw rows within a group, use ``rentmill.operators.distribution``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    raise_error,
    when,
)

from rentmill.functions.rounding import percentage

MAX_GROUP_ROWS = 50_000_000


def parse_sort_order(keys: Sequence[str]) -> list[Column]:
    """Convert column names to sort expressions. A leading ``-`` means descending."""
    return [
        desc_nulls_first(key[1:]) if key.startswith("-") else asc_nulls_last(key)
        for key in keys
    ]


def sort_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Sort globally using range partitioning. See ``parse_sort_order`` for the key syntax."""
    return df.orderBy(*parse_sort_order(keys))


def rank_within(
    summary: DataFrame,
    keys: Sequence[str],
    by: str,
    name: str,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Rank each group's rows in descending order of ``by``. Ties share a rank and leave gaps."""
    rank_window = Window.partitionBy(*keys).orderBy(desc_nulls_first(by))
    rank = F.rank().over(rank_window).cast("bigint")
    row_number = F.row_number().over(rank_window)
    return summary.withColumn(name, _guard_group_size(rank, row_number, max_rows))


def rank_global(summary: DataFrame, by: str, name: str) -> DataFrame:
    """Rank all rows of a small summary in descending order of ``by``."""
    return rank_within(summary, [], by, name)


def share_within(
    summary: DataFrame,
    keys: Sequence[str],
    of: str,
    name: str,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add each row's ``of`` value as a percentage of its group total."""
    group_window = Window.partitionBy(*keys)
    share = percentage(col(of), F.sum(of).over(group_window))
    return summary.withColumn(
        name, _guard_group_size(share, count("*").over(group_window), max_rows)
    )


def share_global(summary: DataFrame, of: str, name: str) -> DataFrame:
    """Add each row's ``of`` value as a percentage of the grand total of a small summary."""
    return share_within(summary, [], of, name)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    ``order_by`` uses the ``parse_sort_order`` syntax. For ``n`` up to 1,000, Spark applies the
    limit in every task before the shuffle, so this is safe on groups of any size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*parse_sort_order(order_by))
    )
    return df.withColumn(name, row_number).where(col(name) <= n)


def _guard_group_size(value: Column, group_size: Column, max_rows: int) -> Column:
    size_error = raise_error(
        f"Expected a summary of at most {max_rows} rows per group."
    )
    return when(group_size <= max_rows, value).otherwise(size_error)
