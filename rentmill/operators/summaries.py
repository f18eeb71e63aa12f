"""Per-group aggregates, exact medians and category statistics from a single pass over the input.

Each row is counted in several grouping sets at once: by group, by value, by value bin and by each
category. Everything else is derived from those counts. Only a group's per-bin totals and the values
in its median bins are shuffled to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    struct,
    when,
)

from rentmill.operators.distribution import assign_value_bin
from rentmill.operators.joins import join_on
from rentmill.workspace import snapshot

# Grouping set IDs. Category grouping sets are numbered from 0.
WHOLE, BAND, VALUE = -3, -2, -1

# Finds the bins that hold the lower and upper median values, and the row count in lower bins.
_MEDIAN_BINS_SQL = """
    aggregate(
        array_sort(bands),
        named_struct('seen', 0L, 'below', 0L, 'low', 0L, 'high', 0L),
        (so_far, next) -> named_struct(
            'seen', so_far.seen + next.occurrences,
            'below', if(so_far.seen <= (size - 1) DIV 2, so_far.seen, so_far.below),
            'low', if(so_far.seen <= (size - 1) DIV 2, next.band, so_far.low),
            'high', if(so_far.seen <= size DIV 2, next.band, so_far.high)
        )
    )
"""


def summarise_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    measures: Sequence[Column],
    category_cols: Sequence[str] = (),
    value_measures: Sequence[Column] = (),
) -> DataFrame:
    """Compute the ``measures`` aggregates and the ``median`` of ``value_col`` for each group.

    ``value_col`` must not contain nulls. ``value_measures`` are aggregates over each distinct
    ``value`` and its ``occurrences``. Use them for high-precision decimals, which are too slow to
    sum row by row.

    Each of ``category_cols`` produces a struct of the same name that summarises its non-null
    values: the ``distinct`` count, the mode as ``commonest`` (ties resolve to the smallest value)
    and the maximum as ``last``.
    """
    cells_df = snapshot(
        count_grouping_set_cells(df, keys, value_col, measures, category_cols)
    )
    grouping_set = col("facet")
    occurrences = col("occurrences")
    category_aggs = [
        _summarise_category(index).alias(name)
        for index, name in enumerate(category_cols)
    ]
    groups_df = (
        cells_df.groupBy(*keys)
        .agg(
            any_value("measures", True).alias("measures"),
            struct(*value_measures, *category_aggs).alias("derived"),
            F.sum(when(grouping_set == WHOLE, occurrences)).alias("size"),
            collect_list(when(grouping_set == BAND, struct("band", occurrences))).alias(
                "bands"
            ),
        )
        .withColumn("middle", expr(_MEDIAN_BINS_SQL))
        .withColumn("band", explode(array_distinct(array("middle.low", "middle.high"))))
        .drop("bands")
    )
    histogram_df = cells_df.where(grouping_set == VALUE).select(
        *keys, "band", "value", occurrences
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("value")
    lower, upper = (
        f"min(if(through > {size_sql} DIV 2, value, NULL))"
        for size_sql in ("(size - 1)", "size")
    )
    return (
        join_on(histogram_df, groups_df, [*keys, "band"])
        .withColumn(
            "through", col("middle.below") + F.sum(occurrences).over(cumulative_window)
        )
        .groupBy(*keys)
        .agg(
            expr(f"({lower} + {upper}) * 0.5 AS median"),
            *(any_value(name).alias(name) for name in ("measures", "derived")),
        )
        .select(*keys, "measures.*", "derived.*", "median")
    )


def count_grouping_set_cells(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    measures: Sequence[Column],
    category_cols: Sequence[str] = (),
) -> DataFrame:
    """Count ``occurrences`` per cell of each grouping set, and compute group-level ``measures``."""
    grouping_set = col("facet")
    labels = array(*category_cols).cast("array<string>")
    exploded_df = df.withColumn(
        "facet", explode(lit(list(range(WHOLE, len(category_cols)))))
    )
    return (
        exploded_df.select(
            *keys,
            grouping_set,
            when(
                grouping_set.isin(BAND, VALUE), assign_value_bin(col(value_col))
            ).alias("band"),
            when(grouping_set == VALUE, col(value_col)).alias("value"),
            when(grouping_set >= 0, get(labels, grouping_set)).alias("label"),
            # Null out measure inputs in the other grouping sets, as nulls are cheap to aggregate.
            *(
                when(grouping_set == WHOLE, col(c)).alias(c)
                for c in df.columns
                if c not in keys
            ),
        )
        .groupBy(*keys, "facet", "band", "value", "label")
        .agg(
            count("*").alias("occurrences"),
            when(grouping_set == WHOLE, struct(*measures)).alias("measures"),
        )
    )


def _summarise_category(grouping_set_id: int) -> Column:
    label = when(col("facet") == grouping_set_id, col("label"))
    mode_sort_key = when(label.isNotNull(), struct(-col("occurrences"), "label"))
    return struct(
        count(label).alias("distinct"),
        F.min(mode_sort_key)["label"].alias("commonest"),
        F.max(label).alias("last"),
    )
