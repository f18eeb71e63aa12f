"""Sigma clipping: iteratively remove each group's outliers until none remain.

Clipping only removes values from a group's tails, so Spark aggregates each group to its power sums
and its lowest and highest distinct values, and the passes run on that small summary. If clipping
goes beyond the summarised tails, Spark filters the group and summarises it again. Integer
arithmetic is used throughout, because a value exactly on the threshold must be retained.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import reduce
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count,
    count_if,
    lit,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rentmill.operators.distribution import build_histogram
from rentmill.operators.joins import join_on
from rentmill.operators.ranking import top_n_per_group
from rentmill.workspace import snapshot_with_metrics, snapshot

_FIXED_POINT_SCALE = 1_000_000
_CLIP_RESULT_SCHEMA = (
    "is_final boolean, low bigint, high bigint, kept bigint, mean double"
)


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: int = 3,
    tail_size: int = 1000,
) -> DataFrame:
    """Return per-group ``total`` and ``kept`` counts and post-clip ``mean``, ``low`` and ``high``.

    Each pass removes the values strictly more than ``sigmas`` sample standard deviations from the
    mean of the remaining values. Values must be non-negative decimals with up to six places.
    ``tail_size`` sets the size of the summaries and has no effect on the result.
    """
    scaled_value = (col(value_col) * _FIXED_POINT_SCALE).cast("bigint").alias("units")
    histogram = snapshot(build_histogram(df.select(*keys, scaled_value), keys, "units"))
    totals = histogram.groupBy(*keys).agg(F.sum("occurrences").alias("total"))
    converged_dfs = []
    while True:
        clipped = _summarise_histogram(histogram, keys, tail_size).withColumn(
            "outcome", _run_clipping_passes(sigmas)
        )
        results, metrics = snapshot_with_metrics(
            clipped.select(*keys, "outcome.*"), unfinished=count_if(~col("is_final"))
        )
        converged_dfs.append(results.where("is_final"))
        if not metrics["unfinished"]:
            break
        unconverged_df = join_on(histogram, results.where(~col("is_final")), keys)
        within_bounds = col("units").between(col("low"), col("high"))
        histogram = snapshot(
            unconverged_df.where(within_bounds).select(*histogram.columns)
        )
    return join_on(totals, reduce(DataFrame.union, converged_dfs), keys).select(
        *keys,
        "total",
        "kept",
        (col("mean") / _FIXED_POINT_SCALE).alias("mean"),
        *(
            (col(bound).cast("decimal(19,0)") / _FIXED_POINT_SCALE).alias(bound)
            for bound in ("low", "high")
        ),
    )


def _summarise_histogram(
    histogram: DataFrame, keys: Sequence[str], tail_size: int
) -> DataFrame:
    tail_dfs = [
        top_n_per_group(histogram, keys, [order], tail_size)
        for order in ("units", "-units")
    ]
    sorted_bins = sort_array(collect_set(struct("units", "occurrences")))
    tails = DataFrame.union(*tail_dfs).groupBy(*keys).agg(sorted_bins.alias("tails"))
    # A sum of squares can overflow 38 digits, so a value's two 30-bit halves are summed separately.
    weight = col("occurrences").cast("decimal(19,0)")
    high_bits = shiftright("units", 30)
    low_bits = col("units").bitwiseAND(2**30 - 1)
    terms = (
        lit(1),
        col("units"),
        high_bits * high_bits,
        high_bits * low_bits,
        low_bits * low_bits,
    )
    power_sums = histogram.groupBy(*keys).agg(
        count("*").alias("distinct_values"),
        array(*(F.sum(weight * term) for term in terms)).alias("sums"),
    )
    return join_on(power_sums, tails, keys)


def _run_clipping_passes(sigmas: int) -> Column:
    """Clip as far as a summary allows, returning the final result or bounds for Spark to apply."""

    def clip_group(
        values: list, counts: list, num_distinct: int, power_sums: list
    ) -> tuple:
        n, total, high_squares, cross_products, low_squares = map(int, power_sums)
        sum_squares = (high_squares << 60) + (cross_products << 31) + low_squares
        start = 0
        end = len(values)
        middle = len(values) // 2
        while n > 1:
            # A value x is retained if |n * x - total| <= threshold.
            threshold = isqrt(sigmas**2 * n * (n * sum_squares - total**2) // (n - 1))
            low = max(values[start], -((threshold - total) // n))
            high = min(values[end - 1], (total + threshold) // n)
            exceeds_tail = low > values[middle - 1] or high < values[middle]
            if exceeds_tail and len(values) < num_distinct:
                return False, low, high, None, None
            new_start = bisect_left(values, low)
            new_end = bisect_right(values, high)
            if (new_start, new_end) == (start, end):
                break
            for i in (*range(start, new_start), *range(new_end, end)):
                n -= counts[i]
                total -= counts[i] * values[i]
                sum_squares -= counts[i] * values[i] ** 2
            start, end = new_start, new_end
        return True, values[start], values[end - 1], n, total / n

    result_schema = StructType.fromDDL(_CLIP_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def clip(*summaries: pa.Array) -> pa.Array:
        return pa.array(
            map(clip_group, *(column.to_pylist() for column in summaries)), arrow_type
        )

    return clip("tails.units", "tails.occurrences", "distinct_values", "sums")
