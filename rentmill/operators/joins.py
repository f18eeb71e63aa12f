"""Null-safe joins on group keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)

from rentmill.workspace import snapshot_with_metrics, snapshot

# Bloom filter sizing: keys per 64-bit word, and a cap that keeps it small enough to broadcast.
KEYS_PER_WORD = 3
MAX_FILTER_WORDS = 1 << 21


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``keys``.

    No broadcast hint is applied. If both sides are large, each gets its own exchange, even when it
    has just been grouped by ``keys``. Adaptive query execution needs this plan shape to split a
    skewed partition across tasks.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_, (col(key).eqNullSafe(col(right_keys[key])) for key in keys)
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def join_all(summaries: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left join ``summaries`` on ``keys``. The first determines which groups are returned."""
    return reduce(lambda left, right: join_on(left, right, keys, "left"), summaries)


def attach(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join group-level ``facts`` onto a large table of ``rows``.

    ``facts`` is materialised first, so the planner knows its actual size. Below
    ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast and ``rows`` is not shuffled; above
    the threshold, the skew handling described in ``join_on`` applies.
    """
    return join_on(rows, snapshot(facts), keys, how)


def join_with_bloom_filter(
    rows: DataFrame, facts: DataFrame, join_key: str
) -> DataFrame:
    """Inner join like ``attach``, for a large ``facts`` table that matches few of the ``rows``.

    A Bloom filter drops most unmatched rows before the shuffle. Once the filter reaches its size
    cap the false positive rate rises, but the join result remains exact.
    """
    facts, metrics = snapshot_with_metrics(facts, keys=count("*"))
    num_words = min(metrics["keys"] // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = pmod(xxhash64(join_key), lit(num_words)).alias("_word")
    bitmask = reduce(
        Column.bitwiseOR,
        (hash_to_bitmask(F.hash(join_key, lit(seed))) for seed in range(3)),
    )
    bloom_df = facts.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    candidates_df = rows.select("*", word_index).join(broadcast(bloom_df), "_word")
    candidates_df = candidates_df.where(
        col("_bits").bitwiseAND(bitmask) == bitmask
    ).drop("_word", "_bits")
    return join_on(candidates_df, facts, [join_key])


def hash_to_bitmask(value: Column | str) -> Column:
    """Hash a value to a 64-bit mask with one bit set. Equal values produce the same mask."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash(value), lit(64))
    )
