"""Mix sources to target weights with weighted fair queueing, using only built-in Spark functions.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its source's cumulative word count, including the document, divided by the source's target share.
Sorting by finish time interleaves the queues so that every prefix of the stream has the target
mix. The stream is then truncated at the word budget.

Neither a single source nor the list of sources has to fit in one task or on the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    xxhash64,
)

from rentmill.llm.running_totals import with_running_totals
from rentmill.llm.text.words import WORD_PATTERN
from rentmill.operators.joins import join_on
from rentmill.workspace import snapshot_with_metrics, materialize_result, snapshot

DOCUMENT_KEY = ("doc_id", "source", "text_hash")


@dataclass(frozen=True)
class Mix:
    """A weighted mixture sampled from ``docs``.

    ``sizes`` has one row per input row and ``targets`` one per source. ``stream`` has one row per
    sampled copy of a document, with its ``epoch``, ``finish_time`` and 1-based ``position``.
    """

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    stream: DataFrame

    def report(self) -> DataFrame:
        """Report each input row's ``size``, source size and ``target``, and words ``taken``."""
        copy_counts = self.stream.groupBy("row").agg(count("*").alias("copies"))
        sizes_with_copies = self.sizes.join(copy_counts, "row", "left").fillna(
            0, ["copies"]
        )
        sampled_words = (col("size") * col("copies")).alias("taken")
        return join_on(sizes_with_copies, self.targets, ["source"]).select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def documents(self, position: str | None = None) -> DataFrame:
        """Return the input rows unchanged, once for each time they were sampled.

        If given, ``position`` names a column to add or overwrite with the row's stream position.
        Rows with the same id, source and text are treated as interchangeable.
        """
        keyed_docs = self.docs.select(
            *_document_key_columns(), struct("*").alias("document")
        )
        sampled_docs = join_on(
            self.stream, keyed_docs.dropDuplicates(list(DOCUMENT_KEY)), DOCUMENT_KEY
        )
        document = col("document")
        output_struct = (
            document.withField(position, col("position")) if position else document
        )
        return sampled_docs.select(output_struct.alias("document")).select("document.*")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = snapshot(docs.select("source").distinct())
    ranked_sources = with_running_totals(
        sources, [asc_nulls_last("source")], {"number": lit(1)}
    )
    index = ((col("number") - 1) % len(weight_cycle)).cast("int")
    return ranked_sources.select(
        "source", get(lit(list(map(float, weight_cycle))), index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> Mix:
    """Sample whole documents by source weight, up to ``budget_ratio`` times the input word count.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``weights`` has ``source`` and ``weight``. Each
    source's target is capped at ``max_epochs`` times its size, and the excess is redistributed by
    weight. Sources without a positive weight are excluded; duplicate weight entries are summed.

    Null is a valid source and id, and null text counts as zero words. Duplicate rows are counted
    separately, finish time ties are broken by source, and other columns are ignored. Empty input
    produces an empty mix. The result is deterministic for a ``seed``, regardless of partitioning.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    sizes, metrics = snapshot_with_metrics(
        docs.select(
            *_document_key_columns(),
            word_count.alias("size"),
            monotonically_increasing_id().alias("row")
        ),
        words=F.sum("size"),
    )
    budget = budget_ratio * (metrics["words"] or 0)
    spark = docs.sparkSession
    targets = materialize_result(
        spark, lambda: _compute_source_targets(sizes, weights, budget, max_epochs)
    )
    stream = materialize_result(
        spark, lambda: _interleave_sources(sizes, targets, budget, max_epochs, seed)
    )
    return Mix(docs, sizes, targets, stream)


def _document_key_columns() -> list[Column]:
    text_hash = xxhash64("text", isnull("text"))
    return [col("doc_id"), col("source"), text_hash.alias("text_hash")]


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count, proportional to weight and capped at capacity.

    Uses water-filling: sources saturate in order of capacity per unit weight. Each source gives a
    candidate level (words per unit weight) by assuming that only the preceding sources are
    saturated. The true level is the maximum of these candidates.
    """
    weight = col("weight")
    capacity = max_epochs * col("source_size")
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, metrics = snapshot_with_metrics(
        join_on(sources, source_weights, ["source"], "left").withColumns(
            {
                "weight": greatest(weight, lit(0.0)),
                "queue": monotonically_increasing_id(),
            }
        ),
        weight=F.sum(weight),
    )
    running_totals = with_running_totals(
        sources.where(weight > 0),
        [capacity / weight, "source"],
        {"dry_words": capacity, "dry_weight": weight},
    )
    remaining_words = budget - (col("dry_words") - capacity)
    remaining_weight = greatest(
        (metrics["weight"] or 0) - (col("dry_weight") - weight), weight
    )
    words_per_weight = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = least(capacity.cast("double"), words_per_weight * weight)
    return sources.select("source", "queue", "source_size", target.alias("target"))


def _interleave_sources(
    sizes: DataFrame, targets: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    candidates = (
        join_on(sizes, targets.where(col("target") > 0), ["source"])
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "doc_id", "text_hash"))
        .drop("source_size")
    )
    sort_keys = ["epoch", "lot", "doc_id", "row"]
    queued = with_running_totals(
        candidates, sort_keys, {"sent": col("size")}, keys=["queue"]
    )
    finish_time = col("sent") / (col("target") / budget)
    scheduled = snapshot(
        queued.withColumn("finish_time", finish_time).drop("queue", "sent", "target")
    )
    interleaved = with_running_totals(
        scheduled,
        ["finish_time", "source", *sort_keys],
        {"spent": col("size"), "position": lit(1)},
    )
    return interleaved.where(col("spent") <= budget).drop("lot", "spent")
