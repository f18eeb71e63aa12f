"""Distributed inverted index of segment signatures, and per-document posting list selection.

Most documents can allocate their whole probe budget (``units``) to subsets that no other text has,
which proves that they have no match. The index is therefore built in two passes. The first indexes
only subset signatures, across the whole corpus, and prunes those documents. The second adds the
one-deletion neighbourhoods for the remaining candidates.

There are about as many signatures as words, so they are packed by bucket for the shuffle, and
signatures that repeat within a task's batch are combined map-side.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    pmod,
    regexp_count,
    xxhash64,
)

from rentmill.llm.arrays import (
    ArrowColumn,
    Lists,
    pack_by_bucket,
    find_run_bounds,
    as_signed,
    iter_text_slices,
    unpack_column,
)
from rentmill.llm.dedup.segments import Placements, posting_list_ids
from rentmill.llm.text.words import hashes_to_buckets, mix64, build_shingle_sets
from rentmill.workspace import snapshot_with_metrics, snapshot

FINGERPRINT_COLUMNS = ("fingerprint", "cross_check")
# Replaces a signature that is already known to be shared.
SHARED_SIGNATURE_SENTINEL = 0


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity join.

    Two texts match if the Jaccard similarity of their ``width``-word shingles is at least
    ``percent``. ``task_shingles`` is the approximate maximum number of shingles per UDF call and
    does not affect results.
    """

    width: int = 5
    percent: int = 80
    task_shingles: int = 400_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be from 50 to 100."
            )

    def place(self, texts: ArrowColumn) -> tuple[Lists, Placements]:
        """Return the shingle sets of ``texts`` and their size band placements."""
        shingles = build_shingle_sets(texts, self.width)
        return shingles, Placements.of(shingles, self.percent)

    def parts(self, num_shingles: int | None) -> int:
        """Return the number of partitions needed to process ``num_shingles`` shingles."""
        return max(1, math.ceil((num_shingles or 0) / self.task_shingles))


def summarize_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, a 128-bit fingerprint and ``placements`` for each row.

    Each placement has a ``key`` and a ``slack``: its non-empty subset count minus its probe budget.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            shingles, placements = config.place(batch["text"])
            slack = placements.filled_signatures().lengths - placements.units
            by_set = Lists.grouped(
                placements.sets, np.arange(len(placements.sets)), len(batch)
            )
            fields = [
                as_signed(_placement_keys(shingles, placements))[by_set.values],
                slack[by_set.values],
            ]
            placement_structs = pa.StructArray.from_arrays(fields, ["key", "slack"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingles.lengths,
                    "fingerprint": as_signed(shingles.sums()),
                    "cross_check": as_signed(
                        Lists(mix64(shingles.values), shingles.bounds).sums()
                    ),
                    "placements": pa.ListArray.from_arrays(
                        by_set.bounds, placement_structs
                    ),
                }
            )

    return texts.mapInArrow(
        summarize_batches,
        "doc_id bigint, n_shingles bigint, fingerprint bigint, cross_check bigint, "
        "placements array<struct<key: bigint, slack: bigint>>",
    )


def find_candidate_ids(
    texts: DataFrame,
    representatives: DataFrame,
    config: SimilarityConfig,
    num_buckets: int,
) -> DataFrame:
    """Return the ``doc_id`` of each representative with more shared subsets than slack in any band."""

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], 2 << 20):
                yield _pack_subsets_by_bucket(
                    *config.place(batch["text"][row_slice]), num_buckets
                )

    shared_counts = (
        texts.select("text")
        .mapInArrow(
            emit_signatures, "bucket bigint, signatures array<int>, keys array<bigint>"
        )
        .groupBy("bucket")
        .applyInArrow(_find_shared_subset_keys, "key bigint")
        .groupBy("key")
        .agg(count("*").alias("shared"))
    )
    return (
        representatives.select("doc_id", inline("placements"))
        .join(shared_counts, "key", "left")
        .where(coalesce("shared", lit(0)) > col("slack"))
        .select("doc_id")
        .distinct()
    )


def allocate_probes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Select the posting lists that each document must probe.

    Returns ``doc_id``, ``text``, ``n_shingles`` and ``probes`` for documents with at least one
    probe. Each shard emits its signature counts and receives the global posting list lengths.
    """
    texts, metrics = snapshot_with_metrics(
        texts, words=F.sum(_word_count_upper_bound(col("text")))
    )
    num_shards = config.parts(metrics["words"])
    shards = texts.withColumn("shard", pmod(xxhash64("doc_id"), lit(num_shards)))

    def count_signatures(shard: pa.Table) -> pa.Table:
        placements = config.place(shard["text"])[1]
        # The lowest bit distinguishes subsets (1) from deletions (0) in the same posting list.
        entries = [
            posting_list_ids(placements.signatures.values) | 1,
            posting_list_ids(placements.deletions().values),
        ]
        tagged_ids, counts = np.unique(np.concatenate(entries), return_counts=True)
        packed = pack_by_bucket(
            hashes_to_buckets(tagged_ids, num_shards),
            marked=tagged_ids,
            counts=counts.astype(np.int32),
        )
        return pa.table(packed).append_column(
            "origin", pa.repeat(shard["shard"][0], len(packed))
        )

    def select_probes(shard: pa.Table, list_stats: pa.Table) -> pa.Table:
        shingles, placements = config.place(shard["text"])
        shared_ids = unpack_column(list_stats, "lists").view(np.uint64)
        selected = Lists.grouped(
            *placements.allocate(shared_ids, unpack_column(list_stats, "lengths")),
            len(shard),
        )
        probes = Lists(shared_ids[selected.values], selected.bounds).to_arrow()
        doc_columns = {
            "doc_id": shard["doc_id"],
            "text": shard["text"],
            "n_shingles": shingles.lengths,
        }
        return pa.table({**doc_columns, "probes": probes}).filter(selected.lengths > 0)

    list_stats_df = (
        shards.groupBy("shard")
        .applyInArrow(
            count_signatures,
            "bucket long, marked array<long>, counts array<int>, origin long",
        )
        .groupBy("bucket")
        .applyInArrow(
            _posting_list_lengths, "bucket long, lists array<long>, lengths array<long>"
        )
    )
    return (
        shards.groupBy("shard")
        .cogroup(snapshot(list_stats_df).groupBy("bucket"))
        .applyInArrow(
            select_probes,
            "doc_id bigint, text string, n_shingles bigint, probes array<bigint>",
        )
    )


def _word_count_upper_bound(text: Column) -> Column:
    return regexp_count(text, lit(r"\s+")) + 1


def _placement_keys(shingles: Lists, placements: Placements) -> np.ndarray:
    """Return a key per placement. Exact duplicates share keys so they don't make each other candidates."""
    return shingles.sums()[placements.sets] + placements.bands.view(np.uint64)


def _pack_subsets_by_bucket(
    shingles: Lists, placements: Placements, num_buckets: int
) -> pa.RecordBatch:
    """Pack each non-empty subset with its placement key, bucketed by the signature's high 32 bits.

    Only the low 32 bits are shuffled; a collision at worst produces a false positive candidate.
    Two entries are enough to show that a signature is shared, so any further entries are bucketed
    by placement key instead to avoid skew.
    """
    keys, first_indices = np.unique(
        _placement_keys(shingles, placements), return_index=True
    )
    non_empty = placements.filled_signatures()
    signatures = non_empty.values[non_empty.positions(first_indices)]
    order = np.argsort(signatures)
    signatures = signatures[order]
    keys = np.repeat(keys, non_empty.lengths[first_indices])[order]
    buckets = hashes_to_buckets(signatures, num_buckets)
    low_bits = signatures.astype(np.uint32)
    excess = np.flatnonzero(signatures[2:] == signatures[:-2]) + 2
    buckets[excess], low_bits[excess] = (
        hashes_to_buckets(keys[excess], num_buckets),
        SHARED_SIGNATURE_SENTINEL,
    )
    return pack_by_bucket(buckets, signatures=low_bits, keys=keys)


def _find_shared_subset_keys(bucket: pa.Table) -> pa.Table:
    signatures = unpack_column(bucket, "signatures").astype(np.int64)
    entries = np.sort(signatures << 32 | np.arange(len(signatures)))
    signatures = entries >> 32
    keys = unpack_column(bucket, "keys")[entries & 0xFFFFFFFF]
    bounds = find_run_bounds(signatures)
    run_lengths = np.diff(bounds)
    is_shared = (
        Lists(keys != np.repeat(keys[bounds[:-1]], run_lengths), bounds).sums() > 0
    )
    return pa.table(
        {
            "key": keys[
                np.repeat(is_shared, run_lengths)
                | (signatures == SHARED_SIGNATURE_SENTINEL)
            ]
        }
    )


def _posting_list_lengths(bucket: pa.Table) -> pa.Table:
    """Return the ids and lengths of shared posting lists, packed by source shard.

    A list is shared, and can produce candidates, if it has a subset entry and any other entry.
    """
    entries = Lists.from_arrow(bucket["marked"])
    order = np.argsort(entries.values)
    tagged_ids = entries.values[order]
    shard_ids = bucket["origin"].to_numpy()[entries.owners[order]]
    bounds = find_run_bounds(posting_list_ids(tagged_ids))
    lengths = Lists(unpack_column(bucket, "counts")[order], bounds).sums()
    is_shared = (lengths > 1) & (tagged_ids[bounds[1:] - 1] & 1 == 1)
    mask = np.repeat(is_shared, np.diff(bounds))
    lengths = np.repeat(lengths, np.diff(bounds))
    return pa.table(
        pack_by_bucket(
            shard_ids[mask],
            lists=posting_list_ids(tagged_ids[mask]),
            lengths=lengths[mask],
        )
    )
