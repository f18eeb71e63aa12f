"""BM25 retrieval using corpus-wide term statistics and a per-shard inverted index.

A term is a run of ASCII alphanumeric or non-ASCII characters, with ASCII letters lowercased, and
is identified by its 64-bit hash. Each query is a whole document, with every distinct term counted
once.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from rentmill.llm.arrays import (
    ArrowColumn,
    Lists,
    lengths_to_bounds,
    release_unused_memory,
    find_run_bounds,
    as_signed,
    iter_text_slices,
)
from rentmill.llm.text.words import TextBytes
from rentmill.workspace import snapshot_with_metrics

K1 = 1.2
B = 0.75

# Number of low bits of an index entry that store the document id. The high bits store the term id.
DOCUMENT_BITS = 22
# Terms in more than 1 / DENSE_TERM_DIVISOR of a shard's documents get a dense posting list.
DENSE_TERM_DIVISOR = 12


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide totals and a table of the document frequency (``documents``) per ``term``."""

    documents: int
    terms: int
    text_bytes: int
    frequencies: DataFrame


@dataclass(frozen=True)
class Postings:
    """Posting lists of shard-local document ids and BM25 weights for each hash in ``terms``."""

    terms: np.ndarray
    lists: Lists
    weights: np.ndarray


def compute_corpus_statistics(docs: DataFrame) -> CorpusStatistics:
    """Compute term statistics over the ``text`` column. Only the totals are collected."""
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(
        _count_terms, "term bigint, documents bigint, uses bigint"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("documents", "uses"))
    term_counts, metrics = snapshot_with_metrics(
        partial_counts.groupBy("term").agg(*sum_exprs), uses=F.sum("uses")
    )
    num_docs, text_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    return CorpusStatistics(
        num_docs, metrics["uses"] or 0, text_bytes or 0, term_counts.drop("uses")
    )


def most_frequent_terms(texts: ArrowColumn) -> np.ndarray:
    """Return the upper 32 hash bits of each text's most frequent term, or 0 if it has no terms."""
    top_terms = np.zeros(len(texts), np.int64)
    hash_mask = 0xFFFFFFFF
    for text_slice in iter_text_slices(texts):
        hashes = _term_hashes(texts[text_slice])
        entries = np.sort(hashes.owners << 32 | as_signed(hashes.values >> 32))
        bounds = find_run_bounds(entries)
        entries = entries[bounds[:-1]]
        np.maximum.at(
            top_terms[text_slice],
            entries >> 32,
            np.diff(bounds) << 32 | entries & hash_mask,
        )
    return top_terms & hash_mask


def map_shards(
    docs: DataFrame,
    corpus_stats: CorpusStatistics,
    sort_keys: Sequence[str],
    func: Callable[[pa.Table, Postings], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``shard``'s rows, sorted by ``sort_keys``, and their BM25 postings.

    Terms found in only one document of the corpus cannot match another, so they get no postings.
    """
    num_docs = corpus_stats.documents
    avg_doc_length = max(corpus_stats.terms, 1) / max(corpus_stats.documents, 1)

    def process_shard(shard: pa.Table, term_stats: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in sort_keys]
        ).combine_chunks()
        terms, postings, term_freqs, doc_lengths = _build_postings(shard["text"])
        doc_freqs = np.zeros(len(terms))
        indices = np.searchsorted(terms, term_stats["term"].to_numpy())
        doc_freqs[indices] = term_stats["documents"].to_numpy()
        shared_ids = np.flatnonzero(doc_freqs)
        terms = terms[shared_ids]
        doc_freqs = doc_freqs[shared_ids]
        indices = postings.positions(shared_ids)
        postings = Lists(
            postings.values[indices], lengths_to_bounds(postings.lengths[shared_ids])
        )
        term_freqs = term_freqs[indices]
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * doc_lengths / avg_doc_length)
        weights = (
            idf[postings.owners]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm[postings.values])
        )
        release_unused_memory()
        return func(shard, Postings(terms, postings, weights))

    # Keep the same columns in both branches so that the documents are shuffled only once.
    aliased_docs = docs.toDF(*docs.columns)
    shard_terms = aliased_docs.groupBy("shard").applyInArrow(
        _shard_terms, "shard bigint, term bigint"
    )
    term_stats = shard_terms.join(
        corpus_stats.frequencies.where(col("documents") > 1), "term"
    )
    return (
        docs.groupBy("shard")
        .cogroup(term_stats.groupBy("shard"))
        .applyInArrow(process_shard, schema)
    )


class ShardIndex:
    """An inverted index that scores all documents in a shard, using one of them as the query."""

    def __init__(self, postings: Postings, size: int) -> None:
        self._size = size
        # Drop terms found in only one document, since they cannot match another.
        is_shared = np.repeat(postings.lists.lengths > 1, postings.lists.lengths)
        self._lists = postings.lists.where(is_shared)
        self._weights = postings.weights[is_shared]

        doc_ids = self._lists.values
        term_ids = self._lists.owners
        is_dense_term = self._lists.lengths * DENSE_TERM_DIVISOR > self._size
        dense_mask = is_dense_term[term_ids]
        dense_rows = (np.cumsum(is_dense_term) - 1)[term_ids[dense_mask]]
        self._dense_lists = np.zeros((is_dense_term.sum(), self._size), np.float32)
        self._dense_lists[dense_rows, doc_ids[dense_mask]] = self._weights[dense_mask]
        self._dense_terms = Lists.grouped(doc_ids[dense_mask], dense_rows, self._size)
        self._sparse_terms = Lists.grouped(
            doc_ids[~dense_mask], term_ids[~dense_mask], self._size
        )

    def scores(self, query_doc: int) -> np.ndarray:
        """Return each document's BM25 score for the terms of the document at index ``query_doc``."""
        indices = self._lists.positions(self._sparse_terms[query_doc])
        sparse_scores = np.bincount(
            self._lists.values[indices], self._weights[indices], self._size
        )
        return sparse_scores + self._dense_lists[self._dense_terms[query_doc]].sum(0)


def _build_postings(
    texts: ArrowColumn,
) -> tuple[np.ndarray, Lists, np.ndarray, np.ndarray]:
    """Return the sorted term hashes, posting lists, term frequencies and document lengths."""
    if len(texts) > 1 << DOCUMENT_BITS:
        raise ValueError(f"A shard of {len(texts)} documents is too large to index.")
    chunks = [_term_hashes(texts[text_slice]) for text_slice in iter_text_slices(texts)]
    doc_lengths = np.concatenate([chunk.lengths for chunk in chunks])
    hashes = Lists(
        np.concatenate([chunk.values for chunk in chunks]),
        lengths_to_bounds(doc_lengths),
    )
    del chunks
    encoded = pa.array(as_signed(hashes.values)).dictionary_encode()
    terms, term_ids = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    entries = term_ids[encoded.indices.to_numpy()] << DOCUMENT_BITS | hashes.owners
    entries.sort()
    bounds = find_run_bounds(entries)
    entries = entries[bounds[:-1]]
    postings = Lists(
        entries & (1 << DOCUMENT_BITS) - 1, find_run_bounds(entries >> DOCUMENT_BITS)
    )
    return terms, postings, np.diff(bounds), doc_lengths


def _term_hashes(texts: ArrowColumn) -> Lists:
    text_bytes = TextBytes.of(texts, fold_case=True)
    data = text_bytes.data
    is_term_byte = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    return text_bytes.hashes(text_bytes.runs(is_term_byte))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            terms, postings, term_freqs, _ = _build_postings(batch["text"][text_slice])
            total_freqs = Lists(term_freqs, postings.bounds).sums()
            yield pa.record_batch(
                {"term": terms, "documents": postings.lengths, "uses": total_freqs}
            )


def _shard_terms(shard: pa.Table) -> pa.Table:
    terms = _build_postings(shard["text"])[0]
    return pa.table(
        {"shard": np.full(len(terms), shard["shard"][0].as_py()), "term": terms}
    )
