"""Find each text's top BM25 neighbours across the corpus and group texts along those links.

The distinct texts are indexed in blocks of bounded size, and every block is queried with all terms
of every text. A common term's posting list is therefore split across blocks, and no task holds all
of it. The search is exact, so compute is quadratic in the corpus size, while storage and shuffle
volume are linear.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from rentmill.llm.arrays import (
    Lists,
    lengths_to_bounds,
    concat_ranges,
    release_unused_memory,
    find_run_bounds,
)
from rentmill.llm.packing.bm25 import (
    CorpusStatistics,
    Postings,
    most_frequent_terms,
    map_shards,
)
from rentmill.operators.bounded import create_small_dataframe
from rentmill.workspace import IterationState, snapshot

# Overhead in bytes added to each document's size, to limit the documents per block or shard.
NUM_NEIGHBOURS = 512
# Neighbours kept per text, so that it has fallbacks if its top neighbour's group is full.
NEIGHBOURS = 8
# Hash buckets for a text's most frequent term. Texts are assigned to blocks by bucket and size.
VOCABULARY_BUCKETS = 256
# Blocks per query group (``party``). Each candidate block is deserialized only once per group.
BLOCKS_PER_GROUP = 3
# Partitions of candidate blocks to search. Each produces one candidate list per text.
LANES = 4
# A term shared by more than 1 in this many pairs of texts is scored by dense matrix multiplication.
DENSE_PAIR_DIVISOR = 140
# Size limit for a dense matrix. Terms that do not fit are scored from their posting lists.
MAX_DENSE_CELLS = 1 << 22
SCORES_AT_ONCE = 1 << 21
# Matrices are filled, upcast and copied in chunks of about this many cells, to limit memory use.
CELLS_PER_CHUNK = 1 << 19
# Sparse terms' posting lists are split into strips, which are far faster to fetch than single entries.
STRIP_ENTRIES = 8
# Approximate number of strips accumulated per batch, regardless of text length.
STRIPS_AT_ONCE = 1 << 13
# With at most this many links left, a single task runs the many small remaining merge iterations.
MAX_LINKS_IN_TASK = 1 << 19

Found = tuple[np.ndarray, np.ndarray]


def find_top_neighbours(
    docs: DataFrame, corpus_stats: CorpusStatistics, blocks: int
) -> DataFrame:
    """Return the top BM25 neighbours of each ``wording``, the hash of a ``text``.

    Each ``neighbour`` has a ``score`` and a 1-based ``rank``. Ties go to the smaller hash.
    Texts with no term in common are never neighbours.
    """
    # Each block becomes one large row and files are read in row batches, so keep few blocks per file.
    distinct_texts = _with_block(docs, blocks).repartition(blocks, "shard").distinct()
    schema = "party int, " + ", ".join(f"{name} binary" for name in _block_dtypes(0))
    block_df = snapshot(
        map_shards(distinct_texts, corpus_stats, ["wording"], _serialize_block, schema)
    )
    query_block = struct(*_block_dtypes(0)).withField("weights", lit(b""))
    query_groups = block_df.repartitionById(
        -(-blocks // BLOCKS_PER_GROUP), "party"
    ).groupBy("party")
    query_groups = query_groups.agg(collect_list(query_block).alias("seeds"))
    candidates = block_df.select(struct(*_block_dtypes(0)).alias("others")).coalesce(
        LANES
    )
    # The lower 33 bits of this id are the row number within the partition.
    candidates = candidates.withColumn(
        "is_first", monotonically_increasing_id() % (1 << 33) == 0
    )
    # Each task buffers its partition of the right side and streams the left side.
    tiles = candidates.hint("shuffle_replicate_nl").crossJoin(query_groups)
    tiles = tiles.withColumn("seeds", when(col("is_first"), col("seeds")))
    matches = tiles.mapInArrow(
        _search_tiles, "wording bigint, neighbour bigint, score float"
    )
    by_score = Window.partitionBy("wording").orderBy(desc("score"), "neighbour")
    ranked = matches.withColumn("rank", row_number().over(by_score))
    return ranked.where(col("rank") <= NEIGHBOURS)


def merge_linked_groups(
    links: DataFrame, sizes: DataFrame, max_bytes: float
) -> DataFrame:
    """Assign a group id, ``anchor``, to each ``wording``, given its size in ``bytes``.

    Groups are merged along the links, rank-1 links first, until no two linked groups fit in
    ``max_bytes`` together.
    """
    group_state = IterationState()
    link_state = IterationState()
    groups, _ = group_state.advance(
        sizes.withColumn("anchor", col("wording")), rows=count("*")
    )
    for pending_links in (links.where(col("rank") == 1), links):
        is_last = False
        while not is_last:
            candidates, metrics = link_state.advance(
                _find_merge_candidates(pending_links, groups, max_bytes),
                rows=count("*"),
            )
            is_last = metrics["rows"] <= MAX_LINKS_IN_TASK
            merges = (_select_remaining_merges if is_last else _select_merges)(
                candidates, max_bytes
            )
            merged = groups.join(merges, "anchor", "left")
            merged = merged.select(
                "wording", "bytes", coalesce("target", "anchor").alias("anchor")
            )
            groups, _ = group_state.advance(merged, rows=count("*"))
            # Groups only grow, so a link within a group or over the size limit never qualifies again.
            pending_links = candidates.selectExpr(
                "anchor AS wording", "target AS neighbour", "rank", "score"
            )
    return groups.select("wording", "anchor")


def _find_merge_candidates(
    links: DataFrame, groups: DataFrame, max_bytes: float
) -> DataFrame:
    """Return the best link for each (``anchor``, ``target``) group pair that fits in ``max_bytes``."""
    sized_groups = groups.select(
        "wording", "anchor", F.sum("bytes").over(Window.partitionBy("anchor"))
    )
    best_link = F.min(struct("rank", (-col("score")).alias("cost")))
    return (
        links.join(sized_groups.toDF("wording", "anchor", "bytes"), "wording")
        .join(sized_groups.toDF("neighbour", "target", "target_bytes"), "neighbour")
        .where(col("anchor") != col("target"))
        .where(col("bytes") + col("target_bytes") <= max_bytes)
        .groupBy("anchor", "bytes", "target", "target_bytes")
        .agg(best_link["rank"].alias("rank"), (-best_link["cost"]).alias("score"))
    )


def _select_merges(unmet: DataFrame, max_bytes: float) -> DataFrame:
    """Select one iteration's merges from each group's best link. At least one is selected.

    The smaller group always merges into the larger, whichever way the link points, and only if the
    larger is not itself being merged into another.
    """
    anchor_group = struct(col("bytes").alias("size"), col("anchor").alias("name"))
    target_group = struct(
        col("target_bytes").alias("size"), col("target").alias("name")
    )
    endpoints = least(anchor_group, target_group).alias("guest"), greatest(
        anchor_group, target_group
    ).alias("host")
    link = struct("rank", (-col("score")).alias("cost"), *endpoints)
    best_links = unmet.groupBy("anchor").agg(F.min(link).alias("link"))
    by_source = best_links.groupBy(col("link.guest.name").alias("anchor"))
    proposals = by_source.agg(F.min("link").alias("link")).withColumn(
        "target", col("link.host.name")
    )
    proposals = proposals.join(
        proposals.select(col("anchor").alias("target")), "target", "left_anti"
    )
    running_bytes = F.sum("link.guest.size").over(
        Window.partitionBy("target").orderBy("link")
    )
    flagged = proposals.withColumn(
        "fits", col("link.host.size") + running_bytes <= max_bytes
    )
    return flagged.where("fits").select("anchor", "target")


def _select_remaining_merges(unmet: DataFrame, max_bytes: float) -> DataFrame:
    """Return each group's final target, as if ``_select_merges`` were run to convergence.

    The links must fit in a single task.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield _merge_until_converged(pa.Table.from_batches(batches), max_bytes)

    return unmet.coalesce(1).mapInArrow(merge_partition, "anchor bigint, target bigint")


def _merge_until_converged(unmet: pa.Table, max_bytes: float) -> pa.RecordBatch:
    links = {name: unmet[name].to_numpy() for name in unmet.column_names}
    anchors, endpoints = np.unique(
        np.r_[links["anchor"], links["target"]], return_inverse=True
    )
    sizes = np.zeros(len(anchors), np.int64)
    roots = np.arange(len(anchors))
    sizes[endpoints] = np.r_[links["bytes"], links["target_bytes"]]
    endpoints = endpoints.reshape(2, -1)
    ranks = links["rank"]
    costs = -links["score"]
    while (
        can_merge := (endpoints[0] != endpoints[1])
        & (sizes[endpoints].sum(0) <= max_bytes)
    ).any():
        endpoints = endpoints[:, can_merge]
        ranks = ranks[can_merge]
        costs = costs[can_merge]
        by_size = sizes.argsort(kind="stable")
        size_ranks = np.sort(by_size.argsort()[endpoints], axis=0)
        sources, targets = by_size[size_ranks]
        proposals = np.lexsort((size_ranks[1], size_ranks[0], costs, ranks))
        for dedup_key in (endpoints[0], sources):
            proposals = proposals[
                np.sort(np.unique(dedup_key[proposals], return_index=True)[1])
            ]
        proposals = proposals[~np.isin(targets[proposals], sources[proposals])]
        proposals = proposals[targets[proposals].argsort(kind="stable")]
        sources = sources[proposals]
        targets = targets[proposals]
        running_bytes = lengths_to_bounds(sizes[sources])
        fits = (
            sizes[targets]
            + running_bytes[1:]
            - running_bytes[np.searchsorted(targets, targets)]
            <= max_bytes
        )
        parents = np.arange(len(anchors))
        parents[sources[fits]] = targets[fits]
        np.add.at(sizes, targets[fits], sizes[sources[fits]])
        endpoints = parents[endpoints]
        roots = parents[roots]
    return pa.record_batch({"anchor": anchors, "target": anchors[roots]})


@dataclass(frozen=True)
class _Block:
    """An inverted index over a set of texts, numbered by their position in ``wordings``."""

    wordings: np.ndarray
    postings: Postings

    @classmethod
    def of(cls, serialized: pa.StructScalar) -> "_Block":
        dtypes = _block_dtypes(len(serialized["wordings"].as_buffer()) // 8)
        wordings, terms, docs, bounds, weights = (
            np.frombuffer(serialized[name].as_buffer(), dtype)
            for name, dtype in dtypes.items()
        )
        return cls(wordings, Postings(terms, Lists(docs, bounds), weights))

    @classmethod
    def party(cls, blocks: Sequence["_Block"]) -> "_Block":
        """Concatenate ``blocks`` into a single query block, without weights."""
        blocks = sorted(blocks, key=lambda block: block.wordings[0])
        wordings = np.concatenate([block.wordings for block in blocks])
        terms = np.sort(np.concatenate([block.postings.terms for block in blocks]))
        terms = terms[find_run_bounds(terms)[:-1]]
        term_indices = [
            np.searchsorted(terms, block.postings.terms) for block in blocks
        ]
        lengths = np.zeros(len(terms), np.int64)
        for block, idx in zip(blocks, term_indices):
            lengths[idx] += block.postings.lists.lengths
        docs = np.zeros(lengths.sum(), np.min_scalar_type(len(wordings)))
        cursors = lengths_to_bounds(lengths)
        doc_offset = 0
        for block, idx in zip(blocks, term_indices):
            block_lists = block.postings.lists
            docs[concat_ranges(cursors[idx], block_lists.lengths)] = (
                block_lists.values.astype(docs.dtype) + doc_offset
            )
            cursors[idx] += block_lists.lengths
            doc_offset += len(block.wordings)
        lists = Lists(docs, lengths_to_bounds(lengths).astype(np.int32))
        return cls(wordings, Postings(terms, lists, np.zeros(0)))

    @cached_property
    def strips(self) -> "_Strips":
        return _Strips(self.postings.lists, len(self.wordings))

    @cached_property
    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """A binary text-term matrix of the most common terms, and each term's column in it or -1."""
        lists = self.postings.lists
        width = self.strips.width
        common_terms = np.argsort(-lists.lengths, kind="stable")[
            : MAX_DENSE_CELLS // width
        ]
        term_columns = np.full(len(lists), -1, np.int32)
        term_columns[common_terms] = np.arange(len(common_terms))
        return _to_dense_matrix(lists, common_terms, width), term_columns


class _Strips:
    """Posting lists over ``size`` texts as fixed-length rows, padded with dummy ids below ``width``."""

    def __init__(self, lists: Lists, size: int) -> None:
        self.width = size + STRIP_ENTRIES
        self._counts = -(-lists.lengths // STRIP_ENTRIES)
        self._bounds = lengths_to_bounds(self._counts)
        padding = np.arange(size, self.width, dtype=np.min_scalar_type(self.width))
        self._docs = np.tile(padding, (self._bounds[-1], 1))
        fill_counts = np.full((len(self._docs), 1), STRIP_ENTRIES, np.uint8)
        fill_counts[self._bounds[1:] - 1, 0] = (lists.lengths - 1) % STRIP_ENTRIES + 1
        self._docs[np.arange(STRIP_ENTRIES, dtype=np.uint8) < fill_counts] = (
            lists.values
        )

    def add(self, scores: np.ndarray, terms: Lists, weights: np.ndarray) -> None:
        """Scatter-add each row's term ``weights`` into ``scores``, at the texts with those ``terms``."""
        starts = self._bounds[terms.values]
        counts = self._counts[terms.values]
        strip_bounds = lengths_to_bounds(counts)
        row_bounds = (strip_bounds[terms.bounds] * STRIP_ENTRIES).tolist()
        row = 0
        for start, end in pairwise(
            find_run_bounds(strip_bounds[:-1] // STRIPS_AT_ONCE).tolist()
        ):
            docs = self._docs.take(
                concat_ranges(starts[start:end], counts[start:end]), 0
            ).reshape(-1)
            increments = np.repeat(
                weights[start:end], counts[start:end] * STRIP_ENTRIES
            )
            offset = int(strip_bounds[start]) * STRIP_ENTRIES
            while True:
                row_slice = slice(
                    max(row_bounds[row] - offset, 0), row_bounds[row + 1] - offset
                )
                np.add.at(scores[row], docs[row_slice], increments[row_slice])
                if row_slice.stop >= len(docs):
                    break
                row += 1


def _with_block(docs: DataFrame, blocks: int) -> DataFrame:
    """Hash each ``text`` as ``wording`` and assign it a ``shard``, one of ``blocks`` of similar size.

    Texts are colocated by length and by most frequent term, a proxy for their language. Any two
    blocks then share either few terms or dense posting lists, and both cases are cheap to score.
    """
    schema = "text string, commonest bigint"
    texts = docs.select("text").mapInArrow(_deduplicate_batches, schema)
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + NUM_NEIGHBOURS
    # A text is under 2^31 bytes, so at most 32 size buckets are collected per vocabulary bucket.
    bucket = pmod("commonest", lit(VOCABULARY_BUCKETS)) * 32 + floor(log2(size))
    texts = texts.withColumns(
        {"wording": xxhash64("text"), "size": size, "kind": bucket}
    )
    distinct_texts = texts.select("kind", "wording", "size").distinct()
    bucket_sizes = dict(sorted(distinct_texts.groupBy("kind").sum("size").collect()))
    spans = list(
        zip(
            bucket_sizes,
            accumulate(bucket_sizes.values(), initial=0),
            bucket_sizes.values(),
        )
    )
    spans = create_small_dataframe(
        docs.sparkSession, spans, "kind bigint, start bigint, span bigint"
    )
    position = (col("start") + pmod("wording", "span")) / max(
        sum(bucket_sizes.values()), 1
    )
    joined = texts.join(broadcast(spans), "kind")
    return joined.select("text", "wording", floor(position * blocks).alias("shard"))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before the shuffle, so that a very common text does not skew a block."""
    for batch in batches:
        texts = batch["text"].unique()
        yield pa.record_batch({"text": texts, "commonest": most_frequent_terms(texts)})


def _block_dtypes(texts: int) -> dict[str, str]:
    doc_dtype = "<u2" if texts <= 1 << 16 else "<i4"
    return {
        "wordings": "<i8",
        "terms": "<i8",
        "docs": doc_dtype,
        "bounds": "<i4",
        "weights": "<f4",
    }


def _serialize_block(block: pa.Table, postings: Postings) -> pa.Table:
    lists = postings.lists
    arrays = (
        block["wording"],
        postings.terms,
        lists.values,
        lists.bounds,
        postings.weights,
    )
    fields = zip(_block_dtypes(len(block)).items(), arrays, strict=True)
    serialized = {
        name: [np.asarray(array, dtype).tobytes()] for (name, dtype), array in fields
    }
    return pa.table(
        {
            "party": np.int32([block["shard"][0].as_py() // BLOCKS_PER_GROUP]),
            **serialized,
        }
    )


def _search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each query's top neighbours across all of the task's tiles.

    A tile pairs a query group with a candidate block. Only a group's first tile carries its queries.
    """
    query_groups: dict[int, _Block] = {}
    top_k: dict[int, Found] = {}
    for batch in batches:
        for key, queries, candidates in zip(
            batch["party"].to_pylist(), batch["seeds"], batch["others"]
        ):
            if key not in query_groups:
                query_groups[key] = _Block.party(list(map(_Block.of, queries)))
                release_unused_memory()
            top_k[key] = _search_block(
                query_groups[key], _Block.of(candidates), top_k.get(key)
            )
    for key, (neighbours, scores) in top_k.items():
        wordings = query_groups.pop(key).wordings
        hits = np.nonzero(scores > 0)
        yield pa.record_batch(
            {
                "wording": wordings[hits[0]],
                "neighbour": neighbours[hits],
                "score": scores[hits],
            }
        )
    release_unused_memory()


def _search_block(
    queries: _Block, candidates: _Block, top_k: Found | None = None
) -> Found:
    """Return the hashes and scores of each query's top neighbours. Empty slots have a score of zero.

    Matches from this block, excluding self-matches, are merged into the ``top_k`` of earlier blocks.
    """
    num_queries = len(queries.wordings)
    top_k = top_k or tuple(
        np.zeros((num_queries, NEIGHBOURS), dtype) for dtype in (np.int64, np.float32)
    )
    _, rows, columns = np.intersect1d(
        candidates.wordings, queries.wordings, assume_unique=True, return_indices=True
    )
    for chunk, scores in _iter_score_chunks(queries, candidates):
        in_chunk = (chunk.start <= rows) & (rows < chunk.stop)
        scores[rows[in_chunk] - chunk.start, columns[in_chunk]] = 0
        max_scores = scores[:, :num_queries].max(0)
        to_update = np.flatnonzero((max_scores >= top_k[1][:, -1]) & (max_scores > 0))
        for batch in _pieces(len(to_update), len(scores), CELLS_PER_CHUNK):
            _update_top_k(
                top_k,
                to_update[batch],
                candidates.wordings[chunk],
                scores.T[to_update[batch]],
            )
    return top_k


def _iter_score_chunks(
    queries: _Block, candidates: _Block
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk of candidates with its scores: one row per candidate, one column per query.

    The score buffer is reused, so each chunk overwrites the previous one.
    """
    height = len(candidates.wordings)
    width = queries.strips.width
    index, (term_matrix, term_columns) = candidates.postings, queries.marks
    query_terms, index_terms = np.intersect1d(
        queries.postings.terms, index.terms, assume_unique=True, return_indices=True
    )[1:]
    density = (
        queries.postings.lists.lengths[query_terms]
        / width
        * index.lists.lengths[index_terms]
        / height
    )
    dense = np.flatnonzero(
        (density * DENSE_PAIR_DIVISOR > 1) & (term_columns[query_terms] >= 0)
    )
    dense = dense[np.argsort(-density[dense], kind="stable")][
        : MAX_DENSE_CELLS // height
    ]
    terms, weights = _group_terms_by_text(
        index, np.delete(index_terms, dense), np.delete(query_terms, dense), height
    )
    dense_weights = _to_dense_matrix(
        index.lists, index_terms[dense], height, index.weights
    )
    has_term = term_matrix.take(term_columns[query_terms[dense]], 1)

    buffer = np.empty((min(max(SCORES_AT_ONCE // width, 1), height), width), np.float32)
    for chunk in _pieces(height, width, SCORES_AT_ONCE):
        scores = buffer[: chunk.stop - chunk.start]
        bounds = terms.bounds[chunk.start : chunk.stop + 1]
        for columns in _pieces(width, len(dense), CELLS_PER_CHUNK):
            np.matmul(
                dense_weights[chunk],
                has_term[columns].astype(np.float32).T,
                scores[:, columns],
            )
        entries = slice(bounds[0], bounds[-1])
        queries.strips.add(
            scores, Lists(terms.values[entries], bounds - bounds[0]), weights[entries]
        )
        yield chunk, scores


def _group_terms_by_text(
    index: Postings, terms: np.ndarray, term_ids: np.ndarray, size: int
) -> tuple[Lists, np.ndarray]:
    """Return the ``term_ids`` and weights of the ``terms`` in each of ``size`` texts."""
    positions = index.lists.positions(terms)
    docs = index.lists.values[positions]
    weights = index.weights[positions]
    del positions
    order = docs.argsort(kind="stable")
    bounds = lengths_to_bounds(np.bincount(docs, minlength=size))
    term_ids = np.repeat(term_ids.astype(np.int32), index.lists.lengths[terms])
    return Lists(term_ids[order], bounds), weights[order]


def _update_top_k(
    top_k: Found,
    queries: np.ndarray,
    wordings: np.ndarray,
    candidate_scores: np.ndarray,
) -> None:
    """Update ``top_k`` in place with the candidates that beat a query's lowest-ranked neighbour.

    ``wordings`` holds the candidates' hashes and must be sorted in ascending order.
    """
    neighbours, top_scores = top_k
    while len(queries):
        best_idx = np.arange(len(queries)), candidate_scores.argmax(1)
        wording = wordings[best_idx[1]]
        score = candidate_scores[best_idx]
        cutoff = top_scores[queries, -1]
        candidate_scores[best_idx] = 0
        is_better = (score > cutoff) | (score == cutoff) & (score > 0) & (
            wording < neighbours[queries, -1]
        )
        queries = queries[is_better]
        candidate_scores = candidate_scores[is_better]
        neighbours[queries, -1], top_scores[queries, -1] = (
            wording[is_better],
            score[is_better],
        )
        order = queries[:, None], np.lexsort(
            (neighbours[queries], -top_scores[queries])
        )
        neighbours[queries], top_scores[queries] = neighbours[order], top_scores[order]


def _to_dense_matrix(
    lists: Lists, terms: np.ndarray, size: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """Build a document-term matrix for ``terms``, holding ``weights``, or ones if none are given."""
    matrix = np.empty((size, len(terms)), np.uint8 if weights is None else np.float32)
    lengths = lists.lengths[terms]
    for columns in _pieces(len(terms), size, CELLS_PER_CHUNK):
        positions = lists.positions(terms[columns])
        chunk = np.zeros((len(terms[columns]), size), matrix.dtype)
        cells = (
            np.repeat(np.arange(len(chunk)) * size, lengths[columns])
            + lists.values[positions]
        )
        chunk.reshape(-1)[cells] = 1 if weights is None else weights[positions]
        matrix[:, columns] = chunk.T
    return matrix


def _pieces(rows: int, width: int, cells: int) -> Iterator[slice]:
    """Split a ``rows`` x ``width`` matrix into row slices of up to ``cells`` cells (minimum one row)."""
    step = max(cells // max(width, 1), 1)
    return (slice(start, min(start + step, rows)) for start in range(0, rows, step))
