"""Approximate maximum inner product search over learned partitions.

Each vector is assigned to its most probable partition. A query probes its top few partitions, and
their vectors are ranked by exact inner product. The number of probes needed depends on the data, so
it is calibrated against a brute-force search.

Input tables need ``vec_id`` and ``embedding``; other columns are ignored. Rows are dropped if the
id is null, or if the vector is null, zero or has a null or non-finite component. Rows are
deduplicated by id, keeping the vector that sorts first. Shorter vectors are zero-padded.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
)

from rentmill.llm.arrays import ArrowColumn, Lists, concat_ranges, find_run_bounds
from rentmill.llm.cluster import ship_library
from rentmill.llm.sampling import hash_sample
from rentmill.llm.search.router import Router, fit_router
from rentmill.workspace import snapshot_with_metrics, snapshot

log = logging.getLogger(__name__)

MIN_SAMPLE_PER_PARTITION = 48
QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class VectorIndex:
    """Indexed ``vectors`` with their ``partition``, plus the router and partition sizes."""

    vectors: DataFrame
    router: Router
    sizes: np.ndarray
    dimension: int


def build_index(
    table: DataFrame, max_partitions: int = 128, max_sample: int = 8192
) -> VectorIndex:
    """Index all valid vectors, using partitions learned from at most ``max_sample`` of them.

    The sample is selected by id hash, and no other vectors are collected to the driver. For a large
    table, raise both limits together; each partition needs 48 sampled vectors.
    """
    ship_library(table.sparkSession)
    vectors, metrics = snapshot_with_metrics(
        _clean_vectors(table), dimension=F.max(F.size("embedding"))
    )
    dimension = metrics["dimension"] or 1
    sample = _to_matrix(
        _sample_vectors(vectors, max_sample).toArrow()["embedding"], dimension
    )
    sample = np.unique(sample, axis=0) if len(sample) else np.ones((1, dimension))
    partition_limit = max(
        1, min(max_partitions, len(sample) // MIN_SAMPLE_PER_PARTITION)
    )
    router = fit_router(sample, 1 << (partition_limit.bit_length() - 1))

    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            router.scores(_to_matrix(embeddings, dimension)).argmax(1), pa.int32()
        )

    partition = arrow_udf(assign_partition, "int")("embedding")
    indexed = snapshot(vectors.withColumn("partition", partition))
    return VectorIndex(
        indexed, router, _counts(indexed, "partition", router.partitions), dimension
    )


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, probes: int, block_rows: int = 8192
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in its ``probes`` most probable partitions.

    Returns ``query_id``, 1-based ``rank``, ``vec_id``, ``score`` and the neighbour's ``partition``.
    The query's own id is excluded. The score is the double-precision inner product, with ties
    broken by the smaller id. More partitions are probed if needed, so each query gets ``k`` rows
    unless the index is too small. The result is empty if there are no queries or no vectors.

    Small partitions are combined into buckets (the ``shelf`` column). Each task compares about
    ``block_rows`` of a bucket's vectors with as many of its queries, which spreads a skewed
    partition across many tasks.
    """
    partition_to_bucket = _group_partitions(index.sizes, block_rows)
    routed = snapshot(
        _route_queries(index, _clean_vectors(queries), k, probes, partition_to_bucket)
    )
    vector_blocks = np.ceil(np.bincount(partition_to_bucket, index.sizes) / block_rows)
    query_blocks = np.ceil(_counts(routed, "shelf", len(vector_blocks)) / block_rows)

    def group_by_blocks(
        df: DataFrame,
        block_col: str,
        block_counts: np.ndarray,
        other_col: str,
        other_counts: np.ndarray,
    ):
        num_blocks, num_replicas = (
            get(lit(n.astype(np.int32)), "shelf") for n in (block_counts, other_counts)
        )
        return (
            df.where(num_replicas > 0)
            .withColumn(block_col, pmod(F.hash("vec_id"), num_blocks))
            .withColumn(other_col, explode(sequence(lit(0), num_replicas - 1)))
            .groupBy("shelf", "vector_block", "query_block")
        )

    dimension = index.dimension

    def rerank(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _rerank(
            query_block, _select_candidates(vector_block, dimension, k), dimension, k
        )

    bucketed = index.vectors.withColumn(
        "shelf", get(lit(np.int32(partition_to_bucket)), "partition")
    )
    candidates = (
        group_by_blocks(
            routed, "query_block", query_blocks, "vector_block", vector_blocks
        )
        .cogroup(
            group_by_blocks(
                bucketed, "vector_block", vector_blocks, "query_block", query_blocks
            )
        )
        .applyInArrow(
            rerank, "query_id bigint, vec_id bigint, score double, partition int"
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_k = candidates.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    return top_k.select("query_id", "rank", "vec_id", "score", "partition")


def estimate_probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    max_queries: int = 256,
) -> int:
    """Return the minimum number of probes that reaches ``target_recall`` on a query sample.

    Ground truth comes from a brute-force search of the index for at most ``max_queries`` queries.
    """
    sample = snapshot(_sample_vectors(_clean_vectors(queries), max_queries, seed=1))
    ground_truth = find_nearest_neighbours(
        index, sample, k, index.router.partitions
    ).toArrow()
    if not len(ground_truth):
        return 1
    query_table = sample.toArrow().sort_by("vec_id")
    probe_ranks = np.argsort(
        index.router.ranking(_to_matrix(query_table["embedding"], index.dimension)),
        axis=1,
    )
    rows = np.searchsorted(
        query_table["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    required_probes = (
        np.sort(probe_ranks[rows, ground_truth["partition"].to_numpy()]) + 1
    )
    probes = int(
        required_probes[max(0, math.ceil(target_recall * len(required_probes)) - 1)]
    )
    recall = np.mean(required_probes <= probes)
    log.info(
        "%d of %d partitions give a recall of %.3f",
        probes,
        index.router.partitions,
        recall,
    )
    return probes


def _clean_vectors(table: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_non_zero = exists("embedding", lambda value: value != 0)
    return (
        table.where(col("vec_id").isNotNull() & is_finite & is_non_zero)
        .groupBy(col("vec_id").cast("bigint"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _sample_vectors(vectors: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` vectors, sorting only the ids and broadcasting the selected ones."""
    sampled_ids = hash_sample(vectors.select("vec_id"), "vec_id", size, seed)
    return vectors.join(broadcast(sampled_ids), "vec_id", "left_semi")


def _group_partitions(sizes: np.ndarray, block_rows: int) -> np.ndarray:
    """Map partitions to as few roughly equal-sized buckets as ``block_rows`` allows."""
    midpoints = (np.cumsum(sizes) - sizes / 2) / (sizes.sum() + 1)
    buckets = np.floor(midpoints * math.ceil(sizes.sum() / block_rows))
    return np.unique(buckets, return_inverse=True)[1]


def _counts(df: DataFrame, column: str, size: int) -> np.ndarray:
    """Return the row count for each value of ``column`` in ``range(size)``."""
    table = df.groupBy(column).count().toArrow()
    counts = np.zeros(size, np.int64)
    counts[table[column].to_numpy()] = table["count"].to_numpy()
    return counts


def _to_matrix(embeddings: ArrowColumn, dimension: int) -> np.ndarray:
    """Convert embeddings to float64 rows, zero-padded or truncated to ``dimension``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lists = Lists.from_arrow(embeddings)
    width = max(dimension, lists.lengths.max(initial=0))
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < lists.lengths[:, None]] = lists.values
    return matrix[:, :dimension]


def _route_queries(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    partition_to_bucket: np.ndarray,
) -> DataFrame:
    """Return one row per query and target bucket (``shelf``), with its ``probed`` partitions."""
    router = index.router
    sizes = index.sizes
    dimension = index.dimension

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERY_BATCH_SIZE):
                chunk = batch.slice(start, QUERY_BATCH_SIZE)
                ranking = router.ranking(_to_matrix(chunk["embedding"], dimension))
                preceding_counts = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
                is_probed = np.zeros(ranking.shape, bool)
                should_probe = (np.arange(len(sizes)) < probes) | (
                    preceding_counts <= k
                )
                np.put_along_axis(is_probed, ranking, should_probe, axis=1)
                rows, partitions = np.nonzero(is_probed)
                bounds = find_run_bounds(
                    rows * len(sizes) + partition_to_bucket[partitions]
                )
                buckets = partition_to_bucket[partitions[bounds[:-1]]].astype(np.int32)
                routed = chunk.take(rows[bounds[:-1]]).append_column(
                    "shelf", pa.array(buckets)
                )
                yield routed.append_column(
                    "probed", Lists(np.int32(partitions), bounds).to_arrow()
                )

    schema_ddl = queries.schema.toDDL()
    return queries.mapInArrow(route, f"{schema_ddl}, shelf int, probed array<int>")


def _select_candidates(vector_block: pa.Table, dimension: int, k: int) -> pa.Table:
    """Return the block's vectors that could be in a query's top ``k``, sorted by partition.

    Identical vectors tie for every query, so only their ``k + 1`` smallest ids are needed (one may
    be the query's own). This caps the inner products computed for a large group of duplicates.
    """
    vectors = np.ascontiguousarray(_to_matrix(vector_block["embedding"], dimension))
    vector_bytes = vectors.view(f"V{vectors.itemsize * dimension}").ravel()
    codes = np.unique(vector_bytes, return_inverse=True)[1]
    groups = (
        vector_block["partition"].to_numpy().astype(np.int64) * len(vector_block)
        + codes
    )
    order = np.lexsort([vector_block["vec_id"].to_numpy(), groups])
    return vector_block.take(
        order[concat_ranges(0, np.diff(find_run_bounds(groups[order]))) <= k]
    )


def _rerank(
    query_block: pa.Table, vector_block: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` vectors in the block, restricted to its probed partitions.

    Matrix multiplication produces a shortlist. Its rounding error depends on a vector's position in
    the matrix, so the shortlist is rescored in a fixed summation order to make equal vectors tie.
    """
    queries, vectors = (
        _to_matrix(table["embedding"], dimension)
        for table in (query_block, vector_block)
    )
    query_ids = query_block["vec_id"].to_numpy()
    vector_ids = vector_block["vec_id"].to_numpy()
    partitions = vector_block["partition"].to_numpy()
    tolerance = 1e-12 * np.abs(queries).sum(1) * np.abs(vectors).max(initial=0)
    batch_results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    for offset in range(0, len(queries) if len(vectors) else 0, QUERY_BATCH_SIZE):
        batch = slice(offset, offset + QUERY_BATCH_SIZE)
        probed = Lists.from_arrow(query_block["probed"][batch])
        products = np.full((len(probed), len(vectors)), -np.inf)
        query_indices = probed.owners
        for start, end in pairwise(find_run_bounds(partitions).tolist()):
            rows = query_indices[probed.values == partitions[start]]
            products[rows, start:end] = queries[offset + rows] @ vectors[start:end].T
        products[query_ids[batch, None] == vector_ids] = -np.inf

        kth = max(len(vectors) - k, 0)
        cutoffs = np.partition(products, kth, axis=1)[:, kth] - tolerance[batch]
        rows, columns = np.nonzero(
            products >= np.maximum(cutoffs, np.finfo(float).min)[:, None]
        )
        rows, scores = rows + offset, np.zeros(len(rows))
        for component in range(dimension):
            scores += queries[rows, component] * vectors[columns, component]
        order = np.lexsort([vector_ids[columns], -scores, rows])
        order = order[concat_ranges(0, np.diff(find_run_bounds(rows))) < k]
        batch_results.append((rows[order], columns[order], scores[order]))

    rows, columns, scores = map(np.concatenate, zip(*batch_results, strict=True))
    result_arrays = [query_ids[rows], vector_ids[columns], scores, partitions[columns]]
    return pa.table(result_arrays, ["query_id", "vec_id", "score", "partition"])
