"""Exact verification of candidate pairs: documents that probe the same posting list.

Candidate pairs are never materialized as rows. Documents that share posting lists, directly or
transitively, form a cluster, and each task verifies a bounded-size tile of that cluster. Most
clusters fit in a single tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from rentmill.llm.arrays import Lists, lengths_to_bounds
from rentmill.llm.dedup.index import SimilarityConfig
from rentmill.llm.text.words import build_shingle_sets
from rentmill.operators.components import connected_components, build_shared_key_edges
from rentmill.operators.joins import join_on
from rentmill.workspace import snapshot

# Fixed overhead added to each document's shingle count, to also limit the documents per tile.
DOCUMENT_WEIGHT = 300


def cluster_candidates(doc_probes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``weight``, ``cluster`` and the cluster's ``blocks`` count per ``doc_id`` with candidates."""
    postings = doc_probes.select("doc_id", explode("probes").alias("list"))
    parents = connected_components(build_shared_key_edges(postings, "doc_id", "list"))
    weights = doc_probes.groupBy("doc_id").agg(
        (F.sum("n_shingles") + DOCUMENT_WEIGHT).alias("weight")
    )
    members = weights.join(
        parents.toDF("doc_id", "cluster"), "doc_id", "left"
    ).withColumn("cluster", coalesce("cluster", "doc_id"))
    cluster_sizes = members.groupBy("cluster").agg(
        _blocks(config), count("*").alias("members")
    )
    return join_on(members, cluster_sizes.where(col("members") > 1), ["cluster"]).drop(
        "members"
    )


def find_links_within_blocks(
    doc_probes: DataFrame, clusters: DataFrame, config: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Verify candidate pairs within each cluster, or within each block of a large cluster.

    A large cluster is hash-partitioned into blocks twice, with different salts. Blocks from the two
    partitionings overlap, so a group of near duplicates of any size is connected in linear time.
    """
    salts = sequence(lit(1), least(col("blocks"), lit(2)).cast("int"))
    tiles = (
        doc_probes.join(clusters, "doc_id")
        .withColumn("tile_row", explode(salts))
        .withColumn("tile_column", pmod(xxhash64("doc_id", "tile_row"), "blocks"))
        .withColumn("component", col("doc_id"))
    )
    return _verify_tiles(tiles, config, spanning)


def find_unresolved_postings(doc_probes: DataFrame, members: DataFrame) -> DataFrame:
    """Return the entries of posting lists whose ``members`` still span more than one ``component``.

    A list's largest component does not need to be compared with itself. Entries from its other
    components are flagged with ``is_outsider``.
    """
    postings = doc_probes.select("doc_id", "probes").join(members, "doc_id")
    postings = postings.withColumn("list", explode("probes")).drop("probes")
    unresolved_lists = (
        postings.groupBy("list", "component")
        .count()
        .groupBy("list")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            count("*").alias("parts"),
        )
        .where(col("parts") > 1)
    )
    is_outsider = col("component") != col("largest.component")
    unresolved_postings = join_on(postings, unresolved_lists, ["list"])
    return unresolved_postings.select(
        *postings.columns, is_outsider.alias("is_outsider")
    )


def find_links_across_blocks(
    doc_probes: DataFrame, postings: DataFrame, config: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Verify each ``is_outsider`` entry from ``find_unresolved_postings`` against the rest of its list.

    Each tile pairs a block of outsiders with a block of the cluster, and contains only the
    documents that share a posting list across the two blocks.
    """
    outsiders = postings.where("is_outsider")
    outsider_blocks = (
        outsiders.select("cluster", "doc_id", "weight")
        .distinct()
        .groupBy("cluster")
        .agg(_blocks(config))
    )

    def group_by_block(entries: DataFrame, block_col: str) -> DataFrame:
        block = pmod(xxhash64("doc_id"), "blocks").alias(block_col)
        docs = collect_list(struct("doc_id", "component")).alias(f"{block_col}_docs")
        return entries.groupBy("cluster", "list", block).agg(docs)

    row_blocks = group_by_block(
        join_on(outsiders.drop("blocks"), outsider_blocks, ["cluster"]), "tile_row"
    )
    tile_docs = collect_list(concat("tile_row_docs", "tile_column_docs"))
    tiles = (
        row_blocks.join(group_by_block(postings, "tile_column"), ["cluster", "list"])
        .groupBy("cluster", "tile_row", "tile_column")
        .agg(array_distinct(flatten(tile_docs)).alias("docs"))
        .select("cluster", "tile_row", "tile_column", inline("docs"))
    )
    return _verify_tiles(doc_probes.join(snapshot(tiles), "doc_id"), config, spanning)


def _blocks(config: SimilarityConfig) -> Column:
    return ceil(F.sum("weight") / config.task_shingles).alias("blocks")


def _verify_tiles(
    tiles: DataFrame, config: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return verified links as ``node``, a smaller ``parent`` and their ``jaccard`` similarity.

    If ``spanning`` is set, return only enough links to connect each component, without ``jaccard``.
    """

    def find_all_links(tile: pa.Table) -> pa.Table:
        doc_ids = tile["doc_id"].to_numpy()
        links = [(doc_ids[:0], doc_ids[:0], np.empty(0))]
        for row, matches, jaccard in _iter_verified_matches(tile, config, doc_ids):
            links.append(
                (doc_ids[matches], np.full(len(matches), doc_ids[row]), jaccard)
            )
        return pa.table(
            list(map(np.concatenate, zip(*links))), ["node", "parent", "jaccard"]
        )

    def find_spanning_links(tile: pa.Table) -> pa.Table:
        initial_components = tile["component"].to_numpy()
        components = initial_components.copy()
        for row, matches, _ in _iter_verified_matches(tile, config, components):
            to_merge = np.append(components[matches], components[row])
            components[np.isin(components, to_merge)] = to_merge.min()
        return pa.table({"node": initial_components, "parent": components}).filter(
            initial_components > components
        )

    tile_keys = ["cluster", "tile_row", "tile_column"]
    grouped = tiles.select(*tile_keys, "doc_id", "component", "text", "probes").groupBy(
        *tile_keys
    )
    if spanning:
        return grouped.applyInArrow(find_spanning_links, "node bigint, parent bigint")
    return grouped.applyInArrow(
        find_all_links, "node bigint, parent bigint, jaccard double"
    )


def _iter_verified_matches(
    tile: pa.Table, config: SimilarityConfig, components: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(row, matching_rows, jaccard)`` for each row that matches candidates with a larger id.

    Rows in the same component are not compared. The caller may merge ``components`` in place while
    iterating.
    """
    doc_ids = tile["doc_id"].to_numpy()
    shingles, num_shingles = _factorize_lists(
        build_shingle_sets(tile["text"], config.width)
    )
    probes, num_lists = _factorize_lists(Lists.from_arrow(tile["probes"]))
    posting_lists = Lists.grouped(probes.values, probes.owners, num_lists)
    sizes = shingles.lengths
    last_seen_row = np.full(num_shingles, -1, np.int32)

    for row in np.argsort(doc_ids):
        is_eligible = (doc_ids > doc_ids[row]) & (components != components[row])
        if not is_eligible.any():
            continue
        is_candidate = np.zeros(len(tile), bool)
        is_candidate[posting_lists.values[posting_lists.positions(probes[row])]] = True
        candidates = np.flatnonzero(is_candidate & is_eligible)
        last_seen_row[shingles[row]] = row
        is_common = (
            last_seen_row[shingles.values[shingles.positions(candidates)]] == row
        )
        intersection_sizes = Lists(
            is_common, lengths_to_bounds(sizes[candidates])
        ).sums()
        union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
        if (is_match := 100 * intersection_sizes >= config.percent * union_sizes).any():
            yield row, candidates[is_match], (intersection_sizes / union_sizes)[
                is_match
            ]


def _factorize_lists(lists: Lists) -> tuple[Lists, int]:
    """Encode values as dense zero-based codes. Return the encoded lists and the distinct count."""
    uniques, codes = np.unique(lists.values, return_inverse=True)
    return Lists(codes, lists.bounds), len(uniques)
