"""Exact Jaccard self-join of a corpus, based on partitioning the shingle universe.

Follows Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015):
``segments`` implements the pigeonhole signatures, ``index`` the posting lists and their cost-based
selection, and ``verification`` the exact similarity check. Texts with identical shingle sets are
reduced to one representative. Shingles are compared by their 64-bit hashes.

A document's shingle set is its distinct word n-grams, with ASCII letters lowercased. A text with
fewer than n words is a single shingle. Null texts and texts without words have an empty set and
never match, and neither do rows with a null ``doc_id``. Rows that share an id are treated as one
document, which can match on any of its texts. Only the ``doc_id`` and ``text`` columns are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
)

from rentmill.llm.cluster import ship_library
from rentmill.llm.dedup.index import (
    FINGERPRINT_COLUMNS,
    SimilarityConfig,
    allocate_probes,
    find_candidate_ids,
    summarize_shingle_sets,
)
from rentmill.llm.dedup.verification import (
    cluster_candidates,
    find_links_across_blocks,
    find_links_within_blocks,
    find_unresolved_postings,
)
from rentmill.operators.components import connected_components
from rentmill.operators.joins import join_on
from rentmill.workspace import (
    snapshot_with_metrics,
    prompt_shuffle_cleanup,
    materialize_result,
    snapshot,
)

NEAR_DUPLICATE = SimilarityConfig(width=5, percent=80)


@dataclass(frozen=True)
class _Candidates:
    """Candidate generation output, shared by the group and pair joins.

    ``copies`` maps the ids of exact duplicates to their representatives.
    """

    sets: DataFrame
    copies: DataFrame
    probing: DataFrame
    clusters: DataFrame
    has_large_clusters: bool


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = NEAR_DUPLICATE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component, or null if the row has no
    id. Empty input yields no rows. Pairs that are already connected are not verified, so even a
    very large group of near duplicates takes linear time.
    """

    def build_groups() -> DataFrame:
        candidates = _find_candidates(docs, config)
        within_block_links = find_links_within_blocks(
            candidates.probing, candidates.clusters, config, spanning=True
        )
        parents = connected_components(candidates.copies.union(within_block_links))
        if candidates.has_large_clusters:
            members = _with_component(
                candidates.clusters.where(col("blocks") > 1), parents
            )
            postings, metrics = snapshot_with_metrics(
                find_unresolved_postings(candidates.probing, members),
                entries=count("*"),
            )
            if metrics["entries"]:
                cross_block_links = find_links_across_blocks(
                    candidates.probing, postings, config, spanning=True
                )
                parents = connected_components(parents.union(cross_block_links))
        labelled = _with_component(
            candidates.sets.select("doc_id", "n_shingles"), parents
        )
        return labelled.withColumnRenamed("component", "component_id")

    with prompt_shuffle_cleanup(docs.sparkSession):
        return materialize_result(docs.sparkSession, build_groups)


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = NEAR_DUPLICATE
) -> DataFrame:
    """Return each matching pair as ``doc_id``, a smaller ``other_id`` and their ``jaccard`` similarity.

    Documents with identical shingle sets are paired only with the smallest id among them, with a
    similarity of 1. That id represents them in all other pairs. Empty input yields no rows.
    """

    def build_pairs() -> DataFrame:
        candidates = _find_candidates(docs, config)
        is_single_block = col("blocks") == 1
        small_clusters = candidates.clusters.where(is_single_block)
        links = find_links_within_blocks(
            candidates.probing, small_clusters, config, spanning=False
        )
        if candidates.has_large_clusters:
            members = candidates.clusters.where(~is_single_block).withColumn(
                "component", col("doc_id")
            )
            postings = snapshot(find_unresolved_postings(candidates.probing, members))
            cross_block_links = find_links_across_blocks(
                candidates.probing, postings, config, spanning=False
            )
            links = links.union(cross_block_links)
        all_links = links.union(candidates.copies.withColumn("jaccard", lit(1.0)))
        return all_links.toDF("doc_id", "other_id", "jaccard").distinct()

    with prompt_shuffle_cleanup(docs.sparkSession):
        return materialize_result(docs.sparkSession, build_pairs)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = NEAR_DUPLICATE
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``find_near_duplicate_groups`` group.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    duplicate_ids, metrics = snapshot_with_metrics(
        find_near_duplicate_groups(docs, config)
        .groupBy("doc_id", (col("doc_id") == col("component_id")).alias("stays"))
        .count()
        .where(~col("stays") | (col("count") > 1)),
        repeated=count_if("stays"),
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = rows.join(duplicate_ids, "doc_id", "left_anti")
    if metrics["repeated"]:
        tied_rows = rows.join(
            snapshot(duplicate_ids.where("stays")), "doc_id", "left_semi"
        )
        first_row = min_by("row", struct(isnull("row.text"), "row.text")).alias("row")
        deduplicated = deduplicated.union(tied_rows.groupBy("doc_id").agg(first_row))
    return deduplicated.select("row.*")


def _find_candidates(docs: DataFrame, config: SimilarityConfig) -> _Candidates:
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sets, set_metrics = snapshot_with_metrics(
        summarize_shingle_sets(texts, config), shingles=F.sum("n_shingles")
    )

    has_id = col("doc_id").isNotNull()
    texts, valid_sets = texts.where(has_id), sets.where(
        has_id & (col("n_shingles") > 0)
    )
    representatives = valid_sets.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("doc_id").alias("parent")
    )
    valid_sets = snapshot(
        join_on(valid_sets, representatives, FINGERPRINT_COLUMNS).drop(
            *FINGERPRINT_COLUMNS
        )
    )
    is_duplicate = col("doc_id") > col("parent")
    exact_duplicates = valid_sets.where(is_duplicate).select(
        col("doc_id").alias("node"), "parent"
    )

    def build_probes() -> DataFrame:
        num_buckets = config.parts(set_metrics["shingles"])
        candidate_ids = snapshot(
            find_candidate_ids(
                texts, valid_sets.where(~is_duplicate), config, num_buckets
            )
        )
        return allocate_probes(
            texts.join(candidate_ids, "doc_id", "left_semi").distinct(), config
        )

    doc_probes = materialize_result(spark, build_probes)
    clusters, cluster_metrics = snapshot_with_metrics(
        cluster_candidates(doc_probes, config), blocks=F.max("blocks")
    )
    return _Candidates(
        sets,
        exact_duplicates,
        doc_probes,
        clusters,
        (cluster_metrics["blocks"] or 0) > 1,
    )


def _with_component(df: DataFrame, parents: DataFrame) -> DataFrame:
    labelled = df.join(parents.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", coalesce("component", "doc_id"))
