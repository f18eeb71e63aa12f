"""Compare approximate nearest-neighbour search over learned partitions with brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rentmill.llm.queries import embedding_neighbours
from rentmill.llm.search.neighbours import (
    build_index,
    find_nearest_neighbours,
    estimate_probes_for_recall,
)
from rentmill.llm.search.router import partition_graph, build_knn_graph
from rentmill.operators.bounded import create_small_dataframe
from tests.llm.corpus import query_corpus
from tests.support.compare import assert_same_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 16))[rng.integers(40, size=count)]
    return (centroids + 0.3 * rng.normal(size=(count, 16))) * rng.uniform(
        0.9, 1.1, (count, 1)
    )


def brute_force_knn(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidates = (
            (-math.sumprod(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        )
        rows += [
            (query_id, rank, i, -s)
            for rank, (s, i) in enumerate(sorted(candidates)[:k], start=1)
        ]
    return rows


def recall(actual, expected) -> float:
    return len({(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}) / len(
        expected
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    neighbours = build_knn_graph(generate_clustered_vectors(2000))
    partition_ids = partition_graph(neighbours, 16, np.random.default_rng(0))
    assert np.bincount(partition_ids).max() <= 138 and len(set(partition_ids)) == 16
    assert np.mean(partition_ids[neighbours] == partition_ids[:, None]) > 0.8


def test_few_probes_reach_target_recall_on_clustered_vectors(spark):
    vectors = dict(enumerate(generate_clustered_vectors(4000).tolist()))
    embeddings_df = create_small_dataframe(spark, vectors.items(), EMBEDDING_SCHEMA)
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    index = build_index(embeddings_df, max_sample=2000)
    assert index.sizes.sum() == 4000 and index.router.partitions == 32
    probes = estimate_probes_for_recall(index, queries_df, 10, max_queries=80)
    actual = find_nearest_neighbours(index, queries_df, 10, probes).collect()
    assert probes <= 6 and len(actual) == 2000
    assert recall(actual, brute_force_knn(vectors, range(0, 4000, 20), 10)) >= 0.9


def test_tiled_search_matches_brute_force_with_duplicate_vectors(spark):
    matrix = generate_clustered_vectors(600)
    matrix[::3] = 2 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = create_small_dataframe(spark, vectors.items(), EMBEDDING_SCHEMA)
    index = build_index(embeddings_df)
    queries_df = embeddings_df.where("vec_id % 4 = 0")
    neighbours_df = find_nearest_neighbours(
        index, queries_df, 7, index.router.partitions, block_rows=50
    )
    assert_same_rows(
        neighbours_df.drop("partition"), brute_force_knn(vectors, range(0, 600, 4), 7)
    )
    assert (
        find_nearest_neighbours(index, queries_df, 300, probes=1).count() == 150 * 300
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [0.5, 0.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = create_small_dataframe(
        spark, [*rows, *enumerate(invalid_vectors, start=4)], EMBEDDING_SCHEMA
    )
    embeddings_df = embeddings_df.withColumns(
        {"partition": lit("theirs"), "score": lit(0)}
    )
    neighbours_df = find_nearest_neighbours(
        build_index(embeddings_df), embeddings_df.where("vec_id != 3"), 20, probes=1
    )
    expected = [(1, 1, 3, 0.5), (1, 2, 2, -3.0), (2, 1, 3, -1.5), (2, 2, 1, -3.0)]
    assert_same_rows(neighbours_df.drop("partition"), expected)


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_small_dataframe(spark, [], EMBEDDING_SCHEMA)
    index = build_index(empty_df)
    assert (
        find_nearest_neighbours(
            index, empty_df, 5, estimate_probes_for_recall(index, empty_df, 5)
        ).count()
        == 0
    )


def test_recall_on_sample_corpus(spark, medium_dir):
    vectors = dict(query_corpus(medium_dir, "SELECT vec_id, embedding FROM embeddings"))
    expected = brute_force_knn(vectors, [i for i in vectors if i % 20 == 0], 20)
    actual = embedding_neighbours(spark, medium_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    exact_scores = [
        math.sumprod(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(exact_scores, abs=1e-14)
