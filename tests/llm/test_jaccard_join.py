"""The partition-based Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from rentmill.catalog import sql_definition
from rentmill.llm.dedup.index import SimilarityConfig, allocate_probes
from rentmill.llm.dedup.join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from rentmill.llm.queries import document_duplicate_groups
from tests.llm.corpus import query_corpus, documents, generate_words
from tests.llm.test_text import reference_shingles
from tests.support.compare import assert_same_rows


def generate_near_duplicates(seed: int) -> list[tuple[int, str | None]]:
    """Generate variants around the threshold and band boundaries, a transitive chain and edge cases."""
    rng = random.Random(seed)
    texts = [None, "", " \n", "One", "one", "ONE two", "one\ttwo", "É", "é"]
    for size in (8, 9, 12, 19, 20, 34, 36, 38, 66, 70, 130, 136, 260, 520, *[90] * 3):
        base_words = generate_words(rng, size)
        for _ in range(60 if size == 90 else 9):
            words = base_words[: size - rng.randint(0, size // 6)]
            for _ in range(rng.randint(0, size // 45)):
                words[rng.randrange(len(words))] = rng.choice(base_words)
            texts.append(
                " ".join(words + generate_words(rng, rng.randint(0, size // 8)))
            )
    chain_words = generate_words(rng, 300)
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 200, 10)]
    texts += rng.choices(texts, k=20)
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


def reference_similar_pairs(
    rows, config: SimilarityConfig
) -> list[tuple[int, int, float]]:
    shingles = {doc_id: reference_shingles(text, config.width) for doc_id, text in rows}
    return [
        (b, a, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= config.percent * len(shingles[a] | shingles[b])
    ]


def reference_clusters(rows, config: SimilarityConfig) -> list[tuple[int, int, int]]:
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for left_id, right_id, _ in reference_similar_pairs(rows, config):
        merged = clusters[left_id] | clusters[right_id]
        clusters.update(dict.fromkeys(merged, merged))
    return [
        (i, len(reference_shingles(text, config.width)), min(clusters[i]))
        for i, text in rows
    ]


def test_groups_match_reference_when_clusters_exceed_task_size(spark):
    rows = generate_near_duplicates(1)
    config = SimilarityConfig(task_shingles=2500)
    assert any(jaccard == 0.8 for *_, jaccard in reference_similar_pairs(rows, config))
    groups_df = find_near_duplicate_groups(
        documents(spark, rows).repartition(3), config
    )
    assert_same_rows(groups_df, reference_clusters(rows, config))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(5, 80, 6000), SimilarityConfig(2, 55)]
)
def test_finds_all_similar_pairs_of_distinct_texts(spark, similarity):
    rows = generate_near_duplicates(2)
    pairs = reference_similar_pairs(rows, similarity)
    duplicate_ids = {left_id for left_id, _, jaccard in pairs if jaccard == 1}
    expected = [
        (left_id, right_id, jaccard)
        for left_id, right_id, jaccard in pairs
        if right_id not in duplicate_ids
        and (jaccard == 1 or left_id not in duplicate_ids)
    ]
    assert_same_rows(find_similar_pairs(documents(spark, rows), similarity), expected)


def test_shared_boilerplate_generates_no_candidates(spark):
    rng = random.Random(3)
    boilerplate = generate_words(rng, 100)
    rows = [(i, " ".join(boilerplate + generate_words(rng, 80))) for i in range(300)]
    near_duplicate = (300, rows[0][1] + " postscript")
    probes_df = allocate_probes(
        documents(spark, [*rows, near_duplicate]), SimilarityConfig()
    )
    assert {row.doc_id for row in probes_df.collect()} == {0, 300}


def test_deduplication_keeps_one_row_per_group_with_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(4), 200_000))
    rows = [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, "a b"),
        (3, "a b"),
        (4, "A B"),
        (5, None),
        (6, ""),
    ]
    rows += [(None, "a b"), (None, None), (7, "x"), (7, "y"), (8, "y")]
    docs_df = documents(spark, rows).withColumns({"row": lit(1), "count": lit(2)})
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (1, long_text),
        (3, "a b"),
        (5, None),
        (6, ""),
        (None, "a b"),
        (None, None),
        (7, "x"),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_groups_match_sql_definition_on_sample_corpus(spark, medium_dir):
    expected = query_corpus(medium_dir, sql_definition("document_duplicate_groups"))
    assert_same_rows(document_duplicate_groups(spark, medium_dir), expected)


def test_rejects_thresholds_spanning_more_than_two_bands():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=49)
