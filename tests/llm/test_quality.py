"""Test both quality models for held-out accuracy, model structure and edge-case handling."""

import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

from rentmill.llm.quality.additive import (
    filter_by_quality_score,
    fit_additive_model,
    score_documents,
)
from rentmill.llm.quality.examples import Examples, collect_labelled_examples
from rentmill.llm.quality.rules import REPORTED_COUNTS, apply_quality_rules, fit_rules
from rentmill.llm.quality.trees import fit_forest
from rentmill.llm.queries import document_quality_scores, document_rule_verdicts
from rentmill.operators.bounded import create_small_dataframe
from tests.llm.corpus import query_corpus, documents, junk, prose
from tests.llm.test_text import reference_counts
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def examples(spark) -> Examples:
    rng = random.Random(1)
    rows = [
        (i, (prose if i % 3 else junk)(rng, rng.randint(60, 200))) for i in range(400)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(900)] + [
        (1, None),
        (None, 1),
        (2, 1),
        (4, 7),
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, "x")])
    return collect_labelled_examples(
        docs_df, create_small_dataframe(spark, labels, LABEL_SCHEMA), max_examples=300
    )


def test_training_sample_is_capped_and_excludes_unmatched_labels(examples):
    assert len(examples.labels) == len(examples.features) == 300


def test_pairwise_interactions_learn_xor():
    features = np.random.default_rng(1).random((3000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)
    train_examples = Examples(features[:2000], labels[:2000])

    def accuracy(model) -> float:
        return np.mean((model.predict(features[2000:]) > 0.5) == labels[2000:])

    model = fit_additive_model(train_examples, interactions=1)
    assert model.pairs.tolist() == [[1, 3]] and accuracy(model) > 0.93
    assert accuracy(fit_additive_model(train_examples, interactions=0)) < 0.6


def test_forest_enforces_monotonic_constraints_on_non_monotonic_labels():
    rng = np.random.default_rng(2)
    features = rng.random((3000, 3))
    signal = np.sin(12 * features).sum(1) + 3 * (features[:, 0] - features[:, 1])
    forest = fit_forest(
        Examples(features, (signal > rng.normal(size=3000)) * 1.0), [1, -1, 0]
    )

    def get_score_deltas(feature_index: int) -> np.ndarray:
        grid = np.repeat(features[:100], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 50), 100)
        return np.diff(forest.predict(grid).reshape(100, 50))

    assert get_score_deltas(0).min() >= -1e-12 < 0.01 < get_score_deltas(0).max()
    assert (
        get_score_deltas(1).max() <= 1e-12
        and get_score_deltas(2).min() < 0 < get_score_deltas(2).max()
    )
    assert np.mean((forest.predict(features) > 0.5) == (signal > 0)) > 0.8


def test_classifier_handles_edge_case_rows(spark, examples):
    rng = random.Random(2)
    model = fit_additive_model(examples)
    high_quality_text = prose(rng, 300_000)
    rows = [
        (1, high_quality_text),
        (1, high_quality_text),
        (None, junk(rng, 90)),
        (3, None),
        (4, ""),
    ]
    docs_df = documents(spark, rows).withColumn("score", lit("theirs"))
    scored_df = score_documents(docs_df, model)
    scores = [row.score for row in scored_df.collect()]
    assert (
        scores[0] == scores[1] > 0.8 > 0.2 > scores[2]
        and 0 <= scores[3] == scores[4] <= 1
    )
    assert "Exchange" not in get_physical_plan(scored_df)
    accepted_df = filter_by_quality_score(docs_df.where(length("text") > 0), model)
    assert_same_rows(accepted_df.drop("text"), [(1, "theirs")] * 2)


def test_rules_handle_edge_case_rows_and_threshold_boundaries(spark, examples):
    rng = random.Random(3)
    words = prose(rng, 100).split()
    texts = [
        None,
        "",
        words[:49],
        words[:50],
        words[:75] + words[:25],
        words[:74] + words[:25],
    ]
    texts = [" ".join(text) if text else text for text in texts]
    texts += [junk(rng, 90), prose(rng, 300_000)]
    docs_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "kept", lit("theirs")
    )
    result_df = apply_quality_rules(docs_df, fit_rules(examples))
    assert get_physical_plan(result_df).count("text_quality(") == 1
    rows = result_df.collect()
    assert [row.base_failed for row in rows] == [
        True,
        True,
        True,
        False,
        False,
        True,
        False,
        False,
    ]
    assert [row.kept for row in rows] == [
        False,
        False,
        False,
        True,
        True,
        False,
        False,
        True,
    ]


def test_empty_training_set_yields_neutral_models(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, prose(random.Random(4), 80))])
    examples = collect_labelled_examples(
        empty_df, create_small_dataframe(spark, [], LABEL_SCHEMA)
    )
    model = fit_additive_model(examples)
    rules = fit_rules(examples)
    assert score_documents(docs_df, model).first().score == 0.5
    assert apply_quality_rules(docs_df, rules).first().kept
    assert (
        score_documents(empty_df, model).collect()
        == apply_quality_rules(empty_df, rules).collect()
    )


def test_held_out_accuracy_without_label_leakage_on_sample_corpus(
    spark, medium_dir, tmp_path
):
    labels = dict(query_corpus(medium_dir, "SELECT doc_id, quality FROM labels"))
    scored_rows = document_quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    held_out = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.95

    flipped_labels = labels | {row.doc_id: 1 - labels[row.doc_id] for row in held_out}
    table = pa.table(
        {"doc_id": list(flipped_labels), "quality": list(flipped_labels.values())}
    )
    pq.write_table(table, tmp_path / "labels.parquet")
    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    assert_same_rows(
        document_quality_scores(spark, str(tmp_path)), scored_rows, tolerance=0
    )


def test_rule_counts_and_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    texts = dict(query_corpus(medium_dir, "SELECT doc_id, text FROM documents"))
    labels = dict(query_corpus(medium_dir, "SELECT doc_id, quality FROM labels"))
    rows = document_rule_verdicts(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = reference_counts(texts[row.doc_id])
        assert [row[name] for name in REPORTED_COUNTS] == [
            expected[n] for n in REPORTED_COUNTS
        ]
    held_out = [row for row in rows if zlib.crc32(b"%d" % row.doc_id) % 5 == 0]
    eval_rows = [
        row for row in held_out if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) >= 0.95
