"""Source mixing is deterministic and meets its targets, overall and in every stream prefix."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import col, desc, lit

from rentmill.llm.mixing import mix_sources
from rentmill.llm.queries import standard_mix
from rentmill.llm.running_totals import with_running_totals
from rentmill.operators.bounded import create_small_dataframe
from tests.llm.corpus import prose, split_words
from tests.support.compare import assert_same_rows

CORPUS_SCHEMA = "doc_id bigint, source string, text string"
MAX_DOC_LENGTH = 30
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(
        ["B", "a", "a1", "hot", "é", "😀", None], [1, 3, 4, 20, 2, 6, 3], k=900
    )
    rows = [
        (i, source, prose(rng, rng.randint(1, MAX_DOC_LENGTH)))
        for i, source in enumerate(sources)
    ]
    return [*rows, rows[0], (None, "a", "no id"), (901, "a", None), (902, "silent", "")]


def reference_targets(rows) -> dict:
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle([5, 2, 1])))
    remaining_budget, targets = Fraction(3, 2) * sizes.total(), {}
    while True:
        allocations = {
            source: remaining_budget * weights[source] / sum(weights.values())
            for source in weights
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


@pytest.fixture(scope="module")
def mix(spark):
    docs_df = create_small_dataframe(spark, make_corpus(), CORPUS_SCHEMA)
    return standard_mix(
        docs_df.withColumns({"size": lit("theirs"), "position": lit(0)})
    )


def test_each_source_meets_target_within_tolerance(mix):
    report = mix.report().collect()
    targets = reference_targets(make_corpus())
    sampled_words = Counter()
    sizes = [(doc_id, len(split_words(text))) for doc_id, _, text in make_corpus()]
    assert_same_rows([(row.doc_id, row.size) for row in report], sizes)
    for row in report:
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 2 * MAX_DOC_LENGTH
        for source, target in targets.items()
    )
    assert 0 <= sum(targets.values()) - sampled_words.total() < MAX_DOC_LENGTH


def test_every_stream_prefix_matches_target_proportions(mix):
    targets = reference_targets(make_corpus())
    stream = mix.stream.orderBy("position").collect()
    assert [row.position for row in stream] == list(range(1, len(stream) + 1))
    emitted_words, epochs = Counter(), Counter()
    for row in stream:
        assert row.epoch >= epochs[row.source]
        emitted_words[row.source] += row.size
        epochs[row.source] = row.epoch
        share = targets[row.source] / sum(targets.values())
        assert row.finish_time == pytest.approx(emitted_words[row.source] / share)
        assert (
            abs(emitted_words[row.source] - share * emitted_words.total())
            <= 3 * MAX_DOC_LENGTH
        )


def test_documents_returns_unchanged_row_per_stream_position(mix):
    sampled_df = mix.documents()
    assert (
        sampled_df.columns == mix.docs.columns
        and not sampled_df.subtract(mix.docs).count()
    )
    positions_df = mix.documents(position="position").select("doc_id", "position")
    assert_same_rows(positions_df, mix.stream.select("doc_id", "position").collect())


def test_mix_is_independent_of_partitioning_and_row_order(spark, mix, configure):
    configure(NO_COALESCE_CONF)
    reordered_mix = standard_mix(
        create_small_dataframe(spark, make_corpus()[::-1], CORPUS_SCHEMA).repartition(5)
    )
    assert_same_rows(reordered_mix.report(), mix.report().collect())


def test_caps_targets_at_max_epochs_and_skips_unweighted_sources(spark):
    docs_df = create_small_dataframe(
        spark, [(1, "a", "x " * 300_000), (2, "b", "y z")], CORPUS_SCHEMA
    )
    weights_df = create_small_dataframe(
        spark, [("a", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    report_df = mix_sources(docs_df, weights_df, budget_ratio=10, max_epochs=3).report()
    assert_same_rows(
        report_df.select("doc_id", "target", "taken"), [(1, 9e5, 900_000), (2, 0.0, 0)]
    )


def test_running_totals_carry_across_range_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    df = spark.range(500).withColumn("key", col("id") % 10 > 0)
    totals_df = with_running_totals(
        df, [desc("id")], {"total": col("id")}, keys=["key"]
    )
    expected = []
    for key in (False, True):
        ids = [i for i in reversed(range(500)) if (i % 10 > 0) == key]
        expected += [(i, key, total) for i, total in zip(ids, accumulate(ids))]
    assert_same_rows(totals_df, expected)
