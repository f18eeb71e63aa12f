"""Sequence packing preserves every token, minimizes padding and co-locates related documents."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64
from tokenizers import Tokenizer

from rentmill.llm.arrays import Lists
from rentmill.llm.packing import links as linking
from rentmill.llm.packing import tokens
from rentmill.llm.packing.bm25 import (
    Postings,
    ShardIndex,
    _build_postings,
    compute_corpus_statistics,
    map_shards,
)
from rentmill.llm.packing.links import (
    NEIGHBOURS,
    _Block,
    _search_block,
    find_top_neighbours,
)
from rentmill.llm.packing.windows import assemble_sequences, pack_documents
from rentmill.llm.queries import TOKENIZER_NAME, packed_piece_report
from rentmill.operators.bounded import create_small_dataframe
from tests.llm.corpus import query_corpus, documents, generate_words, prose

TEXT_FRAGMENTS = [*" \t\n\r\x1c\x85\xa0\u2003", "  ", "'s", "'", "a", "The"]
TEXT_FRAGMENTS += ["é", "😀", "12", ",", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return str(tokenizer_dir / TOKENIZER_NAME)


def reference_encoder(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_of(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def sequence_lengths(pieces) -> list[int]:
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(tokenizer_dir, name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 20)
    path = tokenizer_dir / name
    encoder = tokens.Encoder(path.read_text(encoding="utf-8"))
    reference_encode = reference_encoder(path)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
            | st.text()
        )
    )
    @example(["a\n\n", "b", "", "c", ".."])
    def assert_matches_reference(texts):
        assert list(map(ids_of, encoder.encode(texts))) == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_shard_bm25_scores_use_global_corpus_statistics(spark):
    rng = random.Random(1)
    vocabulary = generate_words(rng, 300)
    zipf_weights = [1 / rank for rank in range(1, 301)]
    texts = [
        ", ".join(rng.choices(vocabulary, zipf_weights, k=size)) for size in range(120)
    ]
    term_freqs = [Counter(re.findall(r"\w+", text)) for text in texts]
    doc_freq = Counter(term for doc in term_freqs for term in doc)
    mean_length = sum(doc.total() for doc in term_freqs) / len(term_freqs)

    def bm25(query: Counter, doc: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * doc.total() / mean_length)
        idf = {
            t: math.log(1 + (120 - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
            for t in query
        }
        return sum(idf[t] * doc[t] * 2.2 / (doc[t] + length_norm) for t in query)

    def score_all_pairs(shard, postings):
        index = ShardIndex(postings, len(shard))
        return pa.table(
            {"scores": [index.scores(query_id) for query_id in range(len(shard))]}
        )

    docs_df = documents(spark, enumerate(texts)).repartition(3)
    shard_df = docs_df.where("doc_id < 60").withColumn("shard", lit(0).cast("bigint"))
    statistics = compute_corpus_statistics(docs_df)
    rows = map_shards(
        shard_df, statistics, ["doc_id"], score_all_pairs, "scores array<double>"
    ).collect()
    for query_id in (0, 7, 59):
        expected = [bm25(term_freqs[query_id], doc) for doc in term_freqs[:60]]
        assert np.delete(rows[query_id].scores, query_id) == pytest.approx(
            np.delete(expected, query_id), 1e-5
        )


def test_rare_terms_keep_exact_document_frequency_in_large_vocabulary(spark):
    texts = [" ".join(f"t{i // 2}x{n}" for n in range(3000)) for i in range(200)]
    docs_df = documents(spark, enumerate(texts))

    def score_duplicate(shard, postings):
        return pa.table(
            {"score": ShardIndex(postings, len(shard)).scores(0)[1:].astype(float)}
        )

    shard_df = docs_df.where("doc_id < 2").withColumn("shard", lit(0).cast("bigint"))
    scores_df = map_shards(
        shard_df,
        compute_corpus_statistics(docs_df),
        ["doc_id"],
        score_duplicate,
        "score double",
    )
    assert scores_df.first().score == pytest.approx(
        3000 * math.log1p(198.5 / 2.5), 1e-4
    )


def reference_bm25(texts: list[str]) -> np.ndarray:
    """Return BM25 scores with queries as rows and documents as columns; identical texts score 0."""
    term_freqs = [Counter(text.split()) for text in texts]
    vocabulary = sorted(set().union(*term_freqs))
    counts = np.array([[doc[term] for term in vocabulary] for doc in term_freqs])
    doc_freq = (counts > 0).sum(0)
    lengths = counts.sum(1, keepdims=True)
    idf = np.log1p((len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = (
        idf * counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    )
    return (counts > 0) @ weights.T * np.not_equal.outer(texts, texts)


@pytest.mark.parametrize("blocks", [2, 20])
def test_top_neighbours_match_corpus_wide_reference(spark, blocks):
    rng = random.Random(5)
    texts = [" ".join(generate_words(rng, rng.randint(1, 20))) for _ in range(700)]
    texts += [*texts[:20], "", "unshared"]
    docs_df = documents(spark, enumerate(texts))
    id_by_hash = dict(docs_df.select(xxhash64("text"), "doc_id").collect())
    edges_df = find_top_neighbours(docs_df, compute_corpus_statistics(docs_df), blocks)
    scores = reference_bm25(texts)
    actual = {
        (id_by_hash[edge.wording], edge.rank): scores[
            id_by_hash[edge.wording], id_by_hash[edge.neighbour]
        ]
        for edge in edges_df.collect()
    }
    distinct_ids = list(id_by_hash.values())
    expected = {
        (query_id, rank): score
        for query_id in distinct_ids
        for rank, score in enumerate(
            np.sort(scores[query_id, distinct_ids])[::-1][:NEIGHBOURS], 1
        )
        if score
    }
    assert actual == pytest.approx(expected, 1e-5)


def test_indexing_large_shard_uses_bounded_memory():
    texts = pa.array(["incomprehensibility " * 100] * 4000)
    tracemalloc.start()
    try:
        terms, posting_lists, term_freqs, lengths = _build_postings(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(terms) == 1 and posting_lists[0].tolist() == list(range(4000))
    assert {*term_freqs, *lengths} == {100} and peak_bytes < 30e6


def test_searching_with_long_queries_uses_bounded_memory():
    num_docs = 1000
    num_terms = 20_000
    docs_per_term = 40
    doc_ids = np.arange(num_terms)[:, None] % 25 + np.arange(docs_per_term) * 25
    posting_lists = Lists(
        doc_ids.ravel().astype(np.int32), np.arange(num_terms + 1) * docs_per_term
    )
    block = _Block(
        np.arange(num_docs),
        Postings(np.arange(num_terms), posting_lists, np.ones(doc_ids.size, "f4")),
    )
    tracemalloc.start()
    try:
        neighbours, scores = _search_block(block, block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        neighbours[0].tolist() == list(range(25, 225, 25))
        and (scores == num_terms / 25).all()
    )
    assert peak_bytes < 50e6


def test_candidates_per_text_are_bounded_regardless_of_block_count(
    spark, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    candidate_count = spark.sparkContext.accumulator(0)
    original_search = linking._search_tiles

    def search_and_count(batches):
        for batch in original_search(batches):
            candidate_count.add(len(batch))
            yield batch

    monkeypatch.setattr(linking, "_search_tiles", search_and_count)
    docs_df = documents(spark, [(i, f"shared shared own{i}") for i in range(300)])
    assert (
        len(
            find_top_neighbours(
                docs_df, compute_corpus_statistics(docs_df), 16
            ).collect()
        )
        == 300 * NEIGHBOURS
    )
    assert 300 * NEIGHBOURS <= candidate_count.value <= 4 * 300 * NEIGHBOURS


def test_search_task_receives_each_query_and_candidate_block_once(spark, monkeypatch):
    block_counts = {
        side: spark.sparkContext.accumulator(0) for side in ("seeds", "others")
    }
    original_search = linking._search_tiles

    def count_blocks(batches):
        for batch in batches:
            for side, count in block_counts.items():
                count.add(len(batch) - batch[side].null_count)
            yield batch

    monkeypatch.setattr(
        linking, "_search_tiles", lambda batches: original_search(count_blocks(batches))
    )
    docs_df = documents(spark, [(i, f"shared shared own{i}") for i in range(300)])
    assert (
        len(
            find_top_neighbours(
                docs_df, compute_corpus_statistics(docs_df), 16
            ).collect()
        )
        == 300 * NEIGHBOURS
    )
    assert (
        block_counts["others"].value == 6 * 16 and block_counts["seeds"].value <= 6 * 4
    )


def test_score_ties_break_by_smaller_hash_across_blocks(spark):
    docs_df = documents(spark, [(i, f"shared shared own{i}") for i in range(900)])
    text_hashes = sorted(
        text_hash for (text_hash,) in docs_df.select(xxhash64("text")).collect()
    )
    edges = find_top_neighbours(
        docs_df, compute_corpus_statistics(docs_df), 9
    ).collect()
    assert sorted((edge.wording, edge.rank, edge.neighbour) for edge in edges) == [
        (query_hash, rank, neighbour_hash)
        for query_hash in text_hashes
        for rank, neighbour_hash in enumerate(
            [h for h in text_hashes if h != query_hash][:NEIGHBOURS], 1
        )
    ]


@pytest.mark.parametrize("strips", [1, 7, 1000])
def test_scores_are_independent_of_batch_size(monkeypatch, strips):
    rng = random.Random(9)
    texts = [" ".join(generate_words(rng, rng.choice([0, 1, 40]))) for _ in range(100)]
    terms, posting_lists, term_freqs, _ = _build_postings(pa.array(texts))
    block = _Block(
        np.arange(100), Postings(terms, posting_lists, term_freqs.astype("f4"))
    )
    counts = np.zeros((len(terms), 100))
    counts[posting_lists.owners, posting_lists.values] = term_freqs
    expected = (counts.T > 0) @ counts * (1 - np.eye(100))
    monkeypatch.setattr(linking, "STRIPS_AT_ONCE", strips)
    monkeypatch.setattr(linking, "SCORES_AT_ONCE", 700)
    neighbours, scores = _search_block(block, block)
    expected_neighbours = np.argsort(-expected, kind="stable")[:, :NEIGHBOURS]
    assert (
        scores.any()
        and (scores == np.take_along_axis(expected, expected_neighbours, 1)).all()
    )
    assert (neighbours == expected_neighbours)[scores > 0].all()


def test_scores_include_terms_beyond_dense_matrix_limit(monkeypatch):
    rng = random.Random(7)
    terms, posting_lists, term_freqs, _ = _build_postings(
        pa.array([prose(rng, 60) for _ in range(100)])
    )
    block = _Block(
        np.arange(100), Postings(terms, posting_lists, term_freqs.astype("f4"))
    )
    counts = np.zeros((len(terms), 100))
    counts[posting_lists.owners, posting_lists.values] = term_freqs
    expected = (counts.T > 0) @ counts * (1 - np.eye(100))
    monkeypatch.setattr(linking, "MAX_DENSE_CELLS", 300)
    neighbours, scores = _search_block(block, block)
    assert (neighbours == np.argsort(-expected, kind="stable")[:, :NEIGHBOURS]).all()
    assert (scores == np.take_along_axis(expected, neighbours, 1)).all()


def merge_and_check_groups(spark, num_texts: int, max_bytes: int) -> dict[int, int]:
    """Return the groups of a random graph, asserting they fit max_bytes and cannot merge further."""
    rng = random.Random(8)
    sizes = {node: rng.randint(1, 4) for node in range(-num_texts // 2, num_texts // 2)}
    edges = [
        (node, neighbour, rng.choice([1.0, 2.0]), rank)
        for node in sizes
        for rank, neighbour in enumerate(
            rng.sample(sorted(sizes.keys() - {node}), 3), 1
        )
    ]
    groups_df = linking.merge_linked_groups(
        create_small_dataframe(
            spark, edges, "wording bigint, neighbour bigint, score float, rank int"
        ),
        create_small_dataframe(spark, sizes.items(), "wording bigint, bytes bigint"),
        max_bytes,
    )
    group_by_node = dict(groups_df.collect())
    group_bytes = Counter()
    for node, size in sizes.items():
        group_bytes[group_by_node[node]] += size
    assert max(group_bytes.values()) <= max_bytes
    for src_group, dst_group in (
        (group_by_node[edge[0]], group_by_node[edge[1]]) for edge in edges
    ):
        assert (
            src_group == dst_group
            or group_bytes[src_group] + group_bytes[dst_group] > max_bytes
        )
    return group_by_node


def test_small_graph_merges_in_few_jobs(spark, written_plans):
    merge_and_check_groups(spark, 200, 40)
    assert len(written_plans) <= 5


def test_distributed_and_single_task_merges_produce_same_groups(spark, monkeypatch):
    single_task_groups = merge_and_check_groups(spark, 200, 40)
    for max_edges in (0, 60):
        monkeypatch.setattr(linking, "MAX_LINKS_IN_TASK", max_edges)
        assert merge_and_check_groups(spark, 200, 40) == single_task_groups


def test_document_shares_shard_with_top_neighbour(spark, tokenizer_file):
    rng = random.Random(6)
    common_terms = [f"word{i}" for i in range(1000)]
    pair_terms = [[f"pair{i // 2}{letter}" for letter in "abcdef"] for i in range(400)]
    texts = [" ".join(terms + rng.sample(common_terms, 12)) for terms in pair_terms]
    packed_df = pack_documents(
        documents(spark, enumerate(texts)), tokenizer_file, shard_bytes=20_000
    )
    shards = {piece.doc_id: piece.sequence_id >> 32 for piece in packed_df.collect()}
    assert len(set(shards.values())) > 10
    assert all(
        shards[doc_id] == shards[neighbour]
        for doc_id, neighbour in enumerate(reference_bm25(texts).argmax(1))
    )


def test_packs_each_token_exactly_once_with_edge_case_rows(spark, tokenizer_file):
    rng = random.Random(2)
    reference_encode = reference_encoder(tokenizer_file)
    rows = [(i, prose(rng, rng.randint(1, 80))) for i in range(200)]
    rows += [
        rows[0],
        (200, None),
        (201, ""),
        (202, prose(rng, 40_000)),
        *[(None, "same")] * 50,
    ]
    docs_df = documents(spark, rows).withColumns(
        {"shard": lit("theirs"), "count": lit(0)}
    )
    packed_df = pack_documents(docs_df, tokenizer_file, window=128, shard_bytes=100_000)
    pieces = packed_df.collect()

    reassembled = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        key = piece.row_id, piece.doc_id, piece.doc_tokens
        assert piece.start == len(reassembled[key])
        reassembled[key] += ids_of(piece.ids)
    assert all(
        size == len(token_ids) for (_, _, size), token_ids in reassembled.items()
    )
    expected = Counter((doc_id, *reference_encode(text), 0) for doc_id, text in rows)
    assert (
        Counter(
            (doc_id, *token_ids) for (_, doc_id, _), token_ids in reassembled.items()
        )
        == expected
    )

    shards = {piece.sequence_id >> 32 for piece in pieces}
    lengths = sequence_lengths(pieces)
    assert (
        max(lengths) == 128
        and sum(length < 128 for length in lengths) <= len(shards) == 5
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 128, 7).collect()
    }
    for piece in pieces:
        token_ids = ids_of(sequences[piece.sequence_id].ids)
        unpadded_length = sum(sequences[piece.sequence_id].piece_lengths)
        assert token_ids[piece.offset :][: piece.length] == ids_of(piece.ids)
        assert token_ids[unpadded_length:] == [7] * (128 - unpadded_length)


def test_sequences_are_mostly_single_topic_and_independent_of_row_order(
    spark, tokenizer_file
):
    rng = random.Random(3)
    topics = [
        [f"{word}{topic}" for word in generate_words(rng, 30)] for topic in "qwxyz"
    ]
    rows = [(i, " the ".join(rng.choices(topics[i % 5], k=10))) for i in range(300)]
    pieces = pack_documents(
        documents(spark, rows), tokenizer_file, window=256
    ).collect()
    topics_by_sequence = defaultdict(set)
    for piece in pieces:
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 5)
    assert (
        np.mean([len(topic_ids) == 1 for topic_ids in topics_by_sequence.values()])
        > 0.85
    )
    repacked_df = pack_documents(
        documents(spark, rows[::-1]).repartition(3), tokenizer_file, window=256
    )
    assert repacked_df.collect() == pieces


def test_sharding_colocates_related_documents_and_spreads_skewed_duplicates(
    spark, tokenizer_file
):
    rng = random.Random(4)
    topics = [
        [f"{word}{topic}" for word in generate_words(rng, 12)] for topic in range(100)
    ]
    rows = [(i, " ".join(rng.sample(topics[i % 100], 10))) for i in range(2000)]
    docs_df = documents(spark, rows + [(None, "same")] * 1000)
    pieces = pack_documents(
        docs_df, tokenizer_file, window=128, shard_bytes=50_000
    ).collect()
    topics_by_sequence = defaultdict(set)
    for piece in (piece for piece in pieces if piece.doc_id is not None):
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 100)
    assert (
        np.mean([len(topic_ids) == 1 for topic_ids in topics_by_sequence.values()])
        > 0.7
    )
    duplicates_per_shard = Counter(
        piece.sequence_id >> 32 for piece in pieces if piece.doc_id is None
    )
    assert max(duplicates_per_shard.values()) < 200


def test_packed_piece_report_matches_reference_on_sample_corpus(
    spark, small_dir, tokenizer_file
):
    reference_encode = reference_encoder(tokenizer_file)
    texts = query_corpus(small_dir, "SELECT doc_id, text FROM documents")
    token_ids = {
        doc_id: np.array([*reference_encode(text), 0], "<u4") for doc_id, text in texts
    }
    pieces = packed_piece_report(spark, small_dir).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    lengths = sequence_lengths(pieces)
    assert sum(lengths) == total_tokens and len(lengths) == math.ceil(
        total_tokens / 1024
    )
