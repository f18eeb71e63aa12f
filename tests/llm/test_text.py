"""Test vectorised text metrics against pure Python reference implementations on arbitrary text."""

from collections import Counter

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rentmill.llm.arrays import iter_text_slices
from rentmill.llm.text.statistics import compute_text_counts
from rentmill.llm.text.words import build_shingle_sets
from tests.llm.corpus import split_words

TEXT_FRAGMENTS = [
    *"aAbÉé😀#| \t\r\n\x00\x1f\xa0",
    " a ",
    " b ",
    "\na\n",
    "abcdefgh",
    "ijklmnop",
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
TEXTS = st.lists(st.none() | TEXT, max_size=6)


def reference_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
    }


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXTS)
@example(["a a a a", "a a a", "a b", "a b", "x\n \n \nx\nx \n", "y" * 100_000])
def test_text_counts_match_reference(texts):
    actual = compute_text_counts(pa.array(texts, pa.string()))
    for row_index, text in enumerate(texts):
        expected = reference_counts(text)
        assert {name: actual[name][row_index] for name in expected} == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXTS, st.integers(1, 5))
@example(
    ["abcdefghijklmnopabcdefgh", "abcdefghabcdefghijklmnop", "a", "a\x00", "É", "é"], 5
)
def test_shingle_overlap_matches_reference(texts, width):
    shingle_sets = build_shingle_sets(pa.array(texts, pa.string()), width)
    for i, left_text in enumerate(texts):
        assert list(shingle_sets[i]) == sorted(set(shingle_sets[i]))
        for j, right_text in enumerate(texts):
            expected_overlap = reference_shingles(
                left_text, width
            ) & reference_shingles(right_text, width)
            assert len(set(shingle_sets[i]) & set(shingle_sets[j])) == len(
                expected_overlap
            )


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["abc", None, "x" * 25, "", "de", "f" * 9, "g"])
    assert [(chunk.start, chunk.stop) for chunk in iter_text_slices(texts, 10)] == [
        (0, 3),
        (3, 5),
        (5, 7),
    ]
    assert not list(iter_text_slices(texts[:0]))
