"""Character, word, line and repetition counts for full texts, and features derived from them."""

import string
from itertools import pairwise

import numpy as np

from rentmill.llm.arrays import ArrowColumn, Lists, concat_ranges
from rentmill.llm.text.words import Spans, TextBytes, mix64, hash_shingles

Counts = dict[str, np.ndarray]

REPEAT_NGRAM_SIZE = 3

# UTF-8 byte values included in each character count. Continuation bytes are never counted.
BYTE_CLASSES = {
    "word_chars": bytes(
        {*range(0x80), *range(0xC0, 0x100)} - set(string.whitespace.encode())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_exclamations": b"!?",
    "n_stops": b".",
    "n_commas": b",;:",
    "n_non_ascii": bytes(range(0xC0, 0x100)),
}

# Each feature is a (numerator, denominator) pair of counts. With no denominator, it is a raw count.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "non_ascii_share": ("n_non_ascii", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "commas_per_word": ("n_commas", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "long_word_share": ("n_long_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def compute_text_counts(texts: ArrowColumn) -> Counts:
    """Compute the counts used by ``FEATURES`` for each text, treating null text as empty."""
    content = TextBytes.of(texts)
    words = content.words()
    hashes = content.hashes(words)
    return {
        **_character_counts(content),
        **_word_counts(words, hashes),
        **_line_counts(content, words),
        "n_repeat_words": _count_words_in_repeated_ngrams(hashes),
    }


def build_feature_matrix(counts: Counts) -> np.ndarray:
    """Build a matrix with one row per text and one column per feature, treating 0/0 as 0."""
    return np.column_stack(
        [
            counts[numerator]
            / (np.maximum(counts[denominator], 1) if denominator else 1)
            for numerator, denominator in FEATURES.values()
        ]
    )


def _character_counts(content: TextBytes) -> Counts:
    histograms = np.zeros((len(content.bounds) - 1, 256), np.int64)
    for row, (start, end) in enumerate(pairwise(content.bounds.tolist())):
        histograms[row] = np.bincount(content.data[start:end], minlength=256)
    return {
        name: histograms[:, list(members)].sum(1)
        for name, members in BYTE_CLASSES.items()
    }


def _word_counts(words: Spans, hashes: Lists) -> Counts:
    num_texts = len(hashes)
    text_ids = hashes.owners
    byte_lengths = words.ends - words.starts
    keys = _salt_hashes_by_text(hashes)
    codes, occurrences = _factorize_with_counts(keys)
    text_id_by_code = np.zeros(len(occurrences), np.int64)
    text_id_by_code[codes] = text_ids
    top_word_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_counts, text_id_by_code, occurrences)
    return {
        "n_words": hashes.lengths,
        "n_short_words": Lists(byte_lengths <= 3, words.bounds).sums(),
        "n_long_words": Lists(byte_lengths > 20, words.bounds).sums(),
        "n_distinct_words": np.bincount(text_id_by_code, minlength=num_texts),
        "n_top_word": top_word_counts,
        "n_stutters": np.bincount(
            text_ids[1:][keys[1:] == keys[:-1]], minlength=num_texts
        ),
    }


def _line_counts(content: TextBytes, words: Spans) -> Counts:
    lines = content.lines()
    first_word, next_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    hashes = content.hashes(lines).where(next_word > first_word)
    _, first_indices = np.unique(_salt_hashes_by_text(hashes), return_index=True)
    distinct_counts = np.bincount(hashes.owners[first_indices], minlength=len(hashes))
    return {"n_lines": hashes.lengths, "n_dup_lines": hashes.lengths - distinct_counts}


def _count_words_in_repeated_ngrams(word_hashes: Lists) -> np.ndarray:
    ngrams = hash_shingles(word_hashes, REPEAT_NGRAM_SIZE)
    codes, occurrences = _factorize_with_counts(_salt_hashes_by_text(ngrams))
    repeat_starts = concat_ranges(word_hashes.bounds[:-1], ngrams.lengths)[
        occurrences[codes] > 1
    ]
    is_covered = np.zeros(len(word_hashes.values), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        is_covered[repeat_starts + offset] = True
    return Lists(is_covered, word_hashes.bounds).sums()


def _salt_hashes_by_text(hashes: Lists) -> np.ndarray:
    """Salt hashes by text index so per-text counts can be computed for a whole batch at once."""
    return hashes.values + np.repeat(mix64(np.arange(len(hashes))), hashes.lengths)


def _factorize_with_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's index among the distinct keys, and the count of each distinct key."""
    return np.unique(keys, return_inverse=True, return_counts=True)[1:]
