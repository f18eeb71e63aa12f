"""Encode texts with a ``tokenizers`` file, caching token ids to avoid re-tokenising common words."""

import os
import re
import string
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, pairwise
from threading import Timer

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from rentmill.llm.arrays import Lists, lengths_to_bounds, release_unused_memory

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_WORDS = 500_000
ENCODE_BATCH_SIZE = 1024
IDLE_TIMEOUT_SECONDS = 15

# Regardless of context, a byte-level tokenizer splits before a space or line feed that precedes
# non-whitespace, and between a letter and a punctuation mark.
_WORD_START = re.compile(r"[ \n]\S")
_BYTES = np.arange(256)
_IS_SEPARATOR = np.isin(_BYTES, list(b" \n"))
_IS_PUNCTUATION = np.isin(_BYTES, list(b",.;:!?"))
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
# UTF-8 bytes that never start a whitespace character.
_IS_VISIBLE_LEAD_BYTE = ~np.isin(_BYTES, [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """A caching encoder that adds no special tokens and treats any in the input as plain text."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level token has one character for each byte of text.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return each text's token ids, serialized as ``ID_TYPE``."""
        if not self._cuts_at_word_starts():
            return self._encode_whole(texts)
        batches = batched(texts, ENCODE_BATCH_SIZE)
        return [ids for batch in batches for ids in self._encode_by_word(batch)]

    def _cuts_at_word_starts(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _encode_whole(self, texts: Sequence[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for batch in batched(texts, 32)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]

    def _encode_by_word(self, texts: Sequence[str]) -> list[bytes]:
        # Frequent words are cached early, so evict the newest entries first.
        for _ in range(len(self._known) - MAX_REMEMBERED_WORDS):
            self._known.popitem()
        words, bounds = _pretokenize(texts)
        words = words.dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encodings = list(map(self._known.get, unique_words))
        new_entries = self._learn(
            [word for word, ids in zip(unique_words, encodings) if ids is None]
        )
        self._known.update(new_entries)
        encodings = [
            new_entries[word] if ids is None else ids
            for word, ids in zip(unique_words, encodings)
        ]

        token_counts = (
            np.fromiter(map(len, encodings), np.int64, len(encodings))
            // ID_TYPE.itemsize
        )
        word_tokens = Lists(
            np.frombuffer(b"".join(encodings), ID_TYPE), lengths_to_bounds(token_counts)
        )
        word_indices = Lists(words.indices.to_numpy(), bounds)
        return [
            word_tokens.values[word_tokens.positions(word_indices[i])].tobytes()
            for i in range(len(texts))
        ]

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Tokenise uncached words.

        Words with a leading separator are concatenated and encoded in bulk, and the resulting ids
        are then split by word.
        """
        prefixed, unprefixed = [], []
        for word in words:
            (prefixed if _WORD_START.match(word) else unprefixed).append(word)
        ids = b"".join(self._encode_whole(list(map("".join, batched(prefixed, 100)))))
        token_bounds = lengths_to_bounds(self._token_bytes[np.frombuffer(ids, ID_TYPE)])
        word_bytes = np.fromiter(
            map(len, map(str.encode, prefixed)), np.int64, len(prefixed)
        )
        offsets = (
            np.searchsorted(token_bounds, lengths_to_bounds(word_bytes))
            * ID_TYPE.itemsize
        )
        encodings = [
            ids[start:end] for start, end in pairwise(offsets.tolist())
        ] + self._encode_whole(unprefixed)
        return dict(zip(prefixed + unprefixed, encodings, strict=True))


def _pretokenize(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words and punctuation; return these and each text's offset."""
    encoded = [text.encode() for text in texts]
    content = b"".join(encoded)
    text_bounds = lengths_to_bounds(np.array(list(map(len, encoded))))
    data = np.frombuffer(content, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    positions = np.flatnonzero((_IS_SEPARATOR | _IS_PUNCTUATION)[data[1:-1]]) + 1
    before = data[positions - 1]
    current = data[positions]
    after = data[positions + 1]
    is_boundary[positions] = np.where(
        _IS_SEPARATOR[current], _IS_VISIBLE_LEAD_BYTE[after], _IS_LETTER[before]
    )
    # Do not split before a text's last byte, as the lookahead byte belongs to the next text.
    is_boundary[text_bounds - 1] = False
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, content))
    )
    return words, np.searchsorted(offsets, text_bounds)


class _SharedEncoder:
    """A Python worker's encoder, reused across tasks and released after an idle timeout.

    Workers outlive the job, so the word cache would otherwise take memory from later jobs.
    """

    def __init__(self) -> None:
        self._load = lru_cache(maxsize=1)(Encoder)
        self._release = Timer(IDLE_TIMEOUT_SECONDS, self._forget)

    def encode(self, tokenizer_json: str, texts: Sequence[str]) -> list[bytes]:
        self._release.cancel()
        try:
            return self._load(tokenizer_json).encode(texts)
        finally:
            release_unused_memory()
            self._release = Timer(IDLE_TIMEOUT_SECONDS, self._forget)
            self._release.daemon = True
            self._release.start()

    def _forget(self) -> None:
        self._load.cache_clear()
        release_unused_memory()


_shared_encoder = _SharedEncoder()


def encode_texts(tokenizer_json: str, texts: Sequence[str]) -> list[bytes]:
    """Run ``Encoder.encode`` inside a Spark task, given the contents of a tokenizer file."""
    # Spark gives each task one core, so the tokenizer's own threads would only add overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _shared_encoder.encode(tokenizer_json, texts)
