"""Word tokenization and 64-bit hashing. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentmill.llm.arrays import ArrowColumn, Lists, lengths_to_bounds, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a ``TextBytes``. Text ``i`` has the spans ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TextBytes:
    """Newline-terminated texts packed into one UTF-8 buffer, padded with eight more newlines."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn, fold_case: bool = False) -> "TextBytes":
        """Pack ``texts``, treating nulls as empty. ``fold_case`` lowercases ASCII letters only."""
        normalized = texts.fill_null("")
        normalized = pc.ascii_lower(normalized) if fold_case else normalized
        encoded = normalized.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b"\n".join([*encoded, b"\n" * 8]), np.uint8)
        return cls(data, lengths_to_bounds(pc.binary_length(normalized).to_numpy() + 1))

    def words(self) -> Spans:
        """Return the spans that match ``WORD_PATTERN``."""
        return self.runs((self.data != 0x20) & (self.data - np.uint8(0x09) > 4))

    def lines(self) -> Spans:
        """Return the spans of non-empty lines, split on line feeds."""
        return self.runs(self.data != 0x0A)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, which must exclude newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, spans: Spans) -> Lists:
        """Hash the full contents of each span, reading eight bytes at a time."""
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = spans.ends - spans.starts
        hashes = mix64(lanes[spans.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])

        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) >> 3
        offsets = concat_ranges(1, tail_counts) << 3
        num_bytes = np.minimum(np.repeat(lengths[long_idx], tail_counts) - offsets, 8)
        tails = (
            lanes[np.repeat(spans.starts[long_idx], tail_counts) + offsets]
            & _PREFIX_BYTE_MASKS[num_bytes]
        )
        tails = mix64(mix64(tails) + offsets.view(np.uint64))
        hashes[long_idx] += Lists(tails, lengths_to_bounds(tail_counts)).sums()
        return Lists(mix64(hashes + lengths.view(np.uint64)), spans.bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection that decorrelates similar inputs."""
    mixed = values.view(np.uint64) + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hashes_to_buckets(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map hashes uniformly to ``[0, num_buckets)``, preserving their order."""
    return ((hashes >> 32) * np.asarray(num_buckets, np.uint64) >> 32).view(np.int64)


def hash_shingles(word_hashes: Lists, width: int) -> Lists:
    """Hash each shingle of ``width`` words. A shorter non-empty text yields one shingle."""
    lengths = word_hashes.lengths
    starts = word_hashes.bounds[:-1] + np.arange(len(word_hashes)) * width
    size = len(word_hashes.values) + len(word_hashes) * width
    padded = np.zeros(size + width, np.uint64)
    padded[concat_ranges(starts, lengths)] = word_hashes.values
    combined = padded[:size].copy()
    for offset in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += padded[offset : size + offset]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return Lists(
        mix64(combined[concat_ranges(starts, counts)]), lengths_to_bounds(counts)
    )


def build_shingle_sets(texts: ArrowColumn, width: int) -> Lists:
    """Return each text's distinct shingle hashes in ascending order, after ASCII lowercasing."""
    text_bytes = TextBytes.of(texts, fold_case=True)
    shingles = hash_shingles(text_bytes.hashes(text_bytes.words()), width)
    for start, end in pairwise(shingles.bounds.tolist()):
        shingles.values[start:end].sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.bounds] = True
    return shingles.where(is_first[:-1])
