"""Ragged arrays backed by flat NumPy arrays, with helpers for converting to and from Arrow."""

import ctypes
import platform
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


@dataclass(frozen=True)
class Lists:
    """A ragged array in which list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, column: ArrowColumn) -> "Lists":
        """Build from an Arrow list column, which must not contain nulls."""
        lengths = pc.list_value_length(column).to_numpy()
        return cls(pc.list_flatten(column).to_numpy(), lengths_to_bounds(lengths))

    @classmethod
    def grouped(cls, keys: np.ndarray, values: np.ndarray, num_keys: int) -> "Lists":
        """Group ``values`` into one ascending list for each key in ``range(num_keys)``.

        Keys and values must fit in 31 bits.
        """
        pairs = np.sort(keys.astype(np.int64) << 32 | values)
        return cls(
            pairs & 0xFFFFFFFF, lengths_to_bounds(np.bincount(keys, minlength=num_keys))
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self, indices: np.ndarray) -> np.ndarray:
        """Return the concatenated indices into ``values`` for the given lists."""
        starts = self.bounds[indices]
        return concat_ranges(starts, self.bounds[indices + 1] - starts)

    def sums(self) -> np.ndarray:
        """Sum each list of integers or booleans. Unsigned sums wrap on overflow."""
        prefix_sums = np.cumsum(self.values)
        return np.diff(
            np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[self.bounds]
        )

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter each list to the values where ``mask`` is true."""
        return Lists(self.values[mask], lengths_to_bounds(mask)[self.bounds])

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), as_signed(self.values)
        )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def as_signed(values: np.ndarray) -> np.ndarray:
    """Reinterpret unsigned integers as signed, since Spark has no unsigned types."""
    return values.view(f"i{values.itemsize}") if values.dtype.kind == "u" else values


def iter_text_slices(texts: ArrowColumn, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Yield row slices holding about ``max_bytes`` of text each, to keep intermediate arrays small."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in pairwise(
        find_run_bounds(lengths_to_bounds(lengths)[:-1] // max_bytes).tolist()
    ):
        yield slice(start, end)


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row per ``bucket``, which is far cheaper to shuffle than one per entry."""
    order = np.argsort(buckets, kind="stable")
    bounds = find_run_bounds(buckets[order])
    packed = {
        name: Lists(values[order], bounds).to_arrow()
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[bounds[:-1]]].astype(np.int64), **packed}
    )


def unpack_column(table: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column produced by ``pack_by_bucket``."""
    return pc.list_flatten(table[name]).to_numpy()


def release_unused_memory() -> None:
    """Return freed memory to the OS, since the Arrow and glibc allocators otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
