"""Pigeonhole signature generation for a batch of shingle sets.

The shingle universe is hash-partitioned into segments, which splits each set into one subset per
segment. Two similar sets differ in at most H shingles. If one of them allocates a probe budget of
H + 1 units across its segments, at most two each, then some segment has fewer differences than
units: either its two subsets are equal, or it has two units and deleting one shingle makes them
equal.

Sets whose sizes fall between the same powers of two form a size band and use the same segments. A
pair is compared in the band of its smaller set, so a set may also be placed in the band below its
own.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentmill.llm.arrays import Lists, lengths_to_bounds, concat_ranges
from rentmill.llm.text.words import hashes_to_buckets, mix64


@dataclass(frozen=True)
class Placements:
    """Assignments of shingle sets to size bands, with one placement per (set, band) pair.

    ``sets``, ``bands`` and ``units`` (the probe budget) have one entry per placement. ``subsets``
    has one list of shingles per segment, and ``signatures`` has one list of subset hashes per
    placement.
    """

    sets: np.ndarray
    bands: np.ndarray
    units: np.ndarray
    subsets: Lists
    signatures: Lists

    @classmethod
    def of(cls, shingles: Lists, percent: int) -> "Placements":
        """Build placements from sorted sets for a Jaccard threshold in ``percent``, skipping empty sets."""
        non_empty = np.flatnonzero(shingles.lengths)
        sizes = shingles.lengths[non_empty]
        own_band = _band(sizes)
        lowest_band = _band(-(-sizes * percent // 100))
        needs_lower_band = lowest_band < own_band
        set_indices = np.concatenate([non_empty, non_empty[needs_lower_band]])
        bands = np.concatenate([own_band, lowest_band[needs_lower_band]])

        sizes = shingles.lengths[set_indices]
        band_max_sizes = (2 << bands) - 1
        max_differences = np.where(
            sizes <= band_max_sizes,
            sizes * (100 - percent) // percent,
            (sizes + band_max_sizes) * (100 - percent) // (100 + percent),
        )
        # Use 20% more segments than the band's largest set needs, so it can pick the cheapest.
        num_segments = (band_max_sizes * (100 - percent) // percent + 1) * 6 // 5 + 2
        bounds = lengths_to_bounds(num_segments)

        elements = shingles.values[shingles.positions(set_indices)]
        segment_ids = hashes_to_buckets(elements, np.repeat(num_segments, sizes))
        segment_ids += np.repeat(bounds[:-1], sizes)
        subsets = Lists(
            elements, lengths_to_bounds(np.bincount(segment_ids, minlength=bounds[-1]))
        )
        signatures = subsets.sums() + mix64(concat_ranges(bands << 40, num_segments))
        return cls(
            set_indices, bands, max_differences + 1, subsets, Lists(signatures, bounds)
        )

    def filled_signatures(self) -> Lists:
        """Return the signatures of each placement's non-empty subsets."""
        return self.signatures.where(self.subsets.lengths > 0)

    def deletions(self) -> Lists:
        """Return each segment's one-deletion signatures: its subset with each shingle removed in turn."""
        subset_signatures = np.repeat(self.signatures.values, self.subsets.lengths)
        return Lists(subset_signatures - self.subsets.values, self.subsets.bounds)

    def allocate(
        self, shared_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Allocate each placement's probe budget to its cheapest segments and return the probes.

        ``shared_ids`` and ``lengths`` describe the posting lists that can produce candidate pairs.
        All other lists have zero cost. A segment's first unit has the cost of its subset's list,
        and the second that of the longest list in its one-deletion neighbourhood.

        A set probes each of its lists that costs no more than its last allocated unit. Costs define
        one global ordering, so two similar sets both probe the cheapest list that they share. A
        list therefore only needs to hold the sets that probe it, which keeps the lists for common
        passages nearly empty. Returns parallel arrays of set indices and indices into ``shared_ids``.
        """
        list_costs = np.append(
            np.minimum(lengths, 1 << 30) << 32 | (shared_ids >> 32).view(np.int64), 0
        )

        def look_up_lists(signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            indices = (
                pc.index_in(posting_list_ids(signatures), pa.array(shared_ids))
                .fill_null(-1)
                .to_numpy()
            )
            return indices, list_costs[indices]

        deletions = self.deletions()
        segment_to_placement = self.signatures.owners
        subset_lists, first_unit_costs = look_up_lists(self.signatures.values)
        deletion_lists, deletion_costs = look_up_lists(deletions.values)
        second_unit_costs = first_unit_costs.copy()
        np.maximum.at(second_unit_costs, deletions.owners, deletion_costs)

        unit_costs = np.column_stack([first_unit_costs, second_unit_costs]).ravel()
        placement_costs = Lists(unit_costs, 2 * self.signatures.bounds)
        cost_limits = np.array(
            [
                np.sort(placement_costs[i])[budget - 1]
                for i, budget in enumerate(self.units)
            ]
        )

        placements = np.concatenate(
            [segment_to_placement, segment_to_placement[deletions.owners]]
        )
        costs = np.concatenate([first_unit_costs, deletion_costs])
        is_probed = (costs > 0) & (costs <= cost_limits[placements])
        return (
            self.sets[placements[is_probed]],
            np.concatenate([subset_lists, deletion_lists])[is_probed],
        )


def posting_list_ids(signatures: np.ndarray) -> np.ndarray:
    """Map signatures to posting list ids by clearing the lowest bit, which is reserved for a flag."""
    return signatures >> 1 << 1


def _band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1
