"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, VLDB 2006).

Sets of similar size that meet the similarity threshold differ in at most k elements. The element domain is hash
partitioned into more than k / 2 groups, so at least one group contains at most one difference. Each group is split into
three cells, and each pair of cells produces a signature: a hash of the set's elements in those cells. A single
difference affects only one cell, so both sets share the signature of the other two.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np

from gaugeline.llm.batches import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)

NUM_CELLS = 3

# Ratio of a size band's upper bound to its lower bound. Wider bands generate more signatures for their small sets;
# narrower bands put more sets in two bands.
_BAND_RATIO = Fraction(8, 5)

# Multiplier on the minimum group count. Similar sets then share several signatures, so each can drop its most frequent.
_SPARE_GROUPS = 1.25


@dataclass(frozen=True)
class Entries:
    """One entry per set and size band: the set's own band, plus the band below if it could contain a match.

    Two sets are compared in the smaller set's band. `differences` is the maximum Hamming distance to a match in the band.
    """

    owner: np.ndarray
    band: np.ndarray
    is_visit: np.ndarray
    groups: np.ndarray
    differences: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, threshold: Fraction) -> "Entries":
        """Build entries for sets of the given sizes, skipping empty sets."""
        numer = threshold.numerator
        denom = threshold.denominator
        upper_bounds = _band_upper_bounds(int(sizes.max(initial=1)), threshold)
        nonempty = np.flatnonzero(sizes)
        own_band = np.searchsorted(upper_bounds, sizes[nonempty])
        probes_lower = (own_band > 0) & (
            sizes[nonempty] * numer <= upper_bounds[own_band - 1] * denom
        )
        set_index = np.concatenate([nonempty, nonempty[probes_lower]])
        band = np.concatenate([own_band, own_band[probes_lower] - 1])
        size = sizes[set_index]
        band_max = upper_bounds[band]
        max_match_size = np.where(size > band_max, band_max, size * denom // numer)
        n_groups = np.ceil(
            _SPARE_GROUPS * (band_max * (denom - numer) // numer + 1) / 2
        ).astype(np.int64)
        return cls(
            set_index,
            band,
            size > band_max,
            n_groups,
            (size + max_match_size) * (denom - numer) // (denom + numer),
        )

    @property
    def spoilable(self) -> np.ndarray:
        """Maximum number of signatures a matching set can lack: two for a group's first difference, one for its second."""
        return self.differences + np.minimum(self.differences, self.groups)

    def sign(
        self, elements: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return signatures for concatenated sets of 64-bit hashes, with each signature's entry and group index."""
        size = sizes[self.owner]
        n_cells = self.groups * NUM_CELLS
        entry_elements = elements[
            concat_ranges(counts_to_offsets(sizes)[self.owner], size)
        ]
        cell_offsets = counts_to_offsets(n_cells)
        element_cells = (entry_elements >> np.uint64(32)) * np.repeat(
            n_cells, size
        ).astype(np.uint64) >> np.uint64(32)
        cell_sums = np.zeros(cell_offsets[-1], np.uint64)
        np.add.at(
            cell_sums,
            element_cells.astype(np.int64) + np.repeat(cell_offsets[:-1], size),
            entry_elements,
        )
        by_group = cell_sums.reshape(-1, NUM_CELLS)
        leave_one_out = (by_group.sum(axis=1, keepdims=True) - by_group).ravel()

        entry_index = counts_to_parent_indices(n_cells)
        cell_index = concat_ranges(0, n_cells)
        signatures = mix64(
            leave_one_out
            + ((self.band[entry_index] << 32) + cell_index).astype(np.uint64)
            * GOLDEN_GAMMA
        )
        return signatures.view(np.int64), entry_index, cell_index // NUM_CELLS


def _band_upper_bounds(max_size: int, threshold: Fraction) -> np.ndarray:
    """Return each band's maximum set size. Bands are wide enough that similar sets are at most one band apart."""
    upper_bounds = [8]
    while upper_bounds[-1] < max_size:
        upper_bounds.append(ceil(upper_bounds[-1] * max(_BAND_RATIO, 1 / threshold)))
    return np.array(upper_bounds)
