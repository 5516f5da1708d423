"""Blockwise suffix sorting with a difference-cover sample (Kärkkäinen, 2007).

For any two positions, some shift smaller than the cover's period maps both into the sample. Once the sampled suffixes
are ranked, two suffixes that share their first `PERIOD` bytes can be ordered with one rank comparison, regardless of
the length of their common prefix. The suffix array is produced one bucket at a time and never fully materialized.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gaugeline.llm.batches import run_start_mask

PERIOD = 64

# A minimal difference cover: every residue modulo the period is a difference of two of these.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_SAMPLED = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_SAMPLED) - 1
_SAMPLED_AFTER = _SAMPLED[(np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD]
_SHIFTS = (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER).argmax(axis=2)


class SuffixSorter:
    """Sorts suffixes of one byte string. Stores the string and a rank for 9 of every 64 positions."""

    def __init__(self, data: np.ndarray) -> None:
        self._size = len(data)
        self._prefixes = sliding_window_view(
            np.concatenate([data, np.zeros(PERIOD, np.uint8)]), PERIOD
        )
        sample = (np.arange(0, self._size, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        self._ranks = np.zeros(np.searchsorted(sample, self._size), np.int64)
        self._rank_sample(sample[: len(self._ranks)])

    def buckets(self, positions: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffixes at `positions` in sorted order, about `bucket_size` at a time.

        Splitters are sampled from evenly spaced suffixes. Suffixes with the same first eight bytes share a bucket.
        """
        prefix_keys = (
            np.ascontiguousarray(self._prefixes[positions, :8])
            .view(">u8")
            .ravel()
            .astype(np.uint64)
        )
        stride = max(bucket_size // 64, 1)
        splitters = np.unique(
            np.sort(prefix_keys[::stride])[
                bucket_size // stride :: bucket_size // stride
            ]
        )
        bucket_ids = np.searchsorted(splitters, prefix_keys)
        for bucket in range(len(splitters) + 1):
            bucket_positions = positions[bucket_ids == bucket]
            order, is_run_start = self._order_by_prefix(bucket_positions)
            yield self._break_ties(bucket_positions[order], is_run_start)

    def _order_by_prefix(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order of suffixes by their first `PERIOD` bytes, and a mask of where each new prefix starts."""
        prefixes = self._prefixes[positions].view(f"S{PERIOD}").ravel()
        order = np.argsort(prefixes, kind="stable")
        return order, run_start_mask(prefixes[order])

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the ranks of sampled positions. Ranks decrease past the end, so the shorter of tied suffixes is first."""
        index = (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % PERIOD]
        )
        return np.where(
            positions < self._size,
            self._ranks.take(index, mode="clip"),
            self._size - 1 - positions,
        )

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the sample by prefix doubling. A shift by whole periods gives another sampled position of known rank."""
        tied, is_run_start = self._order_by_prefix(sample)
        slots, prefix_len = np.arange(len(sample)), PERIOD
        while len(tied):
            self._ranks[tied] = np.maximum.accumulate(np.where(is_run_start, slots, 0))
            is_tied = _tie_mask(is_run_start)
            tied, slots = tied[is_tied], slots[is_tied]
            keys = (self._ranks[tied] << 32) + self._rank_at(sample[tied] + prefix_len)
            order = np.argsort(keys, kind="stable")
            tied = tied[order]
            is_run_start = run_start_mask(keys[order])
            prefix_len = 2 * prefix_len

    def _break_ties(self, suffixes: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
        """Quicksort all runs of equal prefixes at once, comparing each suffix with its run's pivot by sample ranks."""
        slots = np.arange(len(suffixes))
        rng = np.random.default_rng(0)
        while (is_tied := _tie_mask(is_run_start)).any():
            slots = slots[is_tied]
            is_run_start = is_run_start[is_tied]
            tied = suffixes[slots]
            run_starts = np.flatnonzero(is_run_start)
            run_ids = np.cumsum(is_run_start) - 1
            pivot = tied[
                rng.integers(run_starts, np.append(run_starts[1:], len(tied)))
            ][run_ids]
            shift = _SHIFTS[tied % PERIOD, pivot % PERIOD]
            keys = 3 * run_ids + np.sign(
                self._rank_at(tied + shift) - self._rank_at(pivot + shift)
            )
            order = np.argsort(keys, kind="stable")
            suffixes[slots], is_run_start = tied[order], run_start_mask(keys[order])
        return suffixes


def _tie_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs of two or more, given a mask of run starts."""
    return ~(is_run_start & np.append(is_run_start[1:], True)[: len(is_run_start)])
