"""Vectorized Simple-8b encoding (Anh and Moffat, 2010) for blocks of integers.

The top four bits of a 64-bit word select how many equal-width values its other 60 bits hold, starting at the low bits.
Selectors 0 and 1 encode runs of zeros and need no payload, so selector 0 with a payload serves as an escape word. It
stores the top four bits of a value wider than 60 bits, such as a negative one, and the next word stores the rest.
"""

import numpy as np

from gaugeline.llm.batches import counts_to_offsets

# Values per word and bits per value, indexed by selector.
VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_PAYLOAD_BITS = np.uint64(60)
_PAYLOAD_MASK = np.uint64((1 << 60) - 1)


def encode(
    values: np.ndarray, block_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack consecutive blocks of signed integers. Return the words and the offsets of the block boundaries."""
    values = values.astype(np.int64).view(np.uint64)
    bounds = counts_to_offsets(block_sizes)
    selector_at = _densest_selectors(
        values, np.repeat(bounds[1:], block_sizes) - np.arange(len(values))
    )
    is_word_start = np.zeros(len(values), bool)
    cursors, ends = bounds[:-1], bounds[1:]
    while (active := cursors < ends).any():
        cursors, ends = cursors[active], ends[active]
        is_word_start[cursors] = True
        cursors = cursors + VALUES_PER_WORD[selector_at[cursors]]

    word_starts = np.flatnonzero(is_word_start)
    selectors = selector_at[word_starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in _selectors_with_payload(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(VALUES_PER_WORD[selector]):
            payload |= values[starts + slot] << np.uint64(slot * BIT_WIDTHS[selector])
        words[word_indices] |= payload & _PAYLOAD_MASK

    overflows = np.flatnonzero(values[word_starts] > _PAYLOAD_MASK)
    offsets = np.searchsorted(word_starts, bounds)
    return np.insert(
        words, overflows, values[word_starts[overflows]] >> _PAYLOAD_BITS
    ), offsets + np.searchsorted(overflows, offsets)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode any number of complete blocks into signed integers. Words with the same selector are unpacked together."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    is_escape = (selectors == 0) & (words != 0)
    word_starts = counts_to_offsets(np.where(is_escape, 0, VALUES_PER_WORD[selectors]))
    values = np.zeros(word_starts[-1], np.uint64)
    for selector in _selectors_with_payload(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        payload = words[word_indices]
        width = int(BIT_WIDTHS[selector])
        for slot in range(VALUES_PER_WORD[selector]):
            values[starts + slot] = payload >> np.uint64(slot * width) & np.uint64(
                (1 << width) - 1
            )
    values[word_starts[:-1][is_escape]] |= words[is_escape] << _PAYLOAD_BITS
    return values.view(np.int64)


def _selectors_with_payload(selectors: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.bincount(selectors, minlength=len(VALUES_PER_WORD)) * BIT_WIDTHS
    )


def _densest_selectors(values: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """For each position, return the selector that packs the most of the values `remaining` in its block.

    If a selector fits, so does every less dense one, so the result follows from counting the selectors that fit.
    """
    max_widths = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    remaining = np.minimum(remaining, VALUES_PER_WORD[0]).astype(np.uint8)
    selectors = np.full(len(values), len(VALUES_PER_WORD) - 1, np.uint8)
    for selector in reversed(range(len(VALUES_PER_WORD) - 1)):
        n_extra = VALUES_PER_WORD[selector] - VALUES_PER_WORD[selector + 1]
        max_widths[:-n_extra] = np.maximum(max_widths[:-n_extra], max_widths[n_extra:])
        fits = (max_widths <= int(BIT_WIDTHS[selector])) & (
            remaining >= int(VALUES_PER_WORD[selector])
        )
        if not fits.any():
            break
        selectors -= fits
    return selectors
