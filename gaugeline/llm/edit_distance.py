"""Myers' bit-parallel approximate string matching (JACM 1999), vectorized over pattern/text pairs."""

import numpy as np

_ONE, _TOP = np.uint64(1), np.uint64(63)


def min_substring_distances(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Return the minimum edit distance between each row's pattern and any substring of its text.

    `patterns` and `texts` are symbol matrices; each pattern occupies the first `lengths` entries of its row. A column
    of the edit distance matrix is encoded as bit vectors of its +1 and -1 deltas, with 64 pattern symbols per word.
    Bit vector names follow the paper: `pv`/`mv` are the vertical +1/-1 deltas and `ph`/`mh` the horizontal ones.
    """
    n_pairs = len(patterns)
    n_words = -(-patterns.shape[1] // 64)
    pv_words = np.full((n_words, n_pairs), ~np.uint64(0))
    mv_words = np.zeros((n_words, n_pairs), np.uint64)
    last_bit_masks = np.zeros((n_words, n_pairs), np.uint64)
    last_bit_masks[(lengths - 1) // 64, np.arange(n_pairs)] = _ONE << (
        (lengths - 1) % 64
    ).astype(np.uint64)
    is_equal = np.zeros((n_pairs, 64 * n_words), bool)
    distance = lengths.astype(np.int64)
    min_distance = distance.copy()
    for position in range(texts.shape[1]):
        np.equal(
            patterns, texts[:, position, None], out=is_equal[:, : patterns.shape[1]]
        )
        eq_words = (
            np.packbits(is_equal, bitorder="little")
            .view("<u8")
            .reshape(n_pairs, n_words)
        )
        ph_carry = mh_carry = np.uint64(0)
        for word in range(n_words):
            pv = pv_words[word]
            mv = mv_words[word]
            eq = eq_words[:, word]
            xv = eq | mv
            eq = eq | mh_carry
            xh = ((eq & pv) + pv ^ pv) | eq
            ph, mh = mv | ~(xh | pv), pv & xh
            distance += ph & last_bit_masks[word] != 0
            distance -= mh & last_bit_masks[word] != 0
            ph, ph_carry = ph << _ONE | ph_carry, ph >> _TOP
            mh, mh_carry = mh << _ONE | mh_carry, mh >> _TOP
            pv_words[word], mv_words[word] = mh | ~(xv | ph), ph & xv
        np.minimum(min_distance, distance, out=min_distance)
    return min_distance
