"""Benchmark contamination detection using approximate string matching with a pigeonhole filter.

An item that allows k edits is split into k + 1 segments, so any match contains at least one segment unchanged. Segments
are looked up at every text position. Short segments produce false positives, so each hit is first extended to the
adjacent segment: by the same principle, some segment pair has at most one edit (Navarro and Baeza-Yates, 1999). The
remaining candidates are verified against the full item. Both checks use Myers' bit-parallel edit distance.

Long items often leak only partially, so all their passages of a given length can also be searched. The segment length
is chosen so that a passage at any offset contains k + 1 consecutive segments. These form its core, which is shared
with adjacent passages. Cores are searched like items, and each passage of a matching core is then verified.
"""

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.batches import (
    BYTE_MASKS,
    GOLDEN_GAMMA,
    ROW_KEY,
    split_by_size,
    uint64_windows,
    map_slices,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from gaugeline.llm.edit_distance import min_substring_distances
from gaugeline.llm.frames import row_key, unique_column_name
from gaugeline.operators.shaping import union_by_name
from gaugeline.sources.scratch import materialize

BLOCK_CHARS = 2_000_000

# 13 words of 6 characters each, a common n-gram overlap threshold for contamination.
PASSAGE_CHARS = 78

_MATCHES_SCHEMA = f"{ROW_KEY}, item_id bigint, is_whole boolean, distance bigint"
_SPACE = 32
_TEXT_BYTES_PER_BATCH = 2 << 20
_TABLE_BITS = 20
_HITS_PER_BATCH = 1 << 20
_SYMBOLS_PER_BATCH = 1 << 18

# Unicode character name prefixes for scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    *(
        "CJK",
        "IDEOGRAPHIC",
        "HIRAGANA",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "BOPOMOFO",
        "YI ",
    ),
    *(
        "THAI",
        "LAO",
        "KHMER",
        "MYANMAR",
        "TIBETAN",
        "TAI ",
        "NEW TAI",
        "JAVANESE",
        "BALINESE",
    ),
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 32,
    passage_chars: int | None = None,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `matches` (`item_id` and minimum edit `distance`) and `excerpts` for each row.

    Texts are lowercased and each run of non-alphanumeric characters is collapsed to one space. An item matches if a
    substring of the document is within `error_rate` edits per item character. Items shorter than `min_chars` are prone
    to false positives, so they must match exactly, and on word boundaries in space-delimited scripts. An item with no
    alphanumeric characters never matches. If `passage_chars` is set, every passage of that length in a longer item is
    also searched, at any offset and with the same `error_rate`, and `excerpts` lists the items that only have a passage
    match. The benchmark is broadcast in blocks of about `block_chars` characters, and the documents are scanned once
    per block.

    Null or empty texts are never flagged, and an empty benchmark flags nothing. Texts are never truncated. Each input
    row produces one output row, including duplicates and rows with a null id. Items sharing an id count as one item.
    Empty input produces empty output. Extra columns are ignored, regardless of name.
    """
    matches = _find_matches(
        docs, benchmark, error_rate, min_chars, passage_chars, block_chars
    )
    min_distances = matches.groupBy("row", "item_id").agg(
        F.min(F.when(F.col("is_whole"), F.col("distance"))).alias("distance")
    )
    items_by_row = min_distances.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "distance"))).alias("items")
    )
    joined = docs.select(row_key().alias("row")).join(items_by_row, "row", "left")
    items = F.coalesce("items", F.array())
    return joined.select(
        "row.doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        F.filter(items, lambda item: item.distance.isNotNull()).alias("matches"),
        F.filter(items, lambda item: item.distance.isNull()).item_id.alias("excerpts"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 32,
    passage_chars: int | None = None,
) -> DataFrame:
    """Return the rows not flagged by `find_contamination`, preserving all columns and duplicate rows."""
    join_key = unique_column_name(docs, "key")
    contaminated_keys = _find_matches(
        docs, benchmark, error_rate, min_chars, passage_chars, BLOCK_CHARS
    ).select(F.col("row").alias(join_key))
    return (
        docs.withColumn(join_key, row_key())
        .join(contaminated_keys, join_key, "left_anti")
        .drop(join_key)
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float,
    min_chars: int,
    passage_chars: int | None,
    block_chars: int,
) -> DataFrame:
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must lie in [0, 0.5)")
    if passage_chars is not None and passage_chars < max(min_chars, 2):
        raise ValueError("passage_chars must be at least min_chars and 2")
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    n_blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // block_chars)
    texts = docs.select(row_key().alias("row"), "text")
    block_matches = []
    for block in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            SegmentIndex(block_items, error_rate, min_chars, passage_chars)
        )
        matches = map_slices(
            texts,
            partial(_search_batch, index=index),
            _MATCHES_SCHEMA,
            size=_TEXT_BYTES_PER_BATCH,
        )
        block_matches.append(materialize(matches, "contamination"))
        index.destroy()
    return union_by_name(block_matches)


def _search_batch(batch: pa.RecordBatch, index: Broadcast) -> Iterator[list]:
    for text_idx, item_idx, is_whole, distance in index.value.search(
        *normalize(batch["text"])
    ):
        yield [
            batch["row"].take(text_idx),
            index.value.item_ids.take(item_idx),
            is_whole,
            distance,
        ]


@lru_cache(maxsize=1)
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lowercase and all others to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(c.upper().lower()[0]) if c.isalnum() else _SPACE for c in characters],
        np.uint32,
    )


def normalize(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Case-fold texts and collapse separators to one space. Return a flat code point array, text starts and lengths."""
    # Expand the sharp s first, since it uppercases to two letters.
    raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    decoded = [text.decode(errors="replace").replace("ß", "ss") + " " for text in raw]
    symbols = _build_normalization_table().take(
        np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    )
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    offsets = counts_to_offsets(np.array([len(text) for text in decoded], np.int64))[
        :-1
    ]
    counts = np.add.reduceat(keep_mask, offsets, dtype=np.int64)
    return symbols[keep_mask], counts_to_offsets(counts)[:-1], np.maximum(counts - 1, 0)


class SegmentIndex:
    """Index of pattern segments keyed by byte prefix. Patterns are the full items followed by the passage cores."""

    def __init__(
        self,
        items: pa.Table,
        error_rate: float,
        min_chars: int,
        passage_chars: int | None,
    ) -> None:
        self.symbols, starts, lengths = normalize(items["text"])
        self.item_ids = items["item_id"].combine_chunks()
        self.passage_chars = passage_chars
        nonempty_idx = np.flatnonzero(lengths)
        self.is_short = lengths < min_chars
        max_edits = np.where(self.is_short, 0, _max_edit_distance(lengths, error_rate))[
            nonempty_idx
        ]
        zeros = np.zeros_like(nonempty_idx)
        patterns = nonempty_idx, zeros, lengths[nonempty_idx], max_edits, zeros, zeros
        if passage_chars is not None:
            patterns = map(
                np.append,
                patterns,
                _compute_passage_cores(lengths, passage_chars, error_rate),
            )
        (
            self.item,
            offset,
            self.pattern_length,
            self.budget,
            first_passage,
            self.passages,
        ) = patterns
        self.pattern_start, self.passage_start = (
            starts[self.item] + offset,
            starts[self.item] + first_passage,
        )

        pattern_idx = counts_to_parent_indices(self.budget + 1)
        segment_idx = concat_ranges(0, self.budget + 1)
        n_segments = self.budget[pattern_idx] + 1

        def get_segment_start(idx: np.ndarray) -> np.ndarray:
            return (
                self.pattern_start[pattern_idx]
                + idx * self.pattern_length[pattern_idx] // n_segments
            )

        # Pair up adjacent segments. A leftover segment is added to the last pair, which then allows two edits.
        pair_first = 2 * np.minimum(
            segment_idx // 2, np.maximum(n_segments // 2 - 1, 0)
        )
        pair_stop = np.where(pair_first + 3 >= n_segments, n_segments, pair_first + 2)
        entries = np.stack(
            [
                *map(
                    get_segment_start,
                    (segment_idx, segment_idx + 1, pair_first, pair_stop),
                ),
                pair_stop - pair_first - 1,
            ]
        )
        # Cores overlap, so deduplicate by (segment, pair) and record which patterns contain each pair.
        order = np.lexsort(entries)
        run_starts = np.flatnonzero(
            np.any([run_start_mask(values[order]) for values in entries], axis=0)
        )
        self.holders = pattern_idx[order]
        self.first_holder = run_starts
        self.n_holders = np.diff(run_starts, append=len(order))
        self.start, end, self.pair_start, pair_end, self.pair_budget = entries.take(
            order[run_starts], axis=1
        )
        self.length, self.pair_length = end - self.start, pair_end - self.pair_start

        windows = uint64_windows(self.symbols.astype(np.uint8))
        self.width = np.minimum(self.length, 8)
        self.head = windows[self.start] & BYTE_MASKS[self.width]
        self.tail = (
            windows[self.start + self.length - self.width] & BYTE_MASKS[self.width]
        )
        self.by_head = np.argsort(self.head)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Search normalized texts and yield (text index, item index, is_whole, distance) arrays. Matches may repeat."""
        ends = starts + lengths
        for position, segment_idx in self._piece_hits(symbols):
            position, segment_idx = self._between_words(symbols, position, segment_idx)
            text_idx = np.searchsorted(starts, position, "right") - 1
            shift = position - self.start[segment_idx]
            pair_spec = (
                self.pair_start[segment_idx],
                self.pair_length[segment_idx],
                self.pair_budget[segment_idx],
            )
            is_pair_match = (
                self._distances(
                    symbols, starts[text_idx], ends[text_idx], shift, *pair_spec
                )
                <= pair_spec[2]
            )
            text_idx = text_idx[is_pair_match]
            segment_idx = segment_idx[is_pair_match]
            shift = shift[is_pair_match]
            hit_idx = counts_to_parent_indices(self.n_holders[segment_idx])
            posting_idx = concat_ranges(
                self.first_holder[segment_idx], self.n_holders[segment_idx]
            )
            text_idx, pattern_idx, shift = np.unique(
                np.stack(
                    [text_idx[hit_idx], self.holders[posting_idx], shift[hit_idx]]
                ),
                axis=1,
            )
            pattern_spec = (
                self.pattern_start[pattern_idx],
                self.pattern_length[pattern_idx],
                self.budget[pattern_idx],
            )
            # Verify hits on nearby diagonals together, widening the window by their spread.
            group_starts = np.flatnonzero(
                run_start_mask(text_idx)
                | run_start_mask(pattern_idx)
                | run_start_mask(shift // (pattern_spec[2] + 1))
            )
            spread = np.maximum.reduceat(shift, group_starts) - shift[group_starts]
            text_idx, pattern_idx, shift, pattern_spec = (
                text_idx[group_starts],
                pattern_idx[group_starts],
                shift[group_starts],
                [values[group_starts] for values in pattern_spec],
            )
            distance = self._distances(
                symbols, starts[text_idx], ends[text_idx], shift, *pattern_spec, spread
            )
            is_match = distance <= pattern_spec[2]
            n_passages = self.passages[pattern_idx]
            item_hits = np.flatnonzero(is_match & (n_passages == 0))
            core_hits = np.flatnonzero(is_match & (n_passages > 0))
            yield text_idx[item_hits], self.item[pattern_idx[item_hits]], np.ones(
                len(item_hits), bool
            ), distance[item_hits]
            for batch_start, batch_stop in split_by_size(
                n_passages[core_hits], _HITS_PER_BATCH
            ):
                batch_hits = core_hits[batch_start:batch_stop]
                yield self._excerpts(
                    symbols,
                    starts,
                    ends,
                    text_idx[batch_hits],
                    pattern_idx[batch_hits],
                    shift[batch_hits],
                    spread[batch_hits],
                )

    def _excerpts(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        text_idx: np.ndarray,
        core_idx: np.ndarray,
        shift: np.ndarray,
        spread: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Verify every passage of the matched cores and return one result per matching (text, item) pair."""
        n_passages = self.passages[core_idx]
        passage_starts = concat_ranges(self.passage_start[core_idx], n_passages)
        text_idx, core_idx, shift, spread = (
            np.repeat(values, n_passages)
            for values in (text_idx, core_idx, shift, spread)
        )
        passage_spec = (
            passage_starts,
            np.full(len(passage_starts), self.passage_chars),
            self.budget[core_idx],
        )
        distance = self._distances(
            symbols, starts[text_idx], ends[text_idx], shift, *passage_spec, spread
        )
        hits = np.flatnonzero(distance <= passage_spec[2])
        hits = hits[
            run_start_mask(text_idx[hits]) | run_start_mask(self.item[core_idx[hits]])
        ]
        return (
            text_idx[hits],
            self.item[core_idx[hits]],
            np.zeros(len(hits), bool),
            distance[hits],
        )

    def _piece_hits(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (position, segment index) where a segment's first and last eight symbols match."""
        windows = uint64_windows(symbols.astype(np.uint8))
        slot_shift = np.uint64(64 - _TABLE_BITS)
        for width in np.unique(self.width):
            segments = self.by_head[self.width[self.by_head] == width]
            prefixes = self.head[segments]
            keys = windows & BYTE_MASKS[width]
            occupied = np.zeros(1 << _TABLE_BITS, bool)
            occupied[prefixes * GOLDEN_GAMMA >> slot_shift] = True
            positions = np.flatnonzero(
                occupied.take((keys * GOLDEN_GAMMA >> slot_shift).view(np.int64))
            )
            range_starts = np.searchsorted(prefixes, keys[positions])
            counts = np.searchsorted(prefixes, keys[positions], "right") - range_starts
            for batch_start, batch_stop in split_by_size(counts, _HITS_PER_BATCH):
                position = np.repeat(
                    positions[batch_start:batch_stop], counts[batch_start:batch_stop]
                )
                segment_idx = segments[
                    concat_ranges(
                        range_starts[batch_start:batch_stop],
                        counts[batch_start:batch_stop],
                    )
                ]
                is_suffix_match = (
                    keys.take(position + self.length[segment_idx] - width, mode="clip")
                    == self.tail[segment_idx]
                )
                yield position[is_suffix_match], segment_idx[is_suffix_match]

    def _between_words(
        self, symbols: np.ndarray, position: np.ndarray, segment_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Drop hits where a short item (always a single segment) starts or ends inside a word."""
        short_hits = np.flatnonzero(
            self.is_short[self.item[self.holders[self.first_holder[segment_idx]]]]
        )
        start = position[short_hits]
        stop = position[short_hits] + self.length[segment_idx[short_hits]]
        mid_word_hits = short_hits[
            _is_inside_word(symbols, start) | _is_inside_word(symbols, stop)
        ]
        return np.delete(position, mid_word_hits), np.delete(segment_idx, mid_word_hits)

    def _distances(
        self,
        symbols: np.ndarray,
        text_start: np.ndarray,
        text_end: np.ndarray,
        shift: np.ndarray,
        start: np.ndarray,
        length: np.ndarray,
        max_edits: np.ndarray,
        spread: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Compute edit distances from item substrings to text windows offset by `shift` and padded by `max_edits`."""
        window_start = np.maximum(start + shift - max_edits, text_start)
        window_length = np.maximum(
            np.minimum(start + shift + length + max_edits + spread, text_end)
            - window_start,
            0,
        )
        distances = np.empty(len(start), np.int64)
        length_buckets = np.frexp((length - 1) // 32)[1]
        for bucket_rows in (
            np.flatnonzero(length_buckets == bucket)
            for bucket in np.unique(length_buckets)
        ):
            for batch_start, batch_stop in split_by_size(
                length[bucket_rows], _SYMBOLS_PER_BATCH
            ):
                rows = bucket_rows[batch_start:batch_stop]
                patterns = _extract_padded_substrings(
                    self.symbols, start[rows], length[rows]
                )
                distances[rows] = min_substring_distances(
                    patterns,
                    length[rows],
                    _extract_padded_substrings(
                        symbols, window_start[rows], window_length[rows]
                    ),
                )
        return distances


def _is_inside_word(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether the symbols before and at each position are both alphanumerics from space-delimited scripts."""
    adjacent_symbols = symbols.take(np.stack([positions - 1, positions]), mode="wrap")
    names = {
        code: unicodedata.name(chr(code), "")
        for code in np.unique(adjacent_symbols).tolist()
    }
    boundary_codes = [
        _SPACE,
        *(code for code, name in names.items() if name.startswith(_UNSPACED_SCRIPTS)),
    ]
    return ~np.isin(adjacent_symbols, boundary_codes).any(axis=0)


def _max_edit_distance(lengths: np.ndarray | int, error_rate: float) -> np.ndarray:
    return np.floor(lengths * error_rate + 1e-9).astype(np.int64)


def _compute_passage_cores(
    lengths: np.ndarray, passage_chars: int, error_rate: float
) -> tuple[np.ndarray, ...]:
    """Return each core's item index, offset, length, maximum edit distance, first passage offset and passage count.

    A core starts at the passage's first full segment, so the passage must also fit a partial segment before the core.
    """
    max_edits = _max_edit_distance(passage_chars, error_rate)
    last_passage = lengths - passage_chars
    segment_length = (passage_chars + 1) // (max_edits + 2)
    n_cores = np.where(last_passage > 0, -(-last_passage // segment_length) + 1, 0)
    item_idx = counts_to_parent_indices(n_cores)
    offset = concat_ranges(0, n_cores) * segment_length
    start = np.maximum(offset - segment_length + 1, 0)
    stop = np.minimum(offset, last_passage[item_idx]) + 1
    return (
        item_idx,
        offset,
        np.full(len(item_idx), (max_edits + 1) * segment_length),
        np.full(len(item_idx), max_edits),
        start,
        stop - start,
    )


def _extract_padded_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a matrix with one zero-padded substring of `symbols` per row. Zero never occurs in normalized text."""
    offsets = np.arange(max(lengths.max(), 1))
    return symbols.take(starts[:, None] + offsets, mode="clip") * (
        offsets < lengths[:, None]
    )
