"""Exact substring deduplication: remove long repeated byte strings from a corpus using distributed suffix sorting.

A window is the first `min_bytes` of a suffix. Its anchor (minimizer) is its `ANCHOR_BYTES` substring with the smallest
hash, so equal windows have equal anchors and suffixes can be partitioned by anchor. Consecutive windows with the same
anchor form one segment. Segments with a unique anchor are filtered out before the shuffle, and identical segments are
deduplicated and counted. Each task sorts its segments' suffixes blockwise, which makes equal windows adjacent.

An anchor inside a very common passage is a hot key, with too many distinct segments for one task. These are split into
segments of fewer windows, which share a longer substring to partition by, until no hot keys remain.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.batches import (
    GOLDEN_GAMMA,
    ROW_KEY,
    Texts,
    split_by_size,
    uint64_windows,
    build_list_array,
    map_slices,
    mix64,
    counts_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from gaugeline.llm.frames import row_key
from gaugeline.llm.suffix_sort import SuffixSorter
from gaugeline.operators.skew import salted_join
from gaugeline.sources.scratch import Materializer, materialize, scratch_tables

ANCHOR_BYTES = 32
SHARD_BYTES = 2 << 20

# Shards are hash-partitioned across tasks, so each task needs several to keep the load balanced.
_SHARDS_PER_TASK = 8

_SUFFIXES_PER_BUCKET = 1 << 15
_HASH_BATCH_SIZE = 1 << 15
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class _SizeConfig:
    window: int
    shard_bytes: int

    @property
    def anchor(self) -> int:
        return min(ANCHOR_BYTES, self.window // 16 * 8)

    @property
    def places(self) -> int:
        """The number of possible anchor offsets within a window."""
        return self.window - self.anchor + 1


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans` as merged byte ranges, `kept` bytes and `kept_text`.

    A byte is removed if it lies in a substring of `min_bytes` that also occurs elsewhere, in the same document or
    another; no occurrence is kept. Matches may overlap but never cross documents. A removal may split a multi-byte
    character, leaving a replacement character in `kept_text`. Each task sorts about `shard_bytes` of text at a time.

    Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Long texts are processed in full.
    Duplicate rows count as repeats of each other, and rows with a null id are processed normally. Empty input gives
    empty output. Other columns are ignored, regardless of name.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    sizes = _SizeConfig(min_bytes, shard_bytes)
    texts = docs.select(
        row_key().alias("row"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    with scratch_tables(docs.sparkSession, "repeats") as store:
        with_unique_starts = texts.join(
            store(_find_unique_segments(texts, sizes)), "row", "left"
        )
        schema = f"{ROW_KEY}, start int, lead int, piece binary"
        segments = map_slices(
            with_unique_starts, partial(_extract_segments, sizes=sizes), schema
        )
        segments = segments.withColumnRenamed("row", "owner").withColumn(
            "copies", F.lit(1)
        )
        repeats = _find_repeated_spans(
            segments, sizes, 1 << sizes.places.bit_length(), store
        )
        repeats = materialize(repeats.withColumnRenamed("owner", "row"), "repeats")
    schema = f"doc_id bigint, n_bytes bigint, spans {_SPANS_TYPE}, kept binary"
    deduplicated = map_slices(texts.join(repeats, "row", "left"), _remove_spans, schema)
    return deduplicated.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _find_unique_segments(texts: DataFrame, sizes: _SizeConfig) -> DataFrame:
    """For each row, return the start offsets of the segments whose anchor is unique in the corpus."""
    schema = "anchor bigint, doc_id bigint, content bigint, start int"
    anchors = map_slices(texts, partial(_extract_anchors, sizes=sizes), schema)
    location_aggs = (F.max(name).alias(name) for name in anchors.columns[1:])
    unique_anchors = (
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("n"), *location_aggs)
        .filter("n = 1")
    )
    return unique_anchors.groupBy(F.struct("doc_id", "content").alias("row")).agg(
        F.collect_list("start").alias("unshared")
    )


def _find_repeated_spans(
    segments: DataFrame, sizes: _SizeConfig, stride: int, store: Materializer
) -> DataFrame:
    """For each `owner`, return the byte ranges covered by its repeated windows, as unmerged `spans`.

    Each segment (`piece`) begins at `start` in its owner, has its anchor at offset `lead`, and represents `copies`
    occurrences. The anchor offsets of its windows all fall within one band of width `stride`.
    """
    segments = store(
        segments.withColumn("digest", F.substring(F.unhex(F.sha2("piece", 256)), 1, 16))
    )
    counted = segments.groupBy("digest", "lead", "piece").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("uses")
    )
    distinct = store(
        counted.withColumn("key", F.xxhash64(_common_substring(sizes, stride)))
    )
    key_stats = distinct.groupBy("key").agg(
        F.sum(F.octet_length("piece")).alias("bytes"), F.count("*").alias("crowd")
    )
    hot_keys = store(
        key_stats.filter(
            (F.col("bytes") > sizes.shard_bytes // 2) & (F.col("crowd") > 1)
        ).drop("bytes")
    )
    if stride == 1 or hot_keys.isEmpty():
        repeats = _find_repeats_across_shards(distinct, sizes)
    else:
        flagged = store(
            salted_join(distinct, hot_keys, "key", "crowd", "digest", "left")
        )
        skewed = flagged.filter(F.col("crowd").isNotNull())
        next_stride = max(stride // 8, 1)
        hot_repeats = _find_repeated_spans(
            _split_segments_by_band(skewed, sizes, next_stride),
            sizes,
            next_stride,
            store,
        )
        hot_repeats = store(
            skewed.select("digest", "uses").join(
                hot_repeats.withColumnRenamed("owner", "digest"), "digest"
            )
        )
        repeats = _find_repeats_across_shards(
            flagged.filter(F.col("crowd").isNull()), sizes
        ).union(hot_repeats)
    joined = salted_join(
        segments.select("owner", "start", "digest"),
        store(repeats),
        "digest",
        "uses",
        "owner",
    )
    spans = joined.select("owner", F.col("start").alias("shift"), F.inline("spans"))
    shifted = F.struct(
        (F.col("start") + F.col("shift")).alias("start"),
        (F.col("end") + F.col("shift")).alias("end"),
    )
    return spans.groupBy("owner").agg(F.collect_list(shifted).alias("spans"))


def _common_substring(sizes: _SizeConfig, stride: int) -> Column:
    """Return the bytes around the anchor shared by every window in a segment's band; initially just the anchor."""
    min_offset = F.col("lead") - F.col("lead") % stride
    max_offset = F.least(min_offset + (stride - 1), F.lit(sizes.places - 1))
    return F.substring(
        "piece",
        F.col("lead") - min_offset + 1,
        sizes.window - (max_offset - min_offset),
    )


def _split_segments_by_band(
    segments: DataFrame, sizes: _SizeConfig, stride: int
) -> DataFrame:
    """Split segments wherever the anchor offset crosses into another band of width `stride`."""
    first_offset = F.col("lead")
    last_offset = first_offset - (F.octet_length("piece") - sizes.window)
    bands = segments.withColumn(
        "band",
        F.explode(
            F.sequence(last_offset - last_offset % stride, first_offset, F.lit(stride))
        ),
    )
    upper = F.least(first_offset, F.col("band") + (stride - 1))
    lower = F.greatest(last_offset, "band")
    part = F.substring("piece", first_offset - upper + 1, sizes.window + upper - lower)
    return bands.select("digest", first_offset - upper, upper, part, "copies").toDF(
        "owner", "start", "lead", "piece", "copies"
    )


def _find_repeats_across_shards(segments: DataFrame, sizes: _SizeConfig) -> DataFrame:
    total_bytes = segments.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    n_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_id = F.pmod(
        "key",
        max(total_bytes // sizes.shard_bytes + 1, _SHARDS_PER_TASK * n_partitions),
    ).alias("shard")
    by_shard = segments.select(shard_id, "digest", "uses", "piece", "copies").groupBy(
        "shard"
    )
    schema = f"digest binary, uses bigint, spans {_SPANS_TYPE}"
    return by_shard.applyInArrow(
        lambda shard: _find_repeats_in_shard(shard, sizes.window), schema
    )


def _find_repeats_in_shard(shard: pa.Table, window_size: int) -> pa.Table:
    """Return the byte ranges covered by repeated windows, for each segment that has any."""
    segments = Texts.of(shard["piece"].combine_chunks())
    n_windows = segments.lengths - window_size + 1
    copies = np.repeat(
        np.minimum(shard["copies"].to_numpy(), 2).astype(np.uint8), segments.lengths + 1
    )
    windows = sliding_window_view(segments.data, window_size)
    is_repeated = np.zeros(len(segments.data), bool)
    for suffixes in SuffixSorter(segments.data).buckets(
        concat_ranges(segments.offsets[:-1], n_windows), _SUFFIXES_PER_BUCKET
    ):
        run_ids = (
            np.cumsum(run_start_mask(windows[suffixes].view(f"S{window_size}").ravel()))
            - 1
        )
        is_repeated[suffixes] = np.bincount(run_ids, copies[suffixes])[run_ids] > 1
    bounds = np.flatnonzero(np.diff(is_repeated, prepend=False))
    seg_idx = np.searchsorted(segments.offsets, bounds[0::2], "right") - 1
    affected, counts = np.unique(seg_idx, return_counts=True)
    spans = _build_span_lists(
        counts,
        bounds[0::2] - segments.offsets[seg_idx],
        bounds[1::2] + window_size - 1 - segments.offsets[seg_idx],
    )
    return shard.select(["digest", "uses"]).take(affected).append_column("spans", spans)


def _build_span_lists(
    counts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return build_list_array(counts, spans)


def _find_segments(texts: Texts, sizes: _SizeConfig) -> tuple[np.ndarray, ...]:
    """For each run of windows sharing an anchor, return its text index and its start, end and anchor buffer offsets."""
    chunks = uint64_windows(texts.data)
    n_windows = max(len(texts.data) - sizes.window + 1, 0)
    anchor_offsets = np.empty(n_windows, np.uint32)
    for batch_start in range(0, n_windows, _HASH_BATCH_SIZE):
        batch_end = min(batch_start + _HASH_BATCH_SIZE, n_windows) + sizes.places - 1
        mixed = chunks[batch_start : batch_end + sizes.anchor - 8] * GOLDEN_GAMMA
        mixed ^= mixed >> np.uint64(29)
        hashes = np.zeros(batch_end - batch_start, np.uint64)
        for shift in range(0, sizes.anchor, 8):
            hashes += mixed[shift : shift + len(hashes)]
            hashes *= GOLDEN_GAMMA
        # Pack the position into the low 32 bits, so the minimum also gives its offset and ties resolve to the leftmost.
        hashes = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
            batch_start, batch_end, dtype=np.uint64
        )
        covered = 1
        while step := min(covered, sizes.places - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        anchor_offsets[batch_start : batch_start + len(hashes)] = hashes
    is_start = run_start_mask(anchor_offsets)
    is_start[texts.offsets[texts.offsets < n_windows]] = True
    starts = np.flatnonzero(is_start)
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, n_windows)[1:] + sizes.window - 1,
        texts.offsets[text_idx + 1] - 1,
    )
    is_valid = ends - starts >= sizes.window
    return (
        text_idx[is_valid],
        starts[is_valid],
        ends[is_valid],
        anchor_offsets[starts[is_valid]].astype(np.int64),
    )


def _extract_anchors(batch: pa.RecordBatch, sizes: _SizeConfig) -> Iterator[list]:
    texts = Texts.of(batch["text"])
    text_idx, starts, _, anchors = _find_segments(texts, sizes)
    chunks = uint64_windows(texts.data)
    hashes = np.zeros(len(anchors), np.uint64)
    for shift in range(0, sizes.anchor, 8):
        hashes = mix64(hashes ^ chunks[anchors + shift])
    yield [
        hashes.view(np.int64),
        *batch["row"].take(text_idx).flatten(),
        starts - texts.offsets[text_idx],
    ]


def _extract_segments(batch: pa.RecordBatch, sizes: _SizeConfig) -> Iterator[list]:
    texts = Texts.of(batch["text"])
    segments = _find_segments(texts, sizes)
    unique_starts = (
        batch["unshared"].flatten().to_numpy()
        + texts.offsets[_list_parent_indices(batch["unshared"])]
    )
    is_shared = ~np.isin(segments[1], unique_starts, assume_unique=True)
    text_idx, starts, ends, anchors = (values[is_shared] for values in segments)
    data = texts.data.tobytes()
    for chunk in (
        slice(*bounds) for bounds in split_by_size(ends - starts, SHARD_BYTES)
    ):
        contents = [
            data[start:end]
            for start, end in zip(
                starts[chunk].tolist(), ends[chunk].tolist(), strict=True
            )
        ]
        relative_starts = starts[chunk] - texts.offsets[text_idx[chunk]]
        yield [
            batch["row"].take(text_idx[chunk]),
            relative_starts,
            anchors[chunk] - starts[chunk],
            contents,
        ]


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return counts_to_parent_indices(pc.list_value_length(lists).fill_null(0).to_numpy())


def _remove_spans(batch: pa.RecordBatch) -> Iterator[list]:
    """Merge and remove each text's spans. The newline separators prevent spans from merging across texts."""
    texts = Texts.of(batch["text"])
    base_offsets = texts.offsets[_list_parent_indices(batch["spans"])]
    starts, ends = (
        np.sort(bound.to_numpy() + base_offsets)
        for bound in batch["spans"].flatten().flatten()
    )
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    ends = np.append(ends[gaps], ends[-1:])
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    counts = np.bincount(text_idx, minlength=len(batch))
    spans = _build_span_lists(
        counts, starts - texts.offsets[text_idx], ends - texts.offsets[text_idx]
    )
    cleaned_texts = []
    for text, text_spans in zip(
        batch["text"].to_pylist(), spans.to_pylist(), strict=True
    ):
        bounds = [
            0,
            *(bound for span in text_spans for bound in span.values()),
            len(text),
        ]
        cleaned_texts.append(
            b"".join(
                text[start:end]
                for start, end in zip(bounds[0::2], bounds[1::2], strict=True)
            )
        )
    yield [batch["row"].field("doc_id"), texts.lengths, spans, cleaned_texts]
