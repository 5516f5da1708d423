"""NumPy utilities for Arrow batches of text: size-bounded slicing, word tokenization and hashing."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.session import add_package_to_worker_path

ROW_KEY = "row struct<doc_id: bigint, content: bigint>"

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Sequence[Any]]],
    schema: str,
    size_col: str = "text",
    size: int = 1 << 20,
) -> DataFrame:
    """Apply `func` to slices of `df` with about `size` bytes or elements in `size_col`.

    An oversized row gets its own slice. `func` yields lists of columns in `schema` order.
    """
    add_package_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length_func = (
                pc.list_value_length
                if pa.types.is_list(batch[size_col].type)
                else pc.binary_length
            )
            for start, stop in split_by_size(
                length_func(batch[size_col]).fill_null(0).to_numpy(), size
            ):
                for columns in func(batch.slice(start, stop - start)):
                    yield pa.record_batch(list(columns), schema=arrow_schema)
        # Workers are reused, and Arrow's allocator would otherwise hold this task's peak memory until they exit.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose sizes sum to at most `limit`. An oversized item gets its own range."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + limit,
                    "right",
                )
            ),
        )
        yield start, stop
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def build_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = values.astype(np.uint64, copy=False)
    for multiplier in _MIX_MULTIPLIERS:
        values = values ^ (values >> np.uint64(31))
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each offset of `data` as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


@dataclass(frozen=True)
class Texts:
    """A buffer of concatenated UTF-8 texts, each terminated by a newline. Nulls are treated as empty strings."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        terminated = pc.binary_join_element_wise(
            column.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text where `mask` is True."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)

    def in_words(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
        return (self.data != 32) & (self.data - np.uint8(9) > 4)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each word and the word count of each text."""
        boundaries = np.flatnonzero(np.diff(self.in_words(), prepend=False))
        starts = boundaries[0::2]
        lengths = boundaries[1::2] - boundaries[0::2]
        chunks = uint64_windows(self.data)
        hashes = (
            mix64(chunks[starts] & BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        pending_indices = np.arange(len(starts))
        for offset in range(8, _LONG_WORD_BYTES, 8):
            pending_indices = pending_indices[lengths[pending_indices] > offset]
            chunk = (
                chunks[starts[pending_indices] + offset]
                & BYTE_MASKS[np.minimum(lengths[pending_indices] - offset, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ chunk)
        for index in pending_indices[lengths[pending_indices] > _LONG_WORD_BYTES]:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : starts[index] + lengths[index]]
            )
        return hashes, np.diff(np.searchsorted(starts, self.offsets))


def hash_windows(
    items: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each text's sliding windows of `width` items. Return the hashes, start indices and window count per text."""
    window_counts = np.maximum(counts - width + 1, 0)
    start_indices = concat_ranges(counts_to_offsets(counts)[:-1], window_counts)
    num_positions = max(len(items) - width + 1, 0)
    hashes = np.zeros(num_positions, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += items[offset : offset + num_positions]
    return mix64(hashes[start_indices]), start_indices, window_counts
