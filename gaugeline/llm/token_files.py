"""Token files: a corpus stored as Simple-8b words, sorted by ascending `doc_id`.

`<path>/tokens` has one Parquet file per `part`, a range partition of document ids. Each row is a document: `doc_id`,
`part`, the `offset` of its first token in the partition, `n_tokens`, its little-endian 64-bit `words`, and
`block_offsets`, the word offset of each block of `BLOCK_TOKENS` tokens. `<path>/index` maps each partition to its
`first_token`. The index is written last, so its presence marks the output as complete. Files go through Spark's
built-in writers, so any storage backend works and failed tasks leave no partial output.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.llm import simple8b
from gaugeline.llm.batches import (
    split_by_size,
    build_list_array,
    map_slices,
    counts_to_offsets,
    concat_ranges,
)
from gaugeline.llm.tokenizing import text_encoder

BLOCK_TOKENS = 256

_TOKENS_SCHEMA = "doc_id bigint, part int, offset bigint, n_tokens bigint, words binary, block_offsets array<int>"
_INDEX_SCHEMA = "part int, first_token bigint, part_tokens bigint"
_TEXT_BYTES_PER_BATCH = 10 << 20
_PACK_BATCH_SIZE = 1 << 19


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, eos_id: int
) -> None:
    """Tokenize each text, append `eos_id`, and write the token ids to the new directory `path`.

    `tokenizer_file` is read on the driver and broadcast. A null or empty text yields only the EOS token. Texts are
    never truncated, and invalid UTF-8 bytes become replacement characters. Every row is written: null document ids
    sort first, and ties are broken by a hash of the text. Empty input produces files with no rows.
    Extra columns are ignored, regardless of name.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    next_offset_by_part: dict[int, int] = {}

    def encode_batch(batch: pa.RecordBatch) -> Iterator[list]:
        ids, counts = text_encoder(tokenizer_broadcast.value).encode(batch["text"])
        n_tokens = counts.astype(np.int64) + 1
        part = batch["part"][0].as_py()
        offsets = next_offset_by_part.get(part, 0) + counts_to_offsets(n_tokens)
        next_offset_by_part[part] = offsets[-1]
        ids_with_eos = np.insert(ids, counts_to_offsets(counts)[1:], eos_id)
        doc_offsets = counts_to_offsets(n_tokens)
        for first, stop in split_by_size(n_tokens, _PACK_BATCH_SIZE):
            packed = _pack_documents(
                ids_with_eos[doc_offsets[first] : doc_offsets[stop]],
                n_tokens[first:stop],
            )
            yield [
                *(
                    column[first:stop]
                    for column in (batch["doc_id"], batch["part"], offsets, n_tokens)
                ),
                *packed,
            ]

    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), "text"
    )
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    partitioned = sorted_texts.select(
        "doc_id",
        F.spark_partition_id().alias("part"),
        F.make_valid_utf8("text").alias("text"),
    )
    map_slices(
        partitioned, encode_batch, _TOKENS_SCHEMA, size=_TEXT_BYTES_PER_BATCH
    ).write.parquet(f"{path}/tokens", compression="uncompressed")

    part_sizes = (
        spark.read.schema(_TOKENS_SCHEMA)
        .parquet(f"{path}/tokens")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
    )
    first_token = (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias(
        "first_token"
    )
    part_sizes.select(
        "part", first_token, F.col("n").alias("part_tokens")
    ).write.parquet(f"{path}/index")


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (its global token offset), `n_tokens` and `ids`, including EOS.

    `ids` is an array or, if `as_bytes` is set, little-endian uint32 bytes, the layout that data loaders memory-map.
    """

    def decode_batch(batch: pa.RecordBatch) -> Iterator[list]:
        n_tokens = batch["n_tokens"].to_numpy()
        ids = simple8b.decode(
            np.frombuffer(b"".join(batch["words"].to_pylist()), "<u8")
        )
        if len(ids) != n_tokens.sum():
            raise ValueError(f"the token files in {path} are damaged")
        ids_column = (
            _build_binary_array(ids.astype("<u4"), counts_to_offsets(n_tokens))
            if as_bytes
            else build_list_array(n_tokens, ids)
        )
        yield [batch["doc_id"], batch["start"], n_tokens, ids_column]

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<bigint>'}"
    return map_slices(
        _stored(spark, path).drop("block_offsets"),
        decode_batch,
        schema,
        "words",
        1 << 18,
    )


def read_token_range(
    spark: SparkSession, path: str, first: int, stop: int
) -> DataFrame:
    """Return the tokens in the corpus range [`first`, `stop`) as `doc_id`, `start` and `ids` per document span.

    Only the files that overlap the range are read, and only the overlapping blocks are decoded.
    """
    overlap_condition = (
        f"greatest(first_token, {first}) < least(first_token + part_tokens, {stop})"
    )
    min_part, max_part = (
        _read_index(spark, path)
        .filter(overlap_condition)
        .agg(F.min("part"), F.max("part"))
        .first()
    )
    docs_in_range = _stored(spark, path).filter(
        F.col("part").between(min_part, max_part)
    )
    docs_in_range = docs_in_range.filter(
        f"greatest(start, {first}) < least(start + n_tokens, {stop})"
    )
    schema = "doc_id bigint, start bigint, ids array<bigint>"
    return map_slices(
        docs_in_range, partial(_unpack_range, first=first, stop=stop), schema, "words"
    )


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    file_index = F.broadcast(_read_index(spark, path))
    docs = (
        spark.read.schema(_TOKENS_SCHEMA)
        .parquet(f"{path}/tokens")
        .join(file_index, "part")
    )
    return docs.selectExpr(
        "doc_id",
        "part",
        "first_token + offset AS start",
        "n_tokens",
        "words",
        "block_offsets",
    )


def _pack_documents(ids: np.ndarray, n_tokens: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Return each document's Simple-8b words and block offsets. Blocks never cross document boundaries."""
    n_blocks = -(-n_tokens // BLOCK_TOKENS)
    block_sizes = np.minimum(
        np.repeat(n_tokens, n_blocks) - concat_ranges(0, n_blocks) * BLOCK_TOKENS,
        BLOCK_TOKENS,
    )
    words, block_offsets = simple8b.encode(ids, block_sizes)
    doc_offsets = block_offsets[counts_to_offsets(n_blocks)]
    relative_offsets = block_offsets[:-1] - np.repeat(doc_offsets[:-1], n_blocks)
    return _build_binary_array(words.astype("<u8"), doc_offsets), build_list_array(
        n_blocks, relative_offsets.astype(np.int32)
    )


def _build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_range(batch: pa.RecordBatch, first: int, stop: int) -> Iterator[list]:
    spans = []
    for row in batch.to_pylist():
        low = max(first - row["start"], 0)
        high = min(stop - row["start"], row["n_tokens"])
        block_offsets = [*row["block_offsets"], None]
        words = np.frombuffer(row["words"], "<u8")[
            block_offsets[low // BLOCK_TOKENS] : block_offsets[-(-high // BLOCK_TOKENS)]
        ]
        spans.append(simple8b.decode(words)[low % BLOCK_TOKENS :][: high - low])
    yield [batch["doc_id"], pc.max_element_wise(batch["start"], first), spans]
