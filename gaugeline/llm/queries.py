"""Named corpus queries. Each takes a SparkSession and a directory of `<table>.parquet` files and applies one operator."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import (
    decontamination,
    jaccard_join,
    mixing,
    quality,
    secret_scan,
    sharding,
    substring_dedup,
    token_files,
)
from gaugeline.sources.dataset import table_path
from gaugeline.sources.scratch import create_scratch_folder

SHARDS = 24
SOURCE_WEIGHTS = (1, 2, 3)
BALANCED_TRAITS = ("lang",)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, co-locating exact and near duplicates."""
    manifest = sharding.assign_shards(read_corpus_table(spark, data_dir), SHARDS)
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, using source weights 1, 2, 3, 1, ... and at most three copies."""
    docs = read_corpus_table(spark, data_dir)
    plan = mixing.plan_mix(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        get_available_traits(docs),
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def get_available_traits(docs: DataFrame) -> Sequence[str]:
    return [name for name in BALANCED_TRAITS if name in docs.columns]


def build_secret_report(scan_results: DataFrame) -> DataFrame:
    """Summarise a secret scan as counts by kind, a digest of pattern-matched spans, and all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    counts = (
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    )
    digest = F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256")
    return scan_results.select(
        "doc_id", *counts, digest, format_spans(F.col("spans")).alias("spans")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard_join.find_similarity_components(
        read_corpus_table(spark, data_dir), shingle_words=3, threshold=0.9
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    return write_and_verify_tokens(
        read_corpus_table(spark, data_dir), create_scratch_folder(spark, "tokens")
    )


def write_and_verify_tokens(
    docs: DataFrame, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and checksum their contents. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_token_files(docs, path, tokenizer_file, EOS_TOKEN_ID)
    stored_tokens = token_files.read_token_files(docs.sparkSession, path, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full and partial benchmark match counts, and the closest full match's edit distance."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    nearest = F.array_min(
        F.transform(
            "matches",
            lambda m: F.struct(m.distance.alias("edits"), m.item_id.alias("id")),
        )
    )
    return decontamination.find_contamination(
        docs, benchmark, passage_chars=decontamination.PASSAGE_CHARS
    ).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.size("excerpts").cast("long").alias("n_excerpts"),
        nearest.id.alias("item_id"),
        nearest.edits.alias("distance"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and return each document's removal counts and output digest."""
    return substring_dedup.remove_repeated_substrings(
        read_corpus_table(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether the document and its source pass the quality rules."""
    return quality.evaluate_documents(
        read_corpus_table(spark, data_dir), host="source"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        F.round("host_failure_rate", 6).alias("host_failure_rate"),
        "host_blocked",
    )
