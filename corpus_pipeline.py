"""Corpus pipeline from raw documents to token files: quality filtering, deduplication, decontamination, mixing, encoding.

Each stage takes a Spark session, the previous stage's output and the input table directory. Every stage except the last
preserves its input columns, including any extra ones. Texts are never truncated, and an empty input produces an empty
output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gaugeline.llm import decontamination, jaccard_join, mixing, quality, queries
from gaugeline.session import build_session
from gaugeline.sources.scratch import materialize, create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail.

    Null and empty texts are dropped. Documents with a null source are evaluated on their text only. Duplicate rows are
    either all kept or all dropped.
    """
    return quality.filter_by_quality(docs, host="source")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (Jaccard threshold of 0.8 on five-word shingles).

    Duplicate rows collapse to one, and a null id is kept only if its cluster has no other id. Texts without words are
    not clustered.
    """
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or a passage of one, with at most one edit per ten characters.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, benchmark, passage_chars=decontamination.PASSAGE_CHARS
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document 0 to 3 times so that word counts per source follow the weights 1, 2, 3, 1, ...

    Copies keep their id. A null source is ordered last. Duplicate rows are counted individually. Texts without words
    have zero weight.
    """
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS),
        queries.get_available_traits(docs),
    )


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token files to the new directory `output` (default: scratch space) and return a digest per written row.

    Every copy is written. A null or empty text is encoded as just the end token id, and null ids sort first.
    """
    return queries.write_and_verify_tokens(
        docs, output or create_scratch_folder(spark, "tokens")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each intermediate result as Parquet.

    Token files are written to `output`. If it is omitted, they are kept only until the application exits.
    """
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return encode(spark, docs, sf_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for training."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args()
    digests_df = run(build_session(), args.data_dir, args.output)
    digests_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
