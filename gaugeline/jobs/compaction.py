"""Compaction of small landing files into an archive with a few JSON Lines files per hourly partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.json_text import is_object
from gaugeline.functions.numbers import ceil_div
from gaugeline.functions.times import (
    SECONDS_PER_HOUR,
    floor_time,
    format_iso,
    parse_time,
)
from gaugeline.operators.shaping import union_by_name
from gaugeline.schemas import TIMESTAMP, INT, TEXT, build_schema
from gaugeline.sources.records import split_records
from gaugeline.sources.scratch import materialize
from gaugeline.sources.storage import file_writer
from gaugeline.sources.table import Table, partition_by_hour
from gaugeline.sources.workspace import Workspace

MALFORMED_RECORDS = build_schema(
    file_name=TEXT, line_no=INT, landed_at=TIMESTAMP, record=TEXT
)


def malformed_records_table(workspace: Workspace) -> Table:
    return workspace.table(
        "malformed_records",
        MALFORMED_RECORDS,
        partition_by_hour("landed_at"),
        ["file_name", "line_no"],
    )


def read_archive(workspace: Workspace) -> DataFrame:
    """Read every archived `record` with its `landed_hour` and `archive_file` path."""
    lines_df = workspace.spark.read.schema(build_schema(value=TEXT, hour=TEXT)).text(
        (workspace.root / "archive").path
    )
    return lines_df.select(
        F.col("value").alias("record"),
        parse_time(F.concat("hour", F.lit(":00:00Z"))).alias("landed_hour"),
        F.col("_metadata.file_path").alias("archive_file"),
    )


def compact_landing(
    workspace: Workspace,
    files_df: DataFrame | None = None,
    records_per_file: int = 1_000_000,
) -> DataFrame:
    """Compact `files_df` (default: the loose landing files) into `archive/hour=...` and return counts per landing hour.

    Each complete JSON object is written as one line, unchanged except for its line breaks. Other records are upserted
    into the malformed records table. Source files are not modified. Every hourly partition with source records is
    rewritten, so reruns are idempotent, and archived records are retained even if their source files have expired.
    """
    if files_df is None:
        files_df = workspace.landing.loose_files()
    # Opening the small files dominates the cost, so read and validate their records only once.
    records_df = materialize(
        split_records(files_df).withColumn("is_whole", is_object(F.col("record"))),
        "landed-records",
    )
    _write_archive(workspace, records_df.filter("is_whole"), records_per_file)
    malformed_table = malformed_records_table(workspace)
    malformed_table.upsert(records_df.filter(~F.col("is_whole")))

    landed_hour = floor_time("landed_at", SECONDS_PER_HOUR).alias("landed_hour")
    archive_counts_df = (
        read_archive(workspace).groupBy("landed_hour", "archive_file").count()
    )
    count_dfs = [
        files_df.select(landed_hour, F.lit(1).alias("source_files")),
        archive_counts_df.select(
            "landed_hour",
            F.col("count").alias("archived_records"),
            F.lit(1).alias("archive_files"),
        ),
        malformed_table.read().select(landed_hour, F.lit(1).alias("malformed_records")),
    ]
    count_columns = (
        "source_files",
        "archived_records",
        "malformed_records",
        "archive_files",
    )
    hourly_counts_df = (
        union_by_name(count_dfs)
        .fillna(0)
        .groupBy("landed_hour")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    return hourly_counts_df.filter(F.col("source_files") > 0)


def _write_archive(
    workspace: Workspace, records_df: DataFrame, records_per_file: int
) -> None:
    """Write records to the archive, splitting large hourly partitions into one shard per file to parallelize the write."""
    archive_dir = workspace.root / "archive"
    archive_dir.make_folder()
    # JSON strings cannot contain raw line breaks, so a break and the indentation after it are safe to strip.
    incoming_df = records_df.select(
        F.regexp_replace("record", r"[\r\n]\s*", "").alias("record"),
        floor_time("landed_at", SECONDS_PER_HOUR).alias("landed_hour"),
        F.xxhash64("file_name", "line_no").alias("origin"),
    )
    lines_df = incoming_df
    if archive_dir.count("hour=*"):
        archived_df = read_archive(workspace).join(
            incoming_df.select("landed_hour").distinct(), "landed_hour", "left_semi"
        )
        lines_df = union_by_name(
            [
                incoming_df,
                archived_df.select("record", "landed_hour").exceptAll(
                    incoming_df.drop("origin")
                ),
            ]
        )
    shard_counts_df = lines_df.groupBy("landed_hour").agg(
        ceil_div(F.count("*"), records_per_file).alias("shards")
    )
    sharded_df = (
        lines_df.join(shard_counts_df, "landed_hour")
        .repartition(
            "landed_hour", F.pmod(F.coalesce("origin", F.xxhash64("record")), "shards")
        )
        .select("record", F.substring(format_iso("landed_hour"), 1, 13).alias("hour"))
    )
    file_writer(sharded_df, "overwrite").partitionBy("hour").text(archive_dir.path)
