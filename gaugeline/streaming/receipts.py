"""Ingestion receipts: each landed file's bronze and silver row counts, or the reason it could not be ingested."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import SECONDS_PER_DAY, utc_date
from gaugeline.operators.validation import is_valid, with_event_time
from gaugeline.schemas import BIGINT, TIMESTAMP, INT, TEXT, build_schema
from gaugeline.sources.landing import BULK_PREFIX, EMPTY_GZIP_BYTES, MAX_UNBATCHED_BYTES
from gaugeline.sources.scratch import cached
from gaugeline.sources.storage import StoragePath
from gaugeline.sources.table import Table, partition_by_date
from gaugeline.sources.totals import TotalsSpec
from gaugeline.sources.workspace import Workspace

_COUNT_COLUMNS = ("bronze_rows", "silver_rows", "malformed_rows")

RECEIPTS = build_schema(
    file_name=TEXT,
    landed_at=TIMESTAMP,
    run_no=INT,
    size_bytes=BIGINT,
    **dict.fromkeys(_COUNT_COLUMNS, BIGINT),
    problem=TEXT
)

_TOTALS_SPEC = TotalsSpec(
    {"newest_ingested": "if(problem IS NULL, unix_seconds(landed_at), NULL)"}
)


def receipts_table(workspace: Workspace) -> Table:
    """Return the receipts table. `run_no` numbers logged runs from 1; files ingested between runs go to the next one."""
    return workspace.table(
        "file_receipts",
        RECEIPTS,
        partition_by_date("landed_at"),
        ["file_name"],
        _TOTALS_SPEC,
    )


def build_receipts(workspace: Workspace, entries_df: DataFrame) -> DataFrame:
    """Aggregate `entries_df` into one receipt per source file."""
    by_file = with_event_time(entries_df).groupBy(
        "file_name", "landed_at", "size_bytes"
    )
    counts_df = by_file.agg(
        F.count_if("is_record").alias("bronze_rows"),
        F.count_if(is_valid(workspace.settings.rules)).alias("silver_rows"),
        F.count_if("is_malformed").alias("malformed_rows"),
    )
    return counts_df.withColumns(
        {
            "run_no": F.lit(_get_current_run_no(workspace)),
            "problem": F.lit(None).cast(TEXT),
        }
    )


def record_skipped_files(workspace: Workspace) -> int:
    """Write receipts for the files that the bronze stream skips, and return how many of them have a problem.

    Empty files do not count as problems. Spark cannot open a file whose name contains a colon or starts with a dot or
    an underscore; non-bulk files are read whole, which limits their size; and the stream ignores files older than the
    maximum file age.
    """
    receipts = receipts_table(workspace)
    file_name = F.col("file_name")
    file_size = F.col("size")
    age_cutoff = (
        F.lit(receipts.totals()["newest_ingested"])
        - workspace.settings.max_file_age_days * SECONDS_PER_DAY
    )
    is_empty = (file_size == 0) | (
        file_name.startswith(BULK_PREFIX)
        & file_name.endswith(".gz")
        & (file_size == EMPTY_GZIP_BYTES)
    )
    problem = (
        F.when(is_empty, None)
        .when(file_name.rlike(r"(^|/)[._]|\._COPYING_$"), "hidden name")
        .when(file_name.contains(":"), "colon in name")
        .when(
            ~file_name.startswith(BULK_PREFIX) & (file_size > MAX_UNBATCHED_BYTES),
            "too large",
        )
        .when(F.unix_seconds("landed_at") <= age_cutoff, "too old")
    )
    files_df = workspace.landing.listing().withColumn("problem", problem)
    with cached(
        files_df.filter(is_empty | F.col("problem").isNotNull())
    ) as candidates_df:
        partition_days = candidates_df.agg(
            F.collect_set(F.unix_date(utc_date("landed_at")))
        ).first()[0]
        if not partition_days:
            return 0
        skipped_df = candidates_df.join(
            receipts.read(F.unix_date("utc_date").isin(partition_days)),
            "file_name",
            "left_anti",
        )
        problem_count = skipped_df.filter(F.col("problem").isNotNull()).count()
        zero_counts = dict.fromkeys(_COUNT_COLUMNS, F.lit(0).cast(BIGINT))
        receipts.append(
            skipped_df.withColumns(
                {
                    "run_no": F.lit(_get_current_run_no(workspace)),
                    "size_bytes": file_size,
                    **zero_counts,
                }
            )
        )
        return problem_count


def close_run(workspace: Workspace) -> int:
    """Close the current run and return its receipt count."""
    closed_runs = _read_closed_runs(workspace)
    total_receipts = receipts_table(workspace).totals()["rows"]
    _closed_runs_path(workspace).write_note(
        json.dumps({"runs": closed_runs["runs"] + 1, "receipts": total_receipts})
    )
    return total_receipts - closed_runs["receipts"]


def _get_current_run_no(workspace: Workspace) -> int:
    return _read_closed_runs(workspace)["runs"] + 1


def _read_closed_runs(workspace: Workspace) -> dict[str, int]:
    return _closed_runs_path(workspace).read_json() or {"runs": 0, "receipts": 0}


def _closed_runs_path(workspace: Workspace) -> StoragePath:
    return workspace.checkpoint("bronze") / "closed_runs"
