"""Replay historical data through the pipeline in a temporary workspace, one batch per run in arrival order."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.numbers import total
from gaugeline.jobs.pipeline import run_cycle
from gaugeline.operators.shaping import union_by_name
from gaugeline.session import default_settings
from gaugeline.settings import DEFAULT_SETTINGS, Settings
from gaugeline.sources.scratch import create_scratch_folder
from gaugeline.sources.storage import (
    BALANCED_READ_SETTINGS,
    PARQUET_SETTINGS,
    StoragePath,
    file_stream_reader,
)
from gaugeline.sources.workspace import Workspace
from gaugeline.streaming.drain import StreamProgress


def create_temp_workspace(
    spark: SparkSession,
    settings: Settings = DEFAULT_SETTINGS,
    locations: Mapping[str, str] | None = None,
) -> Workspace:
    """Create an empty workspace in the cluster's shared folder. It exists until the application ends."""
    return Workspace(
        spark, create_scratch_folder(spark, "workspace"), settings, locations
    )


def split_into_batches(
    history_df: DataFrame, run_times: Sequence[datetime]
) -> list[DataFrame]:
    """Split `history_df` by `landed_at` into one incremental batch per run time, plus a batch of the remaining rows."""
    batches = []
    for start, end in pairwise([None, *sorted(run_times), None]):
        batch_df = (
            history_df.filter(F.col("landed_at") >= start) if start else history_df
        )
        batches.append(batch_df.filter(F.col("landed_at") < end) if end else batch_df)
    return batches


def replay(history_df: DataFrame, run_times: Sequence[datetime]) -> Iterator[DataFrame]:
    """Yield `history_df` as a stream once per run, adding one batch each time (see `split_into_batches`).

    All batches are staged in a single write, then moved one at a time into the stream's source folder.
    """
    spark = history_df.sparkSession
    scratch_dir = StoragePath(spark, create_scratch_folder(spark, "replay"))
    staging_dir = scratch_dir / "waiting"
    source_dir = scratch_dir / "arrived"
    source_dir.make_folder()
    batch_index_col = sum(
        ((F.col("landed_at") >= run_time).cast("int") for run_time in run_times),
        F.lit(0),
    )
    # History is usually stored in arrival order, so this gives each batch one file per core.
    min_partitions = (len(run_times) + 1) * spark.sparkContext.defaultParallelism
    with default_settings(
        spark,
        {
            **PARQUET_SETTINGS,
            **BALANCED_READ_SETTINGS,
            "spark.sql.files.minPartitionNum": str(min_partitions),
        },
    ):
        history_df.withColumn("delivery", batch_index_col).write.partitionBy(
            "delivery"
        ).parquet(staging_dir.path)
    for index in range(len(run_times) + 1):
        batch_dir = staging_dir / f"delivery={index}"
        if batch_dir.exists():
            batch_dir.move_to(source_dir / str(index))
        yield file_stream_reader(spark).schema(history_df.schema).parquet(
            source_dir.path, recursiveFileLookup=True
        )


def run_stream_replay(
    run_stream: Callable[[Workspace, DataFrame], StreamProgress],
    history_df: DataFrame,
    run_times: Sequence[datetime],
) -> Workspace:
    """Call `run_stream` once per batch of `history_df` in a temporary workspace, and return the workspace."""
    workspace = create_temp_workspace(history_df.sparkSession)
    for stream_df in replay(history_df, run_times):
        run_stream(workspace, stream_df)
    return workspace


class InjectedFailure(Exception):
    """Raised to abort a run during a recovery drill."""


@dataclass(frozen=True)
class Attempt:
    """One run of a recovery drill: optional readings to ingest, and an optional layer after which to fail."""

    readings: DataFrame | None = None
    stop_after: str | None = None

    def interrupt(self, layer: str, _: StreamProgress) -> None:
        if layer == self.stop_after:
            raise InjectedFailure(f"stopped after {layer}")


def run_recovery_drill(workspace: Workspace, attempts: Sequence[Attempt]) -> DataFrame:
    """Run the scheduled job once per attempt and report the resulting status and counts from the run log and gold.

    Attempts share state only through storage.
    """
    results = []
    for attempt_number, attempt in enumerate(attempts, start=1):
        run_id = f"drill-attempt-{attempt_number}"
        with suppress(InjectedFailure):
            run_cycle(workspace, attempt.readings, run_id, attempt.interrupt)
        gold_event_count = workspace.gold.read().agg(total("event_count")).first()[0]
        results.append(
            workspace.runs.read(F.col("run_id") == run_id).select(
                F.lit(attempt_number).alias("attempt"),
                "status",
                F.col("bronze_rows_total").alias("bronze_rows"),
                F.col("silver_rows_total").alias("silver_rows"),
                F.col("gold_windows_total").alias("gold_windows"),
                F.lit(gold_event_count).cast("long").alias("gold_readings"),
            )
        )
    return union_by_name(results)
