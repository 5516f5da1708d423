"""Run a stream until all available input is processed, writing to one of four sink types."""

import json
import threading
import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from gaugeline.schemas import TEXT, build_schema
from gaugeline.session import (
    CONCURRENT_WRITER_SETTINGS,
    default_settings,
    is_local,
    get_local_parallelism_settings,
)
from gaugeline.sources.literals import create_literal_df
from gaugeline.sources.scratch import cached
from gaugeline.sources.storage import (
    BALANCED_READ_SETTINGS,
    PARQUET_SETTINGS,
    StoragePath,
)
from gaugeline.sources.table import Table
from gaugeline.streaming.watermarks import unshift_watermark_ms

_STREAMING = "org.apache.spark.sql.execution.streaming"

# On a cluster, use RocksDB to keep state off the JVM heap.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a POSIX file system, the default checkpoint file manager spawns several subprocesses for every file it commits.
_POSIX_CHECKPOINTS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
}

# A stream copies the session settings at startup. This lock stops one thread's settings leaking into another's stream.
_STARTING = threading.Lock()

_POLL_SECONDS = 5

# A target table and the transform that selects its rows from a micro-batch.
Route = tuple[Table, Callable[[DataFrame], DataFrame]]


@dataclass(frozen=True)
class StreamProgress:
    """Input, output and state metrics for one run of a stream. State metrics are None for a stateless stream."""

    batch_ids: tuple[int, ...]
    input_rows: int
    output_rows: int
    watermark_ms: int | None
    state_rows: int | None
    duration_ms: int

    @property
    def watermark(self) -> datetime | None:
        """The watermark for display, clamped to the years 1 to 9999."""
        if self.watermark_ms is None:
            return None
        try:
            return datetime.fromtimestamp(0, UTC) + timedelta(
                milliseconds=self.watermark_ms
            )
        except OverflowError:
            return (datetime.max if self.watermark_ms > 0 else datetime.min).replace(
                tzinfo=UTC
            )


def has_committed_batch(checkpoint: StoragePath) -> bool:
    """Return whether the stream has ever committed a micro-batch."""
    return checkpoint.count("commits/[0-9]*") > 0


def count_completed_runs(checkpoint: StoragePath) -> int:
    """Return how many times the stream has run to completion."""
    return _read_last_run(checkpoint).get("runs", 0)


def has_uncommitted_batch(checkpoint: StoragePath) -> bool:
    """Return whether the stream has started a micro-batch without committing it."""
    started_ids, committed_ids = (
        {path.split("/")[1] for path in checkpoint.find(f"{log}/[0-9]*")}
        for log in ("offsets", "commits")
    )
    return bool(started_ids) and max(started_ids, key=int) not in committed_ids


def read_source_file_log(checkpoint: StoragePath) -> DataFrame:
    """Read the `path` of every file assigned to a micro-batch from Spark's file source log."""
    schema = build_schema(path=TEXT)
    if not checkpoint.count("sources/*/[0-9]*"):
        return create_literal_df(checkpoint.spark, [], schema)
    return checkpoint.spark.read.schema(schema).json(
        (checkpoint / "sources").path, recursiveFileLookup=True
    )


def read_watermark_ms(checkpoint: StoragePath) -> int | None:
    """Return the watermark after the stream's last completed run in epoch milliseconds, or None if there is none."""
    return _read_last_run(checkpoint).get("watermark_ms")


def read_watermark(checkpoint: StoragePath) -> Column:
    """Return the last completed run's watermark as a timestamp column, which is null if there is none."""
    return F.timestamp_millis(F.lit(read_watermark_ms(checkpoint)).cast("long"))


def write_to_file_sink(
    df: DataFrame,
    table: Table,
    checkpoint: StoragePath,
    settings: Mapping[str, str] | None = None,
) -> StreamProgress:
    """Append exactly once via Spark's file sink. Its commit log hides other files, so it must be the only writer."""
    observed_df = df.select(*table.schema.names).observe("output", F.count("*"))
    writer = observed_df.writeStream.format("parquet").option("path", table.path)
    return _run_to_completion(df.sparkSession, writer, checkpoint, settings)


def write_foreach_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], int],
    checkpoint: StoragePath,
    mode: str = "append",
) -> StreamProgress:
    """Pass each micro-batch and its ID to `write_batch`, which returns the number of rows written.

    The last micro-batch is replayed after a crash.
    """
    row_counts = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with default_settings(batch_df.sparkSession, CONCURRENT_WRITER_SETTINGS):
            row_counts.append(write_batch(batch_df, batch_id))

    progress = _run_to_completion(
        df.sparkSession,
        df.writeStream.outputMode(mode).foreachBatch(process_batch),
        checkpoint,
    )
    return replace(progress, output_rows=sum(row_counts))


def upsert_to_table(
    aggregated_df: DataFrame, table: Table, checkpoint: StoragePath
) -> StreamProgress:
    """Upsert an aggregation's changed rows. They hold totals, not increments, so the write is idempotent."""
    return write_foreach_batch(
        aggregated_df, lambda batch_df, _: table.upsert(batch_df), checkpoint, "update"
    )


def append_to_tables(
    df: DataFrame, routes: Sequence[Route], checkpoint: StoragePath, cache: bool = False
) -> StreamProgress:
    """Append exactly once to tables that batch jobs may also write to. `output_rows` counts only the first route.

    Rows are tagged with their batch ID, and a marker file records each batch before it is written. A retried batch
    appends only the rows that are not stored yet. Files are never removed, so downstream streams see every row once,
    regardless of when a crash occurred. Each route recomputes the batch unless `cache` is set.
    """
    marker_file = checkpoint / "last_begun_batch"
    last_started_id = marker_file.read_note()

    def append_batch(batch_df: DataFrame, batch_id: int) -> int:
        # An empty marker file was truncated by a crash and could have held any batch ID.
        is_retry = last_started_id is not None and (
            not last_started_id or batch_id <= int(last_started_id)
        )
        marker_file.write_note(str(batch_id))
        row_counts = []
        with cached(batch_df) if cache else nullcontext():
            for table, transform in routes:
                new_df = transform(batch_df).select(*table.schema.names)
                if is_retry:
                    existing_df = table.read(F.col("batch_id") == batch_id)
                    new_df = (
                        new_df.join(existing_df, list(table.key), "left_anti")
                        if table.key
                        else new_df.exceptAll(existing_df)
                    )
                row_counts.append(table.append(new_df, batch_id))
        return row_counts[0]

    # Spark counts the input rows once for every pass over the batch.
    progress = write_foreach_batch(df, append_batch, checkpoint)
    return replace(
        progress, input_rows=progress.input_rows // (1 if cache else len(routes))
    )


def _run_to_completion(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: StoragePath,
    settings: Mapping[str, str] | None = None,
) -> StreamProgress:
    start_time = time.monotonic()
    file_settings = {
        **PARQUET_SETTINGS,
        **BALANCED_READ_SETTINGS,
        # Archive files synchronously, because a background thread would be stopped when the run ends.
        "spark.sql.streaming.fileSource.cleaner.numThreads": "0",
        **(_POSIX_CHECKPOINTS if checkpoint.is_posix() else {}),
        # Spark would otherwise start a task per new file just to get its size, and producers write a file per reading.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(32, spark.sparkContext.defaultParallelism)
        ),
    }
    state_settings = {
        **(
            get_local_parallelism_settings(spark) if is_local(spark) else _STATE_ON_DISK
        ),
        **(settings or {}),
    }
    with default_settings(spark, file_settings):
        with _STARTING, default_settings(spark, state_settings):
            query = (
                writer.option("checkpointLocation", checkpoint.path)
                .trigger(availableNow=True)
                .start()
            )
        batches = _await_and_collect_progress(query)
    run_state = _save_run_state(checkpoint, batches)
    return StreamProgress(
        batch_ids=tuple(batch.batchId for batch in batches),
        input_rows=sum(batch.numInputRows for batch in batches),
        output_rows=sum(
            batch.observedMetrics.get("output", [0])[0] for batch in batches
        ),
        watermark_ms=run_state.get("watermark_ms"),
        state_rows=run_state.get("state_rows"),
        duration_ms=round((time.monotonic() - start_time) * 1000),
    )


def _await_and_collect_progress(query: StreamingQuery) -> list[StreamingQueryProgress]:
    """Wait for the query and return every batch's progress, polling because Spark retains only recent reports."""
    batches, finished = {}, False
    try:
        while not finished:
            finished = query.awaitTermination(_POLL_SECONDS)
            batches.update(
                {
                    batch.batchId: batch
                    for batch in query.recentProgress
                    if "addBatch" in batch.durationMs
                }
            )
    finally:
        query.stop()
    return list(batches.values())


def _save_run_state(
    checkpoint: StoragePath, batches: Sequence[StreamingQueryProgress]
) -> dict:
    """Save the stream's state metrics with its checkpoint, because a run without new input reports none."""
    run_state = _read_last_run(checkpoint)
    run_state["runs"] = run_state.get("runs", 0) + 1
    if batches and batches[-1].stateOperators:
        run_state["watermark_ms"] = unshift_watermark_ms(
            batches[-1].eventTime.get("watermark")
        )
        run_state["state_rows"] = sum(
            operator.numRowsTotal for operator in batches[-1].stateOperators
        )
    (checkpoint / "last_run").write_note(json.dumps(run_state))
    return run_state


def _read_last_run(checkpoint: StoragePath) -> dict:
    return (checkpoint / "last_run").read_json() or {}
