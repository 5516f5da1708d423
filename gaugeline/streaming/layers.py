"""The bronze, silver and gold streams. Each has its own checkpoint and can run independently.

Each reads its upstream layer in the workspace, unless the caller passes another stream with the same columns.
"""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_time,
    seconds_between,
    utc_date,
)
from gaugeline.operators.metrics import compute_window_metrics
from gaugeline.operators.validation import get_rejected_readings, valid_readings
from gaugeline.schemas import TIMESTAMP, MINUTE_KEY, READINGS, TEXT, build_schema
from gaugeline.sources.records import parse_file_entries
from gaugeline.sources.scratch import cached
from gaugeline.sources.storage import StoragePath
from gaugeline.sources.table import Table
from gaugeline.sources.workspace import Workspace
from gaugeline.streaming import drain, receipts
from gaugeline.streaming.drain import StreamProgress
from gaugeline.streaming.watermarks import unshift_time, with_shifted_watermark

log = logging.getLogger(__name__)


def quarantine_table(workspace: Workspace) -> Table:
    """Return the table of rejected readings, with their landing time and the validation rules they failed."""
    return workspace.table(
        "quarantined_events", build_schema(READINGS, failed_rules=TEXT)
    )


def expired_minutes_table(workspace: Workspace) -> Table:
    """Return the table of minutes with expired silver readings, whose gold rows can no longer be recomputed."""
    return workspace.table(
        "expired_minutes", build_schema(window_start=TIMESTAMP), key=["window_start"]
    )


def stream_bronze(
    workspace: Workspace, source_df: DataFrame | None = None
) -> StreamProgress:
    """Append every newly landed record to bronze, including corrupt ones, and store a receipt for every file.

    `source_df` replaces the landing directory with a stream of files (`file_name`, `landed_at`, `body`) or of raw
    readings. Raw readings get no receipts, and a missing `landed_at` column defaults to the current time.
    """
    checkpoint = workspace.checkpoint("bronze")
    settings = workspace.settings
    if source_df is None:
        archive_dir = workspace.root / "ingested" if settings.archive_landing else None
        progress = _ingest(
            workspace, workspace.landing.read_stream(settings, archive_dir)
        )
        if skipped_count := receipts.record_skipped_files(workspace):
            log.warning(
                "%d landed files cannot be ingested; their receipts say why",
                skipped_count,
            )
        return progress
    if "body" in source_df.columns:
        return _ingest(workspace, parse_file_entries(source_df))
    return drain.append_to_tables(
        _with_landed_at(source_df),
        [(workspace.readings, lambda batch_df: batch_df)],
        checkpoint,
    )


def stream_silver(workspace: Workspace, raw: DataFrame | None = None) -> StreamProgress:
    """Append new valid bronze rows to silver, and invalid rows to quarantine if it is enabled.

    Both tables are written from the same micro-batch, so every row ends up in exactly one of them.
    """
    rules = workspace.settings.rules
    checkpoint = workspace.checkpoint("silver")
    # If silver was backfilled before this stream first ran, read all of bronze in one batch and add the missing rows.
    backfilled_df = (
        None
        if drain.has_committed_batch(checkpoint)
        else workspace.clean_readings.read(F.col("rebuilt_at").isNotNull())
    )
    has_prior_backfill = backfilled_df is not None and not backfilled_df.isEmpty()
    if raw is None:
        max_files = (
            None if has_prior_backfill else workspace.settings.max_files_per_batch
        )
        raw = workspace.follow(workspace.readings, "silver", max_files)

    def select_valid_rows(batch_df: DataFrame) -> DataFrame:
        valid_df = valid_readings(batch_df, rules, keep=["landed_at"])
        return valid_df.exceptAll(backfilled_df) if has_prior_backfill else valid_df

    routes = [(workspace.clean_readings, select_valid_rows)]
    if workspace.settings.quarantine:
        routes.append(
            (
                quarantine_table(workspace),
                lambda batch_df: get_rejected_readings(batch_df, rules),
            )
        )
    return drain.append_to_tables(_with_landed_at(raw), routes, checkpoint)


def stream_gold(workspace: Workspace, clean: DataFrame | None = None) -> StreamProgress:
    """Write each machine's one-minute windows to gold once, as the watermark closes them. Open windows stay in state.

    Gold can contain windows beyond the last run's watermark only after a crash or a backfill. In that case this run
    upserts them as they close; otherwise it appends. Windows that were open during a backfill are recomputed from
    silver, because their state still reflects the old validation rules.
    """
    checkpoint = workspace.checkpoint("gold")
    gold = workspace.gold
    watermark = drain.read_watermark(checkpoint)
    watermark_ms = drain.read_watermark_ms(checkpoint)
    write_gold = (
        gold.append
        if _has_watermark_reached(watermark_ms, gold.totals()["newest"])
        else gold.upsert
    )
    stale_until = _stale_marker_path(workspace).read_json()

    def write_batch(batch_df: DataFrame, _: int) -> int:
        if _has_watermark_reached(watermark_ms, stale_until):
            return write_gold(batch_df)
        was_open = is_in_open_window("event_time", watermark) & (
            F.unix_micros("event_time") < stale_until
        )
        readings_df = workspace.clean_readings.read(
            was_open & is_within_max_clock_skew(workspace)
        )
        with cached(batch_df):
            expired_df = expired_minutes_table(workspace).read()
            join_keys = list(MINUTE_KEY)
            stale_df = batch_df.filter(F.unix_micros("window_end") <= stale_until).join(
                expired_df, "window_start", "left_anti"
            )
            recomputed_df = compute_window_metrics(
                readings_df, workspace.settings.overheat_limit
            ).join(stale_df, join_keys, "left_semi")
            return write_gold(
                batch_df.join(
                    stale_df.select(*join_keys), join_keys, "left_anti"
                ).unionByName(recomputed_df)
            )

    eligible_df = read_silver_stream(workspace, "gold", clean).filter(
        is_within_max_clock_skew(workspace)
    )
    return drain.write_foreach_batch(
        aggregate_watermarked_minutes(workspace, "gold", eligible_df),
        write_batch,
        checkpoint,
    )


def mark_open_windows_stale(workspace: Workspace) -> None:
    """Mark open windows up to silver's latest event as stale, so gold recomputes them from silver when they close."""
    if (max_micros := workspace.silver.totals()["newest"]) is not None:
        marker_file = _stale_marker_path(workspace)
        micros_per_minute = SECONDS_PER_MINUTE * MICROS_PER_SECOND
        window_end = max_micros - max_micros % micros_per_minute + micros_per_minute
        marker_file.write_note(
            str(max(window_end, marker_file.read_json() or window_end))
        )


def set_max_clock_skew(workspace: Workspace, stream_name: str, seconds: int) -> None:
    """Make future runs of the named gold stream ignore readings timestamped more than `seconds` after they landed."""
    (workspace.checkpoint(stream_name) / "max_clock_lead").write_note(str(seconds))


def is_within_max_clock_skew(workspace: Workspace, stream_name: str = "gold") -> Column:
    """Return whether a valid reading is within the limit from `set_max_clock_skew`, if one is set. Never null."""
    max_skew = (workspace.checkpoint(stream_name) / "max_clock_lead").read_json()
    return (
        F.lit(True)
        if max_skew is None
        else ~(seconds_between("landed_at", "event_time") > max_skew).eqNullSafe(True)
    )


def read_silver_stream(
    workspace: Workspace, stream_name: str, clean: DataFrame | None, **options: object
) -> DataFrame:
    """Return the valid readings for the named stream: `clean` if given, otherwise all new silver rows in one batch.

    `options` are the stream's own arguments, which are saved so that maintenance jobs can rerun it.
    """
    return (
        workspace.follow(workspace.clean_readings, stream_name, **options)
        if clean is None
        else clean
    )


def aggregate_watermarked_minutes(
    workspace: Workspace, stream_name: str, clean: DataFrame | None
) -> DataFrame:
    """Compute gold rows as a streaming aggregation that drops late readings for closed windows."""
    readings_df = with_shifted_watermark(
        read_silver_stream(workspace, stream_name, clean), workspace.settings.delay
    )
    metrics_df = compute_window_metrics(readings_df, workspace.settings.overheat_limit)
    return metrics_df.withColumns(
        {bound: unshift_time(bound) for bound in ("window_start", "window_end")}
    )


def is_in_open_window(time_column: str, watermark: Column) -> Column:
    """Return a filter for the rows of a date-partitioned table whose one-minute window `watermark` has not closed."""
    cutoff = floor_time(watermark, SECONDS_PER_MINUTE)
    return watermark.isNull() | (F.col("utc_date") >= utc_date(cutoff)) & (
        F.col(time_column) >= cutoff
    )


def _ingest(workspace: Workspace, entries_df: DataFrame) -> StreamProgress:
    routes = [
        (workspace.readings, lambda batch_df: batch_df.filter("is_record")),
        (
            receipts.receipts_table(workspace),
            lambda batch_df: receipts.build_receipts(workspace, batch_df),
        ),
    ]
    progress = drain.append_to_tables(
        entries_df, routes, workspace.checkpoint("bronze"), cache=True
    )
    # Spark counts a standalone file as one input row, regardless of how many records it contains.
    return replace(progress, input_rows=progress.output_rows)


def _with_landed_at(raw: DataFrame) -> DataFrame:
    return (
        raw
        if "landed_at" in raw.columns
        else raw.withColumn("landed_at", F.current_timestamp())
    )


def _stale_marker_path(workspace: Workspace) -> StoragePath:
    return workspace.checkpoint("gold") / "stale_until"


def _has_watermark_reached(
    watermark_ms: int | None, timestamp_micros: int | None
) -> bool:
    """Return True if `timestamp_micros` is None or the watermark has reached it."""
    return timestamp_micros is None or (
        watermark_ms is not None and timestamp_micros <= 1000 * watermark_ms
    )
