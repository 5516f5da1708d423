"""Sliding and session window aggregations. Each window is written once, after the watermark passes its end."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.metrics import is_error
from gaugeline.operators.ordered import with_group_hash
from gaugeline.schemas import BIGINT, DOUBLE, TIMESTAMP, TEXT, build_schema
from gaugeline.sources.table import Table
from gaugeline.sources.workspace import Workspace
from gaugeline.streaming import drain
from gaugeline.streaming.drain import StreamProgress
from gaugeline.streaming.layers import read_silver_stream
from gaugeline.streaming.watermarks import unshift_time, with_shifted_watermark

SUSTAINED_VIBRATION = build_schema(
    machine_id=TEXT,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    event_count=BIGINT,
    avg_vibration=DOUBLE,
    rms_vibration=DOUBLE,
    max_vibration=DOUBLE,
)

ERROR_SESSIONS = build_schema(
    machine_id=TEXT,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    error_count=BIGINT,
    max_temperature=DOUBLE,
    max_vibration=DOUBLE,
)

SILENCE_ALERTS = build_schema(
    machine_id=TEXT, last_seen=TIMESTAMP, alert_time=TIMESTAMP, last_temperature=DOUBLE
)

# Merge sessions within each partition first, so a high-volume machine shuffles sessions instead of readings.
_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def sustained_vibration_table(workspace: Workspace) -> Table:
    return workspace.table("sustained_vibration", SUSTAINED_VIBRATION)


def stream_sustained_vibration(
    workspace: Workspace,
    clean: DataFrame | None = None,
    length: str = "5 minutes",
    slide: str = "1 minute",
) -> StreamProgress:
    """Compute mean, RMS and peak vibration per machine over sliding windows of `length` that start every `slide`."""
    readings_df = read_silver_stream(
        workspace, "sustained_vibration", clean, length=length, slide=slide
    )
    windows_df = (
        with_shifted_watermark(readings_df, workspace.settings.delay)
        .groupBy("machine_id", F.window("event_time", length, slide))
        .agg(
            F.count("*").alias("event_count"),
            F.avg("vibration").alias("avg_vibration"),
            F.sqrt(F.avg(F.col("vibration") * F.col("vibration"))).alias(
                "rms_vibration"
            ),
            F.max("vibration").alias("max_vibration"),
        )
        .withColumns(
            {
                "window_start": unshift_time("window.start"),
                "window_end": unshift_time("window.end"),
            }
        )
    )
    return drain.write_to_file_sink(
        windows_df,
        sustained_vibration_table(workspace),
        workspace.checkpoint("sustained_vibration"),
    )


def error_sessions_table(workspace: Workspace) -> Table:
    return workspace.table("error_sessions", ERROR_SESSIONS)


def stream_error_sessions(
    workspace: Workspace, clean: DataFrame | None = None, gap: str = "60 seconds"
) -> StreamProgress:
    """Group each machine's errors that occur within `gap` into sessions. A session ends `gap` after its last error."""
    # Spark would push a status-only predicate below the watermark, and then only errors would advance the watermark.
    error_time = F.when(is_error(), F.col("event_time"))
    sessions_df = (
        with_shifted_watermark(
            read_silver_stream(workspace, "error_sessions", clean, gap=gap),
            workspace.settings.delay,
        )
        .filter(error_time.isNotNull())
        .groupBy("machine_id", F.session_window("event_time", gap))
        .agg(
            F.count("*").alias("error_count"),
            F.max("temperature").alias("max_temperature"),
            F.max("vibration").alias("max_vibration"),
        )
        .withColumns(
            {
                f"session_{bound}": unshift_time(f"session_window.{bound}")
                for bound in ("start", "end")
            }
        )
    )
    checkpoint = workspace.checkpoint("error_sessions")
    return drain.write_to_file_sink(
        sessions_df,
        error_sessions_table(workspace),
        checkpoint,
        _SESSION_MERGE_SETTINGS,
    )


def silence_alerts_table(workspace: Workspace) -> Table:
    return workspace.table("silence_alerts", SILENCE_ALERTS)


def stream_silence_alerts(
    workspace: Workspace, clean: DataFrame | None = None, silence: str = "5 minutes"
) -> StreamProgress:
    """Emit one alert whenever a machine sends no readings for longer than `silence`, even if it never reports again.

    Each period of activity is a session window, which closes as other machines advance the watermark. A reading at
    exactly the alert time would still prevent the alert, so the watermark is delayed by its smallest step, 1 ms.
    """
    readings_df = with_group_hash(
        read_silver_stream(workspace, "silence_alerts", clean, silence=silence),
        "machine_id",
    )
    sessions_df = (
        with_shifted_watermark(readings_df, f"{workspace.settings.delay} 1 millisecond")
        .groupBy("group_hash", "machine_id", F.session_window("event_time", silence))
        .agg(F.max(F.struct("event_time", "temperature")).alias("last"))
    )
    alerts_df = sessions_df.select(
        "machine_id",
        unshift_time("last.event_time").alias("last_seen"),
        unshift_time("session_window.end").alias("alert_time"),
        F.col("last.temperature").alias("last_temperature"),
    )
    checkpoint = workspace.checkpoint("silence_alerts")
    return drain.write_to_file_sink(
        alerts_df, silence_alerts_table(workspace), checkpoint, _SESSION_MERGE_SETTINGS
    )
