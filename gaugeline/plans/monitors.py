"""Monitoring streams that run alongside the pipeline. Each plan replays a dataset and returns the output table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs.replay import run_stream_replay, create_temp_workspace
from gaugeline.plans.common import (
    RUN_TIMES,
    SILVER_FIELDS,
    TICKETS,
    WATERMARK,
    WITH_LAYERS,
    WITH_REPLAY,
    rate,
    load_silver,
    load_silver_stream,
)
from gaugeline.sources.dataset import DataSet, stream_table
from gaugeline.streaming import dedupe, layers, live, notifications, tickets, windows


def stream_gold_upsert(
    spark: SparkSession, data: DataSet, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Upsert per-minute metrics into a live gold table, including windows that are still open."""
    workspace = run_stream_replay(
        live.stream_live_gold, load_silver(spark, data, "landed_at"), run_times
    )
    return live.live_gold_table(workspace).read()


STREAM_GOLD_UPSERT_SQL = (
    f"{WITH_REPLAY} SELECT * EXCLUDE (first_run) FROM streamed_gold"
)


def stream_machine_state(spark: SparkSession, data: DataSet) -> DataFrame:
    """Track the latest reading for each machine, tolerating late and duplicate data."""
    workspace = create_temp_workspace(spark)
    live.stream_machine_state(workspace, load_silver_stream(spark, data, "landed_at"))
    return live.machine_state_table(workspace).read()


STREAM_MACHINE_STATE_SQL = f"""{WITH_LAYERS}
SELECT machine_id, event_time, temperature, humidity, vibration, status, temperature > 85 AS is_overheating,
    count(*) OVER machine AS reading_count, max(event_time) FILTER (status = 'error') OVER machine AS last_error_time
FROM silver
WINDOW machine AS (PARTITION BY machine_id)
QUALIFY row_number() OVER (
    machine ORDER BY event_time DESC, landed_at DESC, temperature DESC, humidity DESC, vibration DESC, status DESC) = 1
"""


def stream_quality_monitor(spark: SparkSession, data: DataSet) -> DataFrame:
    """Compute the quality rate per arrival minute and flag minutes with a high rejection rate."""
    workspace = create_temp_workspace(spark)
    live.stream_arrival_quality(workspace, stream_table(spark, data, "readings"))
    return live.arrival_quality_table(workspace).read()


STREAM_QUALITY_MONITOR_SQL = f"""{WITH_LAYERS}
SELECT date_trunc('minute', landed_at) AS landed_minute, count(*) AS bronze_rows,
    count(*) FILTER (faults > 0) AS rejected_rows,
    {rate("bronze_rows - rejected_rows", "bronze_rows")} AS quality_rate_pct,
    rejected_rows * 10 > bronze_rows AS is_degraded
FROM judged GROUP BY landed_minute
"""


def stream_dedupe(
    spark: SparkSession, data: DataSet, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Deduplicate silver readings across restarts, using a one-hour watermark."""
    workspace = run_stream_replay(
        dedupe.stream_distinct_readings,
        load_silver(spark, data, "landed_at"),
        run_times,
    )
    return dedupe.distinct_readings_table(workspace).read()


STREAM_DEDUPE_SQL = f"""{WITH_REPLAY}
SELECT DISTINCT {SILVER_FIELDS} FROM replayed WHERE (event_time <= newest_before - INTERVAL 60 MINUTE) IS NOT TRUE
"""


def stream_sliding_vibration(spark: SparkSession, data: DataSet) -> DataFrame:
    """Measure sustained vibration over five-minute windows that slide every minute."""
    workspace = create_temp_workspace(spark)
    windows.stream_sustained_vibration(workspace, load_silver_stream(spark, data))
    return windows.sustained_vibration_table(workspace).read()


STREAM_SLIDING_VIBRATION_SQL = f"""{WITH_LAYERS}, placed AS (
    SELECT machine_id, vibration, window_start - to_minutes(unnest(range(5))) AS window_start FROM silver
)
SELECT machine_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS event_count,
    avg(vibration) AS avg_vibration, sqrt(avg(vibration * vibration)) AS rms_vibration, max(vibration) AS max_vibration
FROM placed WHERE window_start + INTERVAL 5 MINUTE <= {WATERMARK} GROUP BY machine_id, window_start
"""


def stream_error_sessions(spark: SparkSession, data: DataSet) -> DataFrame:
    """Group each machine's errors into session windows and emit each session once it closes."""
    workspace = create_temp_workspace(spark)
    windows.stream_error_sessions(workspace, load_silver_stream(spark, data))
    return windows.error_sessions_table(workspace).read()


STREAM_ERROR_SESSIONS_SQL = f"""{WITH_LAYERS}, errors AS (
    SELECT *, lag(event_time) OVER (PARTITION BY machine_id ORDER BY event_time) AS previous
    FROM silver WHERE status = 'error'
), numbered AS (
    SELECT *, count(*) FILTER (event_time > previous + INTERVAL 60 SECOND)
        OVER (PARTITION BY machine_id ORDER BY event_time) AS incident
    FROM errors
)
SELECT machine_id, min(event_time) AS session_start, max(event_time) + INTERVAL 60 SECOND AS session_end,
    count(*) AS error_count, max(temperature) AS max_temperature, max(vibration) AS max_vibration
FROM numbered GROUP BY machine_id, incident HAVING session_end <= {WATERMARK}
"""


def stream_silence_alerts(spark: SparkSession, data: DataSet) -> DataFrame:
    """Emit an alert whenever a machine stops reporting for five minutes."""
    workspace = create_temp_workspace(spark)
    windows.stream_silence_alerts(workspace, load_silver_stream(spark, data))
    return windows.silence_alerts_table(workspace).read()


STREAM_SILENCE_ALERTS_SQL = f"""{WITH_LAYERS}, instants AS (
    SELECT machine_id, event_time AS last_seen, event_time + INTERVAL 5 MINUTE AS alert_time,
        max(temperature) AS last_temperature
    FROM silver GROUP BY ALL
)
SELECT * FROM instants
QUALIFY (lead(last_seen) OVER (PARTITION BY machine_id ORDER BY last_seen) <= alert_time) IS NOT TRUE
    AND alert_time < {WATERMARK}
"""


def stream_alert_changes(
    spark: SparkSession, data: DataSet, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Emit one notification each time a machine's alert is raised, changes type or clears."""
    workspace = run_stream_replay(
        notifications.stream_alert_changes,
        load_silver(spark, data, "landed_at"),
        run_times,
    )
    return notifications.alert_changes_table(workspace).read()


STREAM_ALERT_CHANGES_SQL = f"""{WITH_REPLAY}, alerts AS (
    SELECT machine_id, window_start,
        ['OK', 'ERROR', 'OVERHEATING', 'OVERHEATING + ERROR'][1 + (error_count > 0)::INT + 2 * is_overheating::INT]
            AS alert_type
    FROM streamed_gold WHERE window_end <= {WATERMARK}
)
SELECT machine_id, window_start,
    lag(alert_type, 1, 'OK') OVER (PARTITION BY machine_id ORDER BY window_start) AS previous_type, alert_type
FROM alerts QUALIFY previous_type <> alert_type
"""


def stream_breakdown_context(spark: SparkSession, data: DataSet) -> DataFrame:
    """Join each breakdown ticket to its machine's readings from the preceding five minutes."""
    workspace = create_temp_workspace(spark)
    layers.stream_silver(workspace, stream_table(spark, data, "readings"))
    tickets.stream_breakdown_context(workspace, stream_table(spark, data, "breakdowns"))
    return tickets.breakdown_context_table(workspace).read()


STREAM_BREAKDOWN_CONTEXT_SQL = f"""{WITH_LAYERS}
SELECT breakdown_id, started_at, {SILVER_FIELDS}
FROM {TICKETS} JOIN silver USING (machine_id)
WHERE event_time >= started_at - INTERVAL 5 MINUTE AND event_time < started_at
"""
