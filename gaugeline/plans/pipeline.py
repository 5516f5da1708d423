"""Plans that run the medallion pipeline and its maintenance jobs on a dataset in a temporary workspace."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.jobs import maintenance
from gaugeline.jobs.audit import audit_workspace
from gaugeline.jobs.layers import run_bronze, run_gold, run_silver
from gaugeline.jobs.pipeline import (
    run_cycle,
    run_pipeline,
    update_and_get_late_rows,
    update_layers,
)
from gaugeline.jobs.replay import (
    Attempt,
    split_into_batches,
    run_recovery_drill,
    replay,
    create_temp_workspace,
)
from gaugeline.operators.lateness import alert_latencies, losses_by_delay
from gaugeline.operators.shaping import union_by_name
from gaugeline.plans.common import (
    READING_FIELDS,
    RUN_NO,
    RUN_TIMES,
    SILVER_FIELDS,
    WATERMARK,
    WITH_LAYERS,
    WITH_RECORDS,
    WITH_REPLAY,
    load_gold,
    rate,
    load_silver,
    load_silver_stream,
)
from gaugeline.schemas import BIGINT, BRONZE, TIMESTAMP, INT, TEXT, build_schema
from gaugeline.settings import Settings
from gaugeline.sources.dataset import (
    DataSet,
    StoredLayers,
    read_table,
    stream_table,
    table_path,
)
from gaugeline.sources.literals import create_literal_df
from gaugeline.sources.records import parse_readings
from gaugeline.sources.workspace import Workspace
from gaugeline.streaming.layers import quarantine_table, stream_gold, stream_silver
from gaugeline.streaming.receipts import receipts_table

SHIFT_END = datetime(2026, 9, 15, 4, tzinfo=UTC)

# Halfway through a 22:00 to 04:00 night shift.
RETENTION_CUT = datetime(2026, 9, 15, 1, tzinfo=UTC)

_PROGRESS = build_schema(
    run_no=INT,
    layer=TEXT,
    input_rows=BIGINT,
    output_rows=BIGINT,
    watermark=TIMESTAMP,
    open_windows=BIGINT,
    duration_ms=BIGINT,
)


def bronze_ingest(spark: SparkSession, data: DataSet) -> DataFrame:
    """Stream the landing files into bronze, including corrupt records, and return the bronze table."""
    workspace = create_temp_workspace(spark)
    run_bronze(
        workspace,
        parse_readings(stream_table(spark, data, "landing_files"), keep=["landed_at"]),
    )
    return workspace.bronze.read()


BRONZE_INGEST_SQL = f"{WITH_RECORDS} SELECT {READING_FIELDS} FROM landed"


def silver_clean(spark: SparkSession, data: DataSet) -> DataFrame:
    """Stream readings that pass all six validation rules into silver, then verify and return the table."""
    workspace = create_temp_workspace(
        spark, locations={"bronze_events": table_path(data, "readings")}
    )
    run_silver(workspace, stream_table(spark, data, "readings"))
    return workspace.silver.read()


SILVER_CLEAN_SQL = f"{WITH_LAYERS} SELECT {SILVER_FIELDS} FROM silver"


def quarantine_rejects(spark: SparkSession, data: DataSet) -> DataFrame:
    """Route streamed readings to silver or quarantine and return the rejected rows with their failed rules."""
    workspace = create_temp_workspace(spark, Settings(quarantine=True))
    stream_silver(workspace, stream_table(spark, data, "readings"))
    return quarantine_table(workspace).read()


QUARANTINE_REJECTS_SQL = f"""{WITH_LAYERS}
SELECT {READING_FIELDS}, landed_at,
    concat_ws(',', {", ".join(f"if(bad_{rule}, '{rule}', NULL)" for rule in BRONZE.names)}) AS failed_rules
FROM judged WHERE faults > 0
"""


def gold_metrics(spark: SparkSession, data: DataSet) -> DataFrame:
    """Stream valid readings into gold and return per-machine metrics for the closed one-minute windows."""
    workspace = create_temp_workspace(spark)
    run_gold(workspace, load_silver_stream(spark, data))
    return workspace.gold.read()


GOLD_METRICS_SQL = f"{WITH_LAYERS} SELECT * FROM gold WHERE window_end <= {WATERMARK}"


def medallion_run(
    spark: SparkSession, data: DataSet, run_times: Sequence[datetime] = (SHIFT_END,)
) -> DataFrame:
    """Replay the landing files through all three layers in arrival order and return each run's health summary."""
    workspace = create_temp_workspace(spark)
    summary_dfs = []
    for run_no, files_df in enumerate(
        replay(read_table(spark, data, "landing_files"), run_times), start=1
    ):
        summary_df = run_pipeline(
            workspace, parse_readings(files_df, keep=["landed_at"])
        )
        summary_dfs.append(summary_df.select(F.lit(run_no).alias("run_no"), "*"))
    return union_by_name(summary_dfs)


MEDALLION_RUN_SQL = f"""{WITH_RECORDS}, readings AS (
    SELECT {READING_FIELDS}, landed_at AT TIME ZONE 'UTC' AS landed_at FROM landed
), {WITH_LAYERS.strip().removeprefix("WITH")}, runs AS (
    SELECT run_no, count(faults) AS bronze_rows, count(*) FILTER (faults = 0) AS silver_rows,
        max("timestamp") AS last_text, max(event_time) FILTER (faults = 0) AS newest
    FROM (VALUES (1), (2)) AS numbers(run_no)
    LEFT JOIN judged ON run_no = 2 OR landed_at < TIMESTAMP '{SHIFT_END:%F %T}'
    GROUP BY run_no
), counted AS (
    SELECT DISTINCT machine_id, window_start + INTERVAL 1 MINUTE AS window_end FROM silver
    WHERE landed_at < TIMESTAMP '{SHIFT_END:%F %T}'
        OR (window_start + INTERVAL 3 MINUTE <= (SELECT newest FROM runs WHERE run_no = 1)) IS NOT TRUE
), totals AS (
    SELECT runs.*, count(window_end) AS gold_rows, max(window_end) AS last_end
    FROM runs LEFT JOIN counted ON window_end + INTERVAL 2 MINUTE <= newest GROUP BY ALL
)
SELECT run_no, bronze_rows, silver_rows, gold_rows AS gold_window_rows, bronze_rows - silver_rows AS rejected_rows,
    coalesce({rate("silver_rows", "bronze_rows")}, 0) AS quality_rate_pct, last_text AS last_bronze_timestamp,
    newest AS last_silver_event_time, last_end AS last_gold_window_end,
    bronze_rows - lag(bronze_rows, 1, 0) OVER (ORDER BY run_no) AS bronze_added_this_run,
    silver_rows - lag(silver_rows, 1, 0) OVER (ORDER BY run_no) AS silver_added_this_run,
    gold_rows - lag(gold_rows, 1, 0) OVER (ORDER BY run_no) AS gold_added_this_run
FROM totals
"""


def scheduled_run_cycle(
    spark: SparkSession, data: DataSet, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Run the scheduled job on batches of readings in arrival order and return the run log."""
    workspace = create_temp_workspace(spark)
    for batch_df in split_into_batches(read_table(spark, data, "readings"), run_times):
        run_cycle(workspace, batch_df)
    return _read_numbered_runs(workspace)


def _read_numbered_runs(workspace: Workspace) -> DataFrame:
    return workspace.runs.read().select(
        F.row_number().over(Window.orderBy("run_timestamp")).alias("run_no"), "*"
    )


def landing_intake(
    spark: SparkSession, data: DataSet, run_times: Sequence[datetime] = (SHIFT_END,)
) -> DataFrame:
    """Run the scheduled job on producer files, rerun it with no new input and return each file's ingestion receipt."""
    workspace = create_temp_workspace(spark)
    for files_df in replay(read_table(spark, data, "landing_files"), run_times):
        run_cycle(workspace, arrivals=files_df)
    run_cycle(workspace, arrivals=files_df)
    receipts_df = (
        receipts_table(workspace).read().join(_read_numbered_runs(workspace), "run_no")
    )
    count_cols = ("bronze_rows", "silver_rows", "malformed_rows")
    return receipts_df.select(
        "file_name", "run_no", "size_bytes", *count_cols, "landing_files_added"
    )


LANDING_INTAKE_SQL = f"""{WITH_RECORDS}, readings AS (
    SELECT file_name, {READING_FIELDS}, landed_at AT TIME ZONE 'UTC' AS landed_at FROM landed
), {WITH_LAYERS.strip().removeprefix("WITH")}
SELECT file_name, if(landed_at < TIMESTAMPTZ '{SHIFT_END}', 1, 2) AS run_no, strlen(body) AS size_bytes,
    (SELECT count(*) FROM records WHERE file_name = file.file_name) AS bronze_rows,
    (SELECT count(*) FROM judged WHERE file_name = file.file_name AND faults = 0) AS silver_rows,
    (SELECT count(*) FROM records WHERE file_name = file.file_name AND document IS NULL) AS malformed_rows,
    count(*) OVER (PARTITION BY run_no) AS landing_files_added
FROM landing_files AS file
"""


def workspace_audit(
    spark: SparkSession, data: DataSet, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Reconcile per-machine row counts across layers, building them run by run unless `data` is `StoredLayers`."""
    if isinstance(data, StoredLayers):
        return audit_workspace(data.workspace).machines
    workspace = create_temp_workspace(spark)
    for raw_df in replay(read_table(spark, data, "readings"), run_times):
        run_cycle(workspace, arrivals=raw_df)
    audit = audit_workspace(workspace)
    if mismatches := audit.run_log_disagreements.collect():
        raise ValueError(f"the run log disagrees with the layers: {mismatches}")
    return audit.machines


WORKSPACE_AUDIT_SQL = f"""{WITH_REPLAY}, fates AS (
    SELECT machine_id, window_start,
        CASE WHEN is_late THEN 'dropped' WHEN window_start + INTERVAL 1 MINUTE <= {WATERMARK} THEN 'counted'
            ELSE 'waiting' END AS fate
    FROM replayed
    UNION ALL SELECT machine_id, NULL, 'rejected' FROM judged WHERE faults > 0
)
SELECT machine_id, count(*) AS bronze_rows, count(window_start) AS silver_rows,
    count(*) FILTER (fate = 'rejected') AS rejected_rows,
    count(DISTINCT window_start) FILTER (fate = 'counted') AS gold_windows,
    count(*) FILTER (fate = 'counted') AS gold_readings, count(*) FILTER (fate = 'waiting') AS waiting_readings,
    count(*) FILTER (fate = 'dropped') AS dropped_readings
FROM fates GROUP BY machine_id
"""


def layer_maintenance(
    spark: SparkSession,
    data: DataSet,
    run_times: Sequence[datetime] = RUN_TIMES,
    cut: datetime = RETENTION_CUT,
) -> DataFrame:
    """Apply retention and compaction before the last run and return each layer's before, after and final counts."""
    workspace = create_temp_workspace(spark)
    arrivals = replay(read_table(spark, data, "readings"), run_times)
    for _ in run_times:
        update_layers(workspace, next(arrivals))
    report_df = maintenance.maintain_layers(workspace, cut)
    update_layers(workspace, next(arrivals))
    final_counts_df = union_by_name(
        workspace.layers[layer]
        .read()
        .agg(F.lit(layer).alias("layer"), F.count("*").alias("rows_final"))
        for layer in ("bronze", "silver", "gold")
    )
    output_cols = (
        "layer",
        "rows_before",
        "rows_after",
        "rows_final",
        "files_before",
        "files_after",
    )
    return report_df.join(final_counts_df, "layer").select(*output_cols)


MAINTAINED_ROWS_SQL = f"""{WITH_REPLAY}, stored AS (
    SELECT layer, {RUN_NO} < 3 AS is_early, landed_at >= TIMESTAMP '{RETENTION_CUT:%F %T}' AS stays
    FROM (SELECT 'bronze' AS layer, landed_at FROM parsed UNION ALL SELECT 'silver', landed_at FROM silver)
    UNION ALL SELECT 'gold', window_end <= (SELECT watermark FROM runs WHERE run_no = 2), true
    FROM streamed_gold WHERE window_end <= {WATERMARK}
)
SELECT layer, count(*) FILTER (is_early) AS rows_before, count(*) FILTER (is_early AND stays) AS rows_after,
    count(*) FILTER (stays) AS rows_final
FROM (VALUES ('bronze'), ('silver'), ('gold')) AS layers(layer) LEFT JOIN stored USING (layer) GROUP BY layer
"""


def crash_recovery(
    spark: SparkSession, data: DataSet, run_times: tuple[datetime, datetime] = RUN_TIMES
) -> DataFrame:
    """Simulate job crashes after bronze and after silver to show recovery without data loss or duplicates."""
    batch1, batch2, batch3 = split_into_batches(
        read_table(spark, data, "readings"), run_times
    )
    attempts = [
        Attempt(batch1),
        Attempt(batch2, "bronze"),
        Attempt(batch3, "silver"),
        Attempt(),
        Attempt(),
    ]
    return run_recovery_drill(create_temp_workspace(spark), attempts)


CRASH_RECOVERY_SQL = f"""{WITH_REPLAY}, attempts(attempt, status, in_bronze, in_silver, in_gold) AS (
    VALUES (1, 'success', 1, 1, 1), (2, 'failed', 2, 1, 1), (3, 'failed', 3, 3, 1), (4, 'success', 3, 3, 3),
        (5, 'success', 3, 3, 3)
), counted AS (
    SELECT machine_id, window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS event_count FROM replayed
    WHERE run_no = 1 OR (window_start + INTERVAL 1 MINUTE <= (SELECT watermark FROM runs WHERE run_no = 1)) IS NOT TRUE
    GROUP BY ALL
)
SELECT attempt, status, (SELECT count(*) FROM parsed WHERE {RUN_NO} <= in_bronze) AS bronze_rows,
    (SELECT count(*) FROM silver WHERE {RUN_NO} <= in_silver) AS silver_rows,
    (SELECT count(*) FROM counted WHERE window_end <= watermark) AS gold_windows,
    (SELECT coalesce(sum(event_count), 0)::BIGINT FROM counted WHERE window_end <= watermark) AS gold_readings
FROM attempts JOIN runs ON run_no = in_gold
"""


def stream_progress(
    spark: SparkSession, data: DataSet, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Report input and output row counts, watermark and open windows per run for the silver and gold streams."""
    workspace = create_temp_workspace(spark)
    progress_rows = []
    for run_no, bronze_df in enumerate(
        replay(read_table(spark, data, "readings"), run_times), start=1
    ):
        silver_progress = stream_silver(workspace, bronze_df)
        gold_progress = stream_gold(workspace)
        progress_rows.append(
            {"run_no": run_no, "layer": "silver", **asdict(silver_progress)}
        )
        state_metrics = {
            "watermark": gold_progress.watermark,
            "open_windows": gold_progress.state_rows or 0,
        }
        progress_rows.append(
            {
                "run_no": run_no,
                "layer": "gold",
                **state_metrics,
                **asdict(gold_progress),
            }
        )
    return create_literal_df(spark, progress_rows, _PROGRESS)


def stream_late_data(
    spark: SparkSession, data: DataSet, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Return valid readings kept in silver but dropped from gold because their window had already closed."""
    workspace = create_temp_workspace(spark)
    late_dfs = []
    for run_no, bronze_df in enumerate(
        replay(read_table(spark, data, "readings"), run_times), start=1
    ):
        late_dfs.append(
            update_and_get_late_rows(workspace, bronze_df).withColumn(
                "run_no", F.lit(run_no)
            )
        )
    return union_by_name(late_dfs)


STREAM_LATE_DATA_SQL = (
    f"{WITH_REPLAY} SELECT {SILVER_FIELDS}, run_no FROM replayed WHERE is_late"
)


def gold_late_repair(
    spark: SparkSession, data: DataSet, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Build gold incrementally, then merge in late-arriving readings and return the repaired windows."""
    workspace = create_temp_workspace(spark)
    for batch_df in split_into_batches(
        load_silver(spark, data, "landed_at"), run_times
    ):
        workspace.silver.append(batch_df)
        stream_gold(workspace)
    return maintenance.repair_gold(workspace)


GOLD_LATE_REPAIR_SQL = f"""{WITH_REPLAY}
SELECT gold.*, late_count, if(late_count = event_count, 'inserted', 'updated') AS change_type
FROM gold JOIN (SELECT machine_id, window_start, count(*) AS late_count FROM replayed WHERE is_late GROUP BY ALL)
USING (machine_id, window_start)
"""


def gold_backfill(spark: SparkSession, data: DataSet) -> DataFrame:
    """Backfill silver and gold in batch, twice to exercise idempotency, and return the stored gold table."""
    workspace = create_temp_workspace(
        spark, locations={"bronze_events": table_path(data, "readings")}
    )
    maintenance.backfill(workspace)
    maintenance.backfill(workspace)
    return workspace.gold.read()


GOLD_BACKFILL_SQL = f"{WITH_LAYERS} SELECT * FROM gold"


def gold_hourly_rollup(spark: SparkSession, data: DataSet) -> DataFrame:
    """Roll up the per-minute metrics into a stored hourly table and return it."""
    return maintenance.roll_up_hourly_metrics(
        create_temp_workspace(spark), gold=load_gold(spark, data)
    ).read()


GOLD_HOURLY_ROLLUP_SQL = f"""{WITH_LAYERS}
SELECT machine_id, date_trunc('hour', event_time) AS hour_start, count(DISTINCT window_start) AS active_minutes,
    count(DISTINCT window_start) FILTER (temperature > 85) AS overheating_minutes, count(*) AS event_count,
    count(*) FILTER (status = 'error') AS error_count, avg(temperature) AS avg_temperature,
    max(temperature) AS max_temperature, avg(vibration) AS avg_vibration
FROM silver GROUP BY ALL
"""


def watermark_tuning(spark: SparkSession, data: DataSet) -> DataFrame:
    """Count the late readings that gold would drop under different watermark delays."""
    return losses_by_delay(load_silver(spark, data, "landed_at"))


WATERMARK_TUNING_SQL = f"""{WITH_LAYERS}, arrivals AS (
    SELECT *, max(event_time) OVER (
        ORDER BY floor(epoch(landed_at) / 120) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM silver
), losses AS (
    SELECT delay_minutes, machine_id, window_start, count(machine_id) AS dropped
    FROM (VALUES (0), (1), (2), (5), (10), (30), (60)) AS delays(delay_minutes)
    LEFT JOIN arrivals ON window_start + to_minutes(1 + delay_minutes) <= newest GROUP BY ALL
)
SELECT delay_minutes, sum(dropped)::BIGINT AS dropped_readings,
    100 * sum(dropped) / (SELECT nullif(count(*), 0) FROM silver) AS dropped_pct, count(machine_id) AS damaged_windows
FROM losses GROUP BY delay_minutes
"""


def alert_latency(spark: SparkSession, data: DataSet) -> DataFrame:
    """Measure dashboard latency for each overheating or error window and flag alerts that never appear."""
    return alert_latencies(load_silver(spark, data, "landed_at"))


ALERT_LATENCY_SQL = f"""{WITH_LAYERS}, taken AS (
    SELECT *, time_bucket(INTERVAL 2 MINUTE, landed_at) + INTERVAL 2 MINUTE AS run FROM silver
), alerts AS (
    SELECT machine_id, window_start, min(event_time) AS first_alert_time, min(run) AS taken_at
    FROM taken WHERE temperature > 85 OR status = 'error' GROUP BY ALL
), closed AS (
    SELECT alerts.*, min(run) AS closed_at
    FROM alerts LEFT JOIN (SELECT run, max(event_time) AS newest FROM taken GROUP BY run)
        ON newest >= window_start + INTERVAL 3 MINUTE
    GROUP BY ALL
)
SELECT * EXCLUDE (taken_at), if(closed_at IS NULL, 'open', if(taken_at <= closed_at, 'shown', 'lost')) AS outcome,
    if(taken_at <= closed_at, date_diff('microsecond', first_alert_time, closed_at) / 1e6, NULL) AS latency_seconds
FROM closed
"""
