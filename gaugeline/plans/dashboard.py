"""Queries for the pipeline health summary and the dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs.dashboard import refresh_dashboard
from gaugeline.jobs.maintenance import backfill
from gaugeline.jobs.replay import create_temp_workspace
from gaugeline.operators import health, reports
from gaugeline.plans.common import (
    WITH_LAYERS,
    load_gold,
    round_half_up_sql,
    rate,
    load_silver,
)
from gaugeline.sources.dataset import DataSet, StoredLayers, read_table, table_path


def _load_health(
    spark: SparkSession, data: DataSet, runs: DataFrame | None = None
) -> DataFrame:
    raw = read_table(spark, data, "readings")
    if isinstance(data, StoredLayers):
        return health.layer_health(
            raw, load_silver(spark, data), load_gold(spark, data), runs
        )
    return health.compute_health_from_raw(raw, runs)


def layer_health(spark: SparkSession, data: DataSet) -> DataFrame:
    """Return one row with each layer's row count and freshness, the rejected row count and the quality rate."""
    return _load_health(spark, data, read_table(spark, data, "run_log"))


LAYER_HEALTH_SQL = f"""{WITH_LAYERS}
SELECT count(*) AS bronze_rows, count(*) FILTER (faults = 0) AS silver_rows,
    (SELECT count(*) FROM gold) AS gold_window_rows, bronze_rows - silver_rows AS rejected_rows,
    {rate("silver_rows", "bronze_rows")} AS quality_rate_pct,
    max("timestamp") AS last_bronze_timestamp,
    (SELECT max(event_time) FROM silver) AS last_silver_event_time,
    (SELECT max(window_end) FROM gold) AS last_gold_window_end,
    (SELECT max(run_timestamp) AT TIME ZONE 'UTC' FROM run_log) AS last_run
FROM judged
"""


def stage_flow(spark: SparkSession, data: DataSet) -> DataFrame:
    """Return the row count and last update time for each of the five stages, from landing to rejected."""
    locations = {
        "Landing": "landing folder",
        "Bronze": "readings",
        "Silver": "from bronze",
        "Gold": "from silver",
    }
    return reports.stage_flow(_load_health(spark, data), locations)


def quality_funnel(spark: SparkSession, data: DataSet) -> DataFrame:
    """Count raw, valid and rejected readings."""
    if isinstance(data, StoredLayers):
        return reports.quality_funnel(_load_health(spark, data))
    return reports.quality_funnel(
        health.compute_quality_rate(read_table(spark, data, "readings"))
    )


QUALITY_FUNNEL_SQL = f"""{WITH_LAYERS}
SELECT 'Bronze (Raw)' AS stage, count(*) AS event_count, 1 AS sort_order FROM readings
UNION ALL SELECT 'Silver (Valid)', count(*), 2 FROM silver
UNION ALL SELECT 'Rejected', count(*), 3 FROM judged WHERE faults > 0
"""


def ingestion_activity(spark: SparkSession, data: DataSet) -> DataFrame:
    """Count valid readings and active machines per minute."""
    return reports.ingestion_activity(load_silver(spark, data))


INGESTION_ACTIVITY_SQL = f"""{WITH_LAYERS}
SELECT window_start AS minute, count(*) AS event_count, count(DISTINCT machine_id) AS active_machines
FROM silver GROUP BY window_start
"""


def temperature_trend(spark: SparkSession, data: DataSet) -> DataFrame:
    """Return the mean and maximum temperature per machine and minute."""
    return reports.temperature_trend(load_gold(spark, data))


TEMPERATURE_TREND_SQL = f"""{WITH_LAYERS}
SELECT window_start, machine_id, {round_half_up_sql("avg_temperature", 1)} AS avg_temperature,
    {round_half_up_sql("max_temperature", 1)} AS max_temperature
FROM gold
"""


def vibration_trend(spark: SparkSession, data: DataSet) -> DataFrame:
    """Return the mean vibration per machine and minute."""
    return reports.vibration_trend(load_gold(spark, data))


VIBRATION_TREND_SQL = f"""{WITH_LAYERS}
SELECT window_start, machine_id, {round_half_up_sql("avg_vibration", 2)} AS avg_vibration, event_count FROM gold
"""


def health_alerts(spark: SparkSession, data: DataSet) -> DataFrame:
    """Return each machine's one-minute windows with overheating or errors, along with the alert type."""
    return reports.health_alerts(load_gold(spark, data))


HEALTH_ALERTS_SQL = f"""{WITH_LAYERS}
SELECT machine_id, window_start, window_end, {round_half_up_sql("max_temperature", 1)} AS max_temperature, error_count,
    is_overheating,
    concat_ws(' + ', if(is_overheating, 'OVERHEATING', NULL), if(error_count > 0, 'ERROR', NULL)) AS alert_type
FROM gold WHERE is_overheating OR error_count > 0
"""


def run_history(spark: SparkSession, data: DataSet) -> DataFrame:
    """Return the layer totals, quality rate and duration of each successful run."""
    return reports.run_history(read_table(spark, data, "run_log"))


RUN_HISTORY_SQL = """
SELECT run_timestamp AT TIME ZONE 'UTC' AS run_timestamp, bronze_rows_total AS bronze, silver_rows_total AS silver,
    gold_windows_total AS gold, landing_files_added, quality_rate_pct, duration_seconds
FROM run_log WHERE status = 'success'
"""


def dashboard_refresh(spark: SparkSession, data: DataSet) -> DataFrame:
    """Backfill the layers, publish all seven datasets from the same snapshot and return their row counts."""
    locations = {
        "bronze_events": table_path(data, "readings"),
        "pipeline_runs": table_path(data, "run_log"),
    }
    workspace = create_temp_workspace(spark, locations=locations)
    backfill(workspace)
    return refresh_dashboard(workspace)


DASHBOARD_REFRESH_SQL = f"""{WITH_LAYERS}
SELECT 'stage_flow' AS report, 5::BIGINT AS row_count
UNION ALL SELECT 'quality_funnel', 3
UNION ALL SELECT 'ingestion_activity', count(DISTINCT window_start) FROM gold
UNION ALL SELECT 'temperature_trend', count(*) FROM gold
UNION ALL SELECT 'vibration_trend', count(*) FROM gold
UNION ALL SELECT 'health_alerts', count(*) FROM gold WHERE is_overheating OR error_count > 0
UNION ALL SELECT 'run_history', count(*) FROM run_log WHERE status = 'success'
"""
