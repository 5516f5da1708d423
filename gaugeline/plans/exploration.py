"""Filters, summaries and spot checks for exploratory analysis of the layers."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import explore, metrics
from gaugeline.plans.common import READING_FIELDS, WITH_LAYERS, load_gold, load_silver
from gaugeline.sources.dataset import DataSet, read_table


def hot_readings(spark: SparkSession, data: DataSet) -> DataFrame:
    """Return raw readings with a temperature above 70 degrees."""
    return explore.filter_hot_readings(read_table(spark, data, "readings"))


HOT_READINGS_SQL = f"SELECT {READING_FIELDS} FROM readings WHERE temperature > 70 OR isnan(temperature)"


def hot_flag(spark: SparkSession, data: DataSet) -> DataFrame:
    """Select the main columns of each raw reading and flag temperatures above 75 degrees."""
    return explore.hot_flag(read_table(spark, data, "readings"))


HOT_FLAG_SQL = 'SELECT machine_id, temperature, status, "timestamp", (temperature > 75) IS TRUE AS is_hot FROM readings'


def machine_summary(spark: SparkSession, data: DataSet) -> DataFrame:
    """Compute the mean temperature and raw reading count per machine, before validation."""
    return explore.summarize_by_machine(read_table(spark, data, "readings"))


MACHINE_SUMMARY_SQL = """
SELECT machine_id, avg(temperature) AS avg_temperature, count(*) AS event_count FROM readings GROUP BY machine_id
"""


def chatty_machines(spark: SparkSession, data: DataSet) -> DataFrame:
    """Find machines that each account for at least one percent of all raw readings."""
    return explore.find_high_volume_machines(read_table(spark, data, "readings"))


CHATTY_MACHINES_SQL = """
SELECT machine_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM readings WHERE machine_id IS NOT NULL GROUP BY machine_id QUALIFY approx_rows * 100 >= total_rows
"""


def machine_reading_sample(spark: SparkSession, data: DataSet) -> DataFrame:
    """Randomly sample ten raw readings per machine so that high-volume machines don't dominate the sample."""
    return explore.sample_per_machine(read_table(spark, data, "readings"))


def latest_readings(spark: SparkSession, data: DataSet) -> DataFrame:
    """Return the five latest raw readings and the five latest valid readings."""
    return explore.get_latest_readings_by_layer(
        read_table(spark, data, "readings"), load_silver(spark, data)
    )


LATEST_READINGS_SQL = f"""{WITH_LAYERS}, both_layers AS (
    SELECT 'bronze' AS layer, {READING_FIELDS} FROM readings
    UNION ALL BY NAME SELECT 'silver' AS layer, * EXCLUDE (window_start, landed_at) FROM silver
)
SELECT layer, row_number() OVER (
        PARTITION BY layer
        ORDER BY "timestamp" DESC NULLS LAST, event_time DESC, machine_id NULLS FIRST, temperature NULLS FIRST,
            humidity NULLS FIRST, vibration NULLS FIRST, status NULLS FIRST)::INT AS position,
    * EXCLUDE (layer)
FROM both_layers QUALIFY position <= 5
"""


def window_metrics(spark: SparkSession, data: DataSet) -> DataFrame:
    """Return metrics per machine and one-minute window without materializing a layer."""
    return load_gold(spark, data)


WINDOW_METRICS_SQL = f"{WITH_LAYERS} SELECT * FROM gold"


def overheating_windows(spark: SparkSession, data: DataSet) -> DataFrame:
    """Return all metrics for the one-minute windows in which a machine overheated."""
    return metrics.filter_overheating_windows(load_gold(spark, data))


OVERHEATING_WINDOWS_SQL = f"{WITH_LAYERS} SELECT * FROM gold WHERE max_temperature > 85"


def error_windows(spark: SparkSession, data: DataSet) -> DataFrame:
    """Return all metrics for the one-minute windows with errors, ordered by window start and machine."""
    return metrics.filter_error_windows(load_gold(spark, data)).orderBy(
        "window_start", "machine_id"
    )


ERROR_WINDOWS_SQL = f"{WITH_LAYERS} SELECT * FROM gold WHERE error_count > 0"


def window_spot_checks(spark: SparkSession, data: DataSet) -> DataFrame:
    """Return the earliest windows, the latest overheating windows and the latest windows with errors."""
    return explore.window_spot_checks(load_gold(spark, data))


WINDOW_SPOT_CHECKS_SQL = f"""{WITH_LAYERS}
SELECT 'earliest' AS list_name, row_number() OVER (ORDER BY window_start, machine_id)::INT AS position, *
FROM gold QUALIFY position <= 20
UNION ALL
SELECT 'latest_overheating', row_number() OVER (ORDER BY window_start DESC, machine_id)::INT AS position, *
FROM gold WHERE is_overheating QUALIFY position <= 5
UNION ALL
SELECT 'latest_errors', row_number() OVER (ORDER BY window_start DESC, machine_id)::INT AS position, *
FROM gold WHERE error_count > 0 QUALIFY position <= 5
"""
