"""Plans for monitoring scheduled job health across all production lines."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import run_log
from gaugeline.sources.dataset import DataSet, read_table

_RECORDS = "* REPLACE (run_timestamp AT TIME ZONE 'UTC' AS run_timestamp) FROM run_log"


def latest_runs(spark: SparkSession, data: DataSet) -> DataFrame:
    """Return the five most recent run records, regardless of status."""
    return run_log.get_latest_runs(read_table(spark, data, "run_log"))


LATEST_RUNS_SQL = f"""
SELECT row_number() OVER (ORDER BY run_timestamp DESC, run_id)::INT AS position, {_RECORDS} QUALIFY position <= 5
"""


def run_log_audit(spark: SparkSession, data: DataSet) -> DataFrame:
    """Detect unlogged rows, table resets, rejected-count mismatches, overlapping runs and missed schedules."""
    return run_log.audit_runs(read_table(spark, data, "run_log"))


RUN_LOG_AUDIT_SQL = f"""
WITH checks AS (
    SELECT run_id, line_id, run_timestamp, lag(run_id) OVER line AS previous_run_id,
        rejected_rows_total <> bronze_rows_total - silver_rows_total AS rejected_mismatch,
        bronze_rows_total - bronze_rows_added > lag(bronze_rows_total) OVER line AS unlogged_rows,
        bronze_rows_total - bronze_rows_added < lag(bronze_rows_total) OVER line AS totals_reset,
        epoch_us(run_timestamp) - lag(epoch_us(run_timestamp)) OVER line
            < round(lag(duration_seconds) OVER line * 1e6) AS overlap,
        run_timestamp > lag(run_timestamp) OVER line + INTERVAL 180 SECOND AS missed_schedule
    FROM (SELECT DISTINCT {_RECORDS})
    WINDOW line AS (PARTITION BY line_id ORDER BY run_timestamp, run_id)
)
SELECT run_id, finding, line_id, run_timestamp, previous_run_id
FROM checks UNPIVOT (applies FOR finding IN (rejected_mismatch, unlogged_rows, totals_reset, overlap, missed_schedule))
WHERE applies
"""


def run_reliability(spark: SparkSession, data: DataSet) -> DataFrame:
    """Compute the success rate, median and p95 durations, and longest failure streak per line."""
    return run_log.compute_run_reliability(read_table(spark, data, "run_log"))


RUN_RELIABILITY_SQL = f"""
WITH runs AS (
    SELECT *, status = 'success' AS ok,
        count(*) FILTER (status = 'success') OVER (PARTITION BY line_id ORDER BY run_timestamp, run_id) AS successes
    FROM (SELECT DISTINCT {_RECORDS})
), lines AS (
    SELECT line_id, count(*) AS runs, count(*) FILTER (ok) AS good, max(run_timestamp) FILTER (ok) AS last_success,
        list_sort(list(duration_seconds) FILTER (ok)) AS durations, max(streak) AS longest_failure_streak
    FROM (SELECT *, count(*) FILTER (NOT ok) OVER (PARTITION BY line_id, successes) AS streak FROM runs)
    GROUP BY line_id
)
SELECT line_id, runs, runs - good AS failed_runs, 100 * good / runs AS success_pct,
    durations[(good * 50 + 99) // 100] AS median_seconds, durations[(good * 95 + 99) // 100] AS p95_seconds,
    last_success, longest_failure_streak
FROM lines
"""
