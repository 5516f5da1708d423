"""Audits and reliability metrics for the scheduled job, based on a run log collected from many production lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import percent
from gaugeline.functions.times import MICROS_PER_SECOND, micros_between
from gaugeline.operators.ordered import (
    percentile_rank,
    time_block,
    compute_order_statistics,
    with_preceding_aggregate,
)
from gaugeline.operators.shaping import count_duplicates, get_top_n
from gaugeline.sources.scratch import materialize

_RUN_ORDER = ("run_timestamp", "run_id")


def get_latest_runs(runs: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` latest run records, regardless of status."""
    return get_top_n(runs, n, F.desc("run_timestamp"), "run_id")


def audit_runs(runs: DataFrame, overdue_seconds: int = 180) -> DataFrame:
    """Check each run against its own totals and its line's previous run, returning one row per run and finding."""
    distinct_runs = _deduplicate_runs(
        runs,
        "bronze_rows_added",
        "bronze_rows_total",
        "silver_rows_total",
        "rejected_rows_total",
        "duration_seconds",
    )
    runs_with_previous = _with_previous_record(
        distinct_runs,
        "previous",
        F.struct(*_RUN_ORDER, "bronze_rows_total", "duration_seconds"),
    )
    bronze_total = F.col("bronze_rows_total")
    previous = F.col("previous")
    initial_bronze_total = bronze_total - F.col("bronze_rows_added")
    micros_since_previous = micros_between(previous["run_timestamp"], "run_timestamp")
    checks = {
        "rejected_mismatch": F.col("rejected_rows_total")
        != bronze_total - F.col("silver_rows_total"),
        "unlogged_rows": initial_bronze_total > previous["bronze_rows_total"],
        "totals_reset": initial_bronze_total < previous["bronze_rows_total"],
        "overlap": micros_since_previous
        < F.round(previous["duration_seconds"] * MICROS_PER_SECOND),
        "missed_schedule": micros_since_previous > overdue_seconds * MICROS_PER_SECOND,
    }
    finding = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    audited = runs_with_previous.select(
        "run_id",
        finding.alias("finding"),
        "line_id",
        "run_timestamp",
        previous["run_id"].alias("previous_run_id"),
    )
    return audited.filter(F.col("finding").isNotNull())


def compute_run_reliability(runs: DataFrame) -> DataFrame:
    """Compute each line's success rate, median and p95 duration of successful runs, and longest failure streak."""
    distinct_runs = materialize(
        _deduplicate_runs(runs, "status", "duration_seconds"), "runs"
    )
    succeeded = F.col("status") == "success"
    # Consecutive failures share the same preceding success, so it serves as the streak's grouping key.
    streaks = (
        _with_previous_record(
            distinct_runs, "after", F.when(succeeded, F.struct(*_RUN_ORDER))
        )
        .groupBy("line_id", "after")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(~succeeded).alias("failures"),
            F.max(F.when(succeeded, F.col("run_timestamp"))).alias("success"),
        )
    )
    line_stats = streaks.groupBy("line_id").agg(
        F.sum("runs").alias("runs"),
        F.sum("failures").alias("failed_runs"),
        F.max("success").alias("last_success"),
        F.max("failures").alias("longest_failure_streak"),
    )
    duration_histogram = count_duplicates(
        distinct_runs.filter(succeeded).select(
            "line_id", F.col("duration_seconds").alias("value")
        )
    )
    rank_fns = {
        "median_seconds": percentile_rank(50),
        "p95_seconds": percentile_rank(95),
    }
    duration_percentiles = compute_order_statistics(
        duration_histogram, ["line_id"], rank_fns
    )
    return line_stats.join(duration_percentiles, "line_id", "left").select(
        "line_id",
        "runs",
        "failed_runs",
        percent(F.col("runs") - F.col("failed_runs"), F.col("runs")).alias(
            "success_pct"
        ),
        "median_seconds",
        "p95_seconds",
        "last_success",
        "longest_failure_streak",
    )


def _deduplicate_runs(runs: DataFrame, *columns: str) -> DataFrame:
    """Return one row per run. Records with the same id are exact duplicates, so `distinct` is sufficient."""
    return runs.select("line_id", *_RUN_ORDER, *columns).distinct()


def _with_previous_record(
    runs: DataFrame, output_col: str, record: Column
) -> DataFrame:
    """Add the last non-null `record` among the line's earlier runs. The struct must start with the `_RUN_ORDER` fields."""
    return with_preceding_aggregate(
        runs,
        output_col,
        F.max,
        record,
        key="line_id",
        block=time_block("run_timestamp"),
        order=_RUN_ORDER,
    )
