"""Tests against hand-calculated results, to catch bugs shared by an operator and its SQL equivalent."""

import pytest

from gaugeline.models.lifetime import estimate_remaining_life
from gaugeline.operators import breakdowns, continuity, run_log, status, trends
from gaugeline.operators.metrics import compute_window_metrics
from gaugeline.plans.common import RUN_TIMES, load_silver
from gaugeline.schemas import BREAKDOWNS, RUN_LOG
from gaugeline.sources.dataset import read_table
from gaugeline.sources.literals import create_literal_df
from tests.builders import at, reading, silver, collect_sorted_tuples

SECONDS_PER_YEAR = 365 * 86_400


def collect_rows(df):
    return collect_sorted_tuples(df, *df.columns)


def create_tickets_df(spark, *intervals):
    """Create breakdown tickets for machine m1 from (id, start, end) tuples, with times in seconds."""
    tickets = (
        {
            "breakdown_id": breakdown_id,
            "machine_id": "m1",
            "started_at": at(start),
            "ended_at": end and at(end),
        }
        for breakdown_id, start, end in intervals
    )
    return create_literal_df(spark, tickets, BREAKDOWNS)


def test_far_future_reading_does_not_affect_remaining_life_estimates(
    spark, awkward_dir
):
    silver_df = load_silver(spark, awkward_dir, "landed_at")
    outlier_df = silver(
        spark, reading(61 * SECONDS_PER_YEAR, machine_id="m01", landed_at=RUN_TIMES[0])
    )
    tables = [
        read_table(spark, awkward_dir, name) for name in ("breakdowns", "machines")
    ]
    baseline_df, actual_df = (
        estimate_remaining_life(df, *tables)
        for df in (silver_df, silver_df.union(outlier_df))
    )
    expected = dict(collect_sorted_tuples(baseline_df, "machine_id", "median_hours"))
    assert dict(
        collect_sorted_tuples(actual_df, "machine_id", "median_hours")
    ) == pytest.approx(expected, rel=1e-3)


def test_only_unticketed_stops_are_reported(spark):
    error_readings = (
        reading(60 * minute, status="error")
        for minute in (0, 1, 20, 21, 22, 40, 50, 51)
    )
    gold_df = compute_window_metrics(
        silver(spark, *error_readings, reading(60 * 51 + 1))
    )
    stops_df = breakdowns.find_unticketed_stops(
        gold_df, create_tickets_df(spark, (1, -300, None))
    )
    assert collect_rows(stops_df) == [("m1", at(1200), at(1380), 3, 3)]


def test_ten_consecutive_equal_values_flag_a_stuck_sensor_across_a_gap(spark):
    seconds = [*range(595, 604), 9000, 9001]
    readings = [
        reading(second, humidity=float(i), vibration=float(i // 9))
        for i, second in enumerate(seconds)
    ]
    silver_df = silver(
        spark, *readings, readings[0], {**readings[-1], "temperature": 71.0}
    )
    assert collect_rows(continuity.stuck_sensors(silver_df)) == [
        ("m1", "temperature", at(595), at(9000), 70.0, 10)
    ]


def test_status_duration_is_capped_and_split_at_hour_boundaries(spark):
    silver_df = silver(
        spark,
        reading(0),
        reading(30),
        reading(30, status="error"),
        reading(3590, status="idle"),
    )
    assert collect_rows(status.compute_utilization(silver_df)) == [
        ("m1", at(0), 30, 10, 60, 0.3),
        ("m1", at(3600), 0, 50, 0, 0),
    ]


def test_higher_threshold_trades_recall_for_precision(spark):
    peaks = {0: 90.0, 1200: 80.0, 2400: 80.0, 3600: 60.0}
    gold_df = compute_window_metrics(
        silver(
            spark,
            *(reading(second, temperature=peak) for second, peak in peaks.items()),
        )
    )
    tickets_df = create_tickets_df(
        spark,
        (1, 60, None),
        (1, 60, None),
        (2, 1859, None),
        (3, 3060, None),
        (4, 3700, None),
    )
    assert collect_rows(
        breakdowns.backtest_thresholds(gold_df, tickets_df, (75, 80, 90))
    ) == [
        (75, 3, 2, 3, 2, 2 / 3, 2 / 3),
        (80, 1, 1, 3, 1, 1.0, 1 / 3),
        (90, 0, 0, 3, 0, None, 0.0),
    ]


def test_overlapping_and_adjacent_tickets_merge_into_one_outage(spark):
    intervals = [
        (1, 0, 100),
        (1, 0, 100),
        (2, 10, 20),
        (3, 100, 150),
        (4, 4000, 4050),
        (5, 5000, None),
        (6, 9, 8),
    ]
    assert collect_rows(
        breakdowns.machine_downtime(create_tickets_df(spark, *intervals))
    ) == [("m1", 4, 2, 200.0, 100.0, 3850.0)]


def test_run_log_audit_reports_each_finding_type(spark):
    defaults = {
        "line_id": 1,
        "bronze_rows_added": 10,
        "rejected_rows_total": 0,
        "duration_seconds": 30.0,
    }
    runs = {
        "a": (0, 10, 10),
        "b": (180, 20, 19),
        "c": (361, 35, 35),
        "d": (390, 10, 10),
        "e": (420, 20, 20),
    }
    log_rows = (
        {
            **defaults,
            "run_id": run_id,
            "run_timestamp": at(second),
            "bronze_rows_total": bronze_total,
            "silver_rows_total": silver_total,
        }
        for run_id, (second, bronze_total, silver_total) in runs.items()
    )
    assert collect_sorted_tuples(
        run_log.audit_runs(create_literal_df(spark, log_rows, RUN_LOG)),
        "run_id",
        "finding",
        "previous_run_id",
    ) == [
        ("b", "rejected_mismatch", "a"),
        ("c", "missed_schedule", "b"),
        ("c", "unlogged_rows", "b"),
        ("d", "overlap", "c"),
        ("d", "totals_reset", "c"),
    ]


def test_ema_resets_per_machine_and_ignores_gaps(spark):
    readings = (
        reading(second, temperature=value)
        for second, value in {0: 50.0, 60: 100.0, 9000: 10.0}.items()
    )
    ema_df = trends.compute_temperature_ema(
        compute_window_metrics(silver(spark, *readings, reading(0, machine_id="m2")))
    )
    assert [row[-1] for row in collect_rows(ema_df)] == pytest.approx([50, 60, 50, 70])


def test_drift_cusum_is_floored_at_zero_and_resets_after_an_alarm(spark):
    levels = [2.0] * 600 + [5.0, 5.0, 3.0, 5.0, 0.0, 0.0, 8.0]
    silver_df = silver(
        spark,
        *(reading(60 * minute, vibration=level) for minute, level in enumerate(levels)),
    )
    alarms = collect_sorted_tuples(
        trends.detect_vibration_drift(silver_df), "window_start", "excess_sum"
    )
    assert alarms == [(at(60 * 602), 5.5), (at(60 * 606), 5.5)]
