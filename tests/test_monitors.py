"""Tests that the monitoring streams preserve their state across restarts and crashes."""

import pytest
from pyspark.errors import StreamingQueryException

from gaugeline.plans.catalog import QUERIES, get_reference_sql
from gaugeline.schemas import BREAKDOWNS
from gaugeline.sources.literals import create_literal_df
from gaugeline.sources.table import Table
from gaugeline.streaming import dedupe, drain, live, notifications, tickets, windows
from tests.builders import (
    at,
    bronze,
    crash_after,
    delete_last_commit,
    reading,
    silver,
    collect_sorted_tuples,
)
from tests.comparison import assert_matches_sql


def run(stream, workspace, *readings):
    workspace.silver.append(silver(workspace.spark, *readings))
    return stream(workspace)


def run_and_crash(write_method, stream, workspace, *readings):
    workspace.silver.append(silver(workspace.spark, *readings))
    with crash_after(Table, write_method), pytest.raises(StreamingQueryException):
        stream(workspace)


def test_live_gold_includes_open_windows_and_drops_late_readings(workspace):
    def collect_live_gold():
        return collect_sorted_tuples(
            live.live_gold_table(workspace).read(),
            "window_start",
            "event_count",
            "last_run",
        )

    run(live.stream_live_gold, workspace, reading(0))
    assert collect_live_gold() == [(at(0), 1, 1)]
    run_and_crash("upsert", live.stream_live_gold, workspace, reading(1), reading(300))
    run(live.stream_live_gold, workspace)
    run(live.stream_live_gold, workspace, reading(2), reading(301))
    assert collect_live_gold() == [(at(0), 2, 2), (at(300), 2, 3)]


def test_out_of_order_reading_does_not_overwrite_machine_state(workspace):
    run(
        live.stream_machine_state,
        workspace,
        reading(100, temperature=90.0),
        reading(0, machine_id="m2"),
    )
    run(live.stream_machine_state, workspace, reading(-9000, status="error"))
    delete_last_commit(workspace, "machine_state")
    run(live.stream_machine_state, workspace)

    state_df = live.machine_state_table(workspace).read()
    assert collect_sorted_tuples(
        state_df,
        "machine_id",
        "event_time",
        "is_overheating",
        "reading_count",
        "last_error_time",
    ) == [
        ("m1", at(100), True, 2, at(-9000)),
        ("m2", at(0), False, 1, None),
    ]


def test_arrival_quality_counts_every_bronze_row_once(spark, workspace):
    for _ in range(2):
        workspace.bronze.append(bronze(spark, reading(), reading(timestamp="abc")))
        live.stream_arrival_quality(workspace)
        delete_last_commit(workspace, "arrival_quality")
    quality_df = live.arrival_quality_table(workspace).read()
    assert tuple(
        quality_df.filter("is_degraded")
        .groupBy()
        .sum("bronze_rows", "rejected_rows")
        .first()
    ) == (4, 2)


def test_deduplicates_within_one_hour_watermark_across_restarts(workspace):
    stream = dedupe.stream_distinct_readings
    run_and_crash("append", stream, workspace, reading(10), reading(10), reading(3600))
    run(stream, workspace)
    run(
        stream,
        workspace,
        reading(10),
        reading(10, humidity=46.0),
        reading(0),
        reading(1),
    )

    distinct_rows = collect_sorted_tuples(
        dedupe.distinct_readings_table(workspace).read(), "event_time", "humidity"
    )
    assert distinct_rows == [
        (at(1), 45.0),
        (at(10), 45.0),
        (at(10), 46.0),
        (at(3600), 45.0),
    ]


def test_sliding_window_state_persists_across_restarts(workspace):
    run(windows.stream_sustained_vibration, workspace, reading(0, vibration=1.0))
    progress = run(
        windows.stream_sustained_vibration,
        workspace,
        reading(60, vibration=7.0),
        reading(240),
    )

    closed_windows = collect_sorted_tuples(
        windows.sustained_vibration_table(workspace).read(),
        "window_end",
        "avg_vibration",
        "rms_vibration",
    )
    assert closed_windows == [(at(60), 1.0, 1.0), (at(120), 4.0, 5.0)]
    assert progress.output_rows == 2


def test_error_session_spans_restarts_and_closes_when_healthy_readings_advance_watermark(
    workspace,
):
    run(windows.stream_error_sessions, workspace, reading(0, status="error"))
    run(
        windows.stream_error_sessions,
        workspace,
        reading(60, status="error"),
        reading(120.5, status="error"),
    )
    run(windows.stream_error_sessions, workspace, reading(240, machine_id="m2"))

    sessions = collect_sorted_tuples(
        windows.error_sessions_table(workspace).read(),
        "session_start",
        "session_end",
        "error_count",
    )
    assert sessions == [(at(0), at(120), 2)]


def test_silence_alert_is_emitted_once_after_watermark_passes_timeout(workspace):
    def collect_alerts():
        return collect_sorted_tuples(
            windows.silence_alerts_table(workspace).read(),
            "machine_id",
            "last_seen",
            "last_temperature",
        )

    run(windows.stream_silence_alerts, workspace, reading(0, temperature=99.0))
    run(
        windows.stream_silence_alerts,
        workspace,
        reading(300),
        reading(720, machine_id="m2"),
    )
    assert collect_alerts() == []
    for second in (720.001, 900):
        run(windows.stream_silence_alerts, workspace, reading(second, machine_id="m2"))
        assert collect_alerts() == [("m1", at(300), 70.0)]


@pytest.mark.parametrize("last_write", ["insert_unseen", "upsert"])
def test_alert_changes_are_emitted_exactly_once_after_crash(workspace, last_write):
    stream = notifications.stream_alert_changes
    overheating_readings = [
        reading(60, temperature=90.0),
        reading(600, temperature=90.0),
    ]
    run_and_crash(last_write, stream, workspace, reading(0), *overheating_readings)
    run(stream, workspace, reading(660), reading(900))

    changes = collect_sorted_tuples(
        notifications.alert_changes_table(workspace).read(),
        "window_start",
        "previous_type",
        "alert_type",
    )
    assert changes == [(at(60), "OK", "OVERHEATING"), (at(660), "OVERHEATING", "OK")]


def test_tickets_and_readings_join_once_regardless_of_arrival_order(spark, workspace):
    tickets_table = workspace.table("inbox", BREAKDOWNS)
    midnight = 9 * 3600

    def append_ticket(breakdown_id, second):
        ticket = {
            "breakdown_id": breakdown_id,
            "machine_id": "m1",
            "started_at": at(second),
        }
        tickets_table.append(create_literal_df(spark, [ticket], BREAKDOWNS))

    def stream_context(workspace):
        return tickets.stream_breakdown_context(
            workspace, workspace.follow(tickets_table, "breakdown_context")
        )

    append_ticket(1, 300)
    run(stream_context, workspace, reading(0), reading(300), reading(midnight - 10))
    append_ticket(1, 300)
    append_ticket(2, midnight + 10)
    run_and_crash("append", stream_context, workspace, reading(-1))
    run(stream_context, workspace, reading(0), reading(midnight - 290))

    matches = collect_sorted_tuples(
        tickets.breakdown_context_table(workspace).read(), "breakdown_id", "event_time"
    )
    assert matches == [
        (1, at(0)),
        (1, at(0)),
        (2, at(midnight - 290)),
        (2, at(midnight - 10)),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "gold_metrics",
        "stream_gold_upsert",
        "stream_machine_state",
        "stream_quality_monitor",
        "stream_sliding_vibration",
        "stream_error_sessions",
        "stream_silence_alerts",
        "stream_alert_changes",
    ],
)
def test_results_match_reference_sql_with_cluster_state_store(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(drain, "is_local", lambda _: False)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_reference_sql(QUERIES[name]), awkward_dir
    )
