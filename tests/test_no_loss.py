"""Tests that settings, table rewrites and extreme timestamps cause no data loss or stream failures."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from gaugeline import Settings, Workspace
from gaugeline.jobs.maintenance import (
    backfill,
    merge_small_files,
    repair_gold,
    restart_gold,
)
from gaugeline.jobs.pipeline import run_cycle, update_and_get_late_rows
from gaugeline.schemas import BREAKDOWNS
from gaugeline.sources.table import Table
from gaugeline.streaming import dedupe, layers, live, notifications, tickets, windows
from gaugeline.streaming.followers import StreamLagError
from tests.builders import (
    at,
    collect_multiset,
    bronze,
    list_data_files,
    ingest_readings,
    collect_minute_counts,
    reading,
    silver,
    collect_sorted_tuples,
)

STATEFUL_STREAMS = {
    "gold": (layers.stream_gold, lambda workspace: workspace.gold),
    "live_gold": (live.stream_live_gold, live.live_gold_table),
    "distinct": (dedupe.stream_distinct_readings, dedupe.distinct_readings_table),
    "vibration": (
        windows.stream_sustained_vibration,
        windows.sustained_vibration_table,
    ),
    "errors": (windows.stream_error_sessions, windows.error_sessions_table),
    "silence": (windows.stream_silence_alerts, windows.silence_alerts_table),
    "changes": (notifications.stream_alert_changes, notifications.alert_changes_table),
}

PRE_EPOCH_OFFSET_SECONDS = -57 * 365 * 86_400


@pytest.mark.parametrize(
    ("name", "rows_per_machine"),
    {
        "gold": 3,
        "live_gold": 4,
        "distinct": 4,
        "vibration": 11,
        "errors": 2,
        "silence": 2,
        "changes": 1,
    }.items(),
)
def test_max_files_per_batch_preserves_results_including_pre_epoch_rows(
    spark, tmp_path, name, rows_per_machine
):
    (stream, get_table), shared_paths = STATEFUL_STREAMS[name], {
        "silver_events": str(tmp_path / "silver")
    }
    unlimited, limited = (
        Workspace(
            spark, f"{tmp_path}/{n}", Settings(max_files_per_batch=n), shared_paths
        )
        for n in (None, 1)
    )
    for machine in "abc":
        readings = (
            reading(second, machine_id=machine, status="error")
            for second in (PRE_EPOCH_OFFSET_SECONDS, 0, 60, 7200)
        )
        unlimited.silver.append(silver(spark, *readings).coalesce(1))
    for workspace in (unlimited, limited):
        stream(workspace)
    assert collect_multiset(get_table(limited).read()) == collect_multiset(
        get_table(unlimited).read()
    )
    assert get_table(limited).read().count() == 3 * rows_per_machine


def test_pre_epoch_reading_is_counted_in_first_run_and_late_in_second(spark, workspace):
    pre_epoch_reading = reading(timestamp="1970-01-01T00:00:07+02:00")
    for expected_late_count in (0, 1):
        workspace.bronze.append(bronze(spark, pre_epoch_reading, reading(0)))
        assert update_and_get_late_rows(workspace).count() == expected_late_count
    assert workspace.gold.read().selectExpr(
        "unix_seconds(window_start)", "event_count"
    ).collect() == [(-7200, 1)]


@pytest.mark.parametrize("rewrite", [merge_small_files, backfill])
def test_rewrite_causes_no_data_loss_for_lagging_monitors(workspace, rewrite):
    ingest_readings(workspace, reading(0))
    live.stream_machine_state(workspace)
    windows.stream_sustained_vibration(workspace, length="1 minute")
    ingest_readings(
        workspace, reading(60, temperature=99.0), reading(600, temperature=99.0)
    )
    rewrite(workspace)
    live.stream_machine_state(workspace)
    assert collect_sorted_tuples(
        live.machine_state_table(workspace).read(), "reading_count", "temperature"
    ) == [(3, 99.0)]
    assert collect_sorted_tuples(
        windows.sustained_vibration_table(workspace).read(), "window_end"
    ) == [(at(60),), (at(120),)]


def test_rewrite_raises_for_lagging_stream_it_cannot_start(workspace):
    def run_ticket_join():
        tickets.stream_breakdown_context(
            workspace, workspace.table("inbox", BREAKDOWNS).read_stream(at(0))
        )

    ingest_readings(workspace, reading(0))
    run_ticket_join()
    ingest_readings(workspace, reading(60))
    with pytest.raises(StreamLagError, match="breakdown_context"):
        merge_small_files(workspace)
    run_ticket_join()
    for _ in range(2):
        merge_small_files(workspace)
    assert len(list_data_files(workspace.silver.path)) == 1


def test_runs_tolerate_far_future_timestamps_and_restart_recovers_gold(workspace):
    future_reading = reading(machine_id="wild", timestamp="9999-12-31T23:59:59-03:30")
    ingest_readings(
        workspace,
        reading(0),
        reading(300),
        future_reading,
        reading(timestamp="12026-07-07T15:4:05Z"),
    )
    ingest_readings(workspace, reading(1), reading(600))
    for _ in range(2):
        assert run_cycle(workspace).first().silver_rows_total == 5
    assert collect_minute_counts(workspace) == [(0, 1), (300, 1)]
    files_before = [
        list_data_files(table.path)
        for table in (workspace.bronze, workspace.silver, workspace.runs)
    ]

    assert collect_sorted_tuples(restart_gold(workspace), "machine_id") == [("wild",)]
    assert collect_minute_counts(workspace) == [(0, 2), (300, 1)]
    assert [
        list_data_files(table.path)
        for table in (workspace.bronze, workspace.silver, workspace.runs)
    ] == files_before

    ingest_readings(
        workspace,
        reading(601),
        future_reading,
        reading(900, landed_at=at(780)),
        reading(2000, landed_at=at(1879)),
    )
    assert repair_gold(workspace).isEmpty()
    assert collect_minute_counts(workspace) == [(0, 2), (300, 1), (600, 2)]
    backfill(workspace)
    assert collect_minute_counts(workspace) == [(0, 2), (300, 1), (600, 2), (900, 1)]


def test_crash_during_partition_swap_preserves_all_machine_state(spark, workspace):
    def truncate_and_crash(table, *_):
        table._write_empty("snapshot=current", "overwrite")
        raise RuntimeError("a crash made up for the test")

    def collect_state():
        return collect_sorted_tuples(
            live.machine_state_table(workspace).read(), "machine_id", "reading_count"
        )

    workspace.silver.append(silver(spark, reading(0), reading(0, machine_id="m2")))
    live.stream_machine_state(workspace)
    workspace.silver.append(silver(spark, reading(1)))
    with mock.patch.object(Table, "_write", truncate_and_crash), pytest.raises(
        StreamingQueryException
    ):
        live.stream_machine_state(workspace)
    assert collect_state() == [("m1", 2), ("m2", 1)]
    live.stream_machine_state(workspace)
    assert collect_state() == [("m1", 2), ("m2", 1)]
    assert spark.read.parquet(live.machine_state_table(workspace).path).count() == 2


def test_machine_state_breaks_event_time_ties_by_latest_arrival(workspace):
    ingest_readings(workspace, reading(0, temperature=99.0))
    ingest_readings(workspace, reading(0, temperature=60.0, landed_at=at(30)))
    live.stream_machine_state(workspace)
    assert collect_sorted_tuples(
        live.machine_state_table(workspace).read(), "temperature", "is_overheating"
    ) == [(60.0, False)]
