"""Tests for data retention, table totals maintained on write, and the audit that recomputes them."""

from contextlib import contextmanager
from datetime import date
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from gaugeline import Rules, Settings, Workspace
from gaugeline.jobs.audit import audit_workspace
from gaugeline.jobs.layers import run_silver
from gaugeline.jobs.maintenance import (
    backfill,
    maintain_layers,
    repair_gold,
    restart_gold,
)
from gaugeline.jobs.pipeline import run_cycle, run_pipeline
from gaugeline.operators.health import get_health_from_totals, layer_health
from gaugeline.plans.pipeline import MAINTAINED_ROWS_SQL, layer_maintenance
from gaugeline.sources.table import DateRange, Table
from tests.builders import (
    at,
    bronze,
    list_data_files,
    ingest_readings,
    collect_minute_counts,
    reading,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.comparison import assert_matches_sql

SECONDS_PER_DAY = 86_400


@contextmanager
def unreadable(files):
    """Temporarily corrupt the files so that reading any of them fails the test."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


@contextmanager
def crash_after_writing(table):
    original_write = Table._write

    def write_then_crash(written_table, *args):
        original_write(written_table, *args)
        if written_table.path == table.path:
            raise RuntimeError("a crash made up for the test")

    with mock.patch.object(Table, "_write", write_then_crash), pytest.raises(
        (RuntimeError, StreamingQueryException)
    ):
        yield


def assert_totals_are_exact(workspace):
    expected_df = layer_health(
        workspace.bronze.read(), workspace.silver.read(), workspace.gold.read()
    )
    assert collect_dicts(get_health_from_totals(workspace)) == collect_dicts(
        expected_df
    )


def test_incremental_run_does_not_read_old_data_files(spark, workspace):
    run_cycle(
        workspace, bronze(spark, reading(0), reading(300), reading(status="melting"))
    )
    with unreadable(list_data_files(f"{workspace.root.path}/tables")):
        record = run_cycle(workspace, bronze(spark, reading(600))).first()
        assert run_pipeline(workspace).first()[:3] == (4, 3, 2)
        assert run_silver(workspace).removed_rows == 1
    assert (
        record.bronze_rows_total,
        record.silver_rows_total,
        record.gold_windows_total,
    ) == (4, 3, 2)


def test_totals_stay_exact_after_crashes_and_backfill(spark, workspace):
    for day, table in enumerate((workspace.bronze, workspace.silver, workspace.gold)):
        with crash_after_writing(table):
            run_cycle(
                workspace,
                bronze(
                    spark, reading(day * SECONDS_PER_DAY, temperature=100.0 + 15 * day)
                ),
            )
        assert_totals_are_exact(workspace)
    assert run_cycle(workspace).first().silver_rows_total == 3
    assert_totals_are_exact(workspace)
    backfill(
        Workspace(spark, workspace.root.path, Settings(Rules(temperature=(-20, 120))))
    )
    assert workspace.silver.totals()["rows"] == 2
    assert_totals_are_exact(workspace)


def test_single_day_backfill_prunes_other_bronze_partitions(spark, workspace):
    workspace.bronze.append(
        bronze(spark, reading(0), reading(SECONDS_PER_DAY), reading(timestamp="abc"))
    )
    with unreadable(
        file
        for file in list_data_files(workspace.bronze.path)
        if "2026-07-08" not in str(file.parent)
    ):
        backfill(workspace, DateRange(date(2026, 7, 8), date(2026, 7, 8)))
    assert collect_minute_counts(workspace) == [(SECONDS_PER_DAY, 1)]


def test_interrupted_expiry_can_be_retried_and_preserves_gold_history(workspace):
    ingest_readings(workspace, reading(0), reading(300), reading(status="melting"))
    ingest_readings(workspace, reading(301, landed_at=at(400)))
    with crash_after_writing(workspace.silver):
        maintain_layers(workspace, at(400))
    report_df = maintain_layers(workspace, at(400))
    assert collect_sorted_tuples(report_df, "layer", "rows_after") == [
        ("bronze", 1),
        ("gold", 1),
        ("silver", 1),
    ]

    ingest_readings(workspace, reading(900))
    assert repair_gold(workspace).isEmpty() and restart_gold(workspace).isEmpty()
    with pytest.raises(ValueError, match="expired"):
        backfill(workspace)
    assert collect_minute_counts(workspace) == [(0, 1), (300, 2)]
    retained_rows = collect_sorted_tuples(
        workspace.clean_readings.read(), "event_time", "landed_at"
    )
    assert retained_rows == [(at(301), at(400)), (at(900), at(900))]
    assert_totals_are_exact(workspace)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_maintenance_retains_expected_rows_without_increasing_file_count(
    spark, request, data
):
    report_df = layer_maintenance(spark, request.getfixturevalue(data))
    assert report_df.filter("files_after > files_before").isEmpty()
    assert_matches_sql(
        report_df.drop("files_before", "files_after"),
        MAINTAINED_ROWS_SQL,
        request.getfixturevalue(data),
    )


def test_audit_reconciles_readings_detects_unlogged_writes_and_is_read_only(
    workspace, tmp_path
):
    ingest_readings(
        workspace, reading(0, temperature=90.0), reading(600), reading(machine_id=None)
    )
    run_cycle(workspace)
    ingest_readings(workspace, reading(1))
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    audit = audit_workspace(workspace)
    assert set(map(tuple, audit.machines.collect())) == {
        (None, 1, 0, 1, 0, 0, 0, 0),
        ("m1", 3, 3, 0, 1, 1, 1, 1),
    }
    assert sorted(audit.run_log_disagreements.collect()) == [
        ("bronze_rows_total", 3, 4),
        ("silver_rows_total", 2, 3),
    ]
    assert [df.count() for df in vars(audit.latest).values()] == [4, 3, 1, 0]
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before


def test_spot_checks_skip_unneeded_older_partitions(workspace):
    ingest_readings(
        workspace,
        reading(0),
        *(
            reading(SECONDS_PER_DAY + 60 * n, temperature=90.0, status="error")
            for n in range(9)
        ),
    )
    with unreadable(
        file
        for file in list_data_files(workspace.root.path)
        if "2026-07-07" in str(file.parent)
    ):
        latest = audit_workspace(workspace).latest
        assert [df.count() for df in vars(latest).values()] == [5] * 4
    assert collect_sorted_tuples(latest.valid_readings, "event_time") == [
        (at(SECONDS_PER_DAY + 60 * n),) for n in range(4, 9)
    ]
