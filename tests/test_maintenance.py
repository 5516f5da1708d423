"""Tests for backfill, repair and rollup jobs, including on tables that streams also write to."""

from datetime import date

import pytest

from gaugeline import Rules, Settings, Workspace
from gaugeline.jobs.maintenance import (
    backfill,
    merge_small_files,
    repair_gold,
    roll_up_hourly_metrics,
)
from gaugeline.operators.metrics import compute_window_metrics
from gaugeline.sources.table import DateRange
from tests.builders import (
    at,
    bronze,
    list_data_files,
    ingest_readings,
    collect_minute_counts,
    reading,
    silver,
    collect_sorted_tuples,
)

SECONDS_PER_DAY = 86_400


def test_maintenance_is_noop_on_empty_workspace(workspace):
    backfill(workspace)
    assert (
        repair_gold(workspace).count()
        == roll_up_hourly_metrics(workspace).read().count()
        == 0
    )


def test_backfill_raises_without_bronze_data(spark, workspace):
    workspace.silver.append(silver(spark, reading()))
    with pytest.raises(ValueError, match="no bronze"):
        backfill(workspace)
    assert workspace.silver.read().count() == 1


def test_backfill_applies_new_rules_only_within_date_range(spark, workspace):
    workspace.bronze.append(
        bronze(
            spark,
            *(reading(day * SECONDS_PER_DAY, temperature=130.0) for day in range(3)),
        )
    )
    backfill(workspace)
    first_day_files = list_data_files(f"{workspace.gold.path}/utc_date=2026-07-07")

    strict_workspace = Workspace(
        spark, workspace.root.path, Settings(Rules(temperature=(-20, 120)))
    )
    backfill(strict_workspace, DateRange(date(2026, 7, 8), date(2026, 7, 8)))
    assert collect_minute_counts(workspace) == [(0, 1), (2 * SECONDS_PER_DAY, 1)]
    assert workspace.silver.read().count() == 2
    assert first_day_files and first_day_files <= list_data_files(workspace.gold.path)


def test_streams_resume_after_backfill(spark, workspace):
    ingest_readings(workspace, reading(0), reading(300))
    workspace.bronze.append(bronze(spark, reading(1), reading(301)))
    backfill(workspace)
    assert collect_minute_counts(workspace) == [(0, 2), (300, 2)]

    ingest_readings(workspace, reading(302), reading(600))
    assert collect_minute_counts(workspace) == [(0, 2), (300, 3)]
    assert workspace.silver.read().count() == 6


def test_open_windows_are_finalized_with_backfill_rules(spark, workspace):
    ingest_readings(
        workspace,
        reading(0),
        reading(1, temperature=130.0),
        reading(60, temperature=130.0),
    )
    strict_workspace = Workspace(
        spark, workspace.root.path, Settings(Rules(temperature=(-20, 120)))
    )
    backfill(strict_workspace)
    ingest_readings(strict_workspace, reading(600))
    assert collect_sorted_tuples(
        workspace.gold.read(), "event_count", "max_temperature", "is_overheating"
    ) == [(1, 70.0, False)]
    assert repair_gold(strict_workspace).isEmpty()


def test_repair_updates_or_deletes_gold_rows_inconsistent_with_silver(spark, workspace):
    ingest_readings(workspace, reading(0), reading(60), reading(600))
    mismatched_readings = [
        reading(0),
        reading(1),
        reading(60, temperature=99.0),
        reading(120),
        reading(-SECONDS_PER_DAY),
    ]
    workspace.gold.upsert(compute_window_metrics(silver(spark, *mismatched_readings)))
    assert collect_sorted_tuples(
        repair_gold(workspace), "window_start", "late_count", "change_type"
    ) == [
        (at(-SECONDS_PER_DAY), -1, "removed"),
        (at(0), -1, "updated"),
        (at(60), 0, "updated"),
        (at(120), -1, "removed"),
    ]
    assert collect_sorted_tuples(
        workspace.gold.read(), "event_count", "max_temperature"
    ) == [(1, 70.0), (1, 70.0)]


def test_streams_start_on_tables_created_by_backfill(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path), Settings(max_files_per_batch=1))
    workspace.bronze.append(
        bronze(spark, reading(0), reading(0), reading(300)).coalesce(1)
    )
    backfill(workspace)

    ingest_readings(workspace, reading(300))
    ingest_readings(workspace, reading(600))
    assert workspace.silver.read().count() == 5
    assert collect_minute_counts(workspace) == [(0, 2), (300, 2)]


def test_small_file_compaction_preserves_rows_and_does_not_affect_streams(workspace):
    for second in (0, 300, 600):
        ingest_readings(workspace, reading(second))
    merge_small_files(workspace)
    assert (
        len(list_data_files(workspace.silver.path))
        == len(list_data_files(workspace.gold.path))
        == 1
    )

    ingest_readings(workspace, reading(900))
    assert collect_minute_counts(workspace) == [(0, 1), (300, 1), (600, 1)]
    assert workspace.silver.read().count() == 4


def test_repair_merges_late_readings_idempotently_and_skips_open_windows(workspace):
    ingest_readings(workspace, reading(0), reading(120), reading(600))
    ingest_readings(workspace, reading(1, temperature=90.0), reading(60), reading(601))

    changes = collect_sorted_tuples(
        repair_gold(workspace),
        "window_start",
        "avg_temperature",
        "late_count",
        "change_type",
    )
    assert changes == [(at(0), 80.0, 1, "updated"), (at(60), 70.0, 1, "inserted")]
    assert repair_gold(workspace).count() == 0
    assert collect_minute_counts(workspace) == [(0, 2), (60, 1), (120, 1)]

    ingest_readings(workspace, reading(900))
    assert collect_minute_counts(workspace) == [(0, 2), (60, 1), (120, 1), (600, 2)]


def test_rollup_weights_by_event_count_and_is_idempotent(workspace):
    ingest_readings(
        workspace,
        *[reading(0, temperature=60.0)] * 3,
        reading(60, temperature=100.0),
        reading(600),
    )
    for _ in range(2):
        hourly_df = roll_up_hourly_metrics(workspace).read()
        assert collect_sorted_tuples(
            hourly_df, "active_minutes", "overheating_minutes", "avg_temperature"
        ) == [(2, 1, 70.0)]
