import pyarrow.parquet as pq
import pytest

from gaugeline.jobs.dashboard import get_published_path, refresh_dashboard
from gaugeline.jobs.maintenance import backfill
from gaugeline.plans import dashboard
from gaugeline.sources.dataset import read_table
from tests.awkward_data import write_tables
from tests.builders import (
    START,
    list_data_files,
    reading,
    collect_dicts,
    collect_sorted_tuples,
)

REPORT_SORT_KEYS = {
    "quality_funnel": lambda row: row["sort_order"],
    "ingestion_activity": lambda row: row["minute"],
    "temperature_trend": lambda row: (row["window_start"], row["machine_id"]),
    "vibration_trend": lambda row: (row["window_start"], row["machine_id"]),
    "health_alerts": lambda row: (START - row["window_start"], row["machine_id"]),
    "run_history": lambda row: row["run_timestamp"],
}


def read_published_report(workspace, report):
    files = sorted(list_data_files(get_published_path(workspace, report)))
    return [row for file in files for row in pq.read_table(file).to_pylist()]


def test_refresh_publishes_new_rows_in_sort_order(spark, workspace, awkward_dir):
    with pytest.raises(FileNotFoundError):
        get_published_path(workspace, "health_alerts")
    counts = dict(
        collect_sorted_tuples(refresh_dashboard(workspace), "report", "row_count")
    )
    assert counts == {
        **dict.fromkeys(REPORT_SORT_KEYS, 0),
        "stage_flow": 5,
        "quality_funnel": 3,
    }

    workspace.bronze.append(read_table(spark, awkward_dir, "readings"))
    workspace.runs.append(read_table(spark, awkward_dir, "run_log"))
    backfill(workspace)
    counts = dict(
        collect_sorted_tuples(refresh_dashboard(workspace), "report", "row_count")
    )
    for report, sort_key in REPORT_SORT_KEYS.items():
        published, expected = read_published_report(workspace, report), collect_dicts(
            getattr(dashboard, report)(spark, awkward_dir)
        )
        assert len(published) == counts[report] > 0
        assert (
            list(map(sort_key, published))
            == list(map(sort_key, expected))
            == sorted(map(sort_key, published))
        )
        assert sorted(tuple(row.values()) for row in published) == sorted(
            tuple(row.values()) for row in expected
        )


def test_stage_flow_reports_row_counts_and_utc_timestamps(spark, tmp_path):
    readings = [reading(5.25), reading(1), reading(timestamp="abc")]
    data_dir = write_tables(
        tmp_path, readings=[{**row, "landed_at": START} for row in readings]
    )
    stages = collect_dicts(dashboard.stage_flow(spark, data_dir))
    assert [
        (row["sort_order"], row["stage"], row["row_count"], row["last_updated"])
        for row in stages
    ] == [
        (1, "Landing", 3, "abc"),
        (2, "Bronze", 3, "abc"),
        (3, "Silver", 2, "2026-07-07 15:00:05.25"),
        (4, "Gold", 1, "2026-07-07 15:01:00"),
        (5, "Rejected", 1, "2026-07-07 15:00:05.25"),
    ]
    assert stages[-1]["what_happens"] == "Quality rate: 66.7%"


def test_stage_flow_has_null_timestamps_and_quality_rate_for_empty_input(
    spark, empty_dir
):
    stages = collect_dicts(dashboard.stage_flow(spark, empty_dir))
    assert [(row["row_count"], row["last_updated"]) for row in stages] == [
        (0, None)
    ] * 5
    assert stages[-1]["what_happens"] is None
