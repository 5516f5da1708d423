"""Tests for the bronze, silver and gold streams: window finalization, checkpoint restarts and crash recovery."""

import pytest
from pyspark.errors import StreamingQueryException

from gaugeline import Settings, Workspace
from gaugeline.jobs.layers import run_bronze, run_gold, run_silver
from gaugeline.sources.table import Table
from gaugeline.streaming.layers import (
    quarantine_table,
    stream_bronze,
    stream_gold,
    stream_silver,
)
from tests.builders import (
    at,
    bronze,
    crash_after,
    list_data_files,
    delete_last_commit,
    reading,
    silver,
    collect_sorted_tuples,
)


def test_windows_close_when_watermark_reaches_window_end(spark, workspace):
    # Each step is (new readings, expected watermark, expected gold (start, count) rows). Times are in seconds.
    steps = [
        ([10, 50], -70, []),
        ([179], 59, []),
        ([30, 180], 60, [(0, 3)]),
        ([40, 90], 60, [(0, 3)]),
        ([], 60, [(0, 3)]),
        ([360], 240, [(0, 3), (60, 1), (120, 1), (180, 1)]),
    ]
    for seconds, expected_watermark, expected_gold in steps:
        workspace.silver.append(silver(spark, *map(reading, seconds)))
        progress = stream_gold(workspace)
        assert (progress.input_rows, progress.watermark) == (
            len(seconds),
            at(expected_watermark),
        )
        assert collect_sorted_tuples(
            workspace.gold.read(), "window_start", "event_count"
        ) == [(at(start), n) for start, n in expected_gold]
    assert (progress.output_rows, progress.state_rows) == (3, 1)


def test_each_layer_runs_independently_and_reports_metrics(spark, workspace):
    valid_readings = [
        reading(0, temperature=85.0),
        reading(60, temperature=85.1),
        reading(120, status="ERROR"),
        reading(600),
    ]
    workspace.landing.land(bronze(spark, *valid_readings, reading(temperature=999.0)))

    assert run_bronze(workspace).bronze_rows == 5
    silver_result = run_silver(workspace)
    assert (
        silver_result.bronze_rows,
        silver_result.silver_rows,
        silver_result.removed_rows,
    ) == (5, 4, 1)
    gold_result = run_gold(workspace)
    assert gold_result.gold_rows == 3
    assert collect_sorted_tuples(gold_result.overheating, "window_start") == [(at(60),)]
    assert collect_sorted_tuples(gold_result.with_errors, "window_start") == [
        (at(120),)
    ]
    assert [
        run_layer(workspace).progress.output_rows
        for run_layer in (run_bronze, run_silver, run_gold)
    ] == [0, 0, 0]


def test_silver_validation_fails_on_invalid_row(spark, workspace):
    workspace.silver.append(silver(spark, reading(humidity=None)))
    with pytest.raises(ValueError, match="humidity_nulls"):
        run_silver(workspace)


def test_partially_written_bronze_batch_is_recovered_after_silver_reads_it(
    spark, workspace
):
    workspace.landing.land(bronze(spark, reading(0)))
    stream_bronze(workspace)
    workspace.landing.land(
        bronze(spark, *[reading(0)] * 4, *[reading(1)] * 4).repartition(4)
    )
    existing_files = list_data_files(workspace.bronze.path)
    stream_bronze(workspace)
    (list_data_files(workspace.bronze.path) - existing_files).pop().unlink()
    delete_last_commit(workspace, "bronze")
    assert 1 < stream_silver(workspace).output_rows < 9

    stream_bronze(workspace)
    stream_silver(workspace)
    assert (
        collect_sorted_tuples(workspace.silver.read(), "event_time")
        == [(at(0),)] * 5 + [(at(1),)] * 4
    )


def test_crash_between_silver_and_quarantine_writes_causes_no_loss_or_duplicates(
    spark, tmp_path
):
    workspace = Workspace(spark, str(tmp_path), Settings(quarantine=True))
    workspace.bronze.append(
        bronze(spark, reading(), reading(), *[reading(temperature=float("nan"))] * 3)
    )
    with crash_after(Table, "append"), pytest.raises(StreamingQueryException):
        stream_silver(workspace)
    assert (
        workspace.silver.read().count(),
        quarantine_table(workspace).read().count(),
    ) == (2, 0)

    for _ in range(2):
        assert stream_silver(workspace).input_rows == 5
        assert workspace.silver.read().count() == 2
        assert (
            collect_sorted_tuples(quarantine_table(workspace).read(), "failed_rules")
            == [("temperature",)] * 3
        )
        delete_last_commit(workspace, "silver")


def test_crash_after_gold_write_does_not_duplicate_windows(spark, workspace):
    workspace.silver.append(silver(spark, reading(0), reading(60), reading(600)))
    with crash_after(Table, "append"), pytest.raises(StreamingQueryException):
        stream_gold(workspace)
    assert workspace.gold.read().count() == 2

    workspace.silver.append(silver(spark, reading(900)))
    stream_gold(workspace)
    assert collect_sorted_tuples(workspace.gold.read(), "window_start") == [
        (at(0),),
        (at(60),),
        (at(600),),
    ]


def test_max_files_per_batch_splits_backlog_into_micro_batches(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path), Settings(max_files_per_batch=1))
    for second in range(3):
        workspace.landing.land(bronze(spark, reading(second)))
    progress = stream_bronze(workspace)
    assert (progress.batch_ids, progress.output_rows) == ((0, 1, 2), 3)
