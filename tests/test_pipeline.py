"""Tests for end-to-end pipeline runs, the run log and streaming progress metrics."""

from itertools import accumulate
from unittest import mock

import pytest

from gaugeline.jobs import pipeline
from gaugeline.plans.common import RUN_NO, WITH_REPLAY, rate
from gaugeline.plans.pipeline import scheduled_run_cycle, stream_progress
from gaugeline.schemas import RUNS
from gaugeline.sources.literals import create_literal_df
from tests.builders import bronze, reading, collect_dicts, collect_sorted_tuples
from tests.comparison import run_sql

LAYERS_AFTER_EACH_RUN_SQL = f"""{WITH_REPLAY}
SELECT *, coalesce({rate("silver", "bronze")}, 0) AS quality FROM (
    SELECT run_no, date_trunc('millisecond', watermark) AT TIME ZONE 'UTC' AS watermark,
        (SELECT count(*) FROM parsed WHERE {RUN_NO} <= run_no) AS bronze,
        (SELECT count(*) FROM silver WHERE {RUN_NO} <= run_no) AS silver,
        (SELECT count(*) FROM streamed_gold WHERE window_end <= watermark) AS gold,
        (SELECT count(*) FROM streamed_gold WHERE window_end > watermark AND first_run <= run_no) AS open
    FROM runs)
ORDER BY run_no
"""


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_run_log_records_metrics_for_each_run(spark, data_dir):
    run_log = (
        scheduled_run_cycle(spark, data_dir).orderBy("run_no").toArrow().to_pydict()
    )
    expected = run_sql(LAYERS_AFTER_EACH_RUN_SQL, data_dir).to_pydict()

    assert list(run_log) == ["run_no", *RUNS.names]
    for layer, prefix in {
        "bronze": "bronze_rows",
        "silver": "silver_rows",
        "gold": "gold_windows",
    }.items():
        assert (
            run_log[f"{prefix}_total"]
            == list(accumulate(run_log[f"{prefix}_added"]))
            == expected[layer]
        )
    assert run_log["rejected_rows_total"] == [
        raw - valid for raw, valid in zip(expected["bronze"], expected["silver"])
    ]
    assert run_log["quality_rate_pct"] == expected["quality"]
    assert run_log["status"] == ["success"] * 3
    assert len(set(run_log["run_id"])) == 3 and min(run_log["duration_seconds"]) > 0


def test_stream_progress_reports_row_counts_watermark_and_open_windows(spark, data_dir):
    progress_df = stream_progress(spark, data_dir).orderBy("run_no")
    silver, gold = (
        progress_df.filter(progress_df.layer == layer).toArrow().to_pydict()
        for layer in ("silver", "gold")
    )
    expected = run_sql(LAYERS_AFTER_EACH_RUN_SQL, data_dir).to_pydict()

    assert list(accumulate(silver["input_rows"])) == expected["bronze"]
    assert (
        list(accumulate(silver["output_rows"]))
        == list(accumulate(gold["input_rows"]))
        == expected["silver"]
    )
    assert list(accumulate(gold["output_rows"])) == expected["gold"]
    assert (gold["watermark"], gold["open_windows"]) == (
        expected["watermark"],
        expected["open"],
    )
    assert silver["watermark"] == silver["open_windows"] == [None] * 3


def test_pre_epoch_readings_reach_gold_in_first_run(spark, workspace):
    pipeline.run_cycle(
        workspace,
        bronze(
            spark, reading(timestamp="0001-01-01T00:00:00Z"), reading(0), reading(300)
        ),
    )
    assert (workspace.silver.read().count(), workspace.gold.read().count()) == (3, 2)


def test_run_with_empty_input_reports_zeros(workspace):
    [summary] = collect_dicts(pipeline.run_pipeline(workspace))
    assert list(summary.values()) == [0, 0, 0, 0, 0.0, None, None, None, 0, 0, 0]


def test_run_failure_is_logged_and_raised_and_next_run_catches_up(spark, workspace):
    outage = mock.patch.object(
        pipeline, "stream_silver", side_effect=OSError("an outage made up for the test")
    )
    with outage, pytest.raises(OSError):
        pipeline.run_cycle(
            workspace, bronze(spark, reading(0), reading(300)), run_id="first"
        )
    pipeline.run_cycle(workspace, run_id="second")
    pipeline.run_cycle(workspace, run_id="second")

    added_cols = ("bronze_rows_added", "silver_rows_added", "gold_windows_added")
    assert collect_sorted_tuples(
        workspace.runs.read(), "run_id", "status", *added_cols
    ) == [
        ("first", "failed", 2, 0, 0),
        ("second", "success", 0, 2, 1),
    ]


def test_merge_runs_deduplicates_overlapping_and_retried_batches(spark, workspace):
    batches = [
        create_literal_df(spark, [{"run_id": run_id} for run_id in ids], RUNS)
        for ids in ("aab", "bcc", "bcc", "")
    ]
    assert [pipeline.merge_runs(workspace.runs, batch_df) for batch_df in batches] == [
        2,
        1,
        0,
        0,
    ]
    assert collect_sorted_tuples(workspace.runs.read(), "run_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]
