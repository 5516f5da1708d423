"""Tests for tables, scratch storage and workspace setup."""

from contextlib import ExitStack
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from gaugeline.jobs.setup import HEALTH_VIEW, describe_views, set_up_workspace
from gaugeline.operators.health import layer_health
from gaugeline.operators.metrics import compute_window_metrics
from gaugeline.session import default_settings
from gaugeline.sources import scratch
from gaugeline.sources.storage import StoragePath
from gaugeline.sources.table import DateRange
from tests.builders import (
    at,
    bronze,
    list_data_files,
    reading,
    collect_dicts,
    silver,
    collect_sorted_tuples,
)

SECONDS_PER_DAY = 86_400


def test_upsert_rewrites_only_affected_hour_partitions(spark, workspace):
    workspace.gold.upsert(
        compute_window_metrics(silver(spark, reading(0), reading(60), reading(3600)))
    )
    unaffected_files = list_data_files(
        f"{workspace.gold.path}/utc_date=2026-07-07/utc_hour=16"
    )

    assert (
        workspace.gold.upsert(
            compute_window_metrics(silver(spark, reading(0), reading(1), reading(120)))
        )
        == 2
    )
    expected = [(at(0), 2), (at(60), 1), (at(120), 1), (at(3600), 1)]
    assert (
        collect_sorted_tuples(workspace.gold.read(), "window_start", "event_count")
        == expected
    )
    assert unaffected_files and unaffected_files <= list_data_files(workspace.gold.path)


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, workspace):
    df = bronze(spark, reading())
    df.write.parquet(
        f"{workspace.bronze.path}/_temporary/0/task_202607071500_0001_m_000000"
    )
    workspace.bronze.append(df)
    assert workspace.bronze.read().count() == 1


def test_rewrite_dates_clears_partitions_without_new_rows_and_ignores_dates_out_of_range(
    spark, workspace
):
    workspace.silver.append(
        silver(
            spark, reading(0), reading(SECONDS_PER_DAY), reading(2 * SECONDS_PER_DAY)
        )
    )
    workspace.silver.rewrite_dates(
        silver(spark, reading(5), reading(SECONDS_PER_DAY + 5)),
        DateRange(first=date(2026, 7, 8)),
    )
    assert collect_sorted_tuples(workspace.silver.read(), "event_time") == [
        (at(0),),
        (at(SECONDS_PER_DAY + 5),),
    ]


def test_reversed_date_range_is_rejected():
    with pytest.raises(ValueError):
        DateRange(date(2026, 7, 8), date(2026, 7, 7))


def test_scratch_tables_are_written_to_shared_folder(spark):
    [file] = scratch.materialize(spark.range(3).coalesce(1), "test").inputFiles()
    assert spark.conf.get(scratch.SHARED_FOLDER_SETTING) in file


def test_scratch_tables_are_deleted_on_exit_and_other_folders_are_protected(
    spark, tmp_path
):
    with scratch.scratch_tables(spark, "test") as materialize:
        [file] = materialize(spark.range(3).coalesce(1)).inputFiles()
    StoragePath(spark, str(tmp_path)).discard_temporary()
    assert tmp_path.exists() and not StoragePath(spark, file).exists()


def test_partitioned_append_to_unpartitioned_table_is_rejected(spark, workspace):
    bronze(spark, reading()).write.parquet(workspace.bronze.path)
    with pytest.raises(ValueError, match="outside date folders"):
        workspace.bronze.append(bronze(spark, reading()))


def test_shared_folder_must_be_configured_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(mock_spark)


def test_default_settings_respect_existing_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "99", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "7",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


def test_default_setting_persists_until_last_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as second_job:
        with default_settings(spark, {key: "7"}):
            second_job.enter_context(default_settings(spark, {key: "7"}))
        assert spark.conf.get(key, None) == "7"
    assert spark.conf.get(key, None) is None


def test_setup_creates_only_missing_tables(spark, workspace):
    workspace.bronze.append(bronze(spark, reading(), reading()))
    assert set_up_workspace(workspace) == ["silver", "gold", "runs"]
    files_before = list_data_files(workspace.root.path)

    assert set_up_workspace(workspace) == []
    assert list_data_files(workspace.root.path) == files_before
    assert workspace.landing.location.exists() and workspace.checkpoint("gold").exists()
    assert collect_sorted_tuples(
        describe_views(workspace), "layer", "column_names", "row_count"
    ) == sorted(
        (layer, ",".join(table.schema.names), 2 if layer == "bronze" else 0)
        for layer, table in workspace.layers.items()
    )


def test_setup_fails_on_corrupt_table_without_deleting_it(workspace):
    corrupt_file = Path(workspace.gold.path, "part-0.parquet")
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("made-up bytes that are not Parquet")
    with pytest.raises(Exception, match="(?i)footer|not a Parquet file"):
        set_up_workspace(workspace)
    assert list(corrupt_file.parent.iterdir()) == [corrupt_file]


def test_setup_fails_on_schema_mismatch(spark, workspace):
    spark.range(1).write.parquet(workspace.bronze.path)
    with pytest.raises(ValueError, match="machine_id"):
        set_up_workspace(workspace)


@pytest.mark.parametrize("database", [None, "default"])
def test_health_view_handles_empty_tables_and_reflects_later_writes(
    spark, workspace, database
):
    set_up_workspace(workspace, database)
    view = f"{database}.{HEALTH_VIEW}" if database else HEALTH_VIEW
    assert tuple(spark.table(view).first()) == (
        0,
        0,
        0,
        0,
        None,
        None,
        None,
        None,
        None,
    )

    workspace.bronze.append(bronze(spark, *[reading(timestamp="abc")] * 15, reading()))
    workspace.silver.append(silver(spark, reading()))
    workspace.gold.append(compute_window_metrics(workspace.silver.read()))
    expected = [16, 1, 1, 15, 6.3, "abc", at(0), at(60), None]
    for health_df in (
        spark.table(view),
        layer_health(*(table.read() for table in workspace.layers.values())),
    ):
        assert list(collect_dicts(health_df)[0].values()) == expected
