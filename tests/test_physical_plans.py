"""Tests for physical plan properties that determine query performance on large tables."""

import re

import pytest

from gaugeline.operators import fleet, profiles
from gaugeline.plans.catalog import QUERIES, get_reference_sql
from gaugeline.session import default_settings
from tests.comparison import assert_matches_sql


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_range_filters_are_pushed_down_and_timestamps_are_parsed_once(
    spark, awkward_dir, capsys
):
    plan = get_final_plan(QUERIES["health_alerts"](spark, awkward_dir), capsys)
    assert "LessThanOrEqual(temperature,150.0)" in plan
    assert "landed_at" not in plan
    assert plan.count("try_cast(CASE WHEN") == 1
    assert "partial_max" in plan


@pytest.mark.parametrize(
    "name",
    [
        "quality_funnel",
        "layer_null_audit",
        "rule_failure_breakdown",
        "window_spot_checks",
        "fault_injection",
        "stuck_sensors",
        "overheat_threshold_backtest",
    ],
)
def test_each_table_is_scanned_once(spark, awkward_dir, capsys, name):
    scanned_tables = re.findall(
        r"FileScan parquet .*?/(\w+)\.parquet",
        get_final_plan(QUERIES[name](spark, awkward_dir), capsys),
    )
    assert scanned_tables and len(scanned_tables) == len(set(scanned_tables))


@pytest.mark.parametrize(
    "name", ["run_log_audit", "machine_downtime", "breakdown_last_reading"]
)
def test_window_functions_sort_each_key_in_blocks(spark, awkward_dir, capsys, name):
    window_nodes = re.findall(
        r"Window \[.*", get_final_plan(QUERIES[name](spark, awkward_dir), capsys)
    )
    assert window_nodes and all("_block" in node for node in window_nodes)


@pytest.mark.parametrize("name", ["hottest_machines", "machine_reading_sample"])
def test_top_n_per_group_limit_is_applied_before_shuffle(
    spark, awkward_dir, capsys, name
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(QUERIES[name](spark, awkward_dir), capsys),
    )


@pytest.mark.parametrize(
    "name",
    [
        "multivariate_outliers",
        "breakdown_last_reading",
        "landing_bronze_reconcile",
        "watermark_tuning",
        "fleet_rollup",
    ],
)
def test_joins_do_not_require_broadcast(spark, awkward_dir, capsys, name):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = QUERIES[name](spark, awkward_dir)
        assert not re.search("Broadcast|Cartesian", get_final_plan(result_df, capsys))
        assert_matches_sql(result_df, get_reference_sql(QUERIES[name]), awkward_dir)


@pytest.mark.parametrize(
    ("module", "name"),
    [(fleet, "approx_sensor_quantiles"), (profiles, "multivariate_outliers")],
)
def test_readings_are_aggregated_before_joining_machines(
    spark, awkward_dir, capsys, monkeypatch, module, name
):
    captured_dfs = []
    monkeypatch.setattr(
        module, "materialize", lambda df, _: captured_dfs.append(df) or df
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        QUERIES[name](spark, awkward_dir)
        plan = get_final_plan(captured_dfs[0], capsys)
    between_join_and_scan = plan.split("SortMergeJoin")[1].split("readings.parquet")[0]
    assert "partial_count" in between_join_and_scan.rpartition("Exchange")[2]
