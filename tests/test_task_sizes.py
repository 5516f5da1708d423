"""Work is distributed evenly across tasks of bounded size, even in an untuned Spark session."""

import re

import pytest
from pyspark.sql import functions as F

from gaugeline.jobs.maintenance import maintain_layers
from gaugeline.jobs.replay import replay
from gaugeline.operators import shaping
from gaugeline.operators.quality import quality_scorecard
from gaugeline.operators.synthetic import fault_drill
from gaugeline.sources.table import Table
from gaugeline.streaming import drain
from gaugeline.streaming.layers import stream_silver
from tests.builders import at, collect_multiset, bronze, list_data_files, reading

SECONDS_PER_DAY = 86_400
FULL_FILE_COUNT = 4


@pytest.fixture
def untuned(spark, monkeypatch):
    """Simulate the default session settings of a cluster with one core per full-size file."""
    open_cost_key = "spark.sql.files.openCostInBytes"
    min_partitions_key = "spark.sql.files.minPartitionNum"
    original_open_cost = spark.conf.get(open_cost_key)
    monkeypatch.setattr(drain, "is_local", lambda _: False)
    spark.conf.unset(open_cost_key)
    spark.conf.set(min_partitions_key, FULL_FILE_COUNT)
    yield
    spark.conf.set(open_cost_key, original_open_cost)
    spark.conf.unset(min_partitions_key)


@pytest.fixture
def largest_rewrites(monkeypatch):
    """Record the maximum row count per task for each call to Table._replace."""
    max_row_counts = []
    original_replace = Table._replace

    def replace_spy(table, folders, rows):
        max_row_counts.append(
            rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        original_replace(table, folders, rows)

    monkeypatch.setattr(Table, "_replace", replace_spy)
    return max_row_counts


def generate_varied_readings(spark, num_rows, num_partitions):
    sensor_cols = {
        name: 50 * F.rand(seed)
        for seed, name in enumerate(("temperature", "humidity", "vibration"))
    }
    constant_cols = {
        name: F.lit(value) for name, value in reading(landed_at=at(0)).items()
    }
    return spark.range(0, num_rows, numPartitions=num_partitions).withColumns(
        constant_cols | sensor_cols
    )


def write_skewed_bronze_files(workspace):
    """Write a few full-size bronze files for one date and many small files for other dates."""
    workspace.readings.append(
        generate_varied_readings(workspace.spark, 160_000, FULL_FILE_COUNT)
    )
    workspace.bronze.append(
        bronze(
            workspace.spark, *(reading(day * SECONDS_PER_DAY) for day in range(1, 17))
        )
    )


def test_small_files_do_not_skew_streaming_tasks(workspace, untuned):
    write_skewed_bronze_files(workspace)
    assert stream_silver(workspace).output_rows == 160_016
    assert (
        len(list_data_files(f"{workspace.silver.path}/utc_date=2026-07-07"))
        == FULL_FILE_COUNT
    )


def test_small_files_do_not_skew_maintenance_tasks(
    workspace, untuned, largest_rewrites
):
    workspace.readings.append(
        generate_varied_readings(workspace.spark, 160_000, FULL_FILE_COUNT)
    )
    workspace.readings.append(generate_varied_readings(workspace.spark, 16, 16))
    assert (
        maintain_layers(workspace, at(0)).filter("layer = 'bronze'").first().rows_after
        == 160_016
    )
    assert max(largest_rewrites) < 50_000


def test_replayed_batch_writes_one_file_per_core(workspace, untuned):
    write_skewed_bronze_files(workspace)
    [batch] = replay(workspace.readings.read(), [])
    assert stream_silver(workspace, batch).output_rows == 160_016
    assert (
        len(list_data_files(f"{workspace.silver.path}/utc_date=2026-07-07"))
        == FULL_FILE_COUNT
    )


@pytest.mark.parametrize("operator", [fault_drill, quality_scorecard])
def test_task_count_scales_with_input_size_without_changing_results(
    spark, tmp_path, monkeypatch, capsys, operator
):
    edge_cases = [
        reading(machine_id=None),
        reading(humidity=float("nan")),
        reading(vibration=0.0),
        reading(vibration=-0.0),
    ]
    input_path = str(tmp_path / "100% of a+b")
    bronze(spark, *map(reading, range(300)), *edge_cases * 30).coalesce(
        2
    ).write.parquet(input_path)
    expected = collect_multiset(operator(spark.read.parquet(input_path)))
    min_tasks = 2 * spark.sparkContext.defaultParallelism
    stored_bytes = sum(file.stat().st_size for file in list_data_files(input_path))
    monkeypatch.setattr(shaping, "STORED_BYTES_PER_TASK", stored_bytes // min_tasks)

    result_df = operator(spark.read.parquet(input_path))
    result_df.explain()
    first_shuffle = (
        capsys.readouterr().out.split("FileScan")[0].rpartition("Exchange")[2]
    )
    assert "Aggregate" not in first_shuffle
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", first_shuffle)[1]) >= min_tasks
    assert collect_multiset(result_df) == expected


def test_append_limits_input_size_per_task_on_a_single_core(
    spark, workspace, untuned, tmp_path
):
    generate_varied_readings(spark, 800_000, 8).write.parquet(
        source_path := str(tmp_path / "source")
    )
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    assert workspace.bronze.append(spark.read.parquet(source_path)) == 800_000
    assert len(list_data_files(workspace.bronze.path)) > 1
