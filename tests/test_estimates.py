"""Tests for sketches, sampling and change points against exact results or synthetic ground truth."""

import bisect
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from gaugeline.operators.explore import get_latest_raw_readings, sample_per_machine
from gaugeline.operators.fleet import activity_sketches, aggregate_activity_sketches
from gaugeline.plans import exploration, fleet
from gaugeline.plans.common import WITH_LAYERS
from gaugeline.schemas import READINGS
from gaugeline.sources.dataset import read_table
from tests.builders import (
    at,
    collect_multiset,
    bronze,
    reading,
    collect_dicts,
    silver,
    collect_sorted_tuples,
)
from tests.comparison import run_sql

EXACT_ACTIVITY_SQL = f"""{WITH_LAYERS}
SELECT site_id, date_trunc('hour', event_time) AT TIME ZONE 'UTC' AS hour_start, count(*) AS event_count,
    count(DISTINCT machine_id) AS machines
FROM silver JOIN machines USING (machine_id) WHERE site_id IS NOT NULL
GROUP BY CUBE (site_id, hour_start) HAVING count(*) > 0
"""

SORTED_VALUES_SQL = f"""{WITH_LAYERS}
SELECT model, sensor, list_sort(list(value)) AS sorted
FROM (FROM silver LEFT JOIN machines USING (machine_id))
UNPIVOT (value FOR sensor IN (temperature, humidity, vibration))
GROUP BY ALL
"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_machines_is_within_tolerance_of_exact_count(spark, data_dir):
    exact_by_key = {
        (row["site_id"], row["hour_start"]): row
        for row in run_sql(EXACT_ACTIVITY_SQL, data_dir).to_pylist()
    }
    estimates = collect_dicts(fleet.approx_active_machines(spark, data_dir))
    assert len(estimates) == len(exact_by_key)
    for row in estimates:
        expected = exact_by_key[row["site_id"], row["hour_start"]]
        assert row["event_count"] == expected["event_count"]
        assert row["approx_machines"] == pytest.approx(expected["machines"], rel=0.03)


def test_sketches_have_bounded_size_and_count_distinct_machines_across_hours(spark):
    machine_id = (F.col("id") % 100_000).cast("string").alias("machine_id")
    silver_df = spark.range(200_000).select(
        machine_id, F.timestamp_seconds(F.col("id") / 30).alias("event_time")
    )
    sketches_df = activity_sketches(
        silver_df, spark.range(100_000).select(machine_id, F.lit(1).alias("site_id"))
    )
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    grand_total = (
        aggregate_activity_sketches(sketches_df)
        .filter("site_id IS NULL AND hour_start IS NULL")
        .first()
    )
    assert grand_total.approx_machines == pytest.approx(100_000, rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values_by_group = {
        (row["model"], row["sensor"]): row["sorted"]
        for row in run_sql(SORTED_VALUES_SQL, data_dir).to_pylist()
    }
    estimates = collect_dicts(fleet.approx_sensor_quantiles(spark, data_dir))
    assert len(estimates) == 6 * len(values_by_group)
    for row in estimates:
        values = values_by_group[row["model"], row["sensor"]]
        min_rank = bisect.bisect_left(values, row["estimate"]) + 1
        max_rank = bisect.bisect_right(values, row["estimate"])
        tolerance = 0.001 * len(values) + 1
        assert row["reading_count"] == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row["percent"] / 100
            <= max_rank + tolerance
        )


def test_sample_contains_up_to_ten_source_rows_per_machine(spark, data_dir):
    raw_df = read_table(spark, data_dir, "readings")
    sample_df = exploration.machine_reading_sample(spark, data_dir)
    group_sizes = Counter(
        row["machine_id"] for row in collect_dicts(raw_df.select("machine_id"))
    )
    assert Counter(
        (row["machine_id"], row["sample_no"], row["group_rows"])
        for row in collect_dicts(sample_df)
    ) == Counter(
        (machine_id, index + 1, size)
        for machine_id, size in group_sizes.items()
        for index in range(min(size, 10))
    )
    assert sample_df.select(*READINGS.names).exceptAll(raw_df).isEmpty()


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "readings")
    sample = collect_multiset(sample_per_machine(raw_df))
    assert (
        collect_multiset(sample_per_machine(raw_df.repartition(5)))
        == sample
        != collect_multiset(sample_per_machine(raw_df, seed=1))
    )


def test_sample_is_not_biased_by_arrival_time(spark, sample_dir):
    medians_df = (
        read_table(spark, sample_dir, "readings")
        .groupBy("machine_id")
        .agg(F.median(F.unix_micros("landed_at")))
    )
    sample_df = exploration.machine_reading_sample(spark, sample_dir).filter(
        "group_rows >= 100"
    )
    joined_df = sample_df.join(medians_df.toDF("machine_id", "median"), "machine_id")
    total_count, early_count = joined_df.agg(
        F.count("*"), F.count_if(F.unix_micros("landed_at") < F.col("median"))
    ).first()
    assert early_count / total_count == pytest.approx(
        0.5, abs=2 / math.sqrt(total_count)
    )


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    # Each of the 400 machines has 30 identical rows and 70 unique rows.
    row_index = F.col("id") % 100
    raw_df = spark.range(40_000).select(
        F.floor(F.col("id") / 100).alias("machine_id"), F.greatest(row_index, F.lit(29))
    )
    sample_df = sample_per_machine(raw_df.toDF("machine_id", "value"))
    assert sample_df.filter("value = 29").count() == pytest.approx(
        1200, abs=4 * math.sqrt(4000 * 0.3 * 0.7)
    )


def test_latest_raw_readings_sort_malformed_timestamp_first_unless_parsed(spark):
    raw_df = bronze(spark, reading(0), reading(timestamp="abc"))
    latest_timestamps = [
        get_latest_raw_readings(raw_df, 1, parse_times).first().timestamp
        for parse_times in (False, True)
    ]
    assert latest_timestamps == ["abc", "2026-07-07T15:00:00Z"]
