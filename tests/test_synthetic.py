import math
from collections import Counter
from dataclasses import replace
from statistics import mean

import pytest

from gaugeline.jobs.load_test import land_burst
from gaugeline.operators.synthetic import (
    FAULTS,
    BurstConfig,
    fault_drill,
    generate_burst,
    inject_faults,
)
from gaugeline.operators.validation import valid_readings
from gaugeline.plans.landing import load_test_burst
from gaugeline.plans.quality import fault_injection
from gaugeline.schemas import BRONZE, SENSORS
from gaugeline.sources.dataset import read_table
from tests.builders import (
    START,
    collect_multiset,
    bronze,
    reading,
    collect_dicts,
    collect_sorted_tuples,
)


def is_within_five_sigma(count, trials, probability):
    return abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


@pytest.mark.parametrize(
    ("machines", "first", "last"),
    [(1, "01", "01"), (10, "01", "10"), (100, "001", "100")],
)
def test_machine_names_are_zero_padded_by_fleet_size(spark, machines, first, last):
    names = collect_sorted_tuples(
        generate_burst(spark, BurstConfig(START, machines, seconds=1)), "source_machine"
    )
    assert (len(set(names)), names[0], names[-1]) == (
        machines,
        (f"machine_{first}",),
        (f"machine_{last}",),
    )


def test_ticks_match_configured_rate(spark):
    config = BurstConfig(START, machines=1, seconds=1.5, per_second=2, fault_rate=0)
    assert collect_sorted_tuples(
        generate_burst(spark, config), "tick", "timestamp"
    ) == [
        (0, "2026-07-07T15:00:00Z"),
        (1, "2026-07-07T15:00:00Z"),
        (2, "2026-07-07T15:00:01Z"),
    ]


@pytest.mark.parametrize(
    "change",
    [{"machines": 0}, {"per_second": 0}, {"start": START.replace(tzinfo=None)}],
)
def test_invalid_burst_config_is_rejected(change):
    with pytest.raises(ValueError):
        replace(BurstConfig(START), **change)


def test_generated_values_match_expected_distributions(spark, sample_dir):
    rows = collect_dicts(load_test_burst(spark, sample_dir))
    valid_rows = [row for row in rows if not row["is_corrupt"]]
    assert len(rows) == 30 * read_table(spark, sample_dir, "machines").count()
    assert is_within_five_sigma(len(valid_rows), len(rows), 0.95)
    assert all(
        is_within_five_sigma(count, len(valid_rows), 1 / 3)
        for count in Counter(row["status"] for row in valid_rows).values()
    )
    for sensor in SENSORS:
        (low, high), values = getattr(BurstConfig, sensor), [
            row[sensor] for row in valid_rows
        ]
        assert all(
            low <= value <= high and value == round(value, 1) for value in values
        )
        assert mean(values) == pytest.approx(
            (low + high) / 2, abs=5 * (high - low) / math.sqrt(12 * len(values))
        )
    assert all(
        sum(row[fault.field] == fault.value for fault in FAULTS.values())
        == row["is_corrupt"]
        for row in rows
    )


def test_burst_is_deterministic_per_seed(spark):
    baseline, same_seed, other_seed = (
        collect_multiset(generate_burst(spark, BurstConfig(START, seed=seed)))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed


def test_validation_drops_exactly_the_corrupt_readings_in_landed_burst(workspace):
    report = land_burst(workspace, BurstConfig(START, fault_rate=0.5))
    assert (report.readings_written, report.files_added, report.files_total) == (
        300,
        1,
        1,
    )
    assert is_within_five_sigma(report.corrupt_readings, 300, 0.5)
    assert (
        valid_readings(workspace.landing.read()).count()
        == 300 - report.corrupt_readings
    )


@pytest.mark.parametrize("fault", FAULTS)
def test_named_fault_changes_only_its_target_field(spark, fault):
    [row] = collect_dicts(
        inject_faults(bronze(spark, reading()), rate=1, fault=fault, key=["machine_id"])
    )
    expected = reading(**{FAULTS[fault].field: FAULTS[fault].value})
    assert row == {
        **{name: expected[name] for name in BRONZE.names},
        "fault": fault,
        "is_corrupt": True,
    }


def test_unknown_fault_is_rejected(spark):
    with pytest.raises(ValueError, match="unknown fault"):
        inject_faults(bronze(spark, reading()), fault="rust")


def test_duplicate_readings_are_sampled_independently_regardless_of_partitioning(spark):
    duplicates_df = bronze(spark, *[reading()] * 6000)
    fault_counts = collect_sorted_tuples(
        fault_drill(duplicates_df.repartition(7)), "fault", "row_count"
    )
    assert all(
        is_within_five_sigma(count, 6000, 0.95 if fault == "none" else 0.05 / 6)
        for fault, count in fault_counts
    )
    assert fault_counts == collect_sorted_tuples(
        fault_drill(duplicates_df.coalesce(1)), "fault", "row_count"
    )


@pytest.mark.parametrize("data", ["sample_dir", "empty_dir"])
def test_exactly_the_injected_faults_are_rejected(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = collect_dicts(fault_injection(spark, data_dir))
    valid_count = valid_readings(read_table(spark, data_dir, "readings")).count()
    assert sorted(row["fault"] for row in rows) == sorted([*FAULTS, "none"])
    assert (
        {row["input_rows"] for row in rows}
        == {sum(row["row_count"] for row in rows)}
        == {valid_count}
    )
    assert all(
        row["rejected_rows"] == (0 if row["fault"] == "none" else row["row_count"])
        for row in rows
    )
