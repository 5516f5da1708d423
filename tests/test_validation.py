import pytest

from gaugeline import Rules
from gaugeline.operators import validation
from gaugeline.operators.quality import count_rule_failures
from gaugeline.plans.exploration import hot_readings
from gaugeline.plans.quality import raw_corruption_probe
from gaugeline.schemas import BRONZE
from tests.awkward_data import write_tables
from tests.builders import bronze, reading, collect_dicts

# Each case pairs overrides for a valid reading with the rules expected to fail. The invalid values are synthetic.
CASES = [
    ({}, ""),
    ({"machine_id": ""}, ""),
    ({"temperature": -20.0, "humidity": 0.0, "vibration": 0.0}, ""),
    ({"temperature": 150.0, "humidity": 100.0, "vibration": 50.0}, ""),
    *(({"status": status}, "") for status in ("idle", "error", "RUNNING")),
    ({"machine_id": None}, "machine_id"),
    *(
        ({"temperature": value}, "temperature")
        for value in (999.0, -21.0, None, float("nan"))
    ),
    *(({"humidity": value}, "humidity") for value in (150.0, -1.0, None)),
    *(({"vibration": value}, "vibration") for value in (75.0, -0.1, float("inf"))),
    *(({"status": status}, "status") for status in ("melting", " running", "", None)),
    *(({"timestamp": text}, "timestamp") for text in ("abc", None)),
    ({"status": "melting", "temperature": 999.0}, "temperature,status"),
    (dict.fromkeys(BRONZE.names), ",".join(BRONZE.names)),
]


@pytest.fixture(scope="module")
def raw(spark):
    return bronze(spark, *(reading(**overrides) for overrides, _ in CASES))


def test_rejected_readings_list_all_failed_rules(raw):
    reasons = [
        row["failed_rules"]
        for row in collect_dicts(validation.get_rejected_readings(raw))
    ]
    assert reasons == [failed_rules for _, failed_rules in CASES if failed_rules]


def test_valid_readings_are_retained_with_lowercase_status(raw):
    statuses = [row["status"] for row in collect_dicts(validation.valid_readings(raw))]
    assert statuses == [
        reading(**overrides)["status"].lower()
        for overrides, failed_rules in CASES
        if not failed_rules
    ]


def test_only_strict_validation_is_case_sensitive(raw):
    flags = [
        (row["is_valid"], row["passes_silver"])
        for row in collect_dicts(validation.flag_strict_validity(raw))
    ]
    assert flags == [
        (not failed_rules and overrides.get("status") != "RUNNING", not failed_rules)
        for overrides, failed_rules in CASES
    ]


def test_string_sensor_values_are_cast_without_raising(spark):
    rows = [("m1", text, "45", "2", "idle", "2026-07-07") for text in ("72.4", "warm")]
    valid_df = validation.valid_readings(spark.createDataFrame(rows, BRONZE.names))
    assert [row["temperature"] for row in collect_dicts(valid_df)] == [72.4]


def test_rules_are_configurable(spark):
    rules = Rules(temperature=(0, 60), statuses=("warmup",), trim_status=True)
    bronze_df = bronze(
        spark,
        reading(status=" Warmup ", temperature=60.0),
        reading(status="warmup"),
        reading(temperature=1),
    )
    assert [
        row["temperature"]
        for row in collect_dicts(validation.valid_readings(bronze_df, rules))
    ] == [60.0]


def test_custom_rule_is_enforced_and_reported(spark):
    rules = Rules(extra=(("not_future", "event_time < TIMESTAMP '2030-01-01'"),))
    bronze_df = bronze(spark, reading(), reading(timestamp="2087-05-06T07:08:09Z"))
    assert validation.valid_readings(bronze_df, rules).count() == 1
    assert (
        validation.get_rejected_readings(bronze_df, rules).first().failed_rules
        == "not_future"
    )
    assert tuple(count_rule_failures(bronze_df, rules).collect()[-1]) == (
        "not_future",
        1,
        0,
        1,
        50.0,
    )


@pytest.mark.parametrize(
    "settings", [{"humidity": (100, 0)}, {"extra": (("status", "true"),)}]
)
def test_empty_ranges_and_duplicate_rule_names_raise(settings):
    with pytest.raises(ValueError):
        Rules(**settings)


def test_nan_is_detected_despite_being_excluded_from_file_statistics(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        readings=[reading(temperature=value) for value in (20.0, float("nan"))],
    )
    assert (
        hot_readings(spark, data_dir).count()
        == raw_corruption_probe(spark, data_dir).count()
        == 1
    )
