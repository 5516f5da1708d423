from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from gaugeline.functions import numbers, times
from gaugeline.schemas import TEXT, build_schema
from gaugeline.sources.literals import create_literal_df
from tests.builders import collect_dicts

INSTANT = datetime(2026, 7, 7, 15, 4, 5, tzinfo=UTC)

# The unparseable strings are synthetic test data.
TIMESTAMP_CASES = {
    "2026-07-07T15:04:05Z": INSTANT,
    "2026-07-07 15:04:05Z": INSTANT,
    "2026-07-07 15:04:05": INSTANT,
    "2026-07-07T17:04:05+02:00": INSTANT,
    "2026-07-07T11:34:05-03:30": INSTANT,
    "2026-07-07T15:04:05.250Z": INSTANT.replace(microsecond=250_000),
    "2026-07-07T15:04:05.123456789": INSTANT.replace(microsecond=123_456),
    "2026-07-07": datetime(2026, 7, 7, tzinfo=UTC),
    "2026-03-08T02:30:00Z": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
    "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    **dict.fromkeys(
        [
            None,
            "",
            "abc",
            "now",
            "15:04:05",
            "2026",
            "1789430000",
            "07/07/2026",
            "20260707T150405",
        ]
    ),
    **dict.fromkeys(
        [
            "2026-02-30T00:00:00Z",
            "2026-07-07T24:00:00Z",
            "2026-07-07T15:04:05 Europe/Paris",
        ]
    ),
    **dict.fromkeys(
        [
            "12026-07-07T15:4:05Z",
            "-2026-07-07T15:4:05Z",
            "2026-7-7T15:04:05.1Z",
            "2026-07-07T15:04:5 Z",
        ]
    ),
}


def evaluate(spark, *columns):
    aliased_columns = (column.alias(str(index)) for index, column in enumerate(columns))
    return list(collect_dicts(spark.range(1).select(*aliased_columns))[0].values())


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_parse_time_accepts_only_iso_dates_and_timestamps(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    input_df = create_literal_df(
        session, [{"text": text} for text in TIMESTAMP_CASES], build_schema(text=TEXT)
    )
    parsed = collect_dicts(input_df.withColumn("time", times.parse_time(F.col("text"))))
    assert {row["text"]: row["time"] for row in parsed} == TIMESTAMP_CASES


def test_timestamp_formatting_and_bucketing_use_utc(spark):
    timestamp = F.lit(datetime(2026, 3, 8, 2, 30, 59, 250_000, tzinfo=UTC))
    assert evaluate(
        spark,
        times.format_iso(timestamp),
        times.format_plain(timestamp),
        times.utc_date(timestamp),
        times.utc_hour(timestamp),
        times.floor_time(timestamp, times.SECONDS_PER_HOUR),
    ) == [
        "2026-03-08T02:30:59Z",
        "2026-03-08 02:30:59.25",
        date(2026, 3, 8),
        2,
        datetime(2026, 3, 8, 2, tzinfo=UTC),
    ]


def test_pre_epoch_timestamps_round_down(spark):
    timestamp = times.parse_time(F.lit("1969-12-31T23:59:59.5Z"))
    minute = times.format_iso(times.floor_time(timestamp, times.SECONDS_PER_MINUTE))
    assert evaluate(
        spark, minute, times.utc_date(timestamp), times.utc_hour(timestamp)
    ) == [
        "1969-12-31T23:59:00Z",
        date(1969, 12, 31),
        23,
    ]


def test_ties_round_away_from_zero_despite_floating_point_error(spark):
    cases = [(70.25, 1), (70.24999999999999, 1), (-0.25, 1), (1.005, 2), (70.2499, 1)]
    rounded = evaluate(
        spark, *(numbers.round_half_up(F.lit(value), digits) for value, digits in cases)
    )
    assert rounded == [70.3, 70.3, -0.3, 1.01, 70.2]


def test_rounded_percent_is_exact_and_null_for_zero_denominator(spark):
    cases = [(1, 16), (2, 3), (5, 5), (0, 0), (10**13, 16 * 10**13)]
    percents = evaluate(
        spark,
        *(
            numbers.rounded_percent(F.lit(count), F.lit(total))
            for count, total in cases
        ),
    )
    assert percents == [6.3, 66.7, 100.0, None, 6.3]


def test_threshold_comparison_ignores_floating_point_error(spark):
    assert evaluate(
        spark,
        *(
            numbers.exceeds_with_tolerance(F.lit(value), 3)
            for value in (3.0, 3 + 1e-12, 3.00001)
        ),
    ) == [
        False,
        False,
        True,
    ]
