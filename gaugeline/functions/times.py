"""Timestamp parsing, bucketing and formatting, always in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 date or date-time, returning null if invalid. The zone defaults to UTC and the time to midnight.

    A plain cast would use the session time zone and read `15:04:05` as a time today, so the format is validated first.
    Nearly all producers send `2026-07-07T15:04:05Z`. That format takes a fast path without regular expressions, and
    in a UTC session its `Z` is stripped, because the time zone lookup costs as much as the rest of the parse.
    """

    def slice_bytes(start: int, length: int = 1) -> Column:
        return F.substring(text.cast("binary"), start, length)

    has_separators = (
        (slice_bytes(5) == b"-")
        & (slice_bytes(8) == b"-")
        & (slice_bytes(14) == b":")
        & (slice_bytes(17) == b":")
    )
    is_common_format = (
        (F.octet_length(text) == 20)
        & text.endswith("Z")
        & has_separators
        & slice_bytes(19).between(b"0", b"9")
    )
    without_zone = slice_bytes(1, 19).cast("string")
    normalized = (
        F.when(
            is_common_format,
            F.when(F.current_timezone().isin("UTC", "Etc/UTC"), without_zone).otherwise(
                text
            ),
        )
        .when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text)
        .when(
            text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
        )
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp_ltz")


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned interval of length `seconds`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def shift_time(timestamp: Column | str, seconds: Column | int) -> Column:
    """Shift `timestamp` by an integer number of seconds."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds. Unlike fractional seconds, these can be summed exactly."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (
        F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def format_plain(timestamp: Column | str) -> Column:
    """UTC text such as `2026-07-07 15:04:05.25`; a fraction has no trailing zeros."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH)
    ).cast("string")


def format_iso(timestamp: Column | str) -> Column:
    """The senders' format, `2026-07-07T15:04:05Z`: UTC, with any fraction cut off."""
    return F.concat(
        F.replace(format_plain(floor_time(timestamp, 1)), F.lit(" "), F.lit("T")),
        F.lit("Z"),
    )
