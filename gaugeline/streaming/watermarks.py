"""Watermarks that support event times in any year a reading can have.

Spark's watermark starts at the Unix epoch and drops anything older, such as timestamps from a clock that was reset in
a time zone ahead of UTC. Streams therefore shift all event times forward by 2,000 years. The shift is a whole number
of days, so window boundaries are preserved.
"""

import numpy as np
from pyspark.sql import Column, DataFrame

from gaugeline.functions.times import SECONDS_PER_DAY, shift_time

_SHIFT_SECONDS = 730_485 * SECONDS_PER_DAY


def with_shifted_watermark(readings_df: DataFrame, delay: str) -> DataFrame:
    """Shift `event_time` and set a watermark on it. Pass every timestamp derived from it through `unshift_time`."""
    return readings_df.withColumn(
        "event_time", shift_time("event_time", _SHIFT_SECONDS)
    ).withWatermark("event_time", delay)


def unshift_time(shifted_time: Column | str) -> Column:
    return shift_time(shifted_time, -_SHIFT_SECONDS)


def unshift_watermark_ms(reported_watermark: str | None) -> int | None:
    """Return a progress report's unshifted watermark in epoch ms, or None if unset (which Spark reports as 1970)."""
    shifted_ms = (
        int(np.datetime64(reported_watermark.strip("+Z"), "ms").astype(np.int64))
        if reported_watermark
        else 0
    )
    return shifted_ms - 1000 * _SHIFT_SECONDS if shifted_ms else None
