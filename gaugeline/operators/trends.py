"""Per-machine time series analysis: anomaly detection, exponential smoothing, drift detection and linear trends."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.numbers import exceeds_with_tolerance, snap_to_zero
from gaugeline.functions.times import SECONDS_PER_HOUR, floor_time, seconds_between
from gaugeline.operators.lateness import MAX_CLOCK_ERROR, has_wrong_clock
from gaugeline.operators.metrics import (
    minute_range_window,
    compute_minute_means,
    filter_running,
    with_minute_no,
)
from gaugeline.operators.ordered import with_median, with_recurrence
from gaugeline.schemas import MINUTE_KEY

_LOOKAHEAD_MINUTES = 512


def detect_temperature_anomalies(
    gold_df: DataFrame,
    baseline_minutes: int = 30,
    min_minutes: int = 10,
    min_stddev: float = 0.5,
    z_limit: float = 3.0,
) -> DataFrame:
    """Return minutes whose mean temperature is more than `z_limit` standard deviations from a rolling baseline.

    The baseline is the machine's previous `baseline_minutes`. Its standard deviation is floored at `min_stddev` so
    that a very stable machine does not raise alarms over a fraction of a degree.
    """
    baseline_window = minute_range_window(-baseline_minutes, -1)
    temperature = F.col("avg_temperature")
    baseline_df = with_minute_no(gold_df).select(
        *MINUTE_KEY,
        temperature,
        F.count(temperature).over(baseline_window).alias("baseline_size"),
        F.avg(temperature).over(baseline_window).alias("baseline_mean"),
        F.greatest(
            F.stddev_samp(temperature).over(baseline_window), F.lit(min_stddev)
        ).alias("baseline_spread"),
    )
    scored_df = baseline_df.withColumn(
        "z_score", (temperature - F.col("baseline_mean")) / F.col("baseline_spread")
    )
    is_anomalous = (F.col("baseline_size") >= min_minutes) & exceeds_with_tolerance(
        F.abs("z_score"), z_limit
    )
    return scored_df.where(is_anomalous).drop("baseline_size")


def compute_temperature_ema(gold_df: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Return per-minute mean temperatures and their exponential moving average with smoothing factor `alpha`."""

    def update_ema(means: np.ndarray, previous_ema: float | None) -> np.ndarray:
        seeded_series = pd.Series(
            np.append(means[0] if previous_ema is None else previous_ema, means)
        )
        return seeded_series.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]

    means_df = gold_df.select(*MINUTE_KEY, "avg_temperature")
    return with_recurrence(
        means_df,
        "smoothed",
        update_ema,
        "avg_temperature",
        key="machine_id",
        order="window_start",
    )


def detect_vibration_drift(
    silver_df: DataFrame, slack: float = 0.5, threshold: float = 5.0
) -> DataFrame:
    """Detect vibration drift in running machines with a one-sided cumulative sum (CUSUM).

    Each minute adds its mean minus the machine's median minus `slack` to the sum, which is floored at zero. When the
    sum exceeds `threshold`, the minute is returned as an alarm and the sum resets.
    """

    def update_cusum(excesses: np.ndarray, previous_sum: float | None) -> np.ndarray:
        """Compute the CUSUM between alarms as the cumulative sum minus its running minimum, if that is negative."""
        sums, position = np.empty_like(excesses), 0
        while position < len(excesses):
            initial_sum = (
                0.0
                if previous_sum is None or round(previous_sum, 6) > threshold
                else previous_sum
            )
            raw_sums = initial_sum + np.cumsum(
                excesses[position : position + _LOOKAHEAD_MINUTES]
            )
            lookahead_sums = raw_sums - np.minimum(np.minimum.accumulate(raw_sums), 0.0)
            alarm_indices = np.flatnonzero(lookahead_sums.round(6) > threshold)
            segment = (
                lookahead_sums[: alarm_indices[0] + 1]
                if len(alarm_indices)
                else lookahead_sums
            )
            sums[position : position + len(segment)] = segment
            position = position + len(segment)
            previous_sum = segment[-1]
        return sums

    means_df = compute_minute_means(filter_running(silver_df), "vibration")
    excess_df = with_median(
        means_df, "avg_vibration", ["machine_id"], median="target", size="minutes"
    ).select(
        *MINUTE_KEY,
        "avg_vibration",
        "target",
        (F.col("avg_vibration") - F.col("target") - slack).alias("excess"),
    )
    cusum_df = with_recurrence(
        excess_df,
        "excess_sum",
        update_cusum,
        "excess",
        key="machine_id",
        order="window_start",
    )
    return cusum_df.where(exceeds_with_tolerance(F.col("excess_sum"), threshold)).drop(
        "excess"
    )


def fit_vibration_trend(
    silver_df: DataFrame, min_readings: int = 30, max_clock_error: int = MAX_CLOCK_ERROR
) -> DataFrame:
    """Fit a least-squares line to each machine's vibration over time while running. `silver_df` requires `landed_at`.

    Readings with clock skew above `max_clock_error` seconds are excluded, since a timestamp from decades ago would
    dominate the slope. Epoch times would lose most of a double's precision, so moments are computed within each hour
    and then pooled around the machine's mean.
    """
    hour = floor_time("event_time", SECONDS_PER_HOUR)
    x = seconds_between(hour, "event_time") / SECONDS_PER_HOUR
    y = F.col("vibration")
    n = F.col("n")
    hourly_df = (
        filter_running(silver_df)
        .where(~has_wrong_clock(max_clock_error))
        .groupBy("machine_id", hour.alias("hour"))
        .agg(
            F.count("*").alias("n"),
            F.avg(x).alias("x"),
            F.avg(y).alias("y"),
            F.var_pop(x).alias("xx"),
            F.covar_pop(x, y).alias("xy"),
            F.var_pop(y).alias("yy"),
            F.min("event_time").alias("oldest"),
            F.max("event_time").alias("newest"),
            F.min(y).alias("least"),
            F.max(y).alias("most"),
        )
    )
    by_machine = Window.partitionBy("machine_id")
    # Shift the time origin to the latest reading so that the intercept is the latest level.
    aligned_df = hourly_df.withColumn(
        "x",
        F.col("x")
        + seconds_between(F.max("newest").over(by_machine), "hour") / SECONDS_PER_HOUR,
    )
    centred_df = aligned_df.withColumns(
        {
            f"mean_{axis}": F.sum(n * F.col(axis)).over(by_machine)
            / F.sum(n).over(by_machine)
            for axis in "xy"
        }
    )
    offsets = {axis: F.col(axis) - F.col(f"mean_{axis}") for axis in "xy"}
    pooled_df = centred_df.groupBy("machine_id", "mean_x", "mean_y").agg(
        F.sum(n).alias("reading_count"),
        *(
            F.sum(n * (F.col(a + b) + offsets[a] * offsets[b])).alias(a + b)
            for a, b in ("xx", "xy", "yy")
        ),
        (F.min("oldest") < F.max("newest")).alias("spans_time"),
        (F.min("least") < F.max("most")).alias("varies"),
    )
    slope = F.when(F.col("varies"), F.try_divide("xy", "xx")).otherwise(0.0)
    r_squared = F.when(
        F.col("varies"), F.least(slope * F.try_divide("xy", "yy"), F.lit(1.0))
    )
    return pooled_df.where(
        (F.col("reading_count") >= min_readings) & F.col("spans_time")
    ).select(
        "machine_id",
        "reading_count",
        snap_to_zero(slope).alias("slope_per_hour"),
        snap_to_zero(F.col("mean_y") - slope * F.col("mean_x")).alias("latest_level"),
        snap_to_zero(r_squared).alias("r_squared"),
    )
