"""Gold-layer metrics per machine and minute, and the metrics derived directly from them."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from gaugeline.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    floor_time,
    shift_time,
)
from gaugeline.schemas import GOLD
from gaugeline.settings import OVERHEAT_LIMIT

NO_ALERT = "OK"


def is_error() -> Column:
    """Return a condition that is true when a valid reading has the error status."""
    return F.col("status") == "error"


def filter_running(clean: DataFrame) -> DataFrame:
    """Return the readings taken while the machine was running."""
    return clean.filter(F.col("status") == "running")


def group_by_machine_minute(clean: DataFrame) -> GroupedData:
    """Group a batch of readings by machine and minute (`window_start`)."""
    return clean.groupBy(
        "machine_id", floor_time("event_time", SECONDS_PER_MINUTE).alias("window_start")
    )


def compute_minute_means(clean: DataFrame, *sensors: str) -> DataFrame:
    """Compute `avg_<sensor>` per machine and non-empty minute."""
    return group_by_machine_minute(clean).agg(
        *(F.avg(sensor).alias(f"avg_{sensor}") for sensor in sensors)
    )


def machine_minute_window() -> WindowSpec:
    """Return a window partitioned by machine and ordered by minute. A partition has at most 1,440 rows per day."""
    return Window.partitionBy("machine_id").orderBy("window_start")


def consecutive_minutes_key() -> Column:
    """Return a gaps-and-islands key for a machine's consecutive minutes: the minute minus its row number."""
    return shift_time(
        "window_start",
        -SECONDS_PER_MINUTE * F.row_number().over(machine_minute_window()).cast("long"),
    )


def with_minute_no(minutes: DataFrame) -> DataFrame:
    """Add `minute_no`, the `window_start` in minutes since the epoch, which `minute_range_window` orders by."""
    return minutes.withColumn(
        "minute_no", F.floor(F.unix_seconds("window_start") / SECONDS_PER_MINUTE)
    )


def minute_range_window(first: int, last: int) -> WindowSpec:
    """Return a per-machine range window from `first` to `last` minutes relative to the current row, regardless of gaps."""
    return (
        Window.partitionBy("machine_id").orderBy("minute_no").rangeBetween(first, last)
    )


def compute_window_metrics(
    clean: DataFrame,
    overheat_limit: float = OVERHEAT_LIMIT,
    window_duration: str = "1 minute",
) -> DataFrame:
    """Aggregate a batch or stream to one gold row per machine and non-empty window. Overheating uses the max temperature."""
    windows = clean.groupBy("machine_id", F.window("event_time", window_duration)).agg(
        F.avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("vibration").alias("avg_vibration"),
        F.count("*").alias("event_count"),
        F.count_if(is_error()).alias("error_count"),
    )
    derived_columns = {
        "window_start": F.col("window.start"),
        "window_end": F.col("window.end"),
        "is_overheating": F.col("max_temperature") > overheat_limit,
    }
    return windows.withColumns(derived_columns).select(*GOLD.names)


def filter_overheating_windows(gold: DataFrame) -> DataFrame:
    """Return the windows whose max temperature exceeded the overheat limit."""
    return gold.filter("is_overheating")


def filter_error_windows(gold: DataFrame) -> DataFrame:
    """Return the windows with at least one error."""
    return gold.filter(F.col("error_count") > 0)


def alert_type() -> Column:
    """Return the alert label for a gold row."""
    is_overheating = F.col("is_overheating")
    has_errors = F.col("error_count") > 0
    return (
        F.when(is_overheating & has_errors, "OVERHEATING + ERROR")
        .when(is_overheating, "OVERHEATING")
        .when(has_errors, "ERROR")
        .otherwise(NO_ALERT)
    )


def weighted_mean(mean_col: str) -> Column:
    """Average `mean_col` weighted by `event_count`, so that every reading has equal weight."""
    return (F.sum(F.col(mean_col) * F.col("event_count")) / F.sum("event_count")).alias(
        mean_col
    )


def compute_hourly_metrics(gold: DataFrame) -> DataFrame:
    """Roll up minute metrics per machine and hour. The results match aggregating the readings directly."""
    return gold.groupBy(
        "machine_id", floor_time("window_start", SECONDS_PER_HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("active_minutes"),
        F.count_if("is_overheating").alias("overheating_minutes"),
        F.sum("event_count").alias("event_count"),
        F.sum("error_count").alias("error_count"),
        weighted_mean("avg_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        weighted_mean("avg_vibration"),
    )


def find_overheating_episodes(
    clean: DataFrame, overheat_limit: float = OVERHEAT_LIMIT
) -> DataFrame:
    """Return one row per run of consecutive overheating minutes, with its peak and when that was first reached."""
    # Readings below the limit matter only if they report an error, so most are filtered out before the shuffle.
    hot_or_error = clean.filter((F.col("temperature") > overheat_limit) | is_error())
    peak_sort_key = F.struct((-F.col("temperature")).alias("negated"), "event_time")
    minutes = group_by_machine_minute(hot_or_error).agg(
        F.min(peak_sort_key).alias("peak"), F.count_if(is_error()).alias("errors")
    )
    return (
        minutes.filter(-F.col("peak.negated") > overheat_limit)
        .withColumn("episode", consecutive_minutes_key())
        .groupBy("machine_id", "episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            shift_time(F.max("window_start"), SECONDS_PER_MINUTE).alias("episode_end"),
            F.count("*").alias("duration_minutes"),
            (-F.min("peak")["negated"]).alias("peak_temperature"),
            F.min("peak")["event_time"].alias("peak_time"),
            F.sum("errors").alias("error_count"),
        )
        .drop("episode")
    )
