"""Time series continuity per machine: gap detection, stuck sensor detection and interpolation of short gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.numbers import ceil_div
from gaugeline.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_time,
    micros_between,
    seconds_between,
    shift_time,
)
from gaugeline.operators.metrics import machine_minute_window
from gaugeline.operators.ordered import CUMULATIVE_FRAME, time_block, with_group_hash
from gaugeline.operators.shaping import explode_records
from gaugeline.schemas import SENSORS


def find_reporting_gaps(
    clean: DataFrame, machines: DataFrame, threshold_seconds: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Find gaps longer than `threshold_seconds` and count the readings missed at the machine's reporting interval.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last readings are compared.
    """
    buckets = clean.groupBy(
        "machine_id", floor_time("event_time", threshold_seconds).alias("period")
    ).agg(F.min("event_time").alias("gap_end"), F.max("event_time").alias("last_time"))
    previous_time = F.lag("last_time").over(
        Window.partitionBy("machine_id").orderBy("period")
    )
    gap_micros = micros_between("gap_start", "gap_end")
    interval_micros = F.col("report_interval_s").cast("long") * MICROS_PER_SECOND
    gaps = buckets.withColumn("gap_start", previous_time).filter(
        gap_micros > threshold_seconds * MICROS_PER_SECOND
    )
    return gaps.join(machines, "machine_id", "left").select(
        "machine_id",
        "gap_start",
        "gap_end",
        (gap_micros / MICROS_PER_SECOND).alias("gap_seconds"),
        F.when(interval_micros > 0, ceil_div(gap_micros, interval_micros) - 1).alias(
            "missed_readings"
        ),
    )


def stuck_sensors(clean: DataFrame, min_run_length: int = 10) -> DataFrame:
    """Find runs in which a sensor reported exactly the same value for at least `min_run_length` consecutive timestamps.

    Runs are detected within time blocks. Only a block's first and last runs can continue into another block, so only
    those are shuffled to a per-machine, per-sensor window to be merged.
    """
    opens_block = F.col("opens_block")
    run_length = F.col("instants")
    at_boundary = opens_block | F.col("closes_block")
    block_runs = _find_constant_runs_per_block(clean, min_run_length)
    run_window = Window.partitionBy("machine_id", "sensor", "inner_block").orderBy(
        "first_time"
    )
    is_continuation = opens_block & F.lag("value").over(run_window).eqNullSafe(
        F.col("value")
    )
    return (
        block_runs.withColumn("inner_block", F.when(~at_boundary, F.col("block")))
        .withColumn("is_new", ~is_continuation)
        .withColumn(
            "stretch",
            F.count_if("is_new").over(run_window.rowsBetween(*CUMULATIVE_FRAME)),
        )
        .groupBy("machine_id", "sensor", "inner_block", "stretch")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.max("value").alias("stuck_value"),
            F.sum(run_length).alias("instants"),
        )
        .filter(run_length >= min_run_length)
        .drop("inner_block", "stretch")
    )


def _find_constant_runs_per_block(clean: DataFrame, min_run_length: int) -> DataFrame:
    """Find runs of equal values that reach `min_run_length` or touch a block boundary.

    If readings share a timestamp, each sensor's maximum is used.
    """
    deduplicated = clean.groupBy("machine_id", "event_time").agg(
        *(F.max(sensor).alias(sensor) for sensor in SENSORS)
    )
    block_window = Window.partitionBy("group_hash", "machine_id", "block").orderBy(
        "event_time"
    )
    with_neighbours = with_group_hash(
        deduplicated.withColumn("block", time_block("event_time")),
        "machine_id",
        "block",
    ).select(
        "*",
        F.row_number().over(block_window).alias("rank"),
        *(
            F.lag(sensor).over(block_window).alias(f"previous_{sensor}")
            for sensor in SENSORS
        ),
        *(
            F.lead(sensor).over(block_window).alias(f"next_{sensor}")
            for sensor in SENSORS
        ),
    )

    def get_run_start(sensor: str, column: str) -> Column:
        is_run_start = ~F.col(sensor).eqNullSafe(F.col(f"previous_{sensor}"))
        return (
            F.max(F.when(is_run_start, F.col(column)))
            .over(block_window.rowsBetween(*CUMULATIVE_FRAME))
            .alias(f"{sensor}_{column}")
        )

    def build_run_record(sensor: str) -> dict[str, Column | str]:
        next_value = F.col(f"next_{sensor}")
        first_rank = F.col(f"{sensor}_rank")
        run_length = F.col("rank") - first_rank + 1
        opens_block = first_rank == 1
        closes_block = next_value.isNull()
        return {
            "sensor": sensor,
            "value": F.col(sensor),
            "first_time": F.col(f"{sensor}_event_time"),
            "last_time": F.col("event_time"),
            "instants": run_length,
            "opens_block": opens_block,
            "closes_block": closes_block,
            "is_wanted": closes_block
            | (
                (next_value != F.col(sensor))
                & (opens_block | (run_length >= min_run_length))
            ),
        }

    with_run_starts = with_neighbours.select(
        "*",
        *(
            get_run_start(s, column)
            for s in SENSORS
            for column in ("rank", "event_time")
        ),
    )
    runs = [build_run_record(sensor) for sensor in SENSORS]
    ends_candidate_run = F.greatest(*(run["is_wanted"] for run in runs))
    return (
        with_run_starts.filter(ends_candidate_run)
        .select("machine_id", "block", explode_records(runs))
        .filter("is_wanted")
    )


def interpolate_short_gaps(gold: DataFrame, max_minutes: int = 5) -> DataFrame:
    """Return each machine's per-minute means, linearly interpolating gaps of up to `max_minutes` missing minutes."""
    mean_columns = ("avg_temperature", "avg_vibration")
    machine_window = machine_minute_window()
    distance, step = F.col("distance"), F.col("step")
    with_next = gold.select(
        "*",
        (
            seconds_between("window_start", F.lead("window_start").over(machine_window))
            / SECONDS_PER_MINUTE
        )
        .cast("long")
        .alias("distance"),
        *(
            F.lead(column).over(machine_window).alias(f"next_{column}")
            for column in mean_columns
        ),
    )
    steps = F.sequence(
        F.lit(0),
        F.when(distance <= max_minutes + 1, distance - 1).otherwise(0).cast("int"),
    )

    def interpolate(column: str) -> Column:
        interpolated = (
            F.col(column) + (F.col(f"next_{column}") - F.col(column)) * step / distance
        )
        return F.when(step > 0, interpolated).otherwise(F.col(column)).alias(column)

    return with_next.withColumn("step", F.explode(steps)).select(
        "machine_id",
        shift_time("window_start", step * SECONDS_PER_MINUTE).alias("window_start"),
        *(interpolate(column) for column in mean_columns),
        F.when(step > 0, 0).otherwise(F.col("event_count")).alias("event_count"),
        (step > 0).alias("is_filled"),
    )
