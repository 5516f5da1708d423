"""Machine utilization and status transitions between running, idle and error."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_time,
    micros_between,
    shift_time,
)
from gaugeline.operators.ordered import with_lead_columns
from gaugeline.operators.shaping import explode_records
from gaugeline.settings import STATUSES

# When readings with the same timestamp conflict, the later status in this list takes precedence.
_STATUS_PRECEDENCE = ["idle", "running", "error"]


def compute_utilization(
    clean: DataFrame, max_gap_seconds: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Compute the seconds spent in each status, and the utilization, per machine and hour.

    A status lasts until the next reading, for at most `max_gap_seconds`.
    """
    intervals = _build_status_timeline(clean, max_gap_seconds).select(
        "machine_id",
        "level",
        "event_time",
        F.coalesce("next_event_time", shift_time("event_time", max_gap_seconds)).alias(
            "end"
        ),
        floor_time("event_time", SECONDS_PER_HOUR).alias("hour"),
    )
    next_hour = shift_time("hour", SECONDS_PER_HOUR)
    hourly_segments = explode_records(
        [
            {
                "hour_start": F.col("hour"),
                "held": micros_between("event_time", F.least("end", next_hour)),
            },
            {"hour_start": next_hour, "held": micros_between(next_hour, "end")},
        ]
    )
    micros_by_status = {
        status: F.sum(
            F.when(
                F.col("level") == _STATUS_PRECEDENCE.index(status), F.col("held")
            ).otherwise(0)
        )
        for status in STATUSES
    }
    return (
        intervals.select("machine_id", "level", hourly_segments)
        .filter(F.col("held") > 0)
        .groupBy("machine_id", "hour_start")
        .agg(
            *(
                (micros / MICROS_PER_SECOND).alias(f"{status}_seconds")
                for status, micros in micros_by_status.items()
            ),
            (micros_by_status["running"] / F.sum("held")).alias("utilization"),
        )
    )


def count_status_transitions(
    clean: DataFrame, machines: DataFrame, max_gap_seconds: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Count status transitions within `max_gap_seconds` per model, with probabilities. Unknown models form one group."""
    machine_transitions = (
        _build_status_timeline(clean, max_gap_seconds)
        .filter(F.col("next_level").isNotNull())
        .groupBy("machine_id", "level", "next_level")
        .count()
    )
    status_names = F.lit(_STATUS_PRECEDENCE)
    model_transitions = (
        machine_transitions.join(machines, "machine_id", "left")
        .groupBy(
            "model",
            status_names[F.col("level")].alias("from_status"),
            status_names[F.col("next_level")].alias("to_status"),
        )
        .agg(F.sum("count").alias("transitions"))
    )
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("model", "from_status")
    )
    return model_transitions.withColumn(
        "probability", F.col("transitions") / total_outgoing
    )


def _build_status_timeline(clean: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Return one row per machine and event time, with its status encoded as a precedence `level`.

    Each row also has the next event time and level, or nulls if that is more than `max_gap_seconds` later.
    """
    level = F.array_position(F.lit(_STATUS_PRECEDENCE), F.col("status")).cast("int") - 1
    status_levels = clean.groupBy("machine_id", "event_time").agg(
        F.max(level).alias("level")
    )
    return with_lead_columns(
        status_levels,
        ["event_time", "level"],
        key="machine_id",
        time="event_time",
        within=max_gap_seconds,
    )
