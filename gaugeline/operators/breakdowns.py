"""Downtime metrics from maintenance tickets, and analysis of the sensor readings that precede breakdowns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import total
from gaugeline.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_time,
    micros_between,
    seconds_between,
    shift_time,
)
from gaugeline.operators.metrics import consecutive_minutes_key
from gaugeline.operators.ordered import asof_join, with_preceding_aggregate
from gaugeline.operators.shaping import explode_records, union_by_name
from gaugeline.schemas import MINUTE_KEY, SILVER
from gaugeline.sources.scratch import materialize

WARNING_MINUTES = 10


def deduplicate_tickets(breakdowns: DataFrame, *columns: str) -> DataFrame:
    """Return the id, machine, start time and `columns` of each unique ticket.

    Rows with the same id are exact duplicates, so `distinct` is sufficient.
    """
    return breakdowns.select(
        "breakdown_id", "machine_id", "started_at", *columns
    ).distinct()


def join_last_reading(breakdowns: DataFrame, clean: DataFrame) -> DataFrame:
    """As-of join each ticket to its machine's last reading before the stop, however old, and add the reading's age."""
    readings = clean.select(
        "machine_id", "event_time", "temperature", "vibration", "status"
    )
    matched = asof_join(
        deduplicate_tickets(breakdowns),
        readings,
        key="machine_id",
        probe_time="started_at",
        time="event_time",
    )
    return matched.withColumn(
        "age_seconds", seconds_between("event_time", "started_at")
    )


def with_lookback_minutes(tickets: DataFrame, minutes: int) -> DataFrame:
    """Explode each ticket into one row per clock `minute` that overlaps the `minutes` before its start."""
    offset = F.explode(F.sequence(F.lit(0), F.lit(minutes)))
    minute = floor_time(
        shift_time("started_at", F.col("back") * -SECONDS_PER_MINUTE),
        SECONDS_PER_MINUTE,
    )
    return tickets.withColumn("back", offset).select(
        *tickets.columns, minute.alias("minute")
    )


def join_readings_before_stops(
    tickets: DataFrame, clean: DataFrame, minutes: int
) -> DataFrame:
    """Join each ticket to its machine's readings from the `minutes` before the stop.

    Including the minute in the join key avoids pairing a high-volume machine's tickets with all of its readings.
    """
    event_time = F.col("event_time")
    start = F.col("started_at")
    joined = with_lookback_minutes(tickets, minutes).join(
        clean.withColumn("minute", floor_time(event_time, SECONDS_PER_MINUTE)),
        ["machine_id", "minute"],
    )
    in_range = (event_time >= shift_time(start, -minutes * SECONDS_PER_MINUTE)) & (
        event_time < start
    )
    return joined.filter(in_range).select("breakdown_id", start, *SILVER.names)


def find_minutes_before_stops(
    breakdowns: DataFrame, horizon: int = WARNING_MINUTES
) -> DataFrame:
    """Return the machine-minutes that end within `horizon` minutes before a stop.

    `stops` lists the start minutes of those stops, each with its count of `tickets`, so it has at most `horizon`
    entries. Enumerating the minutes turns a range join into an equi-join.
    """
    stops = (
        deduplicate_tickets(breakdowns.filter(F.col("machine_id").isNotNull()))
        .groupBy(
            "machine_id",
            floor_time("started_at", SECONDS_PER_MINUTE).alias("stop_minute"),
        )
        .agg(F.count("*").alias("tickets"))
    )
    return (
        stops.withColumn("lead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .groupBy(
            "machine_id",
            shift_time("stop_minute", F.col("lead") * -SECONDS_PER_MINUTE).alias(
                "window_start"
            ),
        )
        .agg(F.collect_list(F.struct("stop_minute", "tickets")).alias("stops"))
    )


def backtest_thresholds(
    gold: DataFrame,
    breakdowns: DataFrame,
    thresholds: Sequence[int] = (70, 75, 80, 85, 90, 95),
    horizon: int = WARNING_MINUTES,
) -> DataFrame:
    """Compute each peak temperature threshold's precision and recall in predicting a stop within `horizon` minutes."""
    peak = F.col("max_temperature")
    joined = gold.join(
        find_minutes_before_stops(breakdowns, horizon), list(MINUTE_KEY), "left"
    ).select("machine_id", peak, F.posexplode_outer("stops").alias("stop_no", "stop"))
    # Count a minute that precedes several stops only under the first. Minutes with no stop group under a null stop.
    is_first_stop = F.coalesce("stop_no", F.lit(0)) == 0
    stops = joined.groupBy("machine_id", "stop").agg(
        F.max(peak).alias("max_temperature"),
        *(
            F.count_if(is_first_stop & (peak > threshold)).alias(f"alerts_{i}")
            for i, threshold in enumerate(thresholds)
        ),
    )

    def build_metrics(threshold: int, alerts: Column) -> dict[str, Column | int]:
        tickets = F.col("stop.tickets")
        true_alerts = total(F.when(tickets.isNotNull(), alerts))
        detected = total(F.when(peak > threshold, tickets))
        return {
            "threshold": threshold,
            "alert_minutes": total(alerts),
            "true_alerts": true_alerts,
            "watched_breakdowns": total(tickets),
            "caught_breakdowns": detected,
            "alert_precision": F.try_divide(true_alerts, total(alerts)),
            "alert_recall": F.try_divide(detected, total(tickets)),
        }

    return stops.select(
        explode_records(
            build_metrics(threshold, F.col(f"alerts_{i}"))
            for i, threshold in enumerate(thresholds)
        )
    )


def find_unticketed_stops(
    gold: DataFrame, breakdowns: DataFrame, min_minutes: int = 2, lead_minutes: int = 5
) -> DataFrame:
    """Find stops that have no ticket and are therefore missing from downtime metrics and risk labels.

    A stop is at least `min_minutes` consecutive minutes containing only errors. A ticket covers it if the ticket
    starts during the stop or up to `lead_minutes` before it, or starts earlier and ends after the stop begins.
    """
    stops = (
        gold.filter(F.col("error_count") == F.col("event_count"))
        .withColumn("run", consecutive_minutes_key())
        .groupBy("machine_id", "run")
        .agg(
            F.min("window_start").alias("stop_start"),
            F.max("window_end").alias("stop_end"),
            F.count("*").alias("duration_minutes"),
            F.sum("error_count").alias("error_count"),
        )
        .filter(F.col("duration_minutes") >= min_minutes)
        .drop("run")
    )
    # The latest stop start time that a ticket covers, in epoch microseconds.
    coverage_end = F.greatest(
        F.unix_micros("started_at")
        + lead_minutes * SECONDS_PER_MINUTE * MICROS_PER_SECOND,
        F.unix_micros("ended_at") - 1,
    )
    tickets = breakdowns.select(
        "machine_id", F.col("started_at").alias("at"), coverage_end.alias("reach")
    )
    timeline = union_by_name(
        [
            stops.withColumn("at", F.col("stop_end")),
            tickets.filter(F.col("machine_id").isNotNull()),
        ]
    )
    with_coverage = with_preceding_aggregate(
        materialize(timeline, "standstills"),
        "covered",
        F.max,
        F.col("reach"),
        key="machine_id",
        block=floor_time("at", SECONDS_PER_HOUR),
        order=["at", "reach"],
    )
    is_covered = (F.col("covered") >= F.unix_micros("stop_start")).eqNullSafe(True)
    return with_coverage.filter(F.col("stop_start").isNotNull() & ~is_covered).select(
        *stops.columns
    )


def machine_downtime(breakdowns: DataFrame) -> DataFrame:
    """Compute outage count, downtime, MTTR and MTBF per machine from its closed tickets.

    Overlapping or adjacent tickets are merged into one outage. A ticket starts a new outage if it begins after all
    earlier tickets have ended, and only the part after their end adds to the downtime.
    """
    start = F.col("started_at")
    end = F.col("ended_at")
    covered_until = F.col("covered_until")
    closed_tickets = deduplicate_tickets(
        breakdowns.filter(F.col("machine_id").isNotNull() & (end > start)), "ended_at"
    )
    with_coverage = with_preceding_aggregate(
        closed_tickets,
        "covered_until",
        F.max,
        end,
        key="machine_id",
        block=floor_time(start, SECONDS_PER_HOUR),
        order=["started_at"],
    )
    machine_totals = with_coverage.groupBy("machine_id").agg(
        F.count("*").alias("tickets"),
        F.count_if(covered_until.isNull() | (start > covered_until)).alias("outages"),
        F.sum(
            micros_between(
                F.greatest(start, covered_until), F.greatest(end, covered_until)
            )
        ).alias("down"),
        micros_between(F.min(start), F.max(end)).alias("span"),
    )
    outages = F.col("outages")
    downtime_micros = F.col("down")
    return machine_totals.select(
        "machine_id",
        "tickets",
        outages,
        (downtime_micros / MICROS_PER_SECOND).alias("downtime_seconds"),
        (downtime_micros / MICROS_PER_SECOND / outages).alias("mean_repair_seconds"),
        F.try_divide(
            (F.col("span") - downtime_micros) / MICROS_PER_SECOND, outages - 1
        ).alias("mean_between_seconds"),
    )
