"""Time to a machine's next breakdown, estimated with a piecewise-constant hazard model.

Sensors are only predictive a few minutes ahead, so the first `WARNING_MINUTES` use the risk predicted from the
machine's current condition. After that, the hazard is its baseline stop rate, estimated from its own repair history
and that of machines of the same model.
"""

import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    floor_time,
    seconds_between,
)
from gaugeline.models.features import build_minute_features
from gaugeline.models.risk import train_risk_model, with_breakdown_label, with_risk
from gaugeline.operators.breakdowns import WARNING_MINUTES
from gaugeline.operators.lateness import has_wrong_clock
from gaugeline.operators.shaping import union_by_name
from gaugeline.sources.scratch import materialize

_WARNING_HOURS = WARNING_MINUTES / 60


def estimate_remaining_life(
    clean: DataFrame,
    breakdowns: DataFrame,
    machines: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Estimate time to the next stop for each machine in any input, from `as_of` (default: the latest arrival).

    `median_hours` is the median time to the next stop, and `early_hours` and `late_hours` bound the 80% prediction
    interval. `condition_risk` is null for a machine with no recent readings, whose estimate then uses only repair
    history. Events at or after `as_of` are excluded. `clean` must include `landed_at`: readings whose event time is
    far from their arrival time are dropped, so that a machine's clock skew cannot shift the reference time.
    """
    start, end = _get_observation_period(clean, breakdowns)
    cutoff = as_of or end
    clean = clean.filter(~has_wrong_clock() & (F.col("event_time") < cutoff))
    breakdowns = breakdowns.filter(F.col("started_at") < cutoff)
    labelled = materialize(
        with_breakdown_label(build_minute_features(clean), breakdowns),
        "labelled-minutes",
    )
    # Deduplicate tickets by machine and minute, since they describe the same stop.
    stops = (
        breakdowns.select(
            "machine_id", floor_time("started_at", SECONDS_PER_MINUTE).alias("stop")
        )
        .dropna()
        .distinct()
    )

    recent_minutes = labelled.filter(
        seconds_between("window_start", F.lit(cutoff))
        <= WARNING_MINUTES * SECONDS_PER_MINUTE
    )
    latest_risk = (
        with_risk(recent_minutes, train_risk_model(labelled, cutoff))
        .groupBy("machine_id")
        .agg(F.max_by("risk", "window_start").alias("condition_risk"))
    )
    histories = (
        union_by_name(
            [stops, labelled.select("machine_id"), machines.select("machine_id")]
        )
        .groupBy("machine_id")
        .agg(F.count("stop").alias("past_stops"), F.max("stop").alias("last_stop"))
        .join(machines.select("machine_id", "model"), "machine_id", "left")
    )
    stop_rates = _with_stop_rate(
        materialize(histories, "histories"),
        max((cutoff - start).total_seconds(), SECONDS_PER_MINUTE) / SECONDS_PER_HOUR,
    )
    return stop_rates.join(latest_risk, "machine_id", "left").select(
        "machine_id",
        "model",
        F.lit(cutoff).alias("as_of"),
        "past_stops",
        "last_stop",
        "stops_per_hour",
        "condition_risk",
        _failure_time_quantile(0.1).alias("early_hours"),
        _failure_time_quantile(0.5).alias("median_hours"),
        _failure_time_quantile(0.9).alias("late_hours"),
        (
            -F.expm1(-_early_hazard() - F.col("stops_per_hour") * (1 - _WARNING_HOURS))
        ).alias("risk_next_hour"),
    )


def _get_observation_period(
    clean: DataFrame, breakdowns: DataFrame
) -> tuple[datetime, datetime]:
    """Return the minute-aligned period from the first stop to the last arrival (or last stop, if no readings exist)."""
    stops = breakdowns.dropna(subset="machine_id").select(
        floor_time("started_at", SECONDS_PER_MINUTE).alias("stop")
    )
    arrivals = clean.select(
        floor_time(F.coalesce("landed_at", "event_time"), SECONDS_PER_MINUTE).alias(
            "arrival"
        )
    )
    end_seconds = (
        F.unix_seconds(F.coalesce(F.max("arrival"), F.max("stop"))) + SECONDS_PER_MINUTE
    )
    period = union_by_name([stops, arrivals]).agg(
        F.coalesce(F.unix_seconds(F.min("stop")), end_seconds), end_seconds
    )
    start, end = (
        datetime.fromtimestamp(seconds or 0, UTC) for seconds in period.first()
    )
    return start, end


def _with_stop_rate(histories: DataFrame, observed_hours: float) -> DataFrame:
    """Add `stops_per_hour`, from a credibility-weighted average of the machine's stop count and its model's mean.

    Poisson counts have a variance equal to their mean. Only overdispersion reflects real differences between machines,
    so its fraction of the variance is the weight given to the machine's own count. A pseudocount of 0.5 is added per
    machine model, so that a model with no recorded stops does not get a zero rate.
    """
    peer_stats = histories.groupBy(F.col("model").alias("peer_model")).agg(
        ((F.sum("past_stops") + 0.5) / F.count("*")).alias("mean"),
        F.var_samp("past_stops").alias("variance"),
    )
    credibility = F.greatest(1 - F.try_divide("mean", "variance"), F.lit(0.0))
    expected_stops = credibility * F.col("past_stops") + (1 - credibility) * F.col(
        "mean"
    )
    joined = histories.join(peer_stats, F.col("model").eqNullSafe(F.col("peer_model")))
    return joined.select(
        *histories.columns, (expected_stops / observed_hours).alias("stops_per_hour")
    )


def _early_hazard() -> Column:
    """Return the cumulative hazard over the first `WARNING_MINUTES`. Risk is kept just below 1 to avoid log(0)."""
    condition_hazard = -F.log1p(-F.col("condition_risk") * (1 - 1e-12))
    return F.coalesce(condition_hazard, F.col("stops_per_hour") * _WARNING_HOURS)


def _failure_time_quantile(probability: float) -> Column:
    """Return the hours until the cumulative failure probability reaches `probability`."""
    target_hazard = -math.log1p(-probability)
    early_hazard = _early_hazard()
    tail_quantile = _WARNING_HOURS + (target_hazard - early_hazard) / F.col(
        "stops_per_hour"
    )
    return F.when(
        early_hazard >= target_hazard, _WARNING_HOURS * target_hazard / early_hazard
    ).otherwise(tail_quantile)
