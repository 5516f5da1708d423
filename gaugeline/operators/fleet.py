"""Fleet-level aggregations by line, site and model.

The machines table grows with the fleet, so Spark decides whether to broadcast it based on its size. It is joined
after per-machine aggregation so that high-volume machines do not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.numbers import exceeds_with_tolerance
from gaugeline.functions.times import SECONDS_PER_HOUR, floor_time
from gaugeline.operators.metrics import weighted_mean
from gaugeline.operators.ordered import (
    percentile_rank,
    compute_order_statistics,
    with_banded_median,
    with_median,
)
from gaugeline.operators.shaping import count_duplicates, explode_records
from gaugeline.schemas import MINUTE_KEY, SENSORS
from gaugeline.sources.scratch import materialize

# 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14


def join_machine_attribute(
    df: DataFrame, machines: DataFrame, attribute: str
) -> DataFrame:
    """Join `attribute` from the machines table onto `df`, dropping machines for which it is missing or null."""
    return df.join(
        machines.select("machine_id", attribute).filter(F.col(attribute).isNotNull()),
        "machine_id",
    )


def fleet_rollup(hourly: DataFrame, machines: DataFrame) -> DataFrame:
    """Roll up hourly machine metrics to line, site and fleet level. An unknown site or line forms its own group."""
    scope = (
        F.when(F.grouping("site_id") == 1, "fleet")
        .when(F.grouping("line_id") == 1, "site")
        .otherwise("line")
    )
    keys = ["hour_start", "site_id", "line_id"]
    totals = (
        hourly.join(machines, "machine_id", "left")
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            scope.alias("scope"),
            F.count("*").alias("active_machines"),
            F.sum("event_count").alias("event_count"),
            F.sum("error_count").alias("error_count"),
            weighted_mean("avg_temperature"),
            F.max("max_temperature").alias("max_temperature"),
            F.sum("overheating_minutes").alias("overheating_minutes"),
        )
    )
    return totals.select(
        "hour_start",
        "scope",
        *(c for c in totals.columns if c not in ("hour_start", "scope")),
    )


def hottest_machines(
    hourly: DataFrame, machines: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top `count` machines per site and hour, ranked by overheating minutes and then peak temperature."""
    rank_window = Window.partitionBy("site_id", "hour_start").orderBy(
        F.desc("overheating_minutes"), F.desc("max_temperature"), "machine_id"
    )
    ranked = join_machine_attribute(hourly, machines, "site_id").withColumn(
        "position", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("position") <= count).select(
        "site_id",
        "hour_start",
        "position",
        "machine_id",
        "overheating_minutes",
        "max_temperature",
    )


def find_line_temperature_outliers(
    gold: DataFrame,
    machines: DataFrame,
    threshold: float = 15.0,
    min_machines: int = 3,
    max_sorted: int = 100_000,
) -> DataFrame:
    """Find minutes in which a machine's mean temperature exceeded its line's median by more than `threshold` degrees.

    Each (line, minute) group is sorted in a single task, unless any line has more than `max_sorted` machines.
    """
    line_minutes = join_machine_attribute(gold, machines, "line_id").select(
        *MINUTE_KEY, "line_id", "avg_temperature"
    )
    add_median = with_median
    if (
        machines.groupBy("line_id")
        .agg(F.count("line_id").alias("size"))
        .filter(F.col("size") > max_sorted)
        .head()
    ):
        line_minutes = materialize(line_minutes, "line-minutes")
        add_median = with_banded_median
    with_excess = add_median(
        line_minutes,
        "avg_temperature",
        ["window_start", "line_id"],
        median="line_median",
        size="line_machines",
    ).withColumn("excess", F.col("avg_temperature") - F.col("line_median"))
    return with_excess.filter(
        (F.col("line_machines") >= min_machines)
        & exceeds_with_tolerance(F.col("excess"), threshold)
    )


def activity_sketches(clean: DataFrame, machines: DataFrame) -> DataFrame:
    """Return the reading count and a HyperLogLog `sketch` of the reporting machines per site and hour."""
    hourly_counts = clean.groupBy(
        "machine_id", floor_time("event_time", SECONDS_PER_HOUR).alias("hour_start")
    ).count()
    # Hash the id first: sketches ignore the empty string, which is a valid id.
    return (
        join_machine_attribute(hourly_counts, machines, "site_id")
        .groupBy("site_id", "hour_start")
        .agg(
            F.sum("count").alias("event_count"),
            F.hll_sketch_agg(F.xxhash64("machine_id"), _SKETCH_BITS).alias("sketch"),
        )
    )


def aggregate_activity_sketches(sketches: DataFrame) -> DataFrame:
    """Cube reading counts and approximate distinct machine counts by site and hour. A null key means all values."""
    totals = sketches.cube("site_id", "hour_start").agg(
        F.sum("event_count").alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_machines"),
    )
    return totals.filter(F.col("event_count").isNotNull())


def compute_sensor_quantiles(
    clean: DataFrame,
    machines: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Return the observed value at each of `percentiles` per model and sensor.

    Sensor values have low cardinality, so they are counted per machine before any shuffle or join, and the quantiles
    of the merged counts are exact. This avoids skew from a high-volume machine or a dominant model.
    """
    value_counts = count_duplicates(
        clean.unpivot("machine_id", list(SENSORS), "sensor", "value")
    )
    by_model = value_counts.join(machines, "machine_id", "left").groupBy(
        F.struct("model", "sensor").alias("group"), "value"
    )
    histogram = materialize(by_model.agg(F.sum("copies").alias("copies")), "histogram")
    group_sizes = histogram.groupBy("group").agg(F.sum("copies").alias("reading_count"))
    quantiles = compute_order_statistics(
        histogram,
        ["group"],
        {f"p{percentile}": percentile_rank(percentile) for percentile in percentiles},
    )
    estimates = explode_records(
        {
            "percent": percentile,
            "reading_count": F.col("reading_count"),
            "estimate": F.col(f"p{percentile}"),
        }
        for percentile in percentiles
    )
    return group_sizes.join(quantiles, "group").select(
        "group.model", "group.sensor", estimates
    )
