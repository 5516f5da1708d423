"""The seven dashboard datasets, each sorted in display order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import round_half_up
from gaugeline.functions.times import SECONDS_PER_MINUTE, floor_time, format_plain
from gaugeline.operators.metrics import alert_type
from gaugeline.operators.shaping import explode_records


def stage_flow(health: DataFrame, locations: Mapping[str, str]) -> DataFrame:
    """Unpivot the health row into the five pipeline stages. `locations` maps stage names to storage locations.

    Landing reuses the bronze metrics, because a file may hold any number of readings.
    """
    bronze_time = F.col("last_bronze_timestamp")
    silver_time = format_plain("last_silver_event_time")
    quality_rate_caption = F.concat(
        F.lit("Quality rate: "), F.col("quality_rate_pct").cast("string"), F.lit("%")
    )
    stages = [
        (
            "Landing",
            "bronze_rows",
            bronze_time,
            "Machines deliver their readings as JSON files",
        ),
        (
            "Bronze",
            "bronze_rows",
            bronze_time,
            "Every record is kept as it was received",
        ),
        (
            "Silver",
            "silver_rows",
            silver_time,
            "Readings that pass all six rules are typed and kept",
        ),
        (
            "Gold",
            "gold_window_rows",
            format_plain("last_gold_window_end"),
            "Each machine's minutes are summarised",
        ),
        ("Rejected", "rejected_rows", silver_time, quality_rate_caption),
    ]
    stage_rows = explode_records(
        {
            "sort_order": sort_order,
            "stage": stage,
            "location": locations.get(stage, "not stored"),
            "row_count": F.col(count_col),
            "last_updated": last_updated,
            "what_happens": caption,
        }
        for sort_order, (stage, count_col, last_updated, caption) in enumerate(
            stages, start=1
        )
    )
    return health.select(stage_rows).orderBy("sort_order")


def quality_funnel(health: DataFrame) -> DataFrame:
    """Unpivot the health row into raw, valid and rejected reading counts for a bar chart."""
    count_columns = {
        "Bronze (Raw)": "bronze_rows",
        "Silver (Valid)": "silver_rows",
        "Rejected": "rejected_rows",
    }
    stage_rows = explode_records(
        {"stage": stage, "event_count": F.col(count_col), "sort_order": sort_order}
        for sort_order, (stage, count_col) in enumerate(count_columns.items(), start=1)
    )
    return health.select(stage_rows).orderBy("sort_order")


def ingestion_activity(clean: DataFrame) -> DataFrame:
    """Count valid readings and distinct machines per minute of event time."""
    minutes = clean.groupBy(
        floor_time("event_time", SECONDS_PER_MINUTE).alias("minute")
    ).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("machine_id").alias("active_machines"),
    )
    return minutes.orderBy("minute")


def temperature_trend(gold: DataFrame) -> DataFrame:
    """Return the mean and max temperature per minute and machine, rounded to one decimal place."""
    trend = gold.select(
        "window_start", "machine_id", "avg_temperature", "max_temperature"
    )
    return _round_columns(
        trend.orderBy("window_start", "machine_id"),
        avg_temperature=1,
        max_temperature=1,
    )


def vibration_trend(gold: DataFrame) -> DataFrame:
    """Return the mean vibration per minute and machine, rounded to two decimal places."""
    trend = gold.select("window_start", "machine_id", "avg_vibration", "event_count")
    return _round_columns(trend.orderBy("window_start", "machine_id"), avg_vibration=2)


def health_alerts(gold: DataFrame) -> DataFrame:
    """Return the windows with overheating or errors, newest first."""
    alerts = gold.filter(F.col("is_overheating") | (F.col("error_count") > 0)).select(
        "machine_id",
        "window_start",
        "window_end",
        "max_temperature",
        "error_count",
        "is_overheating",
    )
    sorted_alerts = alerts.orderBy(F.desc("window_start"), "machine_id")
    return _round_columns(sorted_alerts, max_temperature=1).withColumn(
        "alert_type", alert_type()
    )


def run_history(runs: DataFrame) -> DataFrame:
    """Return the layer totals, quality rate and duration of every successful run, oldest first."""
    history = runs.filter(F.col("status") == "success").select(
        "run_timestamp",
        F.col("bronze_rows_total").alias("bronze"),
        F.col("silver_rows_total").alias("silver"),
        F.col("gold_windows_total").alias("gold"),
        "landing_files_added",
        "quality_rate_pct",
        "duration_seconds",
    )
    return history.orderBy("run_timestamp")


def _round_columns(sorted_rows: DataFrame, **decimal_places: int) -> DataFrame:
    """Round the given columns. Call this after sorting: a sort evaluates its input twice, once to sample range bounds."""
    return sorted_rows.withColumns(
        {
            column: round_half_up(column, places)
            for column, places in decimal_places.items()
        }
    )
