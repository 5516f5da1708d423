"""Layer health metrics: row counts, freshness and validation rejections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import rounded_percent, total
from gaugeline.functions.times import SECONDS_PER_MINUTE, shift_time
from gaugeline.operators.metrics import group_by_machine_minute
from gaugeline.operators.shaping import combine_summaries
from gaugeline.operators.validation import is_valid, valid_readings, with_event_time
from gaugeline.settings import DEFAULT_RULES, Rules
from gaugeline.sources.workspace import Workspace

HEALTH_COLUMNS = (
    "bronze_rows",
    "silver_rows",
    "gold_window_rows",
    "rejected_rows",
    "quality_rate_pct",
    "last_bronze_timestamp",
    "last_silver_event_time",
    "last_gold_window_end",
)


def compute_quality_rate(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row of total, valid and rejected counts from a single scan. The rate is null for empty input."""
    counts = with_event_time(raw).agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(is_valid(rules)).alias("silver_rows"),
    )
    return _with_rejection_metrics(counts)


def layer_health(
    raw: DataFrame, clean: DataFrame, gold: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Return one row of health metrics for the stored layers, even if empty, with `last_run` if a run log is given.

    Bronze timestamps are compared as strings. Rows not yet processed into silver count as rejected.
    """
    silver_stats = clean.agg(
        F.count("*").alias("silver_rows"),
        F.max("event_time").alias("last_silver_event_time"),
    )
    gold_stats = gold.agg(
        F.count("*").alias("gold_window_rows"),
        F.max("window_end").alias("last_gold_window_end"),
    )
    return _build_health_row(raw, [silver_stats, gold_stats], runs)


def compute_health_from_raw(
    raw: DataFrame, runs: DataFrame | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the `layer_health` row as if silver and gold were rebuilt from `raw`, validating it only once."""
    minute_stats = group_by_machine_minute(valid_readings(raw, rules)).agg(
        F.count("*").alias("rows"), F.max("event_time").alias("last")
    )
    layer_stats = minute_stats.agg(
        total("rows").alias("silver_rows"),
        F.max("last").alias("last_silver_event_time"),
        F.count("*").alias("gold_window_rows"),
        shift_time(F.max("window_start"), SECONDS_PER_MINUTE).alias(
            "last_gold_window_end"
        ),
    )
    return _build_health_row(raw, [layer_stats], runs)


def get_health_from_totals(workspace: Workspace) -> DataFrame:
    """Return the `layer_health` row from totals recorded at write time, without reading any data files."""
    bronze, silver, gold = (
        table.totals() for table in (workspace.bronze, workspace.silver, workspace.gold)
    )
    metric_columns = {
        "bronze_rows": F.lit(bronze["rows"]).cast("long"),
        "silver_rows": F.lit(silver["rows"]).cast("long"),
        "gold_window_rows": F.lit(gold["rows"]).cast("long"),
        "last_bronze_timestamp": F.lit(bronze["newest"]).cast("string"),
        "last_silver_event_time": F.timestamp_micros(
            F.lit(silver["newest"]).cast("long")
        ),
        "last_gold_window_end": F.timestamp_micros(F.lit(gold["newest"]).cast("long")),
    }
    return _with_rejection_metrics(
        workspace.spark.range(1, numPartitions=1).withColumns(metric_columns)
    ).select(*HEALTH_COLUMNS)


def _build_health_row(
    raw: DataFrame, layer_stats: list[DataFrame], runs: DataFrame | None
) -> DataFrame:
    layer_stats = [
        raw.agg(
            F.count("*").alias("bronze_rows"),
            F.max("timestamp").alias("last_bronze_timestamp"),
        ),
        *layer_stats,
    ]
    if runs is None:
        return _with_rejection_metrics(combine_summaries(*layer_stats)).select(
            *HEALTH_COLUMNS
        )
    last_run = runs.agg(F.max("run_timestamp").alias("last_run"))
    return _with_rejection_metrics(combine_summaries(*layer_stats, last_run)).select(
        *HEALTH_COLUMNS, "last_run"
    )


def _with_rejection_metrics(counts: DataFrame) -> DataFrame:
    bronze_rows = F.col("bronze_rows")
    silver_rows = F.col("silver_rows")
    return counts.withColumns(
        {
            "rejected_rows": bronze_rows - silver_rows,
            "quality_rate_pct": rounded_percent(silver_rows, bronze_rows),
        }
    )
