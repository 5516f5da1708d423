"""Read-only audit of a workspace's layers. Every metric is computed from the stored rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import total
from gaugeline.operators import explore
from gaugeline.operators.lateness import has_closed
from gaugeline.operators.metrics import filter_error_windows, filter_overheating_windows
from gaugeline.operators.shaping import (
    explode_records,
    combine_summaries,
    union_by_name,
)
from gaugeline.sources.workspace import Workspace
from gaugeline.streaming.drain import read_watermark
from gaugeline.streaming.layers import is_within_max_clock_skew
from gaugeline.streaming.receipts import receipts_table


@dataclass(frozen=True)
class LatestRecords:
    """The five latest records in each category."""

    raw_readings: DataFrame
    valid_readings: DataFrame
    overheating_minutes: DataFrame
    error_minutes: DataFrame


@dataclass(frozen=True)
class AuditReport:
    machines: DataFrame
    run_log_disagreements: DataFrame
    files_not_ingested: DataFrame
    latest: LatestRecords


def audit_workspace(workspace: Workspace) -> AuditReport:
    """Reconcile readings and the latest run log entry with the layers, and list rejected files and the latest records."""
    rejected_files_df = (
        receipts_table(workspace)
        .read(F.col("problem").isNotNull())
        .select("file_name", "landed_at", "problem")
    )
    return AuditReport(
        reconcile_readings(workspace),
        run_log_disagreements(workspace),
        rejected_files_df,
        get_latest_records(workspace),
    )


def reconcile_readings(workspace: Workspace) -> DataFrame:
    """Count each machine's rows per layer and its valid readings by status: aggregated in gold, pending or dropped.

    Readings excluded by a gold restart count as dropped. Open windows written to gold by a backfill are included in
    `gold_windows`, but their readings still count as pending.
    """
    watermark = read_watermark(workspace.checkpoint("gold"))
    one = F.lit(1)
    is_pending = ~has_closed("event_time", watermark) & is_within_max_clock_skew(
        workspace
    )
    finalized_count = F.when(
        has_closed("window_start", watermark), F.col("event_count")
    )
    # List downstream layers first, so that a concurrent run cannot make a layer appear larger than its source.
    layer_counts_df = union_by_name(
        [
            workspace.gold.read().select(
                "machine_id", one.alias("windows"), finalized_count.alias("counted")
            ),
            workspace.clean_readings.read().select(
                "machine_id", one.alias("valid"), is_pending.cast("int").alias("waits")
            ),
            workspace.bronze.read().select("machine_id", one.alias("raw")),
        ]
    )
    return layer_counts_df.groupBy("machine_id").agg(
        total("raw").alias("bronze_rows"),
        total("valid").alias("silver_rows"),
        (total("raw") - total("valid")).alias("rejected_rows"),
        total("windows").alias("gold_windows"),
        total("counted").alias("gold_readings"),
        total("waits").alias("waiting_readings"),
        (total("valid") - total("counted") - total("waits")).alias("dropped_readings"),
    )


def run_log_disagreements(workspace: Workspace) -> DataFrame:
    """Return the metrics whose total logged by the last run differs from the stored total. Empty if no run is logged."""
    layers = ("bronze", "silver", "gold")
    count_dfs = [
        workspace.layers[layer].read().agg(F.count("*").alias(layer))
        for layer in layers
    ]
    last_run_df = workspace.runs.read().agg(
        F.max_by(F.struct("*"), "run_timestamp").alias("run")
    )
    bronze_count, silver_count, gold_count = map(F.col, layers)
    stored_totals = {
        "bronze_rows_total": bronze_count,
        "silver_rows_total": silver_count,
        "rejected_rows_total": bronze_count - silver_count,
        "gold_windows_total": gold_count,
    }
    comparisons = (
        {"figure": name, "logged": F.col("run")[name], "stored": count}
        for name, count in stored_totals.items()
    )
    return (
        combine_summaries(*count_dfs, last_run_df)
        .select(explode_records(comparisons))
        .filter("logged != stored")
    )


def get_latest_records(workspace: Workspace) -> LatestRecords:
    """Return the latest records from each layer, scanning back only as far as needed to find five.

    Raw readings are ordered by their timestamp.
    """
    return LatestRecords(
        workspace.bronze.newest(
            lambda bronze_df: explore.get_latest_raw_readings(bronze_df, parsed=True)
        ),
        workspace.silver.newest(explore.latest_clean),
        workspace.gold.newest(
            lambda gold_df: explore.get_latest_windows(
                filter_overheating_windows(gold_df)
            )
        ),
        workspace.gold.newest(
            lambda gold_df: explore.get_latest_windows(filter_error_windows(gold_df))
        ),
    )
