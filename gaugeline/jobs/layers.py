"""Single-layer jobs, with validation checks and summary metrics for manual runs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugeline.operators.metrics import filter_error_windows, filter_overheating_windows
from gaugeline.sources.workspace import Workspace
from gaugeline.streaming.drain import StreamProgress
from gaugeline.streaming.layers import stream_bronze, stream_gold, stream_silver


@dataclass(frozen=True)
class BronzeReport:
    progress: StreamProgress
    bronze_rows: int


@dataclass(frozen=True)
class SilverReport:
    progress: StreamProgress
    bronze_rows: int
    silver_rows: int
    removed_rows: int


@dataclass(frozen=True)
class GoldReport:
    progress: StreamProgress
    gold_rows: int
    overheating: DataFrame
    with_errors: DataFrame


def run_bronze(workspace: Workspace, raw: DataFrame | None = None) -> BronzeReport:
    """Ingest the data that has landed since the last run into bronze."""
    return BronzeReport(
        stream_bronze(workspace, raw), workspace.bronze.totals()["rows"]
    )


def run_silver(workspace: Workspace, raw: DataFrame | None = None) -> SilverReport:
    """Clean new bronze rows, then validate all of silver using its table statistics. Raise on nulls or corrupt rows."""
    progress = stream_silver(workspace, raw)
    silver_stats = workspace.silver.totals()
    bronze_count = workspace.bronze.totals()["rows"]
    silver_count = silver_stats["rows"]
    check_results = {
        name: silver_stats[name]
        for name in (*workspace.silver.figures.counts, "unknown_status")
    }
    check_results["too_hot"] = (
        silver_stats["hottest"] is not None
        and silver_stats["hottest"] > workspace.settings.rules.temperature[1]
    )
    if violations := {name: value for name, value in check_results.items() if value}:
        raise ValueError(f"silver holds invalid readings: {violations}")
    return SilverReport(
        progress, bronze_count, silver_count, bronze_count - silver_count
    )


def run_gold(workspace: Workspace, clean: DataFrame | None = None) -> GoldReport:
    """Finalize the one-minute windows closed by new silver rows, and list the gold windows with overheating or errors."""
    progress = stream_gold(workspace, clean)
    sorted_df = workspace.gold.read().orderBy("window_start", "machine_id")
    return GoldReport(
        progress,
        workspace.gold.totals()["rows"],
        filter_overheating_windows(sorted_df),
        filter_error_windows(sorted_df),
    )
