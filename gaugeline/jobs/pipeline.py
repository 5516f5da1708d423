"""Pipeline entry points: manual runs that return a health summary, and scheduled runs that write to the run log.

Layers commit independently and share data only through storage. If a run stops midway, upstream layers are left
ahead and downstream layers catch up on the next run.
"""

import logging
import time
import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import rounded_percent
from gaugeline.operators.health import get_health_from_totals
from gaugeline.operators.lateness import has_closed
from gaugeline.schemas import RUNS
from gaugeline.sources.literals import create_literal_df
from gaugeline.sources.table import Table
from gaugeline.sources.workspace import Workspace
from gaugeline.streaming.drain import StreamProgress, read_watermark
from gaugeline.streaming.layers import stream_bronze, stream_gold, stream_silver
from gaugeline.streaming.receipts import close_run

log = logging.getLogger(__name__)

LayerListener = Callable[[str, StreamProgress], None]


def update_layers(
    workspace: Workspace,
    arrivals: DataFrame | None = None,
    on_layer_commit: LayerListener | None = None,
) -> dict[str, StreamProgress]:
    """Update bronze, silver and gold, in that order, and return each layer's progress.

    `arrivals` is a stream of files or raw readings to use instead of the landing folder. `on_layer_commit` is called
    as soon as each layer commits; if it raises, the run is aborted.
    """
    steps = {
        "bronze": lambda: stream_bronze(workspace, arrivals),
        "silver": lambda: stream_silver(workspace),
        "gold": lambda: stream_gold(workspace),
    }
    progress = {}
    for layer, step in steps.items():
        progress[layer] = step()
        log.info(
            "%s: %d rows added in %d ms",
            layer,
            progress[layer].output_rows,
            progress[layer].duration_ms,
        )
        if on_layer_commit:
            on_layer_commit(layer, progress[layer])
    return progress


def run_pipeline(workspace: Workspace, arrivals: DataFrame | None = None) -> DataFrame:
    """Update the layers and return one row with post-run health metrics and the number of rows added per layer."""
    progress = update_layers(workspace, arrivals)
    count_cols = {
        f"{layer}_added_this_run": F.lit(stats.output_rows).cast("long")
        for layer, stats in progress.items()
    }
    return (
        get_health_from_totals(workspace)
        .fillna({"quality_rate_pct": 0.0})
        .withColumns(count_cols)
    )


def run_cycle(
    workspace: Workspace,
    readings: DataFrame | None = None,
    run_id: str | None = None,
    on_layer_commit: LayerListener | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Run one scheduled cycle: write any `readings` to landing, update the layers, then log and return the run record.

    A failed run is logged as `failed` with its partial progress, and the exception is re-raised. A `run_id` that is
    already in the log is not recorded twice. `landing_files_added` is the number of new receipts, so it includes
    files from every writer. `on_layer_commit` and `arrivals` work as in `update_layers`.
    """
    started_at = datetime.now(UTC)
    timer_start = time.monotonic()
    rows_added = {"bronze": 0, "silver": 0, "gold": 0}

    def record_progress(layer: str, progress: StreamProgress) -> None:
        rows_added[layer] = progress.output_rows
        if on_layer_commit:
            on_layer_commit(layer, progress)

    def log_run(status: str) -> DataFrame:
        seconds = time.monotonic() - timer_start
        run_df = _build_run_record(
            workspace,
            run_id or str(uuid.uuid4()),
            started_at,
            rows_added,
            seconds,
            status,
        )
        if run_id:
            merge_runs(workspace.runs, run_df)
        else:
            workspace.runs.append(run_df)
        return run_df

    try:
        if readings is not None:
            workspace.landing.write(readings, workspace.settings.compress_landing)
        update_layers(workspace, arrivals, record_progress)
    except Exception:
        try:
            log_run("failed")
        except Exception:
            log.exception("the failed run could not be recorded")
        raise
    return log_run("success")


def merge_runs(run_log: Table, runs_df: DataFrame) -> int:
    """Deduplicate `runs_df`, insert the runs with new IDs and return their count. Creates the log if it is missing."""
    return run_log.insert_unseen(runs_df.select(*run_log.schema.names).distinct())


def update_and_get_late_rows(
    workspace: Workspace, raw_df: DataFrame | None = None
) -> DataFrame:
    """Update silver and gold, and return the new silver rows that gold dropped because their window had closed."""
    watermark = read_watermark(workspace.checkpoint("gold"))
    new_batch_ids = stream_silver(workspace, raw_df).batch_ids
    stream_gold(workspace)
    return workspace.silver.read(
        F.col("batch_id").isin(*new_batch_ids) & has_closed("event_time", watermark)
    )


def _build_run_record(
    workspace: Workspace,
    run_id: str,
    started_at: datetime,
    rows_added: Mapping[str, int],
    seconds: float,
    status: str,
) -> DataFrame:
    bronze_count, silver_count, gold_count = (
        workspace.layers[layer].totals()["rows"]
        for layer in ("bronze", "silver", "gold")
    )
    record = {
        "run_id": run_id,
        "run_timestamp": started_at,
        "landing_files_added": close_run(workspace),
        "bronze_rows_added": rows_added["bronze"],
        "silver_rows_added": rows_added["silver"],
        "gold_windows_added": rows_added["gold"],
        "bronze_rows_total": bronze_count,
        "silver_rows_total": silver_count,
        "gold_windows_total": gold_count,
        "rejected_rows_total": bronze_count - silver_count,
        "duration_seconds": round(seconds, 1),
        "status": status,
    }
    quality_rate = F.zeroifnull(
        rounded_percent(F.col("silver_rows_total"), F.col("bronze_rows_total"))
    )
    return create_literal_df(workspace.spark, [record], RUNS).withColumn(
        "quality_rate_pct", quality_rate
    )
