"""Batch jobs for backfills, compaction, repairs and rollups. Run them between pipeline runs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import SECONDS_PER_MINUTE, floor_time, utc_date
from gaugeline.operators.fleet import activity_sketches
from gaugeline.operators.lateness import gold_corrections, has_closed
from gaugeline.operators.metrics import compute_hourly_metrics, compute_window_metrics
from gaugeline.operators.validation import valid_readings
from gaugeline.schemas import (
    BIGINT,
    BINARY,
    DOUBLE,
    GOLD,
    TIMESTAMP,
    MINUTE_KEY,
    TEXT,
    build_schema,
)
from gaugeline.session import default_settings
from gaugeline.sources.literals import create_literal_df
from gaugeline.sources.scratch import materialize, create_scratch_folder
from gaugeline.sources.storage import BALANCED_READ_SETTINGS, StoragePath
from gaugeline.sources.table import ALL_DATES, DateRange, Table, partition_by_date
from gaugeline.sources.workspace import Workspace
from gaugeline.streaming import drain, layers
from gaugeline.streaming.followers import drain_consumers
from gaugeline.streaming.receipts import receipts_table

MAINTENANCE_REPORT = build_schema(
    layer=TEXT,
    rows_before=BIGINT,
    files_before=BIGINT,
    rows_after=BIGINT,
    files_after=BIGINT,
)

HOURLY_METRICS = build_schema(
    machine_id=TEXT,
    hour_start=TIMESTAMP,
    active_minutes=BIGINT,
    overheating_minutes=BIGINT,
    event_count=BIGINT,
    error_count=BIGINT,
    avg_temperature=DOUBLE,
    max_temperature=DOUBLE,
    avg_vibration=DOUBLE,
)

ACTIVITY_SKETCHES = build_schema(
    site_id=BIGINT, hour_start=TIMESTAMP, event_count=BIGINT, sketch=BINARY
)


def backfill(workspace: Workspace, dates: DateRange = ALL_DATES) -> None:
    """Rebuild silver and gold from bronze for the UTC event `dates`, using the workspace's current settings.

    The job is idempotent, includes late readings and open windows, and does not modify other dates. All downstream
    streams are drained first; monitors keep their results from the previous rules. Raises ValueError for dates with
    expired readings, because the rebuild would remove those readings from gold.
    """
    if workspace.silver.totals()["rows"] and not workspace.bronze.totals()["rows"]:
        raise ValueError(
            f"there is no bronze at {workspace.bronze.path}, so a rebuild would empty silver and gold"
        )
    if (
        not layers.expired_minutes_table(workspace)
        .read(dates.covers(utc_date("window_start")))
        .isEmpty()
    ):
        raise ValueError(
            "readings of these dates have expired, so a rebuild would take them out of gold"
        )
    drain_consumers(workspace)
    layers.mark_open_windows_stale(workspace)
    silver = workspace.clean_readings
    settings = workspace.settings
    silver.rewrite_dates(
        valid_readings(
            workspace.readings.read_dates(dates), settings.rules, ["landed_at"]
        ),
        dates,
    )
    layers.mark_open_windows_stale(workspace)
    eligible_df = silver.read_dates(dates).filter(
        layers.is_within_max_clock_skew(workspace)
    )
    workspace.gold.rewrite_dates(
        compute_window_metrics(eligible_df, settings.overheat_limit), dates
    )


def merge_small_files(workspace: Workspace, dates: DateRange = ALL_DATES) -> DataFrame:
    """Compact files via `maintain_layers` without expiring rows. Run daily, as every pipeline run adds small files."""
    return maintain_layers(workspace, None, dates)


def maintain_layers(
    workspace: Workspace, landed_before: datetime | None, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Expire bronze and silver rows ingested before `landed_before`, and compact the layer and receipt tables.

    Gold retains its history, open windows and watermark. All downstream streams are drained first. An interrupted job
    loses no unexpired rows and is safe to retry. Returns each layer's row and file counts before and after
    maintenance.
    """
    drain_consumers(workspace)
    is_expired = F.col("landed_at") < landed_before if landed_before else False
    tables = {
        "bronze": workspace.readings,
        "silver": workspace.clean_readings,
        "gold": workspace.gold,
    }
    report = []
    with default_settings(workspace.spark, BALANCED_READ_SETTINGS):
        if landed_before:
            expired_df = workspace.clean_readings.read_dates(dates).filter(is_expired)
            windows_df = expired_df.select(
                floor_time("event_time", SECONDS_PER_MINUTE).alias("window_start")
            ).distinct()
            layers.expired_minutes_table(workspace).insert_unseen(windows_df)
        receipts_table(workspace).repack(dates)
        for layer, table in tables.items():
            before = {
                "rows_before": table.totals()["rows"],
                "files_before": table.count_files(),
            }
            table.repack(dates, False if layer == "gold" else is_expired)
            after = {
                "rows_after": table.totals()["rows"],
                "files_after": table.count_files(),
            }
            report.append({"layer": layer, **before, **after})
    return create_literal_df(workspace.spark, report, MAINTENANCE_REPORT)


def restart_gold(
    workspace: Workspace, max_clock_skew: int = 2 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Rebuild gold from silver with a new checkpoint, and return the readings excluded for clock skew.

    Useful when a far-future timestamp has advanced the watermark past every window. From now on, gold ignores readings
    whose event time is more than `max_clock_skew` seconds after `landed_at`. A new stream processes all of silver in
    one run and replaces the old stream only after its closed windows have overwritten gold, so an interrupted restart
    is safe to retry. Gold rows whose readings have expired are retained. No other table is modified.
    """
    new_stream = workspace.successor("gold")
    staging_path = create_scratch_folder(workspace.spark, "gold")
    layers.set_max_clock_skew(workspace, new_stream, max_clock_skew)
    is_eligible = layers.is_within_max_clock_skew(workspace, new_stream)
    staging_table = Table(StoragePath(workspace.spark, staging_path), GOLD)
    eligible_df = workspace.follow(workspace.clean_readings, new_stream).filter(
        is_eligible
    )
    minute_metrics_df = layers.aggregate_watermarked_minutes(
        workspace, new_stream, eligible_df
    )
    drain.write_foreach_batch(
        minute_metrics_df,
        lambda batch_df, _: staging_table.append(batch_df),
        workspace.checkpoint(new_stream),
    )

    history_df = workspace.gold.read().join(
        layers.expired_minutes_table(workspace).read(), "window_start", "left_semi"
    )
    with default_settings(workspace.spark, BALANCED_READ_SETTINGS):
        history_df = materialize(history_df, "gold-history")
        rebuilt_df = staging_table.read().join(
            history_df, list(MINUTE_KEY), "left_anti"
        )
        workspace.gold.rewrite_dates(rebuilt_df.unionByName(history_df), ALL_DATES)
    workspace.adopt(new_stream)
    layers.stream_gold(workspace)
    return workspace.clean_readings.read(~is_eligible)


def repair_gold(workspace: Workspace, dates: DateRange = ALL_DATES) -> DataFrame:
    """Reconcile gold's closed windows with silver, mainly to merge in late readings, and return the changed rows.

    Skips open windows, which the stream still manages, and windows with expired readings, which cannot be verified.
    Only hours that contain a change are rewritten.
    """
    watermark = drain.read_watermark(workspace.checkpoint("gold"))
    eligible_df = workspace.clean_readings.read_dates(dates).filter(
        layers.is_within_max_clock_skew(workspace)
    )
    diff_df = gold_corrections(
        eligible_df.filter(has_closed("event_time", watermark)),
        workspace.gold.read_dates(dates).filter(has_closed("window_start", watermark)),
        workspace.settings.overheat_limit,
    )
    unexpired_df = diff_df.join(
        layers.expired_minutes_table(workspace).read(), "window_start", "left_anti"
    )
    corrections_df = materialize(
        unexpired_df.select(*diff_df.columns), "gold-corrections"
    )
    workspace.gold.upsert(corrections_df, withdrawn=F.col("change_type") == "removed")
    return corrections_df


def roll_up_hourly_metrics(
    workspace: Workspace, dates: DateRange = ALL_DATES, gold: DataFrame | None = None
) -> Table:
    """Overwrite the hourly table for `dates` from the minute metrics in `gold` (default: the workspace's gold)."""
    hourly_table = workspace.table(
        "hourly_machine_metrics", HOURLY_METRICS, partition_by_date("hour_start")
    )
    minute_metrics_df = workspace.gold.read_dates(dates) if gold is None else gold
    hourly_table.rewrite_dates(compute_hourly_metrics(minute_metrics_df), dates)
    return hourly_table


def write_activity_sketches(
    workspace: Workspace,
    machines_df: DataFrame,
    dates: DateRange = ALL_DATES,
    clean: DataFrame | None = None,
) -> Table:
    """Overwrite the per-site, per-hour sketches of active machines for `dates` from `clean` (default: silver)."""
    sketches_table = workspace.table(
        "activity_sketches", ACTIVITY_SKETCHES, partition_by_date("hour_start")
    )
    readings_df = workspace.silver.read_dates(dates) if clean is None else clean
    sketches_table.rewrite_dates(activity_sketches(readings_df, machines_df), dates)
    return sketches_table
