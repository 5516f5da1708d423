"""Emit one notification each time a machine's alert is raised, changes type or clears."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.metrics import NO_ALERT, alert_type, machine_minute_window
from gaugeline.schemas import TIMESTAMP, MINUTE_KEY, TEXT, build_schema
from gaugeline.sources.scratch import cached
from gaugeline.sources.table import SNAPSHOT_PARTITIONING, Table, partition_by_date
from gaugeline.sources.workspace import Workspace
from gaugeline.streaming import drain
from gaugeline.streaming.drain import StreamProgress
from gaugeline.streaming.layers import is_in_open_window, aggregate_watermarked_minutes

ALERT_CHANGES = build_schema(
    machine_id=TEXT, window_start=TIMESTAMP, previous_type=TEXT, alert_type=TEXT
)

CURRENT_ALERTS = build_schema(machine_id=TEXT, since=TIMESTAMP, current_type=TEXT)


def alert_changes_table(workspace: Workspace) -> Table:
    return workspace.table(
        "alert_changes", ALERT_CHANGES, partition_by_date("window_start"), MINUTE_KEY
    )


def current_alerts_table(workspace: Workspace) -> Table:
    """Return the table holding the latest alert change for every machine that has ever had an alert."""
    return workspace.table(
        "current_alerts", CURRENT_ALERTS, SNAPSHOT_PARTITIONING, ["machine_id"]
    )


def detect_alert_changes(gold_df: DataFrame, current_alerts_df: DataFrame) -> DataFrame:
    """Return the windows after each machine's current alert whose alert type differs from the previous window's."""
    previous_type = F.coalesce(
        F.lag("alert_type").over(machine_minute_window()),
        "current_type",
        F.lit(NO_ALERT),
    )
    return (
        gold_df.select(*MINUTE_KEY, alert_type().alias("alert_type"))
        .join(current_alerts_df, "machine_id", "left")
        .filter(F.isnull("since") | (F.col("window_start") > F.col("since")))
        .withColumn("previous_type", previous_type)
        .filter(F.col("alert_type") != F.col("previous_type"))
        .select(*ALERT_CHANGES.names)
    )


def stream_alert_changes(
    workspace: Workspace, clean: DataFrame | None = None
) -> StreamProgress:
    """Compare one-minute windows, as they close, with each machine's current alert and record the changes.

    Changes are written before the current alerts are updated, which makes retries idempotent: a batch replayed after
    a crash finds either the same changes, which are deduplicated by key, or none.
    """
    checkpoint = workspace.checkpoint("alert_changes")
    change_log = alert_changes_table(workspace)
    current_alerts = current_alerts_table(workspace)
    open_window_filter = is_in_open_window(
        "window_start", drain.read_watermark(checkpoint)
    )

    def process_batch(closed_windows_df: DataFrame, _: int) -> int:
        with cached(
            detect_alert_changes(closed_windows_df, current_alerts.read())
        ) as changes_df:
            if changes_df.count() == 0:
                return 0
            inserted_count = change_log.insert_unseen(
                changes_df, among=open_window_filter
            )
            latest_df = changes_df.groupBy("machine_id").agg(
                F.max("window_start"), F.max_by("alert_type", "window_start")
            )
            current_alerts.upsert(latest_df.toDF(*CURRENT_ALERTS.names))
            return inserted_count

    return drain.write_foreach_batch(
        aggregate_watermarked_minutes(workspace, "alert_changes", clean),
        process_batch,
        checkpoint,
    )
