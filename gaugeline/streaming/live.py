"""Live tables: running aggregates whose changed rows are upserted after every micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import rounded_percent
from gaugeline.functions.times import SECONDS_PER_MINUTE, floor_time
from gaugeline.operators.metrics import is_error
from gaugeline.operators.ordered import with_group_hash
from gaugeline.operators.validation import is_valid, with_event_time
from gaugeline.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    GOLD,
    TIMESTAMP,
    INT,
    MINUTE_KEY,
    SENSORS,
    TEXT,
    build_schema,
)
from gaugeline.sources.table import (
    SNAPSHOT_PARTITIONING,
    Table,
    partition_by_date,
    partition_by_hour,
)
from gaugeline.sources.workspace import Workspace
from gaugeline.streaming import drain
from gaugeline.streaming.drain import StreamProgress
from gaugeline.streaming.layers import read_silver_stream, aggregate_watermarked_minutes

MACHINE_STATE = build_schema(
    machine_id=TEXT,
    event_time=TIMESTAMP,
    temperature=DOUBLE,
    humidity=DOUBLE,
    vibration=DOUBLE,
    status=TEXT,
    is_overheating=BOOLEAN,
    reading_count=BIGINT,
    last_error_time=TIMESTAMP,
)

ARRIVAL_QUALITY = build_schema(
    landed_minute=TIMESTAMP,
    bronze_rows=BIGINT,
    rejected_rows=BIGINT,
    quality_rate_pct=DOUBLE,
    is_degraded=BOOLEAN,
)


def live_gold_table(workspace: Workspace) -> Table:
    """Return the live metrics table. It is separate from gold, whose consumers expect only finalized windows."""
    return workspace.table(
        "live_machine_metrics",
        build_schema(GOLD, last_run=INT),
        partition_by_hour("window_start"),
        MINUTE_KEY,
    )


def stream_live_gold(
    workspace: Workspace, clean: DataFrame | None = None
) -> StreamProgress:
    """Upsert gold metrics for each one-minute window, from its first reading until the watermark closes it.

    `last_run` is the 1-based number of the run that last added a reading to the window.
    """
    checkpoint = workspace.checkpoint("live_gold")
    run_no = drain.count_completed_runs(checkpoint) + 1
    metrics_df = aggregate_watermarked_minutes(
        workspace, "live_gold", clean
    ).withColumn("last_run", F.lit(run_no))
    return drain.upsert_to_table(metrics_df, live_gold_table(workspace), checkpoint)


def machine_state_table(workspace: Workspace) -> Table:
    return workspace.table(
        "machine_state", MACHINE_STATE, SNAPSHOT_PARTITIONING, ["machine_id"]
    )


def stream_machine_state(
    workspace: Workspace, clean: DataFrame | None = None
) -> StreamProgress:
    """Upsert each machine's latest reading, reading count and last error time. State is one row per machine.

    Late data is never dropped, and an older reading never replaces a newer one. Ties on `event_time` are broken by
    the latest `landed_at`, then by the greatest values.
    """
    readings_df = read_silver_stream(workspace, "machine_state", clean)
    by_machine = with_group_hash(readings_df, "machine_id").groupBy(
        "group_hash", "machine_id"
    )
    aggregated_df = by_machine.agg(
        F.max(F.struct("event_time", "landed_at", *SENSORS, "status")).alias("newest"),
        F.count("*").alias("reading_count"),
        F.max(F.when(is_error(), F.col("event_time"))).alias("last_error_time"),
    )
    is_overheating = F.col("newest.temperature") > workspace.settings.overheat_limit
    state_df = aggregated_df.select(
        "*", "newest.*", is_overheating.alias("is_overheating")
    )
    return drain.upsert_to_table(
        state_df, machine_state_table(workspace), workspace.checkpoint("machine_state")
    )


def arrival_quality_table(workspace: Workspace) -> Table:
    return workspace.table(
        "arrival_quality",
        ARRIVAL_QUALITY,
        partition_by_date("landed_minute"),
        ["landed_minute"],
    )


def stream_arrival_quality(
    workspace: Workspace, raw: DataFrame | None = None, degraded_above_pct: float = 10.0
) -> StreamProgress:
    """Upsert the quality rate per arrival minute, flagging minutes whose rejection rate exceeds `degraded_above_pct`.

    Arrival time is `landed_at`, falling back to processing time when it is null. Late data is never dropped; state is
    one small row per minute.
    """
    if raw is None:
        raw = workspace.follow(
            workspace.readings, "arrival_quality", degraded_above_pct=degraded_above_pct
        )
    arrival_time = F.coalesce("landed_at", F.current_timestamp())
    total_rows = F.col("bronze_rows")
    rejected_rows = F.col("rejected_rows")
    quality_df = (
        with_event_time(
            raw.withColumn(
                "landed_minute", floor_time(arrival_time, SECONDS_PER_MINUTE)
            )
        )
        .groupBy("landed_minute")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(~is_valid(workspace.settings.rules)).alias("rejected_rows"),
        )
        .withColumn(
            "quality_rate_pct", rounded_percent(total_rows - rejected_rows, total_rows)
        )
        .withColumn(
            "is_degraded", rejected_rows * 100 > total_rows * degraded_above_pct
        )
    )
    return drain.upsert_to_table(
        quality_df,
        arrival_quality_table(workspace),
        workspace.checkpoint("arrival_quality"),
    )
