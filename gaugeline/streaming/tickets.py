"""Join the breakdown ticket stream with the readings stream.

A stream-stream join would buffer every reading in the state store for as long as a ticket might still be filed,
even though tickets are rare and silver already stores the readings. Instead, the two streams only identify the
affected tickets, and the join runs against persisted tables. Late data is never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import (
    SECONDS_PER_MINUTE,
    floor_time,
    shift_time,
    utc_date,
)
from gaugeline.operators.breakdowns import (
    join_readings_before_stops,
    with_lookback_minutes,
)
from gaugeline.operators.shaping import union_by_name
from gaugeline.schemas import BIGINT, TIMESTAMP, SILVER, TEXT, build_schema
from gaugeline.sources.scratch import cached
from gaugeline.sources.table import Table, partition_by_date
from gaugeline.sources.workspace import Workspace
from gaugeline.streaming import drain
from gaugeline.streaming.drain import StreamProgress

LOOKBACK_MINUTES = 5

_BREAKDOWN_BASE = build_schema(breakdown_id=BIGINT, started_at=TIMESTAMP)
TICKETS = build_schema(_BREAKDOWN_BASE, machine_id=TEXT)
BREAKDOWN_CONTEXT = build_schema(_BREAKDOWN_BASE, SILVER)


def tickets_table(workspace: Workspace) -> Table:
    """Return the deduplicated table of all tickets seen so far that have a non-null `machine_id`."""
    return workspace.table(
        "breakdown_tickets", TICKETS, partition_by_date("started_at"), ["breakdown_id"]
    )


def breakdown_context_table(workspace: Workspace) -> Table:
    return workspace.table(
        "breakdown_context", BREAKDOWN_CONTEXT, partition_by_date("started_at")
    )


def stream_breakdown_context(
    workspace: Workspace, breakdowns_df: DataFrame
) -> StreamProgress:
    """Append silver readings from the `LOOKBACK_MINUTES` before a breakdown once per ticket, in any arrival order."""
    readings_df = workspace.follow(workspace.silver, "breakdown_context")
    arrivals_df = union_by_name(
        [
            breakdowns_df.filter(F.col("machine_id").isNotNull()).select(
                *TICKETS.names
            ),
            readings_df.select(
                "machine_id",
                floor_time("event_time", SECONDS_PER_MINUTE).alias("minute"),
            ),
        ]
    )

    def process_batch(batch_df: DataFrame, _: int) -> int:
        with cached(batch_df.distinct()) as updates_df:
            return _insert_missing_matches(workspace, updates_df)

    return drain.write_foreach_batch(
        arrivals_df, process_batch, workspace.checkpoint("breakdown_context")
    )


def _insert_missing_matches(workspace: Workspace, updates_df: DataFrame) -> int:
    """Idempotently insert the missing matches for new tickets and for tickets with new readings."""
    tickets = tickets_table(workspace)
    context_table = breakdown_context_table(workspace)
    lookback_seconds = LOOKBACK_MINUTES * SECONDS_PER_MINUTE
    boundary_dates = F.array(
        *(
            utc_date(shift_time(F.coalesce("started_at", "minute"), offset))
            for offset in (-lookback_seconds, lookback_seconds)
        )
    )
    partition_days = (
        updates_df.select(F.explode(boundary_dates).alias("day"))
        .agg(F.collect_set(F.unix_date("day")))
        .first()[0]
    )
    partition_filter = F.unix_date("utc_date").isin(partition_days)

    new_tickets_df = updates_df.filter(F.col("breakdown_id").isNotNull()).select(
        *TICKETS.names
    )
    ticket_minutes_df = with_lookback_minutes(
        tickets.read(partition_filter), LOOKBACK_MINUTES
    )
    matched_tickets_df = ticket_minutes_df.join(
        updates_df, ["machine_id", "minute"], "left_semi"
    ).select(*TICKETS.names)
    with cached(new_tickets_df.union(matched_tickets_df).distinct()) as affected_df:
        min_start, max_start = affected_df.agg(
            F.min(F.unix_seconds("started_at")), F.max(F.unix_seconds("started_at"))
        ).first()
        if min_start is None:
            return 0
        time_bounds = (
            F.timestamp_seconds(F.lit(second))
            for second in (min_start - lookback_seconds, max_start + 1)
        )
        readings_df = workspace.silver.read(
            partition_filter & F.col("event_time").between(*time_bounds)
        )
        matches_df = join_readings_before_stops(
            affected_df, readings_df, LOOKBACK_MINUTES
        )
        existing_df = context_table.read(partition_filter).join(
            affected_df, "breakdown_id", "left_semi"
        )
        inserted_count = context_table.append(
            matches_df if existing_df.isEmpty() else matches_df.exceptAll(existing_df)
        )
    tickets.insert_unseen(new_tickets_df, among=partition_filter)
    return inserted_count
