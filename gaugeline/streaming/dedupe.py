"""A deduplicated copy of silver.

A streaming `dropDuplicates` would keep a second copy of the last hour in the state store and shuffle every duplicate
of a reading to one task. Here duplicates are combined before the shuffle, and the last hour of the output table
serves as the deduplication state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import SECONDS_PER_HOUR, shift_time, utc_date
from gaugeline.schemas import SENSORS, SILVER
from gaugeline.sources.table import Table, partition_by_date
from gaugeline.sources.workspace import Workspace
from gaugeline.streaming import drain
from gaugeline.streaming.drain import StreamProgress
from gaugeline.streaming.layers import read_silver_stream


def distinct_readings_table(workspace: Workspace) -> Table:
    """Return the deduplicated table, keyed on all columns. `event_time` is first because Spark sorts fastest on it."""
    key_columns = ["event_time", "machine_id", *SENSORS, "status"]
    return workspace.table(
        "silver_distinct_events", SILVER, partition_by_date("event_time"), key_columns
    )


def stream_distinct_readings(
    workspace: Workspace,
    clean: DataFrame | None = None,
    memory_seconds: int = SECONDS_PER_HOUR,
) -> StreamProgress:
    """Append the first occurrence of each reading. Replaying a micro-batch after a crash is idempotent.

    Readings at least `memory_seconds` older than the latest event time of previous runs fall outside the
    deduplication window, and any that still arrive are dropped as late data.
    """
    table = distinct_readings_table(workspace)
    checkpoint = workspace.checkpoint("distinct_readings")
    max_event_time_file = checkpoint / "newest_reading"
    is_on_time = is_in_dedupe_window = F.lit(True)
    if previous_max_micros := max_event_time_file.read_note():
        cutoff = shift_time(
            F.timestamp_micros(F.lit(int(previous_max_micros))), -memory_seconds
        )
        is_on_time = F.col("event_time") > cutoff
        is_in_dedupe_window = is_on_time & (F.col("utc_date") >= utc_date(cutoff))

    def append_new_readings(batch_df: DataFrame, _: int) -> int:
        row_count = table.insert_unseen(
            batch_df.filter(is_on_time).select(*table.key).distinct(),
            among=is_in_dedupe_window,
        )
        max_micros = (
            table.read(is_in_dedupe_window)
            .agg(F.max(F.unix_micros("event_time")))
            .first()[0]
        )
        if max_micros is not None:
            max_event_time_file.write_note(str(max_micros))
        return row_count

    readings_df = read_silver_stream(
        workspace, "distinct_readings", clean, memory_seconds=memory_seconds
    )
    return drain.write_foreach_batch(readings_df, append_new_readings, checkpoint)
