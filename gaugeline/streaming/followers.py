"""Downstream consumers of the layers, and checks that they are caught up before a layer's files are rewritten."""

from gaugeline.sources.table import Table
from gaugeline.sources.workspace import Workspace
from gaugeline.streaming import dedupe, drain, layers, live, notifications, windows

MONITORS = {
    "live_gold": live.stream_live_gold,
    "machine_state": live.stream_machine_state,
    "arrival_quality": live.stream_arrival_quality,
    "distinct_readings": dedupe.stream_distinct_readings,
    "sustained_vibration": windows.stream_sustained_vibration,
    "error_sessions": windows.stream_error_sessions,
    "silence_alerts": windows.stream_silence_alerts,
    "alert_changes": notifications.stream_alert_changes,
}

_STREAM_RUNNERS = {
    "silver": layers.stream_silver,
    "gold": layers.stream_gold,
    **MONITORS,
}


class StreamLagError(RuntimeError):
    """Raised when a table cannot be rewritten yet because a stream would miss or duplicate some of its rows."""


def drain_consumers(workspace: Workspace) -> None:
    """Drain every stream that consumes bronze or silver, using the options from its last run.

    Consumers skip rewritten rows, so they must have read the originals. If a consumer has a backlog but cannot be
    started from here because it has an additional input, raise `StreamLagError`.
    """
    if drain.has_uncommitted_batch(workspace.checkpoint("bronze")):
        raise StreamLagError(
            "the stream 'bronze' stopped in the middle of a batch; run it first"
        )
    for table in (workspace.bronze, workspace.silver):
        for stream_name, options in workspace.followers(table).items():
            if stream_name in _STREAM_RUNNERS:
                _STREAM_RUNNERS[stream_name](workspace, **options)
            elif _has_backlog(workspace, stream_name, table):
                raise StreamLagError(
                    f"the stream {stream_name!r} has not read all of {table.path}; run it first"
                )


def _has_backlog(workspace: Workspace, stream_name: str, table: Table) -> bool:
    checkpoint = workspace.checkpoint(stream_name)
    if drain.has_uncommitted_batch(checkpoint):
        return True
    return table.has_unread_rows(
        workspace.following_since(stream_name), drain.read_source_file_log(checkpoint)
    )
