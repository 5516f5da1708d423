"""Test helpers for building and collecting rows. All readings here are synthetic."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

from pyspark.sql import DataFrame, SparkSession

from gaugeline import Workspace
from gaugeline.schemas import BRONZE, CLEAN_READINGS, READINGS
from gaugeline.sources.literals import create_literal_df
from gaugeline.streaming.layers import stream_gold, stream_silver

START = datetime(2026, 7, 7, 15, tzinfo=UTC)

_DEFAULT_READING = {
    "machine_id": "m1",
    "temperature": 70.0,
    "humidity": 45.0,
    "vibration": 2.0,
    "status": "running",
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def reading(seconds: float = 0, **changes: object) -> dict:
    """Build a valid reading `seconds` after `START` with bronze and silver columns, applying `changes` as overrides."""
    event_time = at(seconds)
    return {
        **_DEFAULT_READING,
        "timestamp": event_time.isoformat().replace("+00:00", "Z"),
        "event_time": event_time,
        **changes,
    }


def bronze(spark: SparkSession, *readings: dict) -> DataFrame:
    return create_literal_df(spark, readings, BRONZE)


def silver(spark: SparkSession, *readings: dict) -> DataFrame:
    return create_literal_df(spark, readings, CLEAN_READINGS)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows in order as dicts, with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return sorted(tuple(row.values()) for row in collect_dicts(df.select(*columns)))


def collect_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset in which NaN equals NaN."""
    return Counter(map(repr, collect_dicts(df)))


def ingest_readings(workspace: Workspace, *readings: dict) -> None:
    """Append readings to bronze, with `landed_at` defaulting to `event_time`, then update silver and gold."""
    landed_rows = ({"landed_at": row["event_time"], **row} for row in readings)
    workspace.readings.append(create_literal_df(workspace.spark, landed_rows, READINGS))
    stream_silver(workspace)
    stream_gold(workspace)


def collect_minute_counts(workspace: Workspace) -> list[tuple[float, int]]:
    """Collect gold as (window start in seconds after `START`, event count) pairs."""
    rows = collect_sorted_tuples(workspace.gold.read(), "window_start", "event_count")
    return [
        ((window_start - START).total_seconds(), count) for window_start, count in rows
    ]


def delete_last_commit(workspace: Workspace, stream_name: str) -> None:
    """Delete the checkpoint's last commit to simulate a crash between a batch's write and its commit."""
    commits_dir = Path(workspace.checkpoint(stream_name).path, "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def list_data_files(path: str) -> set[Path]:
    return set(Path(path).rglob("part-*"))


@contextmanager
def crash_after(owner: type, method: str) -> Iterator[None]:
    """Patch a write method to raise as soon as it has written any rows."""
    original = getattr(owner, method)

    def write_then_crash(*args: object, **kwargs: object) -> int:
        if original(*args, **kwargs):
            raise RuntimeError("a crash made up for the test")
        return 0

    with mock.patch.object(owner, method, write_then_crash):
        yield
