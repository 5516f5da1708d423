"""The directory layout of a storage root."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeline.schemas import (
    BRONZE,
    CLEAN_READINGS,
    GOLD,
    MINUTE_KEY,
    READINGS,
    RUNS,
    SILVER,
)
from gaugeline.settings import DEFAULT_SETTINGS, Settings
from gaugeline.sources.landing import LandingFolder
from gaugeline.sources.storage import StoragePath
from gaugeline.sources.table import (
    PartitionColumn,
    Table,
    partition_by_date,
    partition_by_hour,
    partition_by_date_string,
)
from gaugeline.sources.totals import TotalsSpec

# Each layer's directory under `tables/`, which is also the name of its SQL view.
TABLE_NAMES = {
    "bronze": "bronze_events",
    "silver": "silver_events",
    "gold": "gold_machine_metrics",
    "runs": "pipeline_runs",
}

_LOCK_FILE = "_IN_USE"


class Workspace:
    """A root directory with `landing/`, `tables/<name>` and `checkpoints/<stream>`. The constructor does no I/O.

    `readings` and `clean_readings` are bronze and silver with `landed_at`, which is stored alongside their six columns.
    `locations` maps the names of tables stored elsewhere, such as `bronze_events`, to their paths.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings = DEFAULT_SETTINGS,
        locations: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.settings = settings
        self._locations = {
            name: StoragePath(spark, path) for name, path in (locations or {}).items()
        }
        self.landing = LandingFolder(self.root / "landing")
        bronze_args = (
            partition_by_date_string("timestamp"),
            (),
            TotalsSpec({"newest": "`timestamp`"}),
        )
        self.bronze = self.table(TABLE_NAMES["bronze"], BRONZE, *bronze_args)
        self.readings = self.table(TABLE_NAMES["bronze"], READINGS, *bronze_args)
        silver_args = (
            partition_by_date("event_time"),
            (),
            _build_silver_totals_spec(settings),
        )
        self.silver = self.table(TABLE_NAMES["silver"], SILVER, *silver_args)
        self.clean_readings = self.table(
            TABLE_NAMES["silver"], CLEAN_READINGS, *silver_args
        )
        gold_spec = TotalsSpec({"newest": "unix_micros(window_end)"})
        self.gold = self.table(
            TABLE_NAMES["gold"],
            GOLD,
            partition_by_hour("window_start"),
            MINUTE_KEY,
            gold_spec,
        )
        self.runs = self.table(TABLE_NAMES["runs"], RUNS, key=["run_id"])

    @property
    def layers(self) -> dict[str, Table]:
        """The four tables that every workspace has, by layer name."""
        return {
            "bronze": self.bronze,
            "silver": self.silver,
            "gold": self.gold,
            "runs": self.runs,
        }

    def table(
        self,
        name: str,
        schema: StructType,
        partitions: Sequence[PartitionColumn] = (),
        key: Sequence[str] = (),
        totals_spec: TotalsSpec | None = None,
    ) -> Table:
        """Return the named table in this workspace."""
        return Table(
            self._locations.get(name, self.root / "tables" / name),
            schema,
            partitions,
            key,
            totals_spec,
        )

    def checkpoint(self, stream_name: str) -> StoragePath:
        """Return the stream's checkpoint location: its latest activated restart, or else its base directory."""
        base_dir = self.root / "checkpoints" / stream_name
        lock_files = base_dir.find(f"restarts/*/{_LOCK_FILE}")
        return (
            base_dir / lock_files[-1].removesuffix(f"/{_LOCK_FILE}")
            if lock_files
            else base_dir
        )

    def successor(self, stream_name: str) -> str:
        """Return a name for restarting a stream from a new checkpoint, which replaces the current one after `adopt`."""
        return f"{stream_name}/restarts/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"

    def adopt(self, restart_name: str) -> None:
        (self.checkpoint(restart_name) / _LOCK_FILE).write_note("")

    def follow(
        self,
        table: Table,
        stream_name: str,
        max_files: int | None = None,
        **options: object,
    ) -> DataFrame:
        """Read `table` as a stream, registering `stream_name` as a consumer along with its `options`."""
        registration = {"table": _folder_name(table), "options": options}
        registration_file = self.root / "checkpoints" / stream_name / "follows"
        if registration_file.read_json() != registration:
            registration_file.write_note(json.dumps(registration))
        return table.read_stream(self.following_since(stream_name), max_files)

    def followers(self, table: Table) -> dict[str, dict]:
        """Return the options of each stream that consumes `table`, by stream name."""
        registry = {
            path.split("/")[1]: (self.root / path).read_json()
            for path in self.root.find("checkpoints/*/follows")
        }
        return {
            name: entry["options"]
            for name, entry in registry.items()
            if entry and entry["table"] == _folder_name(table)
        }

    def following_since(self, stream_name: str) -> datetime:
        """Return when the stream first requested its input, recording the current time on the first call."""
        start_time_file = self.checkpoint(stream_name) / "following_since"
        start_time = start_time_file.read_note()
        if not start_time:
            start_time = datetime.now(UTC).isoformat()
            start_time_file.write_note(start_time)
        return datetime.fromisoformat(start_time)


def _folder_name(table: Table) -> str:
    return table.path.rstrip("/").rpartition("/")[2]


def _build_silver_totals_spec(settings: Settings) -> TotalsSpec:
    """Define the statistics used to check silver's freshness and verify that it has no invalid rows."""
    statuses = ", ".join(
        f"X'{status.encode().hex()}'" for status in settings.rules.statuses
    )
    maxima = {
        "newest": "unix_micros(event_time)",
        "hottest": "nanvl(temperature, double('inf'))",
        "unknown_status": f"binary(status) NOT IN ({statuses})",
    }
    return TotalsSpec(
        maxima, {f"{column}_nulls": f"{column} IS NULL" for column in SILVER.names}
    )
