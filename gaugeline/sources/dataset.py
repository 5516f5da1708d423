"""Inputs for named queries: a folder of exported `<name>.parquet` tables, or a workspace's stored layers."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.functions.times import utc_date
from gaugeline.sources.storage import file_stream_reader
from gaugeline.sources.table import ALL_DATES, DateRange
from gaugeline.sources.workspace import Workspace

TABLES = {
    "readings": schemas.READINGS,
    "landing_files": schemas.LANDING_FILES,
    "run_log": schemas.RUN_LOG,
    "machines": schemas.MACHINES,
    "breakdowns": schemas.BREAKDOWNS,
}


@dataclass(frozen=True)
class StoredLayers:
    """A workspace filtered to `dates`. `machines.parquet` and `breakdowns.parquet` are read from its root."""

    workspace: Workspace
    dates: DateRange = ALL_DATES

    def on_dates(self, df: DataFrame, time_column: str) -> DataFrame:
        return df.filter(self.dates.covers(utc_date(time_column)))


DataSet = str | StoredLayers


def table_path(dataset: DataSet, name: str) -> str:
    if isinstance(dataset, StoredLayers):
        return (
            dataset.workspace.readings.path
            if name == "readings"
            else table_path(dataset.workspace.root.path, name)
        )
    return f"{dataset}/{name}.parquet"


def read_table(spark: SparkSession, dataset: DataSet, name: str) -> DataFrame:
    if isinstance(dataset, StoredLayers):
        if name == "readings":
            return dataset.workspace.readings.read_dates(dataset.dates)
        if name == "landing_files":
            return dataset.on_dates(
                dataset.workspace.landing.loose_files(), "landed_at"
            )
        if name == "run_log":
            runs_df = dataset.workspace.runs.read().withColumn(
                "line_id", F.lit(0).cast("long")
            )
            return dataset.on_dates(runs_df, "run_timestamp")
    return spark.read.schema(TABLES[name]).parquet(table_path(dataset, name))


def stream_table(spark: SparkSession, dataset: DataSet, name: str) -> DataFrame:
    """Read a table as a stream. The file source rejects a single-file path but accepts a glob that matches it."""
    if isinstance(dataset, StoredLayers):
        if name == "readings":
            bronze = dataset.workspace.readings
            return bronze.read_stream(datetime.now(UTC)).filter(
                dataset.dates.covers(bronze.partitions[0].value())
            )
        if name == "landing_files":
            return dataset.on_dates(
                dataset.workspace.landing.loose_files(file_stream_reader(spark)),
                "landed_at",
            )
    return (
        file_stream_reader(spark)
        .schema(TABLES[name])
        .parquet(table_path(dataset, f"{{{name}}}"))
    )
