"""Plain Parquet tables with a declared schema, supporting append, upsert, partition overwrite and compaction.

Any engine can read these directories. They are not transactional, so each table supports one writer at a time.
Replacement rows are first staged and recorded in a swap manifest, so a crash during a partition swap loses no
data: readers see the staged rows, and the next writer completes the swap.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from gaugeline.functions.times import parse_time, utc_date, utc_hour
from gaugeline.schemas import BIGINT, DATE, TIMESTAMP, INT, TEXT, build_schema
from gaugeline.session import default_settings
from gaugeline.sources.literals import create_literal_df
from gaugeline.sources.scratch import cached
from gaugeline.sources.storage import (
    BALANCED_READ_SETTINGS,
    PARQUET_SETTINGS,
    StoragePath,
    file_stream_reader,
    file_writer,
)
from gaugeline.sources.totals import TotalsSpec, Totals

# Optional lineage columns stored with the declared ones: the micro-batch that appended a row, or when it was rebuilt.
LINEAGE = build_schema(batch_id=BIGINT, rebuilt_at=TIMESTAMP)

TARGET_FILE_BYTES = 128 << 20

# A table's files appear in modification time order, so a stream does not need to track them for long.
_MAX_FILE_AGE_DAYS = 7


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates from `first` to `last`. An omitted bound leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the first date {self.first} lies after the last, {self.last}"
            )

    def covers(self, date_col: Column) -> Column:
        """Return a condition that is true when `date_col` is within the range."""
        meets_lower_bound = date_col >= self.first if self.first else F.lit(True)
        return (
            meets_lower_bound & (date_col <= self.last)
            if self.last
            else meets_lower_bound
        )


ALL_DATES = DateRange()


@dataclass(frozen=True)
class PartitionColumn:
    """A partition column. `placeholder` is the partition value for the file that stores an empty table's schema."""

    name: str
    kind: DataType
    value: Callable[[], Column]
    placeholder: str


def partition_by_date(time_column: str) -> tuple[PartitionColumn, ...]:
    """Partition by UTC date."""
    return (
        PartitionColumn("utc_date", DATE, lambda: utc_date(time_column), "1970-01-01"),
    )


def partition_by_date_string(string_column: str) -> tuple[PartitionColumn, ...]:
    """Partition by the UTC date parsed from a string column. Unparseable values go to the 0001-01-01 partition."""

    def parse_date() -> Column:
        return F.coalesce(
            utc_date(parse_time(F.col(string_column))),
            F.make_date(F.lit(1), F.lit(1), F.lit(1)),
        )

    return (PartitionColumn("utc_date", DATE, parse_date, "0001-01-01"),)


def partition_by_hour(time_column: str) -> tuple[PartitionColumn, ...]:
    """Partition by UTC date and hour, for tables whose recent rows are rewritten often."""
    return (
        *partition_by_date(time_column),
        PartitionColumn("utc_hour", INT, lambda: utc_hour(time_column), "0"),
    )


# A single partition that is overwritten in full, for state tables in which most rows change with every run.
SNAPSHOT_PARTITIONING = (
    PartitionColumn("snapshot", TEXT, lambda: F.lit("current"), "current"),
)


@dataclass(frozen=True)
class Table:
    """A Parquet table. `key`, which only `upsert` and `insert_unseen` need, must determine a row's partition.

    If `figures` is set, writes keep the table's `totals` up to date. Files added by external writers are not counted.
    """

    location: StoragePath
    schema: StructType
    partitions: Sequence[PartitionColumn] = ()
    key: Sequence[str] = ()
    figures: TotalsSpec | None = None

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    @property
    def path(self) -> str:
        return self.location.path

    def ensure(self) -> bool:
        """Create an empty table with the declared schema if it has no files, and return whether it was created.

        An existing table is only validated: this raises if it is unreadable or has missing or mistyped columns.
        """
        stored_types = self._column_types()
        if stored_types is None:
            placeholder = "/".join(
                f"{column.name}={column.placeholder}" for column in self.partitions
            )
            self._write_empty(placeholder, "append")
            return True
        mismatched_columns = [
            field.name
            for field in self.schema
            if stored_types.get(field.name) != field.dataType
        ]
        if mismatched_columns:
            raise ValueError(
                f"the table at {self.path} lacks or mistypes the columns {mismatched_columns}"
            )
        return False

    def read(self, condition: Column | None = None) -> DataFrame:
        """Read the table, or no rows if it is missing. `condition` may reference partition and lineage columns."""
        stored_df = self._stored()
        return (stored_df if condition is None else stored_df.filter(condition)).select(
            *self.schema.names
        )

    def read_dates(self, dates: DateRange) -> DataFrame:
        """Read the rows within `dates` using partition pruning. An unpartitioned table returns all rows."""
        return self.read(F.isnull("utc_date") | dates.covers(F.col("utc_date")))

    def newest(
        self, transform: Callable[[DataFrame], DataFrame], min_rows: int = 5
    ) -> DataFrame:
        """Apply `transform` to the latest date, quadrupling the lookback until the result has `min_rows` rows."""
        dates = sorted(
            partition.removeprefix("utc_date=")
            for partition in self.location.find("utc_date=[0-9]*")
        )
        lookback = 1
        while lookback < len(dates):
            result_df = transform(self.read(F.col("utc_date") >= dates[-lookback]))
            if (arrow_table := result_df.toArrow()).num_rows >= min_rows:
                return self.spark.createDataFrame(arrow_table, result_df.schema)
            lookback *= 4
        return transform(self.read())

    def read_stream(
        self, following_since: datetime, max_files: int | None = None
    ) -> DataFrame:
        """Stream appended rows. Rows rebuilt after `following_since` replace rows already read and are skipped."""
        self.location.make_folder()
        self._finish_swap()
        reader = file_stream_reader(self.spark, max_files, _MAX_FILE_AGE_DAYS).schema(
            self._stored_schema()
        )
        return (
            reader.parquet(self.path)
            .filter(_is_new_to_consumer(following_since))
            .select(*self.schema.names)
        )

    def has_unread_rows(
        self, following_since: datetime, processed_files_df: DataFrame
    ) -> bool:
        """Return whether `read_stream` would yield rows from files whose `path` is not in `processed_files_df`."""

        def relative_path(path_column: str) -> Column:
            return F.substring_index(path_column, "/", -len(self.partitions) - 1).alias(
                "file"
            )

        files_df = (
            self._stored()
            .filter(_is_new_to_consumer(following_since))
            .select(relative_path("_metadata.file_path"))
            .distinct()
        )
        return not files_df.join(
            processed_files_df.select(relative_path("path")), "file", "left_anti"
        ).isEmpty()

    def totals(self) -> Totals:
        """Return the `rows` count and the statistics in `figures`. Recompute only if the last write did not finish."""
        spec = self.figures or TotalsSpec()
        if not self.location.exists():
            return spec.of_nothing()
        return self._totals_note.read_json() or spec.of(self._stored())

    def count_files(self) -> int:
        return self.location.count("*=*/" * len(self.partitions) + "part-*")

    def append(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Append `df` as new files and return the number of rows written."""
        lineage = {} if batch_id is None else {"batch_id": F.lit(batch_id).cast(BIGINT)}
        self._finish_swap()
        return self._add(self._with_layout(df).withColumns(lineage))

    def insert_unseen(self, df: DataFrame, among: Column | None = None) -> int:
        """Append the rows of `df` whose key is not in the table. `among` filters the existing rows to check."""
        self._finish_swap()
        return self.append(
            df.join(self.read(among).select(*self.key), list(self.key), "left_anti")
        )

    def upsert(self, df: DataFrame, withdrawn: Column | bool = False) -> int:
        """Upsert `df` by key and return its row count. Only the affected partitions are rewritten.

        Rows matching `withdrawn` are deletes: they remove the existing rows and are not inserted.
        """
        self._finish_swap()
        with cached(
            self._with_layout(df, F.lit(withdrawn).alias("withdrawn"))
        ) as changes_df:
            change_counts = self._rows_per_folder(changes_df)
            if change_counts:
                existing_paths = [
                    path for path in change_counts if (self.location / path).exists()
                ]
                existing_df = self._in_folders(existing_paths).drop(*LINEAGE.names)
                unchanged_df = existing_df.join(
                    changes_df.select(*self.key), list(self.key), "left_anti"
                )
                self._replace(
                    existing_paths,
                    changes_df.filter("NOT withdrawn")
                    .drop("withdrawn")
                    .unionByName(unchanged_df),
                )
            return sum(change_counts.values())

    def rewrite_dates(self, df: DataFrame, dates: DateRange) -> None:
        """Overwrite all partitions within `dates` with the rows of `df` in that range."""
        self._finish_swap()
        is_in_range = dates.covers(F.col("utc_date"))
        rebuilt_df = self._with_layout(df, _rebuilt_at_column()).filter(is_in_range)
        self._replace(
            self._rows_per_folder(self._stored().filter(is_in_range)), rebuilt_df
        )

    def repack(
        self, dates: DateRange = ALL_DATES, is_expired: Column | bool = False
    ) -> None:
        """Compact small files and drop expired rows. Only affected partitions are rewritten, and none gains files."""
        self._finish_swap()
        if not self.location.exists():
            return
        is_expired = F.lit(is_expired).eqNullSafe(True)
        file_size = F.col("file_size")
        df = self._stored().filter(dates.covers(F.col("utc_date")))
        by_file = df.groupBy(
            self._folder().alias("folder"), "_metadata.file_name", "_metadata.file_size"
        )
        needs_rewrite = (
            F.count_if(file_size < TARGET_FILE_BYTES // 2) > 1
        ) | F.bool_or("expires")
        by_partition = by_file.agg(F.bool_or(is_expired).alias("expires")).groupBy(
            "folder"
        )
        plan = (
            by_partition.agg(
                F.when(
                    needs_rewrite, F.ceil(F.sum(file_size) / TARGET_FILE_BYTES)
                ).alias("packs")
            )
            .dropna()
            .collect()
        )
        if plan:
            partition_paths = [row.folder for row in plan]
            plan_df = create_literal_df(
                self.spark,
                (row.asDict() for row in plan),
                build_schema(folder=TEXT, packs=BIGINT),
            )
            retained_df = (
                self._in_folders(partition_paths)
                .filter(~is_expired)
                .select("*", "_metadata.file_name")
            )
            joined_df = retained_df.join(
                F.broadcast(plan_df), self._folder() == F.col("folder")
            )
            file_bucket = F.pmod(F.xxhash64("file_name"), "packs").alias("pack")
            self._replace(
                partition_paths,
                self._with_layout(joined_df, _rebuilt_at_column(), file_bucket),
            )

    @property
    def _totals_note(self) -> StoragePath:
        return self.location / "_totals"

    @property
    def _swap_note(self) -> StoragePath:
        return self.location / "_swap"

    @contextmanager
    def _tally(self, replaced_paths: Collection[str] = ()) -> Iterator[Observation]:
        """Add a write's observed metrics to the totals, minus the replaced partitions.

        The stored totals are invalidated while the write is in progress.
        """
        observation = Observation()
        if not self.figures:
            yield observation
            return
        previous = self.totals()
        removed = (
            self.figures.of(self._in_folders(replaced_paths))
            if replaced_paths
            else self.figures.of_nothing()
        )
        self._totals_note.write_note("")
        yield observation
        self._totals_note.write_note(
            json.dumps(
                self.figures.after(previous, observation.get, removed) or self.totals()
            )
        )

    def _add(self, output_df: DataFrame) -> int:
        if self.partitions and self.location.count("*.parquet"):
            raise ValueError(
                f"the table at {self.path} has files outside date folders, which new ones would hide"
            )
        with self._tally() as observation:
            self._write(
                output_df.observe(
                    observation, *(self.figures or TotalsSpec()).aggregates()
                ),
                "append",
            )
        return observation.get["rows"]

    def _replace(self, partition_paths: Collection[str], output_df: DataFrame) -> None:
        """Replace the contents of `partition_paths` with `output_df`, which must include the partition columns."""
        if "" in partition_paths:
            raise ValueError(
                f"the table at {self.path} has no partitions, so it can only be appended to"
            )
        if not partition_paths:
            self._add(output_df)
            return
        staging_path = f"_staged/{uuid.uuid4().hex}"
        metrics = [
            *(self.figures or TotalsSpec()).aggregates(),
            F.to_json(F.collect_set(self._folder())).alias("filled"),
        ]
        with self._tally(partition_paths) as observation, self.location.working_child(
            staging_path
        ) as staging_dir:
            with default_settings(output_df.sparkSession, PARQUET_SETTINGS):
                output_df.observe(observation, *metrics).write.mode("append").parquet(
                    staging_dir.path
                )
            written_paths = set(json.loads(observation.get["filled"]))
            manifest = {
                "staged": staging_path,
                "filled": sorted(written_paths),
                "emptied": sorted(set(partition_paths) - written_paths),
            }
            self._swap_note.write_note(json.dumps(manifest))
            self._finish_swap()

    def _finish_swap(self) -> None:
        """Complete any pending swap by overwriting its partitions with the staged rows. This is idempotent."""
        if manifest := self._swap_note.read_json():
            staged_df = self.spark.read.parquet(
                (self.location / manifest["staged"]).path
            )
            output_df = (
                staged_df.repartition(*self._levels(), "pack").drop("pack")
                if "pack" in staged_df.columns
                else staged_df
            )
            self._write(output_df, "overwrite")
            for partition_path in manifest["emptied"]:
                self._write_empty(partition_path, "overwrite")
            self._swap_note.write_note("")

    def _column_types(self) -> dict[str, DataType] | None:
        """Return the column types inferred from the stored files, or None if there are no files."""
        if not self.location.exists():
            return None
        try:
            return {
                field.name: field.dataType
                for field in self.spark.read.parquet(self.path).schema
            }
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise

    def _stored_schema(self) -> StructType:
        return build_schema(
            self.schema,
            LINEAGE,
            **{column.name: column.kind for column in self.partitions},
        )

    def _stored(self) -> DataFrame:
        if not self.location.exists():
            return create_literal_df(self.spark, [], self._stored_schema())
        reader = self.spark.read.schema(self._stored_schema())
        if manifest := self._swap_note.read_json():
            unchanged_df = reader.parquet(self.path).filter(
                ~self._folder().isin(manifest["filled"] + manifest["emptied"])
            )
            return unchanged_df.unionByName(
                reader.parquet((self.location / manifest["staged"]).path)
            )
        return reader.parquet(self.path)

    def _in_folders(self, partition_paths: Collection[str]) -> DataFrame:
        return self._stored().filter(self._folder().isin(*partition_paths))

    def _with_layout(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        return df.select(
            *self.schema.names,
            *(column.value().alias(column.name) for column in self.partitions),
            *extra_columns,
        )

    def _levels(self) -> list[str]:
        return [column.name for column in self.partitions]

    def _folder(self) -> Column:
        return F.concat_ws(
            "/", *(F.concat(F.lit(f"{column}="), column) for column in self._levels())
        )

    def _rows_per_folder(self, df: DataFrame) -> dict[str, int]:
        counts_df = df.groupBy(*self._levels()).count()
        return dict(counts_df.select(self._folder(), "count").collect())

    def _write(self, output_df: DataFrame, mode: str) -> None:
        """Write `output_df`. Overwrite is dynamic: partitions that received rows are replaced once all tasks succeed.

        A task may sort all its rows by partition before writing, so the file input per task is bounded.
        """
        with default_settings(
            output_df.sparkSession, {**PARQUET_SETTINGS, **BALANCED_READ_SETTINGS}
        ):
            file_writer(output_df, mode).partitionBy(*self._levels()).parquet(self.path)

    def _write_empty(self, partition_path: str, mode: str) -> None:
        with default_settings(self.spark, PARQUET_SETTINGS):
            create_literal_df(self.spark, [], self.schema).write.mode(mode).parquet(
                (self.location / partition_path).path
            )


def _rebuilt_at_column() -> Column:
    return F.lit(datetime.now(UTC)).alias("rebuilt_at")


def _is_new_to_consumer(following_since: datetime) -> Column:
    return F.isnull("rebuilt_at") | (F.col("rebuilt_at") < following_since)
