"""The landing folder, where readings arrive as JSON.

Producers upload unbatched ("loose") files to the folder or any subfolder. A `.jsonl` file holds one record per line;
any other file holds a single, possibly multiline, record. Spark jobs, one at a time, write many readings per JSON Lines
file to a sibling folder with the `_bulk` suffix. JSON has no NaN or infinity, so bulk files encode them as strings,
which are parsed back to numbers only for bulk files.
"""

import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import batched
from stat import S_ISDIR
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gaugeline.schemas import (
    BIGINT,
    BINARY,
    BRONZE,
    TIMESTAMP,
    LANDING_FILES,
    TEXT,
    build_schema,
)
from gaugeline.session import default_settings
from gaugeline.settings import DEFAULT_SETTINGS, Settings
from gaugeline.sources.literals import create_literal_df
from gaugeline.sources.records import parse_file_entries
from gaugeline.sources.storage import (
    BALANCED_READ_SETTINGS,
    StoragePath,
    file_stream_reader,
    file_writer,
)

LISTING = build_schema(file_name=TEXT, landed_at=TIMESTAMP, size=BIGINT)

BULK_PREFIX = "bulk/"

# Unbatched files are read whole. Larger files belong in the bulk folder, where they are split across tasks.
MAX_UNBATCHED_BYTES = 256 << 20

# An empty gzip file still contains a header, an empty block and a checksum.
EMPTY_GZIP_BYTES = 20

# Gzip is not splittable, so cap the number of records per file.
_GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "250000",
}

# Producers upload to a dot-prefixed name. A file that is not renamed within this period counts as landed.
_UPLOAD_GRACE_PERIOD = timedelta(minutes=10)

# Without this, a partition-style folder such as `site=4` hides its sibling files, and a name containing `[` or `*`
# makes a stream read every other file in the same micro-batch twice.
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}

_VISIBLE_FILES_GLOB = "[!._]*"
_COMMIT_MARKERS = ("_SUCCESS", "_temporary")
_LISTING_BATCH_SIZE = 10_000

Reader = DataFrameReader | DataStreamReader


@dataclass(frozen=True)
class LandingResult:
    """Row and file counts from a single `LandingFolder.land` call."""

    readings_written: int
    files_added: int
    files_total: int


@dataclass(frozen=True)
class LandingFolder:
    """An append-only landing folder. Files are identified by relative path, prefixed with `BULK_PREFIX` if bulk."""

    location: StoragePath

    @property
    def bulk(self) -> StoragePath:
        return StoragePath(
            self.location.spark, f"{self.location.path.rstrip('/')}_bulk"
        )

    def ensure(self) -> None:
        self.location.make_folder()
        self.bulk.make_folder()

    def write(self, raw_df: DataFrame, compress: bool = False) -> int:
        """Write the six reading fields of every row, including nulls, to new bulk files and return the row count.

        If `compress` is set, the files are gzipped. Compressed and uncompressed files can share the folder.
        """
        observation = Observation()
        options = _GZIP_WRITE_OPTIONS if compress else {}
        observed_df = raw_df.select(*BRONZE.names).observe(
            observation, F.count("*").alias("readings")
        )
        with default_settings(raw_df.sparkSession, BALANCED_READ_SETTINGS):
            file_writer(observed_df, "append").options(
                ignoreNullFields=False, **options
            ).json(self.bulk.path)
        return observation.get["readings"]

    def land(self, raw_df: DataFrame) -> LandingResult:
        """Call `write`, then list both folders and return the row and file counts."""
        bulk_count_before = self.bulk.count(_VISIBLE_FILES_GLOB)
        readings_written = self.write(raw_df)
        bulk_count = self.bulk.count(_VISIBLE_FILES_GLOB)
        return LandingResult(
            readings_written,
            bulk_count - bulk_count_before,
            bulk_count + _list_files(self.location, "").count(),
        )

    def listing(self) -> DataFrame:
        """List each file's name, arrival time and size without opening it. A missing folder is treated as empty.

        Includes empty and hidden files, but excludes uploads in progress.
        """
        return _list_files(self.location, "").union(_list_files(self.bulk, BULK_PREFIX))

    def loose_files(self, reader: Reader | None = None) -> DataFrame:
        """Return the name, arrival time and full text of every unbatched file that Spark can read."""
        self.ensure()
        files_df = _read_binary_files(reader or self.location.spark.read, self.location)
        readable_df = files_df.filter(~F.col("_metadata.file_name").contains(":"))
        if files_df.isStreaming:
            readable_df = readable_df.filter(
                F.col("_metadata.file_size") <= MAX_UNBATCHED_BYTES
            )
        columns = (
            _relative_file_name(self.location),
            "modificationTime",
            F.col("content").cast(TEXT),
        )
        return readable_df.select(*columns).toDF(*LANDING_FILES.names)

    def read(self) -> DataFrame:
        """Read all landed records as raw readings. Malformed records become all-null rows."""
        entries_df = parse_file_entries(self.loose_files()).unionByName(
            self._bulk_entries(self.location.spark.read)
        )
        return entries_df.filter("is_record").select(*BRONZE.names)

    def read_stream(
        self, settings: Settings = DEFAULT_SETTINGS, archive: StoragePath | None = None
    ) -> DataFrame:
        """Stream entries (see `parse_file_entries`) from new files. Processed unbatched files move to `archive`."""
        reader_args = (
            self.location.spark,
            settings.max_files_per_batch,
            settings.max_file_age_days,
        )
        archive_options = (
            {"cleanSource": "archive", "sourceArchiveDir": archive.absolute()}
            if archive
            else {}
        )
        unbatched_df = self.loose_files(
            file_stream_reader(*reader_args).options(**archive_options)
        )
        return parse_file_entries(unbatched_df).unionByName(
            self._bulk_entries(file_stream_reader(*reader_args))
        )

    def _bulk_entries(self, reader: Reader) -> DataFrame:
        reader = reader.schema(build_schema(BRONZE, broken=TEXT)).options(
            columnNameOfCorruptRecord="broken", **_RECURSIVE_READ_OPTIONS
        )
        return reader.json(self.bulk.path).select(
            *BRONZE.names,
            _relative_file_name(self.bulk, BULK_PREFIX),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("_metadata.file_size").alias("size_bytes"),
            F.lit(True).alias("is_record"),
            F.col("broken").isNotNull().alias("is_malformed"),
        )


def _read_binary_files(reader: Reader, folder: StoragePath) -> DataFrame:
    schema = build_schema(
        path=TEXT, modificationTime=TIMESTAMP, length=BIGINT, content=BINARY
    )
    return (
        reader.format("binaryFile")
        .schema(schema)
        .options(**_RECURSIVE_READ_OPTIONS)
        .load(folder.path)
    )


def _relative_file_name(folder: StoragePath, prefix: str = "") -> Column:
    """Return each row's file path relative to `folder`. Spark percent-encodes paths but leaves plus signs unescaped.

    Decoding is expensive and runs per row, so it is skipped for unencoded names directly under the folder.
    """
    path = F.col("_metadata.file_path")
    name = F.col("_metadata.file_name")
    can_skip_decoding = (
        path == F.concat(F.lit(f"{folder.absolute()}/"), name)
    ) & ~name.contains("%")
    depth = urlsplit(quote(folder.absolute(), safe="/:")).path.count("/")
    encoded_path = F.regexp_replace(
        path, rf"^[^/]*+(//[^/]*+)?+(/[^/]++){{{depth}}}/", ""
    )
    decoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.concat(
        F.lit(prefix), F.when(can_skip_decoding, name).otherwise(decoded_path)
    ).alias("file_name")


def _list_files(folder: StoragePath, prefix: str) -> DataFrame:
    listing_df = (
        _list_local_files(folder) if folder.is_posix() else _list_hadoop_files(folder)
    )
    return listing_df.withColumn("file_name", F.concat(F.lit(prefix), "file_name"))


def _list_local_files(folder: StoragePath) -> DataFrame:
    """List top-level entries in one task, then repartition to stat files and walk subfolders in parallel."""
    root = folder.absolute().removeprefix("file:").encode()

    def list_children(name: bytes) -> Iterator[dict]:
        with suppress(FileNotFoundError), os.scandir(
            os.path.join(root, name)
        ) as entries:
            for entry in entries:
                # Skip the checksum sidecar files that Hadoop writes and hides from its own listings.
                if not (entry.name.startswith(b".") and entry.name.endswith(b".crc")):
                    yield {"name": os.path.join(name, entry.name)}

    def walk_files(name: bytes) -> Iterator[dict]:
        with suppress(FileNotFoundError):
            status = os.stat(os.path.join(root, name))
            if S_ISDIR(status.st_mode):
                for child in list_children(name):
                    yield from walk_files(child["name"])
            else:
                yield {
                    "name": name,
                    "millis": status.st_mtime_ns // 1_000_000,
                    "size": status.st_size,
                }

    def flat_map_names(
        df: DataFrame, generate_rows: Callable[[bytes], Iterator[dict]], schema: str
    ) -> DataFrame:
        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for name in batch["name"].to_pylist()
                for row in generate_rows(name)
            )
            return (
                pa.RecordBatch.from_pylist(list(chunk))
                for chunk in batched(rows, _LISTING_BATCH_SIZE)
            )

        return df.mapInArrow(map_batches, schema)

    names_df = flat_map_names(
        create_literal_df(folder.spark, [{"name": b""}], build_schema(name=BINARY)),
        list_children,
        "name binary",
    )
    name_col = F.make_valid_utf8(F.col("name").cast(TEXT))
    repartitioned_df = names_df.filter(~name_col.isin(*_COMMIT_MARKERS)).repartition(
        "name"
    )
    files_df = flat_map_names(
        repartitioned_df, walk_files, "name binary, millis bigint, size bigint"
    )
    is_uploading = F.col("file_name").rlike(r"(^|/)\.[^/]*$") & (
        F.col("landed_at") >= datetime.now(UTC) - _UPLOAD_GRACE_PERIOD
    )
    return (
        files_df.select(name_col, F.timestamp_millis("millis"), "size")
        .toDF(*LISTING.names)
        .filter(~is_uploading)
    )


def _list_hadoop_files(folder: StoragePath) -> DataFrame:
    """List files on storage accessible only through the Hadoop API, which Python workers cannot call.

    Spark's file scans skip empty and hidden files, so those few are looked up individually on the driver.
    """
    spark, skipped_files = folder.spark, []
    if not (
        pending_names := [
            name for name in folder.names() if name not in _COMMIT_MARKERS
        ]
    ):
        return create_literal_df(spark, skipped_files, LISTING)
    scanned_df = (
        _read_binary_files(spark.read, folder)
        .select(_relative_file_name(folder), "modificationTime", "length")
        .toDF(*LISTING.names)
    )
    while pending_names:
        candidates_df = create_literal_df(
            spark,
            ({"file_name": name} for name in pending_names),
            build_schema(file_name=TEXT),
        )
        pending_names = []
        for (name,) in candidates_df.join(
            scanned_df, "file_name", "left_anti"
        ).collect():
            if (stat := (folder / name).stat()) is None:
                pending_names += [
                    f"{name}/{child}" for child in (folder / name).names()
                ]
            elif (
                not name.rpartition("/")[2].startswith(".")
                or stat[0] < datetime.now(UTC) - _UPLOAD_GRACE_PERIOD
            ):
                skipped_files.append(
                    dict(zip(LISTING.names, (name, *stat), strict=True))
                )
    return scanned_df.union(create_literal_df(spark, skipped_files, LISTING))
