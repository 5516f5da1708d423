"""File operations that the DataFrame API lacks, for any file system that Spark supports."""

import json
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Spark's default timestamp encoding has no column statistics, which prevents data skipping on time filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# A stored reading takes about ten bytes, so Spark's defaults would assign over ten million to one task. The default
# 4 MB open cost also causes skew: tiny files from outlier dates fill most tasks, leaving the remaining data to a few.
BALANCED_READ_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "128k",
}


def file_writer(df: DataFrame, mode: str) -> DataFrameWriter:
    """Return a writer for a folder shared with earlier jobs. Overwrite mode replaces only partitions that receive rows.

    The attempt id is random because, with Hadoop's default, the commit would also publish a killed job's task output.
    """
    options = {
        "partitionOverwriteMode": "dynamic",
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
    }
    return df.write.mode(mode).options(**options)


def file_stream_reader(
    spark: SparkSession, max_files: int | None = None, max_age_days: int = 36_500
) -> DataStreamReader:
    """Return a stream reader that processes at most `max_files` new files per micro-batch.

    Files with a modification time more than `max_age_days` before the newest file read are no longer tracked or read.
    """
    reader = spark.readStream.option("maxFileAge", f"{max_age_days}d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


@dataclass(frozen=True)
class StoragePath:
    """A file or folder on local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def absolute(self) -> str:
        """Return the fully qualified path, which resolves to the same location in any application."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def is_posix(self) -> bool:
        """Return whether this path is on a local or mounted file system."""
        return self.absolute().startswith("file:")

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        file_system, path = self._resolve()
        if not file_system.mkdirs(path):
            raise OSError(f"cannot create the folder {self.path}")

    def count(self, pattern: str) -> int:
        """Count the paths under this folder that match the glob `pattern`."""
        file_system, glob = (self / pattern)._resolve()
        return len(file_system.globStatus(glob) or [])

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this folder that match the glob `pattern`."""
        file_system, glob = (self / pattern)._resolve()
        depth = pattern.count("/") + 1
        matches = [
            status.getPath().toString() for status in file_system.globStatus(glob) or []
        ]
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def names(self) -> list[str]:
        """List all names in this folder, including hidden ones. They are fetched as one string to reduce Py4J calls."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        joined_paths = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return [entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry]

    def stat(self) -> tuple[datetime, int] | None:
        """Return the modification time and size of this file, or None if it is a folder or missing."""
        file_system, path = self._resolve()
        if not file_system.isFile(path):
            return None
        status = file_system.getFileStatus(path)
        return (
            datetime.fromtimestamp(status.getModificationTime() / 1000, UTC),
            status.getLen(),
        )

    def size(self) -> int:
        """Return the size of this file in bytes, or 0 if it is a folder or missing."""
        return stat[1] if (stat := self.stat()) else 0

    def read_note(self) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Parse a small JSON file, or return None if it is missing, empty or was truncated by a crash."""
        try:
            return json.loads(self.read_note() or "null")
        except json.JSONDecodeError:
            return None

    def write_note(self, text: str) -> None:
        """Write `text` to a small file, overwriting any existing content."""
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: "StoragePath") -> None:
        file_system, path = self._resolve()
        if not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def temporary_child(self, name: str) -> "StoragePath":
        """Create a subfolder that is deleted when the application exits."""
        child = self._new_child(name)
        file_system, path = child._resolve()
        file_system.deleteOnExit(path)
        return child

    def discard_temporary(self) -> None:
        """Immediately delete a folder created by `temporary_child`. This is a no-op for any other path."""
        file_system, path = self._resolve()
        if file_system.cancelDeleteOnExit(path):
            file_system.delete(path, True)

    @contextmanager
    def working_child(self, name: str) -> Iterator["StoragePath"]:
        """Create a subfolder that is deleted if the block succeeds and kept for recovery if it fails."""
        child = self._new_child(name)
        yield child
        file_system, path = child._resolve()
        file_system.delete(path, True)

    def _new_child(self, name: str) -> "StoragePath":
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        child.make_folder()
        return child

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
