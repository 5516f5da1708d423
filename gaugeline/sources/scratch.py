"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugeline.session import default_settings, is_local
from gaugeline.sources.storage import PARQUET_SETTINGS, StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are not needed once the table is written, and would otherwise remain until garbage collection.
_TABLE_SETTINGS = {
    **PARQUET_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`. Only a single machine may do without one."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    parent = StoragePath(spark, get_shared_folder(spark))
    return parent.temporary_child(f"gaugeline-{purpose}-{uuid.uuid4().hex}").path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch table and read them back, so they are computed only once.

    This truncates lineage in a way that survives executor loss and gives the planner accurate size statistics.
    """
    return _materialize_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, purpose)
    )


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like `materialize` for intermediate results. Its tables are deleted when the context exits."""
    folder = StoragePath(spark, create_scratch_folder(spark, purpose))
    try:
        yield lambda rows: _materialize_to_parquet(
            rows, (folder / uuid.uuid4().hex).path
        )
    finally:
        folder.discard_temporary()


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with default_settings(spark, _TABLE_SETTINGS):
        rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lineage is kept, so executor loss only causes recomputation."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
