"""Utilities for building a Spark session and temporarily applying job settings to an existing one."""

import os
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# A task writes only a few date or hour partitions, so it can keep a writer open for each and skip the sort.
# Changing this setting during a write fails that write, so use it only on sessions that are not shared.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_COMMON_SETTINGS = {
    **CONCURRENT_WRITER_SETTINGS,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, short jobs are dominated by code generation and zeroing memory pages. Streams that share a class
# loader also share the codegen cache, and small pages are cheap to allocate.
_LOCAL_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.buffer.pageSize": "4m",
}

# Number of active `default_settings` contexts using each (session, config key) pair.
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_SETTING_REF_COUNTS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build the Spark session for the CLI. `master` defaults to the one passed to `spark-submit`."""
    tuning = _LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("gaugeline").config(
        map={**_COMMON_SETTINGS, **tuning, **(options or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_missing_defaults(
        spark,
        {"spark.sql.session.timeZone": "UTC", **get_local_parallelism_settings(spark)},
    )
    return spark


def get_local_parallelism_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that match parallelism to a local session's core count, or an empty dict on a cluster.

    Spark's defaults would use 200 state partitions per stream, one listing task per date partition, and only one or
    two tasks for a file of a few megabytes.
    """
    if not is_local(spark):
        return {}
    num_cores = str(spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": num_cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the Python workers' PYTHONPATH in local mode. On a cluster it is shipped with the job."""
    if is_local(spark):
        worker_env = spark.sparkContext.environment
        import_root = str(Path(__file__).resolve().parents[1])
        python_paths = [
            path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
        ]
        if import_root not in python_paths:
            worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, import_root])


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply `defaults` for the duration of the context, without overriding values already set on the session.

    Settings are reference-counted and unset only when no thread is still using them.
    """
    with _SETTING_REF_COUNTS_LOCK:
        applied_keys = _apply_missing_defaults(spark, defaults)
        setting_refs = [
            (spark, key)
            for key in defaults
            if key in applied_keys or _SETTING_REF_COUNTS[spark, key]
        ]
        _SETTING_REF_COUNTS.update(setting_refs)
    try:
        yield
    finally:
        with _SETTING_REF_COUNTS_LOCK:
            _SETTING_REF_COUNTS.subtract(setting_refs)
            for _, key in setting_refs:
                if not _SETTING_REF_COUNTS[spark, key]:
                    del _SETTING_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def _apply_missing_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys
