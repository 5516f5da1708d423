"""Exploratory queries on readings and minute windows: filters, per-machine summaries, spot checks and samples."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.numbers import is_above, deterministic_uniform
from gaugeline.functions.times import parse_time
from gaugeline.operators.metrics import filter_error_windows, filter_overheating_windows
from gaugeline.operators.ordered import with_group_hash
from gaugeline.operators.shaping import (
    count_sparse_duplicates,
    union_by_name,
    get_top_n,
)
from gaugeline.schemas import BRONZE, SENSORS, SILVER

_READING_TIEBREAKERS = ("machine_id", *SENSORS, "status")


class ReadingsOverview(NamedTuple):
    """Three lazily evaluated views of raw readings."""

    total: DataFrame
    preview: DataFrame
    machines: DataFrame


def build_readings_overview(raw: DataFrame) -> ReadingsOverview:
    """Return the record count, a preview of ten arbitrary rows and a per-machine summary."""
    return ReadingsOverview(
        raw.agg(F.count("*").alias("records")), preview(raw), summarize_by_machine(raw)
    )


def project_readings(raw: DataFrame) -> DataFrame:
    """Select the four most commonly used columns."""
    return raw.select("machine_id", "temperature", "status", "timestamp")


def preview(df: DataFrame, count: int = 10) -> DataFrame:
    """Return up to `count` arbitrary rows. The scan stops once the limit is reached."""
    return df.limit(count)


def filter_hot_readings(raw: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Return readings with a temperature above `threshold`. Readings are not validated, so 999 and NaN pass."""
    return raw.filter(is_above("temperature", threshold)).select(*BRONZE.names)


def hot_flag(raw: DataFrame, threshold: float = 75.0) -> DataFrame:
    """Select the main reading columns and add an `is_hot` flag, which is false for a null temperature."""
    return project_readings(raw).withColumn(
        "is_hot", is_above("temperature", threshold).eqNullSafe(True)
    )


def summarize_by_machine(raw: DataFrame) -> DataFrame:
    """Return the mean temperature and reading count per machine, sorted by id.

    Outliers are included, and null ids form their own group.
    """
    summary = raw.groupBy("machine_id").agg(
        F.avg("temperature").alias("avg_temperature"), F.count("*").alias("event_count")
    )
    return summary.orderBy("machine_id")


def count_by_machine(raw: DataFrame) -> DataFrame:
    """Return the `count` of readings per machine. Null ids form their own group."""
    return raw.groupBy("machine_id").count()


def find_high_volume_machines(raw: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Find machines that account for at least `min_percent` of the readings with a non-null id.

    Each task shuffles only one count per machine, which is cheap enough that `approx_rows` is exact and needs no sketch.
    """
    counts = count_by_machine(raw.filter(F.col("machine_id").isNotNull()))
    total = counts.agg(F.sum("count")).scalar()
    with_total = counts.select(
        "machine_id", F.col("count").alias("approx_rows"), total.alias("total_rows")
    )
    return with_total.filter(
        F.col("approx_rows") * 100 >= F.col("total_rows") * min_percent
    )


def get_latest_raw_readings(
    raw: DataFrame, count: int = 5, parsed: bool = False
) -> DataFrame:
    """Return the latest `count` readings by timestamp string, or by parsed time if `parsed` is true.

    With string ordering, malformed timestamps can sort first.
    """
    sort_key = parse_time(F.col("timestamp")) if parsed else F.col("timestamp")
    return get_top_n(
        raw.select(*BRONZE.names), count, sort_key.desc(), *_READING_TIEBREAKERS
    )


def latest_clean(clean: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest `count` valid readings."""
    return get_top_n(
        clean.select(*SILVER.names), count, F.desc("event_time"), *_READING_TIEBREAKERS
    )


def get_latest_readings_by_layer(
    raw: DataFrame, clean: DataFrame, count: int = 5
) -> DataFrame:
    """Union the latest bronze and silver readings, labelled by `layer`."""
    latest_by_layer = {
        "bronze": get_latest_raw_readings(raw, count),
        "silver": latest_clean(clean, count),
    }
    return union_by_name(
        df.select(F.lit(layer).alias("layer"), "*")
        for layer, df in latest_by_layer.items()
    )


def get_earliest_windows(gold: DataFrame, count: int = 20) -> DataFrame:
    """Return the earliest `count` minute windows, breaking ties by machine id."""
    return get_top_n(gold, count, "window_start", "machine_id")


def get_latest_windows(gold: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest `count` minute windows, breaking ties by machine id."""
    return get_top_n(gold, count, F.desc("window_start"), "machine_id")


def window_spot_checks(gold: DataFrame) -> DataFrame:
    """Union the earliest, latest overheating and latest error windows, labelled by `list_name`."""
    spot_checks = {
        "earliest": get_earliest_windows(gold),
        "latest_overheating": get_latest_windows(filter_overheating_windows(gold)),
        "latest_errors": get_latest_windows(filter_error_windows(gold)),
    }
    return union_by_name(
        df.select(F.lit(name).alias("list_name"), "*")
        for name, df in spot_checks.items()
    )


def sample_per_machine(
    raw: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Sample `sample_size` rows per machine, uniformly without replacement and deterministically for a given seed.

    Each row gets a random exponential sort key (`waiting_time`), and the rows with the smallest keys are selected. For
    a heavily duplicated row, only the `sample_size` smallest keys are generated: each is the previous key plus an
    exponential draw divided by the number of remaining duplicates.
    """
    fields = [column for column in raw.columns if column != "machine_id"]
    copies = F.col("copies")
    copy_no = F.col("copy_no")

    def draw_increment(index: Column) -> Column:
        return -F.log1p(-deterministic_uniform(seed, "sample", ["row_hash", index])) / (
            copies - index
        )

    increment_sum = F.aggregate(
        F.sequence(F.lit(0), copy_no),
        F.lit(0.0),
        lambda acc, index: acc + draw_increment(index),
    )
    sort_key = F.when(copy_no == 0, draw_increment(copy_no)).otherwise(increment_sum)
    # Spark applies the per-machine limit within each task before shuffling for this window.
    sample_window = Window.partitionBy("group_hash", "machine_id").orderBy(
        "waiting_time", *fields
    )
    sampled = (
        with_group_hash(count_sparse_duplicates(raw), "machine_id")
        .withColumn("row_hash", F.xxhash64(*raw.columns))
        .withColumn(
            "copy_no",
            F.explode(
                F.sequence(
                    F.lit(0), F.least(copies, F.lit(sample_size)).cast("int") - 1
                )
            ),
        )
        .withColumn("waiting_time", sort_key)
        .withColumn("sample_no", F.row_number().over(sample_window))
        .filter(F.col("sample_no") <= sample_size)
    )
    group_sizes = count_by_machine(raw).toDF("group_id", "group_rows")
    with_group_size = sampled.join(
        group_sizes, F.col("machine_id").eqNullSafe(F.col("group_id"))
    )
    return with_group_size.select("machine_id", "sample_no", "group_rows", *fields)
