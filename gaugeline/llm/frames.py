"""DataFrame utilities that are robust to key skew."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.sources.scratch import Materializer


def row_key(*content_cols: str) -> Column:
    """Build a join key from the id and a content hash. It is never null, so null or duplicate ids still join.

    The type exactly matches the type read back from a table, so a join on the key leaves the rows partitioned by it.
    """
    return F.struct("doc_id", F.xxhash64("text", *content_cols)).cast(
        "struct<doc_id: bigint, content: bigint>"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python records embedded as a literal in the query plan."""
    return spark.range(1, numPartitions=1).select(
        F.inline(
            F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")
        )
    )


def with_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    store: Materializer,
) -> DataFrame:
    """Add `before`, the sum of `value` over the preceding rows in the group, or 0 for the first row."""
    return _with_running_aggregate(
        df,
        group_cols,
        order_cols,
        value,
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
        store,
    )


def with_prefix_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    store: Materializer,
) -> DataFrame:
    """Add `before`, the maximum `value` over the preceding rows in the group, or null if there is none."""
    return _with_running_aggregate(
        df, group_cols, order_cols, value, F.max, F.greatest, store
    )


def _with_running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    store: Materializer,
) -> DataFrame:
    """Compute a running aggregate over evenly sized range partitions to spread large groups across tasks.

    Only a partition's last group can continue into the next, so only one row per partition is carried forward.
    """
    partitioned = store(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn(
        "group", F.struct(F.lit(0).alias("all"), *group_cols)
    )
    totals = partitioned.groupBy("range", "group").agg(aggregate(value).alias("total"))
    last_group_totals = totals.groupBy("range").agg(
        F.max("group").alias("group"), F.max_by("total", "group").alias("total")
    )
    carryover = last_group_totals.select(
        F.lead("range").over(Window.orderBy("range")).alias("next_range"),
        "group",
        aggregate("total")
        .over(Window.partitionBy("group").orderBy("range"))
        .alias("carried"),
    ).withColumnRenamed("next_range", "range")
    preceding_window = (
        Window.partitionBy("range", "group")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = partitioned.join(F.broadcast(carryover), ["range", "group"], "left")
    return joined.select(
        *df.columns,
        combine(F.col("carried"), aggregate(value).over(preceding_window)).alias(
            "before"
        ),
    )


def sample_per_label(df: DataFrame, label_col: str, per_label: int) -> list[Row]:
    """Sample up to `per_label` distinct rows for each label by hash.

    Each label's rows are hashed into `per_label` buckets so that no single task ranks them all. With high probability,
    the smallest few hashes from each bucket together include the label's smallest hashes overall.
    """
    hashed = df.distinct().select(
        F.xxhash64(*df.columns).alias("draw"), F.struct(*df.columns).alias("row")
    )
    bucket_window = Window.partitionBy(
        F.col("row")[label_col], F.pmod("draw", per_label)
    ).orderBy("draw")
    rows_by_label: dict[Any, list[Row]] = {}
    for _, row, _ in sorted(
        hashed.withColumn("place", F.row_number().over(bucket_window))
        .filter("place <= 8")
        .collect()
    ):
        rows_by_label.setdefault(row[label_col], []).append(row)
    return sorted(
        row for label_rows in rows_by_label.values() for row in label_rows[:per_label]
    )
