"""General-purpose reshaping: unions, top-N, single-row summaries, duplicate counting and repartitioning."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.sources.storage import StoragePath

# About a million readings, which one task can aggregate in a few hundred megabytes of memory.
STORED_BYTES_PER_TASK = 8 << 20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with distinct column names into one row, computing them in parallel without a join."""
    unioned = union_by_name(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column with one row per record. Records map the same names to columns, aggregates or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def get_top_n(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the first `n` rows by `order`, with a leading `position` column. Each task keeps only its local top `n`."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions, for rows that are small but expensive to process."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its number of occurrences in `copies`."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def count_sparse_duplicates(df: DataFrame) -> DataFrame:
    """Run `count_duplicates` on rows that are mostly distinct, such as whole readings.

    Partial aggregation of such rows does not shrink the shuffle and holds a task's whole input in memory. A large input
    is therefore repartitioned first, in proportion to its size. Duplicates hash to one task and share one counter.
    """
    num_partitions = _get_input_bytes(df) // STORED_BYTES_PER_TASK
    is_large = num_partitions > df.sparkSession.sparkContext.defaultParallelism
    return count_duplicates(
        df.repartition(num_partitions, *df.columns) if is_large else df
    )


def number_duplicates(df: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Add a 1-based `copy_no` that distinguishes duplicate rows, independent of partitioning.

    Duplicates are counted and then exploded again. A row with more than `chunk` copies is exploded in chunks across tasks.
    """
    row_counts = count_sparse_duplicates(df)
    copies = F.col("copies")
    first_copy = F.col("first_copy")
    one = F.lit(1).cast("long")
    single_chunk_rows = row_counts.filter(copies <= chunk).withColumn("first_copy", one)
    multi_chunk_rows = row_counts.filter(copies > chunk).withColumn(
        "first_copy", F.explode(F.sequence(one, copies, one * chunk))
    )
    copy_numbers = F.sequence(first_copy, F.least(first_copy + chunk - 1, copies))
    return single_chunk_rows.union(
        repartition_by_keys(multi_chunk_rows, "first_copy")
    ).select(*df.columns, F.explode(copy_numbers).alias("copy_no"))


def _get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of `df`, without opening them."""
    return sum(
        StoragePath(df.sparkSession, unquote(file)).size() for file in df.inputFiles()
    )
