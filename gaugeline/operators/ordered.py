"""Order-dependent operations on keys with too many rows for one task.

A plain window shuffles all rows of a key to one task. These operators split each key into blocks by time or value, sort
only within a block, and carry state between blocks through one summary row per block.
"""

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.numbers import ceil_div
from gaugeline.functions.times import SECONDS_PER_MINUTE, floor_time, shift_time
from gaugeline.operators.shaping import count_duplicates, union_by_name
from gaugeline.schemas import DOUBLE, build_schema

BLOCK_SECONDS = 10 * SECONDS_PER_MINUTE

PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# Maps a group size to a 1-based rank in ascending order.
RankFn = Callable[[Column], Column]

RecurrenceFn = Callable[[np.ndarray, float | None], np.ndarray]


def time_block(timestamp: Column | str) -> Column:
    """Return the start of the time block that contains `timestamp`."""
    return floor_time(timestamp, BLOCK_SECONDS)


def with_group_hash(rows: DataFrame, *keys: str) -> DataFrame:
    """Add `group_hash`, a hash of `keys` to use as the leading key in large sorts that only serve to group rows.

    Spark's fast prefix sort compares the first eight bytes of the first key, which are the same for most machine ids.
    """
    return rows.withColumn("group_hash", F.xxhash64(*keys))


def with_preceding_aggregate(
    rows: DataFrame,
    output_col: str,
    agg_fn: Callable[[str], Column],
    value: Column,
    *,
    key: str,
    block: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add `output_col`: `agg_fn` of `value` over all preceding rows of the key, or null for its first row.

    `agg_fn` must give the same result when applied to partial aggregates, as `F.max` and `F.sum` do, and `block` must
    be non-decreasing in `order`.
    """
    blocked_rows = rows.withColumns(
        {"_block": block, "_value": value, "_own": F.lit(True)}
    )
    preceding_blocks = (
        Window.partitionBy(key).orderBy("_block").rowsBetween(*PRECEDING_FRAME)
    )
    prefix_aggregates = (
        blocked_rows.groupBy(key, "_block")
        .agg(agg_fn("_value").alias("_value"))
        .withColumns(
            {"_value": agg_fn("_value").over(preceding_blocks), "_own": F.lit(False)}
        )
    )
    preceding_rows = (
        Window.partitionBy(key, "_block")
        .orderBy("_own", *order)
        .rowsBetween(*PRECEDING_FRAME)
    )
    aggregated = union_by_name([blocked_rows, prefix_aggregates]).withColumn(
        output_col, agg_fn("_value").over(preceding_rows)
    )
    return aggregated.filter("_own").select(*rows.columns, output_col)


def with_lead_columns(
    rows: DataFrame, columns: Sequence[str], *, key: str, time: str, within: int
) -> DataFrame:
    """Add `next_<column>` from the key's next row, or null if that row is more than `within` seconds later.

    Timestamps must be unique per key. Each block overlaps the first `within` seconds of the next block.
    """
    if within > BLOCK_SECONDS:
        raise ValueError(f"cannot look further ahead than {BLOCK_SECONDS} seconds")
    row_block = time_block(time)
    overlap_block = time_block(shift_time(time, -within))
    blocks = F.when(row_block == overlap_block, F.array(row_block)).otherwise(
        F.array(row_block, overlap_block)
    )
    blocked_rows = with_group_hash(
        rows.withColumn("_block", F.explode(blocks)), key, "_block"
    )
    block_window = Window.partitionBy("group_hash", key, "_block").orderBy(time)
    is_next_in_range = F.lead(time).over(block_window) <= shift_time(time, within)
    lead_columns = {
        f"next_{column}": F.when(is_next_in_range, F.lead(column).over(block_window))
        for column in columns
    }
    return (
        blocked_rows.withColumns(lead_columns)
        .filter(F.col("_block") == row_block)
        .select(*rows.columns, *lead_columns)
    )


def asof_join(
    probes: DataFrame, history: DataFrame, *, key: str, probe_time: str, time: str
) -> DataFrame:
    """As-of join each probe to the latest strictly earlier `history` row with the same key, or to nulls if none exists.

    Ties are broken by the greatest values, in `history`'s column order. Only blocks that contain a probe are sorted;
    any other block contributes just its last row.
    """
    latest_row = F.max(
        F.struct(
            time, *(column for column in history.columns if column not in (key, time))
        )
    ).alias("_row")
    blocked_history = history.withColumn("_block", time_block(time))
    blocked_probes = probes.withColumns(
        {
            "_block": time_block(probe_time),
            "_at": F.col(probe_time),
            "_asks": F.lit(True),
        }
    )
    probe_blocks = blocked_probes.select(key, "_block", "_asks").distinct()

    latest_per_block = (
        with_group_hash(blocked_history, key, "_block")
        .groupBy("group_hash", key, "_block")
        .agg(latest_row)
    )
    preceding_blocks = (
        Window.partitionBy(key)
        .orderBy("_block", F.asc_nulls_last("_asks"))
        .rowsBetween(*PRECEDING_FRAME)
    )
    latest_before_block = (
        union_by_name([latest_per_block, probe_blocks])
        .withColumn("_row", F.max("_row").over(preceding_blocks))
        .filter("_asks")
    )

    candidates = blocked_history.join(probe_blocks, [key, "_block"], "left_semi")
    latest_per_timestamp = candidates.groupBy(
        F.col(time).alias("_at"), key, "_block"
    ).agg(latest_row)
    preceding_rows = (
        Window.partitionBy(key, "_block")
        .orderBy("_at", F.asc_nulls_last("_asks"))
        .rowsBetween(*PRECEDING_FRAME)
    )
    timeline = union_by_name(
        [blocked_probes, latest_per_timestamp, latest_before_block.drop("_asks")]
    )
    joined = timeline.withColumn("_row", F.max("_row").over(preceding_rows)).filter(
        "_asks"
    )
    return joined.select(*probes.columns, "_row.*")


def percentile_rank(percentile: int) -> RankFn:
    """Return a function that maps a group size to the rank of `percentile`, rounded up (nearest-rank method)."""
    return lambda size: ceil_div(size * percentile, 100)


def compute_order_statistics(
    histogram: DataFrame,
    keys: Sequence[str],
    rank_fns: Mapping[str, RankFn],
    band_width: float = 1.0,
) -> DataFrame:
    """Compute exact order statistics per non-null key: one column with the observed value at each rank in `rank_fns`.

    `histogram` holds the frequency (`copies`) of each `value`. Counts per value band locate the ranks, and only the
    bands that contain a requested rank are sorted.
    """
    banded = histogram.withColumn("_band", F.floor(F.col("value") / band_width))
    group_window = Window.partitionBy(*keys).orderBy("_band")
    count_below = F.col("_below")
    size = F.col("_size")
    ranks = {name: rank_fn(F.col("_total")) for name, rank_fn in rank_fns.items()}
    target_bands = (
        banded.groupBy(*keys, "_band")
        .agg(F.sum("copies").alias("_size"))
        .withColumns(
            {
                "_below": F.sum(size).over(group_window.rowsBetween(*CUMULATIVE_FRAME))
                - size,
                "_total": F.sum(size).over(group_window.rowsBetween(*UNBOUNDED_FRAME)),
            }
        )
        .filter(
            reduce(
                operator.or_,
                (
                    rank.between(count_below + 1, count_below + size)
                    for rank in ranks.values()
                ),
            )
        )
    )
    band_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy("value")
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    ranked = banded.join(target_bands, [*keys, "_band"]).withColumn(
        "_rank", count_below + F.sum("copies").over(band_window)
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.min(F.when(F.col("_rank") >= rank, F.col("value"))).alias(name)
            for name, rank in ranks.items()
        )
    )


def with_median(
    rows: DataFrame, value: str, keys: Sequence[str], *, median: str, size: str
) -> DataFrame:
    """Add each group's exact `median` and its `size`, for groups of a known, moderate size.

    The median is found by rank in a sort that can spill to disk; Spark's own `median` holds a group's values in memory.
    """
    group_window = Window.partitionBy(*keys).orderBy(value)
    ranked = rows.withColumns(
        {
            "_rank": F.row_number().over(group_window),
            size: F.count("*").over(group_window.rowsBetween(*UNBOUNDED_FRAME)),
        }
    )
    is_middle = F.abs(F.col("_rank") - (F.col(size) + 1) / 2) <= 0.5
    median_value = F.avg(F.when(is_middle, F.col(value))).over(
        group_window.rowsBetween(*UNBOUNDED_FRAME)
    )
    return ranked.withColumn(median, median_value).drop("_rank")


def with_banded_median(
    rows: DataFrame, value: str, keys: Sequence[str], *, median: str, size: str
) -> DataFrame:
    """Compute `with_median` for groups of any size. This scans `rows` several times but avoids sorting whole groups."""
    median_rank_fns = {
        "_lower": percentile_rank(50),
        "_upper": lambda count: ceil_div(count + 1, 2),
    }
    histogram = count_duplicates(rows.select(*keys, F.col(value).alias("value")))
    group_sizes = histogram.groupBy(*keys).agg(F.sum("copies").alias(size))
    group_stats = group_sizes.join(
        compute_order_statistics(histogram, keys, median_rank_fns, band_width=0.05),
        list(keys),
    )
    median_value = (F.col("_lower") + F.col("_upper")) / 2
    return rows.join(group_stats, list(keys)).select(
        *rows.columns, size, median_value.alias(median)
    )


def with_recurrence(
    rows: DataFrame,
    output_col: str,
    recurrence_fn: RecurrenceFn,
    value: str,
    *,
    key: str,
    order: str,
) -> DataFrame:
    """Add `output_col` by applying `recurrence_fn` to each key's values in order.

    Use this for recurrences that window functions cannot express, on series with about one row per minute. Rows are
    streamed in Arrow batches, so a whole series is never held in memory: `recurrence_fn` receives one chunk as an array,
    along with the previous result, or None at the start of the series.
    """

    def apply_recurrence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_key, previous_result = None, None
        for batch in batches:
            key_runs = pc.run_end_encode(batch[key])
            results = []
            chunks = np.split(
                batch[value].to_numpy(), key_runs.run_ends.to_numpy()[:-1]
            )
            for chunk_key, chunk in zip(
                key_runs.values.to_pylist(), chunks, strict=True
            ):
                results.append(
                    recurrence_fn(
                        chunk, previous_result if chunk_key == previous_key else None
                    )
                )
                previous_key = chunk_key
                previous_result = results[-1][-1]
            yield batch.append_column(output_col, pa.array(np.concatenate(results)))

    sorted_rows = rows.repartition(key).sortWithinPartitions(key, order)
    return sorted_rows.mapInArrow(
        apply_recurrence, build_schema(rows.schema, **{output_col: DOUBLE})
    )
