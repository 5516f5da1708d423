"""Clustering of machines on the same line that overheat at the same time.

The number of links can be quadratic in a line's size, so the full edge list is never materialized. Machines with
identical overheating minutes are deduplicated into one pattern, each line's patterns are partitioned into blocks of
bounded size, and each task compares two blocks that share minutes. A task emits one row per pattern, with the number
of machines it links to and a representative pattern of its connected component.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.times import SECONDS_PER_MINUTE
from gaugeline.operators.components import find_connected_components
from gaugeline.operators.fleet import join_machine_attribute
from gaugeline.operators.shaping import repartition_by_keys
from gaugeline.operators.skew import salted_join
from gaugeline.settings import OVERHEAT_LIMIT
from gaugeline.sources.scratch import materialize

# A pattern uses one slot in its block per this many minutes, so blocks with long histories hold fewer patterns.
MINUTES_PER_SLOT = 2048


def find_overheating_clusters(
    clean: DataFrame,
    machines: DataFrame,
    min_shared_minutes: int = 3,
    overheat_limit: float = OVERHEAT_LIMIT,
    block_size: int = 1024,
) -> DataFrame:
    """Return one row per machine sharing at least `min_shared_minutes` overheating minutes with another on its line.

    A cluster is a connected component of these links, identified by its smallest machine id.
    """
    hot_minutes = (
        clean.filter(F.col("temperature") > overheat_limit)
        .groupBy("machine_id")
        .agg(
            F.sort_array(
                F.collect_set(
                    F.floor(F.unix_seconds("event_time") / SECONDS_PER_MINUTE)
                )
            ).alias("minutes")
        )
        .filter(F.size("minutes") >= min_shared_minutes)
    )
    hashed = hot_minutes.withColumn(
        "digest", F.unhex(F.sha2(F.to_json("minutes"), 256))
    )
    members = materialize(
        join_machine_attribute(hashed, machines, "line_id"), "hot-minutes"
    )
    patterns = members.groupBy("line_id", "digest").agg(
        F.min("machine_id").alias("pattern"),
        F.count("*").alias("machines"),
        F.min(F.col("minutes")[0]).alias("onset"),
        F.min(F.size("minutes")).alias("length"),
    )
    histories = members.select(F.col("machine_id").alias("pattern"), "minutes")
    pattern_links = materialize(
        _compare_block_pairs(patterns, histories, min_shared_minutes, block_size),
        "pattern-links",
    )
    link_counts = pattern_links.groupBy("pattern").agg(F.sum("links").alias("links"))
    roots = find_connected_components(
        pattern_links.select("pattern", "anchor")
    ).withColumnRenamed("node", "pattern")
    linked_patterns = (
        patterns.join(link_counts, "pattern", "left")
        .join(roots, "pattern", "left")
        .withColumns(
            {
                "cluster_id": F.coalesce("root", "pattern"),
                "direct_links": F.coalesce("links", F.lit(0)) + F.col("machines") - 1,
            }
        )
        .filter(F.col("direct_links") > 0)
    )
    cluster_sizes = linked_patterns.groupBy("cluster_id").agg(
        F.sum("machines").alias("cluster_size")
    )
    clustered = members.join(
        linked_patterns.join(cluster_sizes, "cluster_id"), ["line_id", "digest"]
    )
    return clustered.select(
        "machine_id", "line_id", "cluster_id", "cluster_size", "direct_links"
    )


def assign_blocks(patterns: DataFrame, block_size: int) -> DataFrame:
    """Assign each `pattern` to a `block` of about `block_size` slots within its line.

    Patterns with a similar `onset` share a block, so blocks from different time ranges need not be compared. Each onset
    gets a range of slots and its patterns are hashed across that range, so no task has to number an entire line.
    """
    keyed = patterns.withColumn("start", F.struct("line_id", "onset"))
    slot_counts = keyed.groupBy("start").agg(
        F.sum(F.ceil(F.col("length") / MINUTES_PER_SLOT)).alias("seats")
    )
    first_slot = F.sum("seats").over(
        Window.partitionBy("start.line_id").orderBy("start.onset")
    ) - F.col("seats")
    with_slots = salted_join(
        keyed,
        slot_counts.withColumn("first_seat", first_slot),
        "start",
        "seats",
        "pattern",
    )
    slot = F.col("first_seat") + F.pmod(F.xxhash64("pattern"), "seats")
    return with_slots.select(
        *patterns.columns, F.floor(slot / block_size).alias("block")
    )


def find_candidate_block_pairs(pattern_blocks: DataFrame, min_shared: int) -> DataFrame:
    """Pair each `block` with every `other` block of its line, itself included, sharing at least `min_shared` minutes."""
    block_minutes = pattern_blocks.select(
        "line_id", F.explode("minutes").alias("minute"), "block"
    ).distinct()
    overlaps = block_minutes.join(
        block_minutes.withColumnRenamed("block", "other"), ["line_id", "minute"]
    )
    return (
        overlaps.groupBy("line_id", "block", "other")
        .count()
        .filter(F.col("count") >= min_shared)
        .drop("count")
    )


def _compare_block_pairs(
    patterns: DataFrame, histories: DataFrame, min_shared: int, block_size: int
) -> DataFrame:
    """Return the linked machine count (`links`) and component root (`anchor`) per linked pattern and block pair."""
    pattern_blocks = assign_blocks(patterns, block_size).select(
        "line_id", "pattern", "machines", "block"
    )
    pattern_blocks = materialize(pattern_blocks.join(histories, "pattern"), "patterns")
    pair_keys = ["line_id", "low_block", "high_block"]
    paired = pattern_blocks.join(
        find_candidate_block_pairs(pattern_blocks, min_shared), ["line_id", "block"]
    ).withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    )
    comparator = _make_block_comparator(min_shared)
    return (
        repartition_by_keys(paired, *pair_keys)
        .groupBy(*pair_keys)
        .applyInArrow(comparator, "pattern string, links long, anchor string")
    )


def _make_block_comparator(
    min_shared: int, chunk_size: int = 2048
) -> Callable[[pa.Table], pa.Table]:
    def count_shared_minutes(minutes: pa.ListArray) -> np.ndarray:
        """Count pairwise pattern overlaps by multiplying binary matrices at most `chunk_size` minutes wide."""
        rows = minutes.value_parent_indices().to_numpy()
        unique_minutes, columns = np.unique(
            minutes.flatten().to_numpy(), return_inverse=True
        )
        overlap_counts = np.zeros((len(minutes), len(minutes)), np.float32)
        for offset in range(0, len(unique_minutes), chunk_size):
            in_chunk = (columns >= offset) & (columns < offset + chunk_size)
            is_hot = np.zeros(
                (len(minutes), min(chunk_size, len(unique_minutes) - offset)),
                np.float32,
            )
            is_hot[rows[in_chunk], columns[in_chunk] - offset] = 1
            overlap_counts += is_hot @ is_hot.T
        return overlap_counts

    def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
        roots = np.full(len(adjacency), -1)
        for start in np.flatnonzero(adjacency.any(axis=1)):
            frontier = [start] if roots[start] < 0 else []
            while len(frontier):
                roots[frontier] = start
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
        return roots

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by("pattern")
        in_paired_block = (
            block_pair["other"].to_numpy()[:, None] == block_pair["block"].to_numpy()
        )
        adjacency = (
            count_shared_minutes(block_pair["minutes"].combine_chunks()) >= min_shared
        ) & in_paired_block
        np.fill_diagonal(adjacency, False)
        roots = find_component_roots(adjacency)
        linked_indices = np.flatnonzero(roots >= 0)
        return pa.table(
            {
                "pattern": block_pair["pattern"].take(linked_indices),
                "links": adjacency[linked_indices] @ block_pair["machines"].to_numpy(),
                "anchor": block_pair["pattern"].take(roots[linked_indices]),
            }
        )

    return compare_blocks
