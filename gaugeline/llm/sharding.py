"""Sharding by balanced label propagation (Ugander and Backstrom, WSDM 2013), using only DataFrame operations.

Shards start out balanced. In each round, documents propose moving to the shard that holds most of their
neighbours, and the highest-gain moves are accepted as long as every shard stays within its capacity bounds.
"""

import heapq
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.frames import create_literal_df, with_prefix_sum, unique_column_name
from gaugeline.operators.shaping import explode_records
from gaugeline.operators.skew import salted_join
from gaugeline.sources.scratch import Materializer, materialize, scratch_tables

ROW_OVERHEAD = 8

# Nodes larger than this fraction of the mean shard size are assigned individually. There are at most 50 per shard.
_LARGE_NODE_FRACTION = 0.02

# Moves are grouped by source, target and gain bucket. This limit or the number of shard pairs bounds the group count.
_MAX_MOVE_GROUPS = 150_000
_GAIN_BUCKETS = 4


@dataclass(frozen=True)
class MoveGroup:
    """Proposed moves from one shard to another that are accepted or rejected together."""

    shard: int
    wanted: int
    priority: int
    size: int


def shared_line_keys(text: Column | str = "text", min_chars: int = 80) -> Column:
    """Return the distinct hashes of a text's long lines, as link keys that near-duplicates tend to share."""
    return F.array_distinct(
        _hash_each(
            F.filter(F.split(text, "\n"), lambda line: F.length(line) >= min_chars)
        )
    )


def assign_shards(
    docs: DataFrame,
    shards: int,
    link_keys: Column | None = None,
    slack: float = 0.02,
    rounds: int = 4,
) -> DataFrame:
    """Build a manifest of each row's `doc_id`, `size`, `text_crc32`, zero-based `shard` and consecutive `slot` from 0.

    `size` is the text's UTF-8 byte length plus `ROW_OVERHEAD`. Documents are linked if their `link_keys` arrays share
    a value; the default is `shared_line_keys`. Identical texts move as one node unless they would exceed a shard's
    capacity, in which case they are split by id. No move takes a shard more than `slack` away from the mean size.

    Null texts have zero bytes and a null checksum, and count as identical. A text larger than a shard is still
    assigned to one. Every row gets its own slot within its shard, including duplicates and rows with a null id. Empty
    input gives empty output. Ties are broken by hash, so the result does not depend on the input partitioning. Other
    columns are ignored, regardless of name.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    keys = (
        shared_line_keys()
        if link_keys is None
        else _hash_each(F.array_compact(link_keys))
    )
    metadata = docs.select(
        *_document_key_columns(),
        F.xxhash64("text").alias("text_hash"),
        F.array_distinct(keys).alias("keys"),
    )
    with scratch_tables(docs.sparkSession, "sharding") as store:
        rows = store(metadata)
        mean_size = (rows.agg(F.sum("size")).first()[0] or 1) / shards
        members = store(_assign_nodes(rows, mean_size * (1 + slack), store))
        nodes = store(
            members.groupBy("node").agg(
                F.sum("size").alias("bytes"), F.count("*").alias("members")
            )
        )
        labels = _assign_initial_shards(nodes, shards, mean_size, store)
        edges = store(_build_star_edges(members, store))
        labels = _propagate_labels(
            labels,
            edges,
            shards,
            (mean_size * (1 - slack), mean_size * (1 + slack)),
            rounds,
            store,
        )
        assigned = store(
            salted_join(members.drop("keys"), labels, "node", "members", "doc_id")
        )
        numbered = with_prefix_sum(
            assigned, ["shard"], ["doc_id", "text_hash"], F.lit(1), store
        )
        manifest = numbered.select(
            "doc_id", "size", "text_crc32", "shard", F.col("before").alias("slot")
        )
        return materialize(manifest, "manifest")


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write `docs` to a new Parquet folder per shard, in slot order. Columns named `shard` or `slot` are replaced."""
    key_col = unique_column_name(docs, "key")
    copy_col = unique_column_name(docs, "copy")
    row_num = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    slots = manifest.select(
        F.struct("doc_id", "size", "text_crc32").alias(key_col), "shard", "slot"
    )
    keyed = docs.drop("shard", "slot").withColumn(
        key_col, F.struct(*_document_key_columns())
    )
    joined = (
        keyed.withColumn(copy_col, row_num)
        .join(slots.withColumn(copy_col, row_num), [key_col, copy_col])
        .drop(key_col, copy_col)
    )
    ordered = joined.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def select_feasible_moves(
    groups: list[MoveGroup], loads: dict[int, int], capacity: tuple[float, float]
) -> list[MoveGroup]:
    """Return the groups that can move together without pushing any shard outside, or further outside, `capacity`.

    Moves in opposite directions offset each other, so all are accepted initially. Each overloaded or underloaded
    shard then rejects its lowest-priority incoming or outgoing group, until all constraints hold.
    """
    min_load, max_load = capacity
    projected_loads = defaultdict(int, loads)
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    accepted = set(groups)
    for group in sorted(
        groups, key=lambda group: (-group.priority, group.shard, group.wanted)
    ):
        outgoing[group.shard].append(group)
        incoming[group.wanted].append(group)
        projected_loads[group.shard] -= group.size
        projected_loads[group.wanted] += group.size
    pending_shards = sorted(projected_loads)
    while pending_shards:
        shard = pending_shards.pop()
        if projected_loads[shard] > max(max_load, loads.get(shard, 0)):
            group = incoming[shard].pop()
        elif projected_loads[shard] < min(min_load, loads.get(shard, 0)):
            group = outgoing[shard].pop()
        else:
            continue
        if group in accepted:
            accepted.remove(group)
            projected_loads[group.shard] += group.size
            projected_loads[group.wanted] -= group.size
        pending_shards += [group.shard, group.wanted]
    return [group for group in groups if group in accepted]


def _hash_each(values: Column) -> Column:
    return F.transform(values, lambda value: F.xxhash64(value))


def _document_key_columns() -> list[Column]:
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD
    return [
        F.col("doc_id"),
        size.alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    ]


def _assign_nodes(rows: DataFrame, capacity: float, store: Materializer) -> DataFrame:
    """Assign one `node` per distinct text, splitting those over `capacity` into parts of about a quarter shard."""
    text_sizes = rows.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    n_parts = F.ceil(4 * F.col("bytes") / capacity).alias("parts")
    oversized_texts = F.broadcast(
        store(text_sizes.filter(F.col("bytes") > capacity).select("text_hash", n_parts))
    )
    node = F.xxhash64("text_hash", F.pmod(F.xxhash64("doc_id"), "parts"))
    return (
        rows.join(oversized_texts, "text_hash", "left")
        .withColumn("node", node)
        .drop("parts")
    )


def _assign_initial_shards(
    nodes: DataFrame, n_shards: int, mean_size: float, store: Materializer
) -> DataFrame:
    """Assign large nodes to the least-loaded shard, largest first, then fill the remaining capacity with the rest."""
    spark = nodes.sparkSession
    is_large = F.col("bytes") > _LARGE_NODE_FRACTION * mean_size
    loads = [(0, shard) for shard in range(n_shards)]
    large = []
    for row in sorted(
        nodes.filter(is_large).collect(), key=lambda row: (-row.bytes, row.node)
    ):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + row.bytes, shard))
        large.append({**row.asDict(), "shard": shard})
    loads.sort()
    small_bytes = mean_size * n_shards - sum(load for load, _ in loads)
    target_load = min(
        (small_bytes + total) / count
        for count, total in enumerate(accumulate(load for load, _ in loads), 1)
    )
    free_space = [
        (target_load - load, shard) for load, shard in loads if load < target_load
    ] or [(0, 0)]
    bounds = F.lit(
        [float(bound) for bound in accumulate(free for free, _ in free_space[:-1])]
    ).cast("array<double>")
    bucket_index = F.size(
        F.filter(bounds, lambda bound: bound <= F.col("before") + F.col("bytes") / 2)
    )
    shuffled = nodes.filter(~is_large).withColumn("order", F.xxhash64("node"))
    small = with_prefix_sum(shuffled, [], ["order"], F.col("bytes"), store)
    small = small.withColumn(
        "shard", F.lit([shard for _, shard in free_space])[bucket_index]
    ).drop("order", "before")
    return small.unionByName(
        create_literal_df(
            spark, large, "node bigint, bytes bigint, members bigint, shard int"
        )
    )


def _build_star_edges(members: DataFrame, store: Materializer) -> DataFrame:
    """Build a bidirectional star graph per link key, which connects its nodes without generating all pairs."""
    node_keys = store(members.select("node", F.explode("keys").alias("key")).distinct())
    hubs = node_keys.groupBy("key").agg(
        F.min("node").alias("hub"), F.count("*").alias("holders")
    )
    spokes = salted_join(
        node_keys, store(hubs.filter("holders > 1")), "key", "holders", "node"
    ).filter("node != hub")
    node, hub = F.col("node"), F.col("hub")
    return spokes.select(
        explode_records(
            [{"node": node, "neighbour": hub}, {"node": hub, "neighbour": node}]
        )
    ).distinct()


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    n_shards: int,
    capacity: tuple[float, float],
    rounds: int,
    store: Materializer,
) -> DataFrame:
    """Return each `node` with its `members` and final `shard`. Isolated nodes keep their initial shard."""
    labels = store(
        labels.join(
            edges.groupBy("node").agg(F.count("*").alias("degree")), "node", "left"
        )
    )
    loads = dict(labels.groupBy("shard").agg(F.sum("bytes")).collect())
    linked = labels.filter(F.col("degree").isNotNull())
    for iteration in range(rounds):
        proposals = store(_propose_moves(linked, edges, n_shards, iteration))
        group_sizes = (
            proposals.filter(F.col("wanted").isNotNull())
            .groupBy("shard", "wanted", "priority")
            .agg(F.sum("bytes"))
        )
        moves = select_feasible_moves(
            [MoveGroup(*row) for row in group_sizes.collect()], loads, capacity
        )
        if not moves:
            break
        for group in moves:
            loads[group.shard] -= group.size
            loads[group.wanted] += group.size
        accepted = create_literal_df(
            labels.sparkSession,
            map(vars, moves),
            "shard int, wanted int, priority int, size bigint",
        )
        joined = proposals.join(
            F.broadcast(accepted), ["shard", "wanted", "priority"], "left"
        )
        linked = joined.withColumn("shard", F.nvl2("size", "wanted", "shard")).select(
            labels.columns
        )
    return store(
        labels.filter(F.col("degree").isNull())
        .union(linked)
        .select("node", "members", "shard")
    )


def _propose_moves(
    labels: DataFrame, edges: DataFrame, n_shards: int, iteration: int
) -> DataFrame:
    """Add `wanted`, the target shard where a node would have fewer cut edges, and the `priority` of that move.

    The target must hold a neighbour with a smaller node id; otherwise two nodes could swap shards indefinitely.
    """
    neighbour_shards = labels.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("there"), "degree"
    )
    by_shard = salted_join(
        edges, neighbour_shards, "neighbour", "degree", "node"
    ).groupBy("node", "there")
    neighbour_counts = by_shard.agg(
        F.count("*").alias("count"), F.min("neighbour").alias("smallest")
    )
    node_stats = neighbour_counts.groupBy("node").agg(
        F.map_from_entries(F.collect_list(F.struct("there", "count"))).alias(
            "neighbours"
        ),
        F.min_by(
            "there",
            F.when(F.expr("smallest < node"), F.struct(-F.col("count"), "smallest")),
        ).alias("best"),
    )
    current_shard = F.col("shard")
    best_shard = F.col("best")
    neighbours = F.col("neighbours")
    gain = F.try_element_at(neighbours, best_shard) - F.zeroifnull(
        F.try_element_at(neighbours, current_shard)
    )
    n_subgroups = max(1, _MAX_MOVE_GROUPS // (_GAIN_BUCKETS * n_shards * n_shards))
    priority = F.least(gain, F.lit(_GAIN_BUCKETS)) * n_subgroups + F.pmod(
        F.xxhash64("node", F.lit(iteration)), n_subgroups
    )
    proposal_cols = [
        F.when(gain > 0, best_shard).alias("wanted"),
        priority.cast("int").alias("priority"),
    ]
    return labels.join(node_stats, "node").select(*labels.columns, *proposal_cols)
