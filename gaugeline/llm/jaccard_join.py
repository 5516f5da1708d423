"""Near-duplicate clustering using an exact Jaccard self-join on word shingles with PartEnum signatures.

1. Compute signatures for every document. Prune documents with too many unique signatures to have a match.
2. Deduplicate the remaining shingle sets and keep just enough of their rarest signatures to find every match.
3. Verify each set in a block with its leader, the smallest node sharing one of those signatures. This merges a group of
   near-duplicates in linear time.
4. For signatures that still span multiple components, compare blocks pairwise so that no link is missed.

Pairs are only materialized within a task, as a matrix over two blocks of bounded size (a tile).
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm import partenum
from gaugeline.llm.batches import (
    ROW_KEY,
    Texts,
    build_list_array,
    map_slices,
    counts_to_offsets,
    counts_to_parent_indices,
    run_start_mask,
    hash_windows,
)
from gaugeline.llm.frames import row_key, unique_column_name
from gaugeline.operators.components import find_connected_components
from gaugeline.operators.shaping import explode_records
from gaugeline.operators.skew import salted_join
from gaugeline.sources.scratch import Materializer, materialize, scratch_tables

BLOCK_SHINGLES = 1 << 17
_SETS_PER_BLOCK = 256
_MATRIX_COLUMNS = 4096


def find_similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `component_size` for each row.

    Each document is represented by its set of `shingle_words`-word shingles after ASCII lowercasing; a shorter text is
    a single shingle. Two documents are linked if their Jaccard similarity is at least `threshold`. Shingles are
    compared by 64-bit hash. `count_links` adds `n_links`, the number of other rows directly linked to each row. Unlike
    finding components, this requires a pairwise comparison of all distinct near-duplicates of a text.

    Null or blank texts have no shingles and no links. Texts are never truncated. Duplicate rows are linked like any
    other identical texts. Rows with a null id are linked too, but cannot supply the `component_id`. Empty input
    produces empty output. Extra columns are ignored, regardless of name.
    """
    components = _assign_components(
        docs, shingle_words, threshold, block_shingles, count_links
    )
    return components.selectExpr(
        "row.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        *components.columns[3:],
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component from `find_similarity_components`, preserving all columns.

    Ties on id are broken by text hash, and rows with the same id and text are deduplicated.
    """
    join_key = unique_column_name(docs, "key")
    components = _assign_components(docs, shingle_words, threshold, BLOCK_SHINGLES)
    canonical_keys = components.filter(F.col("row") == F.col("first")).select(
        F.col("row").alias(join_key)
    )
    return (
        docs.withColumn(join_key, row_key())
        .join(canonical_keys, join_key, "left_semi")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    block_shingles: int,
    count_links: bool = False,
) -> DataFrame:
    """Return each `row` with `n_shingles`, its canonical row (`first`), `component_size` and optionally `n_links`."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must lie in (0, 1] and shingle_words be at least 1")
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(row_key().alias("row"), "text")
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        texts_with_counts = texts.join(
            store(_count_unique_signatures(texts, shingle_words, similarity)),
            "row",
            "left",
        )
        schema = f"{ROW_KEY}, n_shingles bigint, digest binary, shingles array<bigint>"
        summaries = store(
            map_slices(
                texts_with_counts,
                partial(_summarize_sets, width=shingle_words, similarity=similarity),
                schema,
            )
        )
        sets = store(_deduplicate_sets(summaries))
        postings = store(_select_rarest_signatures(sets, similarity, store))

        links = store(
            _verify_candidates(
                _assign_leader_tiles(postings, block_shingles, store), sets, similarity
            )
        )
        roots = store(find_connected_components(links))
        cross_postings = store(_find_cross_component_postings(postings, roots, store))
        if not cross_postings.isEmpty():
            cross_links = store(
                _verify_candidates(
                    _assign_cross_component_tiles(
                        cross_postings, block_shingles, store
                    ),
                    sets,
                    similarity,
                )
            )
            roots = find_connected_components(roots.union(cross_links))
        if count_links:
            sets = _with_link_counts(sets, postings, similarity, block_shingles, store)
        return materialize(_label_components(summaries, sets, roots, store), "classes")


def _count_unique_signatures(
    texts: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Count the signatures unique to each row, in its own size band (`at_home`) and below it (`on_visit`)."""
    schema = "signature bigint, doc_id bigint, content bigint, is_visit boolean"
    signatures = map_slices(
        texts,
        partial(_compute_text_signatures, width=width, similarity=similarity),
        schema,
    )
    row_aggs = (F.max(name).alias(name) for name in signatures.columns[1:])
    unique_signatures = (
        signatures.groupBy("signature")
        .agg(F.count("*").alias("n"), *row_aggs)
        .filter("n = 1")
    )
    counts = unique_signatures.groupBy("doc_id", "content").agg(
        F.count_if(~F.col("is_visit")).alias("at_home"),
        F.count_if("is_visit").alias("on_visit"),
    )
    return counts.select(
        F.struct("doc_id", "content").alias("row"), "at_home", "on_visit"
    )


def _min_row_key(key_col: str) -> Column:
    """Return the row key with the smallest id, ordering null ids last."""
    return F.min_by(key_col, F.struct(F.col(key_col).doc_id.isNull(), key_col)).alias(
        "first"
    )


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    by_digest = summaries.filter(F.col("digest").isNotNull()).groupBy("digest")
    sets = by_digest.agg(
        F.first("shingles").alias("shingles"),
        F.count("*").alias("copies"),
        _min_row_key("row"),
    )
    return sets.withColumn("node", F.monotonically_increasing_id())


def _select_rarest_signatures(
    sets: DataFrame, similarity: Fraction, store: Materializer
) -> DataFrame:
    """Keep each set's shared signatures, rarest first, until the allowed differences cannot invalidate them all.

    With this prefix filter, two similar sets both keep their rarest common signature, while boilerplate signatures are
    dropped. One difference invalidates two signatures in a group, and a second is needed to invalidate the third.
    """
    schema = (
        "signature bigint, node bigint, size int, band int, group int, differences int"
    )
    signatures = map_slices(
        sets.select("node", "shingles"),
        partial(_compute_set_signatures, similarity=similarity),
        schema,
        "shingles",
    )
    buckets = signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("node").alias("leader")
    )
    with_frequency = salted_join(
        signatures,
        store(buckets.filter("holders > 1")),
        "signature",
        "holders",
        "node",
        "left",
    )
    group_window = Window.partitionBy("node", "band", "group").orderBy(
        "holders", "signature"
    )
    band_window = Window.partitionBy("node", "band").orderBy("holders", "signature")
    with_cost = with_frequency.repartition("node").withColumn(
        "cost", (F.row_number().over(group_window) != 2).cast("int")
    )
    with_prefix_cost = with_cost.withColumn(
        "spent", F.sum("cost").over(band_window) - F.col("cost")
    )
    return with_prefix_cost.filter("spent <= differences AND holders > 1").select(
        "signature", "node", "size", "leader"
    )


def _assign_blocks(
    members: DataFrame, block_shingles: int, store: Materializer
) -> DataFrame:
    """Compute the number of `blocks` each `unit` needs and hash each `node` to a `block`."""
    unit_sizes = members.groupBy("unit").agg(
        F.count("*").alias("members"), _required_block_count(block_shingles)
    )
    joined = salted_join(members, store(unit_sizes), "unit", "members", "node")
    return store(
        joined.select(
            "node",
            "unit",
            "blocks",
            F.pmod(F.xxhash64("node", "unit"), "blocks").alias("block"),
        )
    )


def _required_block_count(block_shingles: int) -> Column:
    block_fraction = F.greatest(
        F.col("size") / block_shingles, F.lit(1 / _SETS_PER_BLOCK)
    )
    return F.least(F.ceil(F.sum(block_fraction)), F.count("*")).alias("blocks")


def _explode_block_ids(block_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(block_count_col) - 1))


def _assign_leader_tiles(
    postings: DataFrame, block_shingles: int, store: Materializer
) -> DataFrame:
    """Assign sets with the same leader to single-block tiles, replicating the leader to each tile."""
    members = store(postings.groupBy("node", "size").agg(F.min("leader").alias("unit")))
    block_assignments = _assign_blocks(members, block_shingles, store)
    tile = F.struct("unit", "block").alias("tile")
    return block_assignments.select(
        tile, F.explode(F.array("node", "unit")).alias("node")
    ).distinct()


def _find_cross_component_postings(
    postings: DataFrame, roots: DataFrame, store: Materializer
) -> DataFrame:
    """Return postings whose signature spans multiple components, with their `root` and the signature's `lowest` root."""
    with_roots = postings.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    buckets = with_roots.groupBy("signature").agg(
        F.count("*").alias("holders"),
        F.min("root").alias("lowest"),
        F.max("root").alias("highest"),
    )
    cross_postings = salted_join(
        with_roots,
        store(buckets.filter("lowest < highest")),
        "signature",
        "holders",
        "node",
    )
    return cross_postings.select("signature", "node", "size", "root", "lowest")


def _assign_cross_component_tiles(
    cross_postings: DataFrame, block_shingles: int, store: Materializer
) -> DataFrame:
    """Assign every pair of sets that share a signature but not a component to at least one common tile.

    A multi-block component forms its own unit and is never compared with itself. Smaller components are pooled into
    units with their neighbours. Units that share a signature get one tile per pair of blocks.
    """
    nodes = store(
        cross_postings.groupBy("node", "size", "root").agg(
            F.min("lowest").alias("pool")
        )
    )
    components = nodes.groupBy("root").agg(
        F.count("*").alias("members"), _required_block_count(block_shingles)
    )
    with_block_counts = salted_join(
        nodes, store(components.filter("blocks > 1")), "root", "members", "node", "left"
    )
    is_multi_block = F.col("blocks").isNotNull()
    unit = F.struct(
        F.when(is_multi_block, F.col("root")).otherwise(F.col("pool")).alias("id"),
        is_multi_block.alias("united"),
    )
    block_assignments = _assign_blocks(
        store(with_block_counts.select("node", "size", unit.alias("unit"))),
        block_shingles,
        store,
    )

    unit_signatures = (
        cross_postings.join(block_assignments, "node")
        .select("signature", "unit", "blocks")
        .distinct()
    )
    candidate_pairs = unit_signatures.join(
        unit_signatures.toDF("signature", "other", "other_blocks"), "signature"
    ).drop("signature")
    unit_pairs = candidate_pairs.filter(
        "unit < other OR unit = other AND NOT unit.united"
    ).distinct()
    row_blocks = unit_pairs.withColumn(
        "block", _explode_block_ids("blocks")
    ).repartition("unit", "other", "block")
    tiles = row_blocks.withColumn(
        "other_block", _explode_block_ids("other_blocks")
    ).filter("unit < other OR block <= other_block")
    sides = [
        {"unit": F.col("unit"), "block": F.col("block")},
        {"unit": F.col("other"), "block": F.col("other_block")},
    ]
    tile_blocks = tiles.select(
        F.struct("unit", "block", "other", "other_block").alias("tile"),
        explode_records(sides),
    ).distinct()
    return tile_blocks.join(block_assignments, ["unit", "block"]).selectExpr(
        "tile",
        "node",
        "unit = tile.unit AND block = tile.block AS in_rows",
        "unit = tile.other AND block = tile.other_block AS in_columns",
    )


def _verify_candidates(
    tile_assignments: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Compare the sets in each tile exactly and link each to the smallest `node` connected to it within the tile."""
    tiles = tile_assignments.join(sets.select("node", "shingles"), "node").groupBy(
        "tile"
    )
    return tiles.applyInArrow(
        lambda tile: _find_tile_components(tile, similarity), "node bigint, root bigint"
    )


def _with_link_counts(
    sets: DataFrame,
    postings: DataFrame,
    similarity: Fraction,
    block_shingles: int,
    store: Materializer,
) -> DataFrame:
    """Add `n_links`. Each set is treated as its own component, so pairs sharing a signature are compared exactly once."""
    singleton_postings = postings.selectExpr(
        "signature", "node", "size", "node AS root", "leader AS lowest"
    )
    tile_assignments = _assign_cross_component_tiles(
        singleton_postings, block_shingles, store
    )
    tiles = tile_assignments.join(
        sets.select("node", "shingles", "copies"), "node"
    ).groupBy("tile")
    tile_link_counts = tiles.applyInArrow(
        lambda tile: _count_tile_links(tile, similarity), "node bigint, links bigint"
    )
    totals = sets.join(
        tile_link_counts.groupBy("node").agg(F.sum("links").alias("links")),
        "node",
        "left",
    )
    return totals.withColumn("n_links", F.zeroifnull("links") + F.col("copies") - 1)


def _label_components(
    summaries: DataFrame, sets: DataFrame, roots: DataFrame, store: Materializer
) -> DataFrame:
    with_roots = store(
        sets.drop("shingles")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    components = store(
        with_roots.groupBy("root").agg(
            _min_row_key("first"), F.sum("copies").alias("component_size")
        )
    )
    labeled_sets = store(
        salted_join(
            with_roots.drop("first"), components, "root", "component_size", "node"
        )
    )
    labeled_rows = salted_join(
        summaries.drop("shingles"), labeled_sets, "digest", "copies", "row"
    )
    singletons = summaries.filter("digest IS NULL").selectExpr(
        "*", "row AS first", "1 AS component_size", "0 AS n_links"
    )
    columns = [
        name
        for name in ("row", "n_shingles", "first", "component_size", "n_links")
        if name in labeled_rows.columns
    ]
    return labeled_rows.select(columns).union(singletons.select(columns))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words, n_words = Texts.of(pc.ascii_lower(texts)).words()
    hashes, _, n_windows = hash_windows(words, n_words, width)
    sets = [
        np.sort(shingles)
        for shingles in np.split(hashes, counts_to_offsets(n_windows)[1:-1])
    ]
    word_offsets = counts_to_offsets(n_words)
    for short_idx in np.flatnonzero((n_words > 0) & (n_words < width)):
        text_words = words[word_offsets[short_idx] : word_offsets[short_idx + 1]]
        sets[short_idx] = np.array([xxhash.xxh3_64_intdigest(text_words)], np.uint64)
    return [shingles[run_start_mask(shingles)] for shingles in sets]


def _compute_text_signatures(
    batch: pa.RecordBatch, width: int, similarity: Fraction
) -> Iterator[list]:
    sets = shingle_sets(batch["text"], width)
    sizes = np.array([len(shingles) for shingles in sets])
    entries = partenum.Entries.of(sizes, similarity)
    signatures, entry_idx, _ = entries.sign(np.concatenate(sets), sizes)
    yield [
        signatures,
        *batch["row"].take(entries.owner[entry_idx]).flatten(),
        entries.is_visit[entry_idx],
    ]


def _summarize_sets(
    batch: pa.RecordBatch, width: int, similarity: Fraction
) -> Iterator[list]:
    """Yield each set's size, plus its digest and elements if it shares enough signatures in any band to have a match."""
    sets = shingle_sets(batch["text"], width)
    sizes = np.array([len(shingles) for shingles in sets])
    entries = partenum.Entries.of(sizes, similarity)
    own_band_counts, lower_band_counts = (
        batch[name].fill_null(0).to_numpy()[entries.owner]
        for name in ("at_home", "on_visit")
    )
    candidate_indices = set(
        entries.owner[
            np.where(entries.is_visit, lower_band_counts, own_band_counts)
            <= entries.spoilable
        ].tolist()
    )
    candidate_sets = [
        shingles if set_idx in candidate_indices else shingles[:0]
        for set_idx, shingles in enumerate(sets)
    ]
    yield [
        batch["row"],
        sizes,
        [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in candidate_sets
        ],
        build_list_array(
            np.array([len(shingles) for shingles in candidate_sets]),
            np.concatenate(candidate_sets).view(np.int64),
        ),
    ]


def _flatten_shingles(
    shingles: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
    return pc.list_flatten(shingles).to_numpy().view(np.uint64), sizes


def _compute_set_signatures(
    batch: pa.RecordBatch, similarity: Fraction
) -> Iterator[list]:
    elements, sizes = _flatten_shingles(batch["shingles"])
    entries = partenum.Entries.of(sizes, similarity)
    signatures, entry_idx, group = entries.sign(elements, sizes)
    set_idx = entries.owner[entry_idx]
    yield [
        signatures,
        batch["node"].take(set_idx),
        sizes[set_idx],
        entries.band[entry_idx],
        group,
        entries.differences[entry_idx],
    ]


def _find_tile_components(tile: pa.Table, similarity: Fraction) -> pa.Table:
    adjacency = _build_adjacency_matrix(tile, similarity)
    nodes = roots = tile["node"].to_numpy()
    while not np.array_equal(
        min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1), roots
    ):
        roots = min_roots
    return pa.table({"node": nodes[roots != nodes], "root": roots[roots != nodes]})


def _count_tile_links(tile: pa.Table, similarity: Fraction) -> pa.Table:
    pair_mask = np.outer(tile["in_rows"].to_numpy(), tile["in_columns"].to_numpy())
    adjacency = _build_adjacency_matrix(tile, similarity) & (pair_mask | pair_mask.T)
    return pa.table(
        {"node": tile["node"], "links": adjacency @ tile["copies"].to_numpy()}
    )


def _build_adjacency_matrix(tile: pa.Table, similarity: Fraction) -> np.ndarray:
    """Flag pairs of distinct sets that meet the threshold, counting overlaps with chunked incidence matrix products."""
    elements, sizes = _flatten_shingles(tile["shingles"])
    order = np.argsort(elements)
    is_run_start = run_start_mask(elements[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    row = counts_to_parent_indices(sizes)[order][is_shared]
    column = np.cumsum(is_run_start[is_shared]) - 1
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(column // _MATRIX_COLUMNS)), len(column)]
    ):
        chunk_columns = column[start:stop] % _MATRIX_COLUMNS
        incidence = np.zeros((len(sizes), chunk_columns[-1] + 1), np.float32)
        incidence[row[start:stop], chunk_columns] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, 0)
    return (
        intersection_sizes * similarity.denominator
        >= (sizes[:, None] + sizes - intersection_sizes) * similarity.numerator
    )
