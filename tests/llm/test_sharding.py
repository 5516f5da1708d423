import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gaugeline.llm import queries
from gaugeline.llm.sharding import (
    MoveGroup,
    select_feasible_moves,
    assign_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text


def document_fingerprint(doc_id, text, *_):
    return (
        doc_id,
        len((text or "").encode()) + 8,
        None if text is None else zlib.crc32(text.encode()),
    )


def get_relative_shard_loads(manifest):
    """Return each shard's byte size divided by the mean, asserting that its slots are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in manifest:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    mean_size = sum(row.size for row in manifest) / len(rows_by_shard)
    return [
        sum(row.size for row in rows) / mean_size for rows in rows_by_shard.values()
    ]


def test_balances_shards_and_colocates_duplicates_on_sample(
    spark, sample_dir, sample_texts
):
    manifest = queries.balanced_shards(spark, sample_dir).collect()
    assert sorted(row[:3] for row in manifest) == sorted(
        document_fingerprint(*row) for row in sample_texts
    )
    assert get_relative_shard_loads(manifest) == pytest.approx([1] * 24, abs=0.025)
    assert len({(row.text_crc32, row.shard) for row in manifest}) == len(
        {text for _, text in sample_texts}
    )


def test_label_propagation_reduces_cut_size_within_capacity_independent_of_partitioning(
    spark,
):
    docs_df = create_documents_df(
        spark,
        [
            (n, f"{'shared line ' * 9}{n // 3}\n{generate_text(n, 5)}")
            for n in range(1800)
        ],
    )
    initial_manifest, final_manifest = (
        assign_shards(docs_df, 6, rounds=rounds).collect() for rounds in (0, 4)
    )
    cut_before, cut_after = (
        len({(row.doc_id // 3, row.shard) for row in rows}) - 600
        for rows in (initial_manifest, final_manifest)
    )
    assert cut_after < 0.15 * cut_before
    assert get_relative_shard_loads(final_manifest) == pytest.approx([1] * 6, abs=0.02)
    assert sorted(assign_shards(docs_df.repartition(2), 6).collect()) == sorted(
        final_manifest
    )


def test_links_near_duplicates_when_min_and_max_hash_lines_are_edited(spark):
    lines_df = create_documents_df(
        spark, [(n // 5, f"{'long line ' * 8}{n}") for n in range(3000)]
    )
    lines_sorted_by_hash = F.sort_array(
        F.collect_list(F.struct(F.xxhash64("text"), "text"))
    ).text
    rows = []
    for pair_id, lines in (
        lines_df.groupBy("doc_id").agg(lines_sorted_by_hash).collect()
    ):
        rows += [
            (2 * pair_id, "\n".join(lines)),
            (2 * pair_id + 1, "\n".join(["edited", *lines[1:-1], "edited"])),
        ]
    docs_df = create_documents_df(spark, rows)
    manifest = assign_shards(docs_df, 6).collect()
    assert sorted(manifest) == sorted(
        assign_shards(docs_df, 6, link_keys=F.expr("array(doc_id DIV 2)")).collect()
    )
    assert get_relative_shard_loads(manifest) == pytest.approx([1] * 6, abs=0.02)


def test_shards_stay_balanced_with_many_duplicates_and_hot_link_key(spark):
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id if doc_id % 3 else 0, 20))
            for doc_id in range(3000)
        ],
    )
    manifest = assign_shards(docs_df, 8, F.array(F.lit("all")), rounds=2).collect()
    assert get_relative_shard_loads(manifest) == pytest.approx([1] * 8, abs=0.02)


def test_shards_at_capacity_allow_swaps_but_reject_one_way_moves():
    swap_moves = [MoveGroup(0, 1, 5, 30), MoveGroup(1, 0, 5, 31)]
    low_gain_move = MoveGroup(0, 1, 1, 10)
    assert (
        select_feasible_moves([*swap_moves, low_gain_move], {0: 100, 1: 100}, (98, 102))
        == swap_moves
    )
    assert select_feasible_moves([low_gain_move], {0: 100, 1: 100}, (98, 102)) == []


def test_edge_case_rows(spark, odd_docs, tmp_path):
    manifest_df = assign_shards(odd_docs, 3)
    rows = manifest_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(
        document_fingerprint(*row) for row in EDGE_CASE_ROWS
    )
    assert len(get_relative_shard_loads(rows)) == 3
    write_shards(odd_docs, manifest_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(written_df.select(odd_docs.columns).collect()) == Counter(
        odd_docs.collect()
    )
    assignments = {(row.doc_id, row.shard, row.slot) for row in rows}
    assert set(written_df.select("doc_id", "shard", "slot").collect()) == assignments


def test_empty_input(no_docs):
    assert assign_shards(no_docs, 4).count() == 0
