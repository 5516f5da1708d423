"""Tests that force the operators' large-group splitting on small data and check that results are unchanged."""

import random

import pytest
from pyspark.sql import functions as F

from gaugeline.operators.baselines import compute_clipped_baselines
from gaugeline.operators.clusters import (
    MINUTES_PER_SLOT,
    find_candidate_block_pairs,
    assign_blocks,
    find_overheating_clusters,
)
from gaugeline.operators.components import find_connected_components
from gaugeline.operators.fleet import find_line_temperature_outliers
from gaugeline.operators.shaping import number_duplicates
from gaugeline.plans import fleet
from gaugeline.plans.common import load_gold, load_silver
from gaugeline.schemas import MACHINES
from gaugeline.sources.dataset import read_table
from gaugeline.sources.literals import create_literal_df
from tests.builders import reading, silver, collect_sorted_tuples
from tests.comparison import assert_matches_sql


def test_number_duplicates_spreads_large_groups_across_partitions(spark):
    skewed_df = spark.range(103).select(F.when(F.col("id") < 3, "rare").alias("value"))
    numbered_df = (
        number_duplicates(skewed_df, chunk=7)
        .fillna("common")
        .withColumn("task", F.spark_partition_id())
    )
    expected = [("common", copy_no) for copy_no in range(1, 101)] + [
        ("rare", copy_no) for copy_no in (1, 2, 3)
    ]
    assert collect_sorted_tuples(numbered_df, "value", "copy_no") == expected
    assert (
        len(
            {
                partition_id
                for value, partition_id in collect_sorted_tuples(
                    numbered_df, "value", "task"
                )
                if value == "common"
            }
        )
        > 1
    )


def test_finds_connected_components_in_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 120)),
        (500, 500),
    ]
    roots = dict(
        collect_sorted_tuples(
            find_connected_components(spark.createDataFrame(edges)), "node", "root"
        )
    )
    assert roots == {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 120), 199], 100),
    }


def test_clusters_are_independent_of_block_size(spark, awkward_dir):
    machines_df = read_table(spark, awkward_dir, "machines")
    clusters_df = find_overheating_clusters(
        load_silver(spark, awkward_dir), machines_df, block_size=3
    )
    assert clusters_df.count() > 10
    assert_matches_sql(clusters_df, fleet.OVERHEATING_CLUSTERS_SQL, awkward_dir)


def test_clusters_are_transitive_per_line_and_count_machines_with_identical_patterns(
    spark,
):
    line1_hot_minutes = {
        "a": [0, 1, 2],
        "a2": [0, 1, 2],
        "b": range(2100),
        "c": [2047, 2048, 2099],
        "d": [3, 4, 9000],
    }
    line2_hot_minutes = {"x": [0, 1, 2], "y": [0, 1, 2]}
    readings = [
        reading(60 * minute, machine_id=machine, temperature=90.0)
        for machine, minutes in (line1_hot_minutes | line2_hot_minutes).items()
        for minute in minutes
    ]
    machines = [
        {"machine_id": machine, "line_id": 1 if machine in line1_hot_minutes else 2}
        for machine in line1_hot_minutes | line2_hot_minutes
    ]
    clusters_df = find_overheating_clusters(
        silver(spark, *readings), create_literal_df(spark, machines, MACHINES)
    )
    assert collect_sorted_tuples(
        clusters_df, "machine_id", "cluster_id", "cluster_size", "direct_links"
    ) == [
        ("a", "a", 4, 2),
        ("a2", "a", 4, 2),
        ("b", "a", 4, 3),
        ("c", "a", 4, 1),
        ("x", "x", 2, 1),
        ("y", "x", 2, 1),
    ]


def test_prunes_block_pairs_with_too_few_shared_minutes(spark):
    patterns = [
        (1, 0, [1, 2, 3, 4]),
        (1, 1, [2, 3, 4, 5]),
        (1, 2, [4, 5, 6]),
        (2, 3, [1, 2, 3]),
    ]
    candidate_pairs_df = find_candidate_block_pairs(
        spark.createDataFrame(patterns, "line_id int, block int, minutes array<int>"), 3
    )
    assert collect_sorted_tuples(
        candidate_pairs_df.filter("block < other"), "block", "other"
    ) == [(0, 1)]


def test_large_line_medians_match_reference_sql(spark, awkward_dir):
    machines_df = read_table(spark, awkward_dir, "machines")
    outliers_df = find_line_temperature_outliers(
        load_gold(spark, awkward_dir), machines_df, max_sorted=2
    )
    assert not outliers_df.isEmpty()
    assert_matches_sql(outliers_df, fleet.LINE_PEER_DEVIATION_SQL, awkward_dir)


@pytest.mark.parametrize("max_packed_values", [1, 100])
def test_clipping_stops_after_max_rounds(spark, max_packed_values):
    temperatures = [0.0] * 30 + [100.0, 10.0, 1.0, 0.1]
    silver_df = silver(spark, *(reading(temperature=value) for value in temperatures))
    [row] = compute_clipped_baselines(
        silver_df, max_rounds=2, max_packed_values=max_packed_values
    ).collect()
    assert (row.reading_count, row.kept_count, row.rounds) == (34, 32, 2)
    assert row.baseline_mean == pytest.approx(1.1 / 32)


def test_block_size_is_bounded_for_identical_onsets_and_long_histories(spark):
    length = (
        F.when(F.col("id") < 4000, 10).otherwise(8 * MINUTES_PER_SLOT).alias("length")
    )
    patterns_df = spark.range(6000).select(
        F.expr("id div 4000").alias("line_id"),
        F.lit(0).alias("onset"),
        F.col("id").alias("pattern"),
        length,
    )
    blocks = (
        assign_blocks(patterns_df, 800).groupBy("line_id", "block").count().collect()
    )
    short_pattern_counts, long_pattern_counts = (
        [block["count"] for block in blocks if block.line_id == line_id]
        for line_id in (0, 1)
    )
    assert (
        sum(short_pattern_counts),
        len(short_pattern_counts),
        sum(long_pattern_counts),
        len(long_pattern_counts),
    ) == (4000, 5, 2000, 20)
    assert max(short_pattern_counts) < 900 and max(long_pattern_counts) < 140
