from collections import Counter, defaultdict

from pyspark.sql import functions as F

from gaugeline.llm.frames import sample_per_label, with_prefix_max, with_prefix_sum
from gaugeline.operators.skew import salted_join
from gaugeline.session import default_settings
from gaugeline.sources.scratch import scratch_tables

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_skewed_df(spark):
    return spark.range(6000).select(
        "id", F.when(F.col("id") % 10 < 8, 7).otherwise(F.col("id") % 50).alias("key")
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    skewed_df = create_skewed_df(spark)
    with default_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = salted_join(
            skewed_df, skewed_df.groupBy("key").count(), "key", "count", "id"
        )
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    counts = Counter(row.key for row in rows)
    assert sorted(row.id for row in rows) == list(range(6000))
    assert all(row["count"] == counts[row.key] for row in rows)
    assert len({row.task for row in rows if row.key == 7}) == 3


def test_prefix_aggregates_span_range_partitions_of_large_group(spark):
    sparse_col = F.when(F.col("id") % 2500 == 1, F.col("id"))
    with default_settings(spark, NO_AQE_OR_BROADCAST_CONF), scratch_tables(
        spark, "test"
    ) as store:
        sums = with_prefix_sum(
            create_skewed_df(spark), ["key"], ["id"], F.col("id"), store
        ).collect()
        maxima = dict(
            with_prefix_max(create_skewed_df(spark), ["key"], ["id"], sparse_col, store)
            .select("id", "before")
            .collect()
        )
    running_sum, running_max = defaultdict(int), {}
    for row_id, key, prefix_sum in sorted(sums):
        assert (prefix_sum, maxima[row_id]) == (running_sum[key], running_max.get(key))
        running_sum[key] += row_id
        if row_id % 2500 == 1:
            running_max[key] = row_id


def test_sample_per_label_is_bounded_and_independent_of_partitioning(spark):
    sample = sample_per_label(create_skewed_df(spark), "key", 5)
    assert set(Counter(row.key for row in sample).values()) == {5}
    assert sample == sample_per_label(create_skewed_df(spark).repartition(2), "key", 5)
