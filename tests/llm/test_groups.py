"""Test the shared helpers for handling skewed groups."""

from bisect import bisect_right

from pyspark.sql import functions as F

from tapeline.llm.columns import count_at_most, long_array
from tapeline.llm.groups import skew_aware_left_join, with_prefix_sum
from tapeline.session import session_settings


def test_skew_aware_join_spreads_hot_key_without_losing_rows(spark, nothing_broadcast):
    df = spark.range(6_000).withColumn("key", F.when(F.col("id") % 3 == 0, F.col("id")))
    group_sizes_df = df.groupBy("key").agg(F.count("*").alias("members"))
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = skew_aware_left_join(
            df, group_sizes_df, ["key"], "members", F.xxhash64("id")
        )
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("members"))
            .collect()
        )
    assert sum(members for _, _, members in partition_stats) == 4_000 * 4_000 + 2_000
    assert max(count for _, count, _ in partition_stats) < 1_000


def test_prefix_sum_accumulates_across_range_partitions(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        prefix_sums = with_prefix_sum(
            spark.range(200).repartition(3), ["id"], F.col("id"), "before"
        ).collect()
    assert sorted(prefix_sums) == [(i, i * (i - 1) // 2) for i in range(200)]


def test_binary_search_agrees_with_bisect(spark):
    arrays = [[], [4], [1, 1, 5], list(range(0, 16, 2)), list(range(9))]
    df = spark.range(-1, 17).select(
        "id", *[count_at_most(long_array(array), F.col("id")) for array in arrays]
    )
    for value, *counts in df.collect():
        assert counts == [bisect_right(array, value) for array in arrays]
