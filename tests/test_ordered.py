"""Sliced groups match standard window functions and distribute skewed keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tapeline.operators.ordered import (
    LAST,
    MAX,
    MIN,
    SUM,
    OrderedGroups,
    overall,
    preceding,
    running,
)
from tapeline.operators.slices import SLICE, SLICE_ROWS_SETTING
from tapeline.session import session_settings
from tests.support import assert_same_rows


def reference_window():
    return Window.partitionBy("key").orderBy("time", "id")


def make_skewed_series(spark, size=3_000):
    """Build a skewed DataFrame: half the rows have a null key, a third share one time, and most values are null."""
    row_id = F.col("id")
    return spark.range(size).select(
        row_id,
        F.when(row_id % 2 == 1, (row_id % 14).cast("double")).alias("key"),
        F.when(row_id % 3 == 0, 500)
        .otherwise(F.pmod(F.xxhash64(row_id), F.lit(1_000)))
        .alias("time"),
        F.when(F.hash(row_id) % 11 == 0, F.xxhash64(-row_id) % 100).alias("value"),
    )


def test_aggregates_match_standard_window_functions(spark, either_way):
    df = make_skewed_series(spark)
    aggregates = {
        f"{scope.__name__}_{name}": scope(aggregator, F.col("value"))
        for scope in (running, preceding, overall)
        for name, aggregator in {
            "max": MAX,
            "min": MIN,
            "sum": SUM,
            "last": LAST,
        }.items()
    }
    groups = OrderedGroups(
        df.union(df.filter("id % 5 = 0")), ["key"], ["time", "id"], identity=["id"]
    )
    expected = df.withColumns(
        {
            name: aggregate.over(reference_window())
            for name, aggregate in aggregates.items()
        }
    )
    assert_same_rows(groups.annotate(**aggregates), expected)


def test_rows_with_equal_sort_keys_stay_in_same_slice(spark, tiny_slices):
    df = make_skewed_series(spark)
    groups = OrderedGroups(df, ["key"], ["time"], identity=["id"])
    assert groups.has_cuts
    expected = df.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key").orderBy("time"))
    )
    assert_same_rows(groups.annotate(total=running(SUM, F.col("value"))), expected)


@pytest.mark.parametrize("reach", [1, 3, 25])
def test_window_frames_span_slices_of_any_length(spark, tiny_slices, reach):
    def build_window_columns(window):
        return {"around": F.collect_list("id").over(window.rowsBetween(-reach, reach))}

    groups = OrderedGroups(make_skewed_series(spark), ["key"], ["time", "id"])
    assert groups.has_cuts
    assert_same_rows(
        groups.look_around(reach, build_window_columns),
        make_skewed_series(spark).withColumns(build_window_columns(reference_window())),
    )


def test_default_settings_split_hot_key_despite_tied_timestamps(spark):
    row_count = 1_500_000
    groups = OrderedGroups(
        make_skewed_series(spark, row_count), ["key"], ["time", "id"]
    )
    max_slice_rows = (
        groups.rows.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < row_count / 10


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark):
    df = spark.range(600_000).select(
        F.lit(1).alias("key"), F.greatest("id", F.lit(599_000)).alias("id")
    )
    groups = OrderedGroups(df, ["key"], ["id"], identity=["id"])
    assert groups.has_hot_group
    assert groups.rows.count() == 1_000


def test_large_input_uses_more_shuffle_partitions_than_configured(spark):
    df = spark.range(9_000_000).withColumn("key", F.col("id") % 1_000)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        ranked = OrderedGroups(df, ["key"], ["id"]).annotate(
            rank=running(SUM, F.lit(1))
        )
        partitions = (
            ranked.groupBy(F.spark_partition_id())
            .agg(F.max("rank").alias("rank"))
            .collect()
        )
    assert [partition.rank for partition in partitions] == [9_000] * 4


def test_running_sum_is_correct_across_thousands_of_slices(spark):
    df = spark.range(60_000).withColumn("key", F.col("id") >= 0)
    with session_settings(
        spark, {SLICE_ROWS_SETTING: "1", "spark.sql.shuffle.partitions": "700"}
    ):
        groups = OrderedGroups(df, ["key"], ["id"])
    assert groups.rows.select(SLICE).distinct().count() > 2**15
    assert (
        groups.annotate(rank=running(SUM, F.lit(1))).filter("rank <> id + 1").isEmpty()
    )
