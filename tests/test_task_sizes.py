"""Tests that partition sizes stay bounded as the input grows and that results do not depend on partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tapeline.operators.cleaning import distinct_ticks, with_trade_date
from tapeline.operators.dedup import keep_latest
from tapeline.operators.enrichment import enrich_ticks
from tapeline.operators.reduction import reduce_by_key
from tapeline.operators.statistics import with_running_range
from tapeline.plans.catalog import equivalent_sql, named_queries
from tapeline.session import session_settings
from tests.support import assert_same_rows, make_ticks, to_sorted_rows, run_sql


@pytest.fixture
def small_tasks(spark):
    """Configure the session for about 1,000 ticks per task and two shuffle partitions."""
    settings = {
        "spark.tapeline.taskBytes": "80000",
        "spark.tapeline.sliceRows": "20",
        "spark.sql.shuffle.partitions": "2",
    }
    with session_settings(spark, settings):
        yield


def generate_ticks(spark, count):
    """Generate distinct trades for a single day, five per message."""
    return spark.range(count, numPartitions=2).selectExpr(
        "id div 5 AS msg_seq",
        "int(id % 5) AS pos",
        "concat('S', id % 500) AS symbol",
        "double(id + 1) AS price",
        "1d AS volume",
        "'trade' AS trade_type",
        "id AS ts",
        "timestamp_millis(id div 5) AS received_at",
    )


def max_partition_row_count(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def assert_matches_sql_in_tiny_tasks(spark, query_name, data_dir):
    with session_settings(spark, {"spark.tapeline.taskBytes": "20000"}):
        assert_same_rows(
            named_queries()[query_name](spark, data_dir),
            run_sql(equivalent_sql()[query_name], data_dir),
            absolute=1e-9,
        )


def test_order_flow_matches_sql_in_tiny_tasks(spark, odd_market, tiny_slices):
    assert_matches_sql_in_tiny_tasks(spark, "order_flow_imbalance", odd_market)


@pytest.mark.parametrize("count", [10_000, 30_000])
def test_distinct_ticks_partition_size_is_bounded(spark, small_tasks, count):
    ticks = generate_ticks(spark, count)
    deduplicated_df = distinct_ticks(ticks.union(ticks), "symbol", "ts")
    assert max_partition_row_count(deduplicated_df) < 2_500
    assert_same_rows(
        deduplicated_df, ticks.select("msg_seq", "pos", "symbol", "ts").toArrow()
    )


def test_skewed_key_is_spread_across_partitions(spark, small_tasks):
    df = spark.range(40_000, numPartitions=8).select(
        "id", F.when(F.col("id") % 2 == 0, F.col("id")).alias("key")
    )
    result_df = reduce_by_key(
        df,
        ["key"],
        lambda partitioned_df, _: partitioned_df.withColumn(
            "task", F.spark_partition_id()
        ),
    )
    partition_ids = [row.task for row in result_df.collect() if row.key is None]
    assert (len(partition_ids), len(set(partition_ids))) == (20_000, 8)


def test_event_times_match_sql_in_tiny_tasks(spark, odd_market, tiny_slices):
    assert_matches_sql_in_tiny_tasks(spark, "normalize_event_times", odd_market)


@pytest.mark.parametrize("count", [10_000, 30_000])
def test_keep_latest_partition_size_is_bounded(spark, small_tasks, count):
    assert max_partition_row_count(keep_latest(generate_ticks(spark, count))) < 2_500


@pytest.mark.parametrize("repeats", [1, 1_000])
def test_equal_keys_deduplicate_to_one_row_regardless_of_skew(
    spark, small_tasks, repeats
):
    prices = [0.0, -0.0, float("nan"), -float("nan"), None, None] * repeats
    latest_df = keep_latest(
        generate_ticks(spark, 10_000).union(
            make_ticks(spark, [{"price": price} for price in prices])
        )
    )
    assert latest_df.count() == 10_003
    assert to_sorted_rows(latest_df.filter("symbol = 'A'").select("msg_seq")) == [
        (len(prices) - offset,) for offset in (5, 3, 1)
    ]


def test_backfill_matches_sql_in_tiny_tasks(spark, odd_market, tiny_slices):
    assert_matches_sql_in_tiny_tasks(spark, "backfill_enriched_trades", odd_market)


@pytest.mark.parametrize("count", [10_000, 30_000])
def test_enrich_ticks_partition_size_is_bounded(spark, small_tasks, count):
    closes = spark.sql(
        "SELECT 'S1' AS symbol, DATE '1970-01-01' AS trade_date, 2d AS previous_close"
    )
    assert (
        max_partition_row_count(enrich_ticks(generate_ticks(spark, count), closes))
        < 2_500
    )


def move_to_single_message(ticks, condition, msg_seq):
    """Reassign ticks matching the condition to a single message and symbol, leaving the rest unchanged."""
    overrides = {
        "msg_seq": F.lit(msg_seq),
        "pos": F.col("ts").cast("int") + 5,
        "symbol": F.lit("S1"),
    }
    return ticks.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


@pytest.mark.parametrize(
    ("count", "message_size"), [(10_000, 500), (30_000, 500), (30_000, 20_000)]
)
def test_running_range_partition_size_is_bounded_with_oversized_message(
    spark, small_tasks, count, message_size
):
    ticks = move_to_single_message(
        generate_ticks(spark, count), F.col("ts") < message_size, 0
    )
    assert (
        max_partition_row_count(
            with_running_range(with_trade_date(ticks)).filter("high >= low")
        )
        < 2_500
    )


@pytest.mark.parametrize("symbol", ["S1", None])
def test_running_range_carries_across_oversized_messages(spark, small_tasks, symbol):
    ts = F.col("ts")
    ticks = generate_ticks(spark, 12_000)
    for start_ts, msg_seq in [(0, None), (3_000, 600), (4_000, 601), (8_000, 1_600)]:
        ticks = move_to_single_message(
            ticks, ts.between(start_ts, start_ts + 999), msg_seq
        )
    # Prices oscillate with increasing amplitude, except in the last oversized message, which sets no new high or low.
    price = F.when(ts.between(8_000, 8_999), 1.0).otherwise(F.sin(ts) * ts)
    ticks = with_trade_date(
        ticks.withColumn("price", price).replace("S1", symbol, "symbol")
    )
    duplicates = ticks.filter(ts % 7 == 0).union(
        ticks.filter(ts == 3_500).crossJoin(spark.range(3_000)).drop("id")
    )
    running_window = Window.partitionBy("symbol", "trade_date").orderBy("msg_seq")
    expected = ticks.withColumns(
        {
            "high": F.max("price").over(running_window),
            "low": F.min("price").over(running_window),
        }
    )
    assert_same_rows(with_running_range(ticks.union(duplicates)), expected)
