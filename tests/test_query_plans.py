"""Check that physical plans use joins, shuffles and scans that scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tapeline.operators.joins import broadcast_if_small, lookup_join
from tapeline.plans.catalog import named_queries
from tapeline.session import session_settings
from tests.support import data_folder

QUERIES = named_queries()


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query):
        df = (
            QUERIES[query](spark, data_folder("sf0.001"))
            if isinstance(query, str)
            else query
        )
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["enriched_trades", "lookup_stats_asof", "fill_previous_close", "market_breadth"],
)
def test_plan_uses_equi_joins_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "Python", "InArrow")
        if operator in plan
    ]


@pytest.mark.parametrize(
    "name",
    [
        "clean_ticks",
        "distinct_trades",
        "running_vwap",
        "max_drawdown",
        "price_spikes",
        "lookup_stats_asof",
        "trade_markouts",
        "trailing_range",
    ],
)
def test_ticks_are_shuffled_once(plan_of, name):
    assert plan_of(name).count("Exchange") == 1


@pytest.mark.parametrize(
    "name", ["running_vwap", "price_spikes", "order_flow_imbalance"]
)
def test_ticks_are_scanned_and_shuffled_once_when_hot_keys_are_split(
    spark, plan_of, tiny_slices, name
):
    # A high partition count makes a (symbol, day) key hot. With AQE off, the plan shows exchange reuse before execution.
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "200", "spark.sql.adaptive.enabled": "false"},
    ):
        plan = plan_of(name)
    slice_exchanges = [
        line
        for line in plan.splitlines()
        if re.search(r"- Exchange hashpartitioning\(.*_slice", line)
    ]
    assert (plan.count("FileScan"), len(slice_exchanges)) == (1, 1)


def test_order_flow_avoids_sort_aggregate(plan_of):
    assert "SortAggregate" not in plan_of("order_flow_imbalance")


@pytest.mark.parametrize("name", ["valid_frames", "flat_trades", "schema_drift_report"])
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("late_tick_report")
    assert "GreaterThanOrEqual(ts,0)" in plan
    assert "ReadSchema: struct<msg_seq:bigint,pos:int,symbol:string,ts:bigint>" in plan


@pytest.mark.parametrize("name", ["clean_ticks", "top_movers"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan_of(name).splitlines()
    )


@pytest.mark.parametrize(
    ("max_bytes", "is_broadcast"), [(100_000, True), (1_000, False)]
)
def test_aggregate_is_broadcast_based_on_measured_size(
    spark, plan_of, max_bytes, is_broadcast
):
    fact_df = spark.range(5_000_000).select(
        (F.col("id") % 500).cast("string").alias("key")
    )
    joined = lookup_join(
        fact_df, broadcast_if_small(fact_df.groupBy("key").count(), max_bytes), ["key"]
    )
    assert ("BroadcastHashJoin" in plan_of(joined)) == is_broadcast


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, plan_of):
    row_id = F.col("id")
    fact_df = spark.range(300_000).select(
        F.when(row_id % 10 > 0, 1).otherwise(row_id).alias("key"), F.xxhash64(row_id)
    )
    lookup_df = (
        spark.range(1_000)
        .groupBy((row_id % 500).alias("key"))
        .agg(F.max(row_id).alias("value"))
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, settings):
        joined = (
            lookup_join(fact_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.sum("value"), F.max(fact_df.columns[1]))
        )
        joined.collect()
    assert "skew=true" in plan_of(joined)
