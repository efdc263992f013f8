"""Test virtual slot assignment, slot map versioning and data movement during rebalancing."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapeline.llm.sharding import SlotMap, assign_slots_to_shards
from tests.llm.corpus import assert_columns_preserved, make_edge_case_rows
from tests.support import assert_same_rows


def totals_by_shard(loads, assignments) -> list[int]:
    totals = Counter()
    for load, shard in zip(loads, assignments):
        totals[shard] += load
    return [totals[shard] for shard in sorted(totals)]


@pytest.mark.parametrize(
    ("shards", "least_moved"), [(16, 0), (17, 1 / 17), (12, 4 / 16)]
)
def test_resharding_data_movement_is_near_minimal(shards, least_moved):
    loads = [int(random.Random(slot).lognormvariate(8, 1)) for slot in range(4096)]
    before = assign_slots_to_shards(loads, 16, None, 0.01)
    after = assign_slots_to_shards(loads, shards, before, 0.01)
    totals = totals_by_shard(loads, after)
    assert len(totals) == shards
    assert max(totals) - min(totals) <= 0.01 * sum(loads) / shards
    assert sum(
        load for load, old, new in zip(loads, before, after) if old != new
    ) <= 1.2 * least_moved * sum(loads)


def test_oversized_slot_does_not_prevent_balancing_other_shards():
    loads = [10_000] + [10] * 300
    assert sorted(
        totals_by_shard(loads, assign_slots_to_shards(loads, 4, [0] + [1] * 300, 0))
    ) == [1_000, 1_000, 1_000, 10_000]


def test_edge_case_rows_are_numbered_consecutively_per_shard(spark, odd_docs, tmp_path):
    slot_map = SlotMap(spark, str(tmp_path))
    slot_map.rebalance(odd_docs, 4)
    rows = slot_map.number(odd_docs).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.source) for row in rows], make_edge_case_rows()
    )
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.place for row in rows if row.shard == shard) == list(
            range(count)
        )
    assert slot_map.read().agg(F.sum("bytes")).first()[0] == sum(
        len((row.text or "").encode()) + 1 for row in rows
    )
    assert_columns_preserved(rows, "shard", "place")


def test_rebalance_retains_old_versions_and_reassigns_only_moved_slots(spark, tmp_path):
    docs = spark.range(3_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 9).alias("text")
    )
    slot_map = SlotMap(spark, str(tmp_path), slots=256)
    assert (slot_map.rebalance(docs, 4), slot_map.rebalance(docs, 5)) == (0, 1)
    assignments_df = slot_map.assign(
        slot_map.assign(docs, version=0).withColumnRenamed("shard", "from_shard")
    )
    moves_df = (
        assignments_df.filter("shard <> from_shard")
        .groupBy("virtual_slot", "from_shard", "shard")
        .agg(10 * F.count("*"))
    )
    assert_same_rows(moves_df, slot_map.moves(0, 1))

    slot_map.write(docs, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df.select("doc_id", "shard"), assignments_df.select("doc_id", "shard")
    )
    with pytest.raises(ValueError, match="256 slots"):
        SlotMap(spark, str(tmp_path), slots=512).assign(docs)


def test_empty_input(spark, no_docs, tmp_path):
    slot_map = SlotMap(spark, str(tmp_path))
    assert slot_map.number(no_docs, slot_map.rebalance(no_docs, 16)).collect() == []
    assert slot_map.read().select("shard").distinct().count() == 16
