"""Tests for stored tables and the batch jobs that write to them."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapeline.functions.times import DAY_MS, utc_date_of
from tapeline.jobs import exports
from tapeline.jobs.late_ticks import CorrectedStatisticsStore, is_late
from tapeline.jobs.snapshots import DailySnapshots
from tapeline.jobs.stat_store import StatisticsStore
from tapeline.plans.catalog import equivalent_sql
from tapeline.schemas import TICK_COLUMNS
from tapeline.sources.stored import AppendLog, VersionedTable
from tapeline.sources.tables import load_table, read_table, write_table
from tests.support import (
    EPOCH,
    assert_same_rows,
    millis_to_datetime,
    make_dataframe,
    make_ticks,
    to_sorted_rows,
    run_sql,
)

SQL_STATEMENTS = equivalent_sql()
SCHEMA = "day int, key string, amount bigint"


def list_data_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("part-*.parquet"))


def test_merge_is_idempotent_and_old_versions_remain_readable(spark, tmp_path):
    def sum_amounts(existing_df, updates_df):
        return (
            existing_df.unionByName(updates_df)
            .groupBy("day", "key")
            .agg(F.sum("amount").alias("amount"))
        )

    table = VersionedTable(spark, str(tmp_path / "table"), SCHEMA, "day")
    assert table.read().isEmpty()
    initial_rows = [(1, "a", 1), (2, "a", 1), (None, "a", 1)]
    table.merge(spark.createDataFrame(initial_rows, SCHEMA), 0, sum_amounts)
    files_before = list_data_files(tmp_path / "table" / "day=1")
    for _ in range(2):
        table.merge(
            spark.createDataFrame([(2, "a", 5), (None, "b", 7)], SCHEMA), 1, sum_amounts
        )
    assert_same_rows(
        table.read(), [(1, "a", 1), (2, "a", 6), (None, "a", 1), (None, "b", 7)]
    )
    assert_same_rows(table.read(version=0), initial_rows)
    assert list_data_files(tmp_path / "table" / "day=1") == files_before


def test_failed_append_writes_no_rows_and_committed_batch_is_not_rewritten(
    spark, tmp_path
):
    log = AppendLog(spark, str(tmp_path / "log"), SCHEMA)
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 0)], SCHEMA)
    with pytest.raises(Exception, match="made-up failure"):
        log.append(
            df.filter(F.assert_true(F.col("amount") > 0, "made-up failure").isNull()), 0
        )
    assert log.read().isEmpty()
    log.append(df, 0)
    files_before = list_data_files(tmp_path / "log" / "batch=0")
    log.append(df, 0)
    assert list_data_files(tmp_path / "log" / "batch=0") == files_before
    assert_same_rows(log.read(), df)


def test_reloading_quotes_preserves_other_dates_and_symbols(spark, tmp_path):
    def make_quotes(*rows):
        responses = [
            (seq, seq, date(2026, 3, day), symbol, 200, f'{{"pc":{seq}}}')
            for seq, day, symbol in rows
        ]
        return make_dataframe(spark, "quote_responses", responses)

    store = StatisticsStore(spark, str(tmp_path))
    initial_quotes = make_quotes((1, 2, "A"), (2, 3, "A"), (3, 3, "B"))
    store.load_quotes(initial_quotes)
    files_before = list_data_files(tmp_path / "closes" / "trade_date=2026-03-02")
    store.load_quotes(make_quotes((4, 3, "A")))
    assert (
        list_data_files(tmp_path / "closes" / "trade_date=2026-03-02") == files_before
    )
    store.load_quotes(initial_quotes)
    assert to_sorted_rows(store.values()) == [
        ("20260302-A-pc", 1.0),
        ("20260303-A-pc", 4.0),
        ("20260303-B-pc", 3.0),
    ]


def test_incremental_snapshot_merges_with_reruns_match_full_merge(
    spark, odd_market, tmp_path
):
    records = load_table(spark, odd_market, "processed_records").withColumn(
        "day", utc_date_of("appended_at")
    )
    days = sorted(day for (day,) in records.select("day").distinct().collect())
    snapshots = DailySnapshots(spark, str(tmp_path))
    for day in [*days, days[-1], days[2]]:
        snapshots.merge(records.filter(F.col("day") == day))
    assert_same_rows(
        snapshots.read(), run_sql(SQL_STATEMENTS["merge_daily_snapshots"], odd_market)
    )
    assert to_sorted_rows(snapshots.read(days[2]).select("merge_date").distinct()) == [
        (days[2],)
    ]


def test_overlapping_late_tick_merges_are_idempotent(spark, odd_market, tmp_path):
    ticks = load_table(spark, odd_market, "ticks")
    table = CorrectedStatisticsStore(spark, str(tmp_path))
    table.close_days(ticks, date.max)
    for predicate in ("msg_seq > 3000", "msg_seq < 5000", "true"):
        table.merge_late(ticks.filter(is_late()).filter(predicate))
    assert_same_rows(
        table.read(), run_sql(SQL_STATEMENTS["merge_late_ticks"], odd_market)
    )


def test_partitions_without_late_ticks_are_not_rewritten(spark, tmp_path):
    ticks = make_ticks(
        spark,
        [{"ts": ts, "received_at": millis_to_datetime(DAY_MS)} for ts in (0, DAY_MS)],
    )
    table = CorrectedStatisticsStore(spark, str(tmp_path))
    table.close_days(ticks)
    files_before = list_data_files(tmp_path / "daily_statistics")
    table.merge_late(ticks)
    assert (
        list_data_files(tmp_path / "daily_statistics" / "trade_date=1970-01-02")
        == files_before
    )
    assert to_sorted_rows(table.read().select("outcome")) == [("inserted",), ("kept",)]


def test_early_tick_is_deferred_until_its_trade_date_closes(spark, tmp_path):
    timestamps = [
        (5, 5),
        (DAY_MS + 1, DAY_MS - 1),
        (DAY_MS + 7, DAY_MS + 7),
        (6, DAY_MS + 8),
        (DAY_MS + 9, DAY_MS + 9),
    ]
    ticks = make_ticks(
        spark,
        [
            {"ts": ts, "received_at": millis_to_datetime(arrival_ms)}
            for ts, arrival_ms in timestamps
        ],
    )
    table = CorrectedStatisticsStore(spark, str(tmp_path))
    first_batch = ticks.filter("msg_seq < 2")
    second_batch = ticks.filter("msg_seq IN (2, 3)")
    for batch in (first_batch, second_batch, second_batch, first_batch):
        table.close_days(batch)
    table.merge_late(second_batch)
    expected = [(date(1970, 1, 1), 2, 1), (date(1970, 1, 2), 2, 0)]
    assert (
        to_sorted_rows(table.read().select("trade_date", "tick_count", "late_ticks"))
        == expected
    )
    with pytest.raises(ValueError, match="1970-01-02 was closed"):
        table.close_days(ticks.filter("msg_seq = 4"))


def test_day_can_be_closed_after_merging_its_late_ticks(spark, tmp_path):
    ticks = make_ticks(
        spark, [{"ts": 1}, {"ts": 2, "received_at": millis_to_datetime(DAY_MS)}]
    )
    table = CorrectedStatisticsStore(spark, str(tmp_path))
    table.merge_late(ticks)
    table.close_days(ticks)
    assert to_sorted_rows(table.read().select("tick_count", "outcome")) == [
        (2, "updated")
    ]


def test_backfill_overwrites_previous_output_and_keeps_null_dates(spark, tmp_path):
    empty_quotes = make_dataframe(spark, "quote_responses", [])
    exports.backfill_trades(make_ticks(spark, [{"ts": 0}]), empty_quotes, str(tmp_path))
    ticks = make_ticks(spark, [{"ts": 0}, {"ts": DAY_MS}, {"ts": None, "price": 2.0}])
    exports.backfill_trades(ticks, empty_quotes, str(tmp_path))
    actual = read_table(spark, str(tmp_path), "enriched_trades")
    assert_same_rows(
        actual.select("trade_date", "price"), [(date(1970, 1, 2), 1.0), (None, 2.0)]
    )


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(2), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="made-up failure"):
        write_table(
            spark.range(9).filter(F.raise_error("made-up failure").isNull()),
            str(tmp_path),
            "numbers",
        )
    assert to_sorted_rows(read_table(spark, str(tmp_path), "numbers")) == [(0,), (1,)]


def test_retry_after_partial_write_adds_missing_partitions(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path / "log"), SCHEMA, "day")
    df = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (None, "c", 1)], SCHEMA)
    log.append(df.filter("key <> 'b'"), 0)
    files_before = list_data_files(tmp_path)
    log.append(df, 0)
    assert set(files_before) < set(list_data_files(tmp_path))
    assert_same_rows(log.read(), df)


def test_malformed_frames_are_quarantined_with_raw_payload(spark, tmp_path):
    # The malformed frame is synthetic test data.
    payloads = ['{"type":"ping"}', "{cut", '{"type":"trade","data":[{}]}']
    exports.quarantine_frames(
        make_dataframe(
            spark,
            "feed_frames",
            [(seq, EPOCH, payload) for seq, payload in enumerate(payloads)],
        ),
        str(tmp_path),
    )
    quarantine = read_table(spark, str(tmp_path), "quarantine")
    assert to_sorted_rows(quarantine.select("msg_seq", "verdict", "payload")) == [
        (1, "not_object", "{cut")
    ]


def test_changelog_contains_all_upserts_in_arrival_order_and_round_trips(
    spark, odd_market, tmp_path, either_way
):
    def is_finite(row):
        return all(abs(row[name]) < float("inf") for name in ("price", "volume"))

    records = exports.publish_changelog(
        load_table(spark, odd_market, "ticks"), str(tmp_path)
    )
    expected_sql = (
        f"SELECT * REPLACE (coalesce(trade_type, 'UNKNOWN') AS trade_type) FROM ({SQL_STATEMENTS['dedup_changelog']}) "
        "WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL"
    )
    assert_same_rows(
        records.drop("record_key", "payload"), run_sql(expected_sql, odd_market)
    )
    stored_rows = [
        row
        for path in list_data_files(tmp_path)
        for row in pq.read_table(path).to_pylist()
    ]
    sort_keys = [(row["symbol"], row["msg_seq"], row["pos"]) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    for row in filter(is_finite, stored_rows):
        assert json.loads(row["record_key"]) == {"symbol": row["symbol"]}
        assert json.loads(row["payload"]) == {name: row[name] for name in TICK_COLUMNS}


def decode_payloads(records, columns):
    """Parse JSON payloads into tuples. JSON has no NaN or infinity, so those values are serialized as strings."""
    documents = [json.loads(row.payload) for row in records.collect()]
    assert all(tuple(document) == columns for document in documents)
    return [
        tuple(
            float(value) if name in ("price", "volume") and value is not None else value
            for name, value in document.items()
        )
        for document in documents
    ]
