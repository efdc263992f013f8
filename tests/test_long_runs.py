"""Micro-batch size is bounded, results are independent of batching, and per-batch cost does not grow with history."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapeline.functions.times import DAY_MS, MINUTE_MS
from tapeline.plans.catalog import equivalent_sql, named_queries
from tapeline.session import BATCH_BYTES_SETTING, session_settings
from tapeline.sources import stored
from tapeline.sources.notes import BatchMetadataStore, KeyRangeIndex
from tapeline.streaming.activity import BurstsJob, MostActiveJob
from tapeline.streaming.candles import MinuteBarsJob
from tapeline.streaming.job import StreamJob
from tapeline.streaming.moves import MoveAlertsJob
from tapeline.streaming.serving import ServingJob
from tests.support import (
    EPOCH,
    assert_same_rows,
    millis_to_datetime,
    make_dataframe,
    to_sorted_rows,
    run_sql,
)

BATCHES = 10


@pytest.mark.parametrize(
    ("name", "table", "batches"),
    [
        ("stream_enrich", "raw_records", 4),
        ("stream_dedup", "trade_messages", 12),
        ("feed_to_chart", "feed_frames", 3),
        ("stream_dedup_by_day", "ticks", 3),
        ("stream_minute_bars", "ticks", 4),
        ("stream_move_alerts", "ticks", 3),
        ("stream_running_extremes", "trade_messages", 3),
    ],
)
def test_table_exceeding_batch_size_is_replayed_in_order(
    spark, odd_market, monkeypatch, name, table, batches
):
    batch_counts = Counter()
    original_on_batch = StreamJob._on_batch

    def counting_on_batch(job, batch, batch_id):
        batch_counts[type(job)] += 1
        original_on_batch(job, batch, batch_id)

    monkeypatch.setattr(StreamJob, "_on_batch", counting_on_batch)
    max_batch_bytes = (
        Path(f"{odd_market}/{table}.parquet").stat().st_size // batches + 1
    )
    with session_settings(
        spark,
        {
            BATCH_BYTES_SETTING: str(max_batch_bytes),
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        assert_same_rows(
            named_queries()[name](spark, odd_market),
            run_sql(equivalent_sql()[name], odd_market),
        )
    assert min(batch_counts.values()) >= batches


def test_key_ranges_are_searched_in_logarithmic_time(spark, tmp_path):
    class CountingMetadataStore(BatchMetadataStore):
        reads = 0

        def latest(self, batch_id):
            self.reads += 1
            return super().latest(batch_id)

    def get_key_ranges(batch_id):
        return (
            {}
            if batch_id % 7 == 3
            else {"a": (10 * batch_id, 10 * batch_id + 9), "b": (-batch_id, -batch_id)}
        )

    range_index = KeyRangeIndex(
        CountingMetadataStore(spark, str(tmp_path)), get_key_ranges
    )
    assert range_index.overall(130) == {"a": (0, 1309), "b": (-130, 0)}
    range_index.notes.reads = 0
    assert range_index.overlapping(
        130, [("a", 25, 41), ("b", -100, -100), ("c", 0, 9)]
    ) == [2, 4, 100]
    assert range_index.notes.reads < 10


def ticks_of_batch(spark, number):
    """Build a batch of ticks that also redelivers the first tick. Batches are 30 minutes apart on the same day."""
    ts_by_seq = {0: 0, **{10 * number + n: 30 * number * MINUTE_MS for n in range(3)}}
    return make_dataframe(
        spark,
        "ticks",
        [
            (seq, 0, f"S{seq % 10}", 2.0, 1.0, "t", ts, millis_to_datetime(ts))
            for seq, ts in ts_by_seq.items()
        ],
    )


def records_of_batch(spark, number):
    record_seqs = {0, *range(10 * number, 10 * number + 3)}
    trades = {
        seq: {"symbol": f"S{seq % 10}", "ts": DAY_MS * (seq == 1) + 99 - seq}
        for seq in record_seqs
    }
    return make_dataframe(
        spark,
        "processed_records",
        [(seq, EPOCH, None, json.dumps(trade)) for seq, trade in trades.items()],
    )


def alerts_job(spark, folder):
    return MoveAlertsJob(
        spark,
        folder,
        lambda: make_dataframe(
            spark, "stat_writes", [(1, EPOCH, "19700101-S1-pc", "1")]
        ),
    )


def feed(job, make_batch, batch_ids):
    for batch_id in batch_ids:
        job._process(job.prepare(make_batch(job.spark, batch_id)), batch_id)


@pytest.mark.parametrize(
    "build", [MostActiveJob, BurstsJob, MinuteBarsJob, alerts_job, ServingJob]
)
def test_per_batch_io_does_not_grow_with_history(spark, tmp_path, monkeypatch, build):
    folders_read = []
    original_read = stored._NumberedParquetStore._read

    def counting_read(table, folders):
        folders_read[-1] += len(folders)
        return original_read(table, folders)

    monkeypatch.setattr(stored._NumberedParquetStore, "_read", counting_read)
    job = build(spark, str(tmp_path))
    rows_written = []
    for batch_id in range(BATCHES):
        folders_read.append(0)
        feed(
            job, records_of_batch if build is ServingJob else ticks_of_batch, [batch_id]
        )
        rows_written.append(
            sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*"))
            - sum(rows_written)
        )
    assert max(folders_read[4:]) <= max(folders_read[:4])
    assert max(rows_written[4:]) <= max(rows_written[:4])
    if build is MinuteBarsJob:
        assert (job.output.read().count(), job.open_bars.read().count()) == (
            3 * (BATCHES - 1),
            3,
        )


def test_compaction_clusters_date_partitions_by_symbol_and_allows_further_appends(
    spark, tmp_path
):
    def list_partition_folders(day):
        return sorted(
            path.name
            for path in (tmp_path / "trade" / f"trade_date=1970-01-0{day}").iterdir()
        )

    job = ServingJob(spark, str(tmp_path))
    feed(job, records_of_batch, range(4))
    before_compaction = job.table.read().toArrow()
    assert job.table.compact(file_rows=4) == []
    assert (list_partition_folders(1), list_partition_folders(2)) == (
        ["through=3"],
        ["through=0"],
    )
    assert_same_rows(job.table.read(), before_compaction)
    sorted_rows = (
        job.table.read_by_file().orderBy("trade_date", "symbol", "event_time").collect()
    )
    assert [row.file_no for row in sorted_rows] == [0, 0, 0, 0, 1, 1, 1, 1, 2, 2, 2, 0]

    # The last batch is retried, and the next one redelivers a compacted record.
    feed(ServingJob(spark, str(tmp_path)), records_of_batch, [3, 4])
    expected = to_sorted_rows(
        [(10 * batch_id + n,) for batch_id in range(5) for n in range(3)]
    )
    assert to_sorted_rows(job.table.read().select("record_seq")) == expected

    replaced_folders = ServingJob.open(spark, str(tmp_path)).table.compact()
    assert sorted(Path(folder).name for folder in replaced_folders) == [
        "batch=4",
        "through=3",
    ]
    assert (list_partition_folders(1), list_partition_folders(2)) == (
        ["batch=4", "through=3", "through=4"],
        ["through=0"],
    )
    assert to_sorted_rows(job.table.read().select("record_seq")) == expected


def test_retry_completes_partially_written_compacted_batch_without_duplicates(
    spark, tmp_path
):
    job = ServingJob(spark, str(tmp_path))
    trades = job.prepare(records_of_batch(spark, 0)).filter("record_seq < 2")
    job.table.append(trades.filter("record_seq = 0"), 0)
    job.table.compact()
    for batch_id in (0, 1):
        job.write_batch(trades, batch_id)
    assert to_sorted_rows(job.table.read().select("record_seq")) == [(0,), (1,)]
