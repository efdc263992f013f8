"""Streaming jobs read only the state they need and avoid redundant micro-batch scans. All test data is synthetic."""

import json
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tapeline.functions.times import DAY_MS
from tapeline.operators.cleaning import drop_incomplete, with_trade_date
from tapeline.operators.dedup import keep_latest, build_upsert_changelog
from tapeline.operators.statistics import filter_writes_by_dates
from tapeline.sources.stored import AppendLog, SectionedLog
from tapeline.sources.tables import read_batch
from tapeline.streaming.dedup import DailyLatestTicksJob
from tapeline.streaming.ingest import IngestJob
from tapeline.streaming.serving import ServingJob
from tapeline.streaming.system import run_pipeline
from tapeline.streaming.transform import ReplayJob
from tests.odd_market import START_MS
from tests.support import (
    EPOCH,
    make_arrow_table,
    assert_same_rows,
    millis_to_datetime,
    write_landing_file,
    make_dataframe,
    to_sorted_rows,
)
from tests.test_streaming import (
    make_price_board_job,
    stream_from_batches,
    make_raw_record,
)


def make_tick(seq, day, offset_ms, symbol="A", price=1.0):
    received_ms = START_MS + day * DAY_MS
    return (
        seq,
        0,
        symbol,
        price,
        1.0,
        "trade",
        None if offset_ms is None else received_ms + offset_ms,
        millis_to_datetime(received_ms),
    )


def test_state_reload_reads_only_latest_ticks_of_open_days(spark, tmp_path):
    ticks = [make_tick(10 * day + n, day, n) for day in range(6) for n in range(4)]
    job = DailyLatestTicksJob(spark, str(tmp_path / "job"))
    query = job.start(stream_from_batches(spark, tmp_path, "ticks", ticks))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    sources = [
        source for progress in query.recentProgress for source in progress.sources
    ]
    assert (
        sum(
            source.numInputRows
            for source in sources
            if "/changes" in source.description
        )
        == 3
    )
    assert (job.changelog.read().count(), job.winners().count()) == (24, 6)


def test_daily_changelog_is_complete_with_edge_case_rows(spark, tmp_path, either_way):
    hot_key_ticks = [make_tick(n, 0, n - n % 3) for n in range(90)]
    invalid_ticks = [
        make_tick(90, 0, None),
        make_tick(91, 0, 1, None),
        make_tick(92, 0, 1, price=None),
        make_tick(93, 0, 2 * DAY_MS),
    ]
    zero_and_nan_ticks = [
        make_tick(94 + n, 0, n, "", price)
        for n, price in enumerate([0.0, -0.0, float("nan"), float("nan")])
    ]
    # Day 0 is the oldest open day when it receives a duplicate, a stale tick, a timestamp tie and a new latest tick.
    batches = [
        [
            *hot_key_ticks,
            hot_key_ticks[-3],
            *invalid_ticks,
            *zero_and_nan_ticks,
            make_tick(98, 2, 0),
        ],
        [],
        [hot_key_ticks[-3], make_tick(99, 0, 5), make_tick(100, 0, 87)],
    ]
    batches[-1].append(make_tick(101, 0, 9, "", 0.0))
    job = DailyLatestTicksJob(spark, str(tmp_path / "job")).run(
        stream_from_batches(spark, tmp_path, "ticks", *batches)
    )

    accepted_ticks = with_trade_date(
        drop_incomplete(make_dataframe(spark, "ticks", sum(batches, [])))
    ).filter(job.gate.is_timely())
    columns = job.changelog.schema.names
    assert_same_rows(
        job.changelog.read(),
        build_upsert_changelog(accepted_ticks, job.key).select(*columns).toArrow(),
    )
    assert_same_rows(
        job.winners(), keep_latest(accepted_ticks, job.key).select(*columns).toArrow()
    )
    assert to_sorted_rows(job.gate.set_aside.read().select("msg_seq")) == [(90,), (93,)]


@pytest.mark.parametrize("has_plain_batch", [False, True])
def test_sectioned_log_appends_idempotently_and_skips_only_named_sections(
    spark, tmp_path, has_plain_batch
):
    log = SectionedLog(spark, str(tmp_path / "log"), "id bigint")
    df = spark.range(1, 3).selectExpr("id", "if(id = 1, 'a', 'b') AS section")
    assert log.read(skip=["a"]).isEmpty()
    log.append(df.limit(0), 0)
    assert log.read(skip=["a"]).isEmpty()
    if has_plain_batch:
        AppendLog(spark, log.path, "id bigint").append(spark.range(1), 0)
    for attempt_df in (df, df.union(df)):
        log.append(attempt_df, 1)
    assert to_sorted_rows(log.read()) == [(0,)] * has_plain_batch + [(1,), (2,)]
    assert to_sorted_rows(log.read(skip=["a"])) == [(0,)] * has_plain_batch + [(2,)]


def test_write_log_scan_skips_other_dates_despite_malformed_keys(spark, tmp_path):
    for day in range(1, 6):
        keys = ["", "0", f"2026030{day}-A-pc", "health", None]
        write_landing_file(
            tmp_path,
            make_arrow_table(
                "stat_writes",
                [(10 * day + n, EPOCH, key, "1") for n, key in enumerate(keys)],
            ),
        )
    writes = filter_writes_by_dates(
        read_batch(spark, "stat_writes", str(tmp_path)),
        [date(2026, 3, 2), date(2026, 3, 4)],
    )
    assert sorted(row.stat_key for row in writes.collect()) == [
        "20260302-A-pc",
        "20260304-A-pc",
    ]
    scan = writes._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 10


@pytest.mark.parametrize("count", [0, 1, 17, 2_000])
def test_write_log_filter_is_exact_for_any_number_of_dates(spark, tmp_path, count):
    days = [date(1999, 12, 20) + timedelta(n) for n in range(4_001)]
    keys = [f"{day:%Y%m%d}-A-pc" for day in days]
    log_rows = [(n, EPOCH, key, "1") for n, key in enumerate([*keys, None, "", "1999"])]
    write_landing_file(tmp_path, make_arrow_table("stat_writes", log_rows))
    writes = filter_writes_by_dates(
        read_batch(spark, "stat_writes", str(tmp_path)), days[1::2][:count]
    )
    assert sorted(row.stat_key for row in writes.collect()) == keys[1::2][:count]


def test_price_board_rebuild_check_does_not_scan_in_order_batch(
    spark, tmp_path, monkeypatch
):
    job = make_price_board_job(spark, tmp_path)
    needs_rebuild = job._needs_rebuild
    monkeypatch.setattr(
        job, "_needs_rebuild", lambda stored, trades: needs_rebuild(stored, None)
    )
    job.run(
        stream_from_batches(
            spark,
            tmp_path,
            "raw_records",
            [make_raw_record(1, 5, 10)],
            [make_raw_record(2, 5, 20)],
        )
    )
    assert to_sorted_rows(job.board.read().select("msg_seq", "key_count")) == [(2, 1)]


def test_record_with_null_msg_seq_still_triggers_price_board_rebuild(spark, tmp_path):
    batches = [
        [make_raw_record(2, 6, 10), make_raw_record(3, 5, 10)],
        [make_raw_record(None, 5, 99), make_raw_record(4, 5, 1)],
    ]
    job = make_price_board_job(spark, tmp_path).run(
        stream_from_batches(spark, tmp_path, "raw_records", *batches)
    )
    assert to_sorted_rows(job.board.read().select("msg_seq", "price", "key_count")) == [
        (2, 6.0, 2)
    ]


def make_frame(seq, ts, symbol="A"):
    return (
        seq,
        EPOCH,
        json.dumps({"type": "trade", "data": [{"s": symbol, "p": 5, "v": 1, "t": ts}]}),
    )


def chained(spark, tmp_path, frames):
    """Write frames to the landing folder, run the pipeline and return the serving table's sorted msg_seq values."""
    stream = stream_from_batches(spark, tmp_path, "feed_frames", frames)
    serving = run_pipeline(
        stream, make_dataframe(spark, "quote_responses", []), str(tmp_path / "out")
    )
    return sorted(row.msg_seq for row in serving.table.read().collect())


def test_pipeline_transforms_one_batch_per_run_and_persists_dedup_state(
    spark, tmp_path
):
    assert chained(
        spark, tmp_path, [make_frame(1, 20), make_frame(1, 20), make_frame(2, 20, "B")]
    ) == [1, 2]
    assert chained(
        spark, tmp_path, [make_frame(3, 10), make_frame(4, 20), make_frame(5, 30)]
    ) == [1, 2, 5]
    assert chained(
        spark,
        tmp_path,
        [make_frame(6, 25), make_frame(7, 10, "B"), make_frame(8, None)],
    ) == [1, 2, 5]
    assert (
        ReplayJob(spark, str(tmp_path / "out/transform"), None).finished_batches() == 3
    )


def test_pipeline_deduplicates_against_retried_batch(spark, tmp_path, monkeypatch):
    def failing_write_batch(job, batch, batch_id):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(ReplayJob, "write_batch", failing_write_batch)
        chained(spark, tmp_path, [make_frame(1, 20)])
    assert chained(spark, tmp_path, [make_frame(2, 10), make_frame(3, 30)]) == [1, 3]


def test_pipeline_continues_after_batches_with_no_output(spark, tmp_path):
    assert chained(spark, tmp_path, []) == []
    assert (
        chained(
            spark,
            tmp_path,
            [
                (1, EPOCH, None),
                (2, EPOCH, ""),
                make_frame(3, 1, None),
                make_frame(4, None),
            ],
        )
        == []
    )
    assert chained(spark, tmp_path, [make_frame(5, 10)]) == [5]
    records = IngestJob(spark, str(tmp_path / "out/ingest")).topic.read()
    assert to_sorted_rows(records.select("msg_seq", "record_offset")) == [
        (3, 0),
        (4, 1),
        (5, 2),
    ]


@pytest.mark.parametrize("job_type", [IngestJob, ServingJob])
def test_stateless_job_does_not_evaluate_batch_before_writing(
    spark, tmp_path, monkeypatch, job_type
):
    job = job_type(spark, str(tmp_path))
    written_batch_ids = []
    monkeypatch.setattr(
        job, "write_batch", lambda batch, batch_id: written_batch_ids.append(batch_id)
    )
    job._process(spark.range(1).filter("assert_true(id < 0) IS NULL"), 0)
    assert written_batch_ids == [0]
