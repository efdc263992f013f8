"""Tests that streaming jobs produce the same results regardless of batching, failures and restarts."""

import json
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tapeline.functions.times import DAY_MS, MINUTE_MS
from tapeline.jobs.stat_store import statistics_from_write_log
from tapeline.plans.catalog import equivalent_sql
from tapeline.plans.runs import JOINED_AT
from tapeline.schemas import ARRIVAL_ORDER
from tapeline.sources.tables import load_table, read_batch, read_stream, stream_table
from tapeline.streaming.activity import BurstsJob, GaugesJob, MostActiveJob
from tapeline.streaming.candles import MinuteBarsJob
from tapeline.streaming.consumer import ConsumerJob
from tapeline.streaming.dedup import DailyLatestTicksJob, LatestTicksJob
from tapeline.streaming.extremes import DailyExtremesJob, RunningExtremesJob
from tapeline.streaming.ingest import ForwardJob, IngestJob
from tapeline.streaming.moves import LiveCloseJob, MoveAlertsJob
from tapeline.streaming.serving import ServingJob
from tapeline.streaming.system import (
    run_pipeline,
    run_services_concurrently,
    running_services,
)
from tapeline.streaming.transform import PriceBoardJob, TransformJob
from tests.odd_market import START_MS, write_edge_case_tables
from tests.support import (
    EPOCH,
    make_arrow_table,
    assert_same_rows,
    millis_to_datetime,
    write_landing_file,
    make_dataframe,
    to_sorted_rows,
    run_sql,
)

SQL_STATEMENTS = equivalent_sql()


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("ordered_market")
    write_edge_case_tables(folder, seed=2, in_order=True)
    return str(folder)


def split_into_batches(
    market: str, table_name: str, in_order: bool = True
) -> list[pa.Table]:
    """Split a table into three batches on message boundaries.

    Except for feed_frames, the last batch also redelivers some rows from the first.
    """
    table = pq.read_table(f"{market}/{table_name}.parquet")
    seq_col = pc.field(table.column_names[0])
    lower, upper = (table[0][len(table) * fifths // 5].as_py() for fifths in (2, 3))
    batches = [
        table.filter(predicate)
        for predicate in (
            seq_col < lower,
            (seq_col >= lower) & (seq_col < upper),
            seq_col >= upper,
        )
    ]
    if not in_order:
        batches = [batches[1], batches[2], batches[0]]
    if table_name != "feed_frames":
        batches[2] = pa.concat_tables([batches[2], batches[0].slice(0, 60)])
    return batches


def fail_after_writing(job):
    """Patch a job to fail after writing a batch but before Spark commits it to the checkpoint."""
    original_handler = job._on_batch

    def write_then_fail(batch, batch_id):
        original_handler(batch, batch_id)
        raise OSError("made-up failure")

    job._on_batch = write_then_fail
    return job


def factory_with_write_log(job_type):
    return lambda spark, folder, market: job_type(
        spark, folder, lambda: load_table(spark, market, "stat_writes")
    )


def factory_with_statistics(job_type):
    def build_job(spark, folder, market):
        return job_type(
            spark,
            folder,
            statistics_from_write_log(lambda: load_table(spark, market, "stat_writes")),
        )

    return build_job


def default_factory(job_type):
    return lambda spark, folder, market: job_type(spark, folder)


def joined_late(spark, folder, market):
    return ConsumerJob(spark, folder).join(
        load_table(spark, market, "raw_records"), JOINED_AT
    )


@dataclass
class StreamingCase:
    table: str
    build: Callable
    result: Callable
    needs_order: bool = False


CASES = {
    "ingest_feed": StreamingCase(
        "feed_frames", default_factory(IngestJob), lambda job: job.store.values()
    ),
    "forward_feed": StreamingCase(
        "feed_frames",
        default_factory(ForwardJob),
        lambda job: job.topic.read().select("msg_seq", "trade_type", "payload"),
    ),
    "transform_trades": StreamingCase(
        "raw_records",
        factory_with_statistics(TransformJob),
        lambda job: job.winners().drop(*ARRIVAL_ORDER),
    ),
    "stream_insert": StreamingCase(
        "raw_records",
        factory_with_statistics(PriceBoardJob),
        lambda job: job.board.read(),
    ),
    "consume_from_latest": StreamingCase(
        "raw_records", joined_late, lambda job: job.positions.read()
    ),
    "load_serving_table": StreamingCase(
        "processed_records", default_factory(ServingJob), lambda job: job.table.read()
    ),
    "stream_dedup_latest": StreamingCase(
        "trade_messages", default_factory(LatestTicksJob), lambda job: job.winners()
    ),
    "stream_dedup_by_day": StreamingCase(
        "ticks", default_factory(DailyLatestTicksJob), lambda job: job.winners(), True
    ),
    "stream_daily_extremes": StreamingCase(
        "ticks", default_factory(DailyExtremesJob), lambda job: job.table.read()
    ),
    "stream_running_extremes": StreamingCase(
        "trade_messages",
        default_factory(RunningExtremesJob),
        lambda job: job.stamped.read(),
        True,
    ),
    "stream_enrich_live_close": StreamingCase(
        "trade_messages",
        factory_with_write_log(LiveCloseJob),
        lambda job: job.enriched.read(),
    ),
    "stream_symbol_gauges": StreamingCase(
        "ticks", default_factory(GaugesJob), lambda job: job.table.read()
    ),
    "stream_minute_bars": StreamingCase(
        "ticks", default_factory(MinuteBarsJob), lambda job: job.output.read(), True
    ),
    "stream_most_active": StreamingCase(
        "ticks", default_factory(MostActiveJob), lambda job: job.leaderboard()
    ),
    "stream_trade_bursts": StreamingCase(
        "ticks", default_factory(BurstsJob), lambda job: job.bursts()
    ),
    "stream_move_alerts": StreamingCase(
        "ticks",
        factory_with_write_log(MoveAlertsJob),
        lambda job: job.alerts.read(),
        True,
    ),
}


def test_backlog_is_processed_in_size_limited_batches(spark, market, tmp_path):
    for batch in split_into_batches(market, "ticks", in_order=False):
        write_landing_file(tmp_path / "landed", batch)
    stream = read_stream(
        spark, "ticks", str(tmp_path / "landed"), bytes_per_batch=1_000
    )
    table = GaugesJob(spark, str(tmp_path / "job")).run(stream).table
    assert table.next_version() == 3
    assert_same_rows(
        table.read(), run_sql(SQL_STATEMENTS["stream_symbol_gauges"], market)
    )


def test_pipeline_resumes_without_duplicates(spark, market, tmp_path):
    responses = load_table(spark, market, "quote_responses")
    for batch in split_into_batches(market, "feed_frames"):
        write_landing_file(tmp_path / "landed", batch)
        frames = read_stream(spark, "feed_frames", str(tmp_path / "landed"))
        serving_job = run_pipeline(frames, responses, str(tmp_path / "out"))
    expected = run_sql(SQL_STATEMENTS["feed_to_chart"], market)
    assert_same_rows(serving_job.table.read().select(*expected.column_names), expected)


def test_concurrent_services_publish_all_deduplicated_trades(spark, market, tmp_path):
    frames, responses = (
        stream_table(spark, market, table_name)
        for table_name in ("feed_frames", "quote_responses")
    )
    actual = (
        run_services_concurrently(frames, responses, str(tmp_path)).winners().collect()
    )

    ingest_job = IngestJob(spark, str(tmp_path / "ingest"))
    sequential_job = TransformJob(
        spark, str(tmp_path / "in_turn"), ingest_job.store.daily
    ).run(ingest_job.records())
    expected = {
        (row.msg_seq, row.pos): row for row in sequential_job.winners().collect()
    }
    assert sorted((row.msg_seq, row.pos) for row in actual) == sorted(expected) != []
    for row in actual:
        expected_row = expected[row.msg_seq, row.pos]
        assert (row.price, row.high, row.low) == (
            expected_row.price,
            expected_row.high,
            expected_row.low,
        )
        assert row.previous_close in (0.0, expected_row.previous_close)
    assert not spark.streams.active


def test_running_services_enrich_trades_with_point_in_time_statistics(spark, tmp_path):
    def make_frame_batch(seq, price):
        return [
            (
                seq,
                EPOCH,
                json.dumps(
                    {
                        "type": "trade",
                        "data": [{"s": "A", "p": price, "v": 1, "t": seq}],
                    }
                ),
            )
        ]

    def make_quote_batch(seq, previous_close):
        return [(seq, seq, EPOCH.date(), "A", 200, json.dumps({"pc": previous_close}))]

    frames, responses = (
        stream_from_batches(spark, tmp_path, table_name, [])
        for table_name in ("feed_frames", "quote_responses")
    )
    with running_services(frames, responses, str(tmp_path / "out")) as services:
        for new_quotes, new_frames in [
            ([], make_frame_batch(1, 10)),
            (make_quote_batch(1, 8), make_frame_batch(2, 12)),
            (make_quote_batch(2, 7), make_frame_batch(3, 9)),
        ]:
            stream_from_batches(spark, tmp_path, "quote_responses", new_quotes)
            services.catch_up()
            stream_from_batches(spark, tmp_path, "feed_frames", new_frames)
            services.catch_up()
    published = services.transform.published().select(
        "msg_seq", "high", "low", "previous_close"
    )
    assert to_sorted_rows(published) == [
        (1, 10.0, 10.0, 0.0),
        (2, 12.0, 10.0, 8.0),
        (3, 12.0, 9.0, 7.0),
    ]


def test_raw_topic_offsets_are_contiguous_in_frame_order(spark, market, tmp_path):
    for batch in split_into_batches(market, "feed_frames"):
        write_landing_file(tmp_path / "landed", batch)
    frames = read_stream(
        spark, "feed_frames", str(tmp_path / "landed"), files_per_batch=1
    )
    records = (
        ForwardJob(spark, str(tmp_path / "job"))
        .run(frames)
        .topic.read()
        .orderBy("msg_seq")
        .collect()
    )
    assert (
        [record.record_offset for record in records] == list(range(len(records))) != []
    )


def make_raw_record(seq, price, ts, partition=0):
    return (
        seq,
        partition,
        seq,
        EPOCH,
        json.dumps({"data": [{"s": "A", "p": price, "v": 1, "t": ts}]}),
    )


def stream_from_batches(spark, tmp_path, table_name, *batches):
    for rows in batches:
        write_landing_file(tmp_path / table_name, make_arrow_table(table_name, rows))
    return read_stream(spark, table_name, str(tmp_path / table_name), files_per_batch=1)


def make_price_board_job(spark, tmp_path):
    return PriceBoardJob(
        spark,
        str(tmp_path / "job"),
        statistics_from_write_log(lambda: make_dataframe(spark, "stat_writes", [])),
    )


def test_stale_and_redelivered_records_are_not_published(spark, tmp_path):
    batches = [
        [make_raw_record(1, 5, 10)],
        [make_raw_record(2, 5, 30)],
        [make_raw_record(3, 5, 20)],
        [make_raw_record(2, 5, 30)],
    ]
    job = make_price_board_job(spark, tmp_path).run(
        stream_from_batches(spark, tmp_path, "raw_records", *batches)
    )
    assert to_sorted_rows(job.published().select("msg_seq", "ts")) == [(1, 10), (2, 30)]


def test_records_superseded_within_batch_are_published_if_newer_than_prior_records(
    spark, tmp_path
):
    timestamps_by_batch = [[10, 20], [15, 25, 25, 30], [5]]
    batches = [
        [
            make_raw_record(10 * batch_id + seq, 5, ts)
            for seq, ts in enumerate(timestamps)
        ]
        for batch_id, timestamps in enumerate(timestamps_by_batch)
    ]
    job = make_price_board_job(spark, tmp_path).run(
        stream_from_batches(spark, tmp_path, "raw_records", *batches)
    )
    assert sorted(to_sorted_rows(job.published().select("msg_seq", "ts"))) == [
        (0, 10),
        (1, 20),
        (11, 25),
        (13, 30),
    ]
    assert to_sorted_rows(job.board.read().select("msg_seq", "key_count")) == [(13, 1)]


def test_price_board_job_parses_each_record_once(spark, tmp_path, capsys):
    job = make_price_board_job(spark, tmp_path).run(
        stream_from_batches(spark, tmp_path, "raw_records", [make_raw_record(1, 5, 10)])
    )
    query = job.start(
        stream_from_batches(spark, tmp_path, "raw_records", [make_raw_record(2, 5, 1)])
    )
    try:
        query.processAllAvailable()
        query.explain()
    finally:
        query.stop()
    assert capsys.readouterr().out.count("parseJson") == 1


def test_processed_topic_preserves_arrival_order_per_symbol(spark, market, tmp_path):
    factory_with_statistics(TransformJob)(spark, str(tmp_path), market).run(
        stream_table(spark, market, "raw_records")
    )
    paths = sorted((tmp_path / "processed_topic").rglob("part-*.parquet"))
    records = [record for path in paths for record in pq.read_table(path).to_pylist()]
    sort_keys = [
        (json.loads(record["record_key"])["symbol"], record["msg_seq"], record["pos"])
        for record in records
    ]
    assert sort_keys == sorted(sort_keys) != []


def test_price_board_falls_back_when_out_of_order_record_supersedes_current_row(
    spark, tmp_path
):
    batches = [
        [make_raw_record(2, 6, 10), make_raw_record(3, 5, 10)],
        [make_raw_record(1, 5, 99)],
    ]
    job = make_price_board_job(spark, tmp_path).run(
        stream_from_batches(spark, tmp_path, "raw_records", *batches)
    )
    assert to_sorted_rows(job.board.read().select("msg_seq", "price", "key_count")) == [
        (2, 6.0, 2)
    ]


def test_price_board_added_later_includes_previously_processed_trades(spark, tmp_path):
    job = make_price_board_job(spark, tmp_path)
    initial_stream = stream_from_batches(
        spark, tmp_path, "raw_records", [make_raw_record(1, 5, 10)]
    )
    TransformJob(spark, job.folder, job.statistics).run(initial_stream)
    job.run(
        stream_from_batches(spark, tmp_path, "raw_records", [make_raw_record(2, 6, 10)])
    )
    assert to_sorted_rows(job.board.read().select("msg_seq", "key_count")) == [(2, 2)]


@pytest.mark.parametrize(
    ("job_type", "step_ms"),
    [(MinuteBarsJob, 4 * MINUTE_MS), (DailyLatestTicksJob, 3 * DAY_MS)],
)
def test_tick_arriving_after_window_closes_is_quarantined(
    spark, tmp_path, job_type, step_ms
):
    timestamps = [START_MS + step_ms, START_MS, START_MS + step_ms // 2]
    batches = [
        [(seq, 0, "A", 1.0, 1.0, "trade", ts, millis_to_datetime(ts))]
        for seq, ts in enumerate(timestamps)
    ]
    job = job_type(spark, str(tmp_path / "job")).run(
        stream_from_batches(spark, tmp_path, "ticks", *batches)
    )
    assert to_sorted_rows(job.gate.set_aside.read().select("msg_seq")) == [(1,)]
    assert (
        job.end_feed().output.read() if job_type is MinuteBarsJob else job.winners()
    ).count() == 2


def test_bars_do_not_change_after_feed_ends(spark, tmp_path):
    for seq in range(3):
        stream = stream_from_batches(
            spark, tmp_path, "ticks", [(seq, 0, "A", 1.0, 1.0, "trade", 0, EPOCH)]
        )
        job = (
            MinuteBarsJob(spark, str(tmp_path / "job"))
            .run(stream)
            .end_feed()
            .end_feed()
        )
    assert to_sorted_rows(job.output.read().select("tick_count")) == [(1,)]
    assert to_sorted_rows(job.gate.set_aside.read().select("msg_seq")) == [(1,), (2,)]


def test_restart_resumes_from_saved_offset_instead_of_latest(spark, tmp_path):
    for batch in (
        [make_raw_record(1, 5, 1), make_raw_record(2, 5, 1)],
        [make_raw_record(3, 5, 1), make_raw_record(8, 5, 1, partition=1)],
    ):
        stream = stream_from_batches(spark, tmp_path, "raw_records", batch)
        existing_records = read_batch(
            spark, "raw_records", str(tmp_path / "raw_records")
        )
        job = (
            ConsumerJob(spark, str(tmp_path / "job"))
            .join(existing_records, "latest")
            .run(stream)
        )
    assert to_sorted_rows(job.positions.read()) == [
        (0, 3, 4, 2, 1, 1),
        (1, 8, 9, 0, 1, 1),
    ]


def test_running_job_picks_up_previous_close_updates(spark, tmp_path):
    def make_message_batch(seq):
        return [
            (seq, millis_to_datetime(seq), "trade", [{"s": "A", "p": 6.0, "v": 1.0}])
        ]

    write_landing_file(tmp_path / "writes", make_arrow_table("stat_writes", []))
    job = LiveCloseJob(
        spark,
        str(tmp_path / "job"),
        lambda: read_batch(spark, "stat_writes", str(tmp_path / "writes")),
    )
    query = job.start(
        stream_from_batches(spark, tmp_path, "trade_messages", make_message_batch(1)),
        every="0 seconds",
    )
    try:
        query.processAllAvailable()
        write_landing_file(
            tmp_path / "writes",
            make_arrow_table(
                "stat_writes", [(1, millis_to_datetime(0), "19700101-A-pc", "4")]
            ),
        )
        stream_from_batches(spark, tmp_path, "trade_messages", make_message_batch(2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_rows(job.enriched.read().select("msg_seq", "previous_close")) == [
        (1, 0.0),
        (2, 4.0),
    ]


@pytest.mark.parametrize(
    ("job_type", "step_ms"),
    [(MinuteBarsJob, 10 * MINUTE_MS), (DailyLatestTicksJob, 4 * DAY_MS)],
)
def test_expired_state_is_evicted_and_late_ticks_are_quarantined(
    spark, tmp_path, job_type, step_ms
):
    timestamps = [START_MS + step * step_ms for step in range(5)]
    ticks = [
        (seq, 0, "A", 1.0, 1.0, "trade", ts, millis_to_datetime(ts))
        for seq, ts in enumerate(timestamps)
    ]
    stream = stream_from_batches(
        spark,
        tmp_path,
        "ticks",
        [*ticks, (9, 0, "A", 1.0, 1.0, "trade", 1, millis_to_datetime(timestamps[-1]))],
    )
    job = job_type(spark, str(tmp_path / "job")).run(stream)
    if job_type is MinuteBarsJob:
        assert job.open_bars.read().count() == 1
    else:
        assert (
            spark.read.format("statestore").load(f"{job.folder}/_checkpoint").count()
            == 1
        )
    assert to_sorted_rows(job.gate.set_aside.read().select("msg_seq")) == [(9,)]


def test_late_tick_merges_two_bursts_across_midnight(spark, tmp_path):
    def make_tick(seq, ts):
        return seq, 0, "A", 1.0, 1.0, "trade", ts, EPOCH

    initial_ticks = [
        make_tick(1, DAY_MS - 30_000),
        make_tick(2, DAY_MS + 30_000),
        make_tick(3, DAY_MS + 60_001),
    ]
    job = BurstsJob(spark, str(tmp_path / "job")).run(
        stream_from_batches(
            spark, tmp_path, "ticks", initial_ticks, [make_tick(4, DAY_MS)]
        )
    )
    assert to_sorted_rows(job.bursts().select("first_ts", "tick_count")) == [
        (DAY_MS - 30_000, 3),
        (DAY_MS + 60_001, 1),
    ]


def test_chart_supports_empty_and_special_character_symbols(spark, tmp_path):
    symbols = ["B.A", "B-A", "it's", 'Q"T', "`x`", ""]
    records = [
        (seq, EPOCH, None, json.dumps({"symbol": symbol, "ts": 0, "price": seq}))
        for seq, symbol in enumerate(symbols)
    ]
    job = ServingJob(spark, str(tmp_path / "job")).run(
        stream_from_batches(spark, tmp_path, "processed_records", records)
    )
    for price, symbol in enumerate(symbols):
        chart = job.chart(symbol)
        assert chart.columns == ["__time", symbol]
        assert [row[1] for row in chart.collect()] == [price]
