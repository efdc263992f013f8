"""Tests that chained jobs avoid unnecessary decoding, caching and sorting. Quotes and frames are synthetic."""

from pyspark.sql import functions as F

from tapeline.operators import quotes
from tapeline.operators.dedup import build_upsert_changelog
from tapeline.operators.messages import message_peaks
from tapeline.session import session_settings
from tapeline.streaming.ingest import IngestJob
from tests.support import EPOCH, make_dataframe, make_ticks, to_sorted_rows


def parse_previous_closes(spark, bodies):
    responses = make_dataframe(
        spark,
        "quote_responses",
        [(n, 1, EPOCH.date(), "A", 200, body) for n, body in enumerate(bodies)],
    )
    return [
        row.previous_close
        for row in quotes.parse_quotes(responses).orderBy("request_seq").collect()
    ]


def test_typical_quotes_use_parser_fast_path(spark, monkeypatch):
    monkeypatch.setattr(quotes, "as_number", lambda value: F.lit(-1.0))
    bodies = [
        '{"c":32.47,"d":null,"pc":32.39,"t":1773602100}',
        '{"pc":1e2}',
        '{"pc": 5}',
    ]
    assert parse_previous_closes(spark, bodies) == [32.39, 100.0, -1.0]


def test_edge_case_quotes_are_parsed_strictly(spark):
    expected = {
        '{"pc":1,"pc":2}': 2.0,
        '{"pc":1,"p\\u0063":3}': 3.0,
        '{"pcx":1,"xpc":2,"pc":4}': 4.0,
        '{"pc":1,"pc":null}': None,
        '{"pc":null}': None,
        '{"pc":"5"}': None,
        '{"pc":05}': None,
        '{"pc":-0.0}': None,
        '{"pc":5,}': None,
        '{"pc":5}x': None,
        '{"a":{"pc":5}}': None,
        "": None,
        None: None,
    }
    assert parse_previous_closes(spark, expected) == list(expected.values())


def test_ingest_retains_one_peak_per_multi_tick_frame(spark, tmp_path):
    payload = '{"data":[{"p":1,"s":"A"},{"p":7,"s":"B"},null,{"p":"9","s":"C"}],"type":"trade"}'
    prepared_df = IngestJob(spark, str(tmp_path)).prepare(
        make_dataframe(spark, "feed_frames", [(1, EPOCH, payload)])
    )
    assert to_sorted_rows(
        prepared_df.select("verdict", "payload", F.size("trades"))
    ) == [("accepted", payload, 1)]
    assert to_sorted_rows(message_peaks(prepared_df, "received_at")) == [
        (1, EPOCH.date(), "A", 7.0)
    ]


def test_large_upsert_changelog_uses_more_partitions_without_extra_shuffle(
    spark, capsys
):
    ticks = make_ticks(
        spark,
        [{"price": float(n % 5_000)} for n in range(10_000)]
        + [{"price": -0.0, "ts": 0}],
    )
    settings = {
        "spark.tapeline.taskBytes": "80000",
        "spark.tapeline.sliceRows": "20",
        "spark.sql.shuffle.partitions": "2",
    }
    with session_settings(spark, settings):
        changelog = build_upsert_changelog(ticks)
        changelog.explain()
        partition_sizes = [
            count
            for _, count in changelog.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 2_500
    assert capsys.readouterr().out.count("Exchange") == 1
