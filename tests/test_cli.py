"""End-to-end CLI tests, with downstream jobs reading the output of upstream jobs."""

import json
from datetime import date

import pytest

from tapeline.cli import LIVE_VIEWS, main
from tapeline.plans.catalog import equivalent_sql
from tapeline.sources.kafka import BROKER_RECORD_SCHEMA
from tapeline.sources.tables import read_table
from tapeline.streaming.serving import ServingJob
from tests.support import (
    EPOCH,
    make_arrow_table,
    assert_same_rows,
    data_folder,
    write_landing_file,
    to_sorted_rows,
    run_sql,
)

SECONDS = 1_772_463_600
THEIR_DAY = date(2026, 3, 2)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@table` to an input table path and `+name` to a path under `tmp_path`."""

    def resolve_arg(arg):
        if arg.startswith("@"):
            return f"{data_folder('sf0.001')}/{arg[1:]}.parquet"
        return str(tmp_path / arg[1:]) if arg.startswith("+") else arg

    return lambda command: main([resolve_arg(arg) for arg in command.split()])


def test_pipeline_runs_end_to_end_from_feed_to_chart(spark, run, tmp_path):
    run("ingest --frames @feed_frames --output +ingest")
    run(
        "load-closes --quotes @quote_responses --watchlists @watchlists --store +ingest/statistics --skip-invalid"
    )
    run(
        "transform --raw +ingest/raw_topic --store +ingest/statistics --output +transform --board"
    )
    run("serve --transformed +transform --output +serving")
    run("chart --serving +serving --symbol ZQVAN --output +charts")
    trades = spark.read.parquet(str(tmp_path / "serving" / "trade")).filter(
        "symbol = 'ZQVAN'"
    )
    assert not trades.filter("high > 0 AND previous_close > 0").isEmpty()
    assert_same_rows(
        read_table(spark, str(tmp_path / "charts"), "chart"),
        trades.select("event_time", "price"),
    )


def test_job_consumes_topic_from_start_timestamp(spark, run, tmp_path):
    run("flatten --raw @raw_records --start 2026-03-09 --output +out")
    expected = run_sql(equivalent_sql()["topic_scan"], data_folder("sf0.001"))
    assert spark.read.text(str(tmp_path / "out" / "ticks")).count() == len(expected)


@pytest.mark.parametrize(
    ("commands", "table"),
    [
        (["forward --frames @feed_frames"], "raw_topic"),
        (["consume --raw @raw_records --start latest"], "positions"),
        (["recover --commits @consumer_commits --raw @raw_records"], "replay_topic"),
        (["serve --processed @processed_records"], "trade"),
        (["chain --frames @feed_frames --quotes @quote_responses"], "serving/trade"),
        (
            ["services --frames @feed_frames --quotes @quote_responses"],
            "transform/processed_topic",
        ),
        (["backfill --ticks @ticks --quotes @quote_responses"], "enriched_trades"),
        (["screen --frames @feed_frames"], "quarantine"),
        (["archive --raw @raw_records"], "messages"),
        (["replay-changelog --ticks @ticks"], "changelog"),
        (["daily-stats --stat-writes @stat_writes"], "daily_statistics"),
        (["bars --ticks @ticks"], "bars"),
        (["merge-snapshots --processed @processed_records"], "snapshots"),
        (["close-days --ticks @ticks", "merge-late --ticks @ticks"], "late_ticks"),
        (
            [
                "live --view minute-bars --input @ticks",
                "close-minute-bars --ticks @ticks",
            ],
            "bars",
        ),
    ],
)
def test_job_writes_output_table(spark, run, tmp_path, commands, table):
    for command in commands:
        run(f"{command} --output +out")
    assert not spark.read.parquet(str(tmp_path / "out" / table)).isEmpty()


@pytest.mark.parametrize("view", LIVE_VIEWS)
def test_live_view_runs(run, tmp_path, view):
    run(
        f"live --view {view} --input @{LIVE_VIEWS[view][1]} --stat-writes @stat_writes --output +out"
    )
    assert (tmp_path / "out" / "_checkpoint" / "commits" / "0").exists()


def test_captures_round_trip(spark, run, tmp_path):
    run("export-captures --messages @trade_messages --captures +captures")
    run("import-captures --captures +captures --output +out")
    assert not spark.read.parquet(str(tmp_path / "out" / "captured_ticks")).isEmpty()
    run("replay-captures --captures +captures --output +out")
    assert not spark.read.parquet(str(tmp_path / "out" / "raw_topic")).isEmpty()


def test_backfills_and_live_views_accept_timestamps_in_seconds(spark, run, tmp_path):
    write_landing_file(
        tmp_path / "ticks",
        make_arrow_table("ticks", [(1, 0, "A", 1.0, 1.0, "trade", SECONDS, EPOCH)]),
    )
    message = (1, EPOCH, "trade", [None, {"s": "A", "p": 1.0, "t": SECONDS}])
    write_landing_file(
        tmp_path / "messages", make_arrow_table("trade_messages", [message])
    )
    run(
        "backfill --ticks +ticks --quotes @quote_responses --time-unit seconds --output +out"
    )
    run(
        "live --view running-extremes --input +messages --time-unit seconds --output +out"
    )
    assert (
        read_table(spark, str(tmp_path / "out"), "enriched_trades").first().trade_date
        == THEIR_DAY
    )
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "stamped")).select("ts")
    ) == [(1_000 * SECONDS,)]


def test_merge_feeds_uses_per_producer_time_units_and_resumes_without_duplicates(
    spark, run, tmp_path
):
    for timestamps in ([SECONDS], [SECONDS, None]):
        payloads = [
            json.dumps({"data": [{"s": "A", "p": 1, "v": 1, "t": ts}]})
            for ts in timestamps
        ]
        write_landing_file(
            tmp_path / "raw",
            make_arrow_table(
                "raw_records",
                [(n, 0, n, EPOCH, text) for n, text in enumerate(payloads)],
            ),
        )
        run("merge-feeds --feed fine +raw --feed coarse +raw seconds --output +out")
    stored_df = spark.read.parquet(str(tmp_path / "out" / "ticks")).select(
        "producer", "trade_date"
    )
    assert_same_rows(
        stored_df,
        [
            ("fine", date(1970, 1, 21)),
            ("coarse", THEIR_DAY),
            ("fine", None),
            ("coarse", None),
        ],
    )


def test_serving_deduplicates_broker_records_across_restart_and_compaction(
    spark, run, tmp_path, capsys
):
    value = json.dumps({"symbol": "A", "ts": SECONDS}).encode()
    for partition_offsets in ([(0, 0), (1, 0)], [(1, 0), (2, 0), (0, 1)]):
        records = spark.createDataFrame(
            [(None, value, *position, EPOCH, None) for position in partition_offsets],
            BROKER_RECORD_SCHEMA,
        )
        write_landing_file(tmp_path / "topic", records.toArrow())
        run(
            "serve --broker +topic --group charts --client-option client.id=a=b --time-unit seconds --output +out"
        )
        run("compact --serving +out")
    stored_df = ServingJob.open(spark, str(tmp_path / "out")).table.read()
    expected = [(*position, THEIR_DAY) for position in [(0, 0), (0, 1), (1, 0), (2, 0)]]
    assert_same_rows(
        stored_df.select("partition_no", "record_offset", "trade_date"), expected
    )
    assert f"trade_date={THEIR_DAY}/batch=1" in capsys.readouterr().out


def test_named_query_prints_results(run, capsys):
    run(f"query --name top_movers --tables {data_folder('sf0.001')}")
    assert "change_percentage" in capsys.readouterr().out


def test_list_queries_prints_descriptions(run, capsys):
    with pytest.raises(SystemExit):
        run("--list-queries")
    assert "top_movers: Each day's ten greatest" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "transform --raw @raw_records --output +out",
        "live --view move-alerts --input @ticks --output +out",
    ],
)
def test_missing_statistics_raise_usage_error(run, command):
    with pytest.raises(SystemExit):
        run(command)
