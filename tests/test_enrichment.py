"""Tests for the main job's enrichment rules, using examples small enough to verify by hand."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tapeline.functions.stat_keys import parse_stat_value
from tapeline.functions.times import DAY_MS, event_time, interval_number, local_date
from tapeline.operators.cleaning import (
    drop_incomplete,
    narrow_to_float32,
    with_trade_date,
)
from tapeline.operators.dedup import keep_latest, build_upsert_changelog
from tapeline.operators.enrichment import (
    select_published_columns,
    enrich_ticks,
    with_statistics,
)
from tapeline.operators.gauges import with_exposition_lines, symbol_gauges
from tapeline.operators.messages import flatten_ticks, message_peaks
from tapeline.operators.quotes import latest_quoted_closes
from tapeline.operators.sql_access import change_report
from tapeline.operators.statistics import daily_range, parse_stat_keys
from tapeline.sources.tables import load_table
from tests.support import (
    EPOCH,
    assert_same_rows,
    make_dataframe,
    make_ticks,
    to_sorted_rows,
)

DAY = date(1970, 1, 1)


@pytest.fixture
def closes(spark):
    return spark.createDataFrame(
        [(DAY, "A", 8.0)], "trade_date date, symbol string, previous_close double"
    )


def test_enriched_trades(spark, closes):
    ticks = make_ticks(
        spark,
        [
            {"msg_seq": 1, "pos": 0, "price": 10.0},
            {"msg_seq": 1, "pos": 1, "price": 12.0, "volume": None},
            {"msg_seq": 2, "price": 6.0, "trade_type": None},
            {"msg_seq": 3, "price": 99.0, "ts": None},
            {"msg_seq": 4, "price": 5.0, "symbol": "B"},
            {"msg_seq": 5, "price": 5.0, "symbol": None},
        ],
    )
    assert_same_rows(
        enrich_ticks(ticks, closes),
        [
            ("A", 10.0, 1.0, 12.0, 10.0, 8.0, 2.0, 25.0, "trade", 0, DAY),
            ("A", 6.0, 1.0, 12.0, 6.0, 8.0, -2.0, -25.0, "UNKNOWN", 2, DAY),
            ("A", 99.0, 1.0, 0.0, 0.0, 0.0, 99.0, None, "trade", None, None),
            ("B", 5.0, 1.0, 5.0, 5.0, 0.0, 5.0, None, "trade", 4, DAY),
        ],
    )


def test_day_boundaries_follow_configured_time_zone(spark, closes):
    ticks = make_ticks(
        spark,
        [
            {"ts": DAY_MS - 1, "price": 9.0},
            {"ts": DAY_MS, "price": 7.0},
            {"ts": 2**63 - 1},
        ],
    )
    trades = enrich_ticks(ticks, closes, zone="America/New_York").select(
        "price", "high", "previous_close"
    )
    assert to_sorted_rows(trades) == [(1.0, 0.0, 0.0), (7.0, 9.0, 8.0), (9.0, 9.0, 8.0)]


def test_deduplication_keeps_latest_timestamp_and_breaks_ties_by_first_arrival(spark):
    ticks = make_ticks(spark, [{"ts": ts} for ts in (None, None, 10, 30, 20, 30)])
    assert to_sorted_rows(keep_latest(ticks).select("msg_seq")) == [(3,)]
    assert to_sorted_rows(
        keep_latest(keep_latest(ticks.union(ticks)))
    ) == to_sorted_rows(keep_latest(ticks))
    changelog = build_upsert_changelog(ticks.union(ticks))
    assert to_sorted_rows(changelog.select("msg_seq", "is_update")) == [
        (0, False),
        (2, True),
        (3, True),
    ]


def test_deduplication_commutes_with_null_handling_and_ignores_partitioning(
    spark, odd_market
):
    ticks = load_table(spark, odd_market, "ticks")
    assert_same_rows(
        keep_latest(drop_incomplete(ticks)),
        drop_incomplete(keep_latest(ticks.repartition(7))),
    )


def test_dated_trade_prices_are_between_low_and_high(
    spark, odd_market, closes, either_way
):
    trades = enrich_ticks(load_table(spark, odd_market, "ticks"), closes).filter(
        "trade_date IS NOT NULL"
    )
    assert to_sorted_rows(
        trades.selectExpr("price BETWEEN low AND high").distinct()
    ) == [(True,)]


def test_deduplication_key_accepts_extra_columns(spark):
    ticks = with_trade_date(make_ticks(spark, [{"ts": 0}, {"ts": 1}, {"ts": DAY_MS}]))
    assert keep_latest(ticks).count() == 1
    assert keep_latest(ticks, ["symbol", "price", "volume", "trade_date"]).count() == 2


def test_message_peaks_are_attributed_to_first_symbol(spark):
    def make_message(seq, *trades):
        return (
            seq,
            EPOCH,
            "trade",
            [{"s": symbol, "p": price, "t": 0} for symbol, price in trades],
        )

    messages = make_dataframe(
        spark,
        "trade_messages",
        [
            make_message(1, ("A", 2.0), ("B", 600.0)),
            make_message(2, ("A", 1.0), ("A", 3.0)),
        ],
    )
    assert to_sorted_rows(daily_range(message_peaks(messages, "received_at"))) == [
        (DAY, "A", 600.0, 3.0)
    ]
    tick_level_ranges = daily_range(with_trade_date(flatten_ticks(messages)))
    assert to_sorted_rows(tick_level_ranges) == [
        (DAY, "A", 3.0, 1.0),
        (DAY, "B", 600.0, 600.0),
    ]


def test_invalid_quote_is_skipped_or_stops_its_run(spark):
    quote_rows = [
        ("A", 200, '{"pc":250}'),
        ("B", 429, "{}"),
        ("C", 200, '{"pc":-1}'),
        ("D", 200, '{"pc":0}'),
    ]
    responses = make_dataframe(
        spark,
        "quote_responses",
        [(seq, 1, DAY, *row) for seq, row in enumerate(quote_rows)],
    )
    assert to_sorted_rows(
        latest_quoted_closes(responses).select("symbol", "previous_close")
    ) == [("A", 250.0), ("C", -1.0)]
    assert to_sorted_rows(
        latest_quoted_closes(responses, stop_at_first_invalid=True).select("symbol")
    ) == [("A",)]


def test_missing_statistics_can_default_to_null(spark, closes):
    ticks = with_trade_date(make_ticks(spark, [{"symbol": "B"}]))
    assert with_statistics(ticks, closes, missing=None).first().previous_close is None


def test_publishing_null_symbol_raises(spark):
    statistics = dict.fromkeys(["high", "low", "previous_close"], F.lit(1.0))
    ticks = make_ticks(spark, [{"symbol": None}]).withColumns(statistics)
    with pytest.raises(SparkRuntimeException, match="must have a symbol"):
        select_published_columns(ticks).collect()


def test_float32_timestamps_have_two_minute_resolution(spark):
    float32_df = narrow_to_float32(
        make_ticks(
            spark, [{"ts": 1762356018898}, {"ts": 1762356041945}, {"ts": 2**63 - 1}]
        )
    )
    assert to_sorted_rows(
        float32_df.select("msg_seq", F.col("ts").cast("double"), "ts_error_ms")
    ) == [
        (0, 1762355970048.0, -48850),
        (1, 1762356101120.0, 59175),
        (2, 2.0**63, 1),
    ]


def test_stat_keys_support_hyphenated_symbols(spark):
    keys = [
        "20240229-A-low-high",
        "20240229--pc",
        "20230229-A-pc",
        "20240229-A-PC",
        "A-pc",
        "20240229-pc",
    ]
    parsed_df = parse_stat_keys(
        spark.createDataFrame([(key,) for key in keys], "stat_key string")
    )
    assert to_sorted_rows(parsed_df) == [
        (date(2024, 2, 29), "", "pc"),
        (date(2024, 2, 29), "A-low", "high"),
    ]


def test_parse_stat_value_accepts_only_finite_decimals(spark):
    expected = {
        " 1.5 ": 1.5,
        "-.5e1": -5.0,
        "7.": 7.0,
        "nan": None,
        "1e999": None,
        "1d": None,
        "": None,
        "1\n": None,
    }
    assert list(
        spark.range(1)
        .select(*[parse_stat_value(F.lit(text)) for text in expected])
        .first()
    ) == [*expected.values()]


def test_nan_price_ranks_as_max_change_even_with_negative_close(spark):
    ticks = make_ticks(spark, [{"price": price} for price in (1.0, 3.0, float("nan"))])
    report = change_report(
        ticks, make_dataframe(spark, "stat_writes", [(1, EPOCH, "19700101-A-pc", "-1")])
    )
    assert_same_rows(
        report.select("min_percentage", "max_percentage"), [(-400.0, float("nan"))]
    )


def test_gauges_are_exposed_with_escaped_labels(spark):
    ticks = make_ticks(
        spark, [{"symbol": 'A"\\\n', "price": 2.5, "volume": float("-inf")}]
    )
    assert to_sorted_rows(
        with_exposition_lines(symbol_gauges(ticks)).select("line")
    ) == [
        (r'symbol_price{symbol="A\"\\\n"} 2.5',),
        (r'symbol_volume{symbol="A\"\\\n"} -Inf',),
    ]


def test_time_functions_handle_units_zones_and_extreme_values(spark):
    values = spark.range(1).select(
        event_time(F.lit(90), "seconds"),
        event_time(F.lit(2**62), "seconds"),
        local_date(F.lit(0), "America/New_York"),
        interval_number(F.lit(-(2**63)), 1_000),
    )
    assert to_sorted_rows(values) == [
        (datetime(1970, 1, 1, 0, 1, 30), None, date(1969, 12, 31), -(2**63) // 1_000)
    ]
