"""Tests that compare reports with hand-calculated results for edge cases and boundary conditions."""

import json
import math
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tapeline.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tapeline.jobs.replays import SkippedRecordsReplay
from tapeline.plans.catalog import named_queries
from tests.support import (
    EPOCH,
    make_arrow_table,
    assert_same_rows,
    millis_to_datetime,
    make_dataframe,
)

QUERIES = named_queries()
DAY_1, DAY_2 = date(1970, 1, 1), date(1970, 1, 2)

# 2026-03-08 00:00 UTC. Daylight saving time (DST) starts in New York at 07:00 UTC that day (02:00 to 03:00 local).
CLOCK_CHANGE_DAY_MS = 1_772_928_000_000


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a named query on the given tables and checks the selected columns (default: all)."""

    def assert_query_result(query_name, expected, columns="*", **tables):
        for table_name, rows in tables.items():
            pq.write_table(
                make_arrow_table(table_name, rows), tmp_path / f"{table_name}.parquet"
            )
        assert_same_rows(
            QUERIES[query_name](spark, str(tmp_path)).select(*columns.split()), expected
        )

    return assert_query_result


def ticks(*trades, first_seq=0):
    """Build tick rows from (ts, price[, volume[, symbol]]) in arrival order, appending a duplicate of the first."""
    padded_trades = [(*trade, *(1.0, "A")[len(trade) - 2 :]) for trade in trades]
    rows = [
        (seq, 0, symbol, price, volume, "trade", ts, EPOCH)
        for seq, (ts, price, volume, symbol) in enumerate(padded_trades, first_seq)
    ]
    return [*rows, rows[0]]


def closes(**close_by_symbol):
    return [
        (seq, EPOCH, f"19700101-{symbol}-pc", value)
        for seq, (symbol, value) in enumerate(close_by_symbol.items())
    ]


def millis_to_naive_datetime(millis):
    return datetime(1970, 1, 1) + timedelta(milliseconds=millis)


def test_running_vwap_orders_by_event_time_then_arrival_and_resets_at_midnight(check):
    tick_rows = ticks(
        (5, 20.0, 3.0), (1, 10.0), (5, 40.0, 4.0), (DAY_MS, 7.0, 2.0), (6, 0.0)
    )
    expected = [(1, 1.0, 10.0), (0, 4.0, 17.5), (2, 8.0, 28.75), (3, 2.0, 7.0)]
    check("running_vwap", expected, "msg_seq day_volume vwap", ticks=tick_rows)


def test_max_drawdown_breaks_ties_by_earliest_trough_and_peak(check):
    tick_rows = ticks(
        (1, 8.0),
        (2, 8.0),
        (3, 4.0),
        (4, 16.0),
        (5, 8.0),
        (DAY_MS, 1.0),
        (DAY_MS + 1, 2.0),
    )
    check(
        "max_drawdown",
        [
            (DAY_1, "A", 0.5, 8.0, 1, 4.0, 3),
            (DAY_2, "A", 0.0, 1.0, DAY_MS, 1.0, DAY_MS),
        ],
        ticks=tick_rows,
    )


def test_price_spike_requires_over_five_percent_deviation_and_four_neighbours(check):
    prices_by_symbol = {
        "A": [100, 100, 105, 100, 100],
        "B": [98, 99, 106, 101, 102],
        "C": [100, 900, 100, 100],
    }
    tick_rows = ticks(
        *[
            (ts, price, 1.0, symbol)
            for symbol, prices in prices_by_symbol.items()
            for ts, price in enumerate(prices)
        ]
    )
    check("price_spikes", [(7, 0, "B", 2, 106.0, 100.0, 4)], ticks=tick_rows)


def test_time_weighted_price_carries_across_gaps_and_uses_last_tick_per_timestamp(
    check,
):
    tick_rows = ticks(
        (30 * MINUTE_MS, 99.0),
        (30 * MINUTE_MS, 10.0),
        (40 * MINUTE_MS, 40.0),
        (195 * MINUTE_MS, 80.0),
    )
    check(
        "time_weighted_price",
        [
            ("A", millis_to_naive_datetime(0), 1_800_000, 30.0),
            ("A", millis_to_naive_datetime(3 * HOUR_MS), HOUR_MS, 70.0),
        ],
        ticks=tick_rows,
    )


def test_markout_horizons_are_inclusive_and_span_midnight(check):
    tick_rows = ticks(
        *[
            (DAY_MS - 1 + offset_ms, 1.0 + i)
            for i, offset_ms in enumerate([0, 60_000, 60_001, 300_000, 300_001])
        ]
    )
    expected = [
        (1.0, 2.0, 4.0, 300.0),
        (2.0, 3.0, 5.0, 150.0),
        (3.0, 3.0, 5.0, 200 / 3),
        (4.0, 5.0, 5.0, 25.0),
    ]
    check(
        "trade_markouts",
        [*expected, (5.0, 5.0, 5.0, 0.0)],
        "price price_1m price_5m change_5m",
        ticks=tick_rows,
    )


def test_trailing_range_includes_both_bounds_and_tied_timestamps(check):
    tick_rows = ticks(
        (DAY_MS - 1, 9.0),
        (DAY_MS + 299_999, 5.0),
        (DAY_MS + 299_999, 2.0),
        (DAY_MS + 300_000, 3.0),
    )
    expected = [(0, 9.0, 9.0, 1), (1, 9.0, 2.0, 3), (2, 9.0, 2.0, 3), (3, 5.0, 2.0, 3)]
    check("trailing_range", expected, "msg_seq high low tick_count", ticks=tick_rows)


def test_top_movers_break_ties_by_code_point_and_require_positive_close(check):
    tick_rows = ticks(
        *[
            (1, price, 1.0, symbol)
            for symbol, price in dict(a=15, B=3, C=5, D=10, E=1, F=1).items()
        ]
    )
    expected = [("up", 1, "B", 50.0), ("up", 2, "a", 50.0), ("down", 1, "C", -50.0)]
    writes = closes(a="10", B=" 2 ", C="1e1", D="10", E="0", F="None")
    check(
        "top_movers",
        expected,
        "direction place symbol change_percentage",
        ticks=tick_rows,
        stat_writes=writes,
    )


def test_watchlist_performance_deduplicates_members(check):
    tick_rows = ticks(
        (1, 10.0),
        (2, 12.0, 2.0),
        (1, 10.0, 1.0, "B"),
        (2, 9.0, 1.0, "B"),
        (1, 5.0, 1.0, "OTHER"),
    )
    watchlists = [(1, "A"), (1, "A"), (1, "B"), (1, "SILENT"), (2, "SILENT")]
    check(
        "watchlist_performance",
        [(1, DAY_1, 3, 2, 5.0, 53.0, "A", "B")],
        ticks=tick_rows,
        watchlists=watchlists,
    )


def test_realized_volatility_skips_empty_intervals_and_overnight_returns(check):
    tick_rows = ticks(
        (0, 7.0),
        (299_999, 1.0),
        (300_000, math.e**3),
        (9 * HOUR_MS, math.e**-1),
        (DAY_MS, 50.0),
    )
    check(
        "realized_volatility",
        [(DAY_1, "A", 2, 5.0), (DAY_2, "A", 0, None)],
        ticks=tick_rows,
    )


def test_relative_volume_compares_exchange_local_hours_across_dst_change(check):
    volumes = {(-7, 15): 1_000.0, (-6, 15): 10.0, (-1, 15): 30.0, (1, 14): 60.0}
    tick_rows = ticks(
        *[
            (CLOCK_CHANGE_DAY_MS + day_offset * DAY_MS + hour * HOUR_MS, 1.0, volume)
            for (day_offset, hour), volume in volumes.items()
        ]
    )
    expected = [
        (10, 0, 1_000.0, None),
        (10, 1, 10.0, 0.01),
        (10, 2, 30.0, 30 / 505),
        (10, 2, 60.0, 3.0),
    ]
    check(
        "relative_volume",
        expected,
        "local_hour baseline_days volume volume_ratio",
        ticks=tick_rows,
    )


def test_exchange_day_has_23_hours_when_dst_starts(check):
    offsets_ms = [5 * HOUR_MS - 1, 5 * HOUR_MS, 28 * HOUR_MS - 1, 28 * HOUR_MS]
    tick_rows = ticks(
        *[
            (CLOCK_CHANGE_DAY_MS + offset_ms, 1.0 + i, 1.0 + i)
            for i, offset_ms in enumerate(offsets_ms)
        ]
    )
    expected = [
        (date(2026, 3, 7), 1.0, 1.0, 1.0),
        (date(2026, 3, 8), 2.0, 3.0, 2.6),
        (date(2026, 3, 9), 4.0, 4.0, 4.0),
    ]
    check(
        "exchange_day_bars",
        expected,
        "trade_date open_price close_price vwap",
        ticks=tick_rows,
    )


def test_market_breadth_includes_inactive_symbols_until_end_of_day(check):
    tick_rows = ticks(
        (0, 11.0),
        (1, 10.0, 1.0, "B"),
        (2 * HOUR_MS, 9.0),
        (2 * HOUR_MS, 1.0, 1.0, "C"),
        (DAY_MS, 11.0),
    )
    expected = [
        (millis_to_naive_datetime(0), 1, 0, 1, 0),
        (millis_to_naive_datetime(2 * HOUR_MS), 0, 1, 1, 1),
        (millis_to_naive_datetime(DAY_MS), 0, 0, 0, 1),
    ]
    check(
        "market_breadth",
        expected,
        ticks=tick_rows,
        stat_writes=closes(A="10", B="10", C="-1"),
    )


def test_volume_profile(check):
    expected = [
        (DAY_1, "A", 1.0, 1, 2.0, 0.25, 0.25),
        (DAY_1, "A", 2.0, 2, 6.0, 0.75, 1.0),
    ]
    check(
        "volume_profile",
        expected,
        ticks=ticks((0, 2.0, 5.0), (1, 1.0, 2.0), (2, 2.0, 1.0)),
    )


def test_trade_is_counted_once_per_distinct_condition(check):
    trades = [
        {"s": "A", "v": 3.0, "c": ["1", "8", "8"]},
        {"s": "A", "v": 1.0, "c": [None]},
        {"s": "A", "v": 0.0},
    ]
    expected = [
        ("A", "1", 1, 3.0, 0.75),
        ("A", "8", 1, 3.0, 0.75),
        ("A", None, 1, 1.0, 0.25),
    ]
    check(
        "trade_condition_totals",
        expected,
        trade_messages=[(1, EPOCH, "trade", trades)] * 2,
    )


def test_bars_include_their_start_and_exclude_their_end(check):
    minute_bars = [
        (60, millis_to_naive_datetime(0), 4.0, 4.0, 1),
        (60, millis_to_naive_datetime(60_000), 2.0, 3.0, 2),
        (60, millis_to_naive_datetime(300_000), 9.0, 9.0, 1),
    ]
    rollup_bars = [
        (300, millis_to_naive_datetime(0), 4.0, 3.0, 3),
        (300, millis_to_naive_datetime(300_000), 9.0, 9.0, 1),
        (3600, millis_to_naive_datetime(0), 4.0, 9.0, 4),
    ]
    tick_rows = ticks((60_000, 2.0), (59_999, 4.0), (60_000, 3.0), (300_000, 9.0))
    check(
        "bar_rollups",
        minute_bars + rollup_bars,
        "width_seconds bar_start open_price close_price tick_count",
        ticks=tick_rows,
    )


def test_downsampling_keeps_earliest_of_tied_highs_and_lows(check):
    tick_rows = ticks(
        (0, 5.0),
        (1, 1.0),
        (2, 5.0),
        (3, 1.0),
        (20 * MINUTE_MS - 1, 3.0),
        (20 * MINUTE_MS, 7.0),
    )
    yes, no = True, False
    expected = [
        (0, yes, no, yes, no),
        (1, no, no, no, yes),
        (4, no, yes, no, no),
        (5, yes, yes, yes, yes),
    ]
    check(
        "chart_downsample",
        expected,
        "msg_seq is_first is_last is_high is_low",
        ticks=tick_rows,
    )


def test_comparison_grid_forward_fills_only_intraday_gaps(check):
    tick_rows = ticks(
        (0, 4.0), (1, 5.0), (600_000, 2.0), (DAY_MS, 9.0), (0, 1.0, 1.0, "UNLISTED")
    )
    expected = [
        (millis_to_naive_datetime(0), False, 125.0),
        (millis_to_naive_datetime(300_000), True, 125.0),
        (millis_to_naive_datetime(600_000), False, 50.0),
    ]
    expected += [(millis_to_naive_datetime(DAY_MS), False, 100.0)]
    check(
        "chart_comparison_grid",
        expected,
        "slot_start is_filled rebased",
        ticks=tick_rows,
        watchlists=[(1, "A")] * 2,
    )


def test_moving_average_bands_are_null_until_twentieth_bar(check):
    tick_rows = ticks(*[(bar * 2 * HOUR_MS, 9.0 + 2 * (bar % 2)) for bar in range(20)])
    expected = [(None, None, None)] * 19 + [(10.0, 12.0, 8.0)]
    check(
        "moving_average_bands",
        expected,
        "average_price upper_band lower_band",
        ticks=tick_rows,
    )


def test_move_alert_fires_on_first_arrival_reaching_three_percent(check):
    tick_rows = ticks(
        (9, 102.99), (8, 103.0), (1, 150.0), (7, 97.0), (2, 97.01), (DAY_MS, 500.0)
    )
    check(
        "stream_move_alerts",
        [("up", 1), ("down", 3)],
        "direction msg_seq",
        ticks=tick_rows,
        stat_writes=closes(A="100"),
    )


def test_upsert_restores_deleted_symbol_and_ignores_malformed_payloads(check):
    changes = [
        ("A", '{"price":1}'),
        ("A", None),
        ("A", '{"price":2,"ts":1.5E1}'),
        ("A", "{"),
        ("B", "{}"),
        ("B", None),
    ]
    records = [
        (seq, EPOCH, json.dumps({"symbol": symbol}), payload)
        for seq, (symbol, payload) in enumerate(changes)
    ]
    check(
        "upsert_snapshot",
        [("A", 2.0, 15, 2)],
        "symbol price ts record_seq",
        processed_records=records,
    )


def test_asof_lookup_is_inclusive_and_does_not_fall_back_to_stale_values(check):
    values = [(1, 10, "4"), (2, 10, "5"), (0, 20, "None")]
    writes = [
        (seq, millis_to_datetime(millis), "19700101-A-high", value)
        for seq, millis, value in values
    ]
    tick_rows = [
        (millis, 0, "A", 1.0, 1.0, "trade", 0, millis_to_datetime(millis))
        for millis in (9, 10, 20, DAY_MS)
    ]
    expected = [(9, 0.0), (10, 5.0), (20, 0.0), (DAY_MS, 0.0)]
    check(
        "lookup_stats_asof",
        expected,
        "msg_seq high",
        ticks=tick_rows,
        stat_writes=writes,
    )
    expected = [
        ("high", 3, 1, millis_to_naive_datetime(10)),
        ("low", 3, 3, None),
        ("pc", 3, 3, None),
    ]
    check(
        "lookup_miss_report",
        expected,
        "stat_name lookups misses first_written_at",
        ticks=tick_rows[:3],
    )


def test_tick_quality(check):
    tick_rows = ticks((0, None), (1, 0.0), (None, 1.0, None, ""), (0, 1.0, -1.0, None))
    check(
        "tick_quality_report", [(DAY_1, 5, 4, 1, 1, 1, 0, 1, 3, 2, 1)], ticks=tick_rows
    )


def test_lateness_must_exceed_each_threshold(check):
    tick_rows = ticks(
        *[
            (DAY_MS - lateness, 1.0)
            for lateness in (0, 0, 60_000, 60_001, HOUR_MS, HOUR_MS + 1, DAY_MS + 1)
        ]
    )
    check("late_tick_report", [("A", 6, 4, 3, 1, HOUR_MS + 1)], ticks=tick_rows)


def test_outage_requires_gap_over_ten_minutes_and_can_span_midnight(check):
    timestamps = [
        DAY_MS - 900_000,
        DAY_MS - 300_000,
        DAY_MS - 300_000,
        DAY_MS + 300_001,
    ]
    frames = [
        (seq, millis_to_datetime(millis), None) for seq, millis in enumerate(timestamps)
    ]
    check(
        "feed_outages",
        [
            (
                2,
                3,
                millis_to_naive_datetime(timestamps[2]),
                millis_to_naive_datetime(timestamps[3]),
                600_001,
            )
        ],
        feed_frames=frames,
    )


def test_offset_gaps_are_detected_per_partition(check):
    partition_offsets = [(0, 5), (0, 6), (1, 7), (0, 9)]
    records = [
        (seq, partition, offset, millis_to_datetime(seq), None)
        for seq, (partition, offset) in enumerate(partition_offsets)
    ]
    check(
        "topic_offset_gaps",
        [(0, 7, 8, 2, millis_to_naive_datetime(1), millis_to_naive_datetime(3))],
        raw_records=records * 2,
    )


def test_schema_drift_uses_last_value_of_duplicate_json_keys(check):
    payloads = [
        '{"type":1,"type":"x","data":[{"p":"1"},{"p":2},7]}',
        '{"type":"ping"}',
        '[{"p":1}]',
    ]
    expected = [
        ("message", "type", "string", 2, 0, 1, True),
        ("message", "data", "array", 1, 0, 0, True),
    ]
    expected += [
        ("tick", "p", "string", 1, 0, 0, False),
        ("tick", "p", "number", 1, 0, 0, True),
    ]
    check(
        "schema_drift_report",
        expected,
        feed_frames=[(seq, EPOCH, payload) for seq, payload in enumerate(payloads)],
    )


def test_dedup_loss_counts_trades_not_redelivered_ticks(check):
    tick_rows = ticks(
        (1, 5.0, 2.0),
        (1, 5.0, 2.0),
        (None, 5.0, 2.0),
        (None, 5.0, 2.0),
        (2, 5.0, 2.0),
        (1, 6.0, 3.0),
    )
    check("dedup_loss_report", [("A", 4, 2, 9.0, 5.0, 0.5)], ticks=tick_rows)


def test_message_high_is_attributed_to_first_symbol(check):
    trades_by_message = [[("A", 1.0), ("B", 9.0)], [("A", 2.0)], [("C", -1.0)]]
    messages = [
        (seq, EPOCH, None, [{"s": symbol, "p": price} for symbol, price in trades])
        for seq, trades in enumerate(trades_by_message)
    ]
    expected = [
        ("A", 2.0, 1.0, 9.0, 2.0, False),
        ("B", 9.0, 9.0, None, None, False),
        ("C", *[-1.0] * 4, True),
    ]
    check(
        "high_low_basis_audit",
        [(DAY_1, *row) for row in expected],
        trade_messages=messages,
    )


def test_write_race_is_repaired_only_when_later_write_reaches_previous_extreme(check):
    values = [
        ("high", "5"),
        ("high", "5"),
        ("high", "4"),
        ("high", "x"),
        ("high", "5"),
        ("low", "1"),
        ("low", "2"),
    ]
    writes = [
        (seq, EPOCH, f"k-{field}", value) for seq, (field, value) in enumerate(values)
    ]
    check(
        "stat_write_races",
        [(2, "k-high", 4.0, 5.0, True), (6, "k-low", 2.0, 1.0, False)],
        stat_writes=writes,
    )


def test_previous_close_matches_within_half_percent_of_last_price_before_trade_date(
    check,
):
    quotes = [
        (pc, 0, DAY_2, symbol, 200, json.dumps({"pc": pc}))
        for symbol, pc in dict(A=201, B=202, C=1).items()
    ]
    tick_rows = ticks((DAY_MS - 1, 200.0), (DAY_MS, 1.0), (0, 200.0, 1.0, "B"))
    expected = [("A", 0.5, "match"), ("B", 1.0, "mismatch"), ("C", None, "no_ticks")]
    check(
        "reconcile_previous_close",
        expected,
        "symbol gap_percentage verdict",
        quote_responses=quotes,
        ticks=tick_rows,
    )


def test_price_board_is_stale_when_last_upsert_has_older_event_time(check):
    check(
        "snapshot_by_event_time",
        [("A", 2.0, 1.0, 9, 3.0, 4, 5)],
        ticks=ticks((9, 2.0), (4, 3.0), (1, 2.0)),
    )


def test_published_trades_are_audited_for_internal_consistency(check):
    valid_trade = {
        "price": 5,
        "high": 6,
        "low": 5,
        "previous_close": 4,
        "price_change": 1,
    }
    trades = [
        valid_trade,
        {**valid_trade, "high": 0},
        {**valid_trade, "low": 5.5},
        {**valid_trade, "previous_close": 0},
    ]
    records = [
        (seq, EPOCH, None, json.dumps(trade)) for seq, trade in enumerate(trades)
    ]
    check(
        "published_trade_audit", [(DAY_1, 4, 1, 1, 1, 1)], processed_records=records * 2
    )


def test_broken_quote_run_reports_first_failed_response(check):
    quotes = [
        (seq, 7, DAY_1, "A", status, '{"pc":1}')
        for seq, status in enumerate([200, 429, 200, 502, 200])
    ]
    check(
        "broken_quote_runs",
        [(7, 1, "A", 429, 1, 2)],
        quote_responses=[*quotes, (9, 8, DAY_1, "A", 200, '{"pc":1}')],
    )


def test_unchanged_price_inherits_trade_side_across_hours_but_not_days(check):
    tick_rows = ticks(
        (0, 5.0),
        (1, 5.0),
        (2, 6.0, 3.0),
        (5 * HOUR_MS, 6.0),
        (5 * HOUR_MS, 4.0, 3.0),
        (DAY_MS, 1.0),
    )
    expected = [
        (millis_to_naive_datetime(0), 3, 1, 0, 3.0, 0.0, 1.0),
        (millis_to_naive_datetime(5 * HOUR_MS), 2, 1, 1, 1.0, 3.0, -0.5),
    ]
    expected += [(millis_to_naive_datetime(DAY_MS), 1, 0, 0, 0.0, 0.0, None)]
    check("order_flow_imbalance", [("A", *row) for row in expected], ticks=tick_rows)


def test_breakouts_use_strict_inequality_and_fill_at_next_open(check):
    prices = [10.0] * 11 + [11.0, 20.0, 21.0, 9.0, 15.0, 30.0, 40.0, 1.0]
    tick_rows = ticks(*[(bar * 2 * HOUR_MS, price) for bar, price in enumerate(prices)])
    closed_position = (
        millis_to_naive_datetime(24 * HOUR_MS),
        20.0,
        millis_to_naive_datetime(30 * HOUR_MS),
        15.0,
        -25.0,
    )
    open_position = (millis_to_naive_datetime(34 * HOUR_MS), 40.0, *[None] * 3)
    check(
        "backtest_breakouts",
        [("A", 10, *closed_position), ("A", 10, *open_position)],
        ticks=tick_rows,
    )


def test_consumer_lag_uses_latest_commit_after_offset_rewind_and_consumer_stop(check):
    records = [
        (offset, 0, offset, millis_to_datetime(ts), None)
        for offset, ts in [(4, 9), (7, 5), (8, 3 * HOUR_MS)]
    ]
    committed_offsets = [
        (0, 0, 8),
        (HOUR_MS, 0, 4),
        (HOUR_MS, 0, -1),
        (3 * HOUR_MS, 1, 2),
    ]
    commits = [
        (seq, millis_to_datetime(ts), "g", 0, partition, offset)
        for seq, (ts, partition, offset) in enumerate(committed_offsets)
    ]
    expected = [
        (0, millis_to_naive_datetime(0), 8, 8, 0, None),
        (0, millis_to_naive_datetime(HOUR_MS), 4, 8, 4, millis_to_naive_datetime(5)),
        (
            0,
            millis_to_naive_datetime(3 * HOUR_MS),
            4,
            9,
            5,
            millis_to_naive_datetime(5),
        ),
    ]
    expected += [(1, millis_to_naive_datetime(3 * HOUR_MS), 2, None, 0, None)]
    check(
        "consumer_lag_report",
        [("g", *row) for row in expected],
        raw_records=records,
        consumer_commits=commits,
    )


def test_replay_publishes_only_records_skipped_between_consumer_runs_exactly_once(
    spark, tmp_path
):
    def make_commits(*offsets_by_run):
        committed_offsets = [
            (run_id, offset)
            for run_id, offsets in enumerate(offsets_by_run)
            for offset in offsets
        ]
        return make_dataframe(
            spark,
            "consumer_commits",
            [
                (seq, EPOCH, "g", run_id, 0, offset)
                for seq, (run_id, offset) in enumerate(committed_offsets)
            ],
        )

    records = make_dataframe(
        spark,
        "raw_records",
        [(100 + offset, 0, offset, EPOCH, None) for offset in range(15)] * 2,
    )
    replay = SkippedRecordsReplay(spark, str(tmp_path))
    offsets_by_run = [(2, 7), (3, 4), (9, 11)]
    replay.publish(make_commits(*offsets_by_run), records)
    topic = replay.publish(make_commits(*offsets_by_run, (12, 12)), records)
    assert_same_rows(
        topic.select("replay_offset", "record_offset"), [(0, 7), (1, 8), (2, 11)]
    )
