"""Approximate reports match exact results within their documented error bounds."""

import numpy as np
import pytest

from tapeline.analytics.sketches import feed_latency
from tapeline.plans import prices, reports
from tapeline.plans.catalog import with_shared_views
from tests.support import data_folder, make_ticks, to_sorted_rows, run_sql


@pytest.fixture(params=["generated", "odd"])
def folder(request, odd_market):
    return odd_market if request.param == "odd" else data_folder("sf0.1")


def run_exact_query(statement, folder):
    return to_sorted_rows(run_sql(with_shared_views(statement), folder))


def assert_quantile(estimate, sorted_values, quantile, rank_error):
    min_rank = np.searchsorted(sorted_values, estimate) + 1
    max_rank = np.searchsorted(sorted_values, estimate, side="right")
    tolerance = rank_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_price_quantiles(spark, folder):
    groups = run_exact_query(
        "SELECT trade_date, symbol, list(price ORDER BY price) FROM dated_ticks "
        "WHERE trade_date IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND isfinite(price) GROUP BY ALL",
        folder,
    )
    for row, (day, symbol, values) in zip(
        to_sorted_rows(prices.approx_price_quantiles(spark, folder)),
        groups,
        strict=True,
    ):
        assert row[:3] == (day, symbol, len(values))
        for estimate, quantile in zip(row[3:], (0.05, 0.5, 0.95)):
            assert_quantile(estimate, values, quantile, 0.01)


def test_feed_latency(spark, folder):
    groups = run_exact_query(
        "SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))), "
        "list_sort(list(epoch_us(received_at) // 1000 - ts)) FROM ticks WHERE ts >= 0 GROUP BY ALL",
        folder,
    )
    for row, (hour, values) in zip(
        to_sorted_rows(reports.approx_feed_latency(spark, folder)), groups, strict=True
    ):
        assert (*row[:2], row[-1]) == (hour, len(values), values[-1])
        for estimate, quantile in zip(row[2:], (0.5, 0.95, 0.99)):
            assert_quantile(estimate, values, quantile, 0.001)


def test_dedup_state_growth(spark, folder):
    daily_keys = run_exact_query(
        "SELECT arrival_date, list((symbol, price, volume)::VARCHAR) FROM "
        "(SELECT * REPLACE (price + 0.0 AS price, volume + 0.0 AS volume) FROM dated_ticks) "
        "WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL GROUP BY ALL",
        folder,
    )
    seen_keys = set()
    report = to_sorted_rows(reports.approx_dedup_state_growth(spark, folder))
    for row, (day, keys) in zip(sorted(report), sorted(daily_keys), strict=True):
        seen_keys.update(keys)
        assert row[:2] == (day, len(keys))
        assert row[2:] == pytest.approx(
            (len(set(keys)), len(seen_keys)), rel=0.02, abs=3
        )


def test_heavy_hitter_symbols(spark, folder):
    estimates = {
        row[:2]: row[2:]
        for row in to_sorted_rows(reports.approx_heavy_symbols(spark, folder))
    }
    exact_counts = run_exact_query(
        "SELECT arrival_date, symbol, count(*), sum(count(*)) OVER (PARTITION BY arrival_date)::BIGINT "
        "FROM dated_ticks WHERE symbol IS NOT NULL GROUP BY 1, 2",
        folder,
    )
    for day, symbol, count, total in exact_counts:
        if (day, symbol) in estimates:
            assert count >= 0.005 * total
            assert estimates.pop((day, symbol)) == (
                pytest.approx(count, abs=0.005 * total),
                total,
            )
        else:
            assert count < 0.01 * total
    assert not estimates


def test_feed_latency_preserves_precision_for_nanosecond_timestamps(spark):
    timestamps = [1_772_463_600_123_456_789 + 3 * index for index in range(200)]
    (row,) = to_sorted_rows(
        feed_latency(make_ticks(spark, [{"ts": ts} for ts in timestamps]))
    )
    latencies = sorted(-ts for ts in timestamps)
    assert row[1:] == (
        200,
        latencies[99],
        latencies[189],
        latencies[197],
        latencies[199],
    )
