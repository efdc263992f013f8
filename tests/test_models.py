"""Validate models against dense linear algebra, held-out data and synthetic data with known effects."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapeline.functions.times import DAY_MS, MINUTE_MS, utc_date
from tapeline.models import comovement, factor, profiles, volatility
from tapeline.models.returns import fit_betas, hourly_returns
from tapeline.plans.catalog import with_shared_views
from tapeline.sources.tables import load_table
from tests.odd_market import START_MS
from tests.support import (
    assert_same_rows,
    data_folder,
    millis_to_datetime,
    make_dataframe,
    make_ticks,
    read_valid_trades,
    to_sorted_rows,
    run_sql,
)

RETURNS_SCHEMA = "symbol string, hour bigint, log_return double"


@pytest.mark.parametrize("direct_hours", [factor.DIRECT_HOURS, 16])
def test_factor_loadings_match_dense_svd(spark, odd_market, direct_hours):
    for folder in (data_folder("sf0.01"), odd_market):
        returns = run_sql(
            with_shared_views("SELECT * FROM hourly_returns"), folder
        ).to_pandas()
        pivoted = returns.pivot(
            index="symbol", columns="hour_start", values="log_return"
        )
        pivoted = pivoted[
            (pivoted.count(axis=1) >= 8) & (pivoted.abs().sum(axis=1) > 0)
        ]
        vectors = pivoted.fillna(0).to_numpy()
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        loadings = vectors @ np.linalg.svd(vectors)[2][0]
        expected = zip(
            pivoted.index,
            pivoted.count(axis=1).tolist(),
            loadings * np.sign(loadings.sum()),
        )
        actual = factor.factor_loadings(
            hourly_returns(load_table(spark, folder, "ticks")),
            direct_hours=direct_hours,
        )
        assert_same_rows(actual, list(expected), absolute=1e-8)


def test_constant_returns_yield_null_correlation_and_beta(spark):
    returns_by_symbol = {
        "A": [0.1] * 9,
        "B": [0.1] * 9,
        "C": [0.2 + hour for hour in range(9)],
    }
    returns = spark.createDataFrame(
        [
            (s, hour, r)
            for s, rs in returns_by_symbol.items()
            for hour, r in enumerate(rs)
        ],
        RETURNS_SCHEMA,
    )
    watchlists = make_dataframe(spark, "watchlists", [(1, "A"), (1, "C")])
    assert to_sorted_rows(comovement.return_correlations(returns, watchlists)) == [
        ("A", "C", 9, None)
    ]
    assert to_sorted_rows(fit_betas(returns)) == [
        (symbol, 9, None, None) for symbol in returns_by_symbol
    ]


def test_tiled_watchlist_yields_each_pair_once(spark):
    symbols = [f"S{index:02}" for index in range(30)]
    watchlists = make_dataframe(
        spark,
        "watchlists",
        [(1, symbol) for symbol in symbols] + [(2, "S01"), (2, "S02"), (3, "X")],
    )
    expected = [(left, right) for left in symbols for right in symbols if left < right]
    assert (
        to_sorted_rows(comovement.watched_pairs(watchlists, tile_symbols=4)) == expected
    )


def test_peer_ties_are_broken_by_lowest_symbol(spark):
    noise = np.random.default_rng(0).standard_normal((2, 400))
    returns_by_symbol = {
        "A": noise[0],
        "B": noise[0],
        "M": noise[0] + noise[1],
        "Y": 3 * noise[0],
        "Z": noise[0],
    }
    rows = [
        (symbol, hour, log_return)
        for symbol, series in returns_by_symbol.items()
        for hour, log_return in enumerate(series.tolist())
    ]
    watchlist_rows = [
        (list_id, symbol)
        for list_id, members in enumerate(["AB", "BM", "MY", "YZ", "Q"])
        for symbol in members
    ]
    groups = comovement.comovement_groups(
        spark.createDataFrame(rows, RETURNS_SCHEMA),
        make_dataframe(spark, "watchlists", watchlist_rows),
    )
    assert to_sorted_rows(groups) == [
        ("A", "A", 3),
        ("B", "A", 3),
        ("M", "A", 3),
        ("Q", "Q", 1),
        ("Y", "Y", 2),
        ("Z", "Y", 2),
    ]


def test_long_peer_chains_resolve_to_root(spark):
    edges = [(f"S{index:02}", f"S{index + 1:02}") for index in range(40)] + [
        ("S40", "S39"),
        ("A", "B"),
        ("B", "A"),
    ]
    roots = comovement.link_roots(
        spark.createDataFrame(edges, "symbol string, peer string")
    )
    assert to_sorted_rows(roots.groupBy("root").count()) == [("A", 2), ("S39", 41)]


@pytest.mark.parametrize(
    ("hours", "cluster_count"),
    [([], 0), ([3], 1), ([3, 3, 5], 2), ([1] * 50 + [2, 3, 4], 4)],
)
def test_cluster_count_shrinks_only_with_too_few_distinct_profiles(
    spark, hours, cluster_count
):
    rows = [
        (f"S{index}", 30, [float(hour == slot) for slot in range(24)])
        for index, hour in enumerate(hours)
    ]
    profiles_df = spark.createDataFrame(
        rows, "symbol string, tick_count bigint, profile array<double>"
    )
    actual = (
        profiles.cluster_profiles(profiles_df)
        .select("cluster_no", "squared_distance")
        .distinct()
    )
    assert to_sorted_rows(actual) == [
        (cluster_no, 0.0) for cluster_no in range(cluster_count)
    ]


def generate_random_walk(symbol, count, step_ms, stddev):
    rng, price = random.Random(symbol), 100.0
    for index in range(count):
        price *= math.exp(rng.gauss(0, stddev))
        ts = START_MS + index * step_ms
        volume = rng.uniform(50, 200)
        delay_ms = rng.randrange(50, 400)
        yield {
            "symbol": symbol,
            "price": price,
            "volume": volume,
            "ts": ts,
            "received_at": millis_to_datetime(ts + delay_ms),
        }


def test_forecast_recovers_true_volatility_despite_price_outlier(spark):
    intervals_per_day = 288
    true_volatilities = {"CALM": 0.01, "WILD": 0.05}
    ticks = [
        tick
        for symbol, daily_vol in true_volatilities.items()
        for tick in generate_random_walk(
            symbol,
            6 * intervals_per_day,
            5 * MINUTE_MS,
            daily_vol / math.sqrt(intervals_per_day),
        )
    ]
    ticks[-1]["price"] *= 10
    forecasts = volatility.forecast_volatility(make_ticks(spark, ticks)).collect()
    assert {row.symbol: row.volatility for row in forecasts} == pytest.approx(
        true_volatilities, rel=0.1
    )
    for row in forecasts:
        assert row.forecast_date == millis_to_datetime(START_MS + 6 * DAY_MS).date()
        assert 50 < row.range_low < row.last_close < row.range_high < 200


def test_forecast_uses_full_history_keeps_real_jumps_and_pools_volatility_for_sparse_symbols(
    spark,
):
    def make_daily_ticks(symbol, prices, hour=15):
        timestamps = (
            START_MS + day * DAY_MS + hour * 60 * MINUTE_MS
            for day in range(len(prices))
        )
        return [
            {
                "symbol": symbol,
                "price": p,
                "ts": ts,
                "received_at": millis_to_datetime(ts),
            }
            for ts, p in zip(timestamps, prices)
        ]

    # Alternate large and small returns so that the slowest decay gives the best fit.
    steady_prices = [100.0, 102.0, 102.0, 100.0] * 25
    ticks = (
        make_daily_ticks("STEADY", steady_prices)
        + make_daily_ticks("STIRRED", [100.3, *steady_prices[1:]])
        + make_daily_ticks("JUMPED", [10.0] * 5 + [13.0] * 5)
    )
    ticks += make_daily_ticks("THIN", [None] * 6 + [50.0])
    forecasts = {
        row.symbol: row
        for row in volatility.forecast_volatility(make_ticks(spark, ticks)).collect()
    }
    assert (forecasts["STEADY"].days_fitted, forecasts["STEADY"].decay) == (100, 1.0)
    assert forecasts["STIRRED"].volatility < forecasts["STEADY"].volatility
    assert forecasts["JUMPED"].last_close == 13.0
    assert forecasts["JUMPED"].volatility > 0.03
    assert forecasts["THIN"].volatility == pytest.approx(math.log(1.02))
    assert forecasts["THIN"].forecast_date == date(2026, 3, 16)


def test_prediction_intervals_cover_held_out_closes_and_include_all_traded_symbols(
    spark,
):
    ticks = load_table(spark, data_folder("sf0.1"), "ticks")
    trades = read_valid_trades(data_folder("sf0.1"))
    within_interval = []
    # Symbols are correlated, so single-day coverage is noisy. Run a walk-forward forecast over a full week.
    for day in (date(2026, 3, 9) + timedelta(day_offset) for day_offset in range(5)):
        training_ticks = ticks.where(
            F.greatest(utc_date(F.unix_millis("received_at")), utc_date("ts"))
            < F.lit(day)
        )
        forecast = volatility.forecast_volatility(training_ticks).toPandas()
        assert (
            len(forecast)
            == training_ticks.where("price > 0 AND volume > 0")
            .select("symbol")
            .dropna()
            .distinct()
            .count()
        )
        with_actuals = forecast.join(
            trades[trades.trade_date == day].groupby("symbol").price.last(),
            "symbol",
            "inner",
        )
        within_interval += with_actuals.price.between(
            with_actuals.range_low, with_actuals.range_high
        ).tolist()
    assert len(within_interval) > 1_500
    assert 0.91 < np.mean(within_interval) < 0.99
