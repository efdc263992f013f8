"""Compare volume bars, price swings and exponential moving averages with sequential reference implementations."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.analytics.bars import VolumeBarBuilder, volume_bars
from tapeline.analytics.charts import MacdSmoother
from tapeline.analytics.swings import SwingFinder
from tapeline.plans import prices
from tests.support import (
    assert_same_rows,
    data_folder,
    millis_to_datetime,
    make_ticks,
    read_valid_trades,
    to_sorted_rows,
)

SPLIT_POINTS = st.sets(st.integers(1, 79))
VOLUMES = st.lists(
    st.sampled_from([0.1, 0.2, 0.3, 0.7, 1.0, 1e-18, 1e300]), min_size=1, max_size=80
)
PRICE_LEVELS = [98.0, 98.995, 99.0, 99.5, 99.99, 100.0, 100.5, 101.0, 120.0]
PRICES = st.lists(st.sampled_from(PRICE_LEVELS), min_size=1, max_size=80)


def reference_volume_bars(volumes, bar_volume):
    """Yield the start index, exclusive end index and total volume of each bar."""
    start, running_volume = 0, 0.0
    for end, volume in enumerate(volumes, 1):
        running_volume += volume
        if running_volume >= bar_volume or end == len(volumes):
            yield start, end, running_volume
            start, running_volume = end, 0.0


def reference_swings(series, timestamps):
    swings, extreme_index = [], 0
    for index, price in enumerate(series):
        seeking_peak = len(swings) % 2 == 0
        if (
            price > series[extreme_index]
            if seeking_peak
            else price < series[extreme_index]
        ):
            extreme_index = index
        elif (
            price <= 0.99 * series[extreme_index]
            if seeking_peak
            else price >= 1.01 * series[extreme_index]
        ):
            swings.append(
                (
                    len(swings) + 1,
                    series[extreme_index],
                    timestamps[extreme_index],
                    timestamps[index],
                )
            )
            extreme_index = index
    return swings


def reference_moving_average(values, span):
    averages = [values[0]]
    for value in values[1:]:
        averages.append(averages[-1] + 2 / (span + 1) * (value - averages[-1]))
    return np.array(averages)


def run_in_slices(recurrence, columns, split_points) -> pd.DataFrame:
    row_count = len(next(iter(columns.values())))
    bounds = [
        0,
        *sorted(point for point in split_points if point < row_count),
        row_count,
    ]
    state, output_rows = None, []
    for start, end in zip(bounds, bounds[1:]):
        slice_columns = {
            name: np.array(values[start:end]) for name, values in columns.items()
        }
        output = recurrence.run(state, slice_columns)
        output_rows += zip(*output.values())
        state = recurrence.advance(state, recurrence.outline(slice_columns))
    return pd.DataFrame(output_rows, columns=list(output))


@settings(max_examples=300, deadline=None)
@given(VOLUMES, SPLIT_POINTS)
def test_volume_bars_are_independent_of_split_points(volumes, split_points):
    columns = {"ts": range(len(volumes)), "price": volumes, "volume": volumes}
    partial_bars = run_in_slices(VolumeBarBuilder(1.0), columns, split_points).groupby(
        "bar_no"
    )
    actual = [
        (bar_no, bar.first_ts.min(), bar.last_ts.max() + 1, bar.volume_so_far.max())
        for bar_no, bar in partial_bars
    ]
    assert actual == [
        (bar_no, *bar)
        for bar_no, bar in enumerate(reference_volume_bars(volumes, 1.0), 1)
    ]


@settings(max_examples=500, deadline=None)
@given(PRICES, SPLIT_POINTS)
def test_swings_are_independent_of_split_points(series, split_points):
    actual = run_in_slices(
        SwingFinder(0.99, 1.01),
        {"ts": range(len(series)), "price": series},
        split_points,
    )
    assert list(actual.itertuples(index=False)) == reference_swings(
        series, range(len(series))
    )


@settings(deadline=None)
@given(PRICES, SPLIT_POINTS)
def test_macd_signal_is_independent_of_split_points(series, split_points):
    actual = run_in_slices(
        MacdSmoother(12, 26, 9),
        {"start_ms": range(len(series)), "close_price": series},
        split_points,
    )
    expected = reference_moving_average(
        reference_moving_average(series, 12) - reference_moving_average(series, 26), 9
    )
    assert actual.signal_line.to_numpy() == pytest.approx(expected, abs=1e-10)


@pytest.fixture(params=["generated", "odd"])
def folder(request, odd_market):
    return odd_market if request.param == "odd" else data_folder("sf0.001")


def test_volume_bars(spark, folder, either_way):
    expected = []
    for (day, symbol), ticks in read_valid_trades(folder).groupby(
        ["trade_date", "symbol"]
    ):
        for bar_no, (start, end, volume) in enumerate(
            reference_volume_bars(ticks.volume.tolist(), 5_000), 1
        ):
            timestamps = ticks.ts.tolist()[start:end]
            bar_prices = ticks.price.tolist()[start:end]
            candle = (
                bar_prices[0],
                max(bar_prices),
                min(bar_prices),
                bar_prices[-1],
                volume,
                len(bar_prices),
            )
            expected.append(
                (
                    day,
                    symbol,
                    bar_no,
                    timestamps[0],
                    timestamps[-1],
                    *candle,
                    volume >= 5_000,
                )
            )
    assert_same_rows(prices.volume_bars(spark, folder), expected)


def test_volume_bar_can_span_multiple_slices(spark, tiny_slices):
    volumes = [0.1] * 2_000
    bars = volume_bars(
        make_ticks(spark, [{"volume": volume} for volume in volumes]), bar_volume=30.0
    )
    expected = [
        (start, end - start, volume)
        for start, end, volume in reference_volume_bars(volumes, 30.0)
    ]
    assert to_sorted_rows(
        bars.select("first_ts", "tick_count", "volume")
    ) == to_sorted_rows(expected)


def test_price_swings(spark, folder, either_way):
    expected = [
        (symbol, swing_no, "peak" if swing_no % 2 else "trough", *swing)
        for symbol, ticks in read_valid_trades(folder).groupby("symbol")
        for swing_no, *swing in reference_swings(
            ticks.price.tolist(), ticks.ts.tolist()
        )
    ]
    assert_same_rows(prices.price_swings(spark, folder), expected)


def test_trend_lines(spark, folder, either_way):
    expected = []
    for symbol, ticks in read_valid_trades(folder).dropna().groupby("symbol"):
        closes = ticks.groupby(ticks.ts // 60_000 * 60_000).price.last()
        fast_ema = reference_moving_average(closes.tolist(), 12)
        slow_ema = reference_moving_average(closes.tolist(), 26)
        for start_ms, *values in zip(
            closes.index,
            closes,
            fast_ema,
            slow_ema,
            fast_ema - slow_ema,
            reference_moving_average(fast_ema - slow_ema, 9),
        ):
            expected.append(
                (symbol, millis_to_datetime(start_ms).replace(tzinfo=None), *values)
            )
    # MACD lines are differences of EMAs, so their rounding error scales with the maximum price.
    max_price = max(row[2] for row in expected)
    assert_same_rows(
        prices.ema_trend_lines(spark, folder), expected, absolute=1e-14 * max_price
    )
