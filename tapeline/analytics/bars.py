"""OHLCV candles and closing prices, aggregated by time interval or traded volume."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.analytics.intraday import symbol_days
from tapeline.functions.prices import first_price, last_price
from tapeline.functions.times import (
    EXCHANGE_ZONE,
    SECOND_MS,
    interval_start,
    local_date,
    utc_date,
)
from tapeline.operators.cleaning import select_valid_trades
from tapeline.operators.recurrence import (
    Arrays,
    Output,
    Recurrence,
    follow_paths,
    run_recurrence,
)

CANDLE_COLUMNS = ("open_price", "high", "low", "close_price", "volume", "tick_count")


def candle_aggregates() -> list[Column]:
    """Return the aggregate expressions that build a candle from a group of deduplicated ticks."""
    agg_exprs = [
        first_price(),
        F.max("price"),
        F.min("price"),
        last_price(),
        F.sum("volume"),
        F.count("*"),
    ]
    return [expr.alias(name) for name, expr in zip(CANDLE_COLUMNS, agg_exprs)]


def candle_merge_aggregates(order_col: str, volume_agg: Column) -> list[Column]:
    """Return the aggregate expressions that merge consecutive candles, ordered by `order_col`."""
    open_price = F.min_by("open_price", order_col)
    close_price = F.max_by("close_price", order_col)
    agg_exprs = [
        open_price,
        F.max("high"),
        F.min("low"),
        close_price,
        volume_agg,
        F.sum("tick_count"),
    ]
    return [expr.alias(name) for name, expr in zip(CANDLE_COLUMNS, agg_exprs)]


def interval_closes(ticks: DataFrame, interval_ms: int) -> DataFrame:
    """Return `symbol`, `start_ms` and `close_price` for every epoch-aligned interval in which a symbol traded."""
    start = interval_start("ts", interval_ms).alias("start_ms")
    return (
        select_valid_trades(ticks)
        .groupBy(start, "symbol")
        .agg(last_price().alias("close_price"))
    )


def exchange_day_bars(ticks: DataFrame, timezone: str = EXCHANGE_ZONE) -> DataFrame:
    """Build one candle per symbol and day in `timezone`, with its VWAP and first and last trade times."""
    return (
        select_valid_trades(ticks)
        .distinct()
        .groupBy("symbol", local_date("ts", timezone).alias("trade_date"))
        .agg(
            *candle_aggregates(),
            (F.sum(F.col("price") * F.col("volume")) / F.sum("volume")).alias("vwap"),
            F.timestamp_millis(F.min("ts")).alias("first_time"),
            F.timestamp_millis(F.max("ts")).alias("last_time"),
        )
        .select(
            "trade_date",
            "symbol",
            *CANDLE_COLUMNS[:-1],
            "vwap",
            "tick_count",
            "first_time",
            "last_time",
        )
    )


def rollup_bars(
    ticks: DataFrame, widths_seconds: Sequence[int] = (60, 300, 3600)
) -> DataFrame:
    """Build candles at several resolutions. Ticks are aggregated once, then rolled up to each width."""
    base_ms = int(np.gcd.reduce(widths_seconds)) * SECOND_MS
    start = F.col("start_ms")
    grouped = (
        select_valid_trades(ticks)
        .distinct()
        .groupBy(interval_start("ts", base_ms).alias("start_ms"), "symbol")
    )
    return (
        grouped.agg(*candle_aggregates())
        .withColumn("width_seconds", F.explode(F.lit(list(widths_seconds))))
        .groupBy(
            (
                start - F.pmod(start, F.col("width_seconds").cast("bigint") * SECOND_MS)
            ).alias("bar_ms"),
            "symbol",
            "width_seconds",
        )
        .agg(*candle_merge_aggregates("start_ms", F.sum("volume")))
        .select(
            "width_seconds",
            "symbol",
            F.timestamp_millis("bar_ms").alias("bar_start"),
            *CANDLE_COLUMNS,
            utc_date("bar_ms").alias("trade_date"),
        )
    )


def volume_bars(ticks: DataFrame, bar_volume: float = 5_000.0) -> DataFrame:
    """Build candles that close on the tick where their volume reaches `bar_volume`, numbered from 1 each day."""
    partial_bars = run_recurrence(symbol_days(ticks), VolumeBarBuilder(bar_volume))
    bars = partial_bars.groupBy("trade_date", "symbol", "bar_no").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *candle_merge_aggregates("ticks_before", F.max("volume_so_far")),
    )
    return bars.withColumn("is_complete", F.col("volume") >= bar_volume)


class _OpenBarState(NamedTuple):
    """State carried between slices: the open bar's number and volume, and the day's tick count so far."""

    bar_no: int = 1
    volume: float = 0.0
    ticks_before: int = 0


class _BarSliceSummary(NamedTuple):
    """Summary of a slice that retains only its leading and trailing tick volumes.

    The bar carried over from the previous slice closes within `head`, regardless of its volume. If it closes on
    tick i, then `later_bars[i]` more bars close in the slice, and `tail[tail_offsets[i]:]` remains in the open bar.
    """

    tick_count: int
    head: np.ndarray
    later_bars: np.ndarray
    tail: np.ndarray
    tail_offsets: np.ndarray


class VolumeBarBuilder(Recurrence):
    """Groups ticks into volume bars. A bar that spans slices is emitted as one partial bar per slice.

    Volumes are always summed sequentially in tick order, so slicing a group does not affect floating-point rounding.
    """

    inputs = ("ts", "price", "volume")
    output_schema = (
        "bar_no bigint, ticks_before bigint, first_ts bigint, last_ts bigint, open_price double, "
        "high double, low double, close_price double, volume_so_far double, tick_count bigint"
    )

    def __init__(self, bar_volume: float):
        self.bar_volume = bar_volume

    def run(self, state: tuple | None, rows: Arrays) -> Output:
        bar = _OpenBarState(*state or ())
        timestamps, prices = rows["ts"], rows["price"]
        running_volume = bar.volume
        close_indices = []
        volumes = []
        last_index = len(timestamps) - 1
        for index, volume in enumerate(rows["volume"].tolist()):
            running_volume += volume
            if running_volume >= self.bar_volume or index == last_index:
                close_indices.append(index)
                volumes.append(running_volume)
                running_volume = 0.0
        close_indices = np.array(close_indices)
        open_indices = np.concatenate(([0], close_indices[:-1] + 1))
        return {
            "bar_no": bar.bar_no + np.arange(len(close_indices)),
            "ticks_before": bar.ticks_before + open_indices,
            "first_ts": timestamps[open_indices],
            "last_ts": timestamps[close_indices],
            "open_price": prices[open_indices],
            "high": np.maximum.reduceat(prices, open_indices),
            "low": np.minimum.reduceat(prices, open_indices),
            "close_price": prices[close_indices],
            "volume_so_far": volumes,
            "tick_count": close_indices - open_indices + 1,
        }

    def outline(self, rows: Arrays) -> _BarSliceSummary:
        volumes = rows["volume"]
        prefix_sums = np.concatenate(
            ([0.0], np.cumsum(np.minimum(volumes, self.bar_volume)))
        )
        tolerance = (
            2 * len(volumes) * np.finfo(float).eps * (prefix_sums[-1] + self.bar_volume)
        )

        def find_next_bar(start: int) -> tuple[int, int] | None:
            # Binary search the prefix sums for the bar's end; re-sum the volumes if rounding error could shift it.
            target = prefix_sums[start] + self.bar_volume
            min_end, end = prefix_sums.searchsorted(
                (target - tolerance, target + tolerance)
            )
            if min_end < end:
                end = (
                    start
                    + 1
                    + np.cumsum(volumes[start:end]).searchsorted(self.bar_volume)
                )
            return (int(end), 1) if end <= len(volumes) else None

        head_size = (find_next_bar(0) or (len(volumes),))[0]
        open_indices, later_bars = np.array(
            list(follow_paths(range(1, head_size + 1), find_next_bar).values())
        ).T
        tail_start = open_indices.min()
        return _BarSliceSummary(
            len(volumes),
            volumes[:head_size],
            later_bars,
            volumes[tail_start:],
            open_indices - tail_start,
        )

    def advance(self, state: tuple | None, summary: _BarSliceSummary) -> _OpenBarState:
        bar = _OpenBarState(*state or ())
        tick_count = bar.ticks_before + summary.tick_count
        head_sums = np.cumsum(np.concatenate(([bar.volume], summary.head)))[1:]
        close_index = head_sums.searchsorted(self.bar_volume)
        if close_index == len(head_sums):
            return _OpenBarState(bar.bar_no, float(head_sums[-1]), tick_count)
        tail_sums = np.cumsum(
            np.concatenate(([0.0], summary.tail[summary.tail_offsets[close_index] :]))
        )
        return _OpenBarState(
            bar.bar_no + 1 + int(summary.later_bars[close_index]),
            float(tail_sums[-1]),
            tick_count,
        )
