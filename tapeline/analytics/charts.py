"""Time series and technical indicator overlays for price charts."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeline.analytics.bars import interval_closes
from tapeline.functions.prices import first_price, last_price
from tapeline.functions.times import DAY_MS, MINUTE_MS, interval_start
from tapeline.operators.cleaning import filter_by_watchlist, select_valid_trades
from tapeline.operators.ordered import OrderedGroups
from tapeline.operators.recurrence import Arrays, Output, Recurrence, run_recurrence
from tapeline.schemas import TRADE_ORDER


def downsample(ticks: DataFrame, bucket_ms: int = 20 * MINUTE_MS) -> DataFrame:
    """Keep the first, last, highest and lowest tick per symbol and bucket, flagging why each was selected.

    These four points per pixel column render the same line as the full series (M4; Jugel et al., 2014).
    """
    tick = F.struct(*TRADE_ORDER, "price")
    m4_aggs = {
        "is_first": F.min(tick),
        "is_last": F.max(tick),
        "is_high": F.min_by(tick, F.struct(-F.col("price"), *TRADE_ORDER)),
        "is_low": F.min_by(tick, F.struct("price", *TRADE_ORDER)),
    }
    return (
        select_valid_trades(ticks)
        .groupBy(interval_start("ts", bucket_ms), "symbol")
        .agg(*[expr.alias(name) for name, expr in m4_aggs.items()])
        .withColumn("tick", F.explode(F.array_distinct(F.array(*m4_aggs))))
        .select(
            "tick.msg_seq",
            "tick.pos",
            "symbol",
            F.timestamp_millis("tick.ts").alias("event_time"),
            "tick.price",
            *[(F.col("tick") == F.col(name)).alias(name) for name in m4_aggs],
        )
    )


def comparison_grid(
    ticks: DataFrame, watchlists: DataFrame, interval_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Resample watchlist symbols to a common grid, forward-fill intraday gaps, and rebase to 100 at the day's open."""
    start = F.col("start_ms")
    interval_prices = (
        select_valid_trades(ticks)
        .groupBy(interval_start("ts", interval_ms).alias("start_ms"), "symbol")
        .agg(first_price().alias("open_price"), last_price().alias("price"))
    )
    day_window = Window.partitionBy("symbol", "day_ms").orderBy(start)
    fill_until = F.coalesce(F.lead(start).over(day_window) - interval_ms, start)
    return (
        filter_by_watchlist(interval_prices, watchlists)
        .withColumn("day_ms", interval_start(start, DAY_MS))
        .withColumns(
            {"until_ms": fill_until, "day_open": F.first("open_price").over(day_window)}
        )
        .withColumn(
            "slot_ms",
            F.explode(F.sequence(start, "until_ms", F.lit(interval_ms).cast("bigint"))),
        )
        .select(
            "symbol",
            F.timestamp_millis("slot_ms").alias("slot_start"),
            "price",
            (F.col("slot_ms") > start).alias("is_filled"),
            (F.col("price") / F.col("day_open") * 100).alias("rebased"),
        )
    )


def moving_average_bands(
    ticks: DataFrame, periods: int = 20, num_stddev: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands: the mean of the last `periods` minute closes, +/- `num_stddev` standard deviations."""

    def compute_stats(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - periods, 0)
        is_full_window = F.count("*").over(rolling_window) == periods
        return {
            "average_price": F.when(
                is_full_window, F.avg("close_price").over(rolling_window)
            ),
            "spread": F.stddev_pop("close_price").over(rolling_window) * num_stddev,
        }

    average = F.col("average_price")
    spread = F.col("spread")
    bands = [
        (average + spread).alias("upper_band"),
        (average - spread).alias("lower_band"),
    ]
    return (
        _minute_series(ticks)
        .look_around(periods - 1, compute_stats)
        .select(*_minute_columns(), average, *bands)
    )


def trend_lines(
    ticks: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute fast and slow EMAs, MACD and its signal line from minute closes over each symbol's full history."""
    indicators = run_recurrence(_minute_series(ticks), MacdSmoother(fast, slow, signal))
    return indicators.select(
        *_minute_columns(),
        F.col("fast").alias(f"ema_{fast}"),
        F.col("slow").alias(f"ema_{slow}"),
        (F.col("fast") - F.col("slow")).alias("macd"),
        "signal_line",
    )


class MacdSmoother(Recurrence):
    """Exponential smoothing for MACD. The state is the fast EMA, the slow EMA and the signal line.

    Every step is linear in the state, so a slice of any length reduces to one affine transform (matrix and offset).
    """

    inputs = ("start_ms", "close_price")
    output_schema = "start_ms bigint, close_price double, fast double, slow double, signal_line double"

    def __init__(self, fast: int, slow: int, signal: int):
        self.weights = [2 / (span + 1) for span in (fast, slow, signal)]

    def run(self, state: tuple | None, rows: Arrays) -> Output:
        closes = rows["close_price"]
        fast, slow, signal = self._lines(self._or_opening(state, closes[0]), closes)
        return {**rows, "fast": fast, "slow": slow, "signal_line": signal}

    def outline(self, rows: Arrays) -> tuple[float, np.ndarray, np.ndarray]:
        closes = rows["close_price"]
        transition = np.column_stack(
            [self._lines(basis_vector, np.zeros(1))[:, 0] for basis_vector in np.eye(3)]
        )
        return (
            closes[0],
            np.linalg.matrix_power(transition, len(closes)),
            self._lines(np.zeros(3), closes)[:, -1],
        )

    def advance(
        self, state: tuple | None, summary: tuple[float, np.ndarray, np.ndarray]
    ) -> tuple:
        first_close, decay, offset = summary
        return tuple((decay @ self._or_opening(state, first_close) + offset).tolist())

    @staticmethod
    def _or_opening(state: tuple | None, first_close: float) -> np.ndarray:
        return np.array(state or (first_close, first_close, 0.0))

    def _lines(self, state: np.ndarray, closes: np.ndarray) -> np.ndarray:
        def compute_ema(state_index: int, values: np.ndarray) -> np.ndarray:
            series = pd.Series(np.concatenate(([state[state_index]], values)))
            return (
                series.ewm(alpha=self.weights[state_index], adjust=False)
                .mean()
                .to_numpy()[1:]
            )

        fast = compute_ema(0, closes)
        slow = compute_ema(1, closes)
        return np.array([fast, slow, compute_ema(2, fast - slow)])


def _minute_series(ticks: DataFrame) -> OrderedGroups:
    return OrderedGroups(interval_closes(ticks, MINUTE_MS), ["symbol"], ["start_ms"])


def _minute_columns() -> list[Column | str]:
    return [
        "symbol",
        F.timestamp_millis("start_ms").alias("minute_start"),
        "close_price",
    ]
