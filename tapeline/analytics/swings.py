"""Swing detection: peaks and troughs in a price series that are confirmed by a reversal."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.operators.cleaning import select_valid_trades
from tapeline.operators.ordered import OrderedGroups
from tapeline.operators.recurrence import (
    Arrays,
    Output,
    Recurrence,
    follow_paths,
    run_recurrence,
)
from tapeline.schemas import ARRIVAL_ORDER, TRADE_ORDER


def price_swings(
    ticks_df: DataFrame, fall_factor: float = 0.99, rise_factor: float = 1.01
) -> DataFrame:
    """Find alternating peaks and troughs over each symbol's full history, starting with a peak.

    A peak is confirmed when the price falls to `fall_factor` times the peak price. A trough is confirmed
    when the price rises to `rise_factor` times the trough price.
    """
    series = OrderedGroups(
        select_valid_trades(ticks_df, dated=False),
        ["symbol"],
        TRADE_ORDER,
        identity=ARRIVAL_ORDER,
    )
    swings_df = run_recurrence(series, SwingFinder(fall_factor, rise_factor))
    kind = F.when(F.col("swing_no") % 2 == 1, "peak").otherwise("trough")
    return swings_df.select(
        "symbol", "swing_no", kind.alias("kind"), "price", "ts", "confirmed_ts"
    )


class _SwingCandidate(NamedTuple):
    """An unconfirmed swing point. An odd `swing_no` indicates a peak."""

    swing_no: int
    price: float
    ts: int


class _SliceExtremum(NamedTuple):
    """A new high or low within a slice, with the slice's final state if that tick becomes the candidate."""

    price: float
    is_peak: bool
    later_swings: int
    last_price: float
    last_ts: int


class SwingFinder(Recurrence):
    """Tracks the candidate swing point through a price series.

    The first tick to replace or confirm a candidate from an earlier slice is always a new high or low of its
    own slice, and becomes the next candidate. The running extrema are therefore enough to summarize a slice.
    """

    inputs = ("ts", "price")
    output_schema = "swing_no bigint, price double, ts bigint, confirmed_ts bigint"

    def __init__(self, fall_factor: float, rise_factor: float):
        self.fall_factor = fall_factor
        self.rise_factor = rise_factor

    def run(self, state: tuple | None, rows: Arrays) -> Output:
        prices = rows["price"].tolist()
        timestamps = rows["ts"].tolist()
        swing_no, price, ts = state or _SwingCandidate(1, prices[0], timestamps[0])
        swings = {"swing_no": [], "price": [], "ts": [], "confirmed_ts": []}
        index = -1
        while transition := self._next_move(
            prices, index + 1, price, swing_no % 2 == 1
        ):
            index, is_confirmed = transition
            if is_confirmed:
                for column, value in zip(
                    swings.values(), (swing_no, price, ts, timestamps[index])
                ):
                    column.append(value)
                swing_no += 1
            price, ts = prices[index], timestamps[index]
        return swings

    def outline(self, rows: Arrays) -> list[_SliceExtremum]:
        prices = rows["price"].tolist()

        def get_successor(
            node: tuple[int, bool],
        ) -> tuple[tuple[int, bool], int] | None:
            index, is_peak = node
            transition = self._next_move(prices, index + 1, prices[index], is_peak)
            return transition and (
                (transition[0], is_peak != transition[1]),
                int(transition[1]),
            )

        extrema = sorted(
            (int(index), is_peak)
            for is_peak, ufunc in ((True, np.maximum), (False, np.minimum))
            for index in np.unique(ufunc.accumulate(rows["price"]), return_index=True)[
                1
            ]
        )
        return [
            _SliceExtremum(
                prices[index],
                is_peak,
                swing_count,
                prices[last_index],
                int(rows["ts"][last_index]),
            )
            for (index, is_peak), ((last_index, _), swing_count) in follow_paths(
                extrema, get_successor
            ).items()
        ]

    def advance(
        self, state: tuple | None, extrema: list[_SliceExtremum]
    ) -> _SwingCandidate:
        # Start a series with a sentinel peak of zero, which the first tick replaces.
        candidate = _SwingCandidate(*state or (1, 0.0, 0))
        is_peak = candidate.swing_no % 2 == 1
        for extremum in extrema:
            transition = self._next_move([extremum.price], 0, candidate.price, is_peak)
            if transition and extremum.is_peak == (is_peak != transition[1]):
                swing_no = candidate.swing_no + transition[1] + extremum.later_swings
                return _SwingCandidate(swing_no, extremum.last_price, extremum.last_ts)
        return candidate

    def _next_move(
        self, prices: list[float], start: int, candidate_price: float, is_peak: bool
    ) -> tuple[int, bool] | None:
        """Return `(index, is_confirmed)` for the first tick from `start` that replaces or confirms the candidate."""
        reversal_price = candidate_price * (
            self.fall_factor if is_peak else self.rise_factor
        )
        low, high = (
            (reversal_price, candidate_price)
            if is_peak
            else (candidate_price, reversal_price)
        )
        for index in range(start, len(prices)):
            price = prices[index]
            if not low < price < high and price != candidate_price:
                return index, (price < candidate_price) == is_peak
        return None
