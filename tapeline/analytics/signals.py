"""Trading signals: order flow imbalance and a breakout strategy backtest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.analytics.intraday import symbol_days
from tapeline.functions.prices import change_percentage, first_price, last_price
from tapeline.functions.times import HOUR_MS, MINUTE_MS, interval_start
from tapeline.operators.cleaning import select_valid_trades
from tapeline.schemas import SYMBOL_DAY, TRADE_ORDER

_BUY, _SELL = 1, -1


def order_flow(ticks_df: DataFrame) -> DataFrame:
    """Compute hourly buy and sell order flow per symbol using the tick rule.

    Within a day, an uptick is a buy, a downtick is a sell, and an unchanged price inherits the previous side.
    Ticks are shuffled only once. The leading ticks of a slice depend on earlier slices for their side, so they are
    aggregated separately and classified from the slice aggregates.
    """
    day_groups = symbol_days(ticks_df)
    slice_window = Window.partitionBy(*day_groups.slice_keys).orderBy(*TRADE_ORDER)
    side = F.last(
        _tick_rule_side(F.col("price"), F.lag("price").over(slice_window)),
        ignorenulls=True,
    ).over(slice_window)
    conditions = {
        "buy": F.col("side") == _BUY,
        "sell": F.col("side") == _SELL,
        "open": F.col("side").isNull(),
    }
    # Selecting first and last values by row number keeps the aggregation buffers fixed-width, avoiding a second sort.
    slice_stats_df = (
        day_groups.rows.withColumns(
            {"side": side, "place": F.row_number().over(slice_window)}
        )
        .groupBy(*day_groups.slice_keys, interval_start("ts", HOUR_MS).alias("hour_ms"))
        .agg(
            F.min_by("price", "place").alias("first_price"),
            *[
                F.max_by(name, "place").alias(f"last_{name}")
                for name in ("price", "side")
            ],
            *[
                F.count_if(cond).alias(f"{label}_ticks")
                for label, cond in conditions.items()
            ],
            *[
                F.sum(F.col("volume") * cond.cast("int")).alias(f"{label}_volume")
                for label, cond in conditions.items()
            ],
        )
        .fillna(0.0, [f"{label}_volume" for label in conditions])
    )

    day_window = Window.partitionBy(*SYMBOL_DAY).orderBy(
        "hour_ms", *day_groups.slice_keys[len(SYMBOL_DAY) :]
    )
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_side = F.last(F.coalesce("last_side", "step"), ignorenulls=True).over(
        preceding_window
    )
    classified_df = slice_stats_df.withColumn(
        "step",
        _tick_rule_side(F.col("first_price"), F.lag("last_price").over(day_window)),
    )
    classified_df = classified_df.withColumn(
        "open_side", F.coalesce("step", previous_side)
    )

    def sum_for_side(metric: str, label: str, side: int) -> Column:
        leading_amount = F.when(
            F.col("open_side") == side, F.col(f"open_{metric}")
        ).otherwise(0)
        return F.sum(F.col(f"{label}_{metric}") + leading_amount).alias(
            f"{label}_{metric}"
        )

    buy_volume = F.col("buy_volume")
    sell_volume = F.col("sell_volume")
    return (
        classified_df.groupBy(
            "symbol", F.timestamp_millis("hour_ms").alias("hour_start")
        )
        .agg(
            F.sum(F.col("buy_ticks") + F.col("sell_ticks") + F.col("open_ticks")).alias(
                "tick_count"
            ),
            *[
                sum_for_side(metric, *side_spec)
                for metric in ("ticks", "volume")
                for side_spec in (("buy", _BUY), ("sell", _SELL))
            ],
        )
        .withColumn(
            "imbalance",
            F.try_divide(buy_volume - sell_volume, buy_volume + sell_volume),
        )
    )


def breakout_trades(ticks_df: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Backtest a strategy that buys when a minute bar closes above the previous `lookback` closes and sells below them.

    Orders fill at the next bar's open. Exit columns are null for open positions. The position depends only on the
    latest signal, so window functions over each symbol's minute bars cover all lookbacks in a single sort.
    """
    if not lookbacks or min(lookbacks) < 1:
        raise ValueError("There must be a lookback, and each must be at least one bar.")
    bars = select_valid_trades(ticks_df).groupBy(
        interval_start("ts", MINUTE_MS).alias("start_ms"), "symbol"
    )
    bars = bars.agg(first_price().alias("open"), last_price().alias("close"))
    symbol_window = Window.partitionBy("symbol").orderBy("start_ms")
    close = F.col("close")

    def build_signal(lookback: int) -> Column:
        lookback_window = symbol_window.rowsBetween(-lookback, -1)
        breakout_side = F.when(close > F.max(close).over(lookback_window), _BUY).when(
            close < F.min(close).over(lookback_window), _SELL
        )
        side = F.when(F.row_number().over(symbol_window) > lookback, breakout_side)
        return F.struct(F.lit(lookback).alias("lookback"), side.alias("side"))

    fill = F.lead(
        F.struct(
            F.timestamp_millis("start_ms").alias("time"), F.col("open").alias("price")
        )
    ).over(symbol_window)
    signals_df = bars.select(
        "symbol",
        "start_ms",
        fill.alias("fill"),
        F.array(*map(build_signal, set(lookbacks))).alias("all"),
    )
    strategy_window = Window.partitionBy("symbol", "lookback").orderBy("start_ms")
    side = F.col("side")
    orders_df = (
        signals_df.select("*", F.inline("all"))
        .filter(side.isNotNull() & F.col("fill").isNotNull())
        .withColumn("side_before", F.lag(side, 1, _SELL).over(strategy_window))
        .filter(side != F.col("side_before"))
    )
    return (
        orders_df.withColumn("exit", F.lead("fill").over(strategy_window))
        .filter(side == _BUY)
        .select(
            "symbol",
            "lookback",
            F.col("fill.time").alias("entry_time"),
            F.col("fill.price").alias("entry_price"),
            F.col("exit.time").alias("exit_time"),
            F.col("exit.price").alias("exit_price"),
            change_percentage(F.col("exit.price"), F.col("fill.price")).alias(
                "return_percentage"
            ),
        )
    )


def _tick_rule_side(price: Column, previous_price: Column) -> Column:
    return F.when(price > previous_price, _BUY).when(price < previous_price, _SELL)
