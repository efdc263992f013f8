"""Hourly log returns and per-symbol market betas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.analytics.bars import interval_closes
from tapeline.functions.times import HOUR_MS, interval_number
from tapeline.operators.joins import lookup_join
from tapeline.operators.ordered import SUM, OrderedGroups, overall, running
from tapeline.sources.workspace import materialize

# Minimum number of returns required to fit a model.
MIN_RETURNS = 8


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """Compute `log_return` per `symbol` and `hour` (since the epoch), where that hour and the previous have trades.

    The result is materialized in the shared workspace because every model reads it several times.
    """
    window = Window.partitionBy("symbol").orderBy("hour")
    is_consecutive = F.lag("hour").over(window) == F.col("hour") - 1
    log_return = F.when(
        is_consecutive, F.ln(F.col("close_price") / F.lag("close_price").over(window))
    )
    closes = interval_closes(ticks, HOUR_MS).withColumn(
        "hour", interval_number("start_ms", HOUR_MS)
    )
    returns = closes.select("symbol", "hour", log_return.alias("log_return")).filter(
        F.col("log_return").isNotNull()
    )
    return materialize(returns, "hourly_returns")


def market_returns(returns: DataFrame) -> DataFrame:
    """Compute each hour's `market_return` as the exact median across symbols, by rank rather than in memory."""
    one = F.lit(1)
    ranked = OrderedGroups(returns, ["hour"], ["log_return", "symbol"]).annotate(
        rank=running(SUM, one), size=overall(SUM, one)
    )
    median_rows = ranked.filter((2 * F.col("rank") - F.col("size")).between(0, 2))
    return median_rows.groupBy("hour").agg(F.avg("log_return").alias("market_return"))


def fit_betas(returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Fit each symbol's OLS `alpha` and `beta` against the market return. Both are null if that is constant."""
    market_varies = F.min("market_return") < F.max("market_return")
    return (
        lookup_join(returns, market_returns(returns), ["hour"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.when(
                market_varies, F.regr_intercept("log_return", "market_return")
            ).alias("alpha"),
            F.when(market_varies, F.regr_slope("log_return", "market_return")).alias(
                "beta"
            ),
        )
        .filter(F.col("return_count") >= min_returns)
    )
