"""Price analytics: OHLC bars, chart series, tick-level metrics and market summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapeline.analytics import bars, charts, intraday, market, signals, sketches, swings
from tapeline.functions.times import EXCHANGE_ZONE
from tapeline.jobs.exports import store_bars
from tapeline.operators.sql_access import change_report
from tapeline.operators.statistics import positive_closes
from tapeline.sources.tables import load_table
from tapeline.sources.workspace import work_folder


def sql_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's minimum and maximum daily change using the registered SQL views and functions."""
    return change_report(
        load_table(spark, folder, "ticks"), load_table(spark, folder, "stat_writes")
    )


def exchange_day_bars(
    spark: SparkSession, folder: str, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Build daily bars, with day boundaries in the exchange's time zone."""
    return bars.exchange_day_bars(load_table(spark, folder, "ticks"), zone)


def bar_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Store one-minute, five-minute and hourly bars, so that charts can zoom without reading ticks."""
    return store_bars(
        load_table(spark, folder, "ticks"), work_folder(spark, "bars")
    ).drop("trade_date")


def volume_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build bars of about 5,000 traded units for each symbol and day."""
    return bars.volume_bars(load_table(spark, folder, "ticks"))


def chart_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each price series to a few points per 20 minutes, preserving its shape and spikes."""
    return charts.downsample(load_table(spark, folder, "ticks"))


def chart_comparison_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Resample watchlist symbols to a common five-minute grid, filling gaps and rebasing prices."""
    return charts.comparison_grid(
        load_table(spark, folder, "ticks"), load_table(spark, folder, "watchlists")
    )


def moving_average_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Bollinger Bands: a 20-bar moving average of minute closes, plus and minus two standard deviations."""
    return charts.moving_average_bands(load_table(spark, folder, "ticks"))


def ema_trend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages of minute closes, with the MACD and signal lines."""
    return charts.trend_lines(load_table(spark, folder, "ticks"))


def running_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Add the day's cumulative volume and running volume-weighted average price (VWAP) to each tick."""
    return intraday.running_vwap(load_table(spark, folder, "ticks"))


def time_weighted_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly time-weighted average price (TWAP), weighting each price by its duration."""
    return intraday.time_weighted_price(load_table(spark, folder, "ticks"))


def volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of each symbol's daily volume by price."""
    return intraday.volume_profile(load_table(spark, folder, "ticks"))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's maximum intraday drawdown from its running high."""
    return intraday.max_drawdown(load_table(spark, folder, "ticks"))


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect price outliers, relative to adjacent ticks, that would corrupt a day's high or low."""
    return intraday.price_spikes(load_table(spark, folder, "ticks"))


def trade_markouts(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the price one and five minutes after each trade."""
    return intraday.markouts(load_table(spark, folder, "ticks"))


def trailing_range(spark: SparkSession, folder: str) -> DataFrame:
    """Add the symbol's high, low and trade count over a trailing five-minute window to each tick."""
    return intraday.trailing_range(load_table(spark, folder, "ticks"))


def price_swings(spark: SparkSession, folder: str) -> DataFrame:
    """Find each symbol's peaks and troughs, confirmed by a 1% reversal."""
    return swings.price_swings(load_table(spark, folder, "ticks"))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily price percentiles, giving a trading range that is robust to outliers."""
    return sketches.price_quantiles(load_table(spark, folder, "ticks"))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's ten greatest gainers and losers against the previous close."""
    closes = positive_closes(load_table(spark, folder, "stat_writes"))
    return market.top_movers(load_table(spark, folder, "ticks"), closes)


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Count the symbols above and below their previous close for each hour."""
    closes = positive_closes(load_table(spark, folder, "stat_writes"))
    return market.market_breadth(load_table(spark, folder, "ticks"), closes)


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily realized volatility per symbol from five-minute returns."""
    return market.realized_volatility(load_table(spark, folder, "ticks"))


def relative_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each symbol's hourly volume with the same exchange hour over the past week."""
    return market.relative_volume(load_table(spark, folder, "ticks"))


def watchlist_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each watchlist's daily return and turnover, with its best and worst performing symbols."""
    watchlists = load_table(spark, folder, "watchlists")
    return market.watchlist_performance(load_table(spark, folder, "ticks"), watchlists)


def trade_condition_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each symbol's trades by the condition codes that the transform job discards."""
    return market.condition_totals(load_table(spark, folder, "trade_messages"))


def order_flow_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's hourly order flow imbalance, inferring buy and sell sides from price changes."""
    return signals.order_flow(load_table(spark, folder, "ticks"))


def backtest_breakouts(
    spark: SparkSession, folder: str, lookbacks: Sequence[int] = (10, 30, 90)
) -> DataFrame:
    """Return a breakout strategy's simulated trades for each symbol and lookback, measured in minute bars."""
    return signals.breakout_trades(load_table(spark, folder, "ticks"), lookbacks)
