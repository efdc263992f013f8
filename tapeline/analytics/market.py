"""Daily and hourly market metrics. Ticks are pre-aggregated, so window size is bounded by the number of intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.analytics.bars import interval_closes
from tapeline.functions.prices import (
    change_percentage,
    first_price,
    is_positive,
    last_price,
)
from tapeline.functions.times import (
    DAY_MS,
    EXCHANGE_ZONE,
    HOUR_MS,
    MINUTE_MS,
    local_date,
    local_hour,
    utc_date,
)
from tapeline.operators.cleaning import select_valid_trades, with_trade_date
from tapeline.operators.joins import lookup_join
from tapeline.schemas import SYMBOL_DAY


def daily_closes(ticks: DataFrame) -> DataFrame:
    """Return `symbol`, `trade_date` and `close_price` for every UTC day on which a symbol traded."""
    return interval_closes(ticks, DAY_MS).select(
        "symbol", utc_date("start_ms").alias("trade_date"), "close_price"
    )


def top_movers(
    ticks: DataFrame, previous_closes: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each day's top gainers and losers against `previous_closes`, whose prices must be positive."""
    change = F.col("change_percentage")
    rank_window = Window.partitionBy("trade_date", "direction").orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        daily_closes(ticks)
        .withColumnRenamed("close_price", "last_price")
        .join(previous_closes, list(SYMBOL_DAY))
        .withColumn(
            "change_percentage",
            change_percentage(F.col("last_price"), F.col("previous_close")),
        )
        .filter(change != 0)
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "trade_date",
            "direction",
            "place",
            "symbol",
            "last_price",
            "previous_close",
            change,
        )
    )


def market_breadth(ticks: DataFrame, previous_closes: DataFrame) -> DataFrame:
    """Count the day's advancing, declining and unchanged symbols per hour, relative to their previous close.

    Counts are running sums of each symbol's status changes, so hours without trades need no forward-filled rows.
    """
    price = F.col("close_price")
    previous_close = F.col("previous_close")
    statuses = {
        "advancing": price > previous_close,
        "declining": price < previous_close,
        "unchanged": price == previous_close,
        "no_close": previous_close.isNull(),
    }
    symbol_window = Window.partitionBy(*SYMBOL_DAY).orderBy("start_ms")
    market_window = Window.partitionBy("trade_date").orderBy("start_ms")
    return (
        interval_closes(ticks, HOUR_MS)
        .withColumn("trade_date", utc_date("start_ms"))
        .join(previous_closes, list(SYMBOL_DAY), "left")
        .withColumns(
            {name: F.when(cond, 1).otherwise(0) for name, cond in statuses.items()}
        )
        .withColumns(
            {
                name: F.col(name) - F.lag(name, 1, 0).over(symbol_window)
                for name in statuses
            }
        )
        .groupBy("trade_date", "start_ms")
        .agg(*[F.sum(name).alias(name) for name in statuses])
        .select(
            F.timestamp_millis("start_ms").alias("hour_start"),
            *[F.sum(name).over(market_window).alias(name) for name in statuses],
        )
    )


def realized_volatility(
    ticks: DataFrame, interval_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Compute the square root of the sum of squared log returns between interval closes, per symbol and day."""
    day_window = Window.partitionBy(*SYMBOL_DAY).orderBy("start_ms")
    log_return = F.col("log_return")
    return (
        interval_closes(ticks, interval_ms)
        .withColumn("trade_date", utc_date("start_ms"))
        .withColumn(
            "log_return",
            F.ln(F.col("close_price") / F.lag("close_price").over(day_window)),
        )
        .groupBy("trade_date", "symbol")
        .agg(
            F.count(log_return).alias("return_count"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
        )
    )


def relative_volume(
    ticks: DataFrame, timezone: str = EXCHANGE_ZONE, lookback_days: int = 7
) -> DataFrame:
    """Compare each symbol's volume per exchange hour with its mean for that hour over the preceding `lookback_days`."""
    hour_window = Window.partitionBy("symbol", "local_hour").orderBy(
        F.unix_date("trade_date")
    )
    baseline_window = hour_window.rangeBetween(-lookback_days, -1)
    return (
        select_valid_trades(ticks)
        .drop("price")
        .distinct()
        .groupBy(
            "symbol",
            local_date("ts", timezone).alias("trade_date"),
            local_hour("ts", timezone).alias("local_hour"),
        )
        .agg(F.sum("volume").alias("volume"))
        .withColumns(
            {
                "baseline_days": F.count("*").over(baseline_window).cast("int"),
                "baseline_volume": F.avg("volume").over(baseline_window),
            }
        )
        .withColumn("volume_ratio", F.col("volume") / F.col("baseline_volume"))
    )


def watchlist_performance(ticks: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute each watchlist's equal-weighted daily return and turnover, with its best and worst performers."""
    day_return = F.col("day_return")
    daily_stats = (
        with_trade_date(select_valid_trades(ticks).distinct())
        .groupBy(*SYMBOL_DAY)
        .agg(
            change_percentage(last_price(), first_price()).alias("day_return"),
            F.sum(F.col("price") * F.col("volume")).alias("turnover"),
        )
    )
    members = watchlists.select("list_id", "symbol").distinct()
    member_counts = members.groupBy("list_id").agg(F.count("*").alias("member_count"))
    agg_exprs = {
        "traded_count": F.count("*"),
        "mean_return": F.avg(day_return),
        "turnover": F.sum("turnover"),
        "best_symbol": F.min_by("symbol", F.struct(-day_return, "symbol")),
        "worst_symbol": F.min_by("symbol", F.struct(day_return, "symbol")),
    }
    watchlist_stats = (
        lookup_join(members, daily_stats, ["symbol"], "inner")
        .groupBy("list_id", "trade_date")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    return watchlist_stats.join(member_counts, "list_id").select(
        "list_id", "trade_date", "member_count", *agg_exprs
    )


def condition_totals(messages: DataFrame) -> DataFrame:
    """Aggregate tick count and volume by symbol and trade condition code. Ticks with no code are grouped under null.

    A tick is counted under each of its codes, so a symbol's volume shares may sum to more than 1.
    """
    volume = F.col("v")
    codes = F.posexplode_outer(F.array_distinct(F.array_compact("c"))).alias(
        "code_no", "condition_code"
    )
    totals = (
        messages.select("msg_seq", "trades")
        .dropDuplicates(["msg_seq"])
        .select(F.inline("trades"))
        .filter(F.col("s").isNotNull() & is_positive(volume))
        .select(F.col("s").alias("symbol"), volume, codes)
        .groupBy("symbol", "condition_code")
        .agg(
            F.count("*").alias("tick_count"),
            F.sum(volume).alias("volume"),
            F.sum(F.when(F.coalesce("code_no", F.lit(0)) == 0, volume)).alias(
                "first_code_volume"
            ),
        )
    )
    symbol_volume = F.sum("first_code_volume").over(Window.partitionBy("symbol"))
    return totals.withColumn("volume_share", F.col("volume") / symbol_volume).drop(
        "first_code_volume"
    )
