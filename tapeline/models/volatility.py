"""Per-symbol EWMA volatility models and price range forecasts for the next trading day."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeline.analytics.bars import interval_closes
from tapeline.functions.times import (
    EXCHANGE_ZONE,
    MINUTE_MS,
    SATURDAY,
    is_weekend,
    utc_date,
)
from tapeline.operators.cleaning import select_valid_trades, resolve_event_times
from tapeline.operators.ordered import OrderedGroups
from tapeline.schemas import ARRIVAL_ORDER, SYMBOL_DAY, TRADE_ORDER
from tapeline.sources.workspace import materialize

# Candidate daily decay rates for each symbol's model.
DECAY_RATES = (0.5, 0.7, 0.85, 0.94, 1.0)

# A price beyond this log distance from the centred rolling median (_NEIGHBOURS ticks per side) is a bad print.
_BAD_PRINT_DISTANCE = 0.08
_NEIGHBOURS = 3

# Prior weight of the market's median variance, as an equivalent number of a symbol's own returns.
_POOLED_RETURNS = 4

# A symbol counts as trading at weekends if at least this fraction of its active intervals falls on them.
_WEEKEND_SHARE = 0.1

# With fewer past forecasts than this, the range falls back to the normal distribution.
_MIN_FORECASTS = 50


def clean_trades(ticks: DataFrame) -> DataFrame:
    """Return deduplicated trades with resolved event times, replacing bad prints with the rolling median.

    Real price moves of any size are preserved, because the subsequent ticks shift the median too.
    """
    resolved = resolve_event_times(ticks).withColumn("ts", F.unix_millis("event_time"))
    series = OrderedGroups(
        select_valid_trades(resolved), ["symbol"], TRADE_ORDER, identity=ARRIVAL_ORDER
    )

    def collect_window_prices(window: WindowSpec) -> dict[str, Column]:
        prices = [
            F.lag("price", offset).over(window)
            for offset in range(-_NEIGHBOURS, _NEIGHBOURS + 1)
        ]
        return {"around": F.sort_array(F.array_compact(F.array(*prices)))}

    median = F.get("around", (F.size("around") / 2).cast("int"))
    price = F.col("price")
    cleaned_price = F.when(
        F.abs(F.ln(price) - F.ln(median)) > _BAD_PRINT_DISTANCE, median
    ).otherwise(price)
    return (
        series.look_around(_NEIGHBOURS, collect_window_prices)
        .withColumn("price", cleaned_price)
        .drop("around")
    )


def daily_variances(ticks: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Compute `last_close`, `move` and realised `variance` per symbol and UTC day with trades.

    `move` sums the day's five-minute log returns, including the overnight return, and `variance` sums their squares.
    """
    log_close = F.ln("close_price")
    log_return = log_close - F.lag(log_close).over(
        Window.partitionBy("symbol").orderBy("start_ms")
    )
    return (
        interval_closes(clean_trades(ticks), 5 * MINUTE_MS)
        .withColumns({"step": log_return, "trade_date": utc_date("start_ms")})
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.max_by("close_price", "start_ms").alias("last_close"),
            F.sum("step").alias("move"),
            F.sum(F.col("step") ** 2).alias("variance"),
            F.count("step").alias("returns"),
            F.count("*").alias("intervals"),
            F.count_if(is_weekend("start_ms", zone)).alias("weekend_intervals"),
        )
    )


def forecast_volatility(ticks: DataFrame, coverage: float = 0.95) -> DataFrame:
    """Forecast each traded symbol's volatility and closing price range for its next trading day.

    The forecast is an EWMA of all the symbol's daily variances, shrunk towards the market median when it has few
    returns. Each symbol uses the decay rate that minimises the quasi-likelihood (QLIKE) loss of its one-day-ahead
    forecasts. The range uses the volatility multiple that would have contained `coverage` of all symbols' past moves,
    and `alert_percentage` is its upper half. The forecast date skips weekends unless the symbol trades on them.
    """
    daily = materialize(daily_variances(ticks), "daily_variances")
    prior_variance = (
        daily.filter(F.col("variance") > 0)
        .agg(F.percentile_approx("variance", 0.5))
        .first()[0]
        or 0.0
    )
    fits = materialize(_select_best_fits(daily, prior_variance), "volatility_fits")
    half_width = _coverage_multiplier(fits, coverage) * F.col("volatility")

    next_date = F.date_add("last_date", 1)
    close = F.col("last_close")
    is_trading_day = F.col("trades_at_weekends") | (F.weekday(next_date) < SATURDAY)
    return fits.select(
        "symbol",
        F.when(is_trading_day, next_date)
        .otherwise(F.next_day("last_date", "Monday"))
        .alias("forecast_date"),
        "days_fitted",
        "decay",
        close,
        "volatility",
        (close * F.exp(-half_width)).alias("range_low"),
        (close * F.exp(half_width)).alias("range_high"),
        (F.expm1(half_width) * 100).alias("alert_percentage"),
    )


def _select_best_fits(daily: DataFrame, prior_variance: float) -> DataFrame:
    """Return one row per symbol with its best decay rate, latest state and absolute standardised residuals."""
    history_window = Window.partitionBy("symbol", "decay").orderBy("trade_date")
    forecast = F.nullif(F.lag("level").over(history_window), F.lit(0.0))
    errors = {
        "loss": F.col("variance") / forecast + F.ln(forecast),
        "surprise": F.abs("move") / F.sqrt(forecast),
    }
    candidates = (
        _with_ewma_variance(daily, prior_variance)
        .withColumns(errors)
        .groupBy("symbol", "decay")
        .agg(
            F.count("*").alias("days_fitted"),
            F.avg("loss").alias("loss"),
            F.collect_list("surprise").alias("surprises"),
            F.max("trade_date").alias("last_date"),
            F.max_by("last_close", "trade_date").alias("last_close"),
            F.sqrt(F.max_by("level", "trade_date")).alias("volatility"),
            (F.sum("weekend_intervals") >= _WEEKEND_SHARE * F.sum("intervals")).alias(
                "trades_at_weekends"
            ),
        )
    )
    # Break ties in loss with the highest `decay`, which gives the most stable forecast.
    rank_window = Window.partitionBy("symbol").orderBy(
        F.round("loss", 9), F.desc("decay")
    )
    return candidates.withColumn("place", F.row_number().over(rank_window)).filter(
        "place = 1"
    )


def _with_ewma_variance(daily: DataFrame, prior: float) -> DataFrame:
    """Return one row per symbol, day and `decay`, with the variance forecast (`level`) from data through that day.

    Each symbol's history is collected into a single array, whose size is bounded by the number of calendar days.
    """
    decay = F.col("decay")

    def update_ewma(acc: Column, day: Column) -> Column:
        prev = F.element_at(acc, -1)
        weight = day["variance"].isNotNull().cast("double")
        total = prev["total"] * decay + F.coalesce(day["variance"], F.lit(0.0))
        return F.array_append(
            acc,
            _ewma_state(
                total, prev["weight"] * decay + weight, prev["seen"] + day["returns"]
            ),
        )

    entry = F.struct(
        "trade_date", *[name for name in daily.columns if name not in SYMBOL_DAY]
    )
    states = F.aggregate(
        "days",
        F.array(_ewma_state(F.lit(0.0), F.lit(0.0), F.lit(0).cast("bigint"))),
        update_ewma,
    )
    ewma = F.coalesce(F.try_divide("total", "weight"), F.lit(0.0))
    return (
        daily.groupBy("symbol")
        .agg(F.sort_array(F.collect_list(entry)).alias("days"))
        .withColumn("decay", F.explode(F.lit(list(DECAY_RATES))))
        .withColumn("states", F.slice(states, 2, F.size("days")))
        .select("symbol", "decay", F.inline(F.arrays_zip("days", "states")))
        .select("symbol", "decay", "days.*", "states.*")
        .withColumn(
            "level",
            (F.col("seen") * ewma + _POOLED_RETURNS * prior)
            / (F.col("seen") + _POOLED_RETURNS),
        )
    )


def _ewma_state(total: Column, weight: Column, return_count: Column) -> Column:
    return F.struct(
        total.alias("total"), weight.alias("weight"), return_count.alias("seen")
    )


def _coverage_multiplier(fits: DataFrame, coverage: float) -> float:
    residuals = fits.select(F.explode("surprises").alias("surprise"))
    count, empirical_quantile = residuals.agg(
        F.count("*"), F.percentile_approx("surprise", coverage)
    ).first()
    return (
        empirical_quantile
        if count >= _MIN_FORECASTS
        else NormalDist().inv_cdf((1 + coverage) / 2)
    )
