"""Predict the direction of a symbol's next price move.

Because of bid-ask bounce, a price above recent prices tends to be followed by a lower one, and a bad
print tends to revert. Each tick is encoded as a short pattern that captures both effects. The model
is the smoothed rate of up moves per pattern, so fitting it takes a single aggregation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tapeline.analytics.intraday import symbol_days
from tapeline.functions.times import MINUTE_MS, SECOND_MS, utc_date
from tapeline.schemas import ARRIVAL_ORDER

_LOOKBACK_TICKS = 4
_HORIZONS_MS = (SECOND_MS, 10 * SECOND_MS, MINUTE_MS)
_JUMP_SHARE = 0.05
_PRIOR_EXAMPLES = 10


def build_move_examples(ticks: DataFrame) -> DataFrame:
    """Return ticks whose next same-day tick has a different price, with label `went_up` and feature `pattern`.

    A pattern encodes four backward-looking signals, each down, flat or up, so there are at most 81. Three compare
    the price with the recent ticks within each horizon, and the fourth indicates a price jump.
    """
    lags = range(1, _LOOKBACK_TICKS + 1)
    price = F.col("price")

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        lagged = {
            f"{name}_{lag}": F.lag(name, lag).over(window)
            for name in ("price", "ts")
            for lag in lags
        }
        return {"next_price": F.lead(price).over(window), **lagged}

    def get_direction(lag: int, condition: Column) -> Column:
        return F.when(condition, F.col(f"side_{lag}")).otherwise(0.0)

    signals = [
        sum(get_direction(lag, F.col(f"age_{lag}") < horizon) for lag in lags)
        for horizon in _HORIZONS_MS
    ]
    # If the price is far from only one of the two previous ticks, that earlier tick was the bad print.
    is_jump = [
        F.abs(price - F.col(f"price_{lag}")) > _JUMP_SHARE * price for lag in (1, 2)
    ]
    signals.append(get_direction(1, is_jump[0] & is_jump[1]))
    pattern = sum(F.signum(signal) * 3**index for index, signal in enumerate(signals))
    return (
        symbol_days(ticks)
        .look_around(_LOOKBACK_TICKS, build_window_columns)
        .filter(F.col("next_price") != price)
        .withColumns(
            {f"side_{lag}": F.signum(price - F.col(f"price_{lag}")) for lag in lags}
        )
        .withColumns({f"age_{lag}": F.col("ts") - F.col(f"ts_{lag}") for lag in lags})
        .withColumns(
            {"went_up": F.col("next_price") > price, "pattern": pattern.cast("int")}
        )
        .select(*ARRIVAL_ORDER, "symbol", "went_up", "pattern")
    )


def fit_move_model(examples: DataFrame) -> DataFrame:
    """Estimate `up_probability` per pattern, smoothed towards 0.5 for patterns with few examples."""
    rate = (F.count_if("went_up") + _PRIOR_EXAMPLES / 2) / (
        F.count("*") + _PRIOR_EXAMPLES
    )
    return examples.groupBy("pattern").agg(rate.alias("up_probability"))


def predict_next_move(ticks: DataFrame, first_test_day: date) -> DataFrame:
    """Fit on the UTC days before `first_test_day`, and score the examples from that day on."""
    is_training = utc_date("ts") < F.lit(first_test_day)
    model = fit_move_model(build_move_examples(ticks.filter(is_training)))
    scored = build_move_examples(ticks.filter(~is_training)).join(
        F.broadcast(model), "pattern", "left"
    )
    probability = F.coalesce("up_probability", F.lit(0.5)).alias("up_probability")
    return scored.select(*ARRIVAL_ORDER, "symbol", "went_up", probability)
