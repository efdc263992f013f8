"""Hourly volume forecasts."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.times import (
    EXCHANGE_ZONE,
    HOUR_MS,
    interval_start,
    is_weekend,
    local_hour,
    utc_date,
)
from tapeline.operators.cleaning import select_valid_trades
from tapeline.sources.workspace import materialize

# Pseudo-count that shrinks effects estimated from few examples towards zero.
_PRIOR_EXAMPLES = 4


@dataclass(frozen=True)
class VolumeModel:
    """An additive model of log volume: symbol level + market seasonality + symbol-specific seasonality.

    Seasonality uses the exchange's local time, so it stays aligned across daylight saving time changes.
    """

    levels: DataFrame
    market_rhythm: DataFrame
    own_rhythms: DataFrame

    @classmethod
    def fit(cls, volumes: DataFrame) -> "VolumeModel":
        """Fit the three components sequentially, each on the residuals of the previous ones."""
        log_volume = F.log1p("actual_volume")
        residual = F.col("rest")
        levels = volumes.groupBy("symbol").agg(F.avg(log_volume).alias("level"))
        centred = volumes.withColumn(
            "rest", log_volume - F.avg(log_volume).over(Window.partitionBy("symbol"))
        )
        market = centred.groupBy("is_weekend", "local_hour").agg(
            _smoothed_mean(residual).alias("market_effect")
        )
        symbol_effects = (
            centred.join(F.broadcast(market), ["is_weekend", "local_hour"])
            .groupBy("symbol", "local_hour")
            .agg(_smoothed_mean(residual - F.col("market_effect")).alias("own_effect"))
        )
        return cls(levels, market, symbol_effects)

    def predict(self, features: DataFrame) -> DataFrame:
        """Add `predicted_volume` for symbols seen in training. The broadcast market table has at most 48 rows."""
        components = (
            features.join(self.levels, "symbol")
            .join(self.own_rhythms, ["symbol", "local_hour"], "left")
            .join(F.broadcast(self.market_rhythm), ["is_weekend", "local_hour"], "left")
            .fillna(0.0, ["market_effect", "own_effect"])
        )
        volume = F.expm1(F.col("level") + F.col("market_effect") + F.col("own_effect"))
        return components.withColumn("predicted_volume", F.greatest(volume, F.lit(0.0)))


def hourly_volumes(ticks: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Aggregate `actual_volume` per symbol and UTC hour with trades, and add calendar features."""
    return (
        select_valid_trades(ticks)
        .drop("price")
        .distinct()
        .groupBy("symbol", interval_start("ts", HOUR_MS).alias("hour_ms"))
        .agg(F.sum("volume").alias("actual_volume"))
        .withColumn("local_hour", local_hour("hour_ms", zone))
        .withColumn("is_weekend", is_weekend("hour_ms", zone))
    )


def forecast_hourly_volume(ticks: DataFrame, first_test_day: date) -> DataFrame:
    """Fit on the UTC days before `first_test_day`, and forecast the hours with trades from that day on."""
    volumes = materialize(hourly_volumes(ticks), "hourly_volumes")
    is_training = utc_date("hour_ms") < F.lit(first_test_day)
    forecast = VolumeModel.fit(volumes.filter(is_training)).predict(
        volumes.filter(~is_training)
    )
    hour_start = F.timestamp_millis("hour_ms").alias("hour_start")
    return forecast.select("symbol", hour_start, "actual_volume", "predicted_volume")


def _smoothed_mean(value: Column) -> Column:
    return F.sum(value) / (F.count("*") + _PRIOR_EXAMPLES)
