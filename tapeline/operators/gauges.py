"""Monitoring gauges per symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.operators.cleaning import all_not_null
from tapeline.schemas import ARRIVAL_ORDER

# Maps each gauge name to its source tick column.
GAUGES = {"symbol_price": "price", "symbol_volume": "volume"}


def symbol_gauges(ticks: DataFrame) -> DataFrame:
    """Return the last received price and volume as (`metric`, `symbol`, `gauge_value`) rows, in batch or streaming."""
    latest_values = [
        F.max_by(column, F.when(all_not_null(column), F.struct(*ARRIVAL_ORDER))).alias(
            metric
        )
        for metric, column in GAUGES.items()
    ]
    wide = ticks.filter(all_not_null("symbol")).groupBy("symbol").agg(*latest_values)
    gauges = wide.unpivot("symbol", list(GAUGES), "metric", "gauge_value")
    return gauges.filter(all_not_null("gauge_value")).select(
        "metric", "symbol", "gauge_value"
    )


def with_exposition_lines(gauges: DataFrame) -> DataFrame:
    """Add `line`: each gauge in the Prometheus text format, labelled by symbol, for a collector to scrape."""
    escaped_symbol = F.replace(
        F.regexp_replace("symbol", r'([\\"])', r"\\$1"), F.lit("\n"), F.lit(r"\n")
    )
    value = F.replace(
        F.col("gauge_value").cast("string"), F.lit("Infinity"), F.lit("Inf")
    )
    return gauges.withColumn(
        "line", F.format_string('%s{symbol="%s"} %s', "metric", escaped_symbol, value)
    )
