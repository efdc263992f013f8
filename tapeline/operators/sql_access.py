"""Temporary views and SQL functions for analysts and dashboards."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators.cleaning import distinct_ticks, with_trade_date
from tapeline.operators.statistics import current_values
from tapeline.schemas import TICK_COLUMNS

# SQL functions are inlined into the query plan, so they add no overhead over the equivalent expression.
SQL_FUNCTIONS = (
    """stat_key(trade_date DATE, symbol STRING, field STRING) RETURNS STRING
       RETURN replace(CAST(trade_date AS STRING), '-', '') || '-' || symbol || '-' || field""",
    """price_change(price DOUBLE, previous_close DOUBLE) RETURNS DOUBLE
       RETURN price - previous_close""",
    """change_percentage(price DOUBLE, previous_close DOUBLE) RETURNS DOUBLE
       RETURN try_divide(price - previous_close, previous_close) * 100""",
)

# Both formulas are monotonic in price, so their daily extremes can be derived from the high and low.
# The statistics are therefore joined to one row per day and symbol rather than to every tick.
CHANGE_REPORT_SQL = """
WITH days AS (
    SELECT trade_date, symbol, count(*) AS tick_count, min(price) AS low, max(price) AS high,
           max(nanvl(price, NULL)) AS high_without_nan
    FROM trade_ticks
    WHERE trade_date IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
    GROUP BY trade_date, symbol
),
keyed AS (
    SELECT *, stat_key(trade_date, symbol, 'pc') AS stat_key FROM days
),
closed AS (
    SELECT keyed.*, coalesce(s.stat_value, 0D) AS previous_close
    FROM keyed LEFT JOIN current_statistics s ON s.stat_key = keyed.stat_key
)
SELECT trade_date, symbol, stat_key, tick_count, previous_close,
       price_change(low, previous_close) AS min_change,
       price_change(high, previous_close) AS max_change,
       least(change_percentage(low, previous_close), change_percentage(high_without_nan, previous_close))
           AS min_percentage,
       greatest(change_percentage(low, previous_close), change_percentage(high, previous_close))
           AS max_percentage
FROM closed
"""

PRICE_SERIES_SQL = "SELECT event_time, price FROM trade WHERE symbol = :symbol"


def register_functions(spark: SparkSession) -> None:
    """Register `stat_key`, `price_change` and `change_percentage` as temporary SQL functions."""
    for definition in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def register_views(ticks: DataFrame, writes: DataFrame) -> None:
    """Register deduplicated ticks as `trade_ticks` and the store's latest values as `current_statistics`."""
    with_trade_date(distinct_ticks(ticks, *TICK_COLUMNS)).createOrReplaceTempView(
        "trade_ticks"
    )
    current_values(writes).createOrReplaceTempView("current_statistics")


def change_report(ticks: DataFrame, writes: DataFrame) -> DataFrame:
    """Compute each symbol's minimum and maximum daily change from its previous close, using SQL."""
    register_functions(ticks.sparkSession)
    register_views(ticks, writes)
    return ticks.sparkSession.sql(CHANGE_REPORT_SQL)


def price_series(spark: SparkSession, symbol: str) -> DataFrame:
    """Query the `trade` view for a chart series: `__time` and a price column named after the symbol."""
    return spark.sql(PRICE_SERIES_SQL, args={"symbol": symbol}).toDF("__time", symbol)
