"""Tick cleaning: filters, default values and deduplication of redelivered ticks."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.prices import is_positive
from tapeline.functions.times import (
    DAY_MS,
    event_time,
    is_in_date_range,
    local_date,
    is_within_clock_tolerance,
    to_millis,
    utc_date,
    utc_date_of,
)
from tapeline.operators.joins import broadcast_if_small, lookup_join
from tapeline.operators.reduction import reduce_by_key
from tapeline.schemas import ARRIVAL_ORDER, TRADE_KEY

UNKNOWN_TYPE = "UNKNOWN"


def all_not_null(*columns: str) -> Column:
    """Check that all the columns are non-null. Unlike `dropna`, this does not treat NaN as missing."""
    return reduce(and_, [F.col(name).isNotNull() for name in columns])


def drop_incomplete(ticks: DataFrame) -> DataFrame:
    """Drop ticks with a null symbol, price or volume. Null timestamps, zeros and negative values are kept."""
    return ticks.filter(all_not_null(*TRADE_KEY))


def default_trade_type(ticks: DataFrame) -> DataFrame:
    """Replace a null `trade_type` with "UNKNOWN"."""
    return ticks.withColumn("trade_type", F.coalesce("trade_type", F.lit(UNKNOWN_TYPE)))


def with_trade_date(ticks: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add `trade_date`, the date of `ts` in `zone`."""
    trade_date = (
        utc_date("ts")
        if zone == "UTC"
        else F.when(is_in_date_range("ts"), local_date("ts", zone))
    )
    return ticks.withColumn("trade_date", trade_date)


def with_event_time(ticks: DataFrame, time_unit: str) -> DataFrame:
    """Add `event_time` and its UTC `trade_date`, interpreting `ts` in the producer's declared `time_unit`."""
    millis = to_millis("ts", time_unit)
    return ticks.withColumns(
        {"event_time": event_time(millis), "trade_date": utc_date(millis)}
    )


def convert_to_millis(df: DataFrame, time_unit: str) -> DataFrame:
    """Convert the timestamps of ticks or decoded messages from `time_unit` to the milliseconds the jobs expect."""
    if time_unit == "millis":
        return df
    if "trades" not in df.columns:
        return df.withColumn("ts", to_millis("ts", time_unit))
    converted_trades = F.transform(
        "trades", lambda tick: tick.withField("t", to_millis(tick["t"], time_unit))
    )
    return df.withColumn("trades", converted_trades)


def is_valid_trade(dated: bool = True) -> Column:
    """Check that a tick has a symbol, a timestamp, and a finite positive price and volume.

    If `dated` is true, the timestamp must also be in the supported date range, so it can be converted to a date.
    """
    has_timestamp = is_in_date_range("ts") if dated else all_not_null("ts")
    return (
        all_not_null("symbol")
        & has_timestamp
        & is_positive(F.col("price"))
        & is_positive(F.col("volume"))
    )


def select_valid_trades(
    ticks: DataFrame, *extra_columns: Column, dated: bool = True
) -> DataFrame:
    """Select valid trades with the columns used by price analytics, followed by `extra_columns`.

    Redelivered duplicates are kept, as many results are unaffected by them. Apply `distinct()` before sums and counts.
    """
    return ticks.filter(is_valid_trade(dated)).select(
        *ARRIVAL_ORDER, "symbol", "price", "volume", "ts", *extra_columns
    )


def distinct_ticks(ticks: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate ticks, returning `msg_seq`, `pos` and the given columns. Only these columns are shuffled."""
    # Ticks from the same message are similar, so they compress better in the same partition.
    return reduce_by_key(
        ticks.select(*ARRIVAL_ORDER, *columns), ["msg_seq"], lambda df, _: df.distinct()
    )


def partial_tick_counts(ticks: DataFrame, *columns: Column | str) -> DataFrame:
    """Return partial counts by `columns` for the caller to sum: `row_count` with duplicates, `tick_count` without.

    Each tick sets a bit in a per-message bitmask, so the shuffle has about one row per message instead of per tick.
    """
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("pos").bitwiseAND(63)
    )
    counts = ticks.groupBy(
        "msg_seq", F.shiftright("pos", 6).alias("_mask_no"), *columns
    ).agg(
        F.count("*").alias("row_count"), F.bit_count(F.bit_or(bit)).alias("tick_count")
    )
    return counts.drop("msg_seq", "_mask_no")


def filter_by_watchlist(df: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Keep rows whose symbol is on any watchlist, without duplicating rows for symbols on several."""
    watched_symbols = watchlists.select("symbol").dropna().distinct()
    return lookup_join(df, broadcast_if_small(watched_symbols), ["symbol"], "left_semi")


def narrow_to_float32(ticks: DataFrame) -> DataFrame:
    """Cast price, volume and timestamp to 32-bit floats, and add the timestamp's rounding error as `ts_error_ms`."""
    # The multiplication stops the optimizer from removing the narrowing cast when the value is widened again.
    float_ts = F.col("ts").cast("float") * F.lit(1).cast("float")
    # The largest timestamps round up to 2^63, which overflows bigint, so convert the value in two halves.
    half_ts = (float_ts / 2).cast("bigint")
    error = (half_ts - F.col("ts")) + (float_ts.cast("double") - half_ts).cast("bigint")
    float_columns = {name: F.col(name).cast("float") for name in ("price", "volume")}
    return ticks.withColumns({**float_columns, "ts": float_ts, "ts_error_ms": error})


def resolve_event_times(ticks: DataFrame, tolerance_ms: int = 7 * DAY_MS) -> DataFrame:
    """Add `time_source`, `event_time` and `trade_date`, inferring the unit of each timestamp.

    `ts` is tried as milliseconds, then as seconds, and the first result within `tolerance_ms` of
    `received_at` is used. If neither qualifies, the event time falls back to the arrival time.
    """
    source = F.col("time_source")
    units = [
        F.when(is_within_clock_tolerance("ts", "received_at", tolerance_ms, u), u)
        for u in ("millis", "seconds")
    ]
    resolved_time = (
        F.when(source == "millis", event_time("ts"))
        .when(source == "seconds", event_time("ts", "seconds"))
        .otherwise(F.col("received_at"))
    )
    return (
        ticks.withColumn("time_source", F.coalesce(*units, F.lit("arrival")))
        .withColumn("event_time", resolved_time)
        .withColumn("trade_date", utc_date_of("event_time"))
    )
