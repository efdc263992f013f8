"""Read daily statistics from the store's write log, and compute daily highs and lows."""

from collections.abc import Callable, Collection
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.evaluation import with_pushdown_barrier
from tapeline.functions.stat_keys import (
    MISSING_STAT,
    STAT_COLUMNS,
    key_date,
    key_field,
    key_symbol,
    stat_key,
    parse_stat_value,
)
from tapeline.operators.cleaning import all_not_null
from tapeline.operators.joins import broadcast_if_small, lookup_join
from tapeline.operators.ordered import MAX, MIN, OrderedGroups, preceding
from tapeline.schemas import ARRIVAL_ORDER, SYMBOL_DAY

# A scan evaluates prefix filters one by one. Above this limit, dates share shorter prefixes, such as their month.
_MAX_SCAN_PREFIXES = 16


def parse_stat_values(writes: DataFrame) -> DataFrame:
    """Parse the write log's `stat_value` as a double. Non-numeric values become `MISSING_STAT`."""
    return writes.withColumn(
        "stat_value",
        F.coalesce(parse_stat_value(F.col("stat_value")), F.lit(MISSING_STAT)),
    )


def filter_writes_by_field(writes: DataFrame, field: str) -> DataFrame:
    """Return the writes whose key ends with the given field."""
    return writes.filter(F.col("stat_key").endswith(f"-{field}"))


def filter_writes_by_dates(writes: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return the writes whose key starts with one of the given dates.

    Parquet checks a prefix filter against a row group's dictionary as well as its min/max statistics. The scan
    therefore skips older and newer parts of the log, even when outlier keys widen a row group's min/max range.
    """
    key = F.col("stat_key")
    date_prefixes = [day.isoformat().replace("-", "") for day in dates]
    scan_prefixes = set(date_prefixes)
    while len(scan_prefixes) > _MAX_SCAN_PREFIXES:
        scan_prefixes = {prefix[:-1] for prefix in scan_prefixes}
    matches_prefix = reduce(
        or_, [key.startswith(prefix) for prefix in sorted(scan_prefixes)], F.lit(False)
    )
    return writes.filter(
        (key >= min(date_prefixes, default=""))
        & matches_prefix
        & key.substr(1, 8).isin(date_prefixes)
    )


def collect_trade_dates(df: DataFrame) -> list[date]:
    """Collect the distinct non-null trade dates for which statistics are needed."""
    return [day for (day,) in df.select("trade_date").dropna().distinct().collect()]


def current_values(writes: DataFrame) -> DataFrame:
    """Return the most recently written `stat_value` for each `stat_key`, parsed as a double."""
    latest_value = F.max_by("stat_value", "write_seq").alias("stat_value")
    return parse_stat_values(writes.groupBy("stat_key").agg(latest_value))


def parse_stat_keys(df: DataFrame) -> DataFrame:
    """Replace `stat_key` with `trade_date`, `symbol` and `field`, dropping malformed keys that no lookup can match."""
    key = F.col("stat_key")
    valid_df = df.withColumn("trade_date", with_pushdown_barrier(key_date(key))).filter(
        all_not_null("trade_date")
    )
    return valid_df.withColumns(
        {"symbol": key_symbol(key), "field": key_field(key)}
    ).drop("stat_key")


def pivot_field_columns(
    value_col: str, agg_func: Callable[[Column], Column] | None = None
) -> list[Column]:
    """Build `high`, `low` and `previous_close` columns, each taking `value_col` from rows with the matching `field`."""
    columns = {
        name: F.when(F.col("field") == field, F.col(value_col))
        for field, name in STAT_COLUMNS.items()
    }
    return [
        (agg_func(column) if agg_func else column).alias(name)
        for name, column in columns.items()
    ]


def daily_statistics(stat_values: DataFrame) -> DataFrame:
    """Pivot current values to one row per day and symbol. Statistics with no key in the store are null."""
    return (
        parse_stat_keys(stat_values)
        .groupBy("trade_date", "symbol")
        .agg(*pivot_field_columns("stat_value", F.max))
    )


def current_statistics(writes: DataFrame) -> DataFrame:
    """Compute `daily_statistics` from the latest values in a write log."""
    return daily_statistics(current_values(writes))


def stored_closes(writes: DataFrame) -> DataFrame:
    """Return the latest `previous_close` for each day and symbol in a write log."""
    closes = parse_stat_keys(current_values(filter_writes_by_field(writes, "pc")))
    return closes.select(
        "trade_date", "symbol", F.col("stat_value").alias("previous_close")
    )


def positive_closes(writes: DataFrame) -> DataFrame:
    """Return the positive stored closes, for which a percentage change is meaningful."""
    return stored_closes(writes).filter(F.col("previous_close") > 0)


def daily_range(prices: DataFrame) -> DataFrame:
    """Compute `high` and `low` per day and symbol from ticks or message peaks. Supports batch and streaming input."""
    valid_df = prices.filter(all_not_null("trade_date", "symbol", "price"))
    return valid_df.groupBy("trade_date", "symbol").agg(
        F.max("price").alias("high"), F.min("price").alias("low")
    )


def widen_ranges(stored: DataFrame, seen: DataFrame) -> DataFrame:
    """Merge two tables of daily ranges, keeping the highest high and lowest low per day and symbol."""
    combined_df = stored.unionByName(seen)
    return combined_df.groupBy("trade_date", "symbol").agg(
        F.max("high").alias("high"), F.min("low").alias("low")
    )


def unpivot_ranges(ranges: DataFrame) -> DataFrame:
    """Unpivot each daily range into two rows in the store's key-value format."""
    long_df = ranges.unpivot(list(SYMBOL_DAY), ["high", "low"], "field", "stat_value")
    key = stat_key(F.col("trade_date"), F.col("symbol"), F.col("field"))
    return long_df.select(key.alias("stat_key"), "stat_value")


def with_running_range(ticks: DataFrame, price_col: str = "price") -> DataFrame:
    """Add the running `high` and `low` per symbol and day to each distinct tick, as of the end of its message.

    The range is null for ticks without a `trade_date`.
    """
    price = F.when(all_not_null("trade_date"), F.col(price_col))
    return OrderedGroups(
        ticks, SYMBOL_DAY, ["msg_seq"], identity=ARRIVAL_ORDER
    ).running_range(price)


def with_peak_range(ticks: DataFrame, peaks: DataFrame) -> DataFrame:
    """Add the running `high` and `low` of the message peaks for each tick's symbol and day, including its message."""
    # Insert each peak as a row that sorts before the ticks of its message.
    peak_rows = peaks.withColumnRenamed("price", "_peak").withColumn("pos", F.lit(-1))
    combined_df = ticks.unionByName(peak_rows, allowMissingColumns=True)
    return (
        with_running_range(combined_df, "_peak")
        .filter(F.col("_peak").isNull())
        .drop("_peak")
    )


def merge_prior_ranges(ticks: DataFrame, prior_ranges: DataFrame) -> DataFrame:
    """Extend each tick's `high` and `low` with the daily ranges from earlier data."""
    lookup_df = broadcast_if_small(
        prior_ranges.withColumnsRenamed({"high": "_high", "low": "_low"})
    )
    merged_cols = {"high": F.greatest("high", "_high"), "low": F.least("low", "_low")}
    return (
        lookup_join(ticks, lookup_df, SYMBOL_DAY)
        .withColumns(merged_cols)
        .drop("_high", "_low")
    )


def extreme_writes(ticks: DataFrame) -> DataFrame:
    """Return a store write for every tick that sets a new daily high or low, with the value it replaces."""
    price = F.col("price")
    valid_df = ticks.filter(all_not_null("trade_date", "symbol", "price")).select(
        *ARRIVAL_ORDER, *SYMBOL_DAY, "price"
    )
    groups = OrderedGroups(valid_df, SYMBOL_DAY, ARRIVAL_ORDER, identity=ARRIVAL_ORDER)
    ranges_df = groups.annotate(high=preceding(MAX, price), low=preceding(MIN, price))
    is_first = F.col("high").isNull()
    is_new = {
        "high": is_first | (price > F.col("high")),
        "low": is_first | (price < F.col("low")),
    }
    updates = [
        F.when(
            condition,
            F.struct(F.lit(field).alias("field"), F.col(field).alias("replaced_value")),
        )
        for field, condition in is_new.items()
    ]
    writes = ranges_df.filter(is_new["high"] | is_new["low"]).select(
        "*", F.inline(F.array_compact(F.array(*updates)))
    )
    key = stat_key(F.col("trade_date"), F.col("symbol"), F.col("field"))
    return writes.select(
        key.alias("stat_key"),
        *ARRIVAL_ORDER,
        price.alias("stat_value"),
        "replaced_value",
    )
