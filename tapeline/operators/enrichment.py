"""Enrich ticks with daily statistics and derived price changes."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.prices import change_percentage, price_change
from tapeline.functions.stat_keys import MISSING_STAT, STAT_COLUMNS, stat_key
from tapeline.functions.times import utc_date_of
from tapeline.operators.cleaning import (
    default_trade_type,
    drop_incomplete,
    all_not_null,
    with_trade_date,
)
from tapeline.operators.dedup import keep_latest
from tapeline.operators.joins import broadcast_if_small, lookup_join
from tapeline.operators.messages import message_peaks_from_ticks
from tapeline.operators.ordered import asof_join
from tapeline.operators.statistics import (
    pivot_field_columns,
    parse_stat_values,
    parse_stat_keys,
    with_peak_range,
    with_running_range,
)
from tapeline.schemas import ARRIVAL_ORDER, ENRICHED_COLUMNS, SYMBOL_DAY, TICK_COLUMNS

# Source of a symbol's daily range: all of its ticks, or the peak prices of the messages in which it comes first.
RangeBasis = Literal["tick", "message"]


def with_statistics(
    df: DataFrame, statistics: DataFrame, missing: float | None = MISSING_STAT
) -> DataFrame:
    """Add or replace whichever of `high`, `low` and `previous_close` are present in `statistics`.

    `statistics` has one row per `trade_date` and `symbol`. Unmatched and null values default to `missing`.
    """
    stat_columns = [
        name for name in STAT_COLUMNS.values() if name in statistics.columns
    ]
    joined = lookup_join(
        df.drop(*stat_columns),
        broadcast_if_small(statistics.select(*SYMBOL_DAY, *stat_columns)),
        SYMBOL_DAY,
    )
    return fill_missing(joined, *stat_columns, missing=missing)


def with_statistic(
    df: DataFrame, stat_values: DataFrame, field: str, output_column: str
) -> DataFrame:
    """Look up the store's current value of `field` for each row's date and symbol, and add it as `output_column`."""
    keyed = df.withColumn(
        "stat_key", stat_key(F.col("trade_date"), F.col("symbol"), field)
    )
    joined = lookup_join(
        keyed,
        broadcast_if_small(
            stat_values.select("stat_key", F.col("stat_value").alias(output_column))
        ),
        ["stat_key"],
    )
    return fill_missing(joined.drop("stat_key"), output_column)


def with_statistics_at_arrival(ticks: DataFrame, writes: DataFrame) -> DataFrame:
    """Join each distinct tick to the three stored statistics as of its `received_at`."""
    history = parse_stat_keys(parse_stat_values(writes))
    joined = asof_join(
        ticks.withColumn("trade_date", utc_date_of("received_at")),
        history.select(
            *SYMBOL_DAY, "written_at", "write_seq", *pivot_field_columns("stat_value")
        ),
        SYMBOL_DAY,
        fact_time="received_at",
        fact_identity=ARRIVAL_ORDER,
        history_order=("written_at", "write_seq"),
    )
    return fill_missing(joined, *STAT_COLUMNS.values())


def fill_missing(
    df: DataFrame, *columns: str, missing: float | None = MISSING_STAT
) -> DataFrame:
    """Replace nulls in `columns` with `missing`, the default for a lookup miss."""
    return df.withColumns({name: F.coalesce(name, F.lit(missing)) for name in columns})


def with_price_change_columns(df: DataFrame) -> DataFrame:
    """Add or replace `price_change` and `change_percentage`, both relative to `previous_close`."""
    price = F.col("price")
    previous_close = F.col("previous_close")
    return df.withColumns(
        {
            "price_change": price_change(price, previous_close),
            "change_percentage": change_percentage(price, previous_close),
        }
    )


def select_published_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the ten published columns, followed by `extra_columns`, from ticks already joined to statistics.

    The symbol is the output key, so a null symbol fails the job instead of reaching a consumer.
    """
    symbol = F.coalesce(
        "symbol", F.raise_error(F.lit("A published trade must have a symbol."))
    )
    enriched = with_price_change_columns(default_trade_type(df)).withColumn(
        "symbol", symbol
    )
    return enriched.select(*ENRICHED_COLUMNS, *extra_columns)


def enrich_ticks(
    ticks: DataFrame, closes: DataFrame, basis: RangeBasis = "tick", zone: str = "UTC"
) -> DataFrame:
    """Run the main job in batch mode: keep the latest tick per trade and add its running range and price change.

    The "tick" basis gives the true range, while "message" matches the range maintained by ingestion. Dropped
    ticks still count towards either. The result has the published columns plus `trade_date`, the
    date in `zone`, which is null for a tick without a timestamp.
    """
    dated = with_trade_date(ticks.select(*ARRIVAL_ORDER, *TICK_COLUMNS), zone)
    if basis == "message":
        latest = with_peak_range(
            keep_latest(drop_incomplete(dated)), message_peaks_from_ticks(dated)
        )
    else:
        ticks_with_range = with_running_range(
            dated.filter(all_not_null("symbol", "price"))
        )
        latest = keep_latest(
            drop_incomplete(ticks_with_range), sized_like=drop_incomplete(dated)
        )
    enriched = with_statistics(
        fill_missing(latest, "high", "low"),
        closes.select(*SYMBOL_DAY, "previous_close"),
    )
    return select_published_columns(enriched, "trade_date")
