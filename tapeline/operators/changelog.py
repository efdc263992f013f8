"""The processed topic, a changelog of JSON records keyed by symbol, and the tables derived from it."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.stat_keys import STAT_COLUMNS
from tapeline.functions.strict_json import (
    PLAIN_VALUES,
    READERS,
    as_floor,
    as_text,
    decode_json,
    encode_json,
    object_pattern,
    parse_fast_path,
    variant_struct,
)
from tapeline.functions.times import is_in_date_range, to_millis, utc_date_of
from tapeline.operators.cleaning import all_not_null, with_event_time
from tapeline.operators.enrichment import with_price_change_columns, with_statistics
from tapeline.schemas import ENRICHED_COLUMNS, ENRICHED_TYPES

# Some producers write the timestamp as a float, so accept any number here.
_READERS = {**READERS, "bigint": as_floor}

_FAST_PATH_TRADE_PATTERN = object_pattern(
    {name: PLAIN_VALUES[dtype] for name, dtype in ENRICHED_TYPES.items()}
)


def encode_records(
    df: DataFrame, columns: Sequence[str] = ENRICHED_COLUMNS
) -> DataFrame:
    """Serialize the symbol into `record_key` and `columns` into `payload`, both as JSON objects."""
    return df.withColumns(
        {"record_key": encode_json("symbol"), "payload": encode_json(*columns)}
    )


def decode_payloads(
    records: DataFrame, columns: Sequence[str] = ENRICHED_COLUMNS
) -> DataFrame:
    """Parse `columns` from `payload` and add a `readable` flag. Missing or mistyped fields become null."""

    def extract_fields(document: Column) -> dict[str, Column]:
        values = {
            name: _READERS[ENRICHED_TYPES[name]](document[name]) for name in columns
        }
        return {"readable": document.isNotNull(), **values}

    def extract_fast_path_fields(document: Column) -> dict[str, Column]:
        return {"readable": F.lit(True), **{name: document[name] for name in columns}}

    # Producers that lack the previous close send "Infinity". It is mistyped, but too common to leave to the slow path.
    payload = F.replace(
        "payload",
        F.lit('"change_percentage":"Infinity"'),
        F.lit('"change_percentage":null'),
    )
    schema = ", ".join(f"{name} {ENRICHED_TYPES[name]}" for name in columns)
    fast_path = parse_fast_path(
        payload, _FAST_PATH_TRADE_PATTERN, schema, extract_fast_path_fields
    )
    return decode_json(
        records, "payload", variant_struct(columns), extract_fields, fast_path
    )


def keyed_changes(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the changelog's upserts and deletes, with `symbol` parsed from the key, `columns` and `is_delete`."""
    keyed = decode_json(
        records,
        "record_key",
        variant_struct(["symbol"]),
        lambda key: {"symbol": as_text(key["symbol"])},
    )
    changes = decode_payloads(keyed.filter(all_not_null("symbol")), columns)
    return changes.withColumn("is_delete", F.col("payload").isNull()).filter(
        "readable OR is_delete"
    )


def latest_per_symbol(records: DataFrame) -> DataFrame:
    """Return the last record written for each symbol, regardless of trade time, unless it is a tombstone."""
    value_columns = [name for name in ENRICHED_COLUMNS if name != "symbol"]
    aggs = [
        F.max_by(name, "record_seq").alias(name)
        for name in (*value_columns, "is_delete")
    ]
    latest = (
        keyed_changes(records, value_columns)
        .groupBy("symbol")
        .agg(*aggs, F.max("record_seq").alias("record_seq"))
    )
    return latest.filter(~F.col("is_delete")).drop("is_delete")


def serving_rows(
    records: DataFrame, id_columns: Sequence[str], time_unit: str = "millis"
) -> DataFrame:
    """Return every upsert with a symbol and valid timestamp, adding `event_time` and `trade_date`. Ignore deletes."""
    trades = decode_payloads(records).filter(
        all_not_null("symbol") & is_in_date_range(to_millis("ts", time_unit))
    )
    return with_event_time(trades.select(*id_columns, *ENRICHED_COLUMNS), time_unit)


def restate_trades(records: DataFrame, statistics: DataFrame) -> DataFrame:
    """Restate published trades with the day's final statistics; `changed_stats` counts the statistics that differ."""
    stat_columns = list(STAT_COLUMNS.values())
    published = (
        decode_payloads(records, ["symbol", "price", *stat_columns])
        .filter(all_not_null("symbol", "price"))
        .select(
            "record_seq",
            "symbol",
            "price",
            utc_date_of("appended_at").alias("trade_date"),
            *[F.col(name).alias(f"published_{name}") for name in stat_columns],
        )
        .distinct()
    )
    changed_flags = [
        (~F.col(name).eqNullSafe(F.col(f"published_{name}"))).cast("int")
        for name in stat_columns
    ]
    return with_price_change_columns(with_statistics(published, statistics)).select(
        "record_seq",
        "symbol",
        "price",
        *stat_columns,
        "price_change",
        "change_percentage",
        reduce(add, changed_flags).alias("changed_stats"),
    )
