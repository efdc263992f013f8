"""Decode, validate and flatten raw feed messages into ticks. Supports both batch and streaming."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.prices import first_symbol, message_max_price
from tapeline.functions.strict_json import (
    PLAIN_VALUES,
    READERS,
    array_pattern,
    as_text,
    decode_json,
    object_pattern,
    parse_fast_path,
)
from tapeline.functions.times import utc_date_of
from tapeline.operators.cleaning import all_not_null

HEARTBEAT_TYPE = "ping"

# Frame validation results.
NOT_OBJECT = "not_object"
NO_TYPE = "no_type"
PING = "ping"
NO_DATA = "no_data"
ACCEPTED = "accepted"

# Wire-format tick fields that follow the condition codes `c`: price, symbol, timestamp and volume.
_TICK_TYPES = {"p": "double", "s": "string", "t": "bigint", "v": "double"}
TICK_MEMBERS = tuple(_TICK_TYPES)
PEAK_MEMBERS = ("p", "s")

# The fast path matches the format of nearly every feed message.
_FAST_PATH_TICK_PATTERN = object_pattern(
    {
        "c": array_pattern(PLAIN_VALUES["string"]),
        **{name: PLAIN_VALUES[dtype] for name, dtype in _TICK_TYPES.items()},
    }
)
_FAST_PATH_MESSAGE_PATTERN = object_pattern(
    {"data": array_pattern(_FAST_PATH_TICK_PATTERN), "type": PLAIN_VALUES["string"]}
)


def decode_messages(
    records: DataFrame,
    keep_conditions: bool = False,
    members: Collection[str] = TICK_MEMBERS,
) -> DataFrame:
    """Decode `payload` permissively: malformed input never fails the job, and values of the wrong type become null.

    Adds `readable` (the payload is a JSON object), `has_type` (it has a type key, even if null),
    `trade_type` and the array `trades`, in which non-object elements are null.
    Only the tick fields listed in `members` are converted.
    """
    field_types = {
        name: dtype for name, dtype in _TICK_TYPES.items() if name in members
    }

    def build_message_schema(leaf_type: str | None = None) -> str:
        conditions = [f"c: array<{leaf_type or 'string'}>"] if keep_conditions else []
        fields = ", ".join(
            [
                *conditions,
                *[
                    f"{name}: {leaf_type or dtype}"
                    for name, dtype in field_types.items()
                ],
            ]
        )
        return f"struct<type: {leaf_type or 'string'}, data: array<struct<{fields}>>>"

    def parse_tick(element: Column) -> Column:
        conditions = (
            [F.transform(element["c"], as_text).alias("c")] if keep_conditions else []
        )
        values = [
            READERS[dtype](element[name]).alias(name)
            for name, dtype in field_types.items()
        ]
        return F.when(element.isNotNull(), F.struct(*conditions, *values))

    def extract_fallback_fields(document: Column) -> dict[str, Column]:
        flags = {
            "readable": document.isNotNull(),
            "has_type": document["type"].isNotNull(),
        }
        return {
            **flags,
            "trade_type": as_text(document["type"]),
            "trades": F.transform(document["data"], parse_tick),
        }

    def extract_fast_path_fields(document: Column) -> dict[str, Column]:
        flags = {"readable": F.lit(True), "has_type": F.lit(True)}
        return {**flags, "trade_type": document["type"], "trades": document["data"]}

    fast_path = parse_fast_path(
        F.col("payload"),
        _FAST_PATH_MESSAGE_PATTERN,
        build_message_schema(),
        extract_fast_path_fields,
    )
    return decode_json(
        records,
        "payload",
        build_message_schema("variant"),
        extract_fallback_fields,
        fast_path,
    )


def is_heartbeat() -> Column:
    """Check whether a decoded message is a ping. False if the type is null."""
    return F.col("trade_type").eqNullSafe(HEARTBEAT_TYPE)


def has_ticks() -> Column:
    """Check whether a decoded message's `trades` array is non-null and non-empty."""
    return F.coalesce(F.size("trades") > 0, F.lit(False))


def validate_frames(
    frames: DataFrame, members: Collection[str] = TICK_MEMBERS
) -> DataFrame:
    """Decode frames and add a `verdict`: the first applicable rejection reason, or "accepted"."""
    verdict = (
        F.when(~F.col("readable"), NOT_OBJECT)
        .when(~F.col("has_type"), NO_TYPE)
        .when(is_heartbeat(), PING)
        .when(~has_ticks(), NO_DATA)
        .otherwise(ACCEPTED)
    )
    return decode_messages(frames, members=members).withColumn("verdict", verdict)


def flatten_ticks(messages: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode `trades` into one row per tick, with `msg_seq`, the array index `pos` and `extra_columns`."""
    projected = messages.select("msg_seq", "trade_type", "trades", *extra_columns)
    tick = F.col("tick")
    return projected.select("*", F.posexplode("trades").alias("pos", "tick")).select(
        "msg_seq",
        "pos",
        tick["s"].alias("symbol"),
        tick["p"].alias("price"),
        tick["v"].alias("volume"),
        "trade_type",
        tick["t"].alias("ts"),
        *projected.columns[3:],
    )


def condense_to_peaks(messages: DataFrame) -> DataFrame:
    """Reduce `trades` to one element with the same `message_peaks` result, making the messages cheap to cache."""
    trades = F.col("trades")
    peak = F.struct(
        message_max_price(trades).alias("p"), first_symbol(trades).alias("s")
    )
    return messages.withColumn("trades", F.array(peak))


def message_peaks(messages: DataFrame, timestamp_column: str) -> DataFrame:
    """Return each message's highest `price`, attributed to its first `symbol` to match ingestion.

    `trade_date` is the UTC date of `timestamp_column`.
    """
    trades = F.col("trades")
    peaks = messages.select(
        "msg_seq",
        utc_date_of(timestamp_column).alias("trade_date"),
        first_symbol(trades).alias("symbol"),
        message_max_price(trades).alias("price"),
    )
    return peaks.filter(all_not_null("symbol", "price"))


def message_peaks_from_ticks(ticks: DataFrame) -> DataFrame:
    """Compute `message_peaks` from flattened ticks, using the `trade_date` of each message's first tick."""
    first_tick_columns = [
        F.max(F.when(F.col("pos") == 0, F.col(name))).alias(name)
        for name in ("trade_date", "symbol")
    ]
    peaks = ticks.groupBy("msg_seq").agg(
        *first_tick_columns, F.max("price").alias("price")
    )
    return peaks.filter(all_not_null("symbol", "price"))
