"""Health metrics for the feed and its topic: data quality, late arrivals, outages, offset gaps and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.strict_json import decode_json, json_type
from tapeline.functions.times import HOUR_MS, MINUTE_MS, arrival_date, interval_number
from tapeline.operators.cleaning import all_not_null, partial_tick_counts
from tapeline.operators.ordered import MAX, OrderedGroups, preceding, running
from tapeline.schemas import ARRIVAL_ORDER, TRADE_KEY

# Fields declared in the message schema, as (location, field name, JSON type).
DECLARED_FIELDS = (
    ("message", "data", "array"),
    ("message", "type", "string"),
    ("tick", "p", "number"),
    ("tick", "s", "string"),
    ("tick", "t", "number"),
    ("tick", "v", "number"),
)


def tick_quality(ticks: DataFrame) -> DataFrame:
    """Count rows, distinct ticks and distinct ticks failing each quality check, per arrival date."""
    violations = {
        "null_symbol": F.col("symbol").isNull(),
        "null_price": F.col("price").isNull(),
        "null_volume": F.col("volume").isNull(),
        "null_type": F.col("trade_type").isNull(),
        "null_ts": F.col("ts").isNull(),
        "incomplete": ~all_not_null(*TRADE_KEY),
        "non_positive": (F.col("price") <= 0) | (F.col("volume") <= 0),
        "ahead_of_clock": F.col("ts") > F.unix_millis("received_at"),
    }
    # Pack the violations into a bitmask to keep rows small in the deduplication shuffle.
    bitmask = sum(
        F.when(cond, 1 << bit).otherwise(0)
        for bit, cond in enumerate(violations.values())
    )
    count = F.col("tick_count")
    return (
        partial_tick_counts(ticks, arrival_date(), bitmask.alias("flags"))
        .groupBy("arrival_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(count).alias("tick_count"),
            *[
                F.sum(count * F.bit_get("flags", F.lit(bit))).alias(name)
                for bit, name in enumerate(violations)
            ],
        )
    )


def with_lateness(ticks: DataFrame) -> DataFrame:
    """Return distinct ticks that have a symbol and timestamp, with their lag behind the symbol's running max `ts`."""
    valid_ticks = ticks.filter(all_not_null("symbol") & (F.col("ts") >= 0)).select(
        *ARRIVAL_ORDER, "symbol", "ts"
    )
    arrivals = OrderedGroups(
        valid_ticks, ["symbol"], ARRIVAL_ORDER, identity=ARRIVAL_ORDER
    ).annotate(newest_ts=running(MAX, F.col("ts")))
    return arrivals.select(
        *valid_ticks.columns, (F.col("newest_ts") - F.col("ts")).alias("lateness_ms")
    )


def tick_lateness(ticks: DataFrame) -> DataFrame:
    """Summarize the count and lateness of out-of-order ticks per symbol."""
    lateness = F.col("lateness_ms")
    return (
        with_lateness(ticks)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("tick_count"),
            F.count_if(lateness > 0).alias("late_ticks"),
            F.count_if(lateness > MINUTE_MS).alias("over_minute"),
            F.count_if(lateness > HOUR_MS).alias("over_hour"),
            F.max(lateness).alias("max_lateness_ms"),
        )
    )


def feed_outages(frames: DataFrame, threshold_ms: int = 10 * MINUTE_MS) -> DataFrame:
    """Find gaps longer than `threshold_ms` between consecutive frames of any type.

    Such a gap cannot fit inside an interval of `threshold_ms`, so only the first and last frame
    of each interval need to be sorted.
    """
    frame = F.struct(F.unix_micros("received_at").alias("micros"), "msg_seq")
    intervals = frames.groupBy(
        interval_number(F.unix_millis("received_at"), threshold_ms).alias("interval")
    ).agg(F.min(frame).alias("first"), F.max(frame).alias("last"))
    gap_micros = F.col("first.micros") - F.col("previous.micros")
    return (
        OrderedGroups(intervals.withColumn("feed", F.lit(0)), ["feed"], ["interval"])
        .annotate(previous=preceding(MAX, F.col("last")))
        .filter(gap_micros > threshold_ms * 1_000)
        .select(
            F.col("previous.msg_seq").alias("last_seq"),
            F.col("first.msg_seq").alias("next_seq"),
            F.timestamp_micros("previous.micros").alias("silent_from"),
            F.timestamp_micros("first.micros").alias("silent_until"),
            interval_number(gap_micros, 1_000).alias("silence_ms"),
        )
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges in each partition of an ingested topic, with the append times on either side."""
    offset = F.col("record_offset")
    previous_offset = F.col("previous.record_offset")
    offsets = records.groupBy("partition_no", "record_offset").agg(
        F.min("appended_at").alias("first_at"), F.max("appended_at").alias("last_at")
    )
    return (
        OrderedGroups(offsets, ["partition_no"], ["record_offset"])
        .annotate(previous=preceding(MAX, F.struct("record_offset", "last_at")))
        .filter(previous_offset + 1 < offset)
        .select(
            "partition_no",
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous_offset - 1).alias("missing_count"),
            F.col("previous.last_at").alias("before_at"),
            F.col("first_at").alias("after_at"),
        )
    )


def schema_drift(frames: DataFrame) -> DataFrame:
    """List every field name and JSON type seen in messages and their ticks, and flag whether the schema declares it."""

    def extract_fields(json_object: Column, location: str) -> Column:
        def describe_field(entry: Column) -> Column:
            dtype = json_type(entry["value"])
            return F.struct(
                F.lit(location).alias("found_in"),
                entry["key"].alias("field_name"),
                dtype.alias("json_type"),
            )

        return F.coalesce(
            F.transform(F.map_entries(json_object), describe_field), F.array()
        )

    def extract_all_fields(message: Column) -> dict[str, Column]:
        ticks = F.try_element_at(message, F.lit("data")).try_cast(
            "array<map<string, variant>>"
        )
        tick_fields = F.flatten(
            F.transform(ticks, lambda tick: extract_fields(tick, "tick"))
        )
        return {
            "fields": F.concat(
                extract_fields(message, "message"), F.coalesce(tick_fields, F.array())
            )
        }

    group_cols = ("found_in", "field_name", "json_type")
    return (
        decode_json(frames, "payload", "map<string, variant>", extract_all_fields)
        .select("msg_seq", F.inline("fields"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("occurrences"),
            F.min("msg_seq").alias("first_seq"),
            F.max("msg_seq").alias("last_seq"),
        )
        .withColumn(
            "declared",
            F.array(*group_cols).isin(
                [F.lit(list(field)) for field in DECLARED_FIELDS]
            ),
        )
    )


def silent_subscriptions(ticks: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Find watchlist symbols with no ticks in the feed, and count the watchlists that contain each.

    `likely_symbol` is the most frequent feed symbol that differs only in case or leading/trailing spaces, if any.
    """
    tick_counts = (
        ticks.filter(all_not_null("symbol"))
        .groupBy("symbol")
        .agg(F.count("*").alias("row_count"))
    )
    watchlist_counts = watchlists.groupBy("symbol").agg(
        F.count_distinct("list_id").alias("list_count")
    )
    window = Window.partitionBy(F.upper(F.trim("symbol")))
    most_frequent = F.min(
        F.when(all_not_null("row_count"), F.struct(-F.col("row_count"), "symbol"))
    ).over(window)
    return (
        watchlist_counts.join(tick_counts, "symbol", "full")
        .withColumn("likely_symbol", most_frequent["symbol"])
        .filter(F.col("row_count").isNull())
        .drop("row_count")
    )
