"""Individual pipeline stages, exposed separately to inspect each transformation on real data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions import prices, stat_keys, times
from tapeline.operators import (
    changelog,
    cleaning,
    dedup,
    enrichment,
    gauges,
    messages,
    quotes,
    sql_access,
    statistics,
)
from tapeline.schemas import ARRIVAL_ORDER, SYMBOL_DAY, TICK_COLUMNS
from tapeline.sources.tables import load_table, write_table
from tapeline.sources.workspace import work_folder


def frame_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed feed frames with their declared schema."""
    return load_table(spark, folder, "feed_frames")


def drop_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out heartbeats. Malformed frames and frames with a null type are kept."""
    frames = messages.decode_messages(frame_scan(spark, folder))
    return frames.filter(~messages.is_heartbeat()).select(
        "msg_seq", "trade_type", "payload"
    )


def valid_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frames that pass validation."""
    frames = messages.validate_frames(frame_scan(spark, folder))
    return frames.filter(F.col("verdict") == messages.ACCEPTED).select(
        "msg_seq", "trade_type", "payload"
    )


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw record into its type and tick array, tolerating malformed payloads."""
    decoded = messages.decode_messages(load_table(spark, folder, "raw_records"))
    return decoded.select("msg_seq", "readable", "trade_type", "trades")


def non_empty_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-empty messages with their tick counts."""
    non_empty = load_table(spark, folder, "trade_messages").filter(messages.has_ticks())
    return non_empty.select(
        "msg_seq", "trade_type", F.size("trades").alias("tick_count")
    )


def lead_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's first symbol, which ingestion attributes the message to."""
    symbol = prices.first_symbol(F.col("trades")).alias("lead_symbol")
    return load_table(spark, folder, "trade_messages").select("msg_seq", symbol)


def message_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum price in each message, across all its symbols."""
    max_price = prices.message_max_price(F.col("trades")).alias("peak")
    return load_table(spark, folder, "trade_messages").select("msg_seq", max_price)


def flatten_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Explode decoded messages into one row per tick, including the arrival order columns."""
    return messages.flatten_ticks(load_table(spark, folder, "trade_messages"))


def tick_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Select the five consumer-facing columns from the flattened ticks."""
    return flatten_ticks(spark, folder).select(*TICK_COLUMNS)


def flat_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Run the flatten-only job in batch mode, converting raw records directly to ticks."""
    return messages.flatten_ticks(decode_messages(spark, folder))


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the flattened ticks to watchlist symbols."""
    return cleaning.filter_by_watchlist(
        flatten_ticks(spark, folder), load_table(spark, folder, "watchlists")
    )


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Drop ticks with a missing symbol, price or volume."""
    return cleaning.drop_incomplete(_ticks(spark, folder))


def default_trade_type(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing trade types with the default."""
    return cleaning.default_trade_type(_ticks(spark, folder))


def narrow_float32(spark: SparkSession, folder: str) -> DataFrame:
    """Downcast numeric tick values to float32 and report the resulting timestamp error."""
    return cleaning.narrow_to_float32(_ticks(spark, folder))


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each tick's epoch milliseconds to a timestamp."""
    return _ticks(spark, folder).select(
        *ARRIVAL_ORDER, "ts", times.event_time("ts").alias("event_time")
    )


def trade_date(spark: SparkSession, folder: str) -> DataFrame:
    """Add the UTC trade date used for each tick's daily statistics."""
    return cleaning.with_trade_date(_ticks(spark, folder))


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest tick per symbol, price and volume, before null handling."""
    return dedup.keep_latest(_ticks(spark, folder))


def dedup_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tick that was the latest for its symbol, price and volume on arrival, before null handling."""
    return dedup.build_upsert_changelog(_ticks(spark, folder))


def daily_high(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the high stored by ingestion: the highest per-message max price by day and first symbol."""
    return _peak_ranges(spark, folder).drop("low")


def daily_low(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the low stored by ingestion: the lowest per-message max price by day and first symbol."""
    return _peak_ranges(spark, folder).drop("high")


def running_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct tick with its symbol's true daily high and low as of its message."""
    ticks = trade_date(spark, folder).filter(cleaning.all_not_null("symbol", "price"))
    return statistics.with_running_range(
        ticks.select(*ARRIVAL_ORDER, *SYMBOL_DAY, "price")
    )


def stat_key(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the store's well-formed keys and rebuild them from their components."""
    parsed_keys = statistics.parse_stat_keys(
        load_table(spark, folder, "stat_writes").select("stat_key").distinct()
    )
    return parsed_keys.withColumn(
        "stat_key",
        stat_keys.stat_key(F.col("trade_date"), F.col("symbol"), F.col("field")),
    )


def stat_value(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each written value into the number a lookup would return."""
    return statistics.parse_stat_values(load_table(spark, folder, "stat_writes")).drop(
        "written_at"
    )


def latest_stat(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest value for each key."""
    return statistics.current_values(load_table(spark, folder, "stat_writes"))


def daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the high, low and previous close per day and symbol, with nulls for missing keys."""
    return statistics.daily_statistics(latest_stat(spark, folder))


def lookup_stat(spark: SparkSession, folder: str, field: str = "high") -> DataFrame:
    """Enrich each tick with the statistic named by `field` for its symbol and day."""
    return enrichment.with_statistic(
        _prices(spark, folder), latest_stat(spark, folder), field, "stat_value"
    )


def lookup_high_low(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each tick with the stored high and low for its symbol and day."""
    return enrichment.with_statistics(
        _prices(spark, folder), daily_stats(spark, folder).drop("previous_close")
    )


def quote_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed quote responses with their declared schema."""
    return load_table(spark, folder, "quote_responses")


def quote_previous_close(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the previous close from each response, defaulting to 0.0."""
    return enrichment.fill_missing(
        quotes.parse_quotes(quote_scan(spark, folder)), "previous_close"
    )


def valid_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the responses that precede the first invalid one in each run."""
    return quotes.valid_quotes(quote_scan(spark, folder), stop_at_first_invalid=True)


def lookup_previous_close(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each tick with the quoted previous close for its symbol and day."""
    return enrichment.with_statistics(
        _prices(spark, folder), quotes.latest_quoted_closes(quote_scan(spark, folder))
    )


def change_percentage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tick's percentage change from the quoted previous close, or null if there is no close."""
    return enrichment.with_price_change_columns(
        lookup_previous_close(spark, folder)
    ).drop("price_change")


def price_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tick's price change from the quoted previous close."""
    return enrichment.with_price_change_columns(
        lookup_previous_close(spark, folder)
    ).drop("change_percentage")


def add_or_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite each published trade's high with the stored value, and add the stored low and previous close."""
    trades = changelog.decode_payloads(
        load_table(spark, folder, "processed_records"), ["symbol", "price", "high"]
    )
    dated = trades.select(
        "record_seq",
        "symbol",
        "price",
        "high",
        times.utc_date_of("appended_at").alias("trade_date"),
    )
    return enrichment.with_statistics(dated, daily_stats(spark, folder))


def output_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich complete ticks with the stored daily statistics and select the ten published columns."""
    ticks = cleaning.drop_incomplete(trade_date(spark, folder))
    return enrichment.select_published_columns(
        enrichment.with_statistics(ticks, daily_stats(spark, folder))
    )


def enriched_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job in batch mode, adding each trade's change from the previous close and running daily range."""
    closes = quotes.latest_quoted_closes(quote_scan(spark, folder))
    return enrichment.enrich_ticks(_ticks(spark, folder), closes).drop("trade_date")


def encode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return the complete ticks with their JSON-encoded key and payload."""
    return changelog.encode_records(drop_incomplete(spark, folder), TICK_COLUMNS)


def price_gauge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest price per symbol, by arrival order."""
    return gauges.symbol_gauges(_ticks(spark, folder)).filter(
        F.col("metric") == "symbol_price"
    )


def volume_gauge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest volume per symbol, by arrival order."""
    return gauges.symbol_gauges(_ticks(spark, folder)).filter(
        F.col("metric") == "symbol_volume"
    )


def serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the date-partitioned serving table from the full processed topic in batch mode."""
    trades = changelog.serving_rows(
        load_table(spark, folder, "processed_records"), ["record_seq"]
    ).distinct()
    return write_table(trades, work_folder(spark, "serving"), "trade", ["trade_date"])


def price_series(spark: SparkSession, folder: str, symbol: str = "ZQVAN") -> DataFrame:
    """Run the chart query for one symbol against the rebuilt serving table."""
    serving_table(spark, folder).createOrReplaceTempView("trade")
    return sql_access.price_series(spark, symbol)


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Count ticks and distinct symbols per day using the registered SQL views."""
    sql_access.register_views(
        _ticks(spark, folder), load_table(spark, folder, "stat_writes")
    )
    return spark.sql(
        "SELECT trade_date, count(*) AS tick_count, count(DISTINCT symbol) AS symbol_count "
        "FROM trade_ticks GROUP BY trade_date"
    )


def sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tick's previous-close key and price changes using the registered SQL functions."""
    sql_access.register_functions(spark)
    return lookup_previous_close(spark, folder).selectExpr(
        *ARRIVAL_ORDER,
        "stat_key(trade_date, symbol, 'pc') AS stat_key",
        "price_change(price, previous_close) AS price_change",
        "change_percentage(price, previous_close) AS change_percentage",
    )


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "ticks").select(*ARRIVAL_ORDER, *TICK_COLUMNS)


def _prices(spark: SparkSession, folder: str) -> DataFrame:
    return trade_date(spark, folder).select(*ARRIVAL_ORDER, *SYMBOL_DAY, "price")


def _peak_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.daily_range(
        messages.message_peaks(
            load_table(spark, folder, "trade_messages"), "received_at"
        )
    )
