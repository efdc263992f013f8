"""Reports on the health of the feed, the topics and the statistics store."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.analytics import audits, consumers, feed_health, sketches
from tapeline.operators.gauges import with_exposition_lines, symbol_gauges
from tapeline.sources.tables import load_table


def tick_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count redelivered ticks, missing fields and invalid values per day."""
    return feed_health.tick_quality(load_table(spark, folder, "ticks"))


def late_tick_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far out of order each symbol's ticks arrive, to help choose watermark delays."""
    return feed_health.tick_lateness(load_table(spark, folder, "ticks"))


def consumer_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the hourly lag of each consumer group's committed offset on each partition of the raw topic."""
    commits = load_table(spark, folder, "consumer_commits")
    records = load_table(spark, folder, "raw_records")
    return consumers.consumer_lag(commits, records)


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than ten minutes with no feed frames, including heartbeats."""
    return feed_health.feed_outages(load_table(spark, folder, "feed_frames"))


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the offset ranges missing from the landed raw topic, so that they can be replayed."""
    return feed_health.offset_gaps(load_table(spark, folder, "raw_records"))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and JSON types observed in the feed, and which of them the schema discards."""
    return feed_health.schema_drift(load_table(spark, folder, "feed_frames"))


def dedup_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the count and volume of distinct trades lost to keep-latest deduplication, per symbol."""
    return audits.dedup_loss(load_table(spark, folder, "ticks"))


def snapshot_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each symbol's latest trade by event time with the last one written, to find stale price board rows."""
    return audits.board_staleness(load_table(spark, folder, "ticks"))


def high_low_basis_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare true daily highs and lows with those that the ingest job derives from message peaks."""
    return audits.range_basis_audit(load_table(spark, folder, "trade_messages"))


def lookup_miss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report statistic lookups that defaulted to zero because the key was written too late or never written."""
    return audits.lookup_misses(
        load_table(spark, folder, "ticks"), load_table(spark, folder, "stat_writes")
    )


def stat_write_races(spark: SparkSession, folder: str) -> DataFrame:
    """Find lost updates in the statistics store: writes that lowered a high or raised a low."""
    return audits.lost_updates(load_table(spark, folder, "stat_writes"))


def reconcile_previous_close(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each quoted previous close with the feed's last price before that day."""
    responses = load_table(spark, folder, "quote_responses")
    return audits.reconcile_closes(responses, load_table(spark, folder, "ticks"))


def approx_feed_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly percentiles of the latency between a trade's event time and its arrival."""
    return sketches.feed_latency(load_table(spark, folder, "ticks"))


def approx_dedup_state_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate, for each day, the number of keys in the deduplication state, which never expires."""
    return sketches.dedup_state_growth(load_table(spark, folder, "ticks"))


def approx_heavy_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters, the symbols with about 1% or more of each day's traffic, using bounded memory."""
    return sketches.heavy_symbols(load_table(spark, folder, "ticks"))


def published_trade_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count published trades per day with missing statistics, an out-of-range price or an incorrect price change."""
    return audits.published_trade_audit(load_table(spark, folder, "processed_records"))


def broken_quote_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Report the quote runs aborted by a bad response, with the number of valid quotes lost in each."""
    return audits.broken_quote_runs(load_table(spark, folder, "quote_responses"))


def silent_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Find watchlist symbols with no ticks, and suggest a matching traded symbol for likely misspellings."""
    return feed_health.silent_subscriptions(
        load_table(spark, folder, "ticks"), load_table(spark, folder, "watchlists")
    )


def gauge_exposition(spark: SparkSession, folder: str) -> DataFrame:
    """Format each symbol's last price and volume as exposition lines for a metrics collector."""
    return with_exposition_lines(symbol_gauges(load_table(spark, folder, "ticks")))
