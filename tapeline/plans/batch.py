"""Batch queries over archived ticks, topics and statistics: cleaning, backfills, merges and repairs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapeline.jobs import exports
from tapeline.jobs.late_ticks import CorrectedStatisticsStore
from tapeline.jobs.snapshots import DailySnapshots
from tapeline.operators import (
    changelog,
    cleaning,
    dedup,
    enrichment,
    quotes,
    statistics,
)
from tapeline.schemas import ARRIVAL_ORDER, TICK_COLUMNS
from tapeline.sources.tables import load_table
from tapeline.sources.workspace import work_folder


def backfill_enriched_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and store the enriched trades, with each symbol's true running range and its quoted close."""
    ticks = load_table(spark, folder, "ticks")
    responses = load_table(spark, folder, "quote_responses")
    return exports.backfill_trades(
        ticks, responses, work_folder(spark, "backfill")
    ).drop("trade_date")


def backfill_from_message_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill enriched trades using ingest's message-peak ranges, for comparison with the live job's output."""
    ticks = load_table(spark, folder, "ticks")
    responses = load_table(spark, folder, "quote_responses")
    return exports.backfill_trades(
        ticks, responses, work_folder(spark, "backfill"), "message"
    ).drop("trade_date")


def screen_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return each frame's validation result, with a summary if accepted. Invalid frames are quarantined."""
    return exports.quarantine_frames(
        load_table(spark, folder, "feed_frames"), work_folder(spark, "screening")
    )


def archive_raw_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the raw topic and read it back as typed, nested messages."""
    return exports.archive_messages(
        load_table(spark, folder, "raw_records"), work_folder(spark, "archive")
    )


def publish_upsert_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every record that keep-latest deduplication emits when history is replayed tick by tick."""
    return exports.publish_changelog(
        load_table(spark, folder, "ticks"), work_folder(spark, "changelog")
    )


def upsert_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the processed changelog to the last row written per symbol."""
    return changelog.latest_per_symbol(load_table(spark, folder, "processed_records"))


def merge_daily_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return every end-of-day snapshot of the latest-per-symbol table, with that day's changes."""
    snapshots = DailySnapshots(spark, work_folder(spark, "snapshots"))
    snapshots.merge(load_table(spark, folder, "processed_records"))
    return snapshots.read()


def merge_late_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily statistics from on-time ticks, then correct them with late-arriving ticks."""
    ticks = load_table(spark, folder, "ticks")
    store = CorrectedStatisticsStore(spark, work_folder(spark, "late_ticks"))
    store.close_days(ticks, through_day=date.max)
    store.merge_late(ticks)
    return store.read()


def clean_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Drop incomplete ticks and keep the latest tick per symbol, price and volume."""
    return cleaning.default_trade_type(
        dedup.keep_latest(_complete_ticks(spark, folder))
    )


def dedup_at_float32(spark: SparkSession, folder: str) -> DataFrame:
    """Run keep-latest deduplication with all numbers cast to float32, and report the timestamp precision lost."""
    return dedup.keep_latest(
        cleaning.narrow_to_float32(_complete_ticks(spark, folder).drop("trade_type"))
    )


def distinct_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate trades while preserving separate trades with the same price and volume."""
    return cleaning.default_trade_type(
        dedup.distinct_trades(_complete_ticks(spark, folder))
    )


def watchlist_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticks for symbols on any watchlist."""
    ticks = load_table(spark, folder, "ticks").select(*ARRIVAL_ORDER, *TICK_COLUMNS)
    return cleaning.filter_by_watchlist(ticks, load_table(spark, folder, "watchlists"))


def normalize_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each tick's event time and date, whether its timestamp is in milliseconds, in seconds or missing."""
    ticks = cleaning.distinct_ticks(
        load_table(spark, folder, "ticks"), "symbol", "ts", "received_at"
    )
    return cleaning.resolve_event_times(ticks).drop("received_at")


def daily_stats_table(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the statistics write log as a typed table with one row per day and symbol."""
    return exports.store_daily_statistics(
        load_table(spark, folder, "stat_writes"), work_folder(spark, "daily_stats")
    )


def extreme_write_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return a statistics store write for every new daily high and low."""
    return statistics.extreme_writes(
        cleaning.with_trade_date(load_table(spark, folder, "ticks"))
    )


def lookup_stats_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each tick with the stored high, low and previous close as of its arrival time."""
    ticks = load_table(spark, folder, "ticks").select(
        *ARRIVAL_ORDER, "symbol", "price", "received_at"
    )
    enriched_df = enrichment.with_statistics_at_arrival(
        ticks, load_table(spark, folder, "stat_writes")
    )
    return enriched_df.drop("received_at", "trade_date")


def restate_published_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Restate published trades with their day's final statistics and recomputed price changes."""
    final_stats = statistics.current_statistics(
        load_table(spark, folder, "stat_writes")
    )
    return changelog.restate_trades(
        load_table(spark, folder, "processed_records"), final_stats
    )


def fill_previous_close(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill the previous close from the last valid quote, for every watchlist symbol and quote day."""
    return quotes.forward_fill_closes(
        load_table(spark, folder, "quote_responses"),
        load_table(spark, folder, "watchlists"),
    )


def _complete_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_incomplete(load_table(spark, folder, "ticks")).select(
        *ARRIVAL_ORDER, *TICK_COLUMNS
    )
