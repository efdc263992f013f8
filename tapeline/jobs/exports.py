"""Batch jobs that each rebuild a table under an output directory and return the written data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.analytics.bars import rollup_bars
from tapeline.functions.prices import first_symbol, message_max_price
from tapeline.functions.stat_keys import STAT_COLUMNS
from tapeline.functions.times import arrival_date
from tapeline.operators.changelog import encode_records
from tapeline.operators.cleaning import (
    default_trade_type,
    drop_incomplete,
    convert_to_millis,
)
from tapeline.operators.dedup import build_upsert_changelog
from tapeline.operators.enrichment import RangeBasis, enrich_ticks, fill_missing
from tapeline.operators.messages import ACCEPTED, PING, decode_messages, validate_frames
from tapeline.operators.quotes import latest_quoted_closes
from tapeline.operators.statistics import current_statistics
from tapeline.schemas import ARRIVAL_ORDER, TICK_COLUMNS
from tapeline.sources.tables import write_table


def backfill_trades(
    ticks: DataFrame,
    responses: DataFrame,
    output_dir: str,
    basis: RangeBasis = "tick",
    time_unit: str = "millis",
) -> DataFrame:
    """Rebuild `enriched_trades` from archived ticks and quotes, partitioned by trade date (including null dates)."""
    trades = enrich_ticks(
        convert_to_millis(ticks, time_unit), latest_quoted_closes(responses), basis
    )
    return write_table(trades, output_dir, "enriched_trades", ["trade_date"])


def archive_messages(records: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate and decode the raw topic into `messages`, partitioned by arrival date.

    The output has a typed, nested schema that includes trade conditions.
    """
    deduplicated = records.select(
        "msg_seq", arrival_date("appended_at"), "payload"
    ).distinct()
    messages = decode_messages(deduplicated, keep_conditions=True).drop(
        "payload", "has_type"
    )
    return write_table(messages, output_dir, "messages", ["arrival_date"])


def quarantine_frames(frames: DataFrame, output_dir: str) -> DataFrame:
    """Write each frame's validation result to `verdicts` and the payloads of invalid frames to `quarantine`.

    Accepted frames are summarised by tick count, first symbol and maximum price.
    """
    trades = F.col("trades")
    verdict = F.col("verdict")
    is_invalid = ~verdict.isin(ACCEPTED, PING)
    summary = {
        "tick_count": F.size(trades),
        "lead_symbol": first_symbol(trades),
        "peak": message_max_price(trades),
    }
    validated = validate_frames(frames).select(
        "msg_seq",
        verdict,
        *[
            F.when(verdict == ACCEPTED, value).alias(name)
            for name, value in summary.items()
        ],
        "received_at",
        F.when(is_invalid, F.col("payload")).alias("payload"),
    )
    verdicts = write_table(validated, output_dir, "verdicts")
    write_table(
        verdicts.filter(is_invalid).select(
            "msg_seq", "received_at", verdict, "payload"
        ),
        output_dir,
        "quarantine",
    )
    return verdicts.drop("received_at", "payload")


def publish_changelog(ticks: DataFrame, output_dir: str) -> DataFrame:
    """Replay history into `changelog`, with one keyed JSON record per tick that inserted or updated its key.

    The output is range-partitioned and sorted by symbol and arrival order, so a high-volume symbol
    spans consecutive files instead of skewing a single task.
    """
    changelog = build_upsert_changelog(
        drop_incomplete(ticks).select(*ARRIVAL_ORDER, *TICK_COLUMNS)
    )
    partitioned = default_trade_type(changelog).repartitionByRange(
        "symbol", *ARRIVAL_ORDER
    )
    records = encode_records(
        partitioned.sortWithinPartitions("symbol", *ARRIVAL_ORDER), TICK_COLUMNS
    )
    return write_table(records, output_dir, "changelog")


def store_daily_statistics(write_log: DataFrame, output_dir: str) -> DataFrame:
    """Convert the key-value write log into the typed `daily_statistics` table, partitioned by trade date."""
    daily_stats = fill_missing(
        current_statistics(write_log), *STAT_COLUMNS.values()
    ).filter(F.col("symbol") != "")
    return write_table(daily_stats, output_dir, "daily_statistics", ["trade_date"])


def store_bars(ticks: DataFrame, output_dir: str) -> DataFrame:
    """Write one-minute, five-minute and hourly OHLC bars to `bars`, partitioned by bar width and trade date."""
    return write_table(
        rollup_bars(ticks), output_dir, "bars", ["width_seconds", "trade_date"]
    )
