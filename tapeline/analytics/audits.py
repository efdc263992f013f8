"""Data quality audits that measure errors from the main job's simplified deduplication, statistics and lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.analytics.market import daily_closes
from tapeline.functions.prices import change_percentage, is_positive, message_max_price
from tapeline.functions.stat_keys import MISSING_STAT, STAT_COLUMNS, parse_stat_value
from tapeline.functions.times import arrival_date, utc_date_of
from tapeline.operators.changelog import decode_payloads
from tapeline.operators.cleaning import (
    drop_incomplete,
    all_not_null,
    partial_tick_counts,
)
from tapeline.operators.dedup import keep_latest
from tapeline.operators.joins import broadcast_if_small, lookup_join
from tapeline.operators.messages import flatten_ticks
from tapeline.operators.ordered import (
    MAX,
    MIN,
    OrderedGroups,
    overall,
    preceding,
    running,
)
from tapeline.operators.quotes import latest_quoted_closes, parse_quotes
from tapeline.operators.statistics import pivot_field_columns, parse_stat_keys
from tapeline.schemas import ARRIVAL_ORDER, SYMBOL_DAY, TRADE_KEY, TRADE_ORDER


def dedup_loss(ticks: DataFrame) -> DataFrame:
    """Compare each symbol's actual trade count and volume with what keep-latest deduplication retains."""
    volume = F.col("volume")
    trade_count = F.col("trades")
    return (
        ticks.filter(all_not_null("symbol", "price") & is_positive(volume))
        .select(*TRADE_KEY, "ts")
        .distinct()
        .groupBy(*TRADE_KEY)
        .agg(F.count("*").alias("trades"))
        .groupBy("symbol")
        .agg(
            F.sum(trade_count).alias("trade_count"),
            F.count("*").alias("kept_count"),
            F.sum(volume * trade_count).alias("trade_volume"),
            F.sum(volume).alias("kept_volume"),
            (F.sum(trade_count - 1) / F.sum(trade_count)).alias("lost_share"),
        )
    )


def board_staleness(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest deduplicated trade by event time, the last one written, and the lag between them."""
    deduped_ticks = keep_latest(drop_incomplete(ticks).filter(F.col("ts") >= 0))
    last_trades = deduped_ticks.groupBy("symbol").agg(
        F.max(F.struct(*TRADE_ORDER, "price", "volume")).alias("latest"),
        F.max(F.struct(*ARRIVAL_ORDER, "price", "ts")).alias("written"),
    )
    return last_trades.select(
        "symbol",
        "latest.price",
        "latest.volume",
        "latest.ts",
        F.col("written.price").alias("written_price"),
        F.col("written.ts").alias("written_ts"),
        (F.col("latest.ts") - F.col("written.ts")).alias("stale_ms"),
    )


def range_basis_audit(messages: DataFrame) -> DataFrame:
    """Compare actual daily highs and lows with those from attributing a message's max price to its first symbol."""
    ticks = flatten_ticks(
        messages, arrival_date(), message_max_price(F.col("trades")).alias("peak")
    )
    attributed_price = F.when(F.col("pos") == 0, F.col("peak"))
    ranges_match = (F.col("tick_high") == F.col("message_high")) & (
        F.col("tick_low") == F.col("message_low")
    )
    return (
        ticks.filter(
            all_not_null("symbol") & F.coalesce("price", attributed_price).isNotNull()
        )
        .groupBy("arrival_date", "symbol")
        .agg(
            F.max("price").alias("tick_high"),
            F.min("price").alias("tick_low"),
            F.max(attributed_price).alias("message_high"),
            F.min(attributed_price).alias("message_low"),
        )
        .withColumn("agrees", F.coalesce(ranges_match, F.lit(False)))
    )


def lookup_misses(ticks: DataFrame, writes: DataFrame) -> DataFrame:
    """Count lookups made before the key's first write, per day, symbol and statistic. Omit groups with no misses."""
    first_writes = (
        parse_stat_keys(
            writes.groupBy("stat_key").agg(F.min("written_at").alias("written_at"))
        )
        .groupBy(*SYMBOL_DAY)
        .agg(*pivot_field_columns("written_at", F.min))
    )
    lookups = partial_tick_counts(drop_incomplete(ticks), "symbol", "received_at")
    lookup_metrics = [
        F.struct(
            F.lit(field).alias("stat_name"),
            F.sum("tick_count").alias("lookups"),
            F.sum(
                F.when(F.col(name) <= F.col("received_at"), 0).otherwise(
                    F.col("tick_count")
                )
            ).alias("misses"),
            F.min(name).alias("first_written_at"),
        )
        for field, name in STAT_COLUMNS.items()
    ]
    return (
        lookup_join(
            lookups.withColumn("trade_date", utc_date_of("received_at")),
            broadcast_if_small(first_writes),
            SYMBOL_DAY,
        )
        .groupBy(*SYMBOL_DAY)
        .agg(F.array(*lookup_metrics).alias("outcomes"))
        .select(
            F.col("trade_date").alias("arrival_date"), "symbol", F.inline("outcomes")
        )
        .filter(F.col("misses") > 0)
    )


def lost_updates(writes: DataFrame) -> DataFrame:
    """Find writes that lowered a high or raised a low, and flag whether a later write restored the extreme."""
    key = F.col("stat_key")
    # Negate lows so that a single max aggregation handles both highs and lows.
    sign = F.when(key.endswith("-high"), 1.0).when(key.endswith("-low"), -1.0)
    signed_value = F.col("merit")
    previous_max = F.col("best_before")
    signed_writes = writes.select(
        "write_seq", key, (parse_stat_value(F.col("stat_value")) * sign).alias("merit")
    )
    history = OrderedGroups(
        signed_writes.filter(sign.isNotNull()), ["stat_key"], ["write_seq"]
    ).annotate(
        best_before=preceding(MAX, signed_value),
        best_ever=overall(MAX, F.struct(signed_value, "write_seq")),
    )
    # A later write reaches the previous max if and only if the key's overall max is written later.
    return history.filter(signed_value < previous_max).select(
        "write_seq",
        key,
        (signed_value * sign).alias("written_value"),
        (previous_max * sign).alias("best_before"),
        (F.col("best_ever.write_seq") > F.col("write_seq")).alias("repaired"),
    )


def reconcile_closes(
    responses: DataFrame, ticks: DataFrame, tolerance_percent: float = 0.5
) -> DataFrame:
    """Reconcile each quoted previous close with the feed's last price before that day."""
    quotes = latest_quoted_closes(responses).select(
        *SYMBOL_DAY, F.col("previous_close").alias("quoted_close")
    )
    feed_closes = daily_closes(ticks).select(
        *SYMBOL_DAY, F.struct("trade_date", "close_price").alias("feed")
    )
    symbol_window = Window.partitionBy("symbol").orderBy(F.unix_date("trade_date"))
    gap = change_percentage(F.col("quoted_close"), F.col("feed.close_price"))
    status = (
        F.when(gap.isNull(), "no_ticks")
        .when(F.abs(gap) <= tolerance_percent, "match")
        .otherwise("mismatch")
    )
    return (
        quotes.unionByName(feed_closes, allowMissingColumns=True)
        .withColumn(
            "feed",
            F.max("feed").over(
                symbol_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(all_not_null("quoted_close"))
        .select(
            "trade_date",
            "symbol",
            "quoted_close",
            F.col("feed.close_price").alias("feed_close"),
            F.col("feed.trade_date").alias("feed_date"),
            gap.alias("gap_percentage"),
            status.alias("verdict"),
        )
    )


def published_trade_audit(records: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Count published trades with missing statistics or inconsistent values, per day.

    To allow for rounding, a price change is flagged only if its error exceeds `tolerance` relative to the price.
    """
    price, high, low, close = (
        F.col(name) for name in ("price", "high", "low", "previous_close")
    )
    has_range = (high != MISSING_STAT) & (low != MISSING_STAT)
    violations = {
        "no_range": ~has_range.eqNullSafe(True),
        "no_close": ~(close != MISSING_STAT).eqNullSafe(True),
        "outside_range": has_range & ~price.between(low, high),
        "wrong_change": F.abs(F.col("price_change") - (price - close))
        > tolerance * F.abs(price),
    }
    return (
        decode_payloads(
            records, ["price", "high", "low", "previous_close", "price_change"]
        )
        .filter(all_not_null("price"))
        .select(
            "record_seq",
            arrival_date("appended_at"),
            *[cond.alias(name) for name, cond in violations.items()]
        )
        .distinct()
        .groupBy("arrival_date")
        .agg(
            F.count("*").alias("trade_count"),
            *[F.count_if(name).alias(name) for name in violations]
        )
    )


def broken_quote_runs(responses: DataFrame) -> DataFrame:
    """Return the invalid response that aborted each failed run, with valid quote counts before and after it."""
    is_valid = all_not_null("previous_close")
    first_failure = F.col("stop")
    invalid_response = F.when(
        ~is_valid, F.struct("request_seq", "symbol", "http_status")
    )
    return (
        OrderedGroups(parse_quotes(responses), ["run_id"], ["request_seq"])
        .annotate(stop=running(MIN, invalid_response))
        .groupBy("run_id")
        .agg(
            F.min(first_failure).alias("stop"),
            F.count_if(first_failure.isNull()).alias("stored_quotes"),
            F.count_if(is_valid & first_failure.isNotNull()).alias("lost_quotes"),
        )
        .filter(first_failure.isNotNull())
        .select("run_id", "stop.*", "stored_quotes", "lost_quotes")
    )
