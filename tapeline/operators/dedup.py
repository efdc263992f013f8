"""Keep-latest deduplication, as a snapshot and as a changelog.

For each key, the tick with the greatest `ts` is kept. A null `ts` ranks lowest, and ties are broken
by earliest arrival.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.ordered import MAX, OrderedGroups, overall, preceding
from tapeline.operators.reduction import reduce_by_key
from tapeline.schemas import ARRIVAL_ORDER, TICK_COLUMNS, TRADE_KEY


def keep_latest(
    ticks: DataFrame,
    key: Sequence[str] = TRADE_KEY,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Return the latest tick per key. Tasks are sized by sampling `ticks`, or the cheaper `sized_like` if given."""
    return reduce_by_key(ticks, key, _latest_per_key, sized_like)


def _latest_per_key(ticks: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key. Unless the ticks are already partitioned by key, Spark also deduplicates map-side."""
    window = Window.partitionBy(*key).orderBy(F.desc_nulls_last("ts"), *ARRIVAL_ORDER)
    return (
        ticks.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def build_upsert_changelog(
    ticks: DataFrame, key: Sequence[str] = TRADE_KEY
) -> DataFrame:
    """Return every tick that was the latest for its key on arrival. `is_update` is false for a key's first tick."""
    groups = OrderedGroups(ticks, key, ARRIVAL_ORDER, identity=ARRIVAL_ORDER)
    annotated = groups.annotate(
        _earlier=preceding(MAX, F.col("msg_seq")), _best_ts=preceding(MAX, F.col("ts"))
    )
    is_update = F.col("_earlier").isNotNull()
    upserts = annotated.filter(~is_update | is_newer(F.col("ts"), F.col("_best_ts")))
    return upserts.select(*ticks.columns, is_update.alias("is_update"))


def is_newer(ts: Column, latest_ts: Column) -> Column:
    """Check whether `ts` is later than `latest_ts`. Null is older than any timestamp, and two nulls are equal."""
    return F.coalesce(ts > latest_ts, ts.isNotNull())


def recency_sort_key() -> Column:
    """Build a sort key that is greatest for the tick to keep: latest `ts`, then earliest arrival."""
    return F.struct("ts", *[F.bitwise_not(name).alias(name) for name in ARRIVAL_ORDER])


def build_incremental_changelog(
    df: DataFrame, key: Sequence[str] = TRADE_KEY
) -> DataFrame:
    """Build the upsert changelog on top of prior state. `is_replaced` flags upserts superseded within this batch.

    Besides the new ticks, `df` has one state row per known key, with only the key and its greatest `recency_sort_key` as `best`.
    """
    # State rows have a null arrival order and sort before their key's ticks, so one sort is enough and no join is needed.
    groups = OrderedGroups(df, key, ARRIVAL_ORDER, identity=ARRIVAL_ORDER)
    annotated = groups.annotate(
        _to_beat=preceding(MAX, F.coalesce("best", recency_sort_key())),
        _last_ts=overall(MAX, F.col("ts")),
    )
    previous_max = F.col("_to_beat")
    upserts = annotated.filter(
        F.col("best").isNull()
        & (previous_max.isNull() | (recency_sort_key() > previous_max))
    )
    flags = {
        "is_update": previous_max.isNotNull(),
        "is_replaced": is_newer(F.col("_last_ts"), F.col("ts")),
    }
    return upserts.withColumns(flags).drop("best", "_to_beat", "_last_ts")


def distinct_trades(ticks: DataFrame) -> DataFrame:
    """Return the first tick for each (symbol, price, volume, ts), with its delivery counts.

    `row_count` counts rows, `tick_count` distinct ticks and `message_count` distinct messages.
    """
    trade_key = ("ts", *TRADE_KEY)
    is_skewed = OrderedGroups(
        ticks, trade_key, ARRIVAL_ORDER, identity=ARRIVAL_ORDER
    ).has_hot_group
    counted = (
        _count_in_two_steps(ticks, trade_key)
        if is_skewed
        else _count_in_one_sort(ticks, trade_key)
    )
    return counted.select(
        *ARRIVAL_ORDER, *TICK_COLUMNS, "row_count", "tick_count", "message_count"
    )


def _count_in_one_sort(ticks: DataFrame, trade_key: Sequence[str]) -> DataFrame:
    """Count by ranking in reverse arrival order, so the ranks of a trade's first tick equal the totals."""
    message_window = Window.partitionBy(*trade_key).orderBy(F.desc("msg_seq"))
    tick_window = message_window.orderBy(F.desc("msg_seq"), F.desc("pos"))
    ranks = {
        "row_count": F.row_number().over(tick_window).cast("bigint"),
        "tick_count": F.dense_rank().over(tick_window).cast("bigint"),
        "_is_first": F.lead("msg_seq").over(tick_window).isNull(),
    }
    ranked = ticks.withColumns(ranks).withColumn(
        "message_count", F.dense_rank().over(message_window).cast("bigint")
    )
    return ranked.filter("_is_first")


def _count_in_two_steps(ticks: DataFrame, trade_key: Sequence[str]) -> DataFrame:
    """Aggregate per message, then per trade. This costs a second shuffle but spreads hot keys across tasks."""
    # collect_set is safe here: it covers one message, which is a single record and therefore small.
    per_message = ticks.groupBy("msg_seq", *trade_key).agg(
        F.min(F.struct(*ARRIVAL_ORDER, "trade_type")).alias("_first"),
        F.count("*").alias("row_count"),
        F.size(F.collect_set("pos")).alias("tick_count"),
    )
    totals = per_message.groupBy(*trade_key).agg(
        F.min("_first").alias("_first"),
        F.sum("row_count").alias("row_count"),
        F.sum("tick_count").alias("tick_count"),
        F.count("*").alias("message_count"),
    )
    return totals.select("*", "_first.*")
