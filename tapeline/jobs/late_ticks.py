"""Daily statistics with corrections for ticks that arrive after their trade date has closed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import utc_date, utc_date_of
from tapeline.operators.cleaning import select_valid_trades, with_trade_date
from tapeline.schemas import ARRIVAL_ORDER, SYMBOL_DAY, TRADE_ORDER
from tapeline.session import cached
from tapeline.sources.stored import Days, DeduplicatedLog, VersionedTable

_SUMMARY_SCHEMA = (
    "trade_date date, symbol string, high double, low double, volume double, tick_count bigint, "
    "late_ticks bigint, last_tick struct<ts: bigint, msg_seq: bigint, pos: int, price: double>"
)
_TICK_SCHEMA = "msg_seq bigint, pos int, symbol string, price double, volume double, ts bigint, trade_date date"


def is_late() -> Column:
    """Return whether a tick's UTC arrival date is after its trade date."""
    return utc_date_of("received_at") > utc_date("ts")


class CorrectedStatisticsStore:
    """Daily high, low, close and volume per symbol, partitioned by trade date.

    Version 0 of a day aggregates its on-time ticks. Late ticks, which are rare, are deduplicated into
    `ledger`, and each correction is recomputed from version 0 and that day's ledger. Merges can therefore
    overlap, be retried or fail midway, and never rescan the on-time ticks. Ticks that arrive before their
    trade date are buffered in `early` until that day closes.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = VersionedTable(
            spark, f"{base_dir}/daily_statistics", _SUMMARY_SCHEMA, "trade_date"
        )
        self.ledger = DeduplicatedLog(
            spark, f"{base_dir}/late_ticks", _TICK_SCHEMA, "trade_date", ARRIVAL_ORDER
        )
        self.early = DeduplicatedLog(
            spark, f"{base_dir}/early_ticks", _TICK_SCHEMA, "trade_date", ARRIVAL_ORDER
        )

    def close_days(self, ticks: DataFrame, through_day: date | None = None) -> None:
        """Write statistics for days up to and including `through_day`, which defaults to the latest arrival date.

        `ticks` must contain all on-time ticks for those days, except any buffered by earlier calls. Each day is closed
        only once. The call is idempotent, but raises if on-time ticks conflict with a closed day's statistics.
        """
        through_day = (
            through_day
            or ticks.agg(F.max(utc_date_of("received_at"))).first()[0]
            or date.min
        )
        on_time = _distinct_dated_trades(ticks.filter(~is_late()))
        is_due = F.col("trade_date") <= F.lit(through_day)
        closed_days = set(self.table.days_written(0))
        is_closed = F.col("trade_date").cast("string").isin(closed_days)
        if closed_days:
            self._refuse_additions(on_time.filter(is_closed))
        self.early.append_new(on_time.filter(~is_due), self.early.next_version())

        pending = [
            day
            for day in self.early.stored_days()
            if day not in closed_days and day <= through_day.isoformat()
        ]
        candidates = (
            on_time.unionByName(self.early.read(pending)).distinct()
            if pending
            else on_time
        )
        self.table.write(
            _aggregate_daily_trades(candidates.filter(is_due & ~is_closed), late=False),
            version=0,
        )
        # Late ticks may have been merged before their day was closed.
        if days_to_correct := (set(self.table.days_written(0)) - closed_days) & set(
            self.ledger.stored_days()
        ):
            self._correct(days_to_correct)

    def merge_late(self, ticks: DataFrame) -> None:
        """Merge late ticks into the statistics, rewriting only the affected days."""
        with cached(_distinct_dated_trades(ticks.filter(is_late()))) as late_ticks:
            self.ledger.append_new(late_ticks, self.ledger.next_version())
            self._correct(self.ledger.days_of(late_ticks))

    def _refuse_additions(self, incoming: DataFrame) -> None:
        """Raise unless the on-time ticks of closed days, plus buffered early ticks, match the stored aggregates."""
        with cached(incoming):
            days = self.table.days_of(incoming)
            early_ticks = self.early.read(days)
            unbuffered = incoming.join(early_ticks, list(ARRIVAL_ORDER), "left_anti")
            combined = unbuffered.unionByName(
                early_ticks.join(unbuffered, list(SYMBOL_DAY), "left_semi")
            )
            compare_columns = [*SYMBOL_DAY, "tick_count", "high", "low", "last_tick"]
            stored = self.table.read(version=0, days=days).select(*compare_columns)
            mismatch = (
                _aggregate_daily_trades(combined, late=False)
                .select(*compare_columns)
                .exceptAll(stored)
                .first()
            )
        if mismatch:
            raise ValueError(
                f"{mismatch.trade_date} was closed with other on-time ticks of {mismatch.symbol!r}."
            )

    def _correct(self, days: Days | None) -> None:
        partials = self.table.read(version=0, days=days).unionByName(
            _aggregate_daily_trades(self.ledger.read(days), late=True)
        )
        combined = partials.groupBy(*SYMBOL_DAY).agg(
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max("last_tick").alias("last_tick"),
            *[
                F.sum(name).alias(name)
                for name in ("volume", "tick_count", "late_ticks")
            ],
        )
        self.table.write(combined, max(self.table.next_version(), 1))

    def read(self) -> DataFrame:
        """Return current statistics. `outcome` shows if late ticks inserted a row, updated it or left it unchanged."""
        late_count = F.col("late_ticks")
        outcome = (
            F.when(late_count == 0, "kept")
            .when(late_count == F.col("tick_count"), "inserted")
            .otherwise("updated")
        )
        return self.table.read().select(
            "trade_date",
            "symbol",
            "high",
            "low",
            F.col("last_tick.price").alias("close_price"),
            "volume",
            "tick_count",
            late_count,
            outcome.alias("outcome"),
        )


def _distinct_dated_trades(ticks: DataFrame) -> DataFrame:
    return with_trade_date(select_valid_trades(ticks).distinct())


def _aggregate_daily_trades(trades: DataFrame, late: bool) -> DataFrame:
    return trades.groupBy(*SYMBOL_DAY).agg(
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("tick_count"),
        F.count_if(F.lit(late)).alias("late_ticks"),
        F.max(F.struct(*TRADE_ORDER, "price")).alias("last_tick"),
    )
