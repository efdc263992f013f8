"""Standalone keep-latest deduplication jobs, with unbounded or watermark-bounded state."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import DAY_MS, interval_start
from tapeline.operators.cleaning import drop_incomplete, with_trade_date
from tapeline.operators.dedup import keep_latest
from tapeline.operators.messages import flatten_ticks
from tapeline.schemas import TICK_SCHEMA, TRADE_KEY
from tapeline.sources.stored import AppendLog, SectionedLog
from tapeline.streaming.timely import LatenessFilter
from tapeline.streaming.winners import UpsertChangelogJob

# Event time can be a day ahead of or behind arrival time, so this many days before the latest must stay open.
_OPEN_DAYS = 2

# Daily changelog sections: rows superseded within their batch, and the rest by whether their day is open after it.
_REPLACED = "replaced"
_CLOSED = "closed"
_OPEN = "open"


class LatestTicksJob(UpsertChangelogJob):
    """Emits each tick of a message stream that becomes the latest for its trade key.

    State never expires, so there is no lateness limit. A null symbol, price or volume is a valid key value.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.changelog = AppendLog(
            spark, f"{folder}/changes", f"msg_seq bigint, pos int, {TICK_SCHEMA}"
        )

    def ticks_of(self, stream: DataFrame) -> DataFrame:
        return flatten_ticks(stream)

    def winners(self) -> DataFrame:
        """Return the latest tick for each trade key."""
        return keep_latest(self.changelog.read())


class DailyLatestTicksJob(UpsertChangelogJob):
    """Emits each tick that becomes the latest for its trade key and UTC date.

    `gate` quarantines ticks more than a day from their arrival time, so a watermark can evict state for old dates.
    Superseded rows and rows of closed days go to separate changelog sections, which are not loaded back into state.
    """

    key = (*TRADE_KEY, "trade_date")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "trade_date date, symbol string, price double, volume double, ts bigint, msg_seq bigint, pos int"
        self.changelog = SectionedLog(spark, f"{folder}/changes", schema)
        self.gate = LatenessFilter(spark, folder, DAY_MS)

    def ticks_of(self, stream: DataFrame) -> DataFrame:
        return with_trade_date(drop_incomplete(stream))

    def contenders(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("best").isNotNull() | self.gate.is_timely())

    def measures(self) -> list[Column]:
        latest_day_start = interval_start(
            F.max(F.when(self.gate.is_timely(), F.col("ts"))), DAY_MS
        )
        return [
            *super().measures(),
            (latest_day_start - _OPEN_DAYS * DAY_MS).alias("oldest_open_day"),
        ]

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.gate.divert(self.arrivals(batch), batch_id)
        watermark_ms = self.gate.advance(batch_id, self.summary.oldest_open_day)
        upserts = self.new_winners(batch).filter(self.gate.admits(batch_id))
        section = (
            F.when(F.col("is_replaced"), _REPLACED)
            .when(F.col("ts") < watermark_ms, _CLOSED)
            .otherwise(_OPEN)
        )
        self.changelog.append(upserts.withColumn("section", section), batch_id)

    def winners(self) -> DataFrame:
        """Return the latest tick for each trade key and date."""
        return keep_latest(self.changelog.read(skip=[_REPLACED]), self.key)

    def _winners_to_hold(self) -> DataFrame:
        return self.changelog.follow(bounded=False, skip=[_REPLACED, _CLOSED])

    def _by_key(self, keys: DataFrame) -> GroupedData:
        day_keys = keys.withColumn(
            "day_start",
            F.timestamp_millis(F.unix_date("trade_date").cast("bigint") * DAY_MS),
        )
        return day_keys.withWatermark("day_start", f"{_OPEN_DAYS + 1} days").groupBy(
            *self.key, "day_start"
        )
