"""One-minute candles, each emitted exactly once when it is finalized."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.analytics.bars import candle_aggregates
from tapeline.functions.times import MINUTE_MS, arrival_date, interval_start
from tapeline.operators.cleaning import is_valid_trade
from tapeline.schemas import TRADE_ORDER
from tapeline.session import cached
from tapeline.sources.stored import AppendLog, VersionedTable
from tapeline.streaming.job import DeduplicatingStreamJob
from tapeline.streaming.timely import LatenessFilter

_CANDLE_SCHEMA = "open_price double, high double, low double, close_price double, volume double, tick_count bigint"
_TRADE_ORDER_TYPE = "struct<ts: bigint, msg_seq: bigint, pos: int>"


class MinuteBarsJob(DeduplicatingStreamJob):
    """Appends a minute's candles to `output` once arrival time is more than two minutes past the minute's end.

    `gate` routes ticks outside that tolerance to a side output. The only state carried between batches is
    `open_bars`, which holds one partial candle per symbol and open minute.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.gate = LatenessFilter(spark, folder, 2 * MINUTE_MS)
        self.output = AppendLog(
            spark,
            f"{folder}/bars",
            f"symbol string, minute_start timestamp, {_CANDLE_SCHEMA}",
        )
        state_schema = f"symbol string, minute_ms bigint, {_CANDLE_SCHEMA}, first_tick {_TRADE_ORDER_TYPE}, last_tick {_TRADE_ORDER_TYPE}"
        self.open_bars = VersionedTable(spark, f"{folder}/open_bars", state_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_valid_trade()).select("*", arrival_date())

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.gate.divert(batch, batch_id)
        lateness_cutoff = F.unix_millis(F.max("received_at")) - self.gate.tolerance_ms
        watermark = self.gate.advance(
            batch_id, batch.agg(interval_start(lateness_cutoff, MINUTE_MS)).first()[0]
        )

        sort_key = F.struct(*TRADE_ORDER)
        partials = (
            batch.filter(self.gate.admits(batch_id))
            .groupBy(interval_start("ts", MINUTE_MS).alias("minute_ms"), "symbol")
            .agg(
                *candle_aggregates(),
                F.min(sort_key).alias("first_tick"),
                F.max(sort_key).alias("last_tick"),
            )
        )
        with cached(
            _merge_partial_candles(partials.unionByName(self._open_after(batch_id - 1)))
        ) as bars:
            self._publish(bars.filter(F.col("minute_ms") < watermark), batch_id)
            self.open_bars.write(bars.filter(F.col("minute_ms") >= watermark), batch_id)

    def end_feed(self) -> Self:
        """Finalize all open candles after the last run. Any later ticks go to the side output."""
        batch_id = self.finished_batches()
        self.gate.close(batch_id)
        self._publish(self._open_after(batch_id - 1), batch_id)
        return self

    def _open_after(self, batch_id: int) -> DataFrame:
        # A batch with no open bars writes no version, so filter out stale bars read from an older one.
        return self.open_bars.read(batch_id).filter(
            F.col("minute_ms") >= self.gate.horizon(batch_id)
        )

    def _publish(self, bars: DataFrame, batch_id: int) -> None:
        self.output.append(
            bars.withColumn("minute_start", F.timestamp_millis("minute_ms")), batch_id
        )


def _merge_partial_candles(partials: DataFrame) -> DataFrame:
    """Merge partial candles, which may overlap in time, into one candle per symbol and minute."""
    return partials.groupBy("minute_ms", "symbol").agg(
        F.min_by("open_price", "first_tick").alias("open_price"),
        F.max_by("close_price", "last_tick").alias("close_price"),
        *[F.min(name).alias(name) for name in ("low", "first_tick")],
        *[F.max(name).alias(name) for name in ("high", "last_tick")],
        *[F.sum(name).alias(name) for name in ("volume", "tick_count")],
    )
