"""Streaming jobs that compute price changes relative to the previous close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import arrival_date, utc_date_of
from tapeline.jobs.stat_store import WriteLogSource
from tapeline.operators.cleaning import (
    drop_incomplete,
    select_valid_trades,
    with_trade_date,
)
from tapeline.operators.enrichment import (
    with_price_change_columns,
    with_statistics_at_arrival,
)
from tapeline.operators.joins import broadcast_if_small, lookup_join
from tapeline.operators.messages import flatten_ticks
from tapeline.operators.statistics import (
    positive_closes,
    collect_trade_dates,
    filter_writes_by_dates,
    filter_writes_by_field,
)
from tapeline.schemas import ARRIVAL_ORDER, SYMBOL_DAY
from tapeline.session import cached
from tapeline.sources.stored import AppendLog, VersionedTable
from tapeline.streaming.job import DeduplicatingStreamJob, StreamJob


class LiveCloseJob(DeduplicatingStreamJob):
    """Appends each tick of a message stream to `enriched`, with the previous close as of its arrival time.

    New closes are picked up without a restart, and never update rows that are already written.
    """

    def __init__(self, spark: SparkSession, folder: str, write_log: WriteLogSource):
        super().__init__(spark, folder)
        self.write_log = write_log
        schema = (
            "msg_seq bigint, pos int, symbol string, price double, previous_close double, price_change double, "
            "change_percentage double"
        )
        self.enriched = AppendLog(spark, f"{folder}/enriched", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        ticks = drop_incomplete(flatten_ticks(stream, "received_at"))
        return ticks.select(
            *ARRIVAL_ORDER, "symbol", "price", "received_at", arrival_date()
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        dates = collect_trade_dates(
            batch.select(utc_date_of("received_at").alias("trade_date"))
        )
        ticks = with_statistics_at_arrival(
            batch,
            filter_writes_by_field(
                filter_writes_by_dates(self.write_log(), dates), "pc"
            ),
        )
        self.enriched.append(with_price_change_columns(ticks), batch_id)


class MoveAlertsJob(StreamJob):
    """Appends to `alerts` the first tick per symbol, date and direction at least `percent` from the previous close."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        write_log: WriteLogSource,
        percent: float = 3.0,
    ):
        super().__init__(spark, folder)
        self.write_log = write_log
        self.percent = percent
        schema = (
            "trade_date date, symbol string, direction string, msg_seq bigint, pos int, ts bigint, price double, "
            "previous_close double, change_percentage double"
        )
        self.alerts = AppendLog(spark, f"{folder}/alerts", schema)
        # At most two rows per symbol and date, regardless of the number of batches.
        sent_schema = "trade_date date, symbol string, direction string"
        self._sent = VersionedTable(spark, f"{folder}/sent", sent_schema, "trade_date")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_trade_date(select_valid_trades(stream).drop("volume"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        change_pct = F.col("change_percentage")
        key = ["trade_date", "symbol", "direction"]
        dates = collect_trade_dates(batch)
        closes = positive_closes(filter_writes_by_dates(self.write_log(), dates))
        first_moves = (
            with_price_change_columns(
                lookup_join(batch, broadcast_if_small(closes), SYMBOL_DAY)
            )
            .filter(F.abs(change_pct) >= self.percent)
            .withColumn("direction", F.when(change_pct > 0, "up").otherwise("down"))
            .groupBy(*key)
            .agg(
                F.min(
                    F.struct(
                        *ARRIVAL_ORDER, "ts", "price", "previous_close", change_pct
                    )
                ).alias("first")
            )
        )
        new_alerts = first_moves.select(*key, "first.*").join(
            self._sent.read(batch_id - 1, dates), key, "left_anti"
        )
        with cached(new_alerts):
            self.alerts.append(new_alerts, batch_id)
            self._sent.merge(
                new_alerts,
                batch_id,
                lambda existing, new: existing.unionByName(new.select(*key)),
            )
