"""Streaming jobs that maintain exact daily highs and lows from every tick of a symbol."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.functions.times import arrival_date
from tapeline.jobs.stat_store import RANGE_SCHEMA
from tapeline.operators.cleaning import all_not_null, with_trade_date
from tapeline.operators.enrichment import fill_missing
from tapeline.operators.messages import flatten_ticks
from tapeline.operators.statistics import (
    merge_prior_ranges,
    daily_range,
    widen_ranges,
    with_running_range,
)
from tapeline.schemas import ARRIVAL_ORDER, SYMBOL_DAY
from tapeline.sources.stored import AppendLog, VersionedTable
from tapeline.streaming.job import DeduplicatingStreamJob, StreamJob


class DailyExtremesJob(StreamJob):
    """Upserts each symbol's daily high and low into `table`. A late tick updates its own trade date, however old."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(
            spark, f"{folder}/extremes", RANGE_SCHEMA, "trade_date"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return daily_range(with_trade_date(stream))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, SYMBOL_DAY, batch_id)


class RunningExtremesJob(DeduplicatingStreamJob):
    """Appends each tick of a message stream to `stamped`, with the running daily high and low after its message.

    Messages must arrive in `msg_seq` order. Ranges from earlier batches are stored in the `ranges` table
    rather than in per-key state, which would send all of a hot symbol's rows in a batch to one task.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "msg_seq bigint, pos int, symbol string, price double, ts bigint, high double, low double"
        self.stamped = AppendLog(spark, f"{folder}/stamped", schema)
        self.ranges = VersionedTable(
            spark, f"{folder}/ranges", RANGE_SCHEMA, "trade_date"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        ticks = flatten_ticks(stream, arrival_date()).filter(
            all_not_null("symbol", "price")
        )
        return with_trade_date(
            ticks.select(*ARRIVAL_ORDER, "symbol", "price", "ts", "arrival_date")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        prior_ranges = self.ranges.read(batch_id - 1, self.ranges.days_of(batch))
        self.stamped.append(
            fill_missing(
                merge_prior_ranges(with_running_range(batch), prior_ranges),
                "high",
                "low",
            ),
            batch_id,
        )
        self.ranges.write(widen_ranges(prior_ranges, daily_range(batch)), batch_id)
