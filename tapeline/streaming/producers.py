"""Merging of ticks into one table from multiple producers, each with its own sequence numbers and timestamp unit."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators.cleaning import drop_incomplete, with_event_time
from tapeline.operators.messages import decode_messages, flatten_ticks
from tapeline.schemas import ARRIVAL_ORDER
from tapeline.sources.stored import DeduplicatedLog
from tapeline.streaming.job import StreamJob


class Feed(NamedTuple):
    """A producer's stream of `msg_seq` and `payload`, and its declared timestamp unit."""

    producer: str
    records: DataFrame
    time_unit: str = "millis"


def merged_ticks(feeds: Sequence[Feed]) -> DataFrame:
    """Union the complete ticks of all feeds, adding `producer`. Timestamp units are never inferred from magnitude."""
    if len({feed.producer for feed in feeds}) < len(feeds):
        raise ValueError("Each feed needs a producer name of its own.")

    def extract_ticks(feed: Feed) -> DataFrame:
        ticks = flatten_ticks(
            decode_messages(feed.records), F.lit(feed.producer).alias("producer")
        )
        return with_event_time(
            drop_incomplete(ticks).drop("trade_type"), feed.time_unit
        )

    return reduce(DataFrame.unionByName, map(extract_ticks, feeds))


class MergedFeedsJob(StreamJob):
    """Deduplicates a `merged_ticks` stream into `table`, partitioned by trade date. Null dates get their own partition.

    A restart must use the same feeds in the same order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "producer string, msg_seq bigint, pos int, symbol string, price double, volume double, ts bigint, "
            "event_time timestamp, trade_date date"
        )
        self.table = DeduplicatedLog(
            spark,
            f"{folder}/ticks",
            schema,
            "trade_date",
            (*ARRIVAL_ORDER, "producer"),
            "producer",
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append_new(batch.distinct(), batch_id)
