"""Ingestion jobs that load the market feed into the raw topic and quotes into the statistics store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.jobs.stat_store import StatisticsStore
from tapeline.operators.messages import (
    ACCEPTED,
    NO_DATA,
    PEAK_MEMBERS,
    PING,
    condense_to_peaks,
    message_peaks,
    validate_frames,
)
from tapeline.operators.ordered import sorted_and_numbered
from tapeline.operators.statistics import daily_range, widen_ranges
from tapeline.schemas import TABLES
from tapeline.session import cached
from tapeline.sources.notes import BatchMetadataStore
from tapeline.sources.stored import AppendLog
from tapeline.streaming.job import StreamJob

RAW_TOPIC_SCHEMA = f"{TABLES['raw_records']}, trade_type string"
REJECTED_SCHEMA = (
    "msg_seq bigint, received_at timestamp, verdict string, payload string"
)


class ForwardJob(StreamJob):
    """Forwards all typed frames except heartbeats to `topic` unchanged, and writes invalid frames to `rejected`.

    Offsets are contiguous and follow `msg_seq` within a batch. A record's timestamp is its frame's arrival time.
    """

    published_verdicts = (ACCEPTED, NO_DATA)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.topic = AppendLog(spark, f"{folder}/raw_topic", RAW_TOPIC_SCHEMA)
        self.rejected = AppendLog(spark, f"{folder}/rejected", REJECTED_SCHEMA)
        self._next_offsets = BatchMetadataStore(spark, f"{folder}/_next_offset")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_frames(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        verdict = F.col("verdict")
        self.rejected.append(
            batch.filter(~verdict.isin(PING, *self.published_verdicts)), batch_id
        )
        published = batch.filter(verdict.isin(*self.published_verdicts)).select(
            "msg_seq",
            F.lit(0).cast("bigint").alias("partition_no"),
            F.col("received_at").alias("appended_at"),
            "payload",
            "trade_type",
        )
        start_offset = self._next_offsets.latest(batch_id - 1)[1] or 0
        with sorted_and_numbered(
            published, "msg_seq", "record_offset", start_offset
        ) as (records, next_offset):
            self.topic.append_in_order(records, batch_id)
        self._next_offsets.write(batch_id, next_offset)

    def records(self, bounded: bool = True) -> DataFrame:
        """Stream the raw topic to a downstream job. Unless `bounded`, a micro-batch reads the entire backlog."""
        return self.topic.follow(bounded=bounded).drop("trade_type")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # Skip the count: there is no state to commit, and an empty batch writes no rows.
        with cached(batch):
            self.write_batch(batch, batch_id)


class IngestJob(ForwardJob):
    """Forwards frames that contain ticks, and maintains daily highs and lows in the statistics store.

    Ranges use each message's maximum price, attributed to its first symbol. They are written before
    the messages are published, so a consumer never sees a message ahead of its statistics.
    """

    published_verdicts = (ACCEPTED,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = StatisticsStore(spark, f"{folder}/statistics")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return condense_to_peaks(validate_frames(stream, PEAK_MEMBERS))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        peaks = message_peaks(batch.filter(F.col("verdict") == ACCEPTED), "received_at")
        self.store.ranges.merge(daily_range(peaks), batch_id, widen_ranges)
        super().write_batch(batch, batch_id)


class QuoteLoadJob(StreamJob):
    """Loads previous closes from a stream of quote responses into a statistics store, skipping invalid responses."""

    def __init__(self, spark: SparkSession, folder: str, store: StatisticsStore):
        super().__init__(spark, folder)
        self.store = store

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.store.load_quotes(batch)
