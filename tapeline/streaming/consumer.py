"""Consume a file-based topic from a chosen starting position and track its offsets."""

from datetime import datetime
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import arrival_date
from tapeline.operators.joins import lookup_join
from tapeline.operators.messages import decode_messages
from tapeline.sources.stored import VersionedTable
from tapeline.streaming.job import DeduplicatingStreamJob

# "latest" skips all existing records; a timestamp skips those appended before it.
StartingPosition = Literal["earliest", "latest"] | datetime

_COUNT_COLUMNS = ("skipped_records", "consumed_records", "consumed_ticks")


class Subscription:
    """A consumer's starting offset for each partition of a topic.

    Offsets are persisted once, so a restart does not skip ahead again. A partition that was empty
    at subscription time is read from the beginning.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.offsets = VersionedTable(
            spark, f"{folder}/start_offsets", "partition_no bigint, start_offset bigint"
        )

    def join(self, records: DataFrame, position: StartingPosition) -> None:
        """Initialize the starting offsets from the topic's existing `records`, unless they are already set."""
        if self.offsets.next_version():
            return
        is_skipped = {"earliest": F.lit(False), "latest": F.lit(True)}.get(position)
        skipped_df = records.filter(
            F.col("appended_at") < F.lit(position) if is_skipped is None else is_skipped
        )
        offsets = skipped_df.groupBy("partition_no").agg(
            (F.max("record_offset") + 1).alias("start_offset")
        )
        # A sentinel row of nulls records the subscription even when there is nothing to skip.
        self.offsets.write(
            offsets.unionByName(
                records.sparkSession.range(1), allowMissingColumns=True
            ),
            version=0,
        )

    def mark(self, records: DataFrame) -> DataFrame:
        """Add `start_offset` and `is_consumed` to a batch or stream of records."""
        is_consumed = F.coalesce(
            F.col("record_offset") >= F.col("start_offset"), F.lit(True)
        )
        return lookup_join(records, self.offsets.read(), ["partition_no"]).withColumn(
            "is_consumed", is_consumed
        )

    def consumed(self, records: DataFrame) -> DataFrame:
        """Filter a batch or stream to the records at or after the starting offsets."""
        return self.mark(records).filter("is_consumed").select(*records.columns)


class ConsumerJob(DeduplicatingStreamJob):
    """Consumes the raw topic from a starting position, tracking offsets and counts per partition."""

    identity = ("msg_seq",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.subscription = Subscription(spark, folder)
        schema = ", ".join(
            f"{name} bigint"
            for name in ("partition_no", "start_offset", "next_offset", *_COUNT_COLUMNS)
        )
        self.positions = VersionedTable(spark, f"{folder}/positions", schema)

    def join(self, records: DataFrame, position: StartingPosition = "latest") -> Self:
        """Set the starting position based on the topic's existing `records`. Subsequent calls are no-ops."""
        self.subscription.join(records, position)
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        tick_count = F.greatest(F.size("trades"), F.lit(0)).alias("tick_count")
        metadata_columns = [
            "msg_seq",
            "partition_no",
            "record_offset",
            arrival_date("appended_at"),
        ]
        return decode_messages(stream).select(*metadata_columns, tick_count)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        consumed_flag = F.col("is_consumed").cast("bigint")
        progress = self.subscription.mark(batch).select(
            "partition_no",
            F.coalesce("start_offset", "record_offset").alias("start_offset"),
            (F.col("record_offset") + 1).alias("next_offset"),
            (1 - consumed_flag).alias("skipped_records"),
            consumed_flag.alias("consumed_records"),
            (consumed_flag * F.col("tick_count")).alias("consumed_ticks"),
        )
        self.positions.merge(progress, batch_id, _merge_progress)


def _merge_progress(stored: DataFrame, progress: DataFrame) -> DataFrame:
    return (
        progress.unionByName(stored)
        .groupBy("partition_no")
        .agg(
            F.min("start_offset").alias("start_offset"),
            F.max("next_offset").alias("next_offset"),
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        )
    )
