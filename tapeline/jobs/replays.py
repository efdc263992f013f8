"""Replay jobs for capture files and for records skipped by consumers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.analytics.consumers import skipped_records
from tapeline.operators.joins import broadcast_if_small, lookup_join
from tapeline.operators.ordered import SUM, OrderedGroups, running
from tapeline.schemas import TABLES
from tapeline.sources.json_arrays import read_elements
from tapeline.sources.stored import AppendLog
from tapeline.sources.workspace import materialize


class CaptureReplay:
    """Replays capture files into a raw topic at `base_dir/raw_topic`, so jobs can run without the live feed."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.topic = AppendLog(
            spark, f"{base_dir}/raw_topic", f"{TABLES['raw_records']}, capture string"
        )

    def publish(self, path: str) -> DataFrame:
        """Append messages from a capture file or directory, ordered by file name and position, and return the topic.

        Captures are identified by parent directory and file name. Published captures are skipped without being read,
        so a rerun appends only new files, continuing from the last offset. Nothing is published if a file is malformed.
        """
        published_counts = self.topic.read().groupBy("capture").count().collect()
        is_new = ~_capture_name().isin([name for name, _ in published_counts])
        messages = materialize(
            read_elements(self.spark, path, is_new), "captured_messages"
        )

        counts = (
            messages.groupBy("file")
            .agg(F.count("*").alias("messages"))
            .withColumn("partition_no", F.lit(0))
        )
        totals = OrderedGroups(counts, ["partition_no"], ["file"]).annotate(
            through=running(SUM, F.col("messages"))
        )
        offset = (
            sum(size for _, size in published_counts)
            + F.col("through")
            - F.col("messages")
            + F.col("element_no")
        )
        records = lookup_join(messages, broadcast_if_small(totals), ["file"]).select(
            offset.alias("msg_seq"),
            F.col("partition_no").cast("bigint"),
            offset.alias("record_offset"),
            F.current_timestamp().alias("appended_at"),
            F.col("text").alias("payload"),
            _capture_name().alias("capture"),
        )
        self.topic.append_in_order(
            records.orderBy("record_offset"), self.topic.next_version()
        )
        return self.topic.read()


class SkippedRecordsReplay:
    """Replays the raw records skipped by each consumer group into a topic at `base_dir/replay_topic`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = (
            "group_name string, msg_seq bigint, partition_no bigint, record_offset bigint, replay_offset bigint, "
            "payload string"
        )
        self.topic = AppendLog(spark, f"{base_dir}/replay_topic", schema)

    def publish(self, commits: DataFrame, records: DataFrame) -> DataFrame:
        """Append skipped records that are not yet in the topic, in `msg_seq` order per group, and return the topic.

        Each group's `replay_offset` starts at 0 and is contiguous across runs.
        """
        published = self.topic.read()
        pending = skipped_records(commits, records).join(
            published, ["group_name", "msg_seq"], "left_anti"
        )
        pending = materialize(pending, "skipped_records")
        numbered = OrderedGroups(pending, ["group_name"], ["msg_seq"]).annotate(
            number=running(SUM, F.lit(1))
        )
        published_counts = broadcast_if_small(
            published.groupBy("group_name").agg(F.count("*").alias("earlier"))
        )
        offset = F.coalesce("earlier", F.lit(0)) + F.col("number") - 1
        with_offsets = lookup_join(
            numbered, published_counts, ["group_name"]
        ).withColumn("replay_offset", offset)

        # When the pending keys are small enough to broadcast, only the matching payloads are shuffled.
        matching_records = records.join(
            broadcast_if_small(pending.select("msg_seq")), "msg_seq", "left_semi"
        )
        replayed = with_offsets.join(
            matching_records.select("msg_seq", "payload").distinct(), "msg_seq"
        )
        self.topic.append_in_order(
            replayed.orderBy("group_name", "replay_offset"), self.topic.next_version()
        )
        return self.topic.read()


def _capture_name() -> Column:
    return F.substring_index("file", "/", -2)
