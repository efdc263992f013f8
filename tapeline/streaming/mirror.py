"""Mirroring of a file-based topic to Kafka, for consumers that read from a broker."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.sources.kafka import Topic
from tapeline.streaming.job import StreamJob


class KafkaMirrorJob(StreamJob):
    """Sends raw or processed records to `topic` with at-least-once delivery: a retried micro-batch is sent again."""

    def __init__(self, spark: SparkSession, folder: str, topic: Topic):
        super().__init__(spark, folder)
        self.topic = topic

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.topic.send(batch)
