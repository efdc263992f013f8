"""Kafka as an alternative to file-based topics. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.schemas import ARRIVAL_ORDER
from tapeline.sources.tables import batch_limit

URI_PREFIX = "kafka://"

# Schema of records read by the Kafka connector. A Parquet folder with this schema can substitute for a topic.
BROKER_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)

# Columns that uniquely identify a Kafka record, with the sequence number first.
BROKER_IDENTITY = ("record_offset", "partition_no")

# Offsets only order records within a partition. A producer can define a topic-wide order by sending its sequence
# number in this header as a decimal string.
SEQUENCE_HEADER = "msg_seq"

DEFAULT_BATCH_RECORDS = 1_000_000

# Records without the header get sequence numbers starting at this value, ordered by offset and then partition.
_FALLBACK_SEQ_START = 1 << 62
_MAX_PARTITIONS = 1 << 16


@dataclass(frozen=True)
class Topic:
    """A topic's location (`kafka://host:port[,host:port]/name` or a folder of records) and consumer settings.

    `start` is "earliest", "latest", the connector's offsets JSON, or a timestamp. It only applies to a broker, and
    is ignored once the job has a checkpoint. `client_options` are Kafka client properties, such as `security.protocol`.
    """

    location: str
    group: str | None = None
    start: str | datetime = "latest"
    records_per_batch: int = DEFAULT_BATCH_RECORDS
    files_per_batch: int | None = None
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def is_broker(self) -> bool:
        return self.location.startswith(URI_PREFIX)

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka source options, passing through the group, starting position and client options."""
        options = {
            **self._client(),
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(self.records_per_batch),
        }
        if self.is_broker:
            options["subscribe"] = self._address()[1]
        if self.group is not None:
            options["kafka.group.id"] = self.group
        if isinstance(self.start, datetime):
            start_ms = str(round(self.start.timestamp() * 1000))
            return {
                **options,
                "startingTimestamp": start_ms,
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {**options, "startingOffsets": self.start}

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {**self._client(), "topic": self._address()[1]}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream of `BROKER_RECORD_SCHEMA` records, in bounded micro-batches."""
        reader = spark.readStream.options(**self.reader_options())
        if self.is_broker:
            return reader.format("kafka").load()
        return (
            reader.schema(BROKER_RECORD_SCHEMA)
            .options(**batch_limit(spark, self.files_per_batch))
            .parquet(self.location)
        )

    def send(self, records: DataFrame) -> None:
        """Write a batch of raw or processed records to Kafka with at-least-once delivery."""
        as_kafka_rows(records).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def _client(self) -> dict[str, str]:
        servers = {"bootstrap.servers": self._address()[0]} if self.is_broker else {}
        return {
            f"kafka.{name}": value
            for name, value in {**servers, **self.client_options}.items()
        }

    def _address(self) -> tuple[str, str]:
        servers, _, topic_name = self.location.removeprefix(URI_PREFIX).partition("/")
        if not (self.is_broker and servers and topic_name):
            raise ValueError(
                f"Expected {URI_PREFIX}SERVERS/TOPIC, not {self.location!r}."
            )
        return servers, topic_name


def as_raw_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the `raw_records` schema, deriving a unique `msg_seq` if the header is missing."""
    header = F.get(
        F.filter("headers", lambda entry: entry["key"] == SEQUENCE_HEADER), 0
    )
    in_range = (F.col("partition") < _MAX_PARTITIONS) & (
        F.col("offset") < _FALLBACK_SEQ_START // _MAX_PARTITIONS
    )
    fallback_seq = F.when(
        in_range,
        _FALLBACK_SEQ_START + F.col("offset") * _MAX_PARTITIONS + F.col("partition"),
    )
    overflow_error = F.raise_error(
        F.lit(f"A topic this large needs the header {SEQUENCE_HEADER} on its records.")
    )
    msg_seq = F.coalesce(
        header["value"].cast("string").try_cast("bigint"), fallback_seq, overflow_error
    )
    return kafka_df.select(msg_seq.alias("msg_seq"), *_record_columns())


def as_processed_records(kafka_df: DataFrame) -> DataFrame:
    """Decode the processed topic's keys and values as strings. `BROKER_IDENTITY` uniquely identifies each record."""
    return kafka_df.select(
        F.col("key").cast("string").alias("record_key"), *_record_columns()
    )


def _record_columns() -> list[Column]:
    return [
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").cast("string").alias("payload"),
    ]


def as_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert raw or processed records to the Kafka sink schema.

    Kafka only preserves per-key order if a single producer sends all of a key's records, so keyed records are
    repartitioned by key. Unkeyed records carry their sequence number in a header and need no shuffle.
    """
    value = F.col("payload").alias("value")
    if "record_key" in records.columns:
        sorted_df = records.repartition("record_key").sortWithinPartitions(
            *ARRIVAL_ORDER
        )
        return sorted_df.select(F.col("record_key").alias("key"), value)
    sequence = F.col("msg_seq").cast("string").cast("binary").alias("value")
    return records.select(
        value,
        F.array(F.struct(F.lit(SEQUENCE_HEADER).alias("key"), sequence)).alias(
            "headers"
        ),
    )
