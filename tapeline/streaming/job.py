"""Base classes and helpers for streaming jobs: checkpointing, state store settings and micro-batch handling."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapeline.schemas import ARRIVAL_ORDER, identity_schema
from tapeline.session import cached, is_local, session_settings
from tapeline.sources import files
from tapeline.sources.stored import DeduplicatedLog

logger = logging.getLogger(__name__)

# Several jobs have unbounded state, so store it on disk unless the session overrides these settings.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark disables adaptive query execution for stateful queries, but micro-batch joins and writes need
# it to handle skew. A batch's shuffles are small, but should still be spread across the cores.
BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with `every` as its trigger interval, or with an `availableNow` trigger if it is unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has a state store, and Spark's default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, missing_settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


class StreamJob(ABC):
    """Base class for jobs that define a streaming plan and write its output with `foreachBatch`.

    Outputs and checkpoint share the job's folder because they are linked by batch ID. Starting
    a job on a previously used folder resumes from its checkpoint.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan, including any stateful operators."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, as the same batch is retried after a failure."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job in the background. `every` is the trigger interval, such as "10 seconds"."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        return start_query(self.spark, writer, f"{self.folder}/_checkpoint", every)

    def run(self, stream: DataFrame, every: str | None = None) -> Self:
        """Run until all available input is processed or, if `every` is set, until the query is stopped."""
        self.start(stream, every).awaitTermination()
        return self

    def finished_batches(self) -> int:
        """Return the number of micro-batches committed across all runs of the job."""
        commit_files = files.list_names(
            self.spark, f"{self.folder}/_checkpoint/commits"
        )
        return (
            max((int(name) for name in commit_files if name.isdigit()), default=-1) + 1
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with session_settings(batch.sparkSession, BATCH_SETTINGS):
            self._process(batch, batch_id)
        logger.info(
            "%s stored batch %d in %.1f s",
            type(self).__name__,
            batch_id,
            time.monotonic() - start_time,
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # The count materializes the batch and commits all its state, even if the writes read only part of it.
            if batch.count():
                self.write_batch(batch, batch_id)


class DeduplicatingStreamJob(StreamJob):
    """Base class for jobs that deduplicate rows across batches, however late a duplicate arrives.

    Spark's built-in deduplication would keep every row's `identity` in the state store indefinitely. Instead, these
    keys go to a Parquet log partitioned by `arrival_date`, and each batch reads only the parts that it overlaps.
    The streaming plan must be stateless and output that column.
    """

    identity: Sequence[str] = ARRIVAL_ORDER

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{identity_schema(self.identity)}, arrival_date date"
        self._ledger = DeduplicatedLog(
            spark,
            f"{folder}/delivered",
            schema,
            "arrival_date",
            self.identity,
            rebalance=False,
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with self._ledger.unseen(batch.distinct(), batch_id) as new_rows, cached(
            new_rows
        ):
            self.write_batch(new_rows.drop("arrival_date"), batch_id)
            # Append last, because writing to the log invalidates any cache derived from it.
            self._ledger.append(new_rows, batch_id)
