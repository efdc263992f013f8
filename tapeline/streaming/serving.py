"""Streaming job that loads the processed topic into the serving table used by charts."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators.changelog import serving_rows
from tapeline.operators.sql_access import price_series
from tapeline.schemas import ENRICHED_SCHEMA, identity_schema
from tapeline.sources.compaction import CompactingLog
from tapeline.streaming.job import StreamJob


class ServingJob(StreamJob):
    """Loads each write from the processed topic exactly once into the `trade` table, partitioned by trade date.

    `identity` lists the deduplication key columns, starting with a sequence number. Records are deduplicated against
    the table itself, so the job needs no state or lateness limit. `ts` is stored unchanged, and `event_time` is
    derived from it using `time_unit`. Files are sorted by symbol and time, and `table.compact()` clusters whole days
    in the same order, so chart queries can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        identity: Sequence[str] = ("record_seq",),
        time_unit: str = "millis",
    ):
        super().__init__(spark, folder)
        self.identity = identity
        self.time_unit = time_unit
        schema = f"{identity_schema(identity)}, {ENRICHED_SCHEMA}, event_time timestamp, trade_date date"
        producer_col = "partition_no" if "partition_no" in identity else None
        self.table = CompactingLog(
            spark,
            f"{folder}/trade",
            schema,
            "trade_date",
            identity,
            producer_col,
            sort_by=["symbol", "ts"],
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Create a job for a previously loaded folder, inferring `identity` from the stored schema."""
        stored_columns = (
            spark.read.option("recursiveFileLookup", True)
            .parquet(f"{folder}/trade")
            .columns
        )
        return cls(spark, folder, stored_columns[: stored_columns.index("symbol")])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return serving_rows(stream, self.identity, self.time_unit)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append_new(batch.distinct(), batch_id)

    def chart(self, symbol: str) -> DataFrame:
        """Register the table as the temp view `trade` and return the price series for `symbol`."""
        self.table.read().createOrReplaceTempView("trade")
        return price_series(self.spark, symbol)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # There is no state to commit, and the table caches the rows itself if it needs them twice.
        self.write_batch(batch, batch_id)
