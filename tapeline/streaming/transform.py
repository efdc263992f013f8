"""The main transform job and its variants, which read the raw topic and publish to the processed topic."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.prices import message_max_price
from tapeline.functions.strict_json import encode_json
from tapeline.functions.times import utc_date_of
from tapeline.jobs.stat_store import RANGE_SCHEMA, StatisticsSource
from tapeline.operators.changelog import encode_records
from tapeline.operators.cleaning import drop_incomplete, all_not_null
from tapeline.operators.dedup import keep_latest
from tapeline.operators.enrichment import (
    select_published_columns,
    fill_missing,
    with_statistics,
)
from tapeline.operators.messages import decode_messages, flatten_ticks
from tapeline.operators.statistics import (
    merge_prior_ranges,
    daily_range,
    collect_trade_dates,
    widen_ranges,
    with_peak_range,
)
from tapeline.schemas import (
    ARRIVAL_ORDER,
    ENRICHED_COLUMNS,
    ENRICHED_SCHEMA,
    SYMBOL_DAY,
    TICK_COLUMNS,
    TICK_SCHEMA,
    TRADE_KEY,
)
from tapeline.session import batch_bytes, cached
from tapeline.sources import files
from tapeline.sources.stored import AppendLog, VersionedTable
from tapeline.streaming.ingest import ForwardJob
from tapeline.streaming.job import StreamJob, start_query
from tapeline.streaming.winners import UpsertChangelogJob

# Consumers read the JSON key and payload. The typed columns let jobs read their own history without parsing JSON.
PROCESSED_TOPIC_SCHEMA = (
    f"msg_seq bigint, pos int, record_key string, payload string, {ENRICHED_SCHEMA}"
)


def processed_records(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the processed topic in a transform job's folder as a stream for downstream jobs."""
    return (
        _processed_topic(spark, folder).follow(files_per_batch).drop(*ENRICHED_COLUMNS)
    )


def _processed_topic(spark: SparkSession, folder: str) -> AppendLog:
    return AppendLog(spark, f"{folder}/processed_topic", PROCESSED_TOPIC_SCHEMA)


class FlattenJob:
    """Flattens each raw message into five-column ticks and appends them to `ticks` as unkeyed JSON records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def run(self, records: DataFrame, every: str | None = None) -> Self:
        """Run until all available input is processed or, if `every` is set, until the query is stopped."""
        json_lines = flatten_ticks(decode_messages(records)).select(
            encode_json(*TICK_COLUMNS)
        )
        writer = json_lines.writeStream.format("text").option(
            "path", f"{self.folder}/ticks"
        )
        start_query(
            self.spark, writer, f"{self.folder}/_checkpoint", every
        ).awaitTermination()
        return self

    def records(self) -> DataFrame:
        """Return the `payload` of every record written. The sink's commit log excludes files from failed attempts."""
        return self.spark.read.text(f"{self.folder}/ticks").toDF("payload")

    def ticks(self) -> DataFrame:
        """Return the records written so far, parsed as ticks."""
        return self.spark.read.schema(TICK_SCHEMA).json(f"{self.folder}/ticks")


class TransformJob(UpsertChangelogJob):
    """Decodes and flattens messages, keeps the latest tick per trade key, enriches it with statistics and publishes it.

    Every upsert goes to the processed topic, however late it is, as a JSON record keyed by symbol. Statistics are
    looked up by the date its message was appended to the raw topic, using their values when the micro-batch runs.
    """

    def __init__(self, spark: SparkSession, folder: str, statistics: StatisticsSource):
        super().__init__(spark, folder)
        self.statistics = statistics
        self.topic = self.changelog = _processed_topic(spark, folder)

    def ticks_of(self, stream: DataFrame) -> DataFrame:
        date = utc_date_of("appended_at").alias("trade_date")
        peak = message_max_price(F.col("trades")).alias("peak")
        ticks = flatten_ticks(decode_messages(stream), date, peak)
        # Both branches of the plan reuse this exchange, so the JSON is decoded only once. Exchange reuse requires
        # identical child plans, so the output columns are aliased above it.
        return ticks.repartition(*ticks.columns).toDF(*ticks.columns)

    def contenders(self, df: DataFrame) -> DataFrame:
        # On the stream, a filter would be pushed down below the reused exchange. A few extra key lookups are harmless.
        return df if df.isStreaming else drop_incomplete(df).drop("peak")

    def new_winners(self, batch: DataFrame) -> DataFrame:
        return super().new_winners(batch).drop("is_replaced")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self.statistics(collect_trade_dates(batch))) as statistics, cached(
            self.new_winners(batch)
        ) as upserts:
            enriched = self._enrich(upserts, statistics, batch, batch_id)
            self._publish(
                select_published_columns(enriched, *ARRIVAL_ORDER, "is_update"),
                batch_id,
            )

    def run_after(self, ingest: ForwardJob) -> Self:
        """Process the raw topic of `ingest`, in a single micro-batch if it fits within the batch size limit.

        `run` ends with a batch that only loads the last upserts into the state store. The single-batch path leaves them
        in the changelog, as after a stop, and the first batch of the next run loads them along with its own lookups.
        """
        backlog = ingest.records(bounded=False)
        # An interrupted batch is retried first, and the following batch must see its upserts.
        interrupted = files.exists(
            self.spark, f"{self.folder}/_checkpoint/offsets/{self.finished_batches()}"
        )
        if interrupted or files.total_size(self.spark, ingest.topic.path) > batch_bytes(
            self.spark
        ):
            return self.run(ingest.records())
        StreamJob.start(self, backlog).awaitTermination()
        return self

    def published(self) -> DataFrame:
        """Return every trade published so far, with `msg_seq` and `pos`."""
        return self.topic.read().select(*ENRICHED_COLUMNS, *ARRIVAL_ORDER)

    def winners(self) -> DataFrame:
        """Return the latest published trade for each symbol, price and volume."""
        return keep_latest(self.published())

    def _enrich(
        self, upserts: DataFrame, statistics: DataFrame, batch: DataFrame, batch_id: int
    ) -> DataFrame:
        return with_statistics(upserts, statistics)

    def _publish(self, trades: DataFrame, batch_id: int) -> None:
        # Range partitioning preserves each symbol's arrival order across files while still splitting hot symbols.
        ordered = trades.repartitionByRange(
            "symbol", *ARRIVAL_ORDER
        ).sortWithinPartitions("symbol", *ARRIVAL_ORDER)
        self.topic.append_in_order(encode_records(ordered), batch_id)


class PriceBoardJob(TransformJob):
    """Transform job that also upserts each symbol's last-arrived deduplicated trade and key count into `board`."""

    def __init__(self, spark: SparkSession, folder: str, statistics: StatisticsSource):
        super().__init__(spark, folder, statistics)
        schema = f"{ENRICHED_SCHEMA}, key_count bigint, msg_seq bigint, pos int"
        self.board = VersionedTable(spark, f"{folder}/board", schema)

    def measures(self) -> list[Column]:
        all_have_seq = F.every(all_not_null("msg_seq"))
        return [
            *super().measures(),
            F.when(all_have_seq, F.min("msg_seq")).alias("first_seq"),
        ]

    def _publish(self, trades: DataFrame, batch_id: int) -> None:
        super()._publish(trades, batch_id)
        prior_board = self.board.read(batch_id - 1)
        if batch_id and self._needs_rebuild(prior_board, trades):
            candidates = self.winners().withColumn("key_count", F.lit(1))
        else:
            deltas = trades.withColumn(
                "key_count", (~F.col("is_update")).cast("bigint")
            ).drop("is_update")
            candidates = deltas.unionByName(prior_board)
        last_trade = F.max_by(
            F.struct(*ENRICHED_COLUMNS, *ARRIVAL_ORDER), F.struct(*ARRIVAL_ORDER)
        )
        board = candidates.groupBy("symbol").agg(
            last_trade.alias("last"), F.sum("key_count").alias("key_count")
        )
        self.board.write(board.select("last.*", "key_count"), batch_id)

    def _needs_rebuild(self, prior_board: DataFrame, trades: DataFrame) -> bool:
        """Return whether the board must be rebuilt from the changelog rather than updated incrementally.

        A rebuild is needed if the job previously ran without a board, or if an out-of-order record
        superseded a board row, so that an earlier upsert may now be the last to have arrived.
        """
        # A batch that arrived entirely after the board's rows has no out-of-order updates, so skip rescanning it.
        is_older = (F.col("msg_seq") < F.lit(self.summary.first_seq)).eqNullSafe(True)
        row_count, older_count = prior_board.agg(
            F.count("*"), F.count_if(is_older)
        ).first()
        if older_count == row_count:
            return row_count == 0
        arrivals = trades.select(
            *TRADE_KEY, F.struct(*ARRIVAL_ORDER).alias("new_arrival")
        )
        superseded = prior_board.join(arrivals, list(TRADE_KEY)).filter(
            F.col("new_arrival") < F.struct(*ARRIVAL_ORDER)
        )
        return not superseded.isEmpty()


class ReplayJob(TransformJob):
    """Transform job with point-in-time ranges: each trade gets the high and low after its message, regardless of lag.

    Records must arrive in `msg_seq` order. Only the previous close is read from `statistics`.
    """

    def __init__(self, spark: SparkSession, folder: str, statistics: StatisticsSource):
        super().__init__(spark, folder, statistics)
        self.ranges = VersionedTable(
            spark, f"{folder}/ranges", RANGE_SCHEMA, "trade_date"
        )

    def _enrich(
        self, upserts: DataFrame, statistics: DataFrame, batch: DataFrame, batch_id: int
    ) -> DataFrame:
        first_ticks = self.arrivals(batch).filter(
            (F.col("pos") == 0) & all_not_null("symbol", "peak")
        )
        peaks = first_ticks.select("msg_seq", *SYMBOL_DAY, F.col("peak").alias("price"))
        prior_ranges = self.ranges.read(
            batch_id - 1, self.ranges.days_of(self.arrivals(batch))
        )
        self.ranges.merge(daily_range(peaks), batch_id, widen_ranges)
        upserts_with_range = merge_prior_ranges(
            with_peak_range(upserts, peaks), prior_ranges
        )
        return with_statistics(
            fill_missing(upserts_with_range, "high", "low"),
            statistics.drop("high", "low"),
        )

    def _publish(self, trades: DataFrame, batch_id: int) -> None:
        # Cache because range partitioning reads its input twice, and the running ranges need a sort each time.
        with cached(trades):
            super()._publish(trades, batch_id)
