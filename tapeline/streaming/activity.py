"""Live views of trading activity: gauges, a leaderboard and bursts. All accept arbitrarily late ticks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    arrival_date,
    interval_number,
    interval_start,
)
from tapeline.operators.cleaning import select_valid_trades
from tapeline.operators.gauges import symbol_gauges
from tapeline.schemas import ARRIVAL_ORDER
from tapeline.sources.stored import VersionedTable
from tapeline.streaming.job import DeduplicatingStreamJob, StreamJob


class GaugesJob(StreamJob):
    """Maintains each symbol's latest price and volume, by arrival order, in `table`."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(
            spark,
            f"{folder}/gauges",
            "metric string, symbol string, gauge_value double",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return symbol_gauges(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, ["symbol", "metric"], batch_id)


class MostActiveJob(DeduplicatingStreamJob):
    """Tracks the most traded symbols per sliding window. Each batch rewrites only the affected hour partitions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        top_n: int = 5,
        slide_ms: int = 5 * MINUTE_MS,
        slides_per_window: int = 3,
    ):
        super().__init__(spark, folder)
        self.places = top_n
        self.slide_ms = slide_ms
        self.slides_per_window = slides_per_window
        schema = "hour_no bigint, window_ms bigint, symbol string, tick_count bigint, place int"
        self.counts = VersionedTable(spark, f"{folder}/counts", schema, "hour_no")

    def prepare(self, stream: DataFrame) -> DataFrame:
        slide_start = interval_start("ts", self.slide_ms).alias("slot_ms")
        return select_valid_trades(stream, arrival_date()).select(
            *ARRIVAL_ORDER, "symbol", slide_start, "arrival_date"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        window_starts = F.array(
            *[
                F.col("slot_ms") - i * self.slide_ms
                for i in range(self.slides_per_window)
            ]
        )
        windowed_ticks = batch.select(
            "symbol", F.explode(window_starts).alias("window_ms")
        )
        counts = windowed_ticks.groupBy("window_ms", "symbol").agg(
            F.count("*").alias("tick_count")
        )
        self.counts.merge(
            counts.withColumn("hour_no", interval_number("window_ms", HOUR_MS)),
            batch_id,
            _merge_counts_and_rank,
        )

    def leaderboard(self) -> DataFrame:
        """Return `window_start`, `place`, `symbol` and `tick_count` for the top symbols of every window so far."""
        start = F.timestamp_millis("window_ms").alias("window_start")
        return (
            self.counts.read()
            .filter(F.col("place") <= self.places)
            .select(start, "place", "symbol", "tick_count")
        )


def _merge_counts_and_rank(stored: DataFrame, counted: DataFrame) -> DataFrame:
    grouped = counted.unionByName(stored.drop("place")).groupBy(
        "hour_no", "window_ms", "symbol"
    )
    rank_window = Window.partitionBy("window_ms").orderBy(
        F.desc("tick_count"), "symbol"
    )
    return grouped.agg(F.sum("tick_count").alias("tick_count")).withColumn(
        "place", F.row_number().over(rank_window)
    )


class BurstsJob(DeduplicatingStreamJob):
    """Sessionizes each symbol's trades into bursts, which end after more than `gap_ms` of inactivity.

    Spark's session windows either need a watermark or rewrite their entire output on every batch. This job
    instead splits bursts at hour boundaries, so each batch rewrites only the affected hour partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_ms: int = 30 * SECOND_MS):
        super().__init__(spark, folder)
        self.gap_ms = gap_ms
        schema = (
            "symbol string, first_ts bigint, last_ts bigint, tick_count bigint, volume double, high double, "
            "low double, hour_no bigint"
        )
        self.table = VersionedTable(spark, f"{folder}/bursts", schema, "hour_no")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_valid_trades(stream, arrival_date(), dated=False)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Ticks in the same `gap_ms` bucket always share a burst, so pre-aggregating by bucket bounds the number of
        # partial bursts per symbol and hour.
        hour = interval_number("ts", HOUR_MS)
        bucket = interval_number("ts", self.gap_ms)
        partials = batch.groupBy(
            "symbol", hour.alias("hour_no"), bucket.alias("cell")
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("tick_count"),
            F.sum("volume").alias("volume"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
        )
        keys = ("symbol", "hour_no")
        self.table.merge(
            partials.drop("cell"),
            batch_id,
            lambda old, new: self._join(new.unionByName(old), *keys),
        )

    def bursts(self) -> DataFrame:
        """Return all bursts so far, merging those that span hour boundaries."""
        partials = self.table.read().drop("hour_no")
        start_offset, end_offset = (
            F.pmod(name, F.lit(HOUR_MS)) for name in ("first_ts", "last_ts")
        )
        near_boundary = (start_offset <= self.gap_ms) | (
            end_offset >= HOUR_MS - self.gap_ms
        )
        return partials.filter(~near_boundary).unionByName(
            self._join(partials.filter(near_boundary), "symbol")
        )

    def _join(self, partials: DataFrame, *keys: str) -> DataFrame:
        """Merge each key's partial bursts that overlap or are within `gap_ms` of each other."""
        window = Window.partitionBy(*keys).orderBy("first_ts", "last_ts")
        prev_max_ts = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partials.withColumn(
                "opens", F.col("first_ts") > F.try_add(prev_max_ts, F.lit(self.gap_ms))
            )
            .withColumn("burst_no", F.count_if("opens").over(window))
            .groupBy(*keys, "burst_no")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("tick_count").alias("tick_count"),
                F.sum("volume").alias("volume"),
                F.max("high").alias("high"),
                F.min("low").alias("low"),
            )
            .drop("burst_no")
        )
