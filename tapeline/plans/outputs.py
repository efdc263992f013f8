"""Secondary outputs of the streaming jobs: topics, logs and auxiliary tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.analytics.feed_health import with_lateness
from tapeline.functions.times import arrival_date
from tapeline.operators.messages import ACCEPTED
from tapeline.plans import runs
from tapeline.schemas import ARRIVAL_ORDER
from tapeline.sources.tables import load_table, stream_table
from tapeline.sources.workspace import work_folder
from tapeline.streaming.consumer import StartingPosition, Subscription
from tapeline.streaming.transform import FlattenJob, PriceBoardJob


def ingest_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize an ingest run with daily counts of published frames and of rejected frames by reason."""
    job = runs.ingest(spark, folder)
    published = job.topic.read().select(
        F.col("appended_at").alias("received_at"), F.lit(ACCEPTED).alias("verdict")
    )
    frames = published.unionByName(job.rejected.read().select("received_at", "verdict"))
    grouped_frames = frames.groupBy(arrival_date(), "verdict")
    return grouped_frames.agg(F.count("*").alias("frame_count"))


def raw_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw topic written by the ingest job, with the full payload of every accepted message."""
    return runs.ingest(spark, folder).topic.read().select("msg_seq", "payload")


def stream_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed table of daily ranges maintained by the ingest job."""
    return runs.ingest(spark, folder).store.ranges.read()


def topic_scan(
    spark: SparkSession, folder: str, position: StartingPosition = runs.JOINED_AT
) -> DataFrame:
    """Return the ticks consumed by a flatten job that subscribes to the raw topic at `position`."""
    job = FlattenJob(spark, work_folder(spark, "flatten"))
    subscription = Subscription(spark, job.folder)
    subscription.join(load_table(spark, folder, "raw_records"), position)
    return job.run(
        subscription.consumed(stream_table(spark, folder, "raw_records"))
    ).ticks()


def append_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unkeyed JSON records appended by the flatten job."""
    return runs.flatten(spark, folder).records()


def upsert_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keyed JSON records that the transform job writes to the processed topic."""
    return (
        runs.transform(spark, folder)
        .topic.read()
        .select(*ARRIVAL_ORDER, "record_key", "payload")
    )


def stream_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Return every enriched trade published by the transform job, with its position in arrival order."""
    return runs.transform(spark, folder).published()


def stream_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest-trade-per-symbol table after an uninterrupted run of the transform job."""
    return runs.transform(spark, folder, PriceBoardJob).board.read()


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changelog emitted by streaming keep-latest deduplication."""
    return runs.latest_ticks(spark, folder).changelog.read()


def stream_late_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the out-of-order ticks that streaming deduplication emitted after a newer tick for the same symbol."""
    return with_lateness(stream_dedup(spark, folder)).filter(F.col("lateness_ms") > 0)
