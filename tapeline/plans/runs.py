"""Run streaming jobs to completion over a folder's tables, so that queries can read their outputs."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tapeline.jobs.stat_store import statistics_from_write_log
from tapeline.sources.tables import load_table, stream_table
from tapeline.sources.workspace import work_folder
from tapeline.streaming.dedup import LatestTicksJob
from tapeline.streaming.ingest import IngestJob
from tapeline.streaming.serving import ServingJob
from tapeline.streaming.transform import FlattenJob, TransformJob

# Default starting timestamp for a consumer that subscribes to the raw topic late.
JOINED_AT = datetime(2026, 3, 9, tzinfo=UTC)


def ingest(spark: SparkSession, folder: str) -> IngestJob:
    """Run the ingest job over all feed frames."""
    return IngestJob(spark, work_folder(spark, "ingest")).run(
        stream_table(spark, folder, "feed_frames")
    )


def flatten(spark: SparkSession, folder: str) -> FlattenJob:
    """Run the flatten job over all raw records."""
    return FlattenJob(spark, work_folder(spark, "flatten")).run(
        stream_table(spark, folder, "raw_records")
    )


def transform(
    spark: SparkSession, folder: str, job_type: type[TransformJob] = TransformJob
) -> TransformJob:
    """Run the transform job over all raw records, using statistics from the write log."""
    statistics = statistics_from_write_log(
        lambda: load_table(spark, folder, "stat_writes")
    )
    job = job_type(spark, work_folder(spark, "transform"), statistics)
    return job.run(stream_table(spark, folder, "raw_records", order="msg_seq"))


def latest_ticks(spark: SparkSession, folder: str) -> LatestTicksJob:
    """Run keep-latest deduplication over all decoded messages."""
    job = LatestTicksJob(spark, work_folder(spark, "latest_ticks"))
    return job.run(stream_table(spark, folder, "trade_messages", order="msg_seq"))


def serve(spark: SparkSession, folder: str) -> ServingJob:
    """Run the serving job over all processed records."""
    return ServingJob(spark, work_folder(spark, "serving")).run(
        stream_table(spark, folder, "processed_records")
    )
