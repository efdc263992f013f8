"""Plans for the end-to-end trade pipeline: feed, raw topic, processed topic, serving table and chart."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.jobs.replays import SkippedRecordsReplay
from tapeline.jobs.stat_store import StatisticsStore
from tapeline.plans import runs
from tapeline.schemas import ARRIVAL_ORDER
from tapeline.sources.tables import load_table, stream_table
from tapeline.sources.workspace import work_folder
from tapeline.streaming.consumer import ConsumerJob, StartingPosition
from tapeline.streaming.ingest import ForwardJob
from tapeline.streaming.system import run_pipeline, run_services_concurrently


def ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and republish the feed, and return the daily highs and lows written to the store."""
    return runs.ingest(spark, folder).store.values()


def forward_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Forward every non-heartbeat frame that has a type, and return the raw topic."""
    job = ForwardJob(spark, work_folder(spark, "forward"))
    return (
        job.run(stream_table(spark, folder, "feed_frames"))
        .topic.read()
        .select("msg_seq", "trade_type", "payload")
    )


def load_previous_close(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert closes from watchlist quotes and return the stored closes. Each run stops at its first invalid quote."""
    store = StatisticsStore(spark, work_folder(spark, "statistics"))
    store.import_closes(load_table(spark, folder, "stat_writes"))
    responses = load_table(spark, folder, "quote_responses")
    watchlists = load_table(spark, folder, "watchlists")
    store.load_quotes(responses, watchlists, stop_at_first_invalid=True)
    return store.closes.read().drop("trade_date")


def transform_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job on the raw topic and return the latest enriched trade per symbol, price and volume."""
    return runs.transform(spark, folder).winners().drop(*ARRIVAL_ORDER)


def flatten_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the raw topic without cleaning, and return the tick records written."""
    return runs.flatten(spark, folder).ticks()


def consume_from_latest(
    spark: SparkSession, folder: str, position: StartingPosition = runs.JOINED_AT
) -> DataFrame:
    """Consume the raw topic from its offsets at `position`, and report skipped and consumed records per partition."""
    job = ConsumerJob(spark, work_folder(spark, "consumer")).join(
        load_table(spark, folder, "raw_records"), position
    )
    return job.run(stream_table(spark, folder, "raw_records")).positions.read()


def recover_skipped_records(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the raw records that consumer groups skipped on restart, and return the replay topic."""
    replay = SkippedRecordsReplay(spark, work_folder(spark, "recovery"))
    return replay.publish(
        load_table(spark, folder, "consumer_commits"),
        load_table(spark, folder, "raw_records"),
    )


def load_serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the processed topic into the time-indexed `trade` table and return the table."""
    return runs.serve(spark, folder).table.read()


def price_chart(spark: SparkSession, folder: str, symbol: str = "ZQVAN") -> DataFrame:
    """Return one symbol's price time series from the serving table."""
    return runs.serve(spark, folder).chart(symbol)


def feed_to_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end on frames and quotes, and return the trades in the serving table."""
    frames = stream_table(spark, folder, "feed_frames", order="msg_seq")
    trades = run_pipeline(
        frames,
        load_table(spark, folder, "quote_responses"),
        work_folder(spark, "chain"),
    ).table.read()
    return trades.select(
        *ARRIVAL_ORDER,
        "symbol",
        "price",
        "volume",
        "high",
        "low",
        "previous_close",
        "event_time"
    )


def stream_concurrent_services(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingestion, quote loading and the main job concurrently, and return the latest trade per key.

    The statistics on the returned trades depend on the relative timing of the jobs.
    """
    frames = stream_table(spark, folder, "feed_frames")
    responses = stream_table(spark, folder, "quote_responses")
    return run_services_concurrently(
        frames, responses, work_folder(spark, "services")
    ).winners()
