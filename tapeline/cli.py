"""Command-line interface with one subcommand per job, each taking input and output locations."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import MILLIS_PER_UNIT
from tapeline.jobs import exports
from tapeline.jobs.late_ticks import CorrectedStatisticsStore
from tapeline.jobs.replays import CaptureReplay, SkippedRecordsReplay
from tapeline.jobs.snapshots import DailySnapshots
from tapeline.jobs.stat_store import StatisticsStore, statistics_from_write_log
from tapeline.operators.cleaning import convert_to_millis
from tapeline.plans.catalog import named_queries
from tapeline.schemas import ARRIVAL_ORDER
from tapeline.session import build_session
from tapeline.sources import kafka
from tapeline.sources.captures import read_captures, write_captures
from tapeline.sources.compaction import DEFAULT_FILE_ROWS
from tapeline.sources.tables import read_batch, read_stream, write_table
from tapeline.streaming.activity import BurstsJob, GaugesJob, MostActiveJob
from tapeline.streaming.candles import MinuteBarsJob
from tapeline.streaming.consumer import ConsumerJob, StartingPosition, Subscription
from tapeline.streaming.dedup import DailyLatestTicksJob, LatestTicksJob
from tapeline.streaming.extremes import DailyExtremesJob, RunningExtremesJob
from tapeline.streaming.ingest import ForwardJob, IngestJob
from tapeline.streaming.mirror import KafkaMirrorJob
from tapeline.streaming.moves import LiveCloseJob, MoveAlertsJob
from tapeline.streaming.producers import Feed, MergedFeedsJob, merged_ticks
from tapeline.streaming.serving import ServingJob
from tapeline.streaming.system import run_pipeline, run_services_concurrently
from tapeline.streaming.transform import (
    FlattenJob,
    PriceBoardJob,
    TransformJob,
    processed_records,
)

Handler = Callable[[SparkSession, Namespace], None]

# Maps each live view to (job class, source table, whether it reads the statistics write log).
LIVE_VIEWS = {
    "latest-ticks": (LatestTicksJob, "trade_messages", False),
    "daily-latest-ticks": (DailyLatestTicksJob, "ticks", False),
    "daily-extremes": (DailyExtremesJob, "ticks", False),
    "running-extremes": (RunningExtremesJob, "trade_messages", False),
    "gauges": (GaugesJob, "ticks", False),
    "minute-bars": (MinuteBarsJob, "ticks", False),
    "most-active": (MostActiveJob, "ticks", False),
    "bursts": (BurstsJob, "ticks", False),
    "live-close": (LiveCloseJob, "trade_messages", True),
    "move-alerts": (MoveAlertsJob, "ticks", True),
}


def _position(text: str) -> StartingPosition:
    if text in ("earliest", "latest"):
        return text
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _client_option(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


OPTIONS = {
    "frames": {"help": "feed frames (Parquet)"},
    "raw": {
        "help": "raw topic records (Parquet; for flatten and transform also kafka://SERVERS/TOPIC)"
    },
    "processed": {"help": "processed topic records (Parquet)"},
    "broker": {
        "help": "the processed topic as kafka://SERVERS/TOPIC, or a Parquet folder of its broker records"
    },
    "commits": {"help": "positions that consumer groups saved (Parquet)"},
    "feed": {
        "action": "append",
        "nargs": "+",
        "metavar": "WORD",
        "help": "PRODUCER RAW [UNIT]: a producer's name, its raw topic and its time unit; repeat for each",
    },
    "transformed": {
        "help": "output folder of a transform job, whose topic is to be read"
    },
    "ticks": {"help": "archived ticks (Parquet)"},
    "messages": {"help": "decoded trade messages (Parquet)"},
    "quotes": {"help": "quote responses (Parquet)"},
    "watchlists": {"help": "watchlists (Parquet)"},
    "stat-writes": {"help": "write log of a key-value statistics store (Parquet)"},
    "store": {"help": "statistics store, such as OUTPUT/statistics of an ingest job"},
    "captures": {"help": "capture file, or folder of them"},
    "serving": {"help": "output folder of a serve job"},
    "tables": {"help": "folder that holds TABLE.parquet for each input table"},
    "input": {"help": "the table that the view streams (Parquet)"},
    "output": {"help": "folder for the job's tables and progress"},
    "to": {"help": "kafka://SERVERS/TOPIC"},
    "symbol": {"help": "the symbol, exactly as it is traded"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "a query; see tapeline --list-queries",
    },
    "view": {"choices": list(LIVE_VIEWS), "help": "the view to keep"},
    "basis": {
        "choices": ["tick", "message"],
        "default": "tick",
        "help": "ranges of all ticks, or of message peaks",
    },
    "day": {"type": date.fromisoformat, "help": "load only this day's quotes"},
    "start": {
        "type": _position,
        "default": "earliest",
        "help": "earliest (default), latest or an ISO time",
    },
    "every": {
        "help": 'keep running, with a batch at this interval, such as "10 seconds"'
    },
    "files-per-batch": {
        "type": int,
        "help": "most input files in one micro-batch, in place of the limit on bytes",
    },
    "records-per-batch": {
        "type": int,
        "default": kafka.DEFAULT_BATCH_RECORDS,
        "help": "most Kafka records in one",
    },
    "group": {"help": "Kafka consumer group"},
    "client-option": {
        "type": _client_option,
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "for Kafka",
    },
    "time-unit": {
        "choices": list(MILLIS_PER_UNIT),
        "default": "millis",
        "help": "unit of the input's trade times",
    },
    "through": {
        "type": date.fromisoformat,
        "help": "last day to close; by default the last on which a tick arrived",
    },
    "file-rows": {
        "type": int,
        "default": DEFAULT_FILE_ROWS,
        "help": "rows in a compacted file",
    },
    "board": {"action": "store_true", "help": "also keep the latest trade per symbol"},
    "skip-invalid": {
        "action": "store_true",
        "help": "skip a bad quote instead of ending its run",
    },
}

_TRIGGER_USAGE = "[every] [files-per-batch]"
_CONSUMER_USAGE = "[start] [group] [client-option] [records-per-batch]"
_COMMANDS: dict[Handler, str] = {}


def command(usage: str) -> Callable[[Handler], Handler]:
    """Register a subcommand. In `usage`, `[name]` is optional and `a|b` is a required, mutually exclusive group."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[handler] = usage
        return handler

    return register


@command(f"frames output {_TRIGGER_USAGE}")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate frames, track daily highs and lows, and publish accepted messages."""
    IngestJob(spark, args.output).run(_read_frame_stream(spark, args), args.every)


@command(f"frames output {_TRIGGER_USAGE}")
def forward(spark: SparkSession, args: Namespace) -> None:
    """Publish all frames that have a type, except heartbeats."""
    ForwardJob(spark, args.output).run(_read_frame_stream(spark, args), args.every)


@command("quotes store [watchlists] [stat-writes] [day] [skip-invalid]")
def load_closes(spark: SparkSession, args: Namespace) -> None:
    """Load previous closes from quotes, first importing closes from a write log if one is given."""
    store = StatisticsStore(spark, args.store)
    responses_df = read_batch(spark, "quote_responses", args.quotes)
    if args.stat_writes:
        store.import_closes(read_batch(spark, "stat_writes", args.stat_writes))
    if args.day:
        responses_df = responses_df.filter(F.col("trade_date") == args.day)
    watchlists_df = (
        read_batch(spark, "watchlists", args.watchlists) if args.watchlists else None
    )
    store.load_quotes(
        responses_df, watchlists_df, stop_at_first_invalid=not args.skip_invalid
    )


@command(f"raw stat-writes|store output [board] {_CONSUMER_USAGE} {_TRIGGER_USAGE}")
def transform(spark: SparkSession, args: Namespace) -> None:
    """Run the main job: flatten, deduplicate, enrich and publish by symbol."""
    if args.store:
        statistics = StatisticsStore(spark, args.store).daily
    else:
        statistics = statistics_from_write_log(
            lambda: read_batch(spark, "stat_writes", args.stat_writes)
        )
    job = (PriceBoardJob if args.board else TransformJob)(
        spark, args.output, statistics
    )
    job.run(_read_raw_stream(spark, args, args.raw, args.output), args.every)


@command(f"raw output {_CONSUMER_USAGE} {_TRIGGER_USAGE}")
def flatten(spark: SparkSession, args: Namespace) -> None:
    """Flatten raw messages into five-column JSON tick records."""
    FlattenJob(spark, args.output).run(
        _read_raw_stream(spark, args, args.raw, args.output), args.every
    )


@command(f"raw output [start] {_TRIGGER_USAGE}")
def consume(spark: SparkSession, args: Namespace) -> None:
    """Consume the raw topic from a starting position, tracking offsets and counts per partition."""
    job = ConsumerJob(spark, args.output).join(
        read_batch(spark, "raw_records", args.raw), args.start
    )
    job.run(
        read_stream(spark, "raw_records", args.raw, args.files_per_batch), args.every
    )


@command(f"feed output {_CONSUMER_USAGE} {_TRIGGER_USAGE}")
def merge_feeds(spark: SparkSession, args: Namespace) -> None:
    """Merge the raw topics of several producers into one tick table, using each producer's time unit."""
    feeds = []
    for feed_args in args.feed:
        if len(feed_args) not in (2, 3) or not set(feed_args[2:]) <= set(
            MILLIS_PER_UNIT
        ):
            raise SystemExit(
                f"--feed takes PRODUCER RAW and optionally one of {', '.join(MILLIS_PER_UNIT)}."
            )
        producer, location, *unit = feed_args
        feeds.append(
            Feed(
                producer,
                _read_raw_stream(
                    spark, args, location, f"{args.output}/feed_{len(feeds)}"
                ),
                *unit,
            )
        )
    MergedFeedsJob(spark, args.output).run(merged_ticks(feeds), args.every)


@command("commits raw output")
def recover(spark: SparkSession, args: Namespace) -> None:
    """Republish raw records that consumer groups skipped on restart."""
    commits_df = read_batch(spark, "consumer_commits", args.commits)
    records_df = read_batch(spark, "raw_records", args.raw)
    SkippedRecordsReplay(spark, args.output).publish(commits_df, records_df)


@command(
    f"processed|transformed|broker output [time-unit] {_CONSUMER_USAGE} {_TRIGGER_USAGE}"
)
def serve(spark: SparkSession, args: Namespace) -> None:
    """Load the processed topic into the serving table."""
    if args.broker:
        id_cols = kafka.BROKER_IDENTITY
        records_df = _read_processed_stream(spark, args)
    elif args.start != "earliest":
        raise SystemExit(
            "--start needs --broker, as only a broker's records have offsets."
        )
    elif args.transformed:
        id_cols = ARRIVAL_ORDER
        records_df = processed_records(spark, args.transformed, args.files_per_batch)
    else:
        id_cols = ["record_seq"]
        records_df = read_stream(
            spark, "processed_records", args.processed, args.files_per_batch
        )
    ServingJob(spark, args.output, id_cols, args.time_unit).run(records_df, args.every)


@command("serving [file-rows]")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the serving table into files clustered by symbol, and print the superseded directories."""
    for superseded_dir in ServingJob.open(spark, args.serving).table.compact(
        args.file_rows
    ):
        print(superseded_dir)


@command("serving symbol [output]")
def chart(spark: SparkSession, args: Namespace) -> None:
    """Show or write the price history of one symbol."""
    _write_or_show(
        ServingJob(spark, args.serving).chart(args.symbol), args.output, "chart"
    )


@command("frames quotes output [files-per-batch]")
def chain(spark: SparkSession, args: Namespace) -> None:
    """Run quote loading, ingest, transform and serving sequentially."""
    run_pipeline(
        _read_frame_stream(spark, args),
        read_batch(spark, "quote_responses", args.quotes),
        args.output,
    )


@command(f"frames quotes output {_TRIGGER_USAGE}")
def services(spark: SparkSession, args: Namespace) -> None:
    """Run ingest, quote loading and the main job concurrently."""
    responses_df = read_stream(
        spark, "quote_responses", args.quotes, args.files_per_batch
    )
    run_services_concurrently(
        _read_frame_stream(spark, args), responses_df, args.output, args.every
    )


@command(f"view input output [stat-writes] [time-unit] {_TRIGGER_USAGE}")
def live(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming job that maintains a live view."""
    job_class, table_name, reads_write_log = LIVE_VIEWS[args.view]
    if reads_write_log and not args.stat_writes:
        raise SystemExit(f"The view {args.view} needs --stat-writes.")
    sources = (
        [lambda: read_batch(spark, "stat_writes", args.stat_writes)]
        if reads_write_log
        else []
    )
    job = job_class(spark, args.output, *sources)
    job.run(
        convert_to_millis(
            read_stream(spark, table_name, args.input, args.files_per_batch),
            args.time_unit,
        ),
        args.every,
    )


@command("ticks output [time-unit]")
def close_minute_bars(spark: SparkSession, args: Namespace) -> None:
    """Permanently finalize the minute-bars view: process the remaining ticks and flush the open bars."""
    MinuteBarsJob(spark, args.output).run(
        convert_to_millis(read_stream(spark, "ticks", args.ticks), args.time_unit)
    ).end_feed()


@command(f"raw|transformed to output [client-option] {_TRIGGER_USAGE}")
def mirror(spark: SparkSession, args: Namespace) -> None:
    """Mirror a file-based topic to Kafka."""
    if args.transformed:
        records_df = processed_records(spark, args.transformed, args.files_per_batch)
    else:
        records_df = read_stream(spark, "raw_records", args.raw, args.files_per_batch)
    topic = kafka.Topic(args.to, client_options=dict(args.client_option or ()))
    KafkaMirrorJob(spark, args.output, topic).run(records_df, args.every)


@command("ticks quotes output [basis] [time-unit]")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the enriched trades from archived ticks."""
    ticks_df = read_batch(spark, "ticks", args.ticks)
    responses_df = read_batch(spark, "quote_responses", args.quotes)
    exports.backfill_trades(
        ticks_df, responses_df, args.output, args.basis, args.time_unit
    )


@command("frames output")
def screen(spark: SparkSession, args: Namespace) -> None:
    """Validate landed frames and quarantine the invalid ones."""
    exports.quarantine_frames(
        read_batch(spark, "feed_frames", args.frames), args.output
    )


@command("raw output")
def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the raw topic as typed, nested messages."""
    exports.archive_messages(read_batch(spark, "raw_records", args.raw), args.output)


@command("ticks output")
def replay_changelog(spark: SparkSession, args: Namespace) -> None:
    """Write the exact changelog of keep-latest deduplication."""
    exports.publish_changelog(read_batch(spark, "ticks", args.ticks), args.output)


@command("stat-writes output")
def daily_stats(spark: SparkSession, args: Namespace) -> None:
    """Store a statistics write log as a typed daily table."""
    exports.store_daily_statistics(
        read_batch(spark, "stat_writes", args.stat_writes), args.output
    )


@command("ticks output")
def bars(spark: SparkSession, args: Namespace) -> None:
    """Store one-minute, five-minute and hourly candles."""
    exports.store_bars(read_batch(spark, "ticks", args.ticks), args.output)


@command("processed output")
def merge_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Merge complete days of the processed topic into the daily snapshots."""
    DailySnapshots(spark, args.output).merge(
        read_batch(spark, "processed_records", args.processed)
    )


@command("ticks output [through]")
def close_days(spark: SparkSession, args: Namespace) -> None:
    """Store daily statistics from on-time ticks."""
    CorrectedStatisticsStore(spark, args.output).close_days(
        read_batch(spark, "ticks", args.ticks), args.through
    )


@command("ticks output")
def merge_late(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving ticks into the statistics written by close-days."""
    CorrectedStatisticsStore(spark, args.output).merge_late(
        read_batch(spark, "ticks", args.ticks)
    )


@command("messages captures")
def export_captures(spark: SparkSession, args: Namespace) -> None:
    """Write messages as hourly capture files."""
    write_captures(read_batch(spark, "trade_messages", args.messages), args.captures)


@command("captures output")
def import_captures(spark: SparkSession, args: Namespace) -> None:
    """Import ticks from capture files into a table."""
    write_table(read_captures(spark, args.captures), args.output, "captured_ticks")


@command("captures output")
def replay_captures(spark: SparkSession, args: Namespace) -> None:
    """Replay messages from capture files to a raw topic in place of the live feed."""
    CaptureReplay(spark, args.output).publish(args.captures)


@command("name tables [output]")
def query(spark: SparkSession, args: Namespace) -> None:
    """Show or write the result of a named query."""
    _write_or_show(
        named_queries()[args.name](spark, args.tables), args.output, args.name
    )


class _ListQueries(argparse.Action):
    def __call__(self, parser, *_) -> None:
        for name, query_fn in named_queries().items():
            print(f"{name}: {query_fn.__doc__}")
        parser.exit()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="tapeline", description="Stock-trade jobs on Apache Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--list-queries",
        action=_ListQueries,
        nargs=0,
        help="say what each named query returns",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, usage in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for token in usage.split():
            if "|" in token:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for option in token.split("|"):
                    exclusive_group.add_argument(f"--{option}", **OPTIONS[option])
            else:
                option = token.strip("[]")
                subparser.add_argument(
                    f"--{option}", required=option == token, **OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapeline").setLevel(logging.INFO)
    args.handler(build_session(args.master), args)


def _read_frame_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_stream(spark, "feed_frames", args.frames, args.files_per_batch)


def _build_topic(args: Namespace, location: str) -> kafka.Topic:
    batch_limits = args.records_per_batch, args.files_per_batch
    return kafka.Topic(
        location, args.group, args.start, *batch_limits, dict(args.client_option or ())
    )


def _read_raw_stream(
    spark: SparkSession, args: Namespace, location: str, subscription_dir: str
) -> DataFrame:
    """Stream a raw topic from the position set by `--start` on the job's first run."""
    if location.startswith(kafka.URI_PREFIX):
        return kafka.as_raw_records(_build_topic(args, location).read(spark))
    subscription = Subscription(spark, subscription_dir)
    subscription.join(read_batch(spark, "raw_records", location), args.start)
    return subscription.consumed(
        read_stream(spark, "raw_records", location, args.files_per_batch)
    )


def _read_processed_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream the processed topic from Kafka or a directory of broker records, using the first run's `--start`."""
    topic = _build_topic(args, args.broker)
    records_df = kafka.as_processed_records(topic.read(spark))
    if topic.is_broker:
        return records_df
    subscription = Subscription(spark, args.output)
    existing_df = spark.read.schema(kafka.BROKER_RECORD_SCHEMA).parquet(args.broker)
    subscription.join(kafka.as_processed_records(existing_df), args.start)
    return subscription.consumed(records_df)


def _write_or_show(df: DataFrame, output_dir: str | None, table_name: str) -> None:
    if output_dir:
        write_table(df, output_dir, table_name)
    else:
        df.show(truncate=False)
