"""Stateful streaming queries, each run until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.plans import runs
from tapeline.sources.tables import load_table, stream_table
from tapeline.sources.workspace import work_folder
from tapeline.streaming.activity import BurstsJob, GaugesJob, MostActiveJob
from tapeline.streaming.candles import MinuteBarsJob
from tapeline.streaming.dedup import DailyLatestTicksJob
from tapeline.streaming.extremes import DailyExtremesJob, RunningExtremesJob
from tapeline.streaming.moves import LiveCloseJob, MoveAlertsJob


def stream_dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest tick per symbol, price and volume, with no limit on lateness."""
    return runs.latest_ticks(spark, folder).winners()


def stream_dedup_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest tick per day, symbol, price and volume, among ticks within one day of stream time."""
    job = DailyLatestTicksJob(spark, work_folder(spark, "daily_latest_ticks"))
    return job.run(stream_table(spark, folder, "ticks", order="received_at")).winners()


def stream_daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live table of each symbol's true daily high and low."""
    job = DailyExtremesJob(spark, work_folder(spark, "daily_extremes"))
    return job.run(stream_table(spark, folder, "ticks")).table.read()


def stream_running_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each tick with its symbol's running daily high and low as of the end of its message."""
    job = RunningExtremesJob(spark, work_folder(spark, "running_extremes"))
    return job.run(
        stream_table(spark, folder, "trade_messages", order="msg_seq")
    ).stamped.read()


def stream_enrich_live_close(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each complete tick with its change from the previous close stored as of its arrival time."""
    job = LiveCloseJob(
        spark,
        work_folder(spark, "live_close"),
        lambda: load_table(spark, folder, "stat_writes"),
    )
    return job.run(stream_table(spark, folder, "trade_messages")).enriched.read()


def stream_symbol_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monitoring gauges: last price and last volume per symbol."""
    return (
        GaugesJob(spark, work_folder(spark, "gauges"))
        .run(stream_table(spark, folder, "ticks"))
        .table.read()
    )


def stream_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build final one-minute bars from ticks that arrive within two minutes of their event time."""
    job = MinuteBarsJob(spark, work_folder(spark, "minute_bars"))
    return (
        job.run(stream_table(spark, folder, "ticks", order="received_at"))
        .end_feed()
        .output.read()
    )


def stream_most_active(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most traded symbols per 15-minute window, sliding every five minutes."""
    job = MostActiveJob(spark, work_folder(spark, "most_active"))
    return job.run(stream_table(spark, folder, "ticks")).leaderboard()


def stream_trade_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each symbol's trades into bursts separated by more than 30 seconds of inactivity."""
    return (
        BurstsJob(spark, work_folder(spark, "bursts"))
        .run(stream_table(spark, folder, "ticks"))
        .bursts()
    )


def stream_move_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per symbol, day and direction for a 3% move from the previous close."""
    job = MoveAlertsJob(
        spark,
        work_folder(spark, "move_alerts"),
        lambda: load_table(spark, folder, "stat_writes"),
    )
    return job.run(stream_table(spark, folder, "ticks", order="msg_seq")).alerts.read()
