"""Read and write feed captures: files that each contain a JSON array of messages, with any formatting.

Captures written by this library are partitioned into `hour=N` directories, where N is hours since the epoch.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.functions.evaluation import with_pushdown_barrier
from tapeline.functions.strict_json import encode_json
from tapeline.functions.times import HOUR_MS, interval_number
from tapeline.operators.messages import flatten_ticks
from tapeline.schemas import TICK_COLUMNS, TRADES_TYPE
from tapeline.session import shuffle_partitions
from tapeline.sources.json_arrays import read_elements

MESSAGE_TYPE = f"struct<data: {TRADES_TYPE}, type: string>"


def write_captures(messages: DataFrame, output_dir: str) -> None:
    """Write deduplicated messages in sequence order, one per line. `output_dir` must not already exist.

    Each file is streamed from sorted rows, so its size is not limited by memory.
    """
    hour_window = Window.partitionBy("hour").orderBy("msg_seq")
    prefix = F.when(F.row_number().over(hour_window) == 1, "[\n").otherwise("")
    suffix = F.when(F.lead("msg_seq").over(hour_window).isNull(), "\n]").otherwise(",")
    lines = (
        messages.select(
            interval_number(F.unix_millis("received_at"), HOUR_MS).alias("hour"),
            "msg_seq",
            encode_json(
                F.col("trades").alias("data"), F.col("trade_type").alias("type")
            ).alias("text"),
        )
        .distinct()
        .repartition(shuffle_partitions(messages.sparkSession), "hour")
        .withColumn("line", F.concat(prefix, "text", suffix))
        .sortWithinPartitions("hour", "msg_seq")
    )
    lines.select("hour", "line").write.partitionBy("hour").text(output_dir)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read ticks from a capture file or directory, keyed by `capture_file`, `message_no` and `pos`.

    `capture_hour` is null for files outside an `hour=N` partition. A malformed file or message fails the import.
    """
    epoch_hour = F.regexp_extract("file", r"/hour=(-?\d+)/[^/]+$", 1).try_cast("bigint")
    messages = read_elements(spark, path).select(
        F.col("file").alias("capture_file"),
        F.timestamp_millis(epoch_hour * HOUR_MS).alias("capture_hour"),
        F.col("element_no").alias("msg_seq"),
        with_pushdown_barrier(parse_message("text")).alias("message"),
    )
    unpacked = messages.withColumns(
        {"trade_type": F.col("message.type"), "trades": F.col("message.data")}
    )
    return flatten_ticks(unpacked, "capture_file", "capture_hour").select(
        "capture_file",
        "capture_hour",
        F.col("msg_seq").alias("message_no"),
        "pos",
        *TICK_COLUMNS,
    )


def parse_message(json_column: str) -> Column:
    """Parse a captured message into `data` and `type`, failing if it does not match `MESSAGE_TYPE`."""
    return F.from_json(json_column, MESSAGE_TYPE, {"mode": "FAILFAST"})
