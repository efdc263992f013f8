"""Batch and streaming readers for input tables, and helpers for full-refresh output tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapeline.schemas import TABLES
from tapeline.session import batch_bytes
from tapeline.sources import files
from tapeline.sources.workspace import work_folder

_TOPICS = {"raw_records", "processed_records"}
_JSON_TABLES = {"feed_frames", "quote_responses", *_TOPICS}

# A single file in this size range holds enough JSON to keep every core busy, but has too few row groups
# to be scanned in parallel.
_REPARTITION_BYTES_RANGE = range(256 << 10, 256 << 20)

# Target file size when splitting an archive for replay, capped at the micro-batch size.
_REPLAY_FILE_BYTES = 32 << 20


def read_batch(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read the Parquet file or folder at `path` with the declared schema of `table`."""
    return _maybe_repartition(
        spark.read.schema(TABLES[table]).parquet(path), table, path
    )


def read_stream(
    spark: SparkSession,
    table: str,
    path: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or the files landing in a folder, as a stream, oldest file first.

    Micro-batch size is limited by `batch_limit`.
    """
    reader = spark.readStream.schema(TABLES[table]).options(
        **batch_limit(spark, files_per_batch, bytes_per_batch)
    )
    if files.file_size(spark, path) is None:
        # Topic folders have one subfolder per batch, which must not be inferred as a partition column.
        return reader.option("recursiveFileLookup", table in _TOPICS).parquet(path)
    # The file stream source accepts a folder or a glob, but not a plain file path.
    folder, separator, filename = path.rpartition("/")
    return _maybe_repartition(
        reader.parquet(f"{folder}{separator}{{{filename}}}"), table, path
    )


def batch_limit(
    spark: SparkSession,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> dict[str, int]:
    """Return the file stream option that limits micro-batches by file count or bytes (default: `batch_bytes`)."""
    if files_per_batch:
        return {"maxFilesPerTrigger": files_per_batch}
    return {"maxBytesPerTrigger": bytes_per_batch or batch_bytes(spark)}


def replay_archive(spark: SparkSession, table: str, path: str, order: str) -> DataFrame:
    """Replay a possibly unsorted archive as a stream of bounded micro-batches, ascending by the `order` column.

    Rows with the same `order` value arrive in the same batch. An archive too large for one batch is first
    range-partitioned into the shared folder.
    """
    size = files.total_size(spark, path)
    limit = batch_bytes(spark)
    if size > limit:
        df = spark.read.schema(TABLES[table]).parquet(path)
        path = work_folder(spark, f"{table}_in_order")
        df.repartitionByRange(
            -(-size // min(limit, _REPLAY_FILE_BYTES)), order
        ).write.parquet(path)
        files.set_mtimes_in_name_order(spark, path)
    return read_stream(spark, table, path)


def load_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read `folder/TABLE.parquet` as a batch."""
    return read_batch(spark, table, f"{folder}/{table}.parquet")


def stream_table(
    spark: SparkSession, folder: str, table: str, order: str | None = None
) -> DataFrame:
    """Read `folder/TABLE.parquet` as a stream of bounded micro-batches, ascending by the `order` column if given."""
    path = f"{folder}/{table}.parquet"
    return (
        replay_archive(spark, table, path, order)
        if order
        else read_stream(spark, table, path)
    )


def write_table(
    df: DataFrame, folder: str, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the contents of `folder/table` with `df` and read the result back.

    Data is written to a new `version=N` subfolder, which only becomes current once it is complete. Readers
    therefore see the last good version if a rebuild fails or is still running.
    """
    path = f"{folder}/{table}/version={max(_list_versions(df.sparkSession, folder, table), default=-1) + 1}"
    # Rebalancing writes one file per small partition and splits large partitions across tasks.
    rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
    rebalanced_df.write.partitionBy(*partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
    )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the latest complete version of a table written by `write_table`."""
    for version in sorted(_list_versions(spark, folder, table), reverse=True):
        path = f"{folder}/{table}/version={version}"
        if files.exists(spark, f"{path}/_SUCCESS"):
            return spark.read.parquet(path)
    raise FileNotFoundError(f"No complete version of {folder}/{table}.")


def _list_versions(spark: SparkSession, folder: str, table: str) -> list[int]:
    return [
        int(version)
        for version in files.partition_values(spark, f"{folder}/{table}", "version")
    ]


def _maybe_repartition(df: DataFrame, table: str, path: str) -> DataFrame:
    spark = df.sparkSession
    if (
        table in _JSON_TABLES
        and (files.file_size(spark, path) or 0) in _REPARTITION_BYTES_RANGE
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
