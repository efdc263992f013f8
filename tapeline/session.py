"""Helpers for creating a Spark session, temporarily overriding its settings and caching DataFrames."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let multiple tasks scan a file's row groups even when it is only a few megabytes.
    "spark.sql.files.openCostInBytes": "512k",
    # Capturing each expression's call site costs several JVM calls in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Config key for the maximum total size of input files per micro-batch, in bytes.
BATCH_BYTES_SETTING = "spark.tapeline.batchBytes"
_BATCH_BYTES_PER_TASK = 64 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("tapeline").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lineage is preserved, so it can be recomputed after executor loss."""
    if rows.is_cached:
        yield rows
        return
    # Let AQE coalesce partitions; otherwise a cached shuffle keeps all of them, however few rows it has.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit in bytes. The default scales with the number of shuffle partitions."""
    return int(
        spark.conf.get(
            BATCH_BYTES_SETTING, str(_BATCH_BYTES_PER_TASK * shuffle_partitions(spark))
        )
    )
