"""Helpers for running this package's NumPy code on size-limited batches inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapeline.sources.workers import ship_package_to_executors

# Bytes of text a task processes at a time. Intermediate arrays use tens of times as much memory.
BATCH_BYTES = 2 << 20

# Size limit for the Arrow batches Spark sends to a worker: just under twice `BATCH_BYTES`.
_TRANSFER_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4_000_000


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and lower the Arrow batch size unless the session already sets it.

    Spark's default is 64 MB, and every task holds several times that in memory. The setting is read at execution
    time, so it is left in place on the session.
    """
    ship_package_to_executors(spark)
    if spark.conf.get(_TRANSFER_BYTES_SETTING, None) is None:
        spark.conf.set(_TRANSFER_BYTES_SETTING, str(_TRANSFER_BYTES))


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Prepare the workers, then apply `mapInArrow` with a function that depends on this package."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most `limit`. An oversized item gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + limit,
                    side="right",
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices covering about `BATCH_BYTES` each, without splitting a text. `texts` must not contain nulls."""
    yield from bounded_slices(pc.binary_length(texts).to_numpy(), BATCH_BYTES)
    # Workers are reused across tasks, so Arrow's pool would otherwise retain memory that the executor needs.
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their start offsets. The last offset is the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
