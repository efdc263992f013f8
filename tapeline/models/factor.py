"""The market factor: the leading singular vector of the symbols' return vectors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.models.returns import MIN_RETURNS
from tapeline.sources.workspace import materialize

# Up to this many hours, the full hours-by-hours Gram matrix (at most 2 MB) is computed in a single pass.
DIRECT_HOURS = 512

_BLOCK_WIDTH = 32
_TOLERANCE = 1e-12


def factor_loadings(
    returns: DataFrame, min_returns: int = MIN_RETURNS, direct_hours: int = DIRECT_HOURS
) -> DataFrame:
    """Compute each symbol's `loading`: the dot product of its unit return vector with the market factor.

    The factor's sign is chosen so that the sum of the loadings is non-negative. Per-symbol data stays
    distributed; only matrices with one row per hour of history are collected or broadcast.
    """
    log_return = F.col("log_return")
    series = F.collect_list(F.struct("hour", "log_return"))
    vectors = (
        returns.groupBy("symbol")
        .agg(
            series.alias("series"),
            F.sqrt(F.sum(log_return * log_return)).alias("length"),
        )
        .filter((F.size("series") >= min_returns) & (F.col("length") > 0))
        .select(
            "symbol",
            F.col("series.hour").alias("hours"),
            F.transform(
                "series.log_return", lambda value: value / F.col("length")
            ).alias("weights"),
        )
    )
    vectors = materialize(vectors, "return_vectors")
    entries = vectors.select(
        "symbol", F.inline(F.arrays_zip("hours", "weights")).alias("hour", "weight")
    )
    totals = (
        entries.groupBy("hour")
        .agg(F.sum("weight").alias("total"))
        .toArrow()
        .sort_by("hour")
    )
    hours = totals["hour"].to_numpy()

    factor = np.zeros(0)
    if len(hours):
        width = (
            len(hours)
            if len(hours) <= direct_hours
            else min(_BLOCK_WIDTH, direct_hours)
        )
        factor = leading_eigenvector(
            lambda block: _multiply_gram(vectors, hours, block), len(hours), width
        )
        factor *= -1 if factor @ totals["total"].to_numpy() < 0 else 1
    hourly_factor = returns.sparkSession.createDataFrame(
        pa.table({"hour": hours, "factor": factor})
    )
    return (
        entries.join(hourly_factor, "hour")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.sum(F.col("weight") * F.col("factor")).alias("loading"),
        )
    )


def leading_eigenvector(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, width: int
) -> np.ndarray:
    """Compute the leading eigenvector of a positive semi-definite matrix using matrix-free block Lanczos.

    Each multiplication extends the basis by `width` vectors, so only one is needed when `width` equals `size`.
    """
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    basis = np.empty((size, 0))
    products = np.empty((size, 0))
    while True:
        product = multiply(block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, product])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        ritz_value = eigenvalues[-1]
        ritz_vector = basis @ eigenvectors[:, -1]
        residual = np.linalg.norm(
            products @ eigenvectors[:, -1] - ritz_value * ritz_vector
        )
        if basis.shape[1] == size or residual <= _TOLERANCE * ritz_value:
            return ritz_vector
        block = np.linalg.qr(np.hstack([basis, product]))[0][:, basis.shape[1] :]


def _multiply_gram(
    vectors: DataFrame, hours: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute `X.T @ X @ block`, where X has one row per symbol, by summing per-partition partial products."""
    broadcast = vectors.sparkSession.sparkContext.broadcast((hours, block))
    chunk_size = max(1, 2**22 // len(hours))

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        all_hours, right = broadcast.value
        total = np.zeros_like(right)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                rows = np.repeat(np.arange(len(chunk)), chunk["hours"].value_lengths())
                dense = np.zeros((len(chunk), len(all_hours)))
                dense[rows, all_hours.searchsorted(chunk["hours"].flatten())] = chunk[
                    "weights"
                ].flatten()
                total += dense.T @ (dense @ right)
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_products = vectors.select("hours", "weights").mapInArrow(
        multiply_partition, "cell bigint, value double"
    )
    cells = (
        partial_products.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    broadcast.unpersist()
    return cells["value"].to_numpy().reshape(block.shape)
