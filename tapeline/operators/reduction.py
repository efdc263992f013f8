"""Reduce rows by a high-cardinality key, keeping task size bounded as the input grows.

Spark reduces each input split map-side, so one task holds a whole split, and then shuffles all keys into the
session's fixed number of partitions. The map-side step only benefits hot keys, so the rest are repartitioned directly
into as many tasks as they need. Hot keys are detected by sampling: results don't depend on it, and every row is read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.operators.slices import (
    hot_group_threshold,
    rows_per_task,
    sample_stride,
    estimate_task_count,
)

_KEY_HASH = "_key_hash"


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Apply `reduce_fn`, which takes a DataFrame and its grouping columns and reduces each group independently.

    Runs one narrow scan to sample `df`. If `df` is expensive, pass `sized_like`, with the same keys, to sample instead.
    """
    if df.isStreaming:
        return reduce_fn(df, keys)
    row_count, hot_hashes = _estimate_count_and_hot_keys(
        df if sized_like is None else sized_like, keys, rows_per_task(df)
    )
    num_partitions = estimate_task_count(df, row_count)
    if not num_partitions:
        return reduce_fn(df, keys)

    # Grouping normalises floating-point keys, so it can reuse a partitioning on their hash but not on the keys.
    key_hash = F.xxhash64(*keys)

    def reduce_subset(subset: DataFrame) -> DataFrame:
        # Put the hash last so that sorting keeps similar rows together, which improves compression.
        return reduce_fn(
            subset.withColumn(_KEY_HASH, key_hash), [*keys, _KEY_HASH]
        ).drop(_KEY_HASH)

    cold_result = reduce_subset(
        df.filter(~key_hash.isin(hot_hashes)).repartition(num_partitions, key_hash)
    )
    return (
        cold_result.unionByName(reduce_subset(df.filter(key_hash.isin(hot_hashes))))
        if hot_hashes
        else cold_result
    )


def _estimate_count_and_hot_keys(
    df: DataFrame, keys: Sequence[str], target_task_rows: int
) -> tuple[int, list[int]]:
    """Estimate the row count and find the hashes of keys that are large relative to a task (at most two per task)."""
    stride = sample_stride(df)
    key_count = F.col("count")
    sample_counts = (
        df.select(*keys)
        .sample(1 / stride, seed=0)
        .groupBy(F.xxhash64(*keys).alias(_KEY_HASH))
        .count()
    )
    hot_hashes_agg = F.collect_list(
        F.when(
            key_count >= hot_group_threshold(target_task_rows / stride),
            F.col(_KEY_HASH),
        )
    )
    sample_size, hot_hashes = sample_counts.agg(
        F.sum(key_count), hot_hashes_agg
    ).first()
    return (sample_size or 0) * stride, hot_hashes
