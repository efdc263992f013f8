"""Split skewed groups into ordered slices, so that no single task has to process an entire group.

A window over `partitionBy(symbol)` sends every row of the busiest symbol to one task. This module uses a sparse
sample to find groups that are large relative to the average task, and uses their sampled rows as slice boundaries.
Boundaries follow the data distribution, so bursts and equal timestamps need no special handling.
The sample only determines the boundaries: results don't depend on it, and no rows are dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.evaluation import with_pushdown_barrier
from tapeline.operators.joins import lookup_join
from tapeline.session import cached, shuffle_partitions

# Slice ID column. Null for unsplit groups; otherwise it increases with the sort order and is unique across groups.
SLICE = "_slice"

# Session config key for the minimum average number of rows per slice.
SLICE_ROWS_SETTING = "spark.tapeline.sliceRows"
DEFAULT_SLICE_ROWS = 16_384

# Upper limit on slice boundaries, which also bounds every per-slice table that is collected or broadcast.
MAX_BOUNDARIES = 1_000_000

_BOUNDARIES_PER_TASK = 64
_MIN_HOT_GROUP_SAMPLES = 4
_HOT_SHARE_OF_TASK = 0.5

# Session config key for the target bytes of row data per task. Sorting needs several times as much memory.
TASK_BYTES_SETTING = "spark.tapeline.taskBytes"
DEFAULT_TASK_BYTES = 48_000_000

_FIELD_BYTES = 8
_TEXT_BYTES = 16
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class Slicing:
    """Rows with their `SLICE` column, skew flags from the sample, and the `estimate_task_count` result.

    When there are many ties, `ties_apart` holds the same rows in finer slices: rows equal to a boundary get an
    even slice ID, and rows between two boundaries get an odd one.
    """

    rows: DataFrame
    has_cuts: bool
    has_heavy_ties: bool
    tasks: int | None
    ties_apart: DataFrame | None = None


def rows_per_task(df: DataFrame) -> int:
    """Return the target row count per task for this schema. Strings are assumed to be as short as symbols."""
    row_bytes = _FIELD_BYTES + sum(
        _FIELD_BYTES + _TEXT_BYTES * (dtype == "string") for _, dtype in df.dtypes
    )
    return max(
        1,
        int(df.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
        // row_bytes,
    )


def estimate_task_count(df: DataFrame, row_count: int) -> int | None:
    """Estimate the tasks needed for `row_count` rows, or return None if the input is small enough to leave to Spark.

    Spark never plans more tasks than the session's shuffle partition count, and coalesces partitions by compressed
    size, which is a fraction of their in-memory size.
    """
    required_tasks = min(row_count // rows_per_task(df), _MAX_TASKS)
    return (
        max(required_tasks, shuffle_partitions(df.sparkSession))
        if required_tasks > 1
        else None
    )


def sample_stride(df: DataFrame) -> int:
    """Return the number of input rows that each sampled row represents."""
    return int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def hot_group_threshold(points_per_task: float) -> float:
    """Return the number of sampled rows at which a group counts as hot, relative to the average task."""
    return max(_MIN_HOT_GROUP_SAMPLES, points_per_task * _HOT_SHARE_OF_TASK)


def slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], may_repeat: bool
) -> Slicing:
    """Add the `SLICE` column. Rows that tie on `order_by` share a slice. Runs one narrow scan to sample."""
    points, num_tasks = _sample_points(df, keys, order_by, may_repeat)
    hot_threshold = hot_group_threshold(
        len(points) / (num_tasks or shuffle_partitions(df.sparkSession))
    )
    _, unique_indices, counts = np.unique(
        points["_point"].to_numpy(), return_index=True, return_counts=True
    )
    group_hashes = points["_group"].to_numpy()[unique_indices]
    is_heavy_tie = counts >= _MIN_HOT_GROUP_SAMPLES
    has_heavy_ties = bool(is_heavy_tie.any())

    groups = _collect_boundaries(points.take(unique_indices), keys)
    boundary_counts = groups["_cuts"].combine_chunks().value_lengths().to_numpy()
    is_hot = (boundary_counts >= hot_threshold) | np.isin(
        np.unique(group_hashes), group_hashes[is_heavy_tie]
    )
    if not is_hot.any():
        return Slicing(
            df.withColumn(SLICE, F.lit(None).cast("int")),
            False,
            has_heavy_ties,
            num_tasks,
        )

    hot_df = df.sparkSession.createDataFrame(groups.filter(is_hot)).withColumn(
        "_cuts", F.sort_array("_cuts")
    )
    indexed_df = _with_boundary_index(
        lookup_join(df, F.broadcast(hot_df), keys), order_by, int(boundary_counts.max())
    )

    def with_slice_id(id_expr: Column) -> DataFrame:
        # A predicate pushed down through the binary search would triple in size at each step.
        return indexed_df.select(
            *df.columns, with_pushdown_barrier(id_expr).alias(SLICE)
        )

    slice_id = F.col("_first_slice") + F.col("_passed")
    is_between_boundaries = ~F.get("_cuts", F.col("_passed") - 1).eqNullSafe(
        F.struct(*order_by)
    )
    isolated_ties_df = (
        with_slice_id(2 * slice_id + is_between_boundaries.cast("int"))
        if has_heavy_ties
        else None
    )
    return Slicing(
        with_slice_id(slice_id), True, has_heavy_ties, num_tasks, isolated_ties_df
    )


def _sample_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], may_repeat: bool
) -> tuple[pa.Table, int | None]:
    """Return a bounded sample and the `estimate_task_count` result for the input size it implies.

    Each point holds its group keys, its sort key `_cut`, a hash of its group and a hash of the point itself.
    """
    stride = sample_stride(df)
    row_hash = F.xxhash64(*keys, *order_by)
    # Only random sampling reveals duplicates, but only a filter can be pushed below an upstream aggregation.
    sampled = (
        df.select(*keys, *order_by).sample(1 / stride, seed=0)
        if may_repeat
        else df.filter(row_hash % stride == 0)
    )
    points_df = sampled.select(
        *keys,
        F.struct(*order_by).alias("_cut"),
        F.xxhash64(*keys).alias("_group"),
        row_hash.alias("_point"),
    )
    num_partitions = shuffle_partitions(df.sparkSession)
    points = points_df.limit(_max_sample_size(num_partitions)).toArrow()
    if len(points) < _max_sample_size(num_partitions):
        return points, estimate_task_count(df, len(points) * stride)
    # The input is large and the first attempt hit the limit. Downsample the full sample uniformly instead.
    with cached(points_df):
        num_points = points_df.count()
        num_tasks = estimate_task_count(df, num_points * stride)
        max_size = _max_sample_size(num_tasks or num_partitions)
        return (
            points_df.sample(0.9 * max_size / max(num_points, max_size), seed=1)
            .limit(max_size)
            .toArrow(),
            num_tasks,
        )


def _max_sample_size(num_tasks: int) -> int:
    return min(_BOUNDARIES_PER_TASK * num_tasks, MAX_BOUNDARIES)


def _collect_boundaries(points: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Return one row per sampled group with its keys, boundaries (`_cuts`) and first slice ID (`_first_slice`)."""
    points = points.sort_by("_group")
    offsets = np.unique(points["_group"].to_numpy(), return_index=True)[1]
    boundaries = pa.ListArray.from_arrays(
        np.append(offsets, len(points)), points["_cut"].combine_chunks()
    )
    first_ids = pa.array(offsets + np.arange(len(offsets)), pa.int32())
    return (
        points.select(keys)
        .take(offsets)
        .append_column("_cuts", boundaries)
        .append_column("_first_slice", first_ids)
    )


def _with_boundary_index(
    df: DataFrame, order_by: Sequence[str], max_boundary_count: int
) -> DataFrame:
    """Add `_passed`, the number of boundaries in `_cuts` at or before each row, using an unrolled binary search."""
    index = F.col("_passed")
    sort_key = F.struct(*order_by)
    df = df.withColumn("_passed", F.lit(0))
    for bit in reversed(range(max_boundary_count.bit_length())):
        step = 1 << bit
        should_advance = F.get("_cuts", index + (step - 1)) <= sort_key
        df = df.withColumn(
            "_passed", F.when(should_advance, index + step).otherwise(index)
        )
    return df
