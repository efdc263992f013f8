"""Skew-tolerant window computations over ordered groups.

Normal-sized groups use a plain window. A hot group is split into slices (see `slices`), the same
window is applied to each slice, and results are combined across slices using partial aggregates.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeline.functions.evaluation import filter_without_pushdown
from tapeline.operators.reduction import reduce_by_key
from tapeline.operators.slices import SLICE, slice_hot_groups
from tapeline.session import cached

_SLICE_HASH = "_slice_hash"


@dataclass(frozen=True)
class Fold:
    """An aggregate that ignores nulls and whose partial results can be merged."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


MAX = Fold(F.max, F.greatest)
MIN = Fold(F.min, F.least)
SUM = Fold(F.sum, lambda acc, x: F.coalesce(acc + x, acc, x))
LAST = Fold(
    lambda value: F.last(value, ignorenulls=True), lambda acc, x: F.coalesce(x, acc)
)


@dataclass(frozen=True)
class Measure:
    """An aggregate of one value over a window frame within a row's group."""

    fold: Fold
    value: Column
    scope: Literal["running", "preceding", "overall"]

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the measure within a single window partition."""
        if self.scope == "preceding":
            window = _all_preceding(window)
        elif self.scope == "overall":
            window = _unbounded_frame(window)
        return self.fold.aggregate(self.value).over(window)


def running(fold: Fold, value: Column) -> Measure:
    """Aggregate the group's rows up to and including the current row and its ties."""
    return Measure(fold, value, "running")


def preceding(fold: Fold, value: Column) -> Measure:
    """Aggregate the group's rows before the current row; null for the first. The ordering must have no ties."""
    return Measure(fold, value, "preceding")


def overall(fold: Fold, value: Column) -> Measure:
    """Aggregate the whole group."""
    return Measure(fold, value, "overall")


class OrderedGroups:
    """Rows grouped by `keys` and sorted by the `order` columns, nulls first.

    If `identity` is given, rows are deduplicated on those columns. The constructor samples the
    rows and sets `has_hot_group` if any group is too large for a plain window.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        identity: Sequence[str] = (),
    ):
        slicing = slice_hot_groups(rows, keys, order, may_repeat=bool(identity))
        self.keys = list(keys)
        self.order = list(order)
        self.columns = rows.columns
        self.has_cuts = slicing.has_cuts
        self.has_heavy_ties = slicing.has_heavy_ties
        self.has_hot_group = slicing.has_cuts or slicing.has_heavy_ties
        self.slice_keys = [*keys, SLICE] if self.has_cuts else self.keys
        self._slice_window = Window.partitionBy(*self.slice_keys).orderBy(*order)
        self._rows_with_copies = slicing.rows
        self._ties_apart = slicing.ties_apart
        self._identity = identity
        # A large run of duplicates can't be split, so deduplicate it before the shuffle. Otherwise rely on the sort.
        self._unsorted = (
            slicing.rows.distinct()
            if identity and slicing.has_heavy_ties
            else slicing.rows
        )
        self._identity_to_sort = () if slicing.has_heavy_ties else identity
        # A window normalises floating-point keys, so it would not reuse a partitioning on them.
        self._has_float_key = any(
            dtype in ("float", "double") for name, dtype in rows.dtypes if name in keys
        )
        self._more_tasks = [slicing.tasks] if slicing.tasks else []
        if self._more_tasks and self._has_float_key:
            self._slice_window = Window.partitionBy(
                *self.slice_keys, _SLICE_HASH
            ).orderBy(*order)
        self.rows = self._without_copies(
            self._in_sized_tasks(self._unsorted), self._identity_to_sort
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(*self._more_tasks, *self.slice_keys)

    def _in_sized_tasks(self, rows: DataFrame) -> DataFrame:
        if not self._more_tasks:
            return rows
        if not self._has_float_key:
            return self._dealt(rows)
        slice_hash = F.xxhash64(*self.slice_keys)
        return rows.repartition(*self._more_tasks, slice_hash).withColumn(
            _SLICE_HASH, slice_hash
        )

    def _without_copies(self, rows: DataFrame, identity: Sequence[str]) -> DataFrame:
        """Deduplicate on `identity`. Duplicates are adjacent once sorted, so no extra shuffle or sort is needed."""
        if not identity:
            return rows
        window = self._slice_window.orderBy(*dict.fromkeys([*self.order, *identity]))
        is_duplicate = F.row_number().over(window) > F.rank().over(window)
        return (
            rows.withColumn("_is_copy", is_duplicate)
            .filter(~F.col("_is_copy"))
            .drop("_is_copy")
        )

    def _all_and_hot(self) -> tuple[DataFrame, DataFrame]:
        """Return all rows and the rows of sliced groups, sharing one scan and one shuffle."""
        is_hot = F.col(SLICE).isNotNull()
        if self._has_float_key:
            return self.rows, self.rows.filter(is_hot)
        all_rows, hot_rows = (
            filter_without_pushdown(self._dealt(self._unsorted), predicate)
            for predicate in (F.lit(True), is_hot)
        )
        return self._without_copies(
            all_rows, self._identity_to_sort
        ), self._without_copies(hot_rows, self._identity_to_sort)

    def annotate(self, **measures: Measure) -> DataFrame:
        """Add a column for each measure."""
        window_columns = {
            name: measure.over(self._slice_window) for name, measure in measures.items()
        }
        if not self.has_cuts:
            return self.rows.withColumns(window_columns).drop(SLICE, _SLICE_HASH)

        is_duplicate_sensitive = any(
            measure.fold is SUM for measure in measures.values()
        )
        if is_duplicate_sensitive and self._identity_to_sort:
            all_rows, hot_rows = self._all_and_hot()
        else:
            # These partial aggregates need no sort, so they are computed map-side.
            unsorted = (
                self._unsorted if is_duplicate_sensitive else self._rows_with_copies
            )
            all_rows = self.rows
            hot_rows = unsorted.filter(F.col(SLICE).isNotNull())
        return self._completed(
            all_rows.withColumns(window_columns),
            self._carries(hot_rows, measures),
            measures,
        )

    def running_range(self, value: Column) -> DataFrame:
        """Add `high` and `low`, the running max and min of `value`. Scales to any number of sort-key ties."""
        measures = {"high": running(MAX, value), "low": running(MIN, value)}
        if not self.has_heavy_ties:
            return self.annotate(**measures)

        # Tied rows share one result. In their own slice they get it from the partial aggregates, without being co-located.
        rows = self._ties_apart
        is_tie = (F.col(SLICE) % 2).eqNullSafe(0)
        tied = rows.filter(is_tie)
        if self._identity:
            tied = reduce_by_key(tied, self._identity, lambda df, _: df.distinct())
        remaining = self._without_copies(
            self._in_sized_tasks(rows.filter(~is_tie)), self._identity
        )
        remaining = remaining.withColumns(
            {
                name: measure.over(self._slice_window)
                for name, measure in measures.items()
            }
        )
        carry_ins = self._carries(
            rows.filter(F.col(SLICE).isNotNull()), measures, counts_itself=is_tie
        )
        return self._completed(
            remaining.unionByName(tied, allowMissingColumns=True), carry_ins, measures
        )

    def _completed(
        self, rows: DataFrame, carry_ins: DataFrame, measures: Mapping[str, Measure]
    ) -> DataFrame:
        """Merge each row's slice-local measures with the carry-in aggregates for its slice."""

        def merge_measure(name: str, measure: Measure) -> Column:
            combine = F.coalesce if measure.scope == "overall" else measure.fold.combine
            return combine(F.col(f"_carried_{name}"), F.col(name)).alias(name)

        joined = rows.join(F.broadcast(carry_ins), SLICE, "left")
        return joined.select(
            *self.columns, *[merge_measure(name, m) for name, m in measures.items()]
        )

    def _carries(
        self,
        hot_rows: DataFrame,
        measures: Mapping[str, Measure],
        counts_itself: Column | None = None,
    ) -> DataFrame:
        """Return one carry-in row per slice, aggregating each measure over its group's preceding (or all) slices.

        Where `counts_itself` is true, the current slice is included after the preceding ones.
        """
        group_window = Window.partitionBy(*self.keys).orderBy(SLICE)

        def aggregate_slice(measure: Measure) -> Column:
            if measure.fold is LAST:
                return F.max_by(
                    measure.value,
                    F.when(measure.value.isNotNull(), F.struct(*self.order)),
                )
            return measure.fold.aggregate(measure.value)

        def compute_carry_in(name: str, measure: Measure) -> Column:
            frame = (
                _unbounded_frame(group_window)
                if measure.scope == "overall"
                else _all_preceding(group_window)
            )
            carry_in = measure.fold.aggregate(F.col(name)).over(frame)
            if counts_itself is not None:
                carry_in = measure.fold.combine(
                    carry_in, F.when(counts_itself, F.col(name))
                )
            return carry_in.alias(f"_carried_{name}")

        partial_aggregates = hot_rows.groupBy(*self.keys, SLICE).agg(
            *[aggregate_slice(m).alias(n) for n, m in measures.items()]
        )
        return partial_aggregates.select(
            SLICE, *[compute_carry_in(name, m) for name, m in measures.items()]
        )

    def in_slice_order(self) -> DataFrame:
        """Sort each slice or unsliced group within a single partition. `opens_slice` flags its first row."""
        flagged = self.rows.withColumn(
            "opens_slice", F.row_number().over(self._slice_window) == 1
        )
        return flagged.sortWithinPartitions(*self.slice_keys, *self.order)

    def look_around(
        self,
        max_offset: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add window columns, such as lags, that read at most `max_offset` rows in either direction.

        Rows within `max_offset` of a slice boundary are recomputed in a window containing only the
        rows within twice that distance of their group's slice boundaries.
        """
        window_columns = dict(build_columns(self._slice_window))
        if not self.has_cuts:
            return self.rows.withColumns(window_columns).drop(SLICE, _SLICE_HASH)

        def is_near_boundary(distance: int) -> Column:
            slice_id = F.col(SLICE)
            before, after = (
                offset_fn(slice_id, distance).over(self._slice_window)
                for offset_fn in (F.lag, F.lead)
            )
            return slice_id.isNotNull() & (before.isNull() | after.isNull())

        all_rows, hot_rows = self._all_and_hot()
        interior_rows = (
            all_rows.withColumns(window_columns)
            .withColumn("_at_cut", is_near_boundary(max_offset))
            .filter(~F.col("_at_cut"))
        )
        boundary_rows = (
            hot_rows.withColumns(
                {
                    "_at_cut": is_near_boundary(max_offset),
                    "_needed": is_near_boundary(2 * max_offset),
                }
            )
            .filter("_needed")
            .withColumns(
                dict(build_columns(Window.partitionBy(*self.keys).orderBy(*self.order)))
            )
            .filter("_at_cut")
        )
        return interior_rows.unionByName(boundary_rows.drop("_needed")).drop(
            SLICE, _SLICE_HASH, "_at_cut"
        )


def asof_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    *,
    fact_time: str,
    fact_identity: Sequence[str],
    history_order: tuple[str, str],
) -> DataFrame:
    """Join each distinct fact to the last non-null value of every history value column as of `fact_time`.

    `history_order` names the history's timestamp column and its tie-breaking sequence number. The
    inputs are unioned into one ordered series per key, so the cost is a single sort regardless of
    how many versions a key has.
    """
    history_time, history_seq = history_order
    value_columns = [
        name for name in history.columns if name not in (*keys, *history_order)
    ]
    versions = history.withColumnsRenamed(
        {history_time: fact_time, history_seq: fact_identity[0]}
    )
    combined = facts.withColumn("_is_fact", F.lit(True)).unionByName(
        versions.withColumn("_is_fact", F.lit(False)), allowMissingColumns=True
    )
    groups = OrderedGroups(
        combined, keys, [fact_time, "_is_fact", *fact_identity], fact_identity
    )
    filled = groups.annotate(
        **{f"_last_{name}": running(LAST, F.col(name)) for name in value_columns}
    )
    return filled.filter("_is_fact").select(
        *facts.columns, *[F.col(f"_last_{n}").alias(n) for n in value_columns]
    )


@contextmanager
def sorted_and_numbered(
    rows: DataFrame, order: str, name: str, first: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the rows range-sorted by `order` and numbered from `first` in column `name`, and the next unused number."""
    with cached(
        rows.repartitionByRange(order).sortWithinPartitions(order)
    ) as sorted_rows:
        partition_sizes = dict(
            sorted_rows.groupBy(F.spark_partition_id()).count().collect()
        )
        offsets = list(
            accumulate(
                (
                    partition_sizes.get(i, 0)
                    for i in range(max(partition_sizes, default=0) + 1)
                ),
                initial=first,
            )
        )
        # The low 33 bits of this id are the row's index within its partition.
        row_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        partition_offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[
            F.spark_partition_id()
        ]
        yield sorted_rows.withColumn(name, partition_offset + row_index), offsets[-1]


def _all_preceding(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
