"""Recurrences over ordered groups: computations in which each step depends on the previous result.

Window functions cannot express them, so they run through `mapInArrow`. A hot group's rows are never
collected into one task: its slices are summarised in parallel, the summaries are scanned in order to
find each slice's initial state, and the slices then run in parallel from those states.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeline.operators.ordered import OrderedGroups
from tapeline.operators.slices import SLICE
from tapeline.sources.workers import ship_package_to_executors

Arrays = Mapping[str, np.ndarray]
Output = Mapping[str, Sequence]


class Recurrence(ABC):
    """A computation over a series of numeric rows that can be resumed from a small numeric state."""

    inputs: Sequence[str]
    output_schema: str

    @abstractmethod
    def run(self, state: tuple | None, rows: Arrays) -> Output:
        """Compute a slice's output columns from its initial `state`, which is None at the start of a group."""

    @abstractmethod
    def outline(self, rows: Arrays) -> Any:
        """Summarise a slice for `advance`, independently of its initial state."""

    @abstractmethod
    def advance(self, state: tuple | None, summary: Any) -> tuple:
        """Return the state at the end of the summarised slice."""


def run_recurrence(groups: OrderedGroups, recurrence: Recurrence) -> DataFrame:
    """Run a recurrence over each group, returning the group keys and the recurrence's output columns."""
    keys, df = groups.keys, groups.in_slice_order()
    ship_package_to_executors(df.sparkSession)
    if groups.has_cuts:
        initial_states = F.broadcast(_compute_initial_states(df, keys, recurrence))
        df = df.join(
            initial_states,
            F.when(F.col("opens_slice"), F.col(SLICE)) == F.col("_started_slice"),
            "left",
        )
    else:
        df = df.withColumn("_state", F.lit(None).cast("binary"))

    def run_slice(metadata: dict, arrays: Arrays) -> Output:
        return recurrence.run(
            metadata["_state"] and cloudpickle.loads(metadata["_state"]), arrays
        )

    sorted_df = df.sortWithinPartitions(*groups.slice_keys, *groups.order)
    return _map_slices(
        sorted_df,
        [*keys, "_state"],
        recurrence.inputs,
        run_slice,
        recurrence.output_schema,
    ).drop("_state")


def _compute_initial_states(
    df: DataFrame, keys: Sequence[str], recurrence: Recurrence
) -> DataFrame:
    """Return one row per slice of a hot group, with its pickled initial state in `_state`."""

    def summarise_slice(_: dict, arrays: Arrays) -> Output:
        return {"outline": [cloudpickle.dumps(recurrence.outline(arrays))]}

    def propagate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            states = []
            for is_group_start, pickled_summary in zip(
                batch["opens_group"].to_pylist(), batch["outline"].to_pylist()
            ):
                state = None if is_group_start else state
                states.append(cloudpickle.dumps(state))
                state = tuple(
                    recurrence.advance(state, cloudpickle.loads(pickled_summary))
                )
            yield pa.record_batch({"_started_slice": batch[SLICE], "_state": states})

    hot_rows = df.where(F.col(SLICE).isNotNull())
    return (
        _map_slices(
            hot_rows,
            [*keys, SLICE],
            recurrence.inputs,
            summarise_slice,
            "outline binary",
        )
        .withColumn(
            "opens_group",
            F.row_number().over(Window.partitionBy(*keys).orderBy(SLICE)) == 1,
        )
        .sortWithinPartitions(*keys, SLICE)
        .mapInArrow(propagate_states, "_started_slice int, _state binary")
    )


def _map_slices(
    df: DataFrame,
    metadata_columns: Sequence[str],
    input_columns: Sequence[str],
    func: Callable[[dict, Arrays], Output],
    schema: str,
) -> DataFrame:
    """Call `func` with each slice's first-row metadata and input arrays, and prepend the metadata to its output.

    Slices are streamed in sorted order, many per batch. With `applyInArrow`, the per-group overhead
    would exceed the cost of processing a small slice.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_slices(table: pa.Table) -> list[pa.RecordBatch]:
        slice_starts = np.flatnonzero(table["opens_slice"])
        columns = {name: table[name].to_numpy() for name in input_columns}
        slice_metadata = table.select(metadata_columns).take(slice_starts)
        results = [
            pa.table(
                func(
                    metadata,
                    {name: column[start:end] for name, column in columns.items()},
                ),
                arrow_schema,
            )
            for metadata, (start, end) in zip(
                slice_metadata.to_pylist(), pairwise([*slice_starts, len(table)])
            )
        ]
        row_metadata = slice_metadata.take(
            np.repeat(
                np.arange(len(slice_metadata)), [len(result) for result in results]
            )
        )
        output_columns = [*row_metadata.columns, *pa.concat_tables(results).columns]
        return (
            pa.table(output_columns, [*metadata_columns, *arrow_schema.names])
            .combine_chunks()
            .to_batches()
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            slice_starts = np.flatnonzero(batch["opens_slice"])
            if len(slice_starts) and pending_batches:
                yield from process_slices(
                    pa.Table.from_batches(
                        [*pending_batches, batch.slice(0, slice_starts[-1])]
                    )
                )
                pending_batches = []
                batch = batch.slice(slice_starts[-1])
            pending_batches.append(batch)
        if pending_batches:
            yield from process_slices(pa.Table.from_batches(pending_batches))

    full_schema = StructType(
        [*[df.schema[name] for name in metadata_columns], *output_schema]
    )
    return df.select(*metadata_columns, *input_columns, "opens_slice").mapInArrow(
        process_partition, full_schema
    )


def follow_paths(
    start_nodes: Iterable[Hashable], step: Callable[[Any], tuple[Hashable, int] | None]
) -> dict[Hashable, tuple[Any, int]]:
    """Map each start node to its terminal node and the sum of the counts along its path.

    `step` returns a node's successor and a count, or None at a terminal node. Used to summarise a slice
    for several possible initial states at once: results are memoised, so shared paths are traversed once.
    """
    memo, results = {}, {}
    for start in start_nodes:
        node, path = start, []
        while node not in memo and (transition := step(node)):
            path.append((node, transition[1]))
            node = transition[0]
        end, total = memo.setdefault(node, (node, 0))
        for visited, count in reversed(path):
            total += count
            memo[visited] = (end, total)
        results[start] = memo[start]
    return results
