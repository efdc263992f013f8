"""Metadata that a job persists between batches, such as its watermark or the key ranges of a log."""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from tapeline.sources import files

# Min and max sequence numbers per producer or topic partition.
Ranges = Mapping[str, Sequence[int]]


class BatchMetadataStore:
    """Stores one JSON value per batch. Each is written once, atomically, and read without a directory listing."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def write(self, batch_id: int, metadata: Any) -> None:
        """Write a batch's metadata, unless an earlier attempt already wrote it."""
        if not files.exists(self.spark, self._path(batch_id)):
            temp_path = f"{self.folder}/.{uuid.uuid4().hex}"
            files.write_bytes(self.spark, temp_path, json.dumps(metadata).encode())
            files.rename(self.spark, temp_path, self._path(batch_id))

    def latest(self, batch_id: int) -> tuple[int, Any]:
        """Return the latest (batch ID, metadata) at or before `batch_id`, or (-1, None) if there is none."""
        for candidate_id in range(batch_id, -1, -1):
            if files.exists(self.spark, self._path(candidate_id)):
                return candidate_id, json.loads(
                    files.read_bytes(self.spark, self._path(candidate_id))
                )
        return -1, None

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{batch_id}.json"


class _BatchSpan(NamedTuple):
    """Key ranges of the batches `first` through `last`. `batches` counts the non-empty ones."""

    first: int
    last: int
    batches: int
    ranges: Ranges


class KeyRangeIndex:
    """Finds the batches of a log that may contain given sequence numbers, in time logarithmic in the log's length.

    Each batch's metadata lists spans covering all earlier batches, followed by the batch's own ranges. Spans double
    in length with age, and the metadata of a span's last batch subdivides it. `compute_ranges` returns the ranges
    of a completed batch and is called lazily, when a later batch first needs them.
    """

    def __init__(
        self,
        metadata_store: BatchMetadataStore,
        compute_ranges: Callable[[int], Ranges],
    ):
        self.notes = metadata_store
        self.measure = compute_ranges

    def overall(self, max_batch_id: int) -> Ranges:
        """Return the merged ranges of all batches through `max_batch_id`."""
        return _merge_ranges(self._spans(max_batch_id))

    def overlapping(
        self, max_batch_id: int, query_ranges: Sequence[tuple[str, int, int]]
    ) -> list[int]:
        """Return the IDs of batches through `max_batch_id` that overlap any (producer, min, max) query range."""

        def overlaps_query(ranges: Ranges) -> bool:
            candidates = (
                (ranges[producer], low, high)
                for producer, low, high in query_ranges
                if producer in ranges
            )
            return any(
                low <= max_seq and min_seq <= high
                for (min_seq, max_seq), low, high in candidates
            )

        def search(first: int, last: int) -> Iterator[int]:
            for span in self._spans(last):
                if span.first >= first and overlaps_query(span.ranges):
                    yield from (
                        [span.last]
                        if span.batches == 1
                        else search(span.first, span.last)
                    )

        return list(search(0, max_batch_id))

    def _spans(self, max_batch_id: int) -> list[_BatchSpan]:
        last_indexed_id, metadata = self.notes.latest(max_batch_id)
        spans = [_BatchSpan(*entry) for entry in metadata or []]
        for batch_id in range(last_indexed_id + 1, max_batch_id + 1):
            while len(spans) > 1 and spans[-2].batches == spans[-1].batches:
                spans[-2:] = [
                    _BatchSpan(
                        spans[-2].first,
                        spans[-1].last,
                        2 * spans[-1].batches,
                        _merge_ranges(spans[-2:]),
                    )
                ]
            if ranges := self.measure(batch_id):
                spans.append(_BatchSpan(batch_id, batch_id, 1, ranges))
            self.notes.write(batch_id, spans)
        return spans


def _merge_ranges(spans: Sequence[_BatchSpan]) -> Ranges:
    merged: dict[str, tuple[int, int]] = {}
    for producer, (low, high) in (
        entry for span in spans for entry in span.ranges.items()
    ):
        current_low, current_high = merged.get(producer, (low, high))
        merged[producer] = min(low, current_low), max(high, current_high)
    return merged
