"""Lateness filtering that bounds job state by quarantining ticks whose event time is far from their arrival time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import EARLIEST_MS, LATEST_MS, is_within_clock_tolerance
from tapeline.schemas import TABLES
from tapeline.sources.notes import BatchMetadataStore
from tapeline.sources.stored import AppendLog


class LatenessFilter:
    """Accepts ticks in an open window and within `tolerance_ms` of arrival, and quarantines the rest in `set_aside`.

    The horizon is a job-managed watermark: all windows before it are closed. The job advances it only so far that no
    in-order tick can fall behind it, so which ticks are quarantined does not depend on batch boundaries. An
    out-of-order tick behind the watermark is also quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str, tolerance_ms: int):
        self.tolerance_ms = tolerance_ms
        self.set_aside = AppendLog(spark, f"{folder}/set_aside", TABLES["ticks"])
        self._horizons = BatchMetadataStore(spark, f"{folder}/_horizon")

    def is_timely(self) -> Column:
        """Return a predicate for ticks whose event time is within `tolerance_ms` of their arrival time."""
        return is_within_clock_tolerance("ts", "received_at", self.tolerance_ms)

    def admits(self, batch_id: int) -> Column:
        """Return a predicate for ticks that are accepted in the given batch."""
        is_open = F.lit(self.horizon(batch_id) <= LATEST_MS)
        return is_open & self.is_timely() & (F.col("ts") >= self.horizon(batch_id - 1))

    def divert(self, ticks: DataFrame, batch_id: int) -> None:
        """Append the batch's rejected ticks to `set_aside`."""
        self.set_aside.append(ticks.filter(~self.admits(batch_id)), batch_id)

    def horizon(self, batch_id: int) -> int:
        """Return the watermark after the given batch, in epoch milliseconds."""
        _, watermark_ms = self._horizons.latest(batch_id)
        return EARLIEST_MS if watermark_ms is None else watermark_ms

    def advance(self, batch_id: int, candidate_ms: int | None) -> int:
        """Commit and return the watermark after the given batch. It never decreases."""
        previous_ms = self.horizon(batch_id - 1)
        self._horizons.write(
            batch_id,
            previous_ms if candidate_ms is None else max(previous_ms, candidate_ms),
        )
        return self.horizon(batch_id)

    def close(self, batch_id: int) -> None:
        """Reject all ticks from `batch_id` onwards. That batch must not have started."""
        if self.advance(batch_id, LATEST_MS + 1) <= LATEST_MS:
            raise RuntimeError(
                f"Batch {batch_id} was interrupted. Run the job again before closing it."
            )
