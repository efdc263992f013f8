"""Streaming keep-latest deduplication that produces a changelog independent of batch boundaries."""

from abc import abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeline.functions.evaluation import with_pushdown_barrier
from tapeline.operators.dedup import build_incremental_changelog, recency_sort_key
from tapeline.schemas import TRADE_KEY
from tapeline.session import cached
from tapeline.sources.stored import AppendLog
from tapeline.streaming.job import StreamJob


class UpsertChangelogJob(StreamJob):
    """Appends to `changelog` every tick that is the latest for its key on arrival, even if superseded in its batch.

    This requires each key's latest tick from before the batch, which aggregating the ticks directly would already have
    overwritten. The state store is therefore populated from the job's own changelog, one batch behind, and new ticks
    only look up their keys. Each batch reads its own keys and the previous batch's upserts, never the full history.
    """

    output_mode = "update"
    key: Sequence[str] = TRADE_KEY
    changelog: AppendLog
    # Results of the `measures` aggregates for the current micro-batch.
    summary: Row

    @abstractmethod
    def ticks_of(self, stream: DataFrame) -> DataFrame:
        """Extract ticks from the input stream."""

    def contenders(self, df: DataFrame) -> DataFrame:
        """Return the candidate ticks and the state rows (non-null `best`) of a batch or streaming DataFrame."""
        return df

    def measures(self) -> list[Column]:
        """Return the aggregate expressions to compute in a single pass over a micro-batch's ticks."""
        return [F.count("*").alias("tick_count")]

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.changelog.append(self.new_winners(batch), batch_id)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union the ticks with a state row holding `best` for each key in the batch that has a prior upsert."""
        ticks = self.ticks_of(stream)
        published = self._winners_to_hold().select(
            *self.key, recency_sort_key().alias("best")
        )
        keys = self.contenders(
            ticks.unionByName(published, allowMissingColumns=True)
        ).select(*self.key, "best")
        state = (
            self._by_key(keys)
            .agg(F.max("best").alias("best"))
            .select(*self.key, "best")
        )
        return ticks.unionByName(
            state.filter(F.col("best").isNotNull()), allowMissingColumns=True
        )

    def arrivals(self, batch: DataFrame) -> DataFrame:
        """Return the ticks of a micro-batch, excluding state rows."""
        return batch.filter(F.col("best").isNull()).drop("best")

    def new_winners(self, batch: DataFrame) -> DataFrame:
        """Return the upserts of a micro-batch. `is_update` is false for a key's first upsert across all batches."""
        return build_incremental_changelog(self.contenders(batch), self.key)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job in the background. It runs until stopped, with back-to-back batches if `every` is unset."""
        # An `availableNow` trigger would miss the changelog rows that the job appends while running.
        return super().start(stream, every or "0 seconds")

    def run(self, stream: DataFrame, every: str | None = None) -> Self:
        """Run until the job has caught up with its input or, if `every` is set, until the query is stopped."""
        if every:
            return super().run(stream, every)
        query = self.start(stream)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return self

    def _winners_to_hold(self) -> DataFrame:
        # Don't limit the batch size: at most one batch of upserts is pending, and it must be read in full.
        return self.changelog.follow(bounded=False)

    def _by_key(self, keys: DataFrame) -> GroupedData:
        return keys.groupBy(*self.key)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # Spark can't cache a batch that reports the state store's output ordering. The barrier's generator hides it.
        with cached(
            batch.withColumn("best", with_pushdown_barrier(F.col("best")))
        ) as batch:
            # Aggregating materializes the batch and commits all its state, even if the writes read only part of it.
            self.summary = self.arrivals(batch).agg(*self.measures()).first()
            if self.summary.tick_count:
                self.write_batch(batch, batch_id)
