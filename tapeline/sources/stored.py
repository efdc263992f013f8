"""Parquet outputs with idempotent incremental appends and updates.

Each write goes to partition folders named after its write ID: `[day=D/]batch=N` or `[day=D/]version=N`.
Spark stages these folders and commits them when the job succeeds, so readers never see a write in
progress, a failed write leaves existing data intact, and repeating a write is a no-op.
"""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeline.session import cached, session_settings
from tapeline.sources import files
from tapeline.sources.notes import BatchMetadataStore, KeyRangeIndex, Ranges
from tapeline.sources.tables import batch_limit

# Day partition values, as dates or as the strings used in folder names.
Days = Collection[date | str]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Number of recent versions to probe by path before listing a partition. A frequently updated partition has many
# versions to list, but its latest is usually recent.
_RECENT_VERSIONS = 8

# Concurrent writers let a task keep one file open per section, which avoids sorting its rows by section.
_SECTION_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class _NumberedParquetStore:
    """A Parquet dataset partitioned by day (or a similar period) if `day_column` is set, and then by write ID.

    Files are sorted by `sort_by`. With `rebalance`, day-partitioned writes add a shuffle to produce fewer files.
    """

    number_column: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day_column: str | None = None,
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.day_column = day_column
        self.sort_by = sort_by
        self.rebalance = rebalance
        self._own_folders = files.ManagedFolders(spark)

    def is_final(self, write_id: int) -> bool:
        """Return whether a write is known to be complete. Day-partitioned writes are not atomic, so they never are."""
        return files.exists(self.spark, f"{self.path}/{self._folder_name(write_id)}")

    def next_version(self) -> int:
        """Return the next write ID, for writers that have no batch ID."""
        return (
            max(
                (
                    write_id
                    for parent in self._parents()
                    for write_id in self._numbers(parent)
                ),
                default=-1,
            )
            + 1
        )

    def stored_days(self) -> list[str]:
        """Return the existing day partition values, as they appear in folder names."""
        return files.partition_values(self.spark, self.path, self.day_column)

    def days_written(self, write_id: int) -> list[str]:
        """Return the day partitions that contain the given write."""
        return files.partition_values_containing(
            self.spark, self.path, self.day_column, self._folder_name(write_id)
        )

    def days_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct day partitions in `df`, or None if there are no stored partitions to prune."""
        if not self.day_column or not files.exists(self.spark, self.path):
            return None
        return [day for (day,) in df.select(self._day_name()).distinct().collect()]

    def _day_name(self) -> Column:
        return F.coalesce(F.col(self.day_column).cast("string"), F.lit(_NULL_PARTITION))

    def _folder_name(self, write_id: int) -> str:
        return f"{self.number_column}={write_id}"

    @contextmanager
    def _touching(self, df: DataFrame) -> Iterator[list[str] | None]:
        """Yield `days_of(df)`. If that requires a scan, keep `df` cached for the write."""
        if self.day_column and files.exists(self.spark, self.path):
            with cached(df):
                yield self.days_of(df)
        else:
            yield None

    def _parents(self, days: Days | None = None) -> list[str]:
        """Return the parent folders of the write ID partitions, optionally limited to `days`."""
        if not self.day_column:
            return [self.path]
        return [
            f"{self.path}/{self.day_column}={day}"
            for day in (self.stored_days() if days is None else days)
        ]

    def _numbers(self, parent: str, column: str | None = None) -> list[int]:
        return sorted(
            map(
                int,
                files.partition_values(
                    self.spark, parent, column or self.number_column
                ),
            )
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)

    def _write(self, df: DataFrame, write_id: int) -> None:
        """Write the missing partitions for `write_id`. Existing partitions are never rewritten."""
        day_columns = [self.day_column] if self.day_column else []
        if self.is_final(write_id):
            return
        if day_columns:
            df = df.filter(~self._day_name().isin(self.days_written(write_id)))
        df = df.select(*self.schema.names, F.lit(write_id).alias(self.number_column))
        if day_columns and self.rebalance:
            df = df.hint("rebalance", *day_columns)
        if self.sort_by:
            df = df.sortWithinPartitions(
                *day_columns, self.number_column, *self.sort_by
            )
        # Dynamic overwrite makes Spark stage each partition folder and commit it with a single rename.
        writer = df.write.partitionBy(*day_columns, self.number_column).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)


class AppendLog(_NumberedParquetStore):
    """An append-only output written one batch at a time, such as a topic, side output or fact table."""

    number_column = "batch"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. Appending the same batch again is a no-op."""
        self._write(df, batch_id)

    def append_in_order(self, df: DataFrame, batch_id: int) -> None:
        """Append a range-sorted batch so that streaming readers see it in order, whatever their batch boundaries."""
        if self.is_final(batch_id):
            return
        staging = f"{self.path}/_staging-{uuid.uuid4().hex}"
        batch_folder = self._folder_name(batch_id)
        df.select(*self.schema.names, F.lit(batch_id).alias("batch")).write.partitionBy(
            "batch"
        ).parquet(staging)
        self._own_folders.record(staging)
        if files.exists(self.spark, f"{staging}/{batch_folder}"):
            files.set_mtimes_in_name_order(self.spark, f"{staging}/{batch_folder}")
            files.rename(
                self.spark, f"{staging}/{batch_folder}", f"{self.path}/{batch_folder}"
            )
        self._own_folders.remove(staging)

    def read(self, days: Days | None = None) -> DataFrame:
        """Read all rows appended so far, optionally limited to `days`."""
        folders = [self.path] if days is None else self._parents(days)
        return self._read(
            [folder for folder in folders if files.exists(self.spark, folder)]
        )

    def follow(
        self, files_per_batch: int | None = None, bounded: bool = True
    ) -> DataFrame:
        """Stream the log. If `bounded`, limit micro-batches to `files_per_batch` or the session's `batch_bytes`."""
        if self.day_column:
            raise ValueError(
                "A log stored by day can't be followed, as its files lack the day column."
            )
        files.make_folder(self.spark, self.path)
        limit = batch_limit(self.spark, files_per_batch) if bounded else {}
        return (
            self.spark.readStream.schema(self.schema)
            .options(recursiveFileLookup=True, **limit)
            .parquet(self.path)
        )


class SectionedLog(AppendLog):
    """A log whose batches are subpartitioned into a few sections (`batch=N/section=S`) that readers can prune."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch partitioned by its `section` column, committing all sections atomically."""
        if self.is_final(batch_id):
            return
        staging = f"{self.path}/_staging-{uuid.uuid4().hex}"
        with session_settings(df.sparkSession, _SECTION_SETTINGS):
            df.select(*self.schema.names, "section").write.partitionBy(
                "section"
            ).parquet(staging)
        if files.list_partitions(self.spark, staging):
            files.rename(
                self.spark, staging, f"{self.path}/{self._folder_name(batch_id)}"
            )
        else:
            self._own_folders.record(staging)
            self._own_folders.remove(staging)

    def read(self, days: Days | None = None, skip: Collection[str] = ()) -> DataFrame:
        """Read all rows appended so far, excluding the sections in `skip`."""
        if not files.exists(self.spark, self.path):
            return super().read(days)
        return self._without(
            self.spark.read.schema(self.schema).parquet(
                self.path, recursiveFileLookup=True
            ),
            skip,
        )

    def follow(
        self,
        files_per_batch: int | None = None,
        bounded: bool = True,
        skip: Collection[str] = (),
    ) -> DataFrame:
        """Stream the log, excluding the sections in `skip`."""
        return self._without(super().follow(files_per_batch, bounded), skip)

    @staticmethod
    def _without(df: DataFrame, sections: Collection[str]) -> DataFrame:
        """Exclude `sections` by file path so that Spark prunes their files. Unsectioned batches are unaffected."""
        for section in sections:
            df = df.filter(
                ~F.col("_metadata.file_path").rlike(f"/section={section}/[^/]+$")
            )
        return df


class DeduplicatedLog(AppendLog):
    """A day-partitioned log that deduplicates across batches, no matter how late a duplicate arrives.

    `identity` is the deduplication key. Its first column is a sequence number, scoped to the `producer` column if
    one is given. Each batch reads only the earlier batches whose sequence ranges overlap its own, so its cost does
    not grow with the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day_column: str,
        identity: Sequence[str],
        producer: str | None = None,
        **layout_options,
    ):
        super().__init__(spark, path, schema, day_column, **layout_options)
        self.identity = list(identity)
        self.producer = producer
        self._ranges = KeyRangeIndex(
            BatchMetadataStore(spark, f"{path}/_ranges"), self._measure
        )

    def append_new(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows not present in any earlier batch. `df` itself must be free of duplicates."""
        with self.unseen(df, batch_id) as new_df:
            self.append(new_df, batch_id)

    @contextmanager
    def unseen(self, df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the rows of `df` that are not present in any batch before `batch_id`."""
        ranges = self._ranges.overall(batch_id - 1)
        if not ranges:
            yield df
            return
        max_seqs = F.create_map(
            *[
                F.lit(item)
                for name, (_, max_seq) in ranges.items()
                for item in (name, max_seq)
            ]
        )
        seq = F.col(self.identity[0])
        lag = (
            F.try_element_at(max_seqs, self._producer_name()).cast("decimal(20)") - seq
        )
        # Bucket sequence numbers logarithmically by lag, giving at most 2,048 buckets per producer.
        buckets = df.filter(lag >= 0).groupBy(
            self._producer_name(), F.floor(32 * F.log2(lag + 1))
        )
        with cached(df):
            stats = buckets.agg(
                F.min(seq), F.max(seq), F.collect_set(self._day_name())
            ).collect()
            batch_ids = self._ranges.overlapping(
                batch_id - 1, [(name, low, high) for name, _, low, high, _ in stats]
            )
            stored = self._read_batches(
                batch_ids, {day for *_, days in stats for day in days}
            )
            yield df.join(stored, self.identity, "left_anti") if batch_ids else df

    def _read_batches(self, batch_ids: Sequence[int], days: Days) -> DataFrame:
        """Read the given batches for the given days. The result may be a superset of those rows."""
        folders = (
            f"{parent}/{self._folder_name(batch)}"
            for parent in self._parents(days)
            for batch in batch_ids
        )
        return self._read(
            [folder for folder in folders if files.exists(self.spark, folder)]
        )

    def _days_holding(self, batch_id: int) -> Days:
        return self.days_written(batch_id)

    def _measure(self, batch_id: int) -> Ranges:
        df = self._read_batches([batch_id], self._days_holding(batch_id))
        seq_column = self.identity[0]
        ranges = df.groupBy(self._producer_name()).agg(
            F.min(seq_column), F.max(seq_column)
        )
        return {
            producer: (min_seq, max_seq)
            for producer, min_seq, max_seq in ranges.collect()
        }

    def _producer_name(self) -> Column:
        return F.col(self.producer).cast("string") if self.producer else F.lit("")


class VersionedTable(_NumberedParquetStore):
    """A keyed, copy-on-write table. Each update writes a new version of only the affected day partitions."""

    number_column = "version"

    def read(self, version: int | None = None, days: Days | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of `version`, optionally limited to `days`."""
        return self._read(
            [
                folder
                for parent in self._parents(days)
                if (folder := self._current(parent, version))
            ]
        )

    def _current(self, parent: str, version: int | None) -> str | None:
        for candidate in (
            [] if version is None else range(version, -1, -1)[:_RECENT_VERSIONS]
        ):
            if files.exists(self.spark, f"{parent}/version={candidate}"):
                return f"{parent}/version={candidate}"
        visible = [
            candidate
            for candidate in self._numbers(parent)
            if version is None or candidate <= version
        ]
        return f"{parent}/version={visible[-1]}" if visible else None

    def write(self, df: DataFrame, version: int) -> None:
        """Replace the full contents of the day partitions present in `df`, as of `version`."""
        self._write(df, version)

    def merge(
        self,
        changes: DataFrame,
        version: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Write `merge_fn(stored, changes)` for the affected day partitions.

        `stored` is the snapshot before `version`, so retries are idempotent even if `merge_fn` is additive.
        """
        with self._touching(changes) as days:
            self.write(merge_fn(self.read(version - 1, days), changes), version)

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        version: int,
        rank: Sequence[Column | str] = (),
    ) -> None:
        """Insert or replace rows by key, keeping the stored row if its `rank` is greater."""
        value_columns = [name for name in self.schema.names if name not in keys]

        def keep_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
            combined = stored.withColumn("_changed", F.lit(False)).unionByName(
                updates.select(*self.schema.names, F.lit(True).alias("_changed"))
            )
            latest_row = F.max_by(F.struct(*value_columns), F.struct(*rank, "_changed"))
            return (
                combined.groupBy(*keys)
                .agg(latest_row.alias("_row"))
                .select(*keys, "_row.*")
            )

        self.merge(changes, version, keep_latest)
