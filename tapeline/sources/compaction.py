"""A log that supports compacting each day's small batches into a few sorted files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.joins import broadcast_if_small, lookup_join
from tapeline.operators.ordered import SUM, OrderedGroups, running
from tapeline.sources import files
from tapeline.sources.stored import Days, DeduplicatedLog

DEFAULT_FILE_ROWS = 100_000

_THROUGH = "through"


class CompactingLog(DeduplicatedLog):
    """A log that compacts a day's batches up to N into a `through=N` directory.

    Readers ignore the directories it supersedes. It is committed atomically, so a reader sees either a day's old
    files or its new ones, never a mix.
    """

    def append(self, df: DataFrame, batch_id: int) -> None:
        existing_days = set(self.days_written(batch_id))
        super().append(df, batch_id)
        day_dirs = self._parents(set(self.days_written(batch_id)) - existing_days)
        self._own_folders.record(
            *(f"{day_dir}/{self._folder_name(batch_id)}" for day_dir in day_dirs)
        )

    def read(self, days: Days | None = None) -> DataFrame:
        if not files.exists(self.spark, self._compacted_marker):
            return super().read(days)
        return self._read_mixed(
            [path for day_dir in self._parents(days) for path in self._live(day_dir)]
        )

    def read_by_file(self) -> DataFrame:
        """Read the compacted rows, adding `file_no`, the zero-based index of each row's file within its day."""
        paths = [
            path
            for day_dir in self._parents()
            for path in self._live(day_dir)
            if _is_compacted(path)
        ]
        if not paths:
            return self._read([]).withColumn("file_no", F.lit(0))
        df = self._read(paths).withColumn("file", F.col("_metadata.file_name"))
        file_number = (
            F.row_number().over(Window.partitionBy(self.day_column).orderBy("file")) - 1
        )
        file_numbers = (
            df.select(self.day_column, "file")
            .distinct()
            .withColumn("file_no", file_number)
        )
        return lookup_join(
            df, broadcast_if_small(file_numbers), [self.day_column, "file"]
        ).drop("file")

    def compact(self, file_rows: int = DEFAULT_FILE_ROWS) -> list[str]:
        """Compact days with new batches into files of `file_rows` rows, sorted within and across files.

        Superseded directories written by this instance are deleted. Those from earlier runs are returned so they
        can be expired once no query that started before the compaction is still reading them.
        """
        active_paths = {
            day: self._live(*self._parents([day])) for day in self.stored_days()
        }
        pending_paths = {
            day: paths
            for day, paths in active_paths.items()
            if paths and not _is_compacted(paths[-1])
        }
        if pending_paths:
            self._rewrite(pending_paths, file_rows)
        superseded_paths = [
            path for day_dir in self._parents() for path in self._replaced(day_dir)
        ]
        return [path for path in superseded_paths if not self._own_folders.remove(path)]

    def _rewrite(self, paths_by_day: dict[str, list[str]], file_rows: int) -> None:
        last_batch_by_day = {
            day: int(paths[-1].rpartition("=")[2])
            for day, paths in paths_by_day.items()
        }
        # Record key ranges before compaction merges the batches. Skip the last batch, which may be partially written.
        self._ranges.overall(max(last_batch_by_day.values()) - 1)
        files.make_folder(self.spark, self._compacted_marker)

        df = self._read_mixed(
            [path for paths in paths_by_day.values() for path in paths]
        )
        sort_columns = list(dict.fromkeys([*self.sort_by, *self.identity]))
        numbered = OrderedGroups(df, [self.day_column], sort_columns).annotate(
            _row=running(SUM, F.lit(1))
        )
        last_batch_map = F.create_map(
            *[F.lit(item) for entry in last_batch_by_day.items() for item in entry]
        )
        # Repartition on file boundaries so that only a day's last file can have fewer than `file_rows` rows.
        repartitioned = numbered.repartitionByRange(
            self.day_column, F.floor((F.col("_row") - 1) / file_rows)
        )
        output = repartitioned.withColumn(_THROUGH, last_batch_map[self._day_name()])
        writer = (
            output.sortWithinPartitions(self.day_column, _THROUGH, "_row")
            .drop("_row")
            .write.mode("overwrite")
        )
        writer.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=file_rows)
        writer.partitionBy(self.day_column, _THROUGH).parquet(self.path)
        self._own_folders.record(
            *(
                f"{self._parents([day])[0]}/{_THROUGH}={last_id}"
                for day, last_id in last_batch_by_day.items()
            )
        )

    def _days_holding(self, batch_id: int) -> Days:
        compacted = files.partition_values_containing(
            self.spark, self.path, self.day_column, f"{_THROUGH}={batch_id}"
        )
        return {*self.days_written(batch_id), *compacted}

    def _read_batches(self, batch_ids: Sequence[int], days: Days) -> DataFrame:
        if not files.exists(self.spark, self._compacted_marker):
            return super()._read_batches(batch_ids, days)
        suffixes = tuple(f"/{self._folder_name(batch_id)}" for batch_id in batch_ids)
        paths = []
        for day_dir in self._parents(days):
            existing = [
                f"{day_dir}{suffix}"
                for suffix in suffixes
                if files.exists(self.spark, f"{day_dir}{suffix}")
            ]
            compacted = (
                self._numbers(day_dir, _THROUGH)[-1:]
                if len(existing) < len(suffixes)
                else []
            )
            paths += existing + [
                f"{day_dir}/{_THROUGH}={last_id}"
                for last_id in compacted
                if last_id >= min(batch_ids)
            ]
        return self._read_mixed(paths)

    def _read_mixed(self, paths: Sequence[str]) -> DataFrame:
        compacted = self._read([path for path in paths if _is_compacted(path)])
        return compacted.unionByName(
            self._read([path for path in paths if not _is_compacted(path)])
        )

    def _live(self, day_dir: str) -> list[str]:
        """Return a day's latest compacted directory, if any, and all later batch directories, oldest first."""
        return self._divide(day_dir)[1]

    def _replaced(self, day_dir: str) -> list[str]:
        return self._divide(day_dir)[0]

    def _divide(self, day_dir: str) -> tuple[list[str], list[str]]:
        """Split a day's directories into superseded and active paths using a single listing."""
        entries = sorted(
            (int(value), column == _THROUGH, column)
            for column, value in files.list_partitions(self.spark, day_dir)
        )
        paths = [f"{day_dir}/{column}={batch_id}" for batch_id, _, column in entries]
        first_active = max(
            (index for index, path in enumerate(paths) if _is_compacted(path)),
            default=0,
        )
        return paths[:first_active], paths[first_active:]

    @property
    def _compacted_marker(self) -> str:
        return f"{self.path}/_compacted"


def _is_compacted(path: str) -> bool:
    return path.rpartition("/")[2].startswith(f"{_THROUGH}=")
