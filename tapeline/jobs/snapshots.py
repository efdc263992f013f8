"""End-of-day snapshots of the latest record per symbol."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.functions.times import utc_date_of
from tapeline.operators.changelog import keyed_changes
from tapeline.sources.stored import VersionedTable
from tapeline.sources.workspace import materialize

_SCHEMA = "merge_date date, symbol string, outcome string, record_seq bigint, price double, volume double"


class DailySnapshots:
    """Daily snapshots of the keyed table, with each row's change type for that day.

    `outcome` is inserted, updated, kept or deleted. Deleted rows are not carried forward to the next day.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = VersionedTable(
            spark, f"{base_dir}/snapshots", _SCHEMA, "merge_date"
        )

    def merge(self, records: DataFrame) -> None:
        """Apply one or more complete days of changelog records to the preceding snapshot.

        All days are processed in a single pass. Merging a day is idempotent.
        """
        latest_values = [
            F.max_by(name, "record_seq").alias(name)
            for name in ("price", "volume", "is_delete")
        ]
        changes = (
            keyed_changes(records, ["price", "volume"])
            .groupBy("symbol", utc_date_of("appended_at").alias("merge_date"))
            .agg(F.max("record_seq").alias("record_seq"), *latest_values)
        )
        changes = materialize(changes, "daily_changes")
        days = sorted(
            day for (day,) in changes.select("merge_date").distinct().collect()
        )
        if days:
            self.table.write(
                _expand_daily_snapshots(self._before(days[0]), changes, days),
                self.table.next_version(),
            )

    def read(self, day: date | None = None) -> DataFrame:
        """Return the snapshot for `day`, or all snapshots if no day is given."""
        return self.table.read(days=None if day is None else [day])

    def _before(self, day: date) -> DataFrame:
        prior_days = sorted(
            stored_day
            for stored_day in self.table.stored_days()
            if stored_day < day.isoformat()
        )
        return self.table.read(days=prior_days[-1:]).filter(
            F.col("outcome") != "deleted"
        )


def _expand_daily_snapshots(
    base_snapshot: DataFrame, changes: DataFrame, days: list[date]
) -> DataFrame:
    """Forward-fill each change or base snapshot row across `days` until the symbol's next change."""
    snapshot_dates = F.lit(days)
    day_no = F.col("day_no")
    is_delete = F.col("is_delete")
    was_present = F.col("was_present")
    events = changes.withColumn(
        "day_no", F.array_position(snapshot_dates, F.col("merge_date")).cast("int")
    ).unionByName(
        base_snapshot.drop("outcome").withColumns(
            {"is_delete": F.lit(False), "day_no": F.lit(0)}
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy(day_no)
    last_day_no = F.when(is_delete, day_no).otherwise(
        F.lead(day_no, 1, len(days) + 1).over(symbol_window) - 1
    )
    outcome = (
        F.when(F.col("shown_day_no") > day_no, "kept")
        .when(is_delete, "deleted")
        .when(was_present, "updated")
        .otherwise("inserted")
    )
    return (
        events.withColumns(
            {
                "was_present": ~F.lag(is_delete, 1, True).over(symbol_window),
                "last_day_no": last_day_no,
            }
        )
        .filter(was_present | ~is_delete)
        .withColumn("shown_day_no", F.explode(F.sequence(day_no, "last_day_no")))
        .filter(F.col("shown_day_no") > 0)
        .withColumns(
            {
                "merge_date": F.get(snapshot_dates, F.col("shown_day_no") - 1),
                "outcome": outcome,
            }
        )
    )
