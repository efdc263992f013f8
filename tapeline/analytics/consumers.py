"""Consumer lag and skipped records on the raw topic, derived from each consumer group's committed offsets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.times import HOUR_MS, interval_start
from tapeline.operators.cleaning import all_not_null
from tapeline.operators.joins import broadcast_if_small, lookup_join
from tapeline.operators.ordered import MAX, MIN, OrderedGroups, preceding, running
from tapeline.sources.workspace import materialize

_CONSUMER_KEYS = ("group_name", "partition_no")

# Gaps are joined to records on offset bins. Bin width grows by this many bits per level.
_LEVEL_BITS = 6


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the commits that have a consumer group and a non-negative offset."""
    return commits.filter(all_not_null("group_name") & (F.col("next_offset") >= 0))


def skipped_ranges(commits: DataFrame) -> DataFrame:
    """Return the offset ranges (`first` to `last`) left unread between consumer runs, per group and partition."""
    runs = (
        committed_offsets(commits)
        .groupBy(*_CONSUMER_KEYS, "run_id")
        .agg(
            F.min_by("next_offset", "commit_seq").alias("start"),
            F.max("next_offset").alias("end"),
        )
    )
    ordered_runs = OrderedGroups(
        materialize(runs, "consumer_lives"), _CONSUMER_KEYS, ["start", "run_id"]
    )
    gaps = ordered_runs.annotate(first=preceding(MAX, F.col("end"))).filter(
        F.col("first") < F.col("start")
    )
    return gaps.select(*_CONSUMER_KEYS, "first", (F.col("start") - 1).alias("last"))


def skipped_records(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return `group_name`, `msg_seq`, `partition_no` and `record_offset` for each record a consumer group skipped.

    This is a range join implemented as an equi-join on bins. Each gap is covered by at most 65 bins, none wider than
    the gap, so a record is compared only with nearby gaps, regardless of their size.
    """
    first = F.col("first")
    last = F.col("last")
    shift = F.col("shift")
    bin_shift = (F.floor(F.log2(last - first + 1) / _LEVEL_BITS) * _LEVEL_BITS).cast(
        "int"
    )
    gaps = materialize(
        skipped_ranges(commits).withColumn("shift", bin_shift), "skipped_ranges"
    )
    shifts = [shift for (shift,) in gaps.select("shift").distinct().collect()]

    def to_bin(offset: Column) -> Column:
        return F.call_function("shiftright", offset, shift)

    binned_gaps = gaps.withColumn(
        "cell", F.explode(F.sequence(to_bin(first), to_bin(last)))
    )
    binned_records = records.select(
        "msg_seq",
        "partition_no",
        "record_offset",
        F.explode(F.lit(shifts).cast("array<int>")).alias("shift"),
    ).withColumn("cell", to_bin(F.col("record_offset")))
    binned_gaps = broadcast_if_small(materialize(binned_gaps, "skipped_cells"))
    candidates = lookup_join(
        binned_records, binned_gaps, ["partition_no", "shift", "cell"], "inner"
    )
    matches = candidates.filter(F.col("record_offset").between(first, last))
    return matches.select(
        "group_name", "msg_seq", "partition_no", "record_offset"
    ).distinct()


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the offset lag per consumer group and partition at the end of every hour with any activity.

    A group is reported from its first commit onward, even after it stops. `oldest_unread_at` is the earliest append
    time of any record at or above the committed offset.
    """
    committed = (
        committed_offsets(commits)
        .groupBy(*_CONSUMER_KEYS, _hour_start_ms("committed_at"))
        .agg(
            F.max("commit_seq").alias("commit_seq"),
            F.max_by("next_offset", "commit_seq").alias("saved_offset"),
        )
    )
    committed = materialize(committed, "saved_offsets")
    end_offsets = records.groupBy("partition_no", _hour_start_ms("appended_at")).agg(
        (F.max("record_offset") + 1).alias("latest")
    )
    end_offsets = materialize(end_offsets, "end_offsets")
    hours = sorted(
        hour
        for (hour,) in committed.select("hour_ms")
        .union(end_offsets.select("hour_ms"))
        .distinct()
        .collect()
    )

    positions = _with_oldest_unread(committed, records)
    positions = positions.withColumn(
        "latest", F.struct("commit_seq", "saved_offset", "oldest_unread_at")
    )
    positions = _forward_fill_hourly(positions, _CONSUMER_KEYS, hours).select(
        *_CONSUMER_KEYS, "hour_ms", "latest.*"
    )
    end_offsets = _forward_fill_hourly(
        end_offsets, ["partition_no"], hours
    ).withColumnRenamed("latest", "end_offset")
    is_lagging = F.col("end_offset") > F.col("saved_offset")
    return positions.join(end_offsets, ["partition_no", "hour_ms"], "left").select(
        *_CONSUMER_KEYS,
        F.timestamp_millis("hour_ms").alias("hour_start"),
        "saved_offset",
        "end_offset",
        F.when(is_lagging, F.col("end_offset") - F.col("saved_offset"))
        .otherwise(0)
        .alias("offset_lag"),
        F.when(is_lagging, F.col("oldest_unread_at")).alias("oldest_unread_at"),
    )


def _hour_start_ms(timestamp_col: str) -> Column:
    return interval_start(F.unix_millis(timestamp_col), HOUR_MS).alias("hour_ms")


def _with_oldest_unread(committed: DataFrame, records: DataFrame) -> DataFrame:
    """Add the earliest `appended_at` at or above each committed offset, using a running min over descending offsets."""
    offsets = committed.withColumn(
        "downwards", F.bitwise_not("saved_offset")
    ).unionByName(
        records.select(
            "partition_no",
            F.bitwise_not("record_offset").alias("downwards"),
            "appended_at",
        ),
        allowMissingColumns=True,
    )
    groups = OrderedGroups(offsets, ["partition_no"], ["downwards", "commit_seq"])
    return groups.annotate(oldest_unread_at=running(MIN, F.col("appended_at"))).filter(
        all_not_null("commit_seq")
    )


def _forward_fill_hourly(
    df: DataFrame, keys: Sequence[str], hours: list[int]
) -> DataFrame:
    """Forward-fill the running max of `latest` across the sorted `hours`, starting at each key's first hour."""
    window = Window.partitionBy(*keys).orderBy("hour_ms")
    all_hours = F.from_json(F.lit(str(hours)), "array<bigint>")
    hour_index = F.col("place")
    return (
        df.withColumn(
            "place", F.array_position(all_hours, F.col("hour_ms")).cast("int")
        )
        .select(
            *keys,
            F.max("latest").over(window).alias("latest"),
            F.slice(
                all_hours,
                hour_index,
                F.lead(hour_index, 1, len(hours) + 1).over(window) - hour_index,
            ).alias("hours"),
        )
        .select(*keys, F.explode("hours").alias("hour_ms"), "latest")
    )
