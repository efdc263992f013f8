"""Shard records through a fixed set of virtual slots, using only DataFrame operations.

A record's id always hashes to the same slot, and a small, versioned map assigns slots to shards. Rebalancing or
changing the shard count updates that map and moves only the records in reassigned slots.
"""

import heapq
from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.columns import (
    long_array,
    text_or_empty,
    alias_to_placeholders,
    restore_column_names,
)
from tapeline.llm.groups import with_bucketed_prefix_sum
from tapeline.sources import files
from tapeline.sources.tables import write_table

DEFAULT_SLOTS = 4096

# Capped because the map has one entry per slot, is computed on the driver and is shipped with every task.
MAX_SLOTS = 1 << 18

_MAP_TABLE = "slot_map"


def record_size_bytes(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of the text (0 for null), plus one byte for the record separator."""
    return F.octet_length(text_or_empty(text)).cast("long") + 1


class SlotMap:
    """A persisted, versioned slot-to-shard map. The slot count is fixed for the lifetime of the folder."""

    def __init__(self, spark: SparkSession, folder: str, slots: int = DEFAULT_SLOTS):
        if not 1 <= slots <= MAX_SLOTS:
            raise ValueError(f"slots must be between 1 and {MAX_SLOTS}.")
        self.spark = spark
        self.folder = folder
        self.slots = slots

    def versions(self) -> list[int]:
        """List the committed version numbers, oldest first."""
        table_path = f"{self.folder}/{_MAP_TABLE}"
        return sorted(
            map(
                int,
                files.partition_values_containing(
                    self.spark, table_path, "version", "_SUCCESS"
                ),
            )
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version (the latest by default): each `virtual_slot`, its `shard`, and its `bytes` at planning time."""
        if version is None and not self.versions():
            raise FileNotFoundError(
                f"No slot map in {self.folder}; call rebalance first."
            )
        version = self.versions()[-1] if version is None else version
        return self.spark.read.parquet(f"{self.folder}/{_MAP_TABLE}/version={version}")

    def rebalance(
        self,
        records: DataFrame,
        n_shards: int,
        size: Column | None = None,
        tolerance: float = 0.01,
    ) -> int:
        """Write a new version that balances record bytes across `n_shards` shards, and return its version number.

        `size` defaults to `record_size_bytes()`, and null sizes count as zero. Slots keep their previous assignment
        unless their shard was removed or shard sizes differ by more than `tolerance` times the mean.
        """
        if not 1 <= n_shards <= self.slots:
            raise ValueError(
                f"shards must be between 1 and the number of slots, {self.slots}."
            )
        size = (
            record_size_bytes()
            if size is None
            else F.greatest(size.cast("long"), F.lit(0))
        )
        bytes_by_slot = dict(
            records.groupBy(self._virtual_slot()).agg(F.sum(size)).collect()
        )
        slot_loads = [bytes_by_slot.get(slot, 0) for slot in range(self.slots)]
        slot_to_shard = assign_slots_to_shards(
            slot_loads,
            n_shards,
            self._owners(None) if self.versions() else None,
            tolerance,
        )

        entries = self.spark.range(1).select(
            F.posexplode(long_array(slot_to_shard)).alias("virtual_slot", "shard")
        )
        entries = entries.withColumns(
            {
                "shard": F.col("shard").cast("int"),
                "bytes": long_array(slot_loads)[F.col("virtual_slot")],
            }
        )
        write_table(entries.coalesce(1), self.folder, _MAP_TABLE)
        return self.versions()[-1]

    def moves(self, from_version: int, to_version: int) -> DataFrame:
        """Return the slots reassigned between two versions: `virtual_slot`, `from_shard`, `to_shard` and `bytes`."""
        before = self.read(from_version).select(
            "virtual_slot", F.col("shard").alias("from_shard")
        )
        after = self.read(to_version).withColumnRenamed("shard", "to_shard")
        return before.join(after, "virtual_slot").filter(
            F.col("from_shard") != F.col("to_shard")
        )

    def assign(self, records: DataFrame, version: int | None = None) -> DataFrame:
        """Add each record's `virtual_slot` and `shard` without a shuffle. Equal ids, including nulls, share a slot."""
        return restore_column_names(
            self._assigned(records, version), records, "virtual_slot", "shard"
        )

    def number(self, records: DataFrame, version: int | None = None) -> DataFrame:
        """Like `assign`, but also add `place`: a zero-based row number per shard, ordered by virtual slot and then id.

        Each task numbers one slot at a time rather than a whole shard. Duplicate rows get consecutive numbers.
        """
        df = self._assigned(records, version)
        numbered = with_bucketed_prefix_sum(
            df, ["shard"], F.col("virtual_slot"), ["doc_id"], F.lit(1), "place"
        )
        return restore_column_names(numbered, records, "virtual_slot", "shard", "place")

    def write(self, records: DataFrame, path: str, version: int | None = None) -> None:
        """Write records to a new Parquet folder partitioned by `shard`, with each file covering a range of slots."""
        sort_keys = ("shard", "virtual_slot", "doc_id")
        df = (
            self._assigned(records, version)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        restore_column_names(df, records, "virtual_slot", "shard").write.partitionBy(
            "shard"
        ).parquet(path)

    def _virtual_slot(self) -> Column:
        return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(self.slots)).cast(
            "int"
        )

    def _assigned(self, records: DataFrame, version: int | None) -> DataFrame:
        df = alias_to_placeholders(
            records, doc_id=F.col("doc_id"), virtual_slot=self._virtual_slot()
        )
        return df.withColumn(
            "shard",
            long_array(self._owners(version))[F.col("virtual_slot")].cast("int"),
        )

    def _owners(self, version: int | None) -> list[int]:
        slot_to_shard = dict(
            self.read(version).select("virtual_slot", "shard").collect()
        )
        if len(slot_to_shard) != self.slots:
            raise ValueError(
                f"The map in {self.folder} has {len(slot_to_shard)} slots, not {self.slots}."
            )
        return [slot_to_shard[slot] for slot in range(self.slots)]


def assign_slots_to_shards(
    slot_loads: list[int],
    n_shards: int,
    prev_shards: list[int] | None,
    tolerance: float,
) -> list[int]:
    """Return each slot's shard. Place unassigned slots, largest first, on the least-loaded shard, then rebalance."""
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    unassigned = []
    for slot, load in enumerate(slot_loads):
        (
            slots_by_shard[prev_shards[slot]]
            if prev_shards and prev_shards[slot] < n_shards
            else unassigned
        ).append((load, slot))

    shard_heap = [
        (sum(load for load, _ in slots), shard)
        for shard, slots in enumerate(slots_by_shard)
    ]
    heapq.heapify(shard_heap)
    for load, slot in sorted(unassigned, reverse=True):
        if load == 0:
            # Distribute empty slots evenly, since they will receive records later.
            slots_by_shard[slot % n_shards].append((load, slot))
            continue
        shard_load, shard = shard_heap[0]
        slots_by_shard[shard].append((load, slot))
        heapq.heapreplace(shard_heap, (shard_load + load, shard))

    _rebalance_shards(slots_by_shard, tolerance * sum(slot_loads) / n_shards)
    slot_to_shard = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for _, slot in slots
    }
    return [slot_to_shard[slot] for slot in range(len(slot_loads))]


def _rebalance_shards(
    slots_by_shard: list[list[tuple[int, int]]], max_gap: float
) -> None:
    """Move slots to the least-loaded shard from the most-loaded shard with a slot that would narrow their load gap.

    Each move picks the slot whose load is closest to half the gap.
    """
    for slots in slots_by_shard:
        slots.sort()
    shard_loads = sorted(
        (sum(load for load, _ in slots), shard)
        for shard, slots in enumerate(slots_by_shard)
    )
    source_index = len(shard_loads) - 1
    while (gap := shard_loads[source_index][0] - shard_loads[0][0]) > max_gap:
        slots = slots_by_shard[shard_loads[source_index][1]]
        half_gap_index = bisect_left(slots, (gap / 2, 0))
        candidates = [
            entry
            for entry in slots[max(half_gap_index - 1, 0) : half_gap_index + 1]
            if 0 < entry[0] < gap
        ]
        if not candidates:
            source_index -= 1
            continue
        load, slot = min(candidates, key=lambda entry: abs(2 * entry[0] - gap))
        (source_load, source_shard), (target_load, target_shard) = shard_loads.pop(
            source_index
        ), shard_loads.pop(0)
        slots.remove((load, slot))
        insort(slots_by_shard[target_shard], (load, slot))
        insort(shard_loads, (source_load - load, source_shard))
        insort(shard_loads, (target_load + load, target_shard))
        source_index = len(shard_loads) - 1
