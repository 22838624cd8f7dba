"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

A record's slot is a hash of its group, so rebalancing only updates the map and moves whole slots.
Records are processed with Spark SQL functions only, and only aggregates are collected to the driver.

Input *records* must have a ``doc_id``, a ``size`` and a 64-bit ``group``, as produced by
``with_size_and_group``. A group stays in a single shard unless it exceeds the target shard size
(total bytes divided by the number of shards).
"""

from __future__ import annotations

import heapq
import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm.documents import add_row_numbers, text_or_empty
from stowline.sources.folders import Folder

VIRTUAL_SLOTS = 8192
# Bytes per record in addition to its text, to account for the id.
RECORD_OVERHEAD_BYTES = 8


@dataclass(frozen=True)
class SlotMap:
    """Maps each slot to its owning shard. ``spread_groups`` are salted by ``doc_id`` to avoid skew."""

    version: int
    shards: int
    owners: list[int]
    spread_groups: list[int]

    def moved_slots(self, previous: SlotMap) -> list[int]:
        return [
            slot
            for slot, owner in enumerate(self.owners)
            if owner != previous.owners[slot]
        ]


def with_size_and_group(docs: DataFrame) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus 8) and ``group`` (a hash of the text) columns."""
    size = F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
    return docs.withColumns({"size": size, "group": F.xxhash64(text_or_empty())})


def plan_shards(
    records: DataFrame, num_shards: int, slots: int = VIRTUAL_SLOTS
) -> SlotMap:
    """Build version 1 of a slot map by assigning slots, largest first, to the least loaded shard."""
    if not 1 <= num_shards <= slots:
        raise ValueError(f"{slots} slots cannot fill {num_shards} shards")
    slot_bytes = _bytes_per_slot(records, slots, [])
    if salted_groups := _find_oversized_groups(
        records, slot_bytes, sum(slot_bytes) // num_shards
    ):
        slot_bytes = _bytes_per_slot(records, slots, salted_groups)
    return SlotMap(
        1,
        num_shards,
        _assign_unowned_slots(slot_bytes, [None] * slots, num_shards),
        salted_groups,
    )


def rebalance(
    slot_map: SlotMap,
    records: DataFrame,
    num_shards: int | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return the next slot map version for the current ``records``, optionally with a new shard count.

    Slots move only from removed shards and from shards more than ``tolerance`` above the target
    size; the latter release at most their excess. Records never change slots. If nothing needs to
    move, ``slot_map`` is returned unchanged.
    """
    num_shards = num_shards or slot_map.shards
    slot_bytes = _bytes_per_slot(records, len(slot_map.owners), slot_map.spread_groups)
    owners = [owner if owner < num_shards else None for owner in slot_map.owners]
    target_bytes = sum(slot_bytes) / num_shards
    # Ignore the tolerance when scaling out: a new shard needs slots from every existing shard,
    # even those close to the target size.
    max_excess = tolerance * target_bytes if num_shards <= slot_map.shards else 0
    shard_bytes = _bytes_per_shard(slot_bytes, owners)
    excess = {
        shard: shard_bytes[shard] - target_bytes
        for shard in range(num_shards)
        if shard_bytes[shard] - target_bytes > max_excess
    }
    for slot in _sort_slots_by_load_desc(slot_bytes):
        if 0 < slot_bytes[slot] <= excess.get(owners[slot], 0):
            excess[owners[slot]] -= slot_bytes[slot]
            owners[slot] = None
    new_map = replace(
        slot_map,
        shards=num_shards,
        owners=_assign_unowned_slots(slot_bytes, owners, num_shards),
    )
    return (
        slot_map
        if new_map == slot_map
        else replace(new_map, version=slot_map.version + 1)
    )


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns without a shuffle."""
    slot = _slot_expr(len(slot_map.owners), slot_map.spread_groups)
    owners = F.from_json(F.lit(json.dumps(slot_map.owners)), "array<int>")
    return records.withColumns({"virtual_slot": slot, "shard": F.get(owners, slot)})


def with_positions(sharded_df: DataFrame) -> DataFrame:
    """Add a gapless, zero-based ``position`` within each shard. Duplicate rows each get their own."""
    return add_row_numbers(sharded_df, "shard", ["doc_id", "group"], "position")


def write_shards(records: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write Parquet to a new ``path``, partitioned by shard, in evenly sized files sorted by slot."""
    sharded_df = assign_shards(records, slot_map).hint("rebalance", "shard")
    sharded_df.sortWithinPartitions("shard", "virtual_slot").write.partitionBy(
        "shard"
    ).parquet(path)


def save_slot_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Save a slot map version under ``path``. Raises ``FileExistsError`` if that version exists."""
    Folder(spark, path).publish_text(
        _version_file_name(slot_map.version), json.dumps(asdict(slot_map))
    )


def load_slot_map(
    spark: SparkSession, path: str, version: int | None = None
) -> SlotMap | None:
    """Load a slot map version (the latest by default), or return ``None`` if none has been saved."""
    folder = Folder(spark, path)
    version_files = [name for name in folder.names() if name.startswith("version-")]
    if not version_files:
        return None
    return SlotMap(
        **json.loads(
            folder.read_text(
                _version_file_name(version) if version else version_files[-1]
            )
        )
    )


def _version_file_name(version: int) -> str:
    return f"version-{version:08d}.json"


def _slot_expr(slots: int, salted_groups: Sequence[int]) -> Column:
    salt = F.when(
        F.col("group").isin(list(salted_groups)), F.col("doc_id").cast("long")
    )
    return F.pmod(F.xxhash64("group", salt), F.lit(slots)).cast("int")


def _bytes_per_slot(
    records: DataFrame, slots: int, salted_groups: Sequence[int]
) -> list[int]:
    totals = dict(
        records.groupBy(_slot_expr(slots, salted_groups)).agg(F.sum("size")).collect()
    )
    return [totals.get(slot) or 0 for slot in range(slots)]


def _find_oversized_groups(
    records: DataFrame, slot_bytes: Sequence[int], target_bytes: int
) -> list[int]:
    """Return the groups larger than ``target_bytes``. There are always fewer of these than shards."""
    skewed_slots = [slot for slot, size in enumerate(slot_bytes) if size > target_bytes]
    if not skewed_slots:
        return []
    grouped = records.filter(
        _slot_expr(len(slot_bytes), []).isin(skewed_slots)
    ).groupBy("group")
    oversized_df = (
        grouped.agg(F.sum("size").alias("size"))
        .filter(F.col("size") > target_bytes)
        .dropna()
    )
    return sorted(row["group"] for row in oversized_df.collect())


def _sort_slots_by_load_desc(slot_bytes: Sequence[int]) -> list[int]:
    return sorted(range(len(slot_bytes)), key=lambda slot: -slot_bytes[slot])


def _bytes_per_shard(
    slot_bytes: Sequence[int], owners: Sequence[int | None]
) -> Counter:
    shard_bytes = Counter()
    for owner, size in zip(owners, slot_bytes):
        shard_bytes[owner] += size
    return shard_bytes


def _assign_unowned_slots(
    slot_bytes: Sequence[int], owners: Sequence[int | None], num_shards: int
) -> list[int]:
    """Assign each unowned slot to the least loaded shard.

    Empty slots are assigned round-robin instead, so that future records are distributed evenly.
    """
    owners, shard_bytes = list(owners), _bytes_per_shard(slot_bytes, owners)
    shard_heap = sorted((shard_bytes[shard], shard) for shard in range(num_shards))
    for slot in _sort_slots_by_load_desc(slot_bytes):
        if owners[slot] is None and not slot_bytes[slot]:
            owners[slot] = slot % num_shards
        elif owners[slot] is None:
            total_bytes, owners[slot] = shard_heap[0]
            heapq.heapreplace(
                shard_heap, (total_bytes + slot_bytes[slot], owners[slot])
            )
    return owners
