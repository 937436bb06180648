"""Size-balanced sharding over fixed virtual slots, using only built-in Spark functions.

Records are hashed into a few thousand slots, and a small versioned map assigns each slot to a
shard. Rebalancing updates the map, which moves whole slots and leaves all other records in place.

A record's slot is derived from its text, which co-locates duplicates. A slot is marked as
overflowing only if it alone exceeds the target shard size; its records are then salted by id.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.llm.columns import long_array, unique_column_name, text_or_empty
from fieldtally.operators.skew import get_shuffle_partitions
from fieldtally.sources.paths import SharedPath

SLOTS = 4_096
# Slots are moved until shard sizes differ by no more than this fraction of their mean.
TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard assignment."""

    version: int
    shards: int
    shard_of_slot: list[int]
    overflowing: list[int]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to ``folder``; raise ``FileExistsError`` if it already exists."""
        path = SharedPath(spark, folder) / f"slots-{self.version:06d}.json"
        path.create_text(json.dumps(asdict(self)))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap | None:
        """Load a saved version, by default the latest. Return None if it does not exist."""
        map_dir = SharedPath(spark, folder)
        suffix = ".json" if version is None else f"slots-{version:06d}.json"
        names = [
            n
            for n in map_dir.children()
            if n.startswith("slots-") and n.endswith(suffix)
        ]
        return cls(**json.loads((map_dir / names[-1]).read_text())) if names else None


def plan_shards(
    docs: DataFrame,
    shards: int,
    previous: SlotMap | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    slots: int = SLOTS,
) -> SlotMap:
    """Build a slot map that balances bytes across shards, starting from ``previous`` if given.

    An update keeps the slot count and only moves slots off removed or overloaded shards. Only one
    sum per slot is collected to the driver. For an empty table, slots are distributed evenly.
    """
    slots = len(previous.shard_of_slot) if previous else slots
    if not 0 < shards <= slots:
        raise ValueError(f"shards must be between 1 and the number of slots, {slots}")

    def collect_slot_sizes(overflowing: list[int]) -> dict[int, int]:
        slot = _virtual_slot(id_col, text_col, slots, overflowing)
        return dict(docs.groupBy(slot).agg(F.sum(record_size(text_col))).collect())

    overflowing = previous.overflowing if previous else []
    sizes = collect_slot_sizes(overflowing)
    target_size = sum(sizes.values()) / shards
    if oversized := {slot for slot, size in sizes.items() if size > target_size} - {
        *overflowing
    }:
        overflowing = sorted([*overflowing, *oversized])
        sizes = collect_slot_sizes(overflowing)
    assignment = _balance_slots(
        sizes, previous.shard_of_slot if previous else [shards] * slots, shards
    )
    return SlotMap(
        previous.version + 1 if previous else 1, shards, assignment, overflowing
    )


def rebalance(
    docs: DataFrame,
    shards: int,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SlotMap:
    """Plan from the latest map in ``folder``, if any, and save the result as the next version."""
    spark = docs.sparkSession
    slot_map = plan_shards(docs, shards, SlotMap.load(spark, folder), id_col, text_col)
    slot_map.save(spark, folder)
    return slot_map


def assign_shards(
    docs: DataFrame, slot_map: SlotMap, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position``, the 0-based row number within the shard.

    Rows are ordered by a hash of id and text, which shuffles each shard deterministically; rows
    with the same id and text get consecutive positions. Null text is treated as empty, and a null
    id is treated like any other id.
    """
    slots = len(slot_map.shard_of_slot)
    hash_col, key_col, offset_col = (
        unique_column_name(docs, name) for name in ("ticket", "cell", "offset")
    )
    bucket = F.pmod(hash_col, F.lit(get_shuffle_partitions(docs))).alias("lane")
    assigned = (
        docs.withColumn(hash_col, F.xxhash64(id_col, text_or_empty(text_col)))
        .withColumn(
            "virtual_slot", _virtual_slot(id_col, text_col, slots, slot_map.overflowing)
        )
        .withColumn(
            "shard",
            long_array(slot_map.shard_of_slot)[F.col("virtual_slot")].cast("int"),
        )
        .withColumn(key_col, F.struct("shard", bucket))
    )
    # Number rows per hash bucket and add a cumulative offset, so no task holds a whole shard.
    shard_window = Window.partitionBy(f"{key_col}.shard").orderBy(f"{key_col}.lane")
    offsets = (
        assigned.groupBy(key_col)
        .count()
        .select(
            key_col,
            (F.sum("count").over(shard_window) - F.col("count")).alias(offset_col),
        )
    )
    row_index = F.row_number().over(Window.partitionBy(key_col).orderBy(hash_col)) - 1
    numbered = assigned.join(offsets, key_col).withColumn(
        "position", F.col(offset_col) + row_index
    )
    return numbered.drop(hash_col, key_col, offset_col)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write assigned rows to a new Parquet table, partitioned by shard and sorted by position."""
    partitioned = assigned.repartitionByRange("shard", "position")
    partitioned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def record_size(text_col: str) -> Column:
    """Return a record's size: the UTF-8 byte length of its text, plus one for the separator."""
    return F.octet_length(text_or_empty(text_col)).cast("long") + 1


def _virtual_slot(
    id_col: str, text_col: str, slots: int, overflowing: list[int]
) -> Column:
    text_hash = F.xxhash64(text_or_empty(text_col))
    base, salted = (
        F.pmod(key, F.lit(slots)) for key in (text_hash, F.xxhash64(text_hash, id_col))
    )
    return F.when(base.isin(overflowing), salted).otherwise(base).cast("int")


def _balance_slots(
    sizes: Mapping[int, int], shard_of_slot: list[int], shards: int
) -> list[int]:
    """Place unassigned slots, largest first, then move slots to the least-loaded shard."""
    weight = [sizes.get(slot, 0) for slot in range(len(shard_of_slot))]
    assignment = list(shard_of_slot)
    shard_slots = [set() for _ in range(shards)]
    load = [0] * shards

    def assign_slot(slot: int, shard: int) -> None:
        assignment[slot] = shard
        shard_slots[shard].add(slot)
        load[shard] += weight[slot]

    for slot in sorted(
        range(len(assignment)), key=lambda s: (assignment[s] >= shards, -weight[s])
    ):
        usage = load if weight[slot] else [len(members) for members in shard_slots]
        assign_slot(
            slot,
            assignment[slot] if assignment[slot] < shards else usage.index(min(usage)),
        )

    def find_slot_to_move(target_shard: int) -> int | None:
        for shard in sorted(range(shards), key=load.__getitem__, reverse=True):
            gap = load[shard] - load[target_shard]
            candidates = [slot for slot in shard_slots[shard] if 0 < weight[slot] < gap]
            if candidates and gap > TOLERANCE * sum(load) / shards:
                return min(
                    candidates, key=lambda slot: (abs(2 * weight[slot] - gap), slot)
                )
        return None

    while (
        slot := find_slot_to_move(target_shard := load.index(min(load)))
    ) is not None:
        shard_slots[assignment[slot]].remove(slot)
        load[assignment[slot]] -= weight[slot]
        assign_slot(slot, target_shard)
    return assignment
