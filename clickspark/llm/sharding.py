"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

A record's virtual slot is a stable hash of its text. When the data or the shard count grows, only
the small slot-to-shard map is updated, which limits data movement.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    from_json,
    get,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from clickspark.llm.documents import to_utf8
from clickspark.operators.ordering import add_row_number
from clickspark.sources.folders import list_committed_dirs
from clickspark.sources.tables import create_small_df, write_table
from clickspark.workspace import materialize

RECORD_OVERHEAD = 16

_SHARD_MAP_SCHEMA = "version int, n_shards int, shards array<int>, spread array<long>"
_SLOTS_PER_SHARD = 256


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    Identical texts map to the same slot and shard. The exception is the few skewed text hashes in
    ``spread``, whose duplicates exceed the mean shard size; these are salted with the record id.
    """

    version: int
    n_shards: int
    shards: Sequence[int]
    spread: Sequence[int]

    def virtual_slot(self, text_hash: Column, record_id: Column) -> Column:
        """Return a record's virtual slot, salting skewed hashes with the record id."""
        salted_hash = when(
            text_hash.isin(list(self.spread)), xxhash64(text_hash, record_id)
        )
        return pmod(coalesce(salted_hash, text_hash), lit(len(self.shards))).cast("int")

    def shard(self, virtual_slot: Column) -> Column:
        """Look up a slot's shard in a constant array embedded in the query plan."""
        return get(from_json(lit(str(list(self.shards))), "array<int>"), virtual_slot)

    def route(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add or replace ``shard`` without a shuffle. Also works for records newer than the map."""
        slot = self.virtual_slot(xxhash64(to_utf8(text_col)), col(id_col).cast("long"))
        return docs.withColumn("shard", self.shard(slot))

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Write the map to a versioned subdirectory of ``map_dir``."""
        row = (self.version, self.n_shards, list(self.shards), list(self.spread))
        write_table(
            create_small_df(spark, [row], _SHARD_MAP_SCHEMA),
            f"{map_dir}/v{self.version:06d}",
        )

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load ``version``, defaulting to the latest committed one (``None`` if there is none)."""
        versions = (
            [f"v{version:06d}"] if version else list_committed_dirs(spark, map_dir)
        )
        return (
            cls(*spark.read.parquet(f"{map_dir}/{versions[-1]}").first())
            if versions
            else None
        )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    map_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_slots: int | None = None,
) -> DataFrame:
    """Assign ``docs`` to size-balanced shards and save a new slot map version in ``map_dir``.

    The first version fixes ``n_slots`` (default 256 per shard); later versions rebalance the
    previous map. Each output row has the id, ``size`` (text bytes plus 16), ``text_crc32``,
    ``virtual_slot``, ``shard`` and ``position``, a contiguous zero-based index within the shard.

    Null text is treated as empty, and null ids sort first within a slot. Duplicate rows get
    consecutive positions, other columns are ignored, and empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    spark, text = docs.sparkSession, to_utf8(text_col)
    records = docs.select(
        col(id_col).cast("long").alias("id"),
        (length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    records = materialize(records)
    empty_map = SlotMap(0, 0, [-1] * (n_slots or _SLOTS_PER_SHARD * n_shards), [])
    old_map = SlotMap.load(spark, map_dir) or empty_map
    skewed_hashes = sorted({*old_map.spread, *_find_skewed_hashes(records, n_shards)})
    draft = SlotMap(old_map.version + 1, n_shards, old_map.shards, skewed_hashes)
    records = records.withColumn(
        "virtual_slot", draft.virtual_slot(records.text_hash, records.id)
    )

    slot_bytes = [0] * len(old_map.shards)
    for slot, size in records.groupBy("virtual_slot").sum("size").collect():
        slot_bytes[slot] = size
    new_map = SlotMap(
        draft.version,
        n_shards,
        rebalance(old_map.shards, slot_bytes, n_shards),
        skewed_hashes,
    )
    new_map.save(spark, map_dir)

    assigned = records.withColumn("shard", new_map.shard(col("virtual_slot")))
    numbered = add_row_number(
        assigned, ["shard"], ["virtual_slot", "id", "text_hash"], "place"
    )
    return numbered.select(
        col("id").alias(id_col),
        "size",
        "text_crc32",
        "virtual_slot",
        "shard",
        (col("place") - 1).alias("position"),
    )


def write_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write evenly sized Parquet files to a new directory, partitioned by shard."""
    routed = slot_map.route(docs, id_col, text_col)
    routed.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")


def rebalance(
    shards: Sequence[int],
    slot_bytes: Sequence[int],
    n_shards: int,
    tolerance: float = 0.002,
) -> list[int]:
    """Move slots until shard sizes differ by at most ``tolerance`` of the mean, or no move helps.

    Slots without a valid shard are assigned to the least loaded shard, largest first. Then the most
    loaded shard with a useful move repeatedly gives the least loaded the slot that minimizes their
    size difference.
    """
    by_shard: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    unassigned = []
    for size, slot in sorted(zip(slot_bytes, range(len(shards)))):
        (by_shard[shards[slot]] if 0 <= shards[slot] < n_shards else unassigned).append(
            (size, slot)
        )
    loads = [sum(size for size, _ in slots) for slots in by_shard]

    load_heap = sorted(zip(loads, range(n_shards)))
    for size, slot in reversed(unassigned):
        shard = load_heap[0][1] if size else slot % n_shards
        insort(by_shard[shard], (size, slot))
        if size:
            loads[shard] += size
            heapq.heapreplace(load_heap, (loads[shard], shard))

    max_gap = tolerance * sum(loads) / n_shards
    by_load = sorted(zip(loads, range(n_shards)))
    while (gap := by_load[-1][0] - by_load[0][0]) > max_gap:
        source_load, source = by_load.pop()
        pos = bisect_left(by_shard[source], (gap / 2, 0))
        candidates = [
            s for s in by_shard[source][max(0, pos - 1) : pos + 1] if 0 < s[0] < gap
        ]
        if candidates:
            moved = min(candidates, key=lambda entry: abs(gap - 2 * entry[0]))
            target_load, target = by_load.pop(0)
            by_shard[source].remove(moved)
            insort(by_shard[target], moved)
            insort(by_load, (source_load - moved[0], source))
            insort(by_load, (target_load + moved[0], target))
    slot_to_shard = {
        slot: shard for shard, slots in enumerate(by_shard) for _, slot in slots
    }
    return [slot_to_shard[slot] for slot in range(len(shards))]


def _find_skewed_hashes(records: DataFrame, n_shards: int) -> list[int]:
    """Return text hashes whose total bytes exceed the mean shard size (fewer than ``n_shards``)."""
    mean_shard_bytes = (records.agg(F.sum("size")).first()[0] or 0) / n_shards
    hash_sizes = records.groupBy("text_hash").agg(F.sum("size").alias("size"))
    return [
        row.text_hash
        for row in hash_sizes.filter(col("size") > mean_shard_bytes).collect()
    ]
