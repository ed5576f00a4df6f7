"""Hash sharding with a fixed number of virtual slots.

Each document id always hashes to the same one of thousands of slots. A small, versioned map assigns
slots to shards so that the shards have roughly equal byte sizes. Rebalancing updates the map, so
only documents in reassigned slots have to move.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    split,
    struct,
    xxhash64,
)

from tillflow.llm.text import text_or_empty
from tillflow.operators.ordered import scan_in_slices, running_sum
from tillflow.sources import folders
from tillflow.sources.tables import read_parquet

VIRTUAL_SLOTS = 4096
_MAP_SCHEMA = "shard_count int, shard_of_slot array<int>"
# Each slot is split into this many buckets for row numbering, so no task sorts a whole slot.
_PARTS_PER_SLOT = 16


@dataclass(frozen=True)
class SlotMap:
    """One version of the mapping from virtual slots to shards."""

    version: int
    shard_count: int
    shard_of_slot: tuple[int, ...]

    def virtual_slot(self) -> Column:
        """Return a column with each row's virtual slot."""
        return _virtual_slot(len(self.shard_of_slot))

    def shard(self) -> Column:
        """Return a column with each row's shard."""
        return _int_array_literal(self.shard_of_slot)[self.virtual_slot()]


class SlotMapStore:
    """Stores each slot map version in an immutable `version=N` directory under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def versions(self) -> list[int]:
        """List the stored versions, oldest first."""
        return sorted(
            map(int, folders.list_partition_values(self.spark, self.path, "version"))
        )

    def read(self, version: int) -> SlotMap:
        """Read the given version of the slot map."""
        row = read_parquet(
            self.spark, f"{self.path}/version={version}", _MAP_SCHEMA
        ).first()
        return SlotMap(version, row.shard_count, tuple(row.shard_of_slot))

    def balance(
        self,
        documents: DataFrame,
        shard_count: int,
        slots: int = VIRTUAL_SLOTS,
        tolerance: float = 0.01,
    ) -> SlotMap:
        """Write and return a map that balances `documents` by bytes across `shard_count` shards.

        The first version fixes the number of `slots`. Later versions start from the previous map
        and move slots until the shards differ by at most `tolerance` times their mean size or no
        move improves the balance. No version is written if nothing changes.
        """
        versions = self.versions()
        latest = self.read(versions[-1]) if versions else None
        old_assignment = latest.shard_of_slot if latest else (None,) * slots
        if not 0 < shard_count <= len(old_assignment):
            raise ValueError(
                f"{len(old_assignment)} slots cannot fill {shard_count} shards"
            )
        new_assignment = rebalance_slots(
            old_assignment,
            compute_slot_sizes(documents, len(old_assignment)),
            shard_count,
            tolerance,
        )
        if latest and (shard_count, new_assignment) == (
            latest.shard_count,
            old_assignment,
        ):
            return latest
        version = latest.version + 1 if latest else 1
        map_df = self.spark.range(1, numPartitions=1).select(
            lit(shard_count).alias("shard_count"),
            _int_array_literal(new_assignment).alias("shard_of_slot"),
        )
        with folders.published(
            self.spark, f"{self.path}/version={version}"
        ) as staging_path:
            map_df.write.parquet(staging_path)
        return self.read(version)


def document_size() -> Column:
    """Return the UTF-8 byte length of a document's text, plus one for its separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def compute_slot_sizes(documents: DataFrame, slots: int) -> list[int]:
    """Return each virtual slot's size in bytes. The list has `slots` entries for any input."""
    size_by_slot = dict(
        documents.groupBy(_virtual_slot(slots)).agg(F.sum(document_size())).collect()
    )
    return [size_by_slot.get(slot, 0) for slot in range(slots)]


def rebalance_slots(
    old_assignment: Sequence[int | None],
    sizes: Sequence[int],
    shard_count: int,
    tolerance: float,
) -> tuple[int, ...]:
    """Return a balanced slot assignment that preserves as much of `old_assignment` as possible.

    Unassigned slots, including those of removed shards, go to the least loaded shard, largest first.
    Then the slot that best narrows the gap is repeatedly moved from the most to the least loaded.
    """
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(shard_count)]
    unassigned = []
    for size, slot in sorted(zip(sizes, range(len(sizes)))):
        has_valid_shard = (
            old_assignment[slot] is not None and old_assignment[slot] < shard_count
        )
        (
            slots_by_shard[old_assignment[slot]] if has_valid_shard else unassigned
        ).append((size, slot))
    loads = [sum(size for size, _ in slots) for slots in slots_by_shard]

    load_heap = sorted(
        (loads[shard], len(slots_by_shard[shard]), shard)
        for shard in range(shard_count)
    )
    for size, slot in reversed([entry for entry in unassigned if entry[0]]):
        shard = load_heap[0][-1]
        insort(slots_by_shard[shard], (size, slot))
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], len(slots_by_shard[shard]), shard))

    while (gap := max(loads) - min(loads)) > tolerance * sum(loads) / shard_count:
        source = loads.index(max(loads))
        target = loads.index(min(loads))
        half_gap_index = bisect_left(slots_by_shard[source], (gap / 2, 0))
        nearest = slots_by_shard[source][
            max(half_gap_index - 1, 0) : half_gap_index + 1
        ]
        candidates = [entry for entry in nearest if 0 < entry[0] < gap]
        if not candidates:
            break
        best_entry = min(candidates, key=lambda entry: abs(gap - 2 * entry[0]))
        slots_by_shard[source].remove(best_entry)
        insort(slots_by_shard[target], best_entry)
        loads[source] -= best_entry[0]
        loads[target] += best_entry[0]

    # Assign the remaining empty slots round-robin so future documents are also spread evenly.
    shard_by_slot = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for _, slot in slots
    }
    return tuple(
        shard_by_slot.get(slot, slot % shard_count) for slot in range(len(sizes))
    )


def build_shard_manifest(documents: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return the shard and position of each input row, without shuffling any text.

    Reads `doc_id` and `text`. Returns `doc_id`, `size`, `text_crc32`, `virtual_slot`, `shard` and
    `position`, the zero-based index within the shard. Slots depend only on the id, so duplicate
    texts do not cause skew. Null ids are hashed like any other, rows with the same id share a slot
    and get consecutive positions, and null text has size 1. Long texts are never split.
    Other columns are ignored, and empty input yields empty output.
    """
    assigned_df = documents.select(
        "doc_id",
        document_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        slot_map.virtual_slot().alias("virtual_slot"),
        slot_map.shard().alias("shard"),
    )
    bucket, *sort_keys = _shard_sort_keys(slot_map, col("size"), col("text_crc32"))
    numbered_df = scan_in_slices(
        assigned_df, ["shard"], sort_keys, bucket, position=running_sum(lit(1))
    )
    return numbered_df.withColumn("position", col("position") - 1)


def write_shards(documents: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write each full row as a `document` struct to a new `shard=N` partition under `path`.

    Reading a shard's files in name order yields documents in `build_shard_manifest` order.
    """
    sort_keys = _shard_sort_keys(slot_map, document_size(), crc32(text_or_empty()))
    sharded_df = documents.select(
        slot_map.shard().alias("shard"),
        struct(*sort_keys).alias("order"),
        struct("*").alias("document"),
    )
    sharded_df.orderBy("shard", "order").drop("order").write.partitionBy(
        "shard"
    ).parquet(path)


def find_moved_documents(
    documents: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the documents whose shard differs between two slot map versions."""
    return documents.filter(old_map.shard() != new_map.shard())


def _virtual_slot(slots: int) -> Column:
    return pmod(xxhash64(col("doc_id").cast("long")), lit(slots)).cast("int")


def _shard_sort_keys(slot_map: SlotMap, size: Column, checksum: Column) -> list[Column]:
    bucket = pmod(F.hash(col("doc_id").cast("long")), lit(_PARTS_PER_SLOT))
    return [
        slot_map.virtual_slot() * _PARTS_PER_SLOT + bucket,
        col("doc_id"),
        size,
        checksum,
    ]


def _int_array_literal(values: Sequence[int]) -> Column:
    """Build a large constant array from one string literal instead of one literal per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<int>")
