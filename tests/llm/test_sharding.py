import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    make_edge_case_rows,
    add_conflicting_columns,
    load_sample_rows,
    create_text_df,
)
from tests.support import get_sample_dir
from tillflow.llm import queries, sharding


def facts(doc_id, text) -> tuple:
    data = (text or "").encode()
    return doc_id, len(data) + 1, zlib.crc32(data)


def collect_rows_by_shard(manifest: list, position_col: str) -> dict[int, list]:
    """Group manifest rows by shard in position order, asserting that positions are contiguous."""
    shards = defaultdict(list)
    for row in sorted(manifest, key=lambda row: row[position_col]):
        assert row[position_col] == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_rebalancing_evens_load_with_bounded_data_movement():
    def compute_loads(assignment, n_shards):
        return [
            sum(size for size, assigned in zip(sizes, assignment) if assigned == shard)
            for shard in range(n_shards)
        ]

    def compute_moved_fraction(before, after):
        return sum(size for size, a, b in zip(sizes, before, after) if a != b) / sum(
            sizes
        )

    rng = random.Random(1)
    sizes = [rng.choice([0, 1, 1, 30]) * rng.randrange(1_000) for _ in range(4096)]
    initial = sharding.rebalance_slots([None] * 4096, sizes, 8, 0.01)
    assert sharding.rebalance_slots(initial, sizes, 8, 0.01) == initial
    for n_shards in (7, 8, 9):
        rebalanced = sharding.rebalance_slots(initial, sizes, n_shards, 0.01)
        assert set(rebalanced) == set(range(n_shards))
        assert max(compute_loads(rebalanced, n_shards)) <= 1.011 * min(
            compute_loads(rebalanced, n_shards)
        )
        assert compute_moved_fraction(initial, rebalanced) <= 1.1 * abs(
            n_shards - 8
        ) / max(n_shards, 8)


def test_written_shards_match_manifest_for_edge_case_documents(spark, tmp_path):
    rows = make_edge_case_rows(*["copy"] * 60)
    rows += [rows[0], (rows[0][0], "same id"), (None, "nameless"), (None, None)]
    docs_df = add_conflicting_columns(create_text_df(spark, rows))
    slot_map = sharding.SlotMapStore(spark, f"{tmp_path}/map").balance(docs_df, 3)
    manifest = sharding.build_shard_manifest(docs_df, slot_map).collect()
    assert Counter(row[:3] for row in manifest) == Counter(facts(*row) for row in rows)

    sharding.write_shards(docs_df, slot_map, f"{tmp_path}/shards")
    for shard, shard_rows in collect_rows_by_shard(manifest, "position").items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written = [
            row for file in files for row in pq.read_table(file)["document"].to_pylist()
        ]
        assert [facts(row["doc_id"], row["text"]) for row in written] == [
            r[:3] for r in shard_rows
        ]


def test_rebalancing_adds_version_and_retains_history(spark, tmp_path):
    store = sharding.SlotMapStore(spark, str(tmp_path))
    docs_df = create_text_df(
        spark, [(doc_id, "x" * (doc_id % 50)) for doc_id in range(3_000)]
    )
    initial_map = store.balance(docs_df, 4, slots=512)
    assert store.balance(docs_df, 4) == initial_map
    rebalanced_map = store.balance(docs_df, 5)
    assert store.versions() == [1, 2] and store.read(1) == initial_map
    assert (
        0
        < sharding.find_moved_documents(docs_df, initial_map, rebalanced_map).count()
        < 3_000 / 4
    )
    with pytest.raises(ValueError):
        store.balance(docs_df, 513)


def test_empty_input_produces_uniform_slot_map(spark, tmp_path):
    slot_map = sharding.SlotMapStore(spark, str(tmp_path)).balance(
        create_text_df(spark, []), 8
    )
    assert set(Counter(slot_map.shard_of_slot).values()) == {512}
    assert sharding.build_shard_manifest(create_text_df(spark, []), slot_map).isEmpty()


def test_query_balances_shard_sizes_on_sample_corpus(spark):
    manifest = queries.shard_assignment(spark, get_sample_dir("sf0.01")).collect()
    expected = Counter(
        facts(*row) for row in load_sample_rows("documents", "doc_id", "text")
    )
    assert Counter(row[:3] for row in manifest) == expected
    sizes = [
        sum(row.size for row in collect_rows_by_shard(manifest, "slot")[shard])
        for shard in range(8)
    ]
    assert max(sizes) <= 1.01 * min(sizes)
