"""Tests for task-local data structures against naive reference implementations."""

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillflow.llm import bk_trees, range_coder
from tillflow.llm.batches import weigh_by_bytes, rebatch
from tillflow.llm.collection_bwt import build_index
from tillflow.llm.components import find_spanning_edges
from tillflow.llm.fm_index import FMIndex, suffix_array
from tillflow.llm.fragment_index import FragmentIndex
from tillflow.llm.ragged import Ragged, lengths_to_offsets
from tillflow.llm.simhash import build_shard_masks

fast_settings = settings(max_examples=60, deadline=None)


def make_ragged(rows: list[list[int]]) -> Ragged:
    values = np.array([value for row in rows for value in row], np.int64)
    return Ragged(
        values, lengths_to_offsets(np.array([len(row) for row in rows], np.int64))
    )


@fast_settings
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=6), max_size=5), st.integers(0, 20)
)
def test_rebatch_preserves_rows_and_fills_batches(sizes, limit):
    batches = [
        pa.record_batch({"t": pa.array(["x" * n for n in b], pa.string())})
        for b in sizes
    ]
    weight_fn = weigh_by_bytes("t", 1)
    result = [weight_fn(batch).tolist() for batch in rebatch(batches, weight_fn, limit)]
    assert sum(result, []) == [n + 1 for n in sum(sizes, [])]
    assert all(len(batch) == 1 or 0 < sum(batch) <= limit for batch in result)
    assert all(
        sum(batch) + next_batch[0] > limit
        for batch, next_batch in zip(result, result[1:])
    )


@fast_settings
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_array_matches_naive_sort(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@fast_settings
@given(
    st.lists(st.sampled_from([1, 2, 5]), max_size=150),
    st.lists(st.lists(st.integers(0, 7), min_size=1, max_size=3), max_size=12),
    st.integers(1, 9),
)
def test_fm_index_finds_all_occurrences(text, phrases, sample_rate):
    phrase_ids, positions = FMIndex(np.array(text, np.int64), sample_rate).find(
        make_ragged(phrases)
    )
    assert sorted(zip(phrase_ids.tolist(), positions.tolist())) == [
        (phrase_id, i)
        for phrase_id, phrase in enumerate(phrases)
        for i in range(len(text))
        if text[i : i + len(phrase)] == phrase
    ]


def assert_index_correct(strings: list[bytes], spill_dir, page_rows: int) -> None:
    rows = Ragged.from_binary(pa.array(strings, pa.binary()))
    index = build_index(rows, str(spill_dir), page_rows)
    suffixes = sorted(
        (s[i:], n, i) for n, s in enumerate(strings) for i in range(len(s) + 1)
    )
    codes = {byte: code for code, byte in enumerate(sorted(set(b"".join(strings))), 1)}
    expected_lcp = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    expected_bwt = [codes[strings[n][i - 1]] if i else 0 for _, n, i in suffixes]
    assert index.transform.tolist() == expected_bwt
    assert index.common.tolist() == [0, *expected_lcp]
    assert index.suffix_array(rows).tolist() == [
        rows.offsets[n] + i for _, n, i in suffixes
    ]
    assert not os.listdir(spill_dir)


@fast_settings
@given(
    st.lists(st.text("ab\0", max_size=9), min_size=1, max_size=6), st.integers(1, 40)
)
def test_columnwise_bwt_sorts_all_suffixes(tmp_path_factory, strings, page_rows):
    spill_dir = tmp_path_factory.mktemp("pages")
    assert_index_correct([text.encode() for text in strings], spill_dir, page_rows)


def test_columnwise_bwt_handles_all_byte_values_and_long_strings(tmp_path):
    assert_index_correct(
        [bytes(range(256)), b"\xff" * 300, b"\xff" * 290], tmp_path, 500
    )


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_bk_tree_search_matches_brute_force(radius):
    rng = random.Random(radius)

    def make_cluster(size: int) -> list[int]:
        bit_positions = (rng.sample(range(14), rng.randrange(6)) for _ in range(size))
        flip_masks = [sum(1 << bit for bit in bits) for bits in bit_positions]
        return [rng.choice([0, -1]) ^ mask for mask in flip_masks]

    trees, probes = (
        make_ragged(list(map(make_cluster, sizes)))
        for sizes in ((1, 90, 7), (9, 40, 0))
    )
    probe_ids, node_ids = bk_trees.search_trees(
        trees, bk_trees.build_trees(trees), probes, radius
    )
    assert sorted(zip(probe_ids.tolist(), node_ids.tolist())) == [
        (i, j)
        for i, probe in enumerate(probes.values.tolist())
        for j, node in enumerate(trees.values.tolist())
        if probes.owners[i] == trees.owners[j]
        and ((probe ^ node) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("count", [0, 10**7, 10**11])
def test_similar_fingerprints_share_a_shard_at_any_corpus_size(count):
    masks = np.array(build_shard_masks(count, 4)).view(np.uint64)
    positions = range(0, 64, 3)
    flips = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(positions, 4)],
        np.uint64,
    )
    assert ((flips[:, None] & masks) == 0).any(axis=1).all()


def test_spanning_edges_map_nodes_to_component_minimum():
    nodes, roots = find_spanning_edges(
        np.array([5, 4, 3, 7, 7, 1]), np.array([4, 3, 1, 6, 7, 5]), 9
    )
    assert dict(zip(nodes.tolist(), roots.tolist())) == {3: 1, 4: 1, 5: 1, 7: 6}


@pytest.mark.parametrize("count", [1, 2, 1024, 1025, 40_000])
@pytest.mark.parametrize("vocabulary", [1, 3, 49_408])
def test_range_coder_round_trip(count, vocabulary):
    ids = (np.random.default_rng(count).zipf(1.2, count) % vocabulary).astype(np.uint32)
    ids[-1] = vocabulary - 1
    encoded = range_coder.encode(ids, vocabulary)
    assert np.array_equal(range_coder.decode(encoded, count, vocabulary), ids)


@pytest.mark.parametrize(
    ("vocabulary", "checksum"), [(5_000, 2203660741), (70_000, 280451677)]
)
def test_range_coder_format_is_backward_compatible(vocabulary, checksum):
    positions = np.arange(30_000)
    ids = (positions**2 // 7 % 1_009 * (positions % 5)).astype(np.uint32)
    encoded = range_coder.encode(ids, vocabulary)
    assert zlib.crc32(encoded) == checksum
    assert np.array_equal(range_coder.decode(encoded, len(ids), vocabulary), ids)


@pytest.mark.parametrize("slot_bits", [1, 6, 22])
def test_fragment_index_finds_exact_matches_despite_hash_collisions(
    monkeypatch, slot_bits
):
    monkeypatch.setattr("tillflow.llm.fragment_index._SLOT_BITS", slot_bits)
    rng = random.Random(slot_bits)
    texts = [
        bytes(rng.choices(b"\0\x0f\x10", [9, 1, 1], k=n % 20)) for n in range(10_000)
    ]
    fragments, index, id_by_text = (
        Ragged.from_binary(pa.array(texts)),
        FragmentIndex(),
        {},
    )
    for batch in ([], texts[:50], texts[:5_000]):
        new_texts = [text for text in dict.fromkeys(batch) if text not in id_by_text]
        index.add(pa.array(new_texts, pa.binary()))
        id_by_text |= {text: i for i, text in enumerate(new_texts, len(id_by_text))}
        assert index.find(fragments).tolist() == [
            id_by_text.get(text, -1) for text in texts
        ]


def test_range_coder_adapts_at_each_context_order():
    def bits_per_id(ids) -> float:
        return 8 * len(range_coder.encode(np.array(ids, np.uint32), 50_000)) / len(ids)

    rng = np.random.default_rng(1)
    second_order_ids = [1, 1]
    for _ in range(50_000):
        second_order_ids.append((second_order_ids[-1] + second_order_ids[-2]) % 50)
    assert bits_per_id(rng.integers(0, 16, 50_000)) < 4.3
    assert bits_per_id(np.tile(rng.permutation(250), 200)) < 0.6
    assert bits_per_id(second_order_ids) < 0.6


def test_range_coder_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError):
        range_coder.encode(np.array([5], np.uint32), 5)
