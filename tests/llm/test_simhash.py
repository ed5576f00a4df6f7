import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    make_edge_case_rows,
    add_conflicting_columns,
    collect_row_counts,
    collect_remaining_documents,
    generate_text,
    load_sample_rows,
    create_text_df,
)
from tests.support import get_sample_dir
from tillflow.llm import queries, simhash
from tillflow.llm.components import connected_components
from tillflow.session import settings


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    labels = {}
    for root in sorted(fingerprints):
        queue = [] if root in labels else [root]
        labels.setdefault(root, root)
        for node in queue:
            for candidate in fingerprints.keys() - labels.keys():
                if (
                    (fingerprints[node] ^ fingerprints[candidate]) % 2**64
                ).bit_count() <= max_distance:
                    labels[candidate] = root
                    queue.append(candidate)
    return labels


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    labels = brute_force_components(fingerprints, 4)
    return [(doc_id, fingerprints[doc_id], labels[doc_id]) for doc_id, _ in rows]


@pytest.fixture(scope="module")
def rows():
    original = generate_text(1, 900)
    near_duplicates = [
        f"{original} {generate_text(seed, seed % 9)}" for seed in range(30)
    ]
    base_rows = make_edge_case_rows(
        original, original.upper(), original.replace(" ", "\t"), *near_duplicates
    )
    return [*base_rows, base_rows[0], base_rows[5]]


def test_duplicate_groups_match_brute_force(spark, rows):
    result = simhash.find_near_duplicate_groups(
        add_conflicting_columns(create_text_df(spark, rows))
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result]
    assert Counter(actual) == Counter(brute_force_duplicate_groups(rows))


def test_keeps_one_row_per_group_and_all_null_id_rows(spark, rows):
    canonical_ids = {
        component_id for _, _, component_id in brute_force_duplicate_groups(rows)
    }
    null_id_rows = [(None, rows[0][1])] * 2
    deduped_df = simhash.drop_near_duplicates(
        add_conflicting_columns(create_text_df(spark, rows + null_id_rows))
    )
    assert collect_remaining_documents(deduped_df) == Counter(
        [*{row for row in rows if row[0] in canonical_ids}, *null_id_rows]
    )


def test_texts_with_same_id_are_deduplicated_independently(spark, any_limits):
    shared_text, unique_text, other_text = sorted(
        generate_text(seed, 80) for seed in range(3)
    )
    rows = [
        (1, shared_text),
        (5, shared_text),
        (5, unique_text),
        (5, other_text),
        (5, other_text),
        (6, other_text),
    ]
    deduped_df = simhash.drop_near_duplicates(
        add_conflicting_columns(create_text_df(spark, rows))
    )
    assert collect_remaining_documents(deduped_df) == Counter(
        [(1, shared_text), (5, unique_text), (5, other_text)]
    )


@pytest.mark.parametrize("most_trees", [32, 6])
def test_oversized_shards_preserve_connected_components(spark, most_trees):
    rng = random.Random(2)
    bit_flips = (rng.sample(range(40), rng.randrange(3, 9)) for _ in range(400))
    fingerprints = {
        value: value
        for value in (-77 ^ sum(1 << bit for bit in bits) for bits in bit_flips)
    }
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    with settings(
        spark, {simhash.MAX_TREE_NODES.key: 30, simhash.MAX_SHARD_TREES.key: most_trees}
    ):
        actual = dict(connected_components(simhash.link_fingerprints(df, 4)).collect())
    expected = brute_force_components(fingerprints, 4)
    label_pairs = {
        (actual.get(value, value), expected[value]) for value in fingerprints
    }
    assert (
        len(label_pairs)
        == len(dict(label_pairs))
        == len(set(expected.values()))
        < len(fingerprints)
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(i, i + 1) for i in range(100)]
        + [(-1, -i) for i in range(2, 300)]
        + [(500, 500)]
    )
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(Counter(row.component for row in result).values()) == [1, 101, 299]


def test_empty_input_produces_no_rows(spark):
    assert simhash.drop_near_duplicates(create_text_df(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_corpus(spark):
    result_df = queries.simhash_groups(spark, get_sample_dir("sf0.01"))
    expected = brute_force_duplicate_groups(
        load_sample_rows("documents", "doc_id", "text")
    )
    assert collect_row_counts(result_df, *result_df.columns) == Counter(
        (d, f"{f:016x}", c) for d, f, c in expected
    )
