import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    make_edge_case_rows,
    add_conflicting_columns,
    collect_row_counts,
    generate_text,
    load_sample_rows,
    create_text_df,
)
from tests.support import get_sample_dir
from tillflow.llm import queries, substring_dedup
from tillflow.llm.ragged import Ragged
from tillflow.session import settings


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Compute the expected `(doc_id, n_bytes, spans, kept)` rows by tracking every window seen."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen, duplicate_masks = set(), {}
    docs_with_id = {doc for doc in texts if doc[0] is not None}
    for doc_id, data in sorted(
        docs_with_id, key=lambda doc: (doc[0], zlib.crc32(doc[1]))
    ):
        mask = duplicate_masks[doc_id, data] = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
    results = []
    for doc_id, data in texts:
        mask = duplicate_masks.get((doc_id, data), bytes(len(data)))
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        results.append(
            (doc_id, len(data), spans, bytes(b for b, m in zip(data, mask) if not m))
        )
    return results


def assert_matches_brute_force(spark, rows: list[tuple], length: int) -> None:
    result = substring_dedup.remove_duplicate_substrings(
        add_conflicting_columns(create_text_df(spark, rows)), length
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, length))


def test_edge_case_documents_match_brute_force(spark):
    passage = generate_text(1, 80)
    ascii_text = generate_text(2, 60).replace("é", "e")
    rows = make_edge_case_rows(
        f"{generate_text(3, 40)} {passage}",
        passage,
        passage,
        f"{passage[:200]}!{passage[201:]} {generate_text(4, 30)} {generate_text(4, 30)}",
        ascii_text,
        f"#{ascii_text[:99]}#{ascii_text[120:220]}#",
        ascii_text[:60],
        ascii_text[60:150],
        "b" * 100,
        "c" * 101,
        "ä" * 49 + "xö",
        "ä" * 49 + "xü",
    )
    rows += [
        rows[0],
        (None, passage),
        (900, generate_text(5, 50)),
        (900, generate_text(5, 50) + "!"),
    ]
    assert_matches_brute_force(spark, rows, 100)


def test_hot_anchors_are_split_without_missing_duplicates(spark):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices("ab", k=rng.randrange(90)))) for i in range(120)]
    with settings(spark, {substring_dedup.MAX_ANCHOR_SEGMENTS.key: 5}):
        assert_matches_brute_force(spark, rows, 12)


def test_deduplicates_large_copies_and_periodic_texts(spark):
    text = random.Random(1).randbytes(500_000).hex()
    rows = [(1, text), (2, text), (3, "xyz" * 10**6)]
    result = substring_dedup.remove_duplicate_substrings(create_text_df(spark, rows))
    assert dict(result.select("doc_id", "kept").collect()) == {
        1: text.encode(),
        2: b"",
        3: b"xyz",
    }


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 100)


@pytest.mark.parametrize(
    "length, anchor_length", [(100, 32), (100, 100), (9, 4), (2, 1)]
)
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    length, anchor_length
):
    texts = [
        (text or "").encode()
        for _, text in make_edge_case_rows(generate_text(1, 99), generate_text(1, 150))
    ]
    rows = Ragged.from_binary(pa.array(texts))
    _, starts, ends, anchors, _ = substring_dedup._segment_texts(
        rows, length, anchor_length
    )
    data, anchor_by_window = rows.values.tobytes(), {}
    assert (ends - starts).sum() == np.maximum(rows.lengths - length + 1, 0).sum()
    assert (starts[1:] >= ends[:-1]).all() and (ends - starts).max() <= length
    for start, end, anchor in zip(starts.tolist(), ends.tolist(), anchors.tolist()):
        for i in range(start, end):
            assert anchor_by_window.setdefault(data[i : i + length], anchor) == anchor


def test_query_matches_brute_force_on_sample_corpus(spark):
    expected = brute_force_dedup(load_sample_rows("documents", "doc_id", "text"), 100)
    result = queries.removed_repeats(spark, get_sample_dir("sf0.01"))
    assert collect_row_counts(result, *result.columns) == Counter(
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in expected
    )
