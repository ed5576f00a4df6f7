import hashlib
import re
from collections import Counter, defaultdict

import pytest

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
from tillflow.llm import decontamination, queries
from tillflow.session import settings

QUESTION = "What is the sum of 2 and 3, if both are written in Roman numerals?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION[:-10]),
    (9, QUESTION[:-10]),
    (3, "two three"),
    (4, "again and " * 7),
    (5, "äö"),
    (None, "line"),
    (6, None),
    (7, "?!"),
]


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    """Compute `(doc_id, n_words, n_hit, item_ids)` rows by looking up every word n-gram."""
    ngram_index = defaultdict(set)
    for item_id, words in (
        (i, split_words(text)) for i, text in items if split_words(text)
    ):
        for start in range(max(len(words) - 9, 1)):
            ngram_index[words[start : start + 10]].add(
                -1 if item_id is None else item_id
            )
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for doc_id, words in ((i, split_words(text)) for i, text in set(rows)):
        matched_positions, matched_ids = set(), set()
        for n in ngram_sizes:
            for start in range(len(words) - n + 1):
                if words[start : start + n] in ngram_index:
                    matched_positions.update(range(start, start + n))
                    matched_ids |= ngram_index[words[start : start + n]]
        results.append(
            (doc_id, len(words), len(matched_positions), tuple(sorted(matched_ids)))
        )
    return results


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_finds_all_matches_regardless_of_benchmark_block_size(spark, block_bytes):
    rows = make_edge_case_rows(
        f"{generate_text(1, 30)} {QUESTION.upper()} {generate_text(2, 5)} {QUESTION.replace(' ', ' - ')}",
        "What is the sum of 2 and 3 if",
        "both are written in Roman numerals",
        "two",
        "three",
    )
    rows += [rows[0], (None, QUESTION), (rows[0][0], "two three")]
    with settings(spark, {decontamination.MAX_BENCHMARK_BYTES.key: block_bytes}):
        result_df = decontamination.find_contamination(
            add_conflicting_columns(create_text_df(spark, rows)),
            add_conflicting_columns(create_text_df(spark, BENCHMARK_ITEMS, "item_id")),
        )
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in result_df.collect()
    ]
    assert Counter(actual) == Counter(brute_force_contamination(rows, BENCHMARK_ITEMS))


def test_removes_merged_spans_and_preserves_clean_rows(spark):
    clean_rows = [(1, None), (2, "Nothing to see"), (2, "Nothing to see"), (None, "")]
    contaminated_rows = [
        (3, f"Café: {QUESTION} Né, two-three."),
        (4, QUESTION),
        (None, "A line, then more"),
    ]
    result_df = decontamination.remove_contamination(
        add_conflicting_columns(create_text_df(spark, clean_rows + contaminated_rows)),
        create_text_df(spark, BENCHMARK_ITEMS, "item_id"),
    )
    assert collect_remaining_documents(result_df) == Counter(
        [*clean_rows, (3, "Café: ? Né, ."), (None, "A , then more")]
    )


def test_drops_document_when_span_removal_creates_new_match(spark, any_limits):
    nested_match_text = QUESTION.replace(" if ", " if two three ")
    rows = [
        (1, "Say two two three three"),
        (None, nested_match_text),
        (1, "Say two two three again"),
    ]
    result_df = decontamination.remove_contamination(
        add_conflicting_columns(create_text_df(spark, rows)),
        create_text_df(spark, BENCHMARK_ITEMS, "item_id"),
    )
    assert collect_remaining_documents(result_df) == Counter([(1, "Say two  again")])


def test_duplicate_ngrams_are_searched_once(spark):
    items_df = create_text_df(
        spark, [(item_id, "no " * 1_000) for item_id in range(300)], "item_id"
    )
    row = decontamination.find_contamination(
        create_text_df(spark, [(1, "No! " * 10**5)]), items_df
    ).first()
    assert (row.n_hit, row.item_ids, row.spans) == (
        10**5,
        list(range(300)),
        [(0, 399_998)],
    )


def test_handles_empty_inputs(spark):
    empty_df = create_text_df(spark, [])
    items_df = create_text_df(spark, BENCHMARK_ITEMS, "item_id")
    assert decontamination.find_contamination(empty_df, items_df).isEmpty()
    result_df = decontamination.find_contamination(
        create_text_df(spark, [(1, "a b")]), items_df.filter("false")
    )
    assert collect_row_counts(result_df, "doc_id", "n_words", "n_hit") == Counter(
        [(1, 2, 0)]
    )


def test_query_matches_brute_force_on_sample_corpus(spark):
    def hash_ids(item_ids) -> str:
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    expected = brute_force_contamination(
        load_sample_rows("documents", "doc_id", "text"),
        load_sample_rows("benchmark", "item_id", "text"),
    )
    result_df = queries.contamination_report(spark, get_sample_dir("sf0.01"))
    assert any(n_hit for _, _, n_hit, _ in expected)
    assert collect_row_counts(result_df, *result_df.columns[:6]) == Counter(
        (doc_id, n_words, n_hit, len(ids), hash_ids(ids), n_hit > 0)
        for doc_id, n_words, n_hit, ids in expected
    )
