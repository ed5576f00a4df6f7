import re
from collections import Counter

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
from tillflow.llm import quality_rules, queries
from tillflow.llm.quality_rules import RULES, QualityPolicy, get_rule_mask

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORDS = generate_text(1, 100).replace(",", "").replace(".", "").split()
# Deliberately degraded texts, each paired with the single rule it fails (None if it passes).
CASES = [
    (" ".join(WORDS[:50]), None),
    (" ".join(WORDS[:49]), "too_few_words"),
    (None, "too_few_words"),
    (" ".join(WORDS[:75] + WORDS[:25]), None),
    (" ".join(WORDS[:74] + WORDS[:26]), "repeated_phrases"),
    (" ".join(word * 3 for word in WORDS), "odd_word_length"),
    (" ".join(WORDS) + "#" * 10, None),
    (" ".join(WORDS) + "#" * 11, "many_symbols"),
    (" ".join(WORDS) + "\nmenu\nmenu", "duplicate_lines"),
    (" ".join(str(number) for number in range(100, 200)), "few_letters"),
    (" ".join(WORDS).upper(), "shouting"),
    (generate_text(2, 247) + " trashcan idiotic idiot", None),
    (generate_text(2, 248) + " Stupid!", "insults"),
]


def compute_expected_metrics(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    word_chars, n_symbols = len(b"".join(words).decode()), len(
        re.findall(rb"[#*$%&|<>]", data)
    )
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_computes_metrics_for_edge_case_texts(spark):
    rows = make_edge_case_rows(
        "a b c a b c", "a a a", "a a a a", "x a b c y a b c d b c d z"
    )
    rows += [rows[0], (None, "nameless")]
    metrics_df = quality_rules.compute_quality_metrics(
        add_conflicting_columns(create_text_df(spark, rows))
    )
    assert collect_row_counts(metrics_df, "doc_id", *BASE_METRICS) == Counter(
        (i, *compute_expected_metrics(text)) for i, text in rows
    )


def test_each_rule_sets_its_own_bit_and_boundary_values_pass(spark):
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)]
    metric_rows = (
        quality_rules.compute_quality_metrics(create_text_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failures for row in metric_rows] == [
        get_rule_mask([r] if r else []) for _, r in CASES
    ]

    rows += [rows[0]]
    expected = [
        row
        for row in rows
        if CASES[row[0]][1] in (None, *quality_rules.CURRENT_POLICY.minor)
    ]
    assert collect_remaining_documents(
        quality_rules.filter_by_policy(
            add_conflicting_columns(create_text_df(spark, rows))
        )
    ) == Counter(expected)


def test_ablations_match_policies_with_rule_excluded(spark):
    masks = [
        mask for mask in range(256) for _ in range(mask % 3 + 1) if mask.bit_count() < 4
    ]
    metrics_df = spark.createDataFrame(
        [(mask, 10) for mask in masks], "failures long, n_words long"
    )

    def count_passing(policy: QualityPolicy, excluded_rule: str | None = None) -> int:
        fatal, minor = (
            get_rule_mask(set(names) - {excluded_rule})
            for names in (policy.fatal, policy.minor)
        )
        return sum(
            not m & fatal and (m & minor).bit_count() <= policy.tolerated for m in masks
        )

    result_df = quality_rules.compute_ablations(metrics_df)
    assert collect_row_counts(result_df, *result_df.columns) == Counter(
        (
            policy.version,
            rule,
            count_passing(policy),
            n_failed,
            n_gained,
            10 * n_gained,
            get_rule_mask([rule]),
        )
        for policy in quality_rules.POLICIES
        for rule in RULES
        for n_failed in [sum(bool(mask & get_rule_mask([rule])) for mask in masks)]
        for n_gained in [count_passing(policy, rule) - count_passing(policy)]
    )


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(spark, capsys):
    docs_df = spark.read.parquet(f"{get_sample_dir('sf0.001')}/documents.parquet")
    quality_rules.filter_by_policy(docs_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("array_distinct") == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )


def test_empty_input_produces_empty_metrics(spark, tmp_path):
    metrics_df = quality_rules.write_quality_metrics(
        create_text_df(spark, []), str(tmp_path / "ledger")
    )
    assert quality_rules.apply_policy(metrics_df).isEmpty()
    assert quality_rules.compute_ablations(metrics_df).isEmpty()


def test_query_matches_expected_metrics_and_labels_on_sample_corpus(spark):
    rows = {
        r.doc_id: r
        for r in queries.quality_ledger(spark, get_sample_dir("sf0.01")).collect()
    }
    for doc_id, text in load_sample_rows("documents", "doc_id", "text"):
        row = rows[doc_id]
        assert row[1:6] == compute_expected_metrics(text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    # Exclude texts labelled toxic that contain no blocked words; no rule is meant to detect them.
    confusion_matrix = Counter(
        (quality == 1 and toxic == 0, rows[doc_id].kept)
        for doc_id, quality, toxic in load_sample_rows(
            "labels", "doc_id", "quality", "toxic"
        )
        if not rows[doc_id].base_failed and (rows[doc_id].n_blocked_words or not toxic)
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.05 * confusion_matrix[False, False]
