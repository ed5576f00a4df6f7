"""Rule-based quality filtering using a per-document failure bitmask.

Text metrics are computed once per document, and each failed rule sets one bit in the mask. The
resulting metrics table is small. Versioned policies and rule ablations are evaluated on it with
bitwise operations, without rescanning the text. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    col,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillflow.llm.text import (
    WORD_PATTERN,
    bind,
    text_or_empty,
    word_ngrams,
    split_words,
)

_REPEAT_NGRAM_SIZE = 3
# Insults, matched case-insensitively as whole words.
BLOCKED_WORDS = (
    *("clown", "disgusting", "dumb", "idiot", "imbecile", "loser"),
    *("moron", "pathetic", "scum", "stupid", "trash", "worthless"),
)

# Maps each rule name to its SQL failure condition. A rule's index is its bit position in every
# persisted metrics table, so new rules must only be appended.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "insults": "1000 * n_blocked_words > 4 * n_words",
}


def get_rule_mask(rules: Sequence[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents that fail any `fatal` rule or more than `tolerated` `minor` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""
        minor_count = bit_count(failures.bitwiseAND(get_rule_mask(self.minor)))
        return (failures.bitwiseAND(get_rule_mask(self.fatal)) == 0) & (
            minor_count <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_few_words", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "shouting", "insults"),
    minor=("odd_word_length", "duplicate_lines", "few_letters"),
    tolerated=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, the text metrics and the `failures` bitmask for each input row.

    Null or empty text scores 0 on every metric and fails only `too_few_words`. Rows are evaluated
    independently, so null ids and duplicates are preserved. A value exactly at a threshold passes.
    Text is never truncated, other columns are ignored, and empty input yields empty output.
    """
    return _with_quality_metrics(documents, col("doc_id"))


def write_quality_metrics(documents: DataFrame, path: str) -> DataFrame:
    """Write the quality metrics to a new Parquet directory and return the persisted table."""
    metrics_df = compute_quality_metrics(documents)
    metrics_df.write.parquet(path)
    return documents.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's `kept` flag and `policy_version` to the metrics table."""
    policy_columns = {
        "kept": policy.keeps(col("failures")),
        "policy_version": lit(policy.version),
    }
    return metrics_df.withColumns(policy_columns)


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged, in a single pass without a shuffle."""
    metrics_df = _with_quality_metrics(documents, struct("*").alias("document"))
    return metrics_df.filter(policy.keeps(col("failures"))).select("document.*")


def compute_ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the effect of removing each rule from each policy.

    `n_kept` counts the documents the policy keeps, and `n_failed` those that fail the rule.
    `n_regained` and `words_regained` count the additional documents and words kept without it.
    `always_with` is the bitmask of rules failed by all `n_failed` documents, or null if none fail.
    """
    failure_counts = metrics_df.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    failures = col("failures")
    ablations = (
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            (failures.bitwiseAND(get_rule_mask([rule])) != 0).alias("failed"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(~get_rule_mask([rule]))).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in RULES
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    is_regained = col("kept_without") & ~col("kept")
    return (
        failure_counts.select("*", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("documents", col("kept")).alias("n_kept"),
            sum_if("documents", col("failed")).alias("n_failed"),
            sum_if("documents", is_regained).alias("n_regained"),
            sum_if("words", is_regained).alias("words_regained"),
            bit_and(when(col("failed"), failures)).alias("always_with"),
        )
    )


def _with_quality_metrics(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    """Select `passthrough_col`, followed by the text metrics and the failure bitmask."""
    # Emit the metrics from a generator so Spark does not recompute them for each rule.
    metrics_df = documents.select(
        passthrough_col, inline(array(_compute_text_metrics(text_or_empty())))
    )
    failure_bits = (
        when(expr(condition), get_rule_mask([name])).otherwise(0)
        for name, condition in RULES.items()
    )
    return metrics_df.withColumn(
        "failures", reduce(lambda a, b: a.bitwiseOR(b), failure_bits).cast("long")
    )


def _compute_text_metrics(text: Column) -> Column:
    def count_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    def build_metrics(split_text: Column) -> Column:
        words = split_text["words"]
        lines = split_text["lines"]
        blocked_pattern = rf"(?<!\p{{L}})(?i:{'|'.join(BLOCKED_WORDS)})(?!\p{{L}})"
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars("[#*$%&|<>]+"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_letters": count_chars(r"\p{L}+"),
            "n_capitals": count_chars(r"\p{Lu}+"),
            "n_blocked_words": regexp_count(text, lit(blocked_pattern)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        struct(split_words(text).alias("words"), lines.alias("lines")), build_metrics
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_NGRAM_SIZE)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    indexed_ngrams = transform(
        word_ngrams(words, _REPEAT_NGRAM_SIZE),
        lambda ngram, i: struct(ngram.alias("window"), i.alias("start")),
    )
    return bind(
        bind(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
    )
