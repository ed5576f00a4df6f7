"""Column expressions for text and text spans."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_hash() -> Column:
    """Hash `text` to distinguish rows that share an ID. Null and empty text have the same hash."""
    return xxhash64(text_or_empty()).alias("text_hash")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it inside a loop."""
    return transform(array(value), func)[0]


def positions(count: Column) -> Column:
    """Return the integers from 1 to `count`, or an empty array if `count` is less than 1."""
    return when(count > 0, sequence(lit(1), count)).otherwise(
        array().cast("array<int>")
    )


def word_ngrams(words: Column, n: int) -> Column:
    """Return all n-grams of `n` consecutive words, joined by spaces, including duplicates."""
    return bind(
        words,
        lambda bound_words: transform(
            positions(size(bound_words) - (n - 1)),
            lambda start: concat_ws(
                " ", *(bound_words[start + (i - 1)] for i in range(n))
            ),
        ),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of `(start, end)` structs.

    Starts and ends are sorted independently; a gap occurs wherever a start exceeds the previous end.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return bind(struct(starts.alias("starts"), ends.alias("ends")), merge_sorted)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open interval `[start, end)`."""
    return struct(start.alias("start"), end.alias("end"))


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Remove the given UTF-8 byte spans from `text`. The spans must be sorted and disjoint."""

    def remove_spans(inputs: Column) -> Column:
        data = inputs["data"]
        spans_to_remove = inputs["spans"]
        starts = array_prepend(spans_to_remove["end"].cast("array<int>"), 0)
        ends = array_append(spans_to_remove["start"].cast("array<int>"), length(data))
        parts = zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )
        return array_join(parts.cast("array<string>"), "")

    return bind(
        struct(text.cast("binary").alias("data"), spans.alias("spans")), remove_spans
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def with_text(documents: DataFrame, new_text: Column) -> DataFrame:
    """Replace the `text` column with `new_text` wherever `new_text` is not null.

    If an `n_chars` column exists, it is recomputed for those rows.
    """
    temp_col = temp_column_name()
    updates = {"text": coalesce(temp_col, "text")}
    if "n_chars" in documents.columns:
        data_type = documents.schema["n_chars"].dataType
        updates["n_chars"] = coalesce(length(temp_col).cast(data_type), "n_chars")
    return documents.withColumn(temp_col, new_text).withColumns(updates).drop(temp_col)
