"""Normalization of manually entered codes, titles and country names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    nullif,
    regexp_replace,
    sort_array,
    transform,
    trim,
    upper,
)


def normalize_text(text: Column) -> Column:
    """Collapse whitespace, trim and uppercase the text, returning null if the result is empty."""
    return nullif(upper(trim(regexp_replace(text, r"[ \t\r\n]+", " "))), lit(""))


def country_key(country: Column) -> Column:
    """Trim and lowercase a country name, returning null if the result is empty."""
    return nullif(lower(trim(country)), lit(""))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def join_codes(codes: Column) -> Column:
    """Sort the codes and join them with `|`, escaping any `|` or backslash within a code."""
    escaped = transform(
        sort_array(codes), lambda code: regexp_replace(code, r"[|\\]", r"\\$0")
    )
    return array_join(escaped, "|")
