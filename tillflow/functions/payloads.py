"""Decoding and encoding invoice payloads.

`from_json` is too permissive for an invoice feed: it ignores content after the first value, accepts
single quotes and parses "2,5" as the price 25. These expressions add strict validation while still
parsing a typical payload only once.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    btrim,
    coalesce,
    concat,
    create_map,
    date_format,
    from_json,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    schema_of_variant,
    sha2,
    size,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from tillflow.functions.times import TIME_FORMAT, format_time

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
# Randomly generated per process so that producers cannot inject it into a payload.
_END_SENTINEL = f"end_{secrets.token_hex(16)}"

# JSON grammar for a string body, and for a number without its exponent.
_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_MANTISSA_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+"

# Matches through the next NaN outside a string literal.
_NEXT_BARE_NAN_PATTERN = rf'\G((?:[^"N]++|"{_STRING_BODY_PATTERN}")*+)NaN'

# Matches through the next string or number value, skipping object keys.
_NEXT_VALUE_PATTERN = (
    rf'\G(?<before>(?:[^"\d-]++|"{_STRING_BODY_PATTERN}"\s*+:)*+)'
    rf'(?:(?<quote>"){_STRING_BODY_PATTERN}"|{_MANTISSA_PATTERN}(?:[eE][+-]?\d++)?)'
)

# Matches the `unit_price` key, even if any of its characters are Unicode-escaped.
_PRICE_KEY_PATTERN = "".join(
    rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in "unit_price"
)
# Matches a price that is a string, or whose exponent would stall the decimal parser for minutes.
_INVALID_PRICE_PATTERN = rf'"{_PRICE_KEY_PATTERN}"(\s*+:\s*+)(?:"{_STRING_BODY_PATTERN}"|{_MANTISSA_PATTERN}[eE][+-]?\d{{4,}})'

# Maps Spark type name prefixes to the non-numeric JSON types.
_JSON_TYPE_BY_PREFIX = {
    "STRI": "string",
    "BOOL": "boolean",
    "VOID": "null",
    "ARRA": "array",
    "OBJE": "object",
}


def decode(payload: Column) -> Column:
    """Decode a binary payload as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def replace_bare_nan(text: Column, replacement: str = "null") -> Column:
    """Replace each unquoted NaN, which Python producers emit for missing values."""
    return when(
        text.contains("NaN"),
        regexp_replace(text, _NEXT_BARE_NAN_PATTERN, f"$1 {replacement} "),
    ).otherwise(text)


def nullify_invalid_numbers(text: Column) -> Column:
    """Replace unquoted NaNs and invalid prices with null. Most payloads are left unchanged."""
    cleaned = regexp_replace(
        replace_bare_nan(text), _INVALID_PRICE_PATTERN, '"unit_price"$1null '
    )
    return when(
        text.contains("NaN") | text.rlike(_INVALID_PRICE_PATTERN), cleaned
    ).otherwise(text)


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse `text` with `schema`, returning null unless it is exactly one JSON object.

    Unparseable fields are null. The text is wrapped in an array that ends with a sentinel, so
    truncated input or trailing content stops the sentinel from parsing as the second element.
    """
    wrapper_schema = ArrayType(
        StructType([*schema, StructField(_END_SENTINEL, BooleanType())])
    )
    wrapped_text = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":true}}]'))

    def unwrap_object(values: Column) -> Column:
        return when((size(values) == 2) & get(values, 1)[_END_SENTINEL], get(values, 0))

    return transform(
        F.array(from_json(wrapped_text, wrapper_schema, _STRICT_JSON_OPTIONS)),
        unwrap_object,
    )[0]


def is_json_object(text: Column) -> Column:
    """Check that `text` is exactly one JSON object. With an empty schema, no error is ignored."""
    return parse_json_object(text, StructType()).isNotNull()


def may_have_string_field(text: Column, field: str) -> Column:
    """Check whether a key named `field`, at any depth, has a string value."""
    return text.rlike(rf'"{field}"\s*:\s*"')


def has_item_array(text: Column) -> Column:
    """Check that `items` is an array. A typed parse gives null if any element is not an object."""
    return from_json(text, "items array<string>", _STRICT_JSON_OPTIONS)[
        "items"
    ].isNotNull()


def hash_payload(payload: Column) -> Column:
    """Return a 32-byte SHA-256 digest, used to find duplicates without shuffling payloads."""
    return unhex(sha2(payload, 256))


def parse_invoice_number(text: Column) -> Column:
    """Parse a ledger invoice number, returning null for credit notes and any other text."""
    return when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("long"))


def encode_items(items: Column) -> Column:
    """Encode items as a JSON array of objects, keeping null fields."""
    return to_json(items, _KEEP_NULLS_OPTIONS)


def join_encoded_items(arrays: Column) -> Column:
    """Concatenate non-empty JSON arrays from `encode_items` into a single JSON array."""
    contents = transform(arrays, lambda array: btrim(array, lit("[]")))
    return concat(lit("["), array_join(contents, ","), lit("]"))


def encode_invoice(
    invoice_no: Column,
    country: Column,
    timestamp: Column,
    invoice_type: Column,
    encoded_items: Column,
) -> Column:
    """Encode an invoice as a UTF-8 JSON object, given items encoded by `encode_items`."""
    header = struct(
        parse_invoice_number(invoice_no).alias("invoice_no"),
        country.alias("country"),
        format_time(timestamp).alias("timestamp"),
        invoice_type.alias("type"),
    )
    json_prefix = rtrim(to_json(header, _KEEP_NULLS_OPTIONS), lit("}"))
    return concat(json_prefix, lit(',"items":'), encoded_items, lit("}")).cast("binary")


def may_have_timestamp_after(text: Column, cutoff: Column) -> Column:
    """Prefilter a payload without parsing it. False only if no timestamp is after `cutoff`."""
    timestamps = regexp_extract_all(text, lit(r'"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)'))
    has_escaped_digits = text.contains(r"\u002") | text.contains(r"\u003")
    return has_escaped_digits | (
        array_max(timestamps) >= date_format(cutoff, TIME_FORMAT)
    )


def mask_json_values(text: Column) -> Column:
    """Replace every string value with "0" and every number with 0, preserving syntax errors."""
    return regexp_replace(text, _NEXT_VALUE_PATTERN, "${before}${quote}0${quote} ")


def get_json_type(variant: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_map = create_map(
        *(lit(item) for pair in _JSON_TYPE_BY_PREFIX.items() for item in pair)
    )
    json_type = try_element_at(type_map, substring(schema_of_variant(variant), 1, 4))
    return coalesce(json_type, lit("number"))
