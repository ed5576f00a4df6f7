"""Strict parsing of single-line CSV records.

Spark's CSV reader repairs stray quotes and parses "3,75" as 375. The ledger must reject such lines,
so each record's structure and typed values are validated before use.
"""

from pyspark.sql import Column
from pyspark.sql.functions import from_csv, lit, nullif, when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from tillflow.functions.times import parse_time

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def is_valid_record(line: Column, schema: StructType) -> Column:
    """Check that the line matches the schema's field count and has no stray or unclosed quotes."""
    return line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )


def split_record(line: Column, schema: StructType) -> Column:
    """Split a record into a struct of unquoted strings. Backslashes are treated literally."""
    string_schema = ", ".join(f"{name} string" for name in schema.names)
    return from_csv(line, string_schema, {"escape": '"'})


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`, returning null if empty or not a plain, unpadded value."""
    if isinstance(data_type, StringType):
        return nullif(text, lit(""))
    if isinstance(data_type, TimestampType):
        return parse_time(text, allow_fraction=False)
    if isinstance(data_type, IntegralType):
        pattern = r"[+-]?\d+"
    elif isinstance(data_type, DecimalType):
        pattern = rf"[+-]?(?=\.?\d)\d*(?:\.\d{{0,{data_type.scale}}}0*)?"
    else:
        raise TypeError(
            f"No strict CSV reading is defined for {data_type.simpleString()}"
        )
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
