"""Ingest branch CSV exports and quarantine malformed lines."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from tillflow.functions import csv_records
from tillflow.functions.general import evaluate_once
from tillflow.operators.skew import Lookup
from tillflow.schemas import RETAIL_EXPORTS, RETAIL_LINES
from tillflow.sources import folders
from tillflow.sources.tables import read_parquet

LOADED = "loaded"
LINE_ID = ("file_name", "line_no")

_HEADER_START = "InvoiceNo,"
_STORED_SCHEMA = (
    StructType([*RETAIL_EXPORTS, *RETAIL_LINES])
    .add("status", "string")
    .add("area", "string")
)


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse each non-empty, non-header line into typed fields and a `status`.

    The status is `bad_shape` if the line is not a valid eight-field record, `bad_value` if a field
    fails to parse, and `loaded` otherwise. The typed fields are null unless the row is loaded.
    """
    line = col("raw_line")
    records = exports.filter((line != "") & ~line.startswith(_HEADER_START))
    split_expr = when(
        csv_records.is_valid_record(line, RETAIL_LINES),
        csv_records.split_record(line, RETAIL_LINES),
    )
    raw_fields = col("text")
    typed_fields = col("value")
    parse_expr = struct(
        *(
            csv_records.parse_field(raw_fields[field.name], field.dataType).alias(
                field.name
            )
            for field in RETAIL_LINES
        )
    )
    parsed = records.withColumn("text", evaluate_once(split_expr))
    parsed = parsed.withColumn("value", evaluate_once(parse_expr))
    has_bad_value = reduce(
        or_,
        (
            (raw_fields[name] != "") & typed_fields[name].isNull()
            for name in RETAIL_LINES.names
        ),
    )
    status = (
        when(raw_fields.isNull(), "bad_shape")
        .when(has_bad_value, "bad_value")
        .otherwise(LOADED)
    )
    is_loaded = col("status") == LOADED
    return parsed.withColumn("status", status).select(
        *LINE_ID,
        "status",
        *(
            when(is_loaded, typed_fields[name]).alias(name)
            for name in RETAIL_LINES.names
        ),
        "raw_line",
    )


def load_exports(exports: DataFrame, path: str) -> None:
    """Append valid lines to the `area=lines` partition and malformed ones to `area=quarantine`.

    Lines already in either partition are skipped, so the load is idempotent and resumable.
    """
    spark = exports.sparkSession
    if folders.exists(spark, path):
        input_files = Lookup.of(exports.select("file_name").distinct())
        existing_rows = input_files.join(
            read_loaded_exports(spark, path), "file_name", "semi"
        )
        exports = exports.join(existing_rows, list(LINE_ID), "anti")
    is_loaded = col("status") == LOADED
    rows = parse_exports(exports).withColumns(
        {
            "area": when(is_loaded, "lines").otherwise("quarantine"),
            "raw_line": when(~is_loaded, col("raw_line")),
        }
    )
    rows.write.mode("append").partitionBy("area").parquet(path)


def read_loaded_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read both the valid and the quarantined rows written by `load_exports`."""
    return read_parquet(spark, path, _STORED_SCHEMA)
