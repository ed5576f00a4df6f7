"""Helpers for comparing Spark results with DuckDB and for writing small tables."""

import math
import os
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow import session

TABLES = ("retail_lines", "retail_exports", "invoice_messages", "invoice_archive")
# Low thresholds force small inputs through the code paths for hot keys and large lookups.
LOW_LIMITS_CONF = {
    session.MAX_GROUP_ROWS.key: 6,
    session.MAX_BASKET_PRODUCTS.key: 4,
    session.MAX_BROADCAST_BYTES.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def normalize_arrow_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC and make all columns nullable."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with UTC timestamps regardless of local timezone."""
    return _arrow_to_sorted_rows(normalize_arrow_table(df.toArrow()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`."""
    return sorted(map(tuple, rows), key=_sort_key)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the SQL result's schema and rows, with a tolerance for doubles."""
    actual = normalize_arrow_table(df.toArrow())
    expected = normalize_arrow_table(connect_duckdb(data_dir).sql(sql).to_arrow_table())
    assert actual.schema == expected.schema, f"{actual.schema}\n---\n{expected.schema}"
    for actual_row, expected_row in zip(
        _arrow_to_sorted_rows(actual), _arrow_to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{data_dir}: {actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows, data_dir


def make_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting the date to 2024-01-01."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-01 {text}")


def _arrow_to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list:
    def to_comparable(value):
        return repr(value) if isinstance(value, list | dict) else value

    return [(value is not None, to_comparable(value)) for value in row]


def _is_close(mine, theirs) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-12)
    return mine == theirs
