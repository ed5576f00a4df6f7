"""Helpers for running vectorized code over size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = dict[str, pa.Array | np.ndarray | list]
RowWeightFn = Callable[[pa.RecordBatch], np.ndarray]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = "4m"
_LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])


def prepare_workers(spark: SparkSession) -> None:
    """Default to small Arrow batches and add the library to local workers' PYTHONPATH."""
    spark.conf.set(
        _ARROW_BATCH_BYTES_KEY,
        spark.conf.get(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES),
    )
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _LIBRARY_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_ROOT])


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    weight_fn: RowWeightFn,
    limit: int,
) -> DataFrame:
    """Apply `batch_fn` to batches of consecutive rows with a total weight of at most `limit`.

    A row over the limit gets its own batch. `batch_fn` returns the columns of `schema` by name.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, weight_fn, limit):
            yield pa.RecordBatch.from_pydict(batch_fn(batch), schema=arrow_schema)
        # Workers are reused across tasks, so release memory that Arrow would otherwise retain.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def rebatch(
    batches: Iterable[pa.RecordBatch], weight_fn: RowWeightFn, limit: int
) -> Iterator[pa.RecordBatch]:
    """Repack rows into the largest batches that the weight `limit` allows, preserving order."""
    buffer: list[pa.RecordBatch] = []
    remaining = limit
    for batch in batches:
        prefix_sums = np.concatenate([[0], np.cumsum(weight_fn(batch), dtype=np.int64)])
        start = 0
        while start < batch.num_rows:
            max_end = (
                int(
                    np.searchsorted(
                        prefix_sums, prefix_sums[start] + remaining, side="right"
                    )
                )
                - 1
            )
            end = max(max_end, start if buffer else start + 1)
            buffer.append(batch.slice(start, end - start))
            remaining -= prefix_sums[end] - prefix_sums[start]
            start = end
            if start < batch.num_rows:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], limit
    if buffer:
        yield pa.concat_batches(buffer)


def weigh_by_bytes(column: str, row_overhead: int = 64) -> RowWeightFn:
    """Weight rows by string or binary byte length. `row_overhead` bounds batches of empty rows."""
    return (
        lambda batch: pc.binary_length(batch[column]).fill_null(0).to_numpy()
        + row_overhead
    )


def weigh_by_list_length(column: str, row_overhead: int = 0) -> RowWeightFn:
    """Weight rows by the length of a list column."""
    return (
        lambda batch: batch[column].value_lengths().to_numpy().astype(np.int64)
        + row_overhead
    )
