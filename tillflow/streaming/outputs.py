"""Streaming sink and trigger configuration, and query lifecycle helpers."""

import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.functions.times import TEN_MINUTES, format_interval
from tillflow.session import SizeLimit, settings, shuffle_partitions
from tillflow.sources import folders

# Trigger interval for low-latency queries.
SHORT_TRIGGER_INTERVAL = timedelta(milliseconds=100)

# State partition count for queries that only store sums, capped at the session's shuffle partitions.
STATE_PARTITIONS = SizeLimit("spark.tillflow.statePartitions", 4)

# On a mounted file system, Spark's default checkpoint manager spawns several processes per
# rename, and Spark's checksum files duplicate those written by Hadoop.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": False,
}
_SUPERVISE_POLL_SECONDS = 0.5
_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class Output:
    """Output path, durable checkpoint location and trigger interval of a streaming query.

    With `every=None`, the query processes the available records and then stops (`availableNow`).
    """

    path: str
    checkpoint: str
    every: timedelta | None = TEN_MINUTES

    @classmethod
    def under(
        cls, base_dir: str, name: str, every: timedelta | None = TEN_MINUTES
    ) -> "Output":
        """Return an output at `base_dir/name`, checkpointed in `base_dir/checkpoints/name`."""
        return cls(f"{base_dir}/{name}", f"{base_dir}/checkpoints/{name}", every)


def get_small_state_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings for a query whose state is one row of sums per window and country.

    Partial aggregation before the shuffle means little data reaches the state store, but each state
    partition writes a checkpoint file per batch. The partition count is fixed on the first start.
    """
    num_partitions = min(STATE_PARTITIONS.value(spark), shuffle_partitions(spark))
    return {"spark.sql.shuffle.partitions": num_partitions}


def get_large_state_settings() -> dict[str, object]:
    """Return RocksDB settings for state that grows with the input and may need to spill to disk."""
    return {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    }


def with_startup_batch(df: DataFrame, output: Output) -> DataFrame:
    """Force a watermarked stream to run a micro-batch on every start.

    Spark emits a closed window in the batch after the one that advanced the watermark. If the query
    stops or crashes between the two, a restart would not emit it until more input arrived. To avoid
    this, each start writes an empty file to a second source, triggering a batch without adding rows.
    """
    marker_dir = f"{output.checkpoint}/starts"
    folders.write_text(df.sparkSession, f"{marker_dir}/{uuid.uuid4().hex}", "")
    empty_df = df.sparkSession.readStream.text(marker_dir).select()
    return df.unionByName(empty_df, allowMissingColumns=True)


def append_files(
    df: DataFrame,
    output: Output,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    tuning: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Append a stream to a file sink, with exactly-once semantics for readers of `output.path`."""
    writer = df.writeStream.format(file_format).option("path", output.path)
    return _start_query(
        df.sparkSession, writer.partitionBy(*partition_by), output, tuning
    )


def for_each_batch(
    df: DataFrame,
    output: Output,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
    tuning: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch. A batch may be reprocessed after a failure."""
    folders.create(df.sparkSession, output.path)
    writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return _start_query(df.sparkSession, writer, output, tuning)


def get_batch_path(path: str, batch_id: int) -> str:
    """Return the output directory for a micro-batch."""
    return f"{path}/batch={batch_id}"


def write_batch(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> str:
    """Write a micro-batch as Parquet unless it already exists, and return its directory."""
    spark = df.sparkSession
    batch_path = get_batch_path(path, batch_id)
    if folders.exists(spark, batch_path):
        # A stateful query only commits its state if the batch is evaluated.
        df.write.format("noop").mode("append").save()
    else:
        with folders.published(spark, batch_path) as staging_path:
            df.write.partitionBy(*partition_by).parquet(staging_path)
    return batch_path


def process_all_available(queries: Sequence[StreamingQuery]) -> None:
    """Block until the queries have processed all input available before this call."""
    # Wait twice: the first wait can end on a trigger that polled just before the input arrived.
    for query in [*queries, *queries]:
        query.processAllAvailable()


def supervise_queries(
    queries: Sequence[StreamingQuery], is_done: Callable[[], bool]
) -> None:
    """Block until all queries terminate or `is_done` returns True. Raise if any query fails."""
    while True:
        active_queries = (
            [] if is_done() else [query for query in queries if query.isActive]
        )
        for query in queries:
            if error := query.exception():
                raise error
        if not active_queries:
            return
        active_queries[0].awaitTermination(_SUPERVISE_POLL_SECONDS)


@contextmanager
def stopped_gracefully() -> Iterator[list[StreamingQuery]]:
    """Yield a list for registering started queries, and stop them on exit, even after an error.

    Each query finishes its current batch first. Open windows remain in the checkpoints.
    """
    queries: list[StreamingQuery] = []
    try:
        yield queries
    finally:
        with ThreadPoolExecutor() as pool:
            list(pool.map(_stop_after_batch, queries))


def _stop_after_batch(query: StreamingQuery) -> None:
    def get_progress_time() -> str | None:
        progress = query.lastProgress
        return None if progress is None else progress.timestamp

    # A query with a backlog is never idle, so a new progress report also ends the wait.
    initial_time = get_progress_time()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_progress_time() == initial_time
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: Output,
    tuning: Mapping[str, object] | None,
) -> StreamingQuery:
    if output.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(output.every))
    overrides = dict(tuning or {})
    if folders.get_filesystem_scheme(spark, output.checkpoint) == "file":
        overrides |= _MOUNTED_CHECKPOINT_SETTINGS
    # A query copies the session config on start, so the overrides apply only to this query.
    with settings(spark, overrides):
        return (
            writer.queryName(output.path)
            .option("checkpointLocation", output.checkpoint)
            .start()
        )
