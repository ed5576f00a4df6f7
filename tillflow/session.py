"""Spark session configuration shared by the jobs."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import lru_cache, wraps
from math import ceil
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import SparkSession

T = TypeVar("T")

REQUIRED_SETTINGS = {
    # Use UTC for minute, day and month boundaries, matching the naive timestamps in the data.
    "spark.sql.session.timeZone": "UTC",
    # Payloads with duplicate keys are still valid JSON. Keep the last value, as `from_json` does.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Defaults applied only when the session does not already set them.
PREFERRED_SETTINGS = {
    # Allow the row groups of a file of a few megabytes to be split across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Split skewed partitions in shuffle joins, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@dataclass(frozen=True)
class SizeLimit:
    """A size threshold above which jobs switch strategy, configurable through Spark conf."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the limit configured for this session, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows of one group in a single task or stored chunk.
MAX_GROUP_ROWS = SizeLimit("spark.tillflow.maxGroupRows", 100_000)
# Maximum line items nested into invoices per task. A typical line uses about 500 bytes of memory.
MAX_NESTED_ROWS = SizeLimit("spark.tillflow.maxNestedRows", 400_000)
# Maximum input split size for a fully shuffled scan. Parquet can expand 20x when read.
MAX_SHUFFLED_SPLIT_BYTES = SizeLimit(
    "spark.tillflow.maxShuffledSplitBytes", 8 * 1024 * 1024
)
# Maximum size of a message built by the feeder. The default is just below Spark's value size limit.
MAX_MESSAGE_BYTES = SizeLimit("spark.tillflow.maxMessageBytes", 2_000_000_000)
# Maximum size of a broadcast table.
MAX_BROADCAST_BYTES = SizeLimit("spark.tillflow.maxBroadcastBytes", 64 * 1024 * 1024)
# Maximum products of one basket to pair in a single task.
MAX_BASKET_PRODUCTS = SizeLimit("spark.tillflow.maxBasketProducts", 1_500)
# Maximum rows aggregated per task after exploding arrays.
MAX_EXPLODED_ROWS = SizeLimit("spark.tillflow.maxUnfoldedRows", 2_000_000)


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder with recommended settings that must be set before Spark starts."""
    return (
        SparkSession.builder.appName(app_name)
        # Let Spark clean up this run's checkpoints once a long-running stream no longer needs them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        # Recording a Python call site for every column expression slows down building plans.
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the jobs depend on. The readers in `sources` call this."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size for scans whose entire output is shuffled.

    In a shuffle to more than 200 partitions, Spark buffers a task's entire output in memory or
    spills it. If the session's split size is already smaller, it is left unchanged.
    """
    key = "spark.sql.files.maxPartitionBytes"
    split_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )
    return settings(
        spark, {key: min(split_bytes, MAX_SHUFFLED_SPLIT_BYTES.value(spark))}
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for_explode(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for a shuffle whose arrays explode to about `row_count` rows.

    Spark would size partitions by shuffle bytes, causing aggregations after the explode to spill.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        ceil(row_count / MAX_EXPLODED_ROWS.value(spark)),
    )


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize the column expressions returned by `build` for the current SparkContext.

    Each expression node needs several JVM calls, so large expressions take tenths of a second.
    """
    cached_build = lru_cache(maxsize=32)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
