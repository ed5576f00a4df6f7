"""File and directory helpers for any Hadoop file system. None of them delete data."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_filesystem_scheme(spark: SparkSession, path: str) -> str:
    """Return the file system scheme for `path`, such as `file` or `hdfs`."""
    return _resolve(spark, path)[0].getUri().getScheme()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path` for use with other libraries."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory with a single rename. The target must not exist."""
    file_system, target_path = _resolve(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names directly under `path`, or return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the `column=value` directories directly under `path`, as strings."""
    return [
        name.split("=", 1)[1]
        for name in names(spark, path)
        if name.startswith(f"{column}=")
    ]


@contextmanager
def published(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to `target` if the block succeeds.

    This makes the write atomic for readers. Spark ignores any staging directory left behind by a
    failed write.
    """
    staging = f"{target.rsplit('/', 1)[0]}/_staging-{uuid.uuid4().hex}"
    yield staging
    move(spark, staging, target)
