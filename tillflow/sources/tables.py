"""Readers for the four input tables, each stored as `<data_dir>/<name>.parquet`.

A table may be a single file or a directory. Timestamps without a time zone are read as UTC.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.functions.times import TIME_FORMAT
from tillflow.session import configure
from tillflow.sources import folders

# Tables below this size have too few row groups for a scan to use all cores.
_SMALL_TABLE_BYTES_PER_CORE = 2 * 1024 * 1024


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with an explicit schema, so that empty directories can also be read."""
    return configure(spark).read.schema(schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return configure(spark).read.schema(schema).parquet()


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines using `schema`. Missing fields are null; malformed records raise an error."""
    return configure(spark).read.schema(schema).json(path, mode="FAILFAST")


def read_lines_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read sales lines from trusted CSV files with a header, failing on malformed records.

    `multiline` allows line breaks in quoted fields, but prevents splitting a file across tasks.
    For files that may contain malformed records, see `operators.exports`.
    """
    reader = configure(spark).read.schema(schemas.RETAIL_LINES)
    reader = reader.options(
        header=True, escape='"', mode="FAILFAST", multiLine=multiline
    )
    return reader.csv(path, timestampFormat=f"{TIME_FORMAT}[.SSSSSS]")


def read_landed_topic_stream(
    spark: SparkSession, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream topic records landed as Parquet at `path`, picking up new files as they arrive.

    By default, all available files go into one micro-batch so none of their records are late. If
    the files were written in time order, use `max_batch_bytes` to split a backlog into batches.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    # A streaming file source needs a directory or glob. Using a glob also supports a single file.
    pattern = f"{parent}{separator}{{{name}}}"
    reader = configure(spark).readStream.schema(schemas.INVOICE_MESSAGES)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.option("recursiveFileLookup", True).parquet(pattern)


def retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales ledger, with one row per invoice line item."""
    return read_parquet(spark, f"{data_dir}/retail_lines.parquet", schemas.RETAIL_LINES)


def retail_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the branches' daily CSV exports, with one row per raw text line."""
    path = f"{data_dir}/retail_exports.parquet"
    return repartition_if_small(
        read_parquet(spark, path, schemas.RETAIL_EXPORTS), path, "line_no"
    )


def invoice_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived invoices with nested items. Records are typed but not validated."""
    return read_parquet(
        spark, f"{data_dir}/invoice_archive.parquet", schemas.INVOICE_ARCHIVE
    )


def invoice_messages(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> DataFrame:
    """Read the landed invoice topic records.

    `spread` repartitions a small table across all cores. Jobs that parse no payloads can skip it.
    """
    path = f"{data_dir}/invoice_messages.parquet"
    messages = read_parquet(spark, path, schemas.INVOICE_MESSAGES)
    return repartition_if_small(messages, path, "msg_offset") if spread else messages


def read_invoice_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed invoice topic records as a stream."""
    path = f"{data_dir}/invoice_messages.parquet"
    return repartition_if_small(
        read_landed_topic_stream(spark, path), path, "msg_offset"
    )


def repartition_if_small(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition by `key` across all cores only if the table is too small to scan in parallel."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    is_small = folders.size(spark, path) < cores * _SMALL_TABLE_BYTES_PER_CORE
    return df.repartition(cores, key) if is_small else df
