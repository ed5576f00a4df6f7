"""Change data capture from the CSV exports, where a corrected invoice is always resent in full."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct, when

from tillflow.operators.exports import parse_exports
from tillflow.operators.skew import Lookup
from tillflow.sources import folders
from tillflow.sources.tables import read_parquet
from tillflow.workspace import materialize_as_parquet

_ITEM_KEY = ("invoiceno", "stockcode", "unitprice")
_SCHEMA = (
    "file_name string, invoiceno string, stockcode string, unitprice decimal(18,4), action string,"
    " old_units long, new_units long"
)


def item_changes(exports: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the items that each file inserts, updates or deletes, with their old and new units.

    An item groups an invoice's lines by stock code and price. Each invoice is compared with its
    version in the latest earlier file that contains it, falling back to the ledger. Malformed lines
    and lines without an invoice number are ignored.
    """
    units = coalesce("quantity", lit(0)).alias("units")
    valid_lines = parse_exports(exports).filter(col("invoiceno").isNotNull())
    lines = materialize_as_parquet(
        valid_lines.select("file_name", *_ITEM_KEY, units), "export-lines"
    )

    # A version is keyed by invoice number and file name; ledger versions have a null file name.
    previous_file = lag("file_name").over(
        Window.partitionBy("invoiceno").orderBy("file_name")
    )
    previous_version = struct("invoiceno", previous_file.alias("file_name")).alias(
        "version"
    )
    versions = lines.select("invoiceno", "file_name").distinct()
    successors = Lookup.of(versions.select(previous_version, "file_name"))
    all_lines = lines.unionByName(
        ledger.select(*_ITEM_KEY, units), allowMissingColumns=True
    )
    all_lines = all_lines.select(
        struct("invoiceno", "file_name").alias("version"), *_ITEM_KEY, "units"
    )
    previous_lines = successors.join(all_lines, "version").withColumnRenamed(
        "units", "old_units"
    )

    old, new = col("old_units"), col("new_units")
    action = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        lines.unionByName(previous_lines, allowMissingColumns=True)
        .groupBy("file_name", *_ITEM_KEY)
        .agg(F.sum("old_units").alias("old_units"), F.sum("units").alias("new_units"))
        .filter(~old.eqNullSafe(new))
        .select("file_name", *_ITEM_KEY, action.alias("action"), old, new)
    )


def append_changes(exports: DataFrame, ledger: DataFrame, path: str) -> None:
    """Append changes from files not yet in the log at `path`, committing with a single rename.

    `exports` must still include the earlier files, since new ones are compared with them.
    """
    spark = exports.sparkSession
    folders.create(spark, path)
    logged_files = Lookup.of(read_changes(spark, path).select("file_name").distinct())
    changes = logged_files.join(item_changes(exports, ledger), "file_name", "anti")
    with folders.published(spark, f"{path}/run={uuid.uuid4()}") as staging_path:
        changes.write.parquet(staging_path)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read the full change log at `path`."""
    return read_parquet(spark, path, _SCHEMA).drop("run")
