"""Upserts into the invoice archive and the sales ledger.

The first merge copies the given table into a `DatedTable`; later merges rewrite only the affected
partitions. A row's `action` records the outcome of the last merge that wrote it: `inserted`,
`replaced` or `kept`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, to_date, when

from tillflow.functions.times import month_start
from tillflow.operators import exports as csv_exports
from tillflow.operators.invoices import ARRIVAL_ORDER, parse_invoices
from tillflow.operators.ordered import top_per_group
from tillflow.operators.skew import Lookup
from tillflow.schemas import INVOICE_ARCHIVE, RETAIL_LINES
from tillflow.sources import folders
from tillflow.sources.dated_table import (
    DatedTable,
    partition_name,
    collect_partition_names,
)
from tillflow.sources.tables import read_parquet
from tillflow.workspace import materialize

ARCHIVE_HEADER = ("invoice_no", "country", "event_time", "invoice_type")
QUARANTINE_SCHEMA = "file_name string, line_no long, status string, raw_line string"


def archive_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the merged archive table at `path`, partitioned by day."""
    schema = f"{INVOICE_ARCHIVE.toDDL()}, action string, day date"
    return DatedTable(spark, path, schema, compact=False)


def ledger_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the merged ledger table at `path`, partitioned by month."""
    schema = f"{RETAIL_LINES.toDDL()}, source_file string, action string, month date"
    return DatedTable(spark, path, schema, date_column="month", compact=False)


def merge_into_archive(
    messages: DataFrame, archive: DataFrame, table: DatedTable
) -> None:
    """Upsert the topic's invoices into `table`, which is initialized from `archive`.

    The latest record for each `ARCHIVE_HEADER` key replaces all existing rows with that key.
    """
    invoices = parse_invoices(messages).select(
        *ARRIVAL_ORDER,
        "invoice_no",
        "country",
        col("timestamp").alias("event_time"),
        col("type").alias("invoice_type"),
        col("items").cast(INVOICE_ARCHIVE["items"].dataType),
    )
    latest = top_per_group(
        invoices, ARCHIVE_HEADER, list(map(desc, ARRIVAL_ORDER)), 1, "rank"
    )
    incoming = materialize(latest.select(*INVOICE_ARCHIVE.names))
    day = to_date("event_time")
    days = collect_partition_names(incoming, day)
    existing = table.read(days) if table.exists() else archive
    merged = _replace_by_key(
        existing, incoming, ARCHIVE_HEADER, partition_name(day).isin(days)
    )
    table.replace(merged.withColumn("day", day))


def merge_into_ledger(
    exports: DataFrame, ledger: DataFrame, table: DatedTable, quarantine_path: str
) -> None:
    """Upsert CSV exports into `table`, which is initialized from `ledger`.

    For each invoice, the valid lines from the latest file that has any replace all existing lines,
    unless those came from an even later file. Invalid lines are appended to `quarantine_path`,
    skipping any that are already there.
    """
    parsed = csv_exports.parse_exports(exports)
    has_invoice_no = col("invoiceno").isNotNull()
    parsed = materialize(
        parsed.withColumn("raw_line", when(~has_invoice_no, col("raw_line")))
    )
    _write_quarantine(parsed.filter(~has_invoice_no), quarantine_path)

    updates = parsed.filter(has_invoice_no).select(
        *RETAIL_LINES.names, col("file_name").alias("source_file")
    )
    month = month_start("invoicedate")
    existing = ledger
    versions = updates
    affected_months = []
    if table.exists():
        invoice_numbers = Lookup.of(updates.select("invoiceno").distinct())
        matched = materialize(invoice_numbers.join(table.read(), "invoiceno", "semi"))
        versions = updates.unionByName(matched.select(*updates.columns))
        # A correction can move an invoice to another month and leave the old partition empty.
        affected_months = collect_partition_names(versions, month)
        existing = table.read(affected_months)
    latest_files = versions.groupBy("invoiceno").agg(
        F.max("source_file").alias("source_file")
    )
    incoming = updates.join(latest_files, ["invoiceno", "source_file"], "semi")
    merged = _replace_by_key(existing, incoming, ["invoiceno"], has_invoice_no)
    table.replace(merged.withColumn("month", month), emptied=affected_months)


def _replace_by_key(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str], may_match: Column
) -> DataFrame:
    """Return `incoming` plus the existing rows whose keys are not in it.

    Keys are compared as a struct, which makes the joins null-safe. If there are too many keys to
    broadcast, only the existing rows that satisfy `may_match` are shuffled.
    """
    existing, incoming = (
        df.withColumn("key", struct(*keys)) for df in (existing, incoming)
    )
    incoming_keys = Lookup.of(incoming.select("key").distinct())
    if incoming_keys.fits_broadcast:
        retained = incoming_keys.join(existing, "key", "anti")
    else:
        retained = incoming_keys.join(existing.filter(may_match), "key", "anti")
        retained = retained.unionByName(existing.filter(~may_match))
    existing_keys = existing.filter(may_match).select("key")
    matched_keys = incoming_keys.join(existing_keys, "key", "semi").distinct()
    replaced_keys = incoming_keys.hinted(
        matched_keys.withColumn("action", lit("replaced"))
    )
    upserts = incoming.join(replaced_keys, "key", "left").fillna({"action": "inserted"})
    merged = retained.withColumn("action", lit("kept")).unionByName(
        upserts, allowMissingColumns=True
    )
    return merged.drop("key")


def _write_quarantine(invalid_lines: DataFrame, path: str) -> None:
    status = col("status")
    rows = invalid_lines.select(
        *csv_exports.LINE_ID,
        when(status == csv_exports.LOADED, "no_invoice_number")
        .otherwise(status)
        .alias("status"),
        "raw_line",
    )
    if folders.exists(rows.sparkSession, path):
        quarantined = read_parquet(rows.sparkSession, path, QUARANTINE_SCHEMA)
        rows = rows.join(quarantined, list(csv_exports.LINE_ID), "anti")
    rows.write.mode("append").parquet(path)
