"""Jobs that load, merge, backfill and repair stored tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    lit,
    to_date,
)

from tillflow.functions import measures
from tillflow.functions.general import sum_or_zero
from tillflow.functions.times import day_start
from tillflow.operators import (
    change_log,
    exports,
    kpi_tables,
    kpis,
    merges,
    recovery,
    warehouse,
)
from tillflow.operators.invoices import RECORD_ID, archived_invoices, topic_invoices
from tillflow.plans.common import (
    COUNTRY_KPIS,
    LINE_AMOUNT,
    ORDERS,
    RETURN_RATE,
    TIME_KPIS,
    VOLUME,
    WITH_ARCHIVED_INVOICES,
    WITH_TOPIC_INVOICES,
    money_as_double,
)
from tillflow.schemas import RETAIL_LINES
from tillflow.sources import tables
from tillflow.sources.topic import FolderTopic
from tillflow.workspace import generate_run_path

_WITH_EXPORT_LINES = r"""
WITH records AS (
    SELECT file_name, line_no,
        regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){8}') AS well_shaped,
        list_transform(
            regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        ) AS f
    FROM retail_exports WHERE raw_line <> '' AND NOT starts_with(raw_line, 'InvoiceNo,')
), typed AS (
    SELECT *, {
        'invoiceno': f[1], 'stockcode': f[2], 'description': f[3],
        'quantity': CASE WHEN regexp_full_match(f[4], '[+-]?\d+') THEN TRY_CAST(f[4] AS INT) END,
        'invoicedate': CASE
            WHEN regexp_full_match(f[5], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            THEN TRY_CAST(f[5] AS TIMESTAMP) END,
        'unitprice': CASE WHEN regexp_full_match(f[6], '[+-]?(\d+\.?|\d*\.\d{1,4}0*)')
            THEN TRY_CAST(f[6] AS DECIMAL(18, 4)) END,
        'customerid': CASE WHEN regexp_full_match(f[7], '[+-]?\d+')
            THEN TRY_CAST(f[7] AS BIGINT) END,
        'country': f[8]
    } AS line
    FROM records
), judged AS (
    SELECT *, CASE
        WHEN NOT well_shaped THEN 'bad_shape'
        WHEN (line.quantity IS NULL) <> (f[4] IS NULL)
            OR (line.invoicedate IS NULL) <> (f[5] IS NULL)
            OR (line.unitprice IS NULL) <> (f[6] IS NULL)
            OR (line.customerid IS NULL) <> (f[7] IS NULL) THEN 'bad_value'
        ELSE 'loaded' END AS status
    FROM typed
), export_lines AS (
    SELECT file_name, line_no, status, unnest(CASE WHEN status = 'loaded' THEN line END) FROM judged
)"""
LOAD_RETAIL_EXPORTS_SQL = f"{_WITH_EXPORT_LINES} SELECT * REPLACE (unitprice::DOUBLE AS unitprice) FROM export_lines"


def load_retail_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into typed and quarantine tables, and return the rows of both."""
    path = generate_run_path(spark, "exports")
    exports.load_exports(tables.retail_exports(spark, data_dir), path)
    loaded_df = exports.read_loaded_exports(spark, path)
    return money_as_double(
        loaded_df.select(*exports.LINE_ID, "status", *RETAIL_LINES.names)
    )


MERGE_EXPORTS_INTO_LINES_SQL = f"""{_WITH_EXPORT_LINES}, incoming AS (
    SELECT * FROM export_lines WHERE invoiceno IS NOT NULL
    QUALIFY file_name = max(file_name) OVER (PARTITION BY invoiceno)
), merged AS (
    SELECT invoiceno, CASE WHEN invoiceno IN (SELECT invoiceno FROM retail_lines)
        THEN 'replaced' ELSE 'inserted' END AS action, file_name, quantity, unitprice
    FROM incoming
    UNION ALL
    SELECT invoiceno, 'kept', NULL, quantity, unitprice
    FROM retail_lines ANTI JOIN incoming USING (invoiceno)
)
SELECT invoiceno, action, file_name AS source_file, count(*) AS line_count,
    coalesce(sum({LINE_AMOUNT}), 0)::DOUBLE AS net_amount
FROM merged GROUP BY ALL"""


def merge_exports_into_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV exports into a copy of the ledger, and return per-invoice totals."""
    run_dir = generate_run_path(spark, "ledger")
    ledger = merges.ledger_table(spark, f"{run_dir}/lines")
    merges.merge_into_ledger(
        tables.retail_exports(spark, data_dir),
        tables.retail_lines(spark, data_dir),
        ledger,
        f"{run_dir}/quarantine",
    )
    invoices_df = (
        ledger.read()
        .groupBy("invoiceno", "action", "source_file")
        .agg(
            count("*").alias("line_count"),
            sum_or_zero(measures.line_amount()).alias("net_amount"),
        )
    )
    return money_as_double(invoices_df)


MERGE_TOPIC_INTO_ARCHIVE_SQL = f"""{WITH_TOPIC_INVOICES}, incoming AS (
    SELECT struct_pack(invoice_no, country, event_time := timestamp, invoice_type := type)
        AS header, items
    FROM invoices
    QUALIFY row_number() OVER (
        PARTITION BY header ORDER BY broker_time DESC, msg_partition DESC, msg_offset DESC) = 1
), stored AS (
    SELECT struct_pack(invoice_no, country, event_time, invoice_type) AS header, items
    FROM invoice_archive
), merged AS (
    SELECT *, CASE
        WHEN EXISTS (FROM stored WHERE stored.header IS NOT DISTINCT FROM incoming.header)
        THEN 'replaced' ELSE 'inserted' END AS action
    FROM incoming
    UNION ALL
    SELECT *, 'kept'
    FROM stored ANTI JOIN incoming ON stored.header IS NOT DISTINCT FROM incoming.header
)
SELECT header.*, action, len(items) AS item_count,
    coalesce(list_sum(list_transform(items, lambda i: i.quantity)), 0)::BIGINT AS total_items
FROM merged"""


def merge_topic_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's invoices into a copy of the archive, and return the merged rows."""
    archive = merges.archive_table(spark, generate_run_path(spark, "archive"))
    merges.merge_into_archive(
        tables.invoice_messages(spark, data_dir),
        tables.invoice_archive(spark, data_dir),
        archive,
    )
    total_quantity = measures.total_items(array_compact("items.quantity"))
    return archive.read().select(
        *merges.ARCHIVE_HEADER,
        "action",
        array_size("items").cast("long").alias("item_count"),
        coalesce(total_quantity, lit(0)).alias("total_items"),
    )


def _backfill(
    spark: SparkSession, data_dir: str, kpis_of: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    kpis_df = kpis.flatten_window(
        kpis_of(archived_invoices(tables.invoice_archive(spark, data_dir)))
    )
    return (
        kpi_tables.overwrite_daily_partitions(
            kpis_df, generate_run_path(spark, "backfill")
        )
        .read()
        .drop("day")
    )


TIME_KPI_BACKFILL_SQL = (
    f"{WITH_ARCHIVED_INVOICES} SELECT {TIME_KPIS} FROM invoices GROUP BY ALL"
)


def time_kpi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the global KPI table from the archive, with no watermark applied."""
    return _backfill(spark, data_dir, kpis.time_kpis)


COUNTRY_KPI_BACKFILL_SQL = (
    f"{WITH_ARCHIVED_INVOICES} SELECT {COUNTRY_KPIS} FROM invoices GROUP BY ALL"
)


def country_kpi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the country KPI table from the archive, with no watermark applied."""
    return _backfill(spark, data_dir, kpis.country_kpis)


KPI_LATE_REPAIR_SQL = f"""{WITH_TOPIC_INVOICES}
SELECT * EXCLUDE (total),
    CASE late_invoices WHEN 0 THEN 'unchanged' WHEN total THEN 'inserted' ELSE 'updated' END
        AS action
FROM (
    SELECT window_start, country, {ORDERS} AS opm, {VOLUME}, {RETURN_RATE}, count(*) AS total,
        count(*) FILTER (broker_time >= window_end + INTERVAL 1 MINUTE) AS late_invoices
    FROM invoices GROUP BY ALL
)"""


def kpi_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write country KPIs for on-time invoices, upsert late arrivals, and return the table."""
    invoices_df = topic_invoices(tables.invoice_messages(spark, data_dir))
    on_time_df, late_df = kpi_tables.split_totals_by_lateness(invoices_df)
    table = kpi_tables.write_on_time_kpis(
        on_time_df, generate_run_path(spark, "repaired_kpi")
    )
    kpi_tables.repair_kpis(table, late_df)
    return table.read().drop("punctual", "day")


INVOICE_CHANGE_LOG_SQL = f"""{_WITH_EXPORT_LINES}, items AS (
    SELECT file_name, invoiceno, stockcode, unitprice, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM (FROM export_lines UNION ALL BY NAME FROM retail_lines)
    WHERE invoiceno IS NOT NULL GROUP BY ALL
), versions AS (
    SELECT *, lag(file_name) OVER (PARTITION BY invoiceno ORDER BY file_name) AS previous
    FROM (SELECT DISTINCT file_name, invoiceno FROM items WHERE file_name IS NOT NULL)
), earlier AS (
    SELECT v.file_name, v.invoiceno, {{'code': stockcode, 'price': unitprice}} AS item,
        units AS old_units
    FROM versions v
    JOIN items i ON i.invoiceno = v.invoiceno AND i.file_name IS NOT DISTINCT FROM previous
), later AS (
    SELECT file_name, invoiceno, {{'code': stockcode, 'price': unitprice}} AS item,
        units AS new_units
    FROM items WHERE file_name IS NOT NULL
)
SELECT file_name, invoiceno, item['code'] AS stockcode, item['price']::DOUBLE AS unitprice,
    CASE WHEN old_units IS NULL THEN 'insert' WHEN new_units IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    old_units, new_units
FROM (FROM earlier FULL JOIN later USING (file_name, invoiceno, item))
WHERE old_units IS DISTINCT FROM new_units"""


def invoice_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the items that each daily export inserts, updates or deletes, and return the log."""
    path = generate_run_path(spark, "change_log")
    exports_df = tables.retail_exports(spark, data_dir)
    ledger_df = tables.retail_lines(spark, data_dir)
    change_log.append_changes(exports_df, ledger_df, path)
    return money_as_double(change_log.read_changes(spark, path))


RECOVER_REJECTED_MESSAGES_SQL = f"""{WITH_TOPIC_INVOICES}, offers AS (
    SELECT sku, broker_time, min(unit_price) AS latest
    FROM (SELECT broker_time, unnest(items, recursive := true) FROM invoices)
    WHERE unit_price > 0 GROUP BY ALL
), entries AS (
    SELECT msg_partition, msg_offset, broker_time, unnest(items, recursive := true),
        unnest(json_extract(doc, '$.items[*]'))->'quantity' AS sent
    FROM inspected WHERE reason IS NOT NULL AND items IS NOT NULL
), amounts AS (
    SELECT msg_partition, msg_offset, coalesce(unit_price, latest) * CASE
        WHEN json_type(sent) = 'DOUBLE' AND TRY_CAST(sent AS DOUBLE) % 1 = 0
        THEN TRY_CAST(TRY_CAST(sent AS DOUBLE) AS INT) ELSE quantity END::DECIMAL(20, 0) AS amount
    FROM entries ASOF LEFT JOIN offers
        ON entries.sku = offers.sku AND entries.broker_time > offers.broker_time
), judged AS (
    SELECT *, items IS NOT NULL AND coalesce(complete, true) AS recovered
    FROM inspected LEFT JOIN (
        SELECT msg_partition, msg_offset, count(amount) = count(*) AS complete,
            sum(amount) AS amount
        FROM amounts GROUP BY ALL
    ) USING (msg_partition, msg_offset)
    WHERE reason IS NOT NULL
)
SELECT msg_partition, msg_offset, if(recovered, 'recovered', 'unrecoverable') AS status,
    CASE WHEN recovered THEN coalesce(timestamp, broker_time) END AS timestamp,
    CASE WHEN recovered THEN if(type = 'ORDER', 1, -1) * coalesce(amount, 0) END::DOUBLE
        AS total_cost
FROM judged"""


def recover_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and republish rejected records, and return the recovery status of each."""
    run_dir = generate_run_path(spark, "recovery")
    topic = FolderTopic(f"{run_dir}/topic")
    journal_path = f"{run_dir}/journal"
    recovery.recover_rejects(
        tables.invoice_messages(spark, data_dir), topic, journal_path
    )
    published_df = recovery.recovered_invoices(topic.read(spark))
    recovered_df = published_df.withColumn("status", lit("recovered"))
    unrecoverable_df = recovery.read_unrecoverable(spark, journal_path).withColumn(
        "status", lit("unrecoverable")
    )
    combined_df = recovered_df.unionByName(unrecoverable_df, allowMissingColumns=True)
    return money_as_double(
        combined_df.select(*RECORD_ID, "status", "timestamp", "total_cost")
    )


def sales_star_schema(
    spark: SparkSession, data_dir: str, second_load_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Load a warehouse in two batches, and return daily sales by product, customer and country."""
    lines_df = tables.retail_lines(spark, data_dir)
    sales_warehouse = warehouse.Warehouse(spark, generate_run_path(spark, "warehouse"))
    in_first_load = col("invoicedate") < day_start(second_load_from)
    sales_warehouse.load(lines_df.filter(in_first_load), "first")
    sales_warehouse.load(
        lines_df.filter(~in_first_load | col("invoicedate").isNull()), "second"
    )
    metrics = {
        "line_count": count("*"),
        "net_units": sum_or_zero(col("quantity")),
        "net_sales": sum_or_zero(measures.line_amount()),
    }
    grouped_facts = sales_warehouse.facts().groupBy(
        to_date("invoicedate").alias("sale_date"), *warehouse.KEYS
    )
    daily_sales_df = sales_warehouse.with_members(
        grouped_facts.agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    columns = ("sale_date", *warehouse.DIMENSIONS.values(), *warehouse.KEYS, *metrics)
    return money_as_double(daily_sales_df.select(*columns))
