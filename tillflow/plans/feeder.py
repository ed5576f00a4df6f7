"""Plans for each step of the feeder, which converts the sales ledger into invoice messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.functions.times import format_time
from tillflow.operators import feeder, kpis
from tillflow.plans.common import LINE_AMOUNT, LINE_TYPE, TIME_KPIS, money_as_double
from tillflow.session import small_splits
from tillflow.sources.tables import read_json, read_parquet, retail_lines
from tillflow.sources.topic import FolderTopic
from tillflow.workspace import generate_run_path

SCAN_RETAIL_LINES_SQL = (
    "SELECT * REPLACE (unitprice::DOUBLE AS unitprice) FROM retail_lines"
)


def scan_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales lines with their declared schema."""
    return money_as_double(retail_lines(spark, data_dir))


CLASSIFY_LINES_SQL = (
    f"SELECT invoiceno, stockcode, quantity, {LINE_TYPE} AS type FROM retail_lines"
)


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line as ORDER or RETURN by the sign of its quantity."""
    lines_df = feeder.classify_lines(retail_lines(spark, data_dir))
    return lines_df.select("invoiceno", "stockcode", "quantity", "type")


RENAME_COLUMNS_SQL = """
SELECT invoiceno AS invoice_no, stockcode AS SKU, description AS title, quantity,
    invoicedate AS timestamp, unitprice::DOUBLE AS unit_price, customerid, country
FROM retail_lines"""


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the sales line columns to match the message schema."""
    return money_as_double(feeder.rename_columns(retail_lines(spark, data_dir)))


PROJECT_ITEMS_SQL = (
    f"SELECT invoice_no, SKU, title, unit_price, quantity FROM ({RENAME_COLUMNS_SQL})"
)


def project_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the invoice number and item fields of each line."""
    return money_as_double(feeder.item_rows(retail_lines(spark, data_dir)))


_TIME_AS_TEXT = "replace(strftime(invoicedate, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"
FORMAT_TIMESTAMP_SQL = (
    f"SELECT invoiceno, invoicedate, {_TIME_AS_TEXT} AS timestamp FROM retail_lines"
)


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each line's timestamp as the string used in message payloads."""
    formatted_ts = format_time(col("invoicedate")).alias("timestamp")
    return retail_lines(spark, data_dir).select(
        "invoiceno", "invoicedate", formatted_ts
    )


DISTINCT_INVOICE_HEADERS_SQL = f"""
SELECT DISTINCT invoiceno AS invoice_no, country, invoicedate AS timestamp, {LINE_TYPE} AS type
FROM retail_lines"""


def distinct_invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct invoice headers, each of which becomes one message."""
    return feeder.invoice_headers(retail_lines(spark, data_dir))


DISTINCT_INVOICE_DATES_SQL = "SELECT DISTINCT invoiceno AS invoice_no, invoicedate AS invoice_date FROM retail_lines"


def distinct_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of invoice number and invoice timestamp."""
    return feeder.invoice_dates(retail_lines(spark, data_dir))


NEST_ITEMS_SQL = f"""
SELECT invoice_no, count(*) OVER (PARTITION BY invoice_no) AS item_count, SKU AS sku, title,
    unit_price, quantity
FROM ({PROJECT_ITEMS_SQL})"""


def nest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect items into an array per invoice number, then explode it with its item count."""
    items_df = feeder.item_rows(retail_lines(spark, data_dir))
    return _explode_items(
        feeder.reassemble_invoices(feeder.nest_items(items_df, ["invoice_no"]))
    )


_ASSEMBLED = f"""
SELECT invoiceno AS invoice_no, country, invoicedate AS timestamp, {LINE_TYPE} AS type,
    count(*) AS item_count, count(DISTINCT stockcode) AS distinct_skus,
    CASE WHEN count(quantity) = count(*) THEN sum(abs(quantity::BIGINT))::BIGINT END AS total_items,
    CASE WHEN count({LINE_AMOUNT}) = count(*) THEN sum({LINE_AMOUNT}) END AS total_cost
FROM retail_lines GROUP BY ALL"""
ASSEMBLE_INVOICES_SQL = (
    f"SELECT * REPLACE (total_cost::DOUBLE AS total_cost) FROM ({_ASSEMBLED})"
)


def assemble_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write nested invoices to Parquet, preserving ledger totals, and return their metrics."""
    path = generate_run_path(spark, "invoices")
    invoices_df = feeder.assemble_invoices(retail_lines(spark, data_dir))
    with small_splits(spark):
        invoices_df.write.parquet(path)
    return money_as_double(
        feeder.invoice_metrics(read_parquet(spark, path, invoices_df.schema))
    )


_MESSAGE_HEADER = f"""invoiceno AS msg_key,
    CASE WHEN regexp_full_match(invoiceno, '[0-9]{{1,18}}') THEN invoiceno::BIGINT END
        AS invoice_no,
    country, {_TIME_AS_TEXT} AS timestamp, {LINE_TYPE} AS type"""
_MESSAGE_ITEM = (
    "stockcode AS sku, description AS title, unitprice::DOUBLE AS unit_price"
)
ENCODE_INVOICE_JSON_SQL = f"""
SELECT {_MESSAGE_HEADER},
    count(*) OVER (PARTITION BY invoiceno, country, invoicedate, {LINE_TYPE}) AS item_count,
    {_MESSAGE_ITEM}, TRY_CAST(abs(quantity::BIGINT) AS INT) AS quantity
FROM retail_lines"""


def encode_invoice_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip assembled invoices through JSON and return one row per item."""
    records_df = feeder.encode_records(
        feeder.assemble_invoices(retail_lines(spark, data_dir))
    )
    messages_df = records_df.withColumnsRenamed(
        {"key": "msg_key", "value": "msg_value"}
    )
    return _explode_items(feeder.decode_records(messages_df))


PUBLISH_INVOICE_MESSAGES_SQL = f"""
SELECT headers.*, coalesce(item_count, 0) AS item_count, sku, title, unit_price, quantity
FROM (SELECT DISTINCT {_MESSAGE_HEADER} FROM retail_lines) AS headers
LEFT JOIN (
    SELECT invoiceno, count(*) OVER (PARTITION BY invoiceno) AS item_count,
        {_MESSAGE_ITEM}, quantity
    FROM retail_lines
) ON invoiceno = msg_key"""


def publish_invoice_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one keyed record per header to a file-backed topic and return the published items."""
    topic = FolderTopic(generate_run_path(spark, "topic"))
    feeder.publish_invoices(retail_lines(spark, data_dir), topic)
    return _explode_items(feeder.decode_records(topic.read(spark)))


LINES_TO_KPIS_END_TO_END_SQL = f"""
SELECT {TIME_KPIS} FROM (
    SELECT date_trunc('minute', timestamp) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end, total_cost,
        (type = 'ORDER')::INT AS is_order, (type = 'RETURN')::INT AS is_return
    FROM ({_ASSEMBLED}) WHERE timestamp IS NOT NULL AND total_cost IS NOT NULL
) GROUP BY ALL"""


def lines_to_kpis_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from sales lines through published messages to per-minute KPI files."""
    run_dir = generate_run_path(spark, "ledger_to_kpis")
    topic = FolderTopic(f"{run_dir}/topic")
    kpi_path = f"{run_dir}/time_kpi"
    feeder.run_ledger_to_kpis(
        retail_lines(spark, data_dir), topic, kpi_path, f"{run_dir}/rejects"
    )
    return kpis.flatten_window(read_json(spark, kpi_path, kpis.TIME_KPI_SCHEMA))


def _explode_items(nested_df: DataFrame) -> DataFrame:
    return money_as_double(feeder.explode_items(nested_df))
