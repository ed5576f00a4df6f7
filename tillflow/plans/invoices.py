"""Plans that parse topic records, enrich the invoices with measures and compute windowed KPIs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tillflow.functions import kpis as formulas
from tillflow.functions import payloads
from tillflow.operators import invoices, kpis
from tillflow.operators.invoices import RECORD_ID
from tillflow.plans.common import (
    AVERAGE,
    COUNTRY_KPIS,
    ORDERS,
    RETURN_RATE,
    TIME_KPIS,
    VOLUME,
    WITH_TOPIC_INVOICES,
    money_as_double,
)
from tillflow.sources.tables import invoice_archive, invoice_messages

_HEADER = ("invoice_no", "country", "timestamp", "type")
_MEASURES = ("total_cost", "total_items", "is_order", "is_return")
_SELECT_RECORD = f"{WITH_TOPIC_INVOICES} SELECT msg_partition, msg_offset"


def _read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.topic_invoices(invoice_messages(spark, data_dir))


DECODE_VALUE_SQL = f"{_SELECT_RECORD}, payload FROM payloads"


def decode_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's payload to a string."""
    payload = payloads.decode(col("msg_value")).alias("payload")
    return invoice_messages(spark, data_dir).select(*RECORD_ID, payload)


PARSE_INVOICE_JSON_SQL = f"""{_SELECT_RECORD}, reason, invoice_no, country, timestamp, type
FROM inspected"""


def parse_invoice_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's parseable header fields and, if it is invalid, the reject reason."""
    validated_df = invoices.validate_messages(invoice_messages(spark, data_dir))
    return validated_df.select(*RECORD_ID, "reason", *_HEADER)


FLATTEN_INVOICE_SQL = f"""{_SELECT_RECORD}, invoice_no, country, timestamp, type,
    len(items)::INT AS item_count
FROM invoices"""


def flatten_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each invoice's payload fields into columns."""
    parsed_df = invoices.parse_invoices(invoice_messages(spark, data_dir))
    return parsed_df.select(*RECORD_ID, *_HEADER, size("items").alias("item_count"))


PROJECT_ITEM_FIELDS_SQL = f"""{_SELECT_RECORD}, generate_subscripts(items, 1)::INT AS item_no,
    unnest(items).quantity AS quantity, unnest(items).unit_price::DOUBLE AS unit_price
FROM invoices"""


def project_item_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's quantity, unit price and position within its invoice."""
    items_df = invoices.item_lines(_read_invoices(spark, data_dir))
    return money_as_double(
        items_df.select(*RECORD_ID, "item_no", "quantity", "unit_price")
    )


TOTAL_COST_SQL = f"{_SELECT_RECORD}, total_cost::DOUBLE AS total_cost FROM invoices"


def total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's total cost, negated unless the invoice is an order."""
    return money_as_double(
        _read_invoices(spark, data_dir).select(*RECORD_ID, "total_cost")
    )


TOTAL_ITEMS_SQL = f"{_SELECT_RECORD}, total_items FROM invoices"


def total_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's total item quantity."""
    return _read_invoices(spark, data_dir).select(*RECORD_ID, "total_items")


IS_ORDER_SQL = f"{_SELECT_RECORD}, type, is_order FROM invoices"


def is_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each invoice's type and order flag."""
    return _read_invoices(spark, data_dir).select(*RECORD_ID, "type", "is_order")


IS_RETURN_SQL = f"{_SELECT_RECORD}, type, is_return FROM invoices"


def is_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each invoice's type and return flag."""
    return _read_invoices(spark, data_dir).select(*RECORD_ID, "type", "is_return")


ENRICH_INVOICES_SQL = f"""{_SELECT_RECORD}, invoice_no, country, timestamp, type,
    total_cost::DOUBLE AS total_cost, total_items, is_order, is_return
FROM invoices"""


def enrich_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record ID, header fields and four measures of each invoice in the topic."""
    enriched_df = invoices.enrich(
        invoices.parse_invoices(invoice_messages(spark, data_dir))
    )
    return money_as_double(enriched_df.select(*RECORD_ID, *_HEADER, *_MEASURES))


INVOICE_SUMMARY_SQL = (
    f"SELECT * EXCLUDE (msg_partition, msg_offset, type) FROM ({ENRICH_INVOICES_SQL})"
)


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven summary columns for each invoice in batch mode."""
    return money_as_double(invoices.summarize(invoice_messages(spark, data_dir)))


ENRICH_ARCHIVED_INVOICES_SQL = """
SELECT invoice_no, country, event_time, invoice_type,
    CASE WHEN list_count(amounts) = len(items) THEN
        (coalesce(list_sum(amounts), 0) * CASE WHEN invoice_type = 'ORDER' THEN 1 ELSE -1 END)
    END::DOUBLE AS total_cost,
    CASE WHEN list_count(units) = len(items) THEN coalesce(list_sum(units), 0) END::BIGINT
        AS total_items,
    (invoice_type IS NOT DISTINCT FROM 'ORDER')::TINYINT AS is_order,
    (invoice_type IS NOT DISTINCT FROM 'RETURN')::TINYINT AS is_return
FROM (
    SELECT *, list_transform(items, lambda i: i.quantity) AS units,
        list_transform(items, lambda i: i.quantity::DECIMAL(20, 0) * i.unit_price) AS amounts
    FROM invoice_archive
)"""


def enrich_archived_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add measures to every archived invoice, leaving totals null where item data is incomplete."""
    enriched_df = invoices.enrich(
        invoice_archive(spark, data_dir), type_column="invoice_type"
    )
    return money_as_double(enriched_df.drop("items"))


TUMBLING_WINDOW_SQL = f"""{WITH_TOPIC_INVOICES}
SELECT window_start, window_end, msg_partition, msg_offset, timestamp FROM invoices"""


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each invoice to a one-minute tumbling window."""
    windowed_df = _read_invoices(spark, data_dir).select(
        kpis.tumbling_window(), *RECORD_ID, "timestamp"
    )
    return kpis.flatten_window(windowed_df)


TIME_KPI_SQL = f"{WITH_TOPIC_INVOICES} SELECT {TIME_KPIS} FROM invoices GROUP BY ALL"


def time_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, net sales, average transaction size and return rate per minute."""
    return kpis.flatten_window(kpis.time_kpis(_read_invoices(spark, data_dir)))


COUNTRY_KPI_SQL = (
    f"{WITH_TOPIC_INVOICES} SELECT {COUNTRY_KPIS} FROM invoices GROUP BY ALL"
)


def country_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, net sales and return rate per minute and country."""
    return kpis.flatten_window(kpis.country_kpis(_read_invoices(spark, data_dir)))


def _kpi_series(spark: SparkSession, data_dir: str, kpi: Column) -> DataFrame:
    return kpis.flatten_window(
        kpis.window_totals(_read_invoices(spark, data_dir)).select("window", kpi)
    )


def _kpi_series_sql(kpi: str) -> str:
    return f"""{WITH_TOPIC_INVOICES}
SELECT window_start, window_end, {kpi} FROM invoices GROUP BY ALL"""


KPI_OPM_SQL = _kpi_series_sql(f"{ORDERS} AS opm")


def kpi_opm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders per minute (OPM)."""
    return _kpi_series(spark, data_dir, formulas.opm())


KPI_TOTAL_SALE_VOLUME_SQL = _kpi_series_sql(VOLUME)


def kpi_total_sale_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sales per minute."""
    return _kpi_series(spark, data_dir, formulas.total_sale_volume())


KPI_AVERAGE_TRANSACTION_SIZE_SQL = _kpi_series_sql(AVERAGE)


def kpi_average_transaction_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average net sales per transaction (order or return) for each minute."""
    return _kpi_series(spark, data_dir, formulas.average_transaction_size())


KPI_RATE_OF_RETURN_SQL = _kpi_series_sql(RETURN_RATE)


def kpi_rate_of_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of transactions that are returns for each minute."""
    return _kpi_series(spark, data_dir, formulas.rate_of_return())
