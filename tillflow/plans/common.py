"""Output helpers and invoice SQL fragments shared by the plans."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from tillflow.sources.tables import read_invoice_message_stream
from tillflow.streaming.outputs import Output
from tillflow.workspace import generate_run_path


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply only after all arithmetic, to preserve precision."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start_query: Callable[[DataFrame, Output], StreamingQuery],
) -> Output:
    """Run a streaming query over all landed records, writing to a new shared-directory output."""
    output = Output.under(generate_run_path(spark, name), name, every=None)
    start_query(read_invoice_message_stream(spark, data_dir), output).awaitTermination()
    return output


def _json_text(document: str, field: str) -> str:
    return f"CASE WHEN ({document}->'{field}')::VARCHAR <> 'NaN' THEN {document}->>'{field}' END"


def _json_number(document: str, field: str, sql_type: str, json_types: str) -> str:
    return (
        f"CASE WHEN json_type({document}->'{field}') IN ({json_types})"
        f" THEN TRY_CAST({document}->>'{field}' AS {sql_type}) END"
    )


_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_JSON_NUMERIC_TYPES = f"{_JSON_INTEGER_TYPES}, 'DOUBLE'"

_MEASURES = """
    CASE WHEN type = 'ORDER' THEN 1 ELSE -1 END * coalesce(list_sum(list_transform(
        items, lambda i: i.quantity::DECIMAL(20, 0) * i.unit_price)), 0) AS total_cost,
    coalesce(list_sum(list_transform(items, lambda i: i.quantity)), 0)::BIGINT AS total_items,
    (type IS NOT DISTINCT FROM 'ORDER')::TINYINT AS is_order,
    (type IS NOT DISTINCT FROM 'RETURN')::TINYINT AS is_return,
    date_trunc('minute', timestamp) AS window_start,
    date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS window_end"""

_UNPRICED = (
    "len(list_filter(items, lambda i: i.quantity IS NULL OR i.unit_price IS NULL)) > 0"
)

# CTEs: `inspected` (all records, with parsed fields and reject reason) and `invoices` (valid rows).
WITH_TOPIC_INVOICES = rf"""
WITH payloads AS (
    SELECT *, try(decode(msg_value)) AS payload FROM invoice_messages
), documents AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS doc
    FROM payloads
), fields AS (
    SELECT *,
        {_json_number("doc", "invoice_no", "BIGINT", _JSON_INTEGER_TYPES)} AS invoice_no,
        {_json_text("doc", "country")} AS country,
        CASE WHEN regexp_full_match(
                doc->>'timestamp', '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
            THEN TRY_CAST(doc->>'timestamp' AS TIMESTAMP) END AS timestamp,
        {_json_text("doc", "type")} AS type,
        CASE WHEN json_type(doc->'items') = 'ARRAY' THEN list_transform(
            json_extract(doc, '$.items[*]'), lambda e: {{
                'sku': {_json_text("e", "SKU")},
                'title': {_json_text("e", "title")},
                'unit_price': {_json_number("e", "unit_price", "DECIMAL(18, 4)", _JSON_NUMERIC_TYPES)},
                'quantity': {_json_number("e", "quantity", "INTEGER", _JSON_INTEGER_TYPES)}
            }}) END AS items
    FROM documents
), inspected AS MATERIALIZED (
    SELECT *,
        CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
             WHEN doc IS NULL THEN 'not_json_object'
             WHEN timestamp IS NULL THEN 'bad_timestamp'
             WHEN items IS NULL THEN 'no_items'
             WHEN {_UNPRICED} THEN 'bad_item' END AS reason
    FROM fields
), invoices AS (
    SELECT *, {_MEASURES} FROM inspected WHERE reason IS NULL
)"""

# CTE: `invoices` (archived rows with a non-null timestamp and a computable cost).
WITH_ARCHIVED_INVOICES = f"""
WITH invoices AS (
    SELECT *, {_MEASURES}
    FROM (SELECT country, event_time AS timestamp, invoice_type AS type, items FROM invoice_archive)
    WHERE timestamp IS NOT NULL AND NOT {_UNPRICED}
)"""

# KPI aggregates over `invoices`, and the watermark up to which a stream finalizes windows.
ORDERS = "sum(is_order)::BIGINT"
VOLUME = "sum(total_cost)::DOUBLE AS total_sale_volume"
AVERAGE = "sum(total_cost)::DOUBLE / nullif(sum(is_order + is_return), 0) AS average_transaction_size"
RETURN_RATE = "sum(is_return) / nullif(sum(is_order + is_return), 0) AS rate_of_return"
TIME_KPIS = (
    f"window_start, window_end, {ORDERS} AS opm, {VOLUME}, {AVERAGE}, {RETURN_RATE}"
)
COUNTRY_KPIS = (
    f"window_start, window_end, country, {ORDERS} AS opm, {VOLUME}, {RETURN_RATE}"
)
WATERMARK = "(SELECT max(timestamp) - INTERVAL 1 MINUTE FROM invoices)"

# Decimal amount and transaction type of a sales line.
LINE_AMOUNT = "quantity::DECIMAL(20, 0) * unitprice"
LINE_TYPE = "CASE WHEN quantity < 0 THEN 'RETURN' ELSE 'ORDER' END"


def with_delivery_watermarks(table_name: str, minutes: int = 10) -> str:
    """Build a subquery that adds to each row the watermark set by earlier micro-batches."""
    batch_bucket = f"time_bucket(INTERVAL {minutes} MINUTE, broker_time)"
    return f"""(
    SELECT * FROM {table_name} JOIN (
        SELECT {batch_bucket} AS delivery, max(max(timestamp)) OVER (
            ORDER BY {batch_bucket} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 1 MINUTE AS watermark
        FROM {table_name} GROUP BY {batch_bucket}
    ) ON delivery = {batch_bucket})"""
