"""Audits of the invoice topic and of the sales ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import ledger_audits, topic_audits
from tillflow.operators.invoices import RECORD_ID
from tillflow.plans.common import (
    LINE_AMOUNT,
    LINE_TYPE,
    WITH_TOPIC_INVOICES,
    money_as_double,
    with_delivery_watermarks,
)
from tillflow.sources.tables import invoice_messages, read_parquet, retail_lines
from tillflow.workspace import generate_run_path

LATE_INVOICE_REPORT_SQL = f"""{WITH_TOPIC_INVOICES}
SELECT msg_partition, msg_offset, country, timestamp, watermark, total_cost::DOUBLE AS total_cost
FROM {with_delivery_watermarks("invoices")} WHERE window_end <= watermark"""


def late_invoice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the late invoices that the KPI streams drop, with their payloads, and list them."""
    path = generate_run_path(spark, "late_invoices")
    late_df = topic_audits.late_invoices(invoice_messages(spark, data_dir))
    late_df.write.parquet(path)
    saved_df = money_as_double(read_parquet(spark, path, late_df.schema))
    return saved_df.select(
        *RECORD_ID, "country", "timestamp", "watermark", "total_cost"
    )


WATERMARK_DELAY_LOSS_SQL = f"""{WITH_TOPIC_INVOICES}, marked AS (
    SELECT window_end, total_cost, max(timestamp) OVER (
        ORDER BY epoch_us(broker_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_mark
    FROM invoices
)
SELECT delay_minutes, count(window_end) AS lost_invoices,
    coalesce(sum(total_cost), 0)::DOUBLE AS lost_volume,
    count(window_end) / nullif((SELECT count(*) FROM invoices), 0) AS lost_share
FROM (SELECT unnest([0, 1, 2, 5, 10, 30, 60]) AS delay_minutes)
LEFT JOIN marked ON window_end <= high_mark - to_minutes(delay_minutes)
GROUP BY delay_minutes"""


def watermark_delay_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invoices and sales that could be dropped under each of seven watermark delays."""
    return money_as_double(
        topic_audits.watermark_delay_losses(invoice_messages(spark, data_dir))
    )


RESENT_MESSAGE_AUDIT_SQL = f"""{WITH_TOPIC_INVOICES}
SELECT first(msg_partition ORDER BY broker_time, msg_partition, msg_offset) AS msg_partition,
    first(msg_offset ORDER BY broker_time, msg_partition, msg_offset) AS msg_offset,
    count(*) AS copies, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
    (sum(total_cost) - min(total_cost))::DOUBLE AS excess_volume
FROM invoices GROUP BY msg_value HAVING copies > 1"""


def resent_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate invoice messages and how much they inflate sales."""
    return money_as_double(
        topic_audits.duplicate_invoices(invoice_messages(spark, data_dir))
    )


TOPIC_OFFSET_GAPS_SQL = """
SELECT msg_partition, lag(msg_offset) OVER offsets + 1 AS first_missing,
    msg_offset - 1 AS last_missing, lag(broker_time) OVER offsets AS time_before,
    broker_time AS time_after
FROM invoice_messages
WINDOW offsets AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY first_missing <= last_missing"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset ranges missing from the ingested topic."""
    return topic_audits.offset_gaps(invoice_messages(spark, data_dir, spread=False))


TOPIC_PARTITION_LOAD_SQL = """
SELECT msg_partition, count(*) AS records, count(*) / sum(count(*)) OVER () AS topic_share,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    count(DISTINCT msg_key) AS distinct_keys,
    decode(first(msg_key ORDER BY same_key DESC, msg_key)) AS busiest_key,
    nullif(max(same_key), 0) / count(*) AS busiest_key_share
FROM (
    SELECT *, count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS same_key
    FROM invoice_messages
) GROUP BY msg_partition"""


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's partition skew and the most frequent key in each partition."""
    return topic_audits.partition_load(invoice_messages(spark, data_dir, spread=False))


SIGNED_RETURN_AUDIT_SQL = f"""{WITH_TOPIC_INVOICES}
SELECT date_trunc('hour', timestamp) AS hour_start, country, count(*) AS return_count,
    count(*) FILTER (len(negative) > 0) AS signed_returns,
    sum(list_sum(list_transform(
        negative, lambda i: (-2 * i.quantity::BIGINT)::DECIMAL(20, 0) * i.unit_price
    )))::DOUBLE AS overstatement
FROM (SELECT *, list_filter(items, lambda i: i.quantity < 0) AS negative FROM invoices)
WHERE type = 'RETURN' GROUP BY hour_start, country HAVING signed_returns > 0"""


def signed_return_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much returns with negative quantities overstate hourly net sales."""
    return money_as_double(
        topic_audits.wrongly_signed_returns(invoice_messages(spark, data_dir))
    )


PAYLOAD_FIELD_DRIFT_SQL = f"""{WITH_TOPIC_INVOICES}, objects AS (
    SELECT msg_partition, msg_offset, broker_time, '' AS prefix, doc AS object FROM documents
    UNION ALL
    SELECT msg_partition, msg_offset, broker_time, 'items.',
        unnest(json_extract(doc, '$.items[*]'))
    FROM documents
), members AS (
    SELECT *, unnest(json_keys(object)) AS name, unnest(json_type(object, '$.*')) AS kind
    FROM objects WHERE json_type(object) = 'OBJECT'
)
SELECT prefix || name AS field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS value_kind,
    count(DISTINCT (msg_partition, msg_offset)) AS record_count,
    min(broker_time) AS first_seen, max(broker_time) AS last_seen,
    field_name IN {topic_audits.DECLARED_FIELDS} AS declared
FROM members GROUP BY field_name, value_kind"""


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that producers send, including those not in the schema."""
    return topic_audits.field_usage(invoice_messages(spark, data_dir))


RECONCILE_LINES_WITH_TOPIC_SQL = rf"""{WITH_TOPIC_INVOICES}, sent AS (
    SELECT doc->>'invoice_no' AS number, count(*) AS messages, coalesce(sum(list_sum(
        list_transform(items, lambda i: abs(i.quantity::DECIMAL(20, 0)) * i.unit_price))), 0)
        AS amount
    FROM invoices WHERE regexp_full_match((doc->'invoice_no')::VARCHAR, '".*|-?\d+') GROUP BY ALL
), booked AS (
    SELECT invoiceno AS number, count(*) AS lines,
        coalesce(sum(abs(quantity::DECIMAL(20, 0)) * unitprice), 0) AS amount
    FROM retail_lines WHERE invoiceno IS NOT NULL GROUP BY ALL
)
SELECT number AS invoice_no, coalesce(lines, 0) AS line_count,
    coalesce(messages, 0) AS message_count, booked.amount::DOUBLE AS ledger_amount,
    sent.amount::DOUBLE AS topic_amount,
    CASE WHEN messages IS NULL THEN 'ledger_only' WHEN lines IS NULL THEN 'topic_only'
         WHEN messages > 1 THEN 'sent_repeatedly'
         WHEN booked.amount <> sent.amount THEN 'amount_differs' ELSE 'matched' END AS status
FROM booked FULL JOIN sent USING (number)"""


def reconcile_lines_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the topic, flagging missing or resent invoices and amount mismatches."""
    lines = retail_lines(spark, data_dir)
    messages = invoice_messages(spark, data_dir)
    return money_as_double(ledger_audits.reconcile(lines, messages))


FEEDER_DISTORTION_AUDIT_SQL = f"""
SELECT invoiceno, order_headers, return_headers, amount::DOUBLE AS ledger_amount,
    (amount * (order_headers - return_headers))::DOUBLE AS reported_amount,
    (amount * (order_headers - return_headers - 1))::DOUBLE AS overstatement
FROM (
    SELECT invoiceno, coalesce(sum({LINE_AMOUNT}), 0) AS amount,
        count(DISTINCT (country, invoicedate)) FILTER ({LINE_TYPE} = 'ORDER') AS order_headers,
        count(DISTINCT (country, invoicedate)) FILTER (quantity < 0) AS return_headers
    FROM retail_lines WHERE invoiceno IS NOT NULL GROUP BY ALL
) WHERE overstatement <> 0"""


def feeder_distortion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invoices whose amounts the default message layout misstates, and by how much."""
    return money_as_double(
        ledger_audits.feeder_distortion(retail_lines(spark, data_dir))
    )


RETAIL_LINES_QUALITY_SQL = f"""
SELECT date_trunc('month', invoicedate)::DATE AS month_start, count(*) AS line_count,
    count(*) - count(DISTINCT retail_lines) AS repeated_lines,
    count(*) FILTER (invoiceno IS NULL OR country IS NULL OR invoicedate IS NULL) AS missing_header,
    count(*) FILTER (quantity IS NULL OR unitprice IS NULL) AS missing_amount,
    count(*) FILTER (coalesce(trim(stockcode, ' ') = '' OR trim(description, ' ') = '', true))
        AS missing_product,
    count(*) FILTER (quantity = 0) AS zero_quantity,
    count(*) FILTER (unitprice <= 0) AS nonpositive_price,
    count(*) FILTER (invoiceno IN (
        SELECT invoiceno FROM retail_lines GROUP BY invoiceno
        HAVING count(DISTINCT (country, invoicedate, {LINE_TYPE})) > 1
    )) AS split_invoice_lines
FROM retail_lines GROUP BY month_start"""


def retail_lines_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger's data quality issues by month."""
    return ledger_audits.monthly_quality(retail_lines(spark, data_dir))
