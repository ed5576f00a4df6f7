"""Streaming jobs that ingest, validate and monitor the invoice topic until all input is read."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.functions import payloads
from tillflow.operators.invoices import RECORD_ID
from tillflow.plans.common import (
    ORDERS,
    RETURN_RATE,
    VOLUME,
    WATERMARK,
    WITH_TOPIC_INVOICES,
    money_as_double,
    run_stream_to_completion,
)
from tillflow.sources import tables
from tillflow.sources.tables import read_parquet
from tillflow.streaming import (
    daily_totals,
    dashboards,
    landing,
    quick_returns,
    return_streaks,
)
from tillflow.streaming.outputs import Output
from tillflow.streaming.replay import NO_DELAY, Replay
from tillflow.workspace import generate_run_path

_WITH_ENTRIES = f"""{WITH_TOPIC_INVOICES}, entries AS (
    SELECT msg_partition, msg_offset, generate_subscripts(items, 1)::INT AS item_no, invoice_no,
        country, timestamp, type, unnest(items, recursive := true)
    FROM invoices
)"""
_INTERVAL_START = "time_bucket(INTERVAL 10 MINUTE, timestamp)"
_INTERVAL_CLOSED = f"{_INTERVAL_START} + INTERVAL 10 MINUTE <= {WATERMARK}"


def _run_view(
    spark: SparkSession, data_dir: str, view_of: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    output = Output.under(
        generate_run_path(spark, view_of.__name__), "rows", every=None
    )
    view_df = view_of(tables.read_invoice_message_stream(spark, data_dir))
    dashboards.start_view(view_df, output).awaitTermination()
    return read_parquet(spark, output.path, view_df.schema.toDDL())


QUARANTINE_BAD_MESSAGES_SQL = f"""{WITH_TOPIC_INVOICES}
SELECT msg_partition, msg_offset, reason, payload FROM inspected WHERE reason IS NOT NULL"""


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stream, quarantine invalid messages, and return the quarantined records."""
    output = run_stream_to_completion(
        spark, data_dir, "validated", landing.start_validation
    )
    payload = payloads.decode(col("msg_value")).alias("payload")
    return landing.read_rejected(spark, output.path).select(
        *RECORD_ID, "reason", payload
    )


LAND_INVOICE_ITEMS_STREAM_SQL = (
    f"{_WITH_ENTRIES} SELECT * REPLACE (unit_price::DOUBLE AS unit_price) FROM entries"
)


def land_invoice_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode streamed invoices into a line item table partitioned by day, and return its rows."""
    output = run_stream_to_completion(
        spark, data_dir, "item_lines", landing.start_item_landing
    )
    return money_as_double(
        read_parquet(spark, output.path, landing.ITEM_LINE_SCHEMA).drop("day")
    )


PRICE_CHECK_STREAM_SQL = f"""{_WITH_ENTRIES}, prices AS (
    SELECT stockcode, first(unitprice ORDER BY invoicedate DESC, unitprice)::DECIMAL(38, 4) AS price
    FROM retail_lines WHERE invoicedate IS NOT NULL AND quantity > 0 AND unitprice > 0 GROUP BY ALL
)
SELECT msg_partition, msg_offset, item_no, sku, entries.unit_price::DOUBLE AS unit_price,
    price::DOUBLE AS ledger_price,
    CASE WHEN price IS NULL THEN 'unknown_sku'
         WHEN entries.unit_price::DECIMAL(38, 4) * 2 < price THEN 'too_low'
         WHEN entries.unit_price > price * 2 THEN 'too_high' END AS finding
FROM entries LEFT JOIN prices ON sku = stockcode
WHERE finding IS NOT NULL"""


def price_check_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed items with an unknown SKU or a price far from the latest ledger price."""
    ledger_df = tables.retail_lines(spark, data_dir)
    output = run_stream_to_completion(
        spark,
        data_dir,
        "price_findings",
        lambda messages_df, output: landing.start_price_check(
            messages_df, ledger_df, output
        ),
    )
    return money_as_double(
        read_parquet(spark, output.path, landing.PRICE_FINDING_SCHEMA)
    )


SLIDING_KPI_STREAM_SQL = f"""{WITH_TOPIC_INVOICES}
SELECT opens AS window_start, opens + INTERVAL 10 MINUTE AS window_end, country,
    {ORDERS} AS orders, {VOLUME}, {RETURN_RATE}
FROM (SELECT *, window_start - to_minutes(unnest(range(10))) AS opens FROM invoices)
WHERE opens + INTERVAL 10 MINUTE <= {WATERMARK} GROUP BY opens, country"""


def sliding_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-country KPIs over a ten-minute window that slides every minute."""
    return _run_view(spark, data_dir, dashboards.sliding_country_kpis)


TEN_MINUTE_DIGEST_STREAM_SQL = f"""{WITH_TOPIC_INVOICES}
SELECT interval_start, count(*) AS active_minutes, sum(opm)::BIGINT AS orders,
    sum(volume)::DOUBLE AS total_sale_volume, max(opm) AS peak_opm,
    first(window_start ORDER BY opm DESC, window_start) AS peak_minute
FROM (
    SELECT {_INTERVAL_START} AS interval_start, window_start, {ORDERS} AS opm,
        sum(total_cost) AS volume
    FROM invoices WHERE {_INTERVAL_CLOSED} GROUP BY ALL
) GROUP BY ALL"""


def ten_minute_digest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ten-minute reporting interval, including its peak minute."""
    return _run_view(spark, data_dir, dashboards.interval_digest)


COUNTRY_ACTIVITY_SESSIONS_STREAM_SQL = f"""{WITH_TOPIC_INVOICES}, breaks AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY country ORDER BY timestamp)
        + INTERVAL 5 MINUTE AS after_silence
    FROM invoices
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY country ORDER BY timestamp)
        AS session_no
    FROM breaks
)
SELECT country, min(timestamp) AS session_start, max(timestamp) + INTERVAL 5 MINUTE AS session_end,
    count(*) AS invoices, {VOLUME}
FROM numbered GROUP BY country, session_no
HAVING session_end <= date_trunc('millisecond', {WATERMARK})"""


def country_activity_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's closed session windows, which reveal gaps in its feed."""
    return _run_view(spark, data_dir, dashboards.activity_sessions)


def approx_order_value_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 95th percentile of order value per ten-minute interval."""
    return _run_view(spark, data_dir, dashboards.order_value_estimates)


def approx_distinct_products_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products traded per minute."""
    return _run_view(spark, data_dir, dashboards.distinct_product_estimates)


TOP_PRODUCTS_STREAM_SQL = f"""{_WITH_ENTRIES}, sales AS (
    SELECT {_INTERVAL_START} AS interval_start, sku, sum(
        CASE WHEN type = 'ORDER' THEN 1 ELSE -1 END * (quantity::DECIMAL(20, 0) * unit_price)
    ) AS amount
    FROM entries WHERE sku IS NOT NULL AND {_INTERVAL_CLOSED} GROUP BY ALL
)
SELECT interval_start,
    row_number() OVER (PARTITION BY interval_start ORDER BY amount DESC, sku)::INT AS sales_rank,
    sku, amount::DOUBLE AS net_sales
FROM sales QUALIFY sales_rank <= 5"""


def top_products_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by net sales in each ten-minute interval."""
    output = run_stream_to_completion(
        spark, data_dir, "top_products", dashboards.start_top_products
    )
    top_products_df = read_parquet(spark, output.path, dashboards.TOP_PRODUCT_SCHEMA)
    return money_as_double(top_products_df.drop("batch"))


COUNTRY_TOTALS_UPSERT_STREAM_SQL = f"""{WITH_TOPIC_INVOICES}
SELECT timestamp::DATE AS sale_date, country, {ORDERS} AS orders, {VOLUME}, {RETURN_RATE},
    max(timestamp) AS last_invoice_time
FROM invoices GROUP BY ALL"""


def country_totals_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in three batches, upsert daily country KPIs, and return the table."""
    run_dir = generate_run_path(spark, "daily_totals")
    output = Output.under(run_dir, "table", NO_DELAY)
    messages_df = tables.invoice_messages(spark, data_dir, spread=False)
    replay = Replay.in_equal_spans(messages_df, 3, run_dir)
    replay.run(lambda stream_df: [daily_totals.start_daily_totals(stream_df, output)])
    return daily_totals.get_daily_totals_table(spark, output.path).read()


QUICK_RETURN_MATCH_STREAM_SQL = f"""{_WITH_ENTRIES}
SELECT r.msg_partition, r.msg_offset, r.item_no, r.sku, r.timestamp AS return_time,
    max(o.timestamp) AS order_time
FROM entries r LEFT JOIN entries o
    ON o.type = 'ORDER' AND o.country = r.country AND o.sku = r.sku
    AND o.unit_price = r.unit_price AND abs(o.quantity::BIGINT) = abs(r.quantity::BIGINT)
    AND o.timestamp BETWEEN r.timestamp - INTERVAL 30 MINUTE AND r.timestamp
WHERE r.type = 'RETURN' GROUP BY ALL"""


def quick_return_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each returned item's latest matching order time in the prior 30 minutes, if any."""
    output = run_stream_to_completion(
        spark, data_dir, "quick_returns", quick_returns.start_quick_returns
    )
    return quick_returns.read_quick_returns(spark, output)


RETURN_STREAK_STREAM_SQL = f"""{WITH_TOPIC_INVOICES}, numbered AS (
    SELECT *, sum(is_order) OVER (
        PARTITION BY country ORDER BY timestamp, msg_partition, msg_offset) AS orders_so_far
    FROM invoices
), streaks AS (
    SELECT country, list_sort(list(struct_pack(timestamp, msg_partition, msg_offset))) AS returns
    FROM numbered WHERE type = 'RETURN' GROUP BY country, orders_so_far
)
SELECT returns[1].msg_partition AS msg_partition, returns[1].msg_offset AS msg_offset, country,
    returns[1].timestamp AS streak_start, returns[3].timestamp AS alert_time,
    returns[-1].timestamp AS streak_end, len(returns) AS return_count
FROM streaks WHERE len(returns) >= 3"""


def return_streak_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect streaks of three or more returns per country with no order between them."""
    output = run_stream_to_completion(
        spark, data_dir, "return_streaks", return_streaks.start_return_streaks
    )
    return return_streaks.read_return_streaks(spark, output)
