"""Windowed invoice aggregations for dashboards. Each row is written once, when its window closes.

Catalyst pushes filters below the watermark, so filtered-out rows no longer advance event time.
These streams therefore pass every invoice to the aggregation and filter only within or after
it.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    hll_sketch_estimate,
    lit,
    min_by,
    percentile_approx,
    posexplode_outer,
    session_window,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow import schemas
from tillflow.functions import kpis, measures, sketches
from tillflow.functions.times import MINUTE, TEN_MINUTES, format_interval
from tillflow.operators.invoices import parse_invoices, topic_invoices
from tillflow.operators.kpis import tumbling_window, window_totals
from tillflow.operators.ordered import top_per_group
from tillflow.streaming.kpi_streams import with_watermark
from tillflow.streaming.outputs import (
    Output,
    append_files,
    for_each_batch,
    get_large_state_settings,
    get_small_state_settings,
    with_startup_batch,
    write_batch,
)

TOP_PRODUCT_SCHEMA = (
    "interval_start timestamp, sales_rank int, sku string, net_sales decimal(38,4)"
)

# The percentile rank error is at most the order count divided by this value.
_PERCENTILE_ACCURACY = 2000


def start_view(view: DataFrame, output: Output) -> StreamingQuery:
    """Append a dashboard view's finalized windows to Parquet files."""
    conf = get_small_state_settings(view.sparkSession)
    # Merge sessions locally to avoid shuffling all of a country's invoices to a single task.
    conf["spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"] = True
    return append_files(with_startup_batch(view, output), output, tuning=conf)


def sliding_country_kpis(
    messages: DataFrame, length: timedelta = TEN_MINUTES, delay: timedelta = MINUTE
) -> DataFrame:
    """Compute per-country KPIs over windows of `length` that slide every minute.

    Invoices are pre-aggregated per minute, so only subtotals are replicated across windows.
    """
    minute_totals = window_totals(
        with_watermark(topic_invoices(messages), delay), "country"
    )
    sliding_window = window("window", format_interval(length), format_interval(MINUTE))
    totals = minute_totals.groupBy(sliding_window, "country").agg(
        *kpis.roll_up_totals()
    )
    return totals.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "country",
        "orders",
        kpis.total_sale_volume(),
        kpis.rate_of_return(),
    )


def interval_digest(
    messages: DataFrame, length: timedelta = TEN_MINUTES, delay: timedelta = MINUTE
) -> DataFrame:
    """Compute the totals and peak minute (earliest if tied) for each reporting interval."""
    minute_totals = window_totals(with_watermark(topic_invoices(messages), delay))
    minute_totals = minute_totals.withColumn("minute", col("window.start"))
    interval_stats = minute_totals.groupBy(
        window("window", format_interval(length))
    ).agg(
        F.count("*").alias("active_minutes"),
        *kpis.roll_up_totals(),
        F.max("orders").alias("peak_opm"),
        min_by("minute", struct(-col("orders"), "minute")).alias("peak_minute"),
    )
    return interval_stats.select(
        col("window.start").alias("interval_start"),
        "active_minutes",
        "orders",
        kpis.total_sale_volume(),
        "peak_opm",
        "peak_minute",
    )


def activity_sessions(
    messages: DataFrame,
    gap: timedelta = timedelta(minutes=5),
    delay: timedelta = MINUTE,
) -> DataFrame:
    """Sessionize invoices by country. A session ends after more than `gap` of inactivity."""
    invoices = with_watermark(topic_invoices(messages), delay)
    sessions = invoices.groupBy(
        "country", session_window("timestamp", format_interval(gap))
    ).agg(F.count("*").alias("invoices"), F.sum("total_cost").alias("volume"))
    return sessions.select(
        "country",
        col("session_window.start").alias("session_start"),
        col("session_window.end").alias("session_end"),
        "invoices",
        kpis.total_sale_volume(),
    )


def order_value_estimates(
    messages: DataFrame, length: timedelta = TEN_MINUTES, delay: timedelta = MINUTE
) -> DataFrame:
    """Compute the approximate median and 95th percentile of order value per interval."""
    invoices = with_watermark(topic_invoices(messages), delay)
    order_value = when(col("is_order") == 1, col("total_cost").cast("double"))
    interval_stats = invoices.groupBy(tumbling_window(length)).agg(
        F.sum("is_order").alias("orders"),
        percentile_approx(order_value, [0.5, 0.95], _PERCENTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    return interval_stats.filter(col("orders") > 0).select(
        col("window.start").alias("interval_start"),
        "orders",
        col("estimates")[0].alias("p50"),
        col("estimates")[1].alias("p95"),
    )


def distinct_product_estimates(
    messages: DataFrame, delay: timedelta = MINUTE
) -> DataFrame:
    """Compute the invoice count and approximate distinct product count per minute."""
    items = _explode_invoice_items(messages, delay)
    minute_stats = items.groupBy(tumbling_window()).agg(
        count_if(coalesce("position", lit(0)) == 0).alias("invoices"),
        sketches.distinct_sketch(col("item.SKU")).alias("products"),
    )
    return minute_stats.select(
        col("window.start").alias("window_start"),
        "invoices",
        hll_sketch_estimate("products").alias("distinct_skus"),
    )


def start_top_products(
    messages: DataFrame,
    output: Output,
    count: int = 5,
    length: timedelta = TEN_MINUTES,
    delay: timedelta = MINUTE,
) -> StreamingQuery:
    """Write the top `count` products by net sales for each interval.

    All products in an interval are emitted in the same micro-batch, so they can be ranked there.
    """
    amount = measures.signed_amount(
        col("item.quantity") * col("item.unit_price"), col("type")
    )
    sales = (
        _explode_invoice_items(messages, delay)
        .groupBy(tumbling_window(length), col("item.SKU").alias("sku"))
        .agg(F.sum(amount).alias("net_sales"))
        .select(col("window.start").alias("interval_start"), "sku", "net_sales")
    )

    def write_top_products(batch_df: DataFrame, batch_id: int) -> None:
        order_by = [desc("net_sales"), "sku"]
        products = batch_df.dropna(subset="sku")
        top_products = top_per_group(
            products, ["interval_start"], order_by, count, "sales_rank"
        )
        write_batch(top_products, output.path, batch_id)

    sales = with_startup_batch(sales, output)
    return for_each_batch(
        sales, output, write_top_products, tuning=get_large_state_settings()
    )


def _explode_invoice_items(messages: DataFrame, delay: timedelta) -> DataFrame:
    """Explode invoices into `position` and `item` rows. An empty basket yields one null item."""
    invoices = with_watermark(
        parse_invoices(messages, schemas.INVOICE_FOR_PRODUCTS), delay
    )
    return invoices.select(
        "timestamp", "type", posexplode_outer("items").alias("position", "item")
    )
