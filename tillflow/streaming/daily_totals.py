"""Streaming daily totals per country, updated regardless of how late an invoice arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions import kpis
from tillflow.operators.invoices import topic_invoices
from tillflow.sources.dated_table import DatedTable
from tillflow.streaming.outputs import Output, for_each_batch, get_small_state_settings
from tillflow.workspace import materialize

_KEY_COLUMNS = ("sale_date", "country")
_SCHEMA = (
    "sale_date date, country string, orders long, total_sale_volume double,"
    " rate_of_return double, last_invoice_time timestamp"
)


def get_daily_totals_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the table that `start_daily_totals` maintains at `path`."""
    return DatedTable(spark, path, _SCHEMA, date_column="sale_date")


def start_daily_totals(messages: DataFrame, output: Output) -> StreamingQuery:
    """Upsert the changed totals by date and country after each micro-batch.

    The stream has no watermark, so its state grows by one row per country per day. It emits totals
    rather than increments, so reapplying a batch is idempotent.
    """
    totals = (
        topic_invoices(messages)
        .groupBy(to_date("timestamp").alias("sale_date"), "country")
        .agg(
            *kpis.aggregate_invoice_totals(),
            F.max("timestamp").alias("last_invoice_time")
        )
    )
    kpi_df = totals.select(
        *_KEY_COLUMNS,
        "orders",
        kpis.total_sale_volume(),
        kpis.rate_of_return(),
        "last_invoice_time"
    )

    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        get_daily_totals_table(batch_df.sparkSession, output.path).upsert(
            materialize(batch_df), _KEY_COLUMNS
        )

    return for_each_batch(
        kpi_df,
        output,
        upsert,
        "update",
        get_small_state_settings(messages.sparkSession),
    )
