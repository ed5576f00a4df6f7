"""Windowed sales KPIs, global and per country.

For a batch of enriched invoices, every non-empty window is returned. For a watermarked stream,
the same functions keep three sums in state per open window and emit it once, when it closes.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, window

from tillflow.functions import kpis
from tillflow.functions.times import MINUTE, format_interval, period_start

_WINDOW = "window struct<start: timestamp, end: timestamp>"
TIME_KPI_SCHEMA = (
    f"{_WINDOW}, OPM long, total_sale_volume double, average_transaction_size double,"
    " rate_of_return double"
)
COUNTRY_KPI_SCHEMA = f"{_WINDOW}, country string, OPM long, total_sale_volume double, rate_of_return double"


def tumbling_window(length: timedelta = MINUTE) -> Column:
    """Return the tumbling window `[start, end)` containing an invoice's `timestamp`."""
    return window("timestamp", format_interval(length))


def window_totals(
    invoices: DataFrame, *keys: str, length: timedelta = MINUTE
) -> DataFrame:
    """Aggregate `orders`, `returns` and `volume` by `window` and `keys`."""
    return invoices.groupBy(tumbling_window(length), *keys).agg(
        *kpis.aggregate_invoice_totals()
    )


def period_totals(
    invoices: DataFrame, length: timedelta, *keys: Column | str
) -> DataFrame:
    """Aggregate totals for a batch of invoices by period `start` and `keys`."""
    start = period_start("timestamp", length).alias("start")
    return invoices.groupBy(start, *keys).agg(*kpis.aggregate_invoice_totals())


def as_time_kpis(totals: DataFrame) -> DataFrame:
    """Derive the four global KPIs from each row of window totals."""
    return totals.select(
        "window",
        kpis.opm(),
        kpis.total_sale_volume(),
        kpis.average_transaction_size(),
        kpis.rate_of_return(),
    )


def time_kpis(invoices: DataFrame, length: timedelta = MINUTE) -> DataFrame:
    """Compute orders, net sales, average transaction size and return rate per window."""
    return as_time_kpis(window_totals(invoices, length=length))


def country_kpis(invoices: DataFrame, length: timedelta = MINUTE) -> DataFrame:
    """Compute orders, net sales and return rate per window and country.

    Invoices with a null country form their own group.
    """
    return window_totals(invoices, "country", length=length).select(
        "window", "country", kpis.opm(), kpis.total_sale_volume(), kpis.rate_of_return()
    )


def flatten_window(df: DataFrame) -> DataFrame:
    """Flatten `window` to `window_start` and `window_end` and lowercase names for table storage."""
    return df.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *(col(name).alias(name.lower()) for name in df.columns if name != "window"),
    )
