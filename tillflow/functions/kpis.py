"""KPI formulas.

Every KPI derives from three additive totals: `orders`, `returns` and `volume`. Jobs aggregate,
store and roll up the totals and compute ratios last, so ratios are correct at every grain.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillflow.functions.general import safe_divide

TOTAL_COLUMNS = ("orders", "returns", "volume")


def aggregate_invoice_totals() -> list[Column]:
    """Return expressions that aggregate enriched invoices into the additive totals."""
    return [
        F.sum("is_order").alias("orders"),
        F.sum("is_return").alias("returns"),
        F.sum("total_cost").alias("volume"),
    ]


def roll_up_totals() -> list[Column]:
    """Return expressions that roll totals up to a coarser grain."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def opm() -> Column:
    """Return orders per minute, or orders per window for other window lengths."""
    return col("orders").alias("OPM")


def total_sale_volume() -> Column:
    """Return net sales: order value minus return value."""
    return col("volume").cast("double").alias("total_sale_volume")


def average_transaction_size() -> Column:
    """Return net sales per transaction (order or return), or null if there are none."""
    return safe_divide("volume", _transaction_count()).alias("average_transaction_size")


def rate_of_return() -> Column:
    """Compute returns / (orders + returns) by count, or null if both counts are 0."""
    return safe_divide("returns", _transaction_count()).alias("rate_of_return")


def _transaction_count() -> Column:
    return col("orders") + col("returns")
