"""Match returns to purchases. The ledger has no key linking the two.

Both methods scan each customer-product history in time order, avoiding a many-to-many join of
returns and purchases. The history of a very large account is scanned in slices.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_diff,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillflow.functions.general import all_not_null
from tillflow.functions.measures import units
from tillflow.operators import ordered
from tillflow.operators.ordered import preceding_max, running_max, running_sum
from tillflow.operators.skew import Lookup, split_hot_groups
from tillflow.workspace import materialize

HISTORY_KEY = ("customerid", "stockcode")
_MOVEMENT_ORDER = ("invoicedate", "returned", "invoiceno")


def movements(lines: DataFrame) -> DataFrame:
    """Sum the `units` purchased or `returned` per customer, product and invoice."""
    valid_lines = lines.filter(
        all_not_null(*HISTORY_KEY, "invoicedate") & (col("quantity") != 0)
    )
    return (
        valid_lines.withColumn("returned", col("quantity") < 0)
        .groupBy(*HISTORY_KEY, *_MOVEMENT_ORDER)
        .agg(F.sum(units(col("quantity"))).alias("units"))
    )


def _histories_with_returns(lines: DataFrame) -> DataFrame:
    """Select movements with an invoice number for customer-product pairs that have a return."""
    lines = lines.filter(all_not_null("invoiceno"))
    return_keys = Lookup.of(
        lines.filter(col("quantity") < 0).select(*HISTORY_KEY).distinct()
    )
    return materialize(movements(return_keys.join(lines, HISTORY_KEY, "semi")))


def match_to_latest_purchase(lines: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of the product at that time, if any."""
    purchase = when(~col("returned"), struct("invoicedate", "invoiceno", "units"))
    matched = ordered.scan_mixed_groups(
        _histories_with_returns(lines),
        HISTORY_KEY,
        _MOVEMENT_ORDER,
        latest=running_max(purchase),
    )
    return matched.filter("returned").select(
        *HISTORY_KEY,
        col("invoiceno").alias("return_invoice"),
        col("invoicedate").alias("return_time"),
        col("units").alias("returned_units"),
        col("latest.invoiceno").alias("order_invoice"),
        col("latest.invoicedate").alias("order_time"),
        col("latest.units").alias("ordered_units"),
        date_diff("invoicedate", "latest.invoicedate").alias("days_to_return"),
    )


def allocate_returns_fifo(lines: DataFrame) -> DataFrame:
    """Allocate returned units to earlier purchases in FIFO order.

    Units that match no earlier purchase get a row with null purchase columns.

    Purchased units are indexed from 0 within each history, so each purchase and the matched part
    of each return is a span of indexes. Allocations are the overlaps of purchase and return spans.
    """
    regular, hot = split_hot_groups(_histories_with_returns(lines), HISTORY_KEY)
    scan_small = ordered.scan_small_groups
    scan_large = ordered.scan_large_groups
    result = _find_span_overlaps(_with_unit_spans(regular, scan_small), scan_small)
    if hot is None:
        return result
    return result.unionByName(
        _find_span_overlaps(_with_unit_spans(hot, scan_large), scan_large)
    )


def _with_unit_spans(histories: DataFrame, scan: Callable[..., DataFrame]) -> DataFrame:
    """Add each movement's span of unit indexes as the half-open interval [`start`, `end`)."""
    is_return = col("returned")
    unit_count = col("units")
    totals = scan(
        histories,
        HISTORY_KEY,
        _MOVEMENT_ORDER,
        bought=running_sum(when(is_return, 0).otherwise(unit_count)),
        sent_back=running_sum(when(is_return, unit_count).otherwise(0)),
    )
    # The unmatched units so far equal the peak excess of cumulative returns over purchases.
    excess = col("sent_back") - col("bought")
    shortfalls = scan(
        totals, HISTORY_KEY, _MOVEMENT_ORDER, uncovered=preceding_max(excess)
    )
    uncapped_end = col("sent_back") - greatest("uncovered", lit(0))
    return shortfalls.select(
        *histories.columns,
        (when(is_return, uncapped_end).otherwise(col("bought")) - unit_count).alias(
            "start"
        ),
        when(is_return, least(uncapped_end, "bought"))
        .otherwise(col("bought"))
        .alias("end"),
    )


def _find_span_overlaps(spans: DataFrame, scan: Callable[..., DataFrame]) -> DataFrame:
    """Build allocation rows from overlapping spans, plus rows for unmatched returned units.

    Every overlap begins at the start of a span, within the latest purchase and return spans.
    """
    is_return = col("returned")
    start = col("start")
    span_length = col("end") - start
    span = struct("start", "end", "invoiceno", "invoicedate")
    latest_spans = scan(
        spans,
        HISTORY_KEY,
        ["start", "returned", "invoicedate", "invoiceno"],
        purchase=running_max(when(~is_return, span)),
        refund=running_max(when(is_return, span)),
    )

    def build_allocation(
        refund: Column, purchase: Column, unit_count: Column
    ) -> Column:
        return struct(
            refund["invoiceno"].alias("return_invoice"),
            refund["invoicedate"].alias("return_time"),
            purchase["invoiceno"].alias("order_invoice"),
            purchase["invoicedate"].alias("order_time"),
            unit_count.alias("units"),
        )

    refund = col("refund")
    purchase = col("purchase")
    overlap = least(purchase["end"], refund["end"]) - start
    matched = build_allocation(
        refund, purchase, when((span_length > 0) & refund.isNotNull(), overlap)
    )
    unmatched = build_allocation(
        span, when(lit(False), span), col("units") - span_length
    )
    allocations = latest_spans.select(*HISTORY_KEY, inline(array(matched, unmatched)))
    return allocations.filter(col("units") > 0)
