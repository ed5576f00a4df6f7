"""Return probability for purchased products.

The base odds come from the product's return rate, shrunk towards the global rate for low-volume
products. They are then scaled by the customer's ratio of observed returns to those expected for the
products they bought. Both factors are count-based, so training takes two aggregations.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from tillflow.functions.times import day_start
from tillflow.operators.ordered import running_min, scan_mixed_groups
from tillflow.operators.returns import HISTORY_KEY, movements
from tillflow.operators.skew import Lookup
from tillflow.workspace import materialize

# Prior strength per product and per customer, as pseudo-counts of returns at the baseline rate.
_PRODUCT_PRIOR = 1.0
_CUSTOMER_PRIOR = 3.0


def label_purchases(lines: DataFrame, horizon: timedelta) -> DataFrame:
    """Label each purchase: `returned` is 1 if the customer returned the product within `horizon`."""
    invoice_time = col("invoicedate")
    events = scan_mixed_groups(
        materialize(movements(lines).drop("units")),
        HISTORY_KEY,
        [invoice_time.desc(), desc("returned"), "invoiceno"],
        next_return=running_min(when(col("returned"), invoice_time)),
    )
    purchases = events.filter(~col("returned") & col("invoiceno").isNotNull())
    returned = (
        (col("next_return") <= invoice_time + horizon).eqNullSafe(True).cast("int")
    )
    return purchases.select(
        "invoiceno", *HISTORY_KEY, "invoicedate", returned.alias("returned")
    )


def score_purchases(
    lines: DataFrame,
    train_before: date,
    score_from: date,
    score_before: date,
    horizon: timedelta = timedelta(days=30),
) -> DataFrame:
    """Predict the return `risk` of each purchase in the scoring period, with its `returned` label."""
    if train_before + horizon > score_from:
        raise ValueError(
            "The outcomes of training purchases would reach into the scored period"
        )
    invoice_time = col("invoicedate")
    purchases = materialize(
        label_purchases(lines, horizon).filter(invoice_time < day_start(score_before))
    )
    training = purchases.filter(invoice_time < day_start(train_before))
    num_purchases, num_returns = training.agg(
        count("*"), count_if(col("returned") == 1)
    ).first()
    global_rate = (num_returns + 1) / (num_purchases + 2)

    product_rate = (F.sum("returned") + _PRODUCT_PRIOR) / (
        count("*") + _PRODUCT_PRIOR / global_rate
    )
    products = Lookup.of(training.groupBy("stockcode").agg(product_rate.alias("rate")))
    # Sum as decimal so scores do not depend on row order.
    expected_returns = F.sum(col("rate").cast("decimal(8,7)")).cast("double")
    customer_factor = (F.sum("returned") + _CUSTOMER_PRIOR) / (
        expected_returns + _CUSTOMER_PRIOR
    )
    customers = Lookup.of(
        products.join(training, "stockcode")
        .groupBy("customerid")
        .agg(customer_factor.alias("habit"))
    )

    scoring = purchases.filter(invoice_time >= day_start(score_from))
    scoring = customers.join(
        products.join(scoring, "stockcode", "left"), "customerid", "left"
    )
    base_rate = coalesce("rate", lit(global_rate))
    scaled_rate = base_rate * coalesce("habit", lit(1.0))
    return scoring.select(
        *purchases.columns, (scaled_rate / (scaled_rate + 1 - base_rate)).alias("risk")
    )
