"""Customer analytics on the sales ledger: RFM scores, cohort retention and active customers."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_diff,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    months_between,
    to_date,
    unix_date,
    when,
)

from tillflow.functions.general import all_not_null, safe_divide, sum_or_zero
from tillflow.functions.measures import line_amount
from tillflow.functions.sketches import distinct_sketch
from tillflow.functions.times import month_start
from tillflow.operators.ordered import quantile, value_positions
from tillflow.schemas import MONEY
from tillflow.workspace import materialize

_SCORE_LEVELS = 5


def customer_orders(lines: DataFrame) -> DataFrame:
    """Return the lines that have a customer ID, an invoice date and a positive quantity."""
    return lines.filter(
        all_not_null("customerid", "invoicedate") & (col("quantity") > 0)
    )


def recency_frequency_monetary(lines: DataFrame) -> DataFrame:
    """Compute each customer's days since last order, order count and net spend.

    Recency is relative to the latest date among lines with all required fields. Customers who
    have only returns are excluded.
    """
    complete_lines = lines.filter(
        all_not_null("customerid", "invoiceno", "invoicedate", "quantity", "unitprice")
    )
    invoices = complete_lines.groupBy("customerid", "invoiceno").agg(
        F.max(when(col("quantity") >= 0, col("invoicedate"))).alias("last_order"),
        F.max("invoicedate").alias("last_seen"),
        F.sum(line_amount()).alias("amount"),
    )
    customers = materialize(
        invoices.groupBy("customerid").agg(
            F.max("last_order").alias("last_order"),
            F.max("last_seen").alias("last_seen"),
            count("last_order").alias("frequency"),
            F.sum("amount").alias("monetary"),
        )
    )
    as_of_date = customers.agg(F.max(to_date("last_seen"))).first()[0]
    return customers.filter(all_not_null("last_order")).select(
        "customerid",
        date_diff(lit(as_of_date), "last_order").alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_scores(lines: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by quintile, based on the share of customers ranked lower.

    At least k/5 of customers rank strictly lower if and only if a value exceeds the k-th quintile
    boundary. Computing just the twelve exact boundaries therefore avoids ranking every customer.
    """
    customers = recency_frequency_monetary(lines)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    values = customers.select(
        *(metric.cast(MONEY).alias(name) for name, metric in metrics.items())
    )
    positions = value_positions(
        values.unpivot([], None, "score", "merit"), ["score"], "merit"
    )
    cutoffs = array(
        *(
            quantile("merit", Fraction(k, _SCORE_LEVELS))
            for k in range(1, _SCORE_LEVELS)
        )
    )
    quintiles = dict(positions.groupBy("score").agg(cutoffs).collect())

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > cutoff).cast("int")
                for cutoff in quintiles.get(name, [])
            ),
            lit(1),
        )

    return customers.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and gross sales for cohorts defined by first order month."""
    customer_months = (
        customer_orders(lines)
        .groupBy("customerid", month_start("invoicedate").alias("month"))
        .agg(F.sum(line_amount()).alias("sales"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customerid"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = customer_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"),
        sum_or_zero(col("sales")).alias("gross_sales"),
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        safe_divide("active_customers", cohort_size).alias("retention"),
        "gross_sales",
    )


def active_customers(lines: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct customers over the trailing `window_days`, per country and sale date.

    Builds one HyperLogLog sketch per country and day, then merges them over a rolling window.
    """
    daily_sketches = (
        customer_orders(lines)
        .groupBy(to_date("invoicedate").alias("sale_date"), "country")
        .agg(distinct_sketch(col("customerid")).alias("customers"))
    )
    country_window = Window.partitionBy("country").orderBy(unix_date("sale_date"))
    rolling_sketch = hll_union_agg("customers").over(
        country_window.rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.select(
        "sale_date",
        "country",
        hll_sketch_estimate(rolling_sketch).alias("active_customers"),
    )
