"""Customer and returns reports built from the sales ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import customers, returns
from tillflow.plans.common import LINE_AMOUNT, money_as_double
from tillflow.sources.tables import retail_lines

CUSTOMER_RFM_SQL = f"""
WITH used AS (
    SELECT * FROM retail_lines
    WHERE customerid IS NOT NULL AND invoiceno IS NOT NULL AND invoicedate IS NOT NULL
        AND {LINE_AMOUNT} IS NOT NULL
), customers AS (
    SELECT customerid,
        (SELECT max(invoicedate) FROM used)::DATE
            - (max(invoicedate) FILTER (quantity >= 0))::DATE AS days,
        count(DISTINCT invoiceno) FILTER (quantity >= 0) AS frequency, sum({LINE_AMOUNT}) AS amount
    FROM used GROUP BY customerid HAVING frequency > 0
)
SELECT customerid, days::INT AS recency_days, frequency, amount::DOUBLE AS monetary,
    (1 + 5 * (rank() OVER (ORDER BY days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS m_score
FROM customers"""


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return money_as_double(customers.rfm_scores(retail_lines(spark, data_dir)))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH orders AS (
    SELECT *,
        date_trunc('month', min(invoicedate) OVER (PARTITION BY customerid))::DATE AS cohort_month
    FROM retail_lines WHERE customerid IS NOT NULL AND invoicedate IS NOT NULL AND quantity > 0
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customerid) AS cohort_size FROM orders GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, invoicedate)::INT AS months_since,
    count(DISTINCT customerid) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention,
    coalesce(sum({LINE_AMOUNT}), 0)::DOUBLE AS gross_sales
FROM orders JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and gross sales for customer cohorts by first-order month."""
    return money_as_double(customers.cohort_retention(retail_lines(spark, data_dir)))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rolling 28-day active customer count for each day and country."""
    return customers.active_customers(retail_lines(spark, data_dir))


_WITH_MOVEMENTS = """
WITH movements AS (
    SELECT customerid, stockcode, invoiceno, invoicedate, quantity < 0 AS returned,
        abs(sum(quantity))::BIGINT AS units
    FROM retail_lines
    WHERE customerid IS NOT NULL AND stockcode IS NOT NULL AND invoiceno IS NOT NULL
        AND invoicedate IS NOT NULL AND quantity <> 0
    GROUP BY ALL
)"""
RETURNS_MATCHED_TO_ORDERS_SQL = f"""{_WITH_MOVEMENTS}
SELECT r.customerid, r.stockcode, r.invoiceno AS return_invoice, r.invoicedate AS return_time,
    r.units AS returned_units, p.invoiceno AS order_invoice, p.invoicedate AS order_time,
    p.units AS ordered_units, (r.invoicedate::DATE - p.invoicedate::DATE)::INT AS days_to_return
FROM movements r LEFT JOIN movements p ON NOT p.returned AND p.customerid = r.customerid
    AND p.stockcode = r.stockcode AND p.invoicedate <= r.invoicedate
WHERE r.returned
QUALIFY row_number() OVER (
    PARTITION BY r.customerid, r.stockcode, r.invoiceno, r.invoicedate
    ORDER BY p.invoicedate DESC, p.invoiceno DESC) = 1"""


def returns_matched_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest prior purchase of the product (as-of join)."""
    return returns.match_to_latest_purchase(retail_lines(spark, data_dir))


RETURNS_FIFO_ALLOCATION_SQL = f"""{_WITH_MOVEMENTS}, totals AS (
    SELECT *, row_number() OVER history AS step,
        sum(CASE WHEN returned THEN 0 ELSE units END) OVER history AS bought,
        sum(CASE WHEN returned THEN units ELSE 0 END) OVER history AS sent_back
    FROM movements
    WINDOW history AS (PARTITION BY customerid, stockcode ORDER BY invoicedate, returned, invoiceno)
), covered AS (
    SELECT *, sent_back - greatest(0, max(sent_back - bought) OVER history) AS taken
    FROM totals WINDOW history AS (PARTITION BY customerid, stockcode ORDER BY step)
), spans AS (
    SELECT *, lag(taken, 1, 0) OVER (PARTITION BY customerid, stockcode ORDER BY step)
        AS taken_before
    FROM covered
)
SELECT * FROM (
    SELECT customerid, stockcode, r.invoiceno AS return_invoice, r.invoicedate AS return_time,
        p.invoiceno AS order_invoice, p.invoicedate AS order_time,
        (least(r.taken, p.bought) - greatest(r.taken_before, p.bought - p.units))::BIGINT AS units
    FROM spans r JOIN spans p USING (customerid, stockcode) WHERE r.returned AND NOT p.returned
    UNION ALL
    SELECT customerid, stockcode, invoiceno, invoicedate, NULL, NULL,
        (units - taken + taken_before)::BIGINT
    FROM spans WHERE returned
) WHERE units > 0"""


def returns_fifo_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate returned units to each customer's open purchases in FIFO order."""
    return returns.allocate_returns_fifo(retail_lines(spark, data_dir))
