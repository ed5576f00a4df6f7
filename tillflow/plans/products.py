"""Product reports built from the sales ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import products
from tillflow.plans.common import LINE_AMOUNT, money_as_double
from tillflow.sources.tables import retail_lines

PRODUCT_CATALOG_SQL = r"""
WITH cleaned AS (
    SELECT invoicedate, unitprice,
        nullif(upper(trim(regexp_replace(stockcode, '[ \t\r\n]+', ' ', 'g'), ' ')), '') AS sku,
        nullif(upper(trim(regexp_replace(description, '[ \t\r\n]+', ' ', 'g'), ' ')), '') AS name
    FROM retail_lines
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY sku, name) AS same_name,
        count(*) OVER (PARTITION BY sku, unitprice) AS same_price
    FROM cleaned WHERE sku IS NOT NULL
)
SELECT sku, count(*) AS line_count,
    first(name ORDER BY same_name DESC, name) FILTER (name IS NOT NULL) AS title,
    count(DISTINCT name) AS title_variants,
    (first(unitprice ORDER BY same_price DESC, unitprice) FILTER (unitprice > 0))::DOUBLE
        AS usual_price,
    min(invoicedate) AS first_seen, max(invoicedate) AS last_seen
FROM counted GROUP BY sku"""


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per product, with its stock code and title normalized."""
    return money_as_double(products.catalog(retail_lines(spark, data_dir)))


PRODUCT_PRICE_HISTORY_SQL = """
WITH days AS (
    SELECT stockcode, day, first(unitprice ORDER BY n DESC, unitprice DESC) AS price
    FROM (
        SELECT stockcode, invoicedate::DATE AS day, unitprice, count(*) AS n FROM retail_lines
        WHERE stockcode IS NOT NULL AND invoicedate IS NOT NULL AND quantity > 0 AND unitprice > 0
        GROUP BY ALL
    ) GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY stockcode ORDER BY day)
        - row_number() OVER (PARTITION BY stockcode, price ORDER BY day) AS run
    FROM days
)
SELECT stockcode, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY stockcode ORDER BY min(day)) AS valid_to,
    price::DOUBLE AS unit_price, count(*) AS selling_days
FROM runs GROUP BY stockcode, price, run"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity periods (SCD Type 2)."""
    return money_as_double(products.price_history(retail_lines(spark, data_dir)))


TOP_PRODUCTS_BY_COUNTRY_MONTH_SQL = f"""
SELECT month_start, country,
    row_number() OVER (PARTITION BY month_start, country ORDER BY amount DESC, stockcode)::INT
        AS sales_rank,
    stockcode, amount::DOUBLE AS net_sales, net_units
FROM (
    SELECT date_trunc('month', invoicedate)::DATE AS month_start, country, stockcode,
        sum({LINE_AMOUNT}) AS amount, sum(quantity)::BIGINT AS net_units
    FROM retail_lines
    WHERE stockcode IS NOT NULL AND invoicedate IS NOT NULL AND {LINE_AMOUNT} IS NOT NULL
    GROUP BY ALL
) QUALIFY sales_rank <= 10"""


def top_products_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net sales in each country and month."""
    return money_as_double(products.best_sellers(retail_lines(spark, data_dir)))


PRODUCT_RETURN_RATES_SQL = f"""
SELECT stockcode, count(DISTINCT invoiceno) FILTER (quantity >= 0) AS order_invoices,
    count(DISTINCT invoiceno) FILTER (quantity < 0) AS return_invoices,
    return_invoices / (order_invoices + return_invoices) AS rate_of_return,
    sum(greatest(quantity, 0))::BIGINT AS units_sold,
    -sum(least(quantity, 0))::BIGINT AS units_returned,
    coalesce(-sum({LINE_AMOUNT}) FILTER (quantity < 0), 0)::DOUBLE AS refund_amount,
    units_returned / nullif(units_sold, 0) AS unit_return_rate
FROM retail_lines
WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL AND {LINE_AMOUNT} IS NOT NULL
GROUP BY stockcode"""


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rates by invoices and units, and its refund amount."""
    return money_as_double(products.return_rates(retail_lines(spark, data_dir)))


PRODUCT_ABC_CLASSES_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER best AS sales_rank, sum(amount) OVER best AS cumulative,
        sum(amount) OVER () AS total
    FROM (
        SELECT stockcode, sum({LINE_AMOUNT}) AS amount FROM retail_lines
        WHERE stockcode IS NOT NULL GROUP BY ALL HAVING amount > 0
    ) WINDOW best AS (ORDER BY amount DESC, stockcode)
)
SELECT stockcode, amount::DOUBLE AS net_sales, sales_rank,
    cumulative::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN (cumulative - amount) * 100 < total * 80 THEN 'A'
         WHEN (cumulative - amount) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of net sales."""
    return money_as_double(products.abc_classes(retail_lines(spark, data_dir)))


PRICE_OUTLIER_LINES_SQL = """
SELECT invoiceno, stockcode, invoicedate, quantity, unitprice::DOUBLE AS unitprice,
    middle::DOUBLE AS median_price
FROM (
    SELECT *, unitprice::DECIMAL(30, 5) AS price,
        median(price) OVER (PARTITION BY stockcode, date_trunc('month', invoicedate)) AS middle
    FROM retail_lines WHERE stockcode IS NOT NULL AND invoicedate IS NOT NULL AND unitprice > 0
) WHERE price > middle * 5 OR price * 5 < middle"""


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines priced far from the product's monthly median, such as data entry errors."""
    return money_as_double(products.price_outliers(retail_lines(spark, data_dir)))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that appear on at least 1% of a month's lines, with approximate counts."""
    return products.heavy_hitter_products(retail_lines(spark, data_dir))


PRICE_ELASTICITY_SQL = """
SELECT stockcode, count(*) AS observations,
    round(regr_slope(ln(quantity), ln(unitprice)), 6) + 0 AS elasticity,
    round(regr_intercept(ln(quantity), ln(unitprice)), 6) + 0 AS intercept,
    round(regr_r2(ln(quantity), ln(unitprice)), 6) AS r_squared
FROM retail_lines WHERE stockcode IS NOT NULL AND quantity > 0 AND unitprice > 0
GROUP BY stockcode
HAVING count(*) >= 20 AND count(DISTINCT unitprice) > 1 AND count(DISTINCT quantity) > 1"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand with a log-log regression."""
    return products.price_elasticity(retail_lines(spark, data_dir))
