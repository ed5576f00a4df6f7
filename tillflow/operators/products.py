"""Product analytics on the sales ledger: catalog, prices, best sellers and returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    inline,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    struct,
    to_date,
    when,
)

from tillflow.functions.general import all_not_null, safe_divide, sum_or_zero
from tillflow.functions.measures import line_amount, units
from tillflow.functions.text import normalize_text
from tillflow.functions.times import month_start
from tillflow.operators import ordered
from tillflow.operators.skew import Lookup

# Cumulative net sales thresholds for classes A and B, in percent.
_CLASS_A_PERCENT = 80
_CLASS_B_PERCENT = 95


def catalog(lines: DataFrame) -> DataFrame:
    """Return one record per normalized stock code, with its most frequent title and price.

    Lines are aggregated first, so text normalization runs once per distinct raw variant.
    """
    seen_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    variants = lines.groupBy("stockcode", "description", "unitprice").agg(
        count("*").alias("lines"),
        F.min("invoicedate").alias("first_seen"),
        F.max("invoicedate").alias("last_seen"),
    )
    cleaned = variants.withColumns(
        {
            "sku": normalize_text(col("stockcode")),
            "title": normalize_text(col("description")),
            "price": when(col("unitprice") > 0, col("unitprice")),
        }
    )
    counts = cleaned.groupingSets(
        [["sku", "title"], ["sku", "price"]], "sku", "title", "price"
    ).agg(
        F.sum("lines").alias("lines"),
        *seen_aggs,
        (grouping("title") == 0).alias("on_title"),
    )

    def most_frequent(name: str) -> Column:
        return min_by(name, when(col(name).isNotNull(), struct(-col("lines"), name)))

    # Checking `sku` inside the aggregate stops Catalyst from pushing the null filter, and with it
    # the normalization, down to the scan.
    products = counts.groupBy("sku").agg(
        F.sum(when(col("on_title") & all_not_null("sku"), col("lines"))).alias(
            "line_count"
        ),
        most_frequent("title").alias("title"),
        count("title").alias("title_variants"),
        most_frequent("price").alias("usual_price"),
        *seen_aggs,
    )
    return products.filter(all_not_null("line_count"))


def _dated_sales(lines: DataFrame) -> DataFrame:
    is_sale = (col("quantity") > 0) & (col("unitprice") > 0)
    return lines.filter(all_not_null("stockcode", "invoicedate") & is_sale)


def latest_prices(lines: DataFrame) -> DataFrame:
    """Return each product's latest selling price as `ledger_price`, taking the lowest on ties."""
    by_price = _dated_sales(lines).groupBy("stockcode", "unitprice")
    last_sales = by_price.agg(F.max("invoicedate").alias("time"))
    latest_price = max_by("unitprice", struct("time", -col("unitprice")))
    return last_sales.groupBy("stockcode").agg(latest_price.alias("ledger_price"))


def price_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with one row per product and period of constant price.

    The daily price is the day's most frequent price, taking the highest on ties. The windows run
    over one row per product and selling day.
    """
    daily_prices = (
        _dated_sales(lines)
        .groupBy("stockcode", to_date("invoicedate").alias("valid_from"), "unitprice")
        .count()
        .groupBy("stockcode", "valid_from")
        .agg(max_by("unitprice", struct("count", "unitprice")).alias("unit_price"))
    )
    window = Window.partitionBy("stockcode").orderBy("valid_from")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = daily_prices.withColumns(
        {
            "unchanged": lag("unit_price").over(window).eqNullSafe(col("unit_price")),
            "days_before": row_number().over(window) - 1,
            "days": count("*").over(full_window),
        }
    ).filter(~col("unchanged"))
    days_to_end = coalesce(lead("days_before").over(window), "days")
    return changes.select(
        "stockcode",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
        "unit_price",
        (days_to_end - col("days_before")).alias("selling_days"),
    )


def best_sellers(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` products by net sales for each month and country."""
    sales = (
        lines.filter(all_not_null("stockcode", "quantity", "unitprice", "invoicedate"))
        .groupBy(
            month_start("invoicedate").alias("month_start"), "country", "stockcode"
        )
        .agg(
            F.sum(line_amount()).alias("net_sales"),
            F.sum("quantity").alias("net_units"),
        )
    )
    keys = ["month_start", "country"]
    order = [desc("net_sales"), "stockcode"]
    top_products = ordered.top_per_group(sales, keys, order, limit, "sales_rank")
    return top_products.select(
        *keys, "sales_rank", "stockcode", "net_sales", "net_units"
    )


def return_rates(lines: DataFrame) -> DataFrame:
    """Compute each product's return rates by invoices and units, and its refund amount."""
    is_return = col("returned")
    unit_count = units(col("quantity"))
    invoice_totals = (
        lines.filter(all_not_null("invoiceno", "stockcode", "quantity", "unitprice"))
        .withColumn("returned", col("quantity") < 0)
        .groupBy("stockcode", "invoiceno", "returned")
        .agg(
            F.sum(unit_count).alias("units"),
            F.sum(when(is_return, -line_amount())).alias("refund"),
        )
    )
    products = invoice_totals.groupBy("stockcode").agg(
        count_if(~is_return).alias("order_invoices"),
        count_if(is_return).alias("return_invoices"),
        safe_divide(count_if(is_return), count("*")).alias("rate_of_return"),
        sum_or_zero(when(~is_return, col("units"))).alias("units_sold"),
        sum_or_zero(when(is_return, col("units"))).alias("units_returned"),
        sum_or_zero(col("refund")).alias("refund_amount"),
    )
    return products.withColumn(
        "unit_return_rate", safe_divide("units_returned", "units_sold")
    )


def abc_classes(lines: DataFrame) -> DataFrame:
    """Rank products with positive net sales, highest first, and assign ABC classes.

    A product's class depends on the cumulative sales share of the products ranked above it.
    """
    products = (
        lines.filter(all_not_null("stockcode", "quantity", "unitprice"))
        .groupBy("stockcode")
        .agg(F.sum(line_amount()).alias("net_sales"))
        .filter(col("net_sales") > 0)
    )
    order = [desc("net_sales"), "stockcode"]
    ranked = ordered.scan_large_groups(
        products,
        by=[],
        order=order,
        sales_rank=ordered.running_sum(lit(1)),
        cumulative=ordered.running_sum("net_sales"),
        total=ordered.group_sum("net_sales"),
    )
    preceding_sales_x100 = (col("cumulative") - col("net_sales")) * 100
    total = col("total")
    abc_class = (
        when(preceding_sales_x100 < total * _CLASS_A_PERCENT, "A")
        .when(preceding_sales_x100 < total * _CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "stockcode",
        "net_sales",
        "sales_rank",
        safe_divide("cumulative", "total").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def price_outliers(lines: DataFrame, factor: int = 5) -> DataFrame:
    """Return lines priced more than `factor` times above or below the product's monthly median."""
    price = col("unitprice")
    priced = lines.filter(all_not_null("stockcode", "invoicedate") & (price > 0))
    priced = priced.withColumn("month", month_start("invoicedate"))
    keys = ["stockcode", "month"]
    medians = (
        ordered.value_positions(priced, keys, "unitprice")
        .groupBy(*keys)
        .agg(
            ordered.median("unitprice").alias("median_price"),
            F.min(price).alias("lowest"),
            F.max(price).alias("highest"),
        )
    )

    def is_outlier(name: str) -> Column:
        median = col("median_price")
        return (col(name) > median * factor) | (col(name) * factor < median)

    # Join only the few groups that contain an outlier back to the lines.
    outlier_groups = medians.filter(is_outlier("lowest") | is_outlier("highest"))
    joined = Lookup.of(outlier_groups.select(*keys, "median_price")).join(priced, keys)
    return joined.filter(is_outlier("unitprice")).select(
        "invoiceno", "stockcode", "invoicedate", "quantity", "unitprice", "median_price"
    )


def heavy_hitter_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return products that make up at least `min_share` of a month's lines, with estimated counts.

    Each task shuffles one frequent-items sketch per month, regardless of product cardinality. The
    threshold is 25% below `min_share`, a margin larger than the sketch's error, so no heavy hitter
    is missed but a few products just below `min_share` may be included.
    """
    threshold = 0.75 * min_share
    # The sketch overcounts by at most 3.5 / max_tracked of a month's lines.
    k = lit(int(2 / min_share))
    max_tracked = lit(int(25 / min_share))
    most_frequent = call_function("approx_top_k", col("stockcode"), k, max_tracked)
    monthly_top_k = (
        lines.filter(all_not_null("stockcode", "invoicedate"))
        .groupBy(month_start("invoicedate").alias("month_start"))
        .agg(count("*").alias("month_lines"), most_frequent.alias("products"))
    )
    estimates = monthly_top_k.select(
        "month_start",
        "month_lines",
        inline("products").alias("stockcode", "estimated_lines"),
    )
    return estimates.filter(
        col("estimated_lines") >= col("month_lines") * threshold
    ).select("month_start", "stockcode", "month_lines", "estimated_lines")


def price_elasticity(lines: DataFrame, min_observations: int = 20) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price over each product's orders."""
    sales = lines.filter(
        all_not_null("stockcode") & (col("quantity") > 0) & (col("unitprice") > 0)
    )
    sales = sales.withColumns({"y": log("quantity"), "x": log("unitprice")})
    has_variance = (F.min("unitprice") < F.max("unitprice")) & (
        F.min("quantity") < F.max("quantity")
    )
    fits = sales.groupBy("stockcode").agg(
        count("*").alias("observations"),
        F.round(regr_slope("y", "x"), 6).alias("elasticity"),
        F.round(regr_intercept("y", "x"), 6).alias("intercept"),
        F.round(regr_r2("y", "x"), 6).alias("r_squared"),
        has_variance.alias("varies"),
    )
    return fits.filter(col("varies") & (col("observations") >= min_observations)).drop(
        "varies"
    )
