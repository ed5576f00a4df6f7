"""Month-over-month net sales bridge: volume, price, assortment and returns effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, struct, when

from tillflow.functions.general import all_not_null, sum_or_zero
from tillflow.functions.measures import line_amount
from tillflow.functions.times import month_start
from tillflow.schemas import MONEY
from tillflow.workspace import materialize

_MONEY_SCALE_FACTOR = 10**MONEY.scale


def net_sales_bridge(lines: DataFrame) -> DataFrame:
    """Decompose each country's month-over-month change in net sales into five additive effects.

    For products sold in both months, `volume_effect` is the change in units at the prior month's
    average price, and `price_effect` is the residual. `gained_effect` and `lost_effect` cover
    products sold in only one of the months, and `returns_effect` is the change in returns. Lines
    with a null stock code, date, quantity or price are excluded. The ledger's first month has no
    output row.
    """
    quantity = col("quantity")
    month = col("month_start")
    valid_lines = lines.filter(
        all_not_null("stockcode", "invoicedate", "quantity", "unitprice")
    )
    metrics = struct(
        F.sum(when(quantity > 0, quantity)).alias("units"),
        F.sum(when(quantity > 0, line_amount())).alias("sales"),
        F.sum(when(quantity < 0, line_amount())).alias("returns"),
    )
    keys = ("country", "stockcode")
    by_month = valid_lines.groupBy(
        *keys, month_start("invoicedate").alias("month_start")
    )
    current = materialize(by_month.agg(metrics.alias("now")))
    first_month, last_month = current.agg(F.min(month), F.max(month)).first()

    prior = current.select(*keys, add_months(month, 1), "now").toDF(
        *keys, "month_start", "then"
    )
    paired = (
        current.unionByName(prior, allowMissingColumns=True)
        .filter((month > lit(first_month)) & (month <= lit(last_month)))
        .groupBy(*keys, month)
        .agg(F.max("now").alias("now"), F.max("then").alias("then"))
    )
    sales = col("now.sales")
    prior_sales = col("then.sales")
    prior_units = col("then.units")
    volume = sum_or_zero(
        _prorate(prior_sales, col("now.units") - prior_units, prior_units)
    )
    returns = sum_or_zero(col("now.returns")) - sum_or_zero(col("then.returns"))
    return paired.groupBy("country", month).agg(
        volume.alias("volume_effect"),
        (sum_or_zero(sales - prior_sales) - volume).alias("price_effect"),
        sum_or_zero(when(prior_sales.isNull(), sales)).alias("gained_effect"),
        sum_or_zero(when(sales.isNull(), -prior_sales)).alias("lost_effect"),
        returns.alias("returns_effect"),
        (sum_or_zero(sales) - sum_or_zero(prior_sales) + returns).alias("net_change"),
    )


def _prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return `amount * numerator / denominator` as `MONEY`, rounding half away from zero.

    Uses integer arithmetic because decimal division would round to six places first.
    """
    scaled = (amount * _MONEY_SCALE_FACTOR).cast("decimal(38,0)") * numerator
    remainder = scaled % denominator
    rounding = (
        when(2 * remainder >= denominator, 1)
        .when(2 * remainder <= -denominator, -1)
        .otherwise(0)
    )
    return (((scaled - remainder) / denominator + rounding) / _MONEY_SCALE_FACTOR).cast(
        MONEY
    )
