"""Row-level measures for invoices and sales lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, forall, lit, when, zip_with

from tillflow.schemas import MONEY

# The two invoice types. Any other spelling counts as neither.
ORDER = "ORDER"
RETURN = "RETURN"


def line_type(quantity: Column) -> Column:
    """Classify a negative quantity as RETURN and any other, including zero or null, as ORDER."""
    return when(quantity < 0, RETURN).otherwise(ORDER)


def line_amount() -> Column:
    """Compute a ledger line's exact amount, which is negative for returns."""
    return col("quantity") * col("unitprice")


def is_order(invoice_type: Column) -> Column:
    """Return 1 if the type is exactly ORDER, else 0."""
    return invoice_type.eqNullSafe(ORDER).cast("tinyint")


def is_return(invoice_type: Column) -> Column:
    """Return 1 if the type is exactly RETURN, else 0."""
    return invoice_type.eqNullSafe(RETURN).cast("tinyint")


def signed_amount(amount: Column, invoice_type: Column) -> Column:
    """Return the amount unchanged for an ORDER and negated for any other invoice type."""
    return when(invoice_type == ORDER, amount).otherwise(-amount)


def units(quantity: Column) -> Column:
    """Return the absolute quantity, cast to long first so the minimum int32 cannot overflow."""
    return F.abs(quantity.cast("long"))


def basket_value(quantities: Column, prices: Column) -> Column:
    """Return the exact sum of quantity times price: 0 for no items, null if any value is null.

    Takes separate arrays instead of item structs so the Parquet scan can prune codes and titles.
    """
    amounts = zip_with(quantities, prices, lambda quantity, price: quantity * price)
    return aggregate(amounts, lit(0).cast(MONEY), lambda total, amount: total + amount)


def total_cost(quantities: Column, prices: Column, invoice_type: Column) -> Column:
    """Return the basket value, negated unless the invoice is an ORDER."""
    return signed_amount(basket_value(quantities, prices), invoice_type)


def total_items(quantities: Column) -> Column:
    """Sum the quantities as a long: 0 if there are none, null if any is null."""
    return aggregate(
        quantities, lit(0).cast("long"), lambda total, quantity: total + quantity
    )


def is_priced(quantities: Column, prices: Column) -> Column:
    """Check that every item has a quantity and a price. Returns null for a null item list."""
    return forall(quantities, lambda quantity: quantity.isNotNull()) & forall(
        prices, lambda price: price.isNotNull()
    )
