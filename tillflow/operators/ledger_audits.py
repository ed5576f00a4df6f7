"""Sales ledger audits: data quality checks and reconciliation against the topic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    transform,
    when,
)
from pyspark.sql.types import StringType

from tillflow import schemas
from tillflow.functions import measures, payloads
from tillflow.functions.general import sum_or_zero
from tillflow.functions.text import is_blank
from tillflow.functions.times import month_start
from tillflow.operators.feeder import classify_lines
from tillflow.operators.invoices import parse_invoices

_HEADER_COLUMNS = ("invoiceno", "country", "invoicedate", "type")


def monthly_quality(lines: DataFrame) -> DataFrame:
    """Count lines per month for each issue that would break the feeder or distort its output."""
    quality_checks = {
        "missing_header": isnull("invoiceno")
        | isnull("country")
        | isnull("invoicedate"),
        "missing_amount": isnull("quantity") | isnull("unitprice"),
        "missing_product": is_blank(col("stockcode")) | is_blank(col("description")),
        "zero_quantity": col("quantity") == 0,
        "nonpositive_price": col("unitprice") <= 0,
    }
    month = month_start("invoicedate").alias("month_start")
    sum_exprs = [F.sum(name).alias(name) for name in ("line_count", *quality_checks)]
    invoice_months = (
        classify_lines(lines)
        .groupBy(*_HEADER_COLUMNS)
        .agg(
            count("*").alias("line_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
        .groupBy("invoiceno", month)
        .agg(*sum_exprs, count("*").alias("headers"))
        .withColumn("headers", F.sum("headers").over(Window.partitionBy("invoiceno")))
    )
    distinct_lines = lines.distinct().select(month, lit(1).alias("distinct_lines"))
    has_multiple_headers = col("invoiceno").isNotNull() & (col("headers") > 1)
    monthly_counts = (
        invoice_months.unionByName(distinct_lines, allowMissingColumns=True)
        .groupBy("month_start")
        .agg(
            *sum_exprs,
            (F.sum("line_count") - F.sum("distinct_lines")).alias("repeated_lines"),
            sum_or_zero(when(has_multiple_headers, col("line_count"))).alias(
                "split_invoice_lines"
            ),
        )
    )
    return monthly_counts.select(
        "month_start",
        "line_count",
        "repeated_lines",
        *quality_checks,
        "split_invoice_lines",
    )


def feeder_distortion(lines: DataFrame) -> DataFrame:
    """Find invoices whose amounts are misstated when all their lines are sent under each header.

    Each ORDER header reports the invoice's signed amount, and each RETURN header its negation.
    """
    headers = (
        classify_lines(lines.filter(col("invoiceno").isNotNull()))
        .groupBy(*_HEADER_COLUMNS)
        .agg(F.sum(measures.line_amount()).alias("amount"))
    )
    invoices = headers.groupBy("invoiceno").agg(
        count_if(col("type") == measures.ORDER).alias("order_headers"),
        count_if(col("type") == measures.RETURN).alias("return_headers"),
        sum_or_zero(col("amount")).alias("ledger_amount"),
    )
    reported_amount = col("ledger_amount") * (
        col("order_headers") - col("return_headers")
    )
    return invoices.withColumns(
        {
            "reported_amount": reported_amount,
            "overstatement": reported_amount - col("ledger_amount"),
        }
    ).filter(col("overstatement") != 0)


def reconcile(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare ledger and topic amounts and assign a status to each invoice number in either source.

    Amounts use absolute quantities because producers use different sign conventions for returns.
    """
    ledger_amounts = lines.select(
        col("invoiceno").alias("invoice_no"),
        lit(True).alias("booked"),
        (measures.units(col("quantity")) * col("unitprice")).alias("amount"),
    )
    schema = schemas.invoice_schema(skip={"SKU", "title"}, number_type=StringType())
    # Once parsed as a string, a JSON float, boolean or object would look like an invoice number
    # sent as a string, so check the raw payload too.
    invoice_no = col("invoice_no")
    is_valid_invoice_no = invoice_no.rlike(
        r"\A-?\d+\z"
    ) | payloads.may_have_string_field(col("msg_value").cast("string"), "invoice_no")
    quantities = transform("items.quantity", measures.units)
    topic_amounts = parse_invoices(messages, schema).select(
        when(is_valid_invoice_no, invoice_no).alias("invoice_no"),
        lit(False).alias("booked"),
        measures.basket_value(quantities, col("items.unit_price")).alias("amount"),
    )

    is_ledger_row = col("booked")
    amount = coalesce("amount", lit(0))
    invoice_totals = (
        ledger_amounts.unionByName(topic_amounts)
        .filter(invoice_no.isNotNull())
        .groupBy("invoice_no")
        .agg(
            count_if(is_ledger_row).alias("line_count"),
            count_if(~is_ledger_row).alias("message_count"),
            F.sum(when(is_ledger_row, amount)).alias("ledger_amount"),
            F.sum(when(~is_ledger_row, amount)).alias("topic_amount"),
        )
    )
    status = (
        when(col("message_count") == 0, "ledger_only")
        .when(col("line_count") == 0, "topic_only")
        .when(col("message_count") > 1, "sent_repeatedly")
        .when(col("ledger_amount") != col("topic_amount"), "amount_differs")
        .otherwise("matched")
    )
    return invoice_totals.withColumn("status", status)
