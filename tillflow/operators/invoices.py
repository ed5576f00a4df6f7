"""Parse, validate and enrich invoices from topic messages or archive rows.

Every transformation is stateless, so the same functions work in batch and streaming jobs.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    forall,
    inline,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.functions import measures, payloads
from tillflow.functions.general import all_not_null
from tillflow.functions.times import parse_time
from tillflow.session import built_once

RECORD_ID = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("broker_time", *RECORD_ID)
SUMMARY_COLUMNS = (
    "invoice_no",
    "country",
    "timestamp",
    "total_cost",
    "total_items",
    "is_order",
    "is_return",
)


def validate_messages(
    messages: DataFrame, schema: StructType = schemas.INVOICE
) -> DataFrame:
    """Parse each `msg_value` and add its fields, an `accepted` flag and a rejection `reason`.

    The reason is the first of `empty`, `not_json_object`, `bad_timestamp`, `no_items` and
    `bad_item` that applies. Malformed payloads never fail the job.
    """
    json_text, fields, status_columns = _validation_expressions(schema)
    parsed = messages.withColumn("_json", json_text).select(*messages.columns, fields)
    return parsed.select(*messages.columns, *schema.names, *status_columns)


@built_once
def _validation_expressions(
    schema: StructType,
) -> tuple[Column, Column, tuple[Column, ...]]:
    """Build the expressions for the JSON text, the parsed fields and the validation status."""
    json_text = col("_json")

    def extract_fields(invoice: Column) -> Column:
        columns = {name: invoice[name] for name in schema.names}
        columns["timestamp"] = parse_time(invoice["timestamp"])
        columns["_flaw"] = _structural_error(json_text, invoice, schema)
        return F.struct(*(column.alias(name) for name, column in columns.items()))

    error = col("_flaw")
    has_timestamp = col("timestamp").isNotNull()
    is_accepted = has_timestamp & error.isNull()
    reason = when(
        has_timestamp | error.isin("empty", "not_json_object"), error
    ).otherwise("bad_timestamp")
    return (
        payloads.nullify_invalid_numbers(col("msg_value").cast("string")),
        # Parse in a generator: Catalyst would inline a projection into every downstream filter.
        inline(
            transform(
                array(payloads.parse_json_object(json_text, schema)), extract_fields
            )
        ),
        (is_accepted.alias("accepted"), reason.alias("reason")),
    )


def _structural_error(json_text: Column, invoice: Column, schema: StructType) -> Column:
    """Return the payload's validation error, ignoring its timestamp, or null if there is none.

    `from_json` yields a null for every error it suppresses, including syntax errors. A payload
    without nulls is therefore valid, and only the few others are reparsed to find the cause.
    """
    items = invoice["items"]

    def has_all_fields(struct: Column, struct_type: StructType) -> Column:
        return reduce(and_, (struct[name].isNotNull() for name in struct_type.names))

    is_complete = has_all_fields(invoice, schema) & forall(
        items, lambda item: has_all_fields(item, schema["items"].dataType.elementType)
    )
    return (
        when(is_complete, None)
        .when(json_text.isNull() | (json_text == ""), "empty")
        .when(~payloads.is_json_object(json_text), "not_json_object")
        .when(_is_priced(items), None)
        .when(payloads.has_item_array(json_text), "bad_item")
        .otherwise("no_items")
    )


def parse_invoices(
    messages: DataFrame, schema: StructType = schemas.INVOICE
) -> DataFrame:
    """Return the valid invoice messages with their payload fields added as columns."""
    return (
        validate_messages(messages, schema)
        .filter("accepted")
        .drop("accepted", "reason")
    )


def enrich(invoices: DataFrame, type_column: str = "type") -> DataFrame:
    """Add `total_cost`, `total_items`, `is_order` and `is_return` to nested invoices."""
    return invoices.withColumns(_measure_columns(type_column))


@built_once
def _measure_columns(type_column: str) -> dict[str, Column]:
    quantities = col("items.quantity")
    prices = col("items.unit_price")
    invoice_type = col(type_column)
    return {
        "total_cost": measures.total_cost(quantities, prices, invoice_type),
        "total_items": measures.total_items(quantities),
        "is_order": measures.is_order(invoice_type),
        "is_return": measures.is_return(invoice_type),
    }


def topic_invoices(messages: DataFrame) -> DataFrame:
    """Return enriched invoices from topic messages, parsing only the fields needed for KPIs."""
    return enrich(parse_invoices(messages, schemas.INVOICE_FOR_KPIS))


def archived_invoices(archive: DataFrame) -> DataFrame:
    """Enrich archive rows that have an event time and priced items, using topic column names."""
    valid_rows = archive.filter(all_not_null("event_time") & _is_priced(col("items")))
    return enrich(
        valid_rows.withColumnsRenamed(
            {"event_time": "timestamp", "invoice_type": "type"}
        )
    )


def archived_orders(archive: DataFrame) -> DataFrame:
    """Return the `country` and `timestamp` of archived orders that have an event time.

    Items are not validated.
    """
    orders = archive.filter(
        all_not_null("event_time") & (col("invoice_type") == measures.ORDER)
    )
    return orders.select("country", col("event_time").alias("timestamp"))


def summarize(messages: DataFrame) -> DataFrame:
    """Return the header and measures of each invoice, including late and duplicate messages."""
    return enrich(parse_invoices(messages, schemas.INVOICE_FOR_SUMMARY)).select(
        *SUMMARY_COLUMNS
    )


def item_lines(invoices: DataFrame) -> DataFrame:
    """Explode invoices into one row per item, with the invoice columns and a 1-based `item_no`."""
    header_columns = [
        name
        for name in invoices.columns
        if name not in ("items", "msg_key", "msg_value")
    ]
    exploded = invoices.select(
        *header_columns, posexplode("items").alias("position", "item")
    )
    lines = exploded.select(
        *header_columns, (col("position") + 1).alias("item_no"), "item.*"
    )
    return lines.withColumnRenamed("SKU", "sku")


def _is_priced(items: Column) -> Column:
    return measures.is_priced(items["quantity"], items["unit_price"])
