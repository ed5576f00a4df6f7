"""Stateless, exactly-once streams that land, validate, flatten and price-check topic records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, when
from pyspark.sql.streaming import StreamingQuery

from tillflow import schemas
from tillflow.operators.invoices import (
    RECORD_ID,
    validate_messages,
    item_lines,
    parse_invoices,
)
from tillflow.operators.products import latest_prices
from tillflow.operators.skew import Lookup
from tillflow.sources.tables import read_parquet
from tillflow.streaming.outputs import Output, append_files

_RECORD_ID_SCHEMA = "msg_partition long, msg_offset long"
_INVOICE_HEADER_SCHEMA = (
    "invoice_no long, country string, timestamp timestamp, type string"
)
ACCEPTED_SCHEMA = f"{_RECORD_ID_SCHEMA}, broker_time timestamp, {_INVOICE_HEADER_SCHEMA}, items array<{schemas.ITEM.simpleString()}>"
REJECTED_SCHEMA = f"{_RECORD_ID_SCHEMA}, broker_time timestamp, msg_key binary, msg_value binary, reason string"
ITEM_LINE_SCHEMA = (
    f"{_RECORD_ID_SCHEMA}, item_no int, {_INVOICE_HEADER_SCHEMA}, sku string, title string, unit_price decimal(18,4),"
    " quantity int, day date"
)
PRICE_FINDING_SCHEMA = (
    f"{_RECORD_ID_SCHEMA}, item_no int, sku string, unit_price decimal(18,4), ledger_price decimal(18,4),"
    " finding string"
)


def start_record_landing(messages: DataFrame, output: Output) -> StreamingQuery:
    """Append raw records to the landing table used for audits, replays and repairs."""
    return append_files(messages.select(*schemas.INVOICE_MESSAGES.names), output)


def start_validation(messages: DataFrame, output: Output) -> StreamingQuery:
    """Write valid invoices to `outcome=accepted` and quarantine the rest in `outcome=rejected`.

    Rejected records include the rejection reason and raw payload. One stream writes both
    partitions, so each payload is parsed once and a single commit puts it in exactly one of them.
    """
    is_accepted = col("accepted")
    validated_df = validate_messages(messages).withColumns(
        {
            "outcome": when(is_accepted, "accepted").otherwise("rejected"),
            "msg_value": when(~is_accepted, col("msg_value")),
        }
    )
    return append_files(validated_df.drop("accepted"), output, partition_by=["outcome"])


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """Read the parsed invoices accepted by `start_validation`."""
    return _read_by_outcome(spark, path, "accepted", ACCEPTED_SCHEMA)


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """Read the records quarantined by `start_validation`."""
    return _read_by_outcome(spark, path, "rejected", REJECTED_SCHEMA)


def _read_by_outcome(
    spark: SparkSession, path: str, outcome: str, schema: str
) -> DataFrame:
    df = read_parquet(spark, path, f"{schema}, outcome string")
    return df.filter(col("outcome") == outcome).drop("outcome")


def start_item_landing(messages: DataFrame, output: Output) -> StreamingQuery:
    """Append one typed row per invoice line item to a table partitioned by `day`."""
    items = item_lines(parse_invoices(messages)).drop("broker_time")
    items_by_day = items.withColumn("day", to_date("timestamp")).hint(
        "rebalance", "day"
    )
    return append_files(items_by_day, output, "parquet", ["day"])


def start_price_check(
    messages: DataFrame, ledger: DataFrame, output: Output, factor: int = 2
) -> StreamingQuery:
    """Flag unknown SKUs and prices over `factor` times higher or lower than the ledger's latest.

    Reference prices are computed once, when the stream starts.
    """
    price_lookup = Lookup.of(
        latest_prices(ledger).withColumnRenamed("stockcode", "sku")
    )
    items = item_lines(parse_invoices(messages, schemas.INVOICE_FOR_PRODUCTS))
    priced_items = price_lookup.join(
        items.select(*RECORD_ID, "item_no", "sku", "unit_price"), "sku", "left"
    )
    unit_price = col("unit_price")
    ledger_price = col("ledger_price")
    finding = (
        when(ledger_price.isNull(), "unknown_sku")
        .when(unit_price * factor < ledger_price, "too_low")
        .when(unit_price > ledger_price * factor, "too_high")
    )
    return append_files(
        priced_items.withColumn("finding", finding).dropna(subset="finding"), output
    )
