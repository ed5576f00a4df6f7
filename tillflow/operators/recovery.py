"""Repair rejected records using data from the same topic, and republish them."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    map_from_entries,
    rint,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DoubleType, StructType, VariantType

from tillflow import schemas
from tillflow.functions import measures, payloads
from tillflow.functions.times import format_time, parse_time
from tillflow.operators.invoices import (
    RECORD_ID,
    enrich,
    validate_messages,
    parse_invoices,
)
from tillflow.operators.ordered import running_max, scan_mixed_groups
from tillflow.operators.skew import Lookup
from tillflow.sources import folders
from tillflow.sources.tables import read_parquet
from tillflow.sources.topic import Topic
from tillflow.workspace import materialize_as_parquet

# Accepts quantities such as 3.0 and preserves invoice numbers of any type as sent.
_LENIENT_INVOICE_SCHEMA = schemas.invoice_schema(
    number_type=VariantType(), quantity_type=DoubleType()
)
_RECORD_ID_SCHEMA = "msg_partition long, msg_offset long"
_JOURNAL_SCHEMA = (
    f"{_RECORD_ID_SCHEMA}, recovered boolean, msg_key binary, msg_value binary"
)


def recover_rejects(messages: DataFrame, topic: Topic, journal_path: str) -> None:
    """Republish the records that `repair_rejects` can repair, under their original keys.

    The journal at `journal_path` tracks processed records so that later runs skip them, and stores
    the payloads of unrecoverable ones. If a run fails between publishing and writing the journal,
    the retry publishes identical bytes, which the deduplicating stream counts once.
    """
    spark = messages.sparkSession
    folders.create(spark, journal_path)
    processed = read_parquet(spark, journal_path, _JOURNAL_SCHEMA)
    results = materialize_as_parquet(
        repair_rejects(messages).join(processed, list(RECORD_ID), "anti"),
        "mended-records",
    )
    if results.isEmpty():
        return
    is_recovered = col("mended").isNotNull()
    topic.publish(
        results.filter(is_recovered).selectExpr("msg_key AS key", "mended AS value")
    )
    failed_payload = when(~is_recovered, col("msg_value")).alias("msg_value")
    entries = results.select(
        *RECORD_ID, is_recovered.alias("recovered"), "msg_key", failed_payload
    )
    with folders.published(spark, f"{journal_path}/run={uuid.uuid4()}") as staging:
        entries.write.parquet(staging)


def read_unrecoverable(spark: SparkSession, journal_path: str) -> DataFrame:
    """Read the records that could not be repaired, with their keys and payloads."""
    entries = read_parquet(spark, journal_path, _JOURNAL_SCHEMA)
    return entries.filter(~col("recovered")).select(*RECORD_ID, "msg_key", "msg_value")


def recovered_invoices(messages: DataFrame) -> DataFrame:
    """Return each repaired message's timestamp and cost, with its original partition and offset."""
    schema = StructType([*schemas.INVOICE_FOR_KPIS]).add(
        "mends", StructType.fromDDL(_RECORD_ID_SCHEMA)
    )
    invoices = enrich(parse_invoices(messages, schema)).filter(col("mends").isNotNull())
    return invoices.select("mends.*", "timestamp", "total_cost")


def repair_rejects(messages: DataFrame) -> DataFrame:
    """Return each rejected record with a valid invoice payload in `mended`, or null on failure.

    Only complete JSON objects are repaired. An unparseable timestamp falls back to the broker time,
    a quantity such as 3.0 is cast to an integer, and an unparseable price is filled with the SKU's
    latest price from an earlier invoice. The `mends` field identifies the original record.
    """
    is_valid = col("accepted")
    prices = when(is_valid, arrays_zip("items.SKU", "items.unit_price")).alias("prices")
    raw_cols = (
        when(~is_valid, col(name)).alias(name) for name in ("msg_key", "msg_value")
    )
    validated = validate_messages(messages, schemas.INVOICE_FOR_PRODUCTS)
    projected = validated.select(
        *RECORD_ID, "broker_time", "accepted", prices, *raw_cols
    )
    parsed = materialize_as_parquet(projected, "parsed-topic")

    text = payloads.nullify_invalid_numbers(col("msg_value").cast("string"))
    lenient_invoice = when(
        payloads.is_json_object(text),
        payloads.parse_json_object(text, _LENIENT_INVOICE_SCHEMA),
    )
    rejects = (
        parsed.filter(~is_valid)
        .drop("prices")
        .select("*", inline(array(lenient_invoice)))
    )
    priced = rejects.join(
        _look_up_missing_prices(rejects, parsed.filter(is_valid)),
        list(RECORD_ID),
        "left",
    )

    raw_time = col("timestamp")
    items = col("items")
    fallback_time = when(parse_time(raw_time).isNull(), format_time(col("broker_time")))
    repaired = priced.withColumns(
        {
            "timestamp": fallback_time.otherwise(raw_time),
            "items": transform(items, _repair_item),
        }
    )
    invoice = struct(*schemas.INVOICE.names, struct(*RECORD_ID).alias("mends"))
    is_invoice = measures.is_priced(items["quantity"], items["unit_price"])
    payload = when(
        is_invoice, to_json(invoice, {"ignoreNullFields": "false"}).cast("binary")
    )
    return repaired.select(*RECORD_ID, "msg_key", "msg_value", payload.alias("mended"))


def _repair_item(item: Column) -> Column:
    quantity = item["quantity"]
    int_quantity = when(quantity == rint(quantity), quantity.try_cast("int"))
    price = coalesce(item["unit_price"], try_element_at("latest_prices", item["SKU"]))
    return item.withField("quantity", int_quantity).withField("unit_price", price)


def _look_up_missing_prices(rejects: DataFrame, invoices: DataFrame) -> DataFrame:
    """Build a `latest_prices` map by SKU for each record with missing prices.

    This as-of join unions the lookup requests with the known prices and scans each SKU in time
    order, avoiding a many-to-many join. Ties on time resolve to the lowest price.
    """
    unpriced_skus = F.filter("items", lambda item: item["unit_price"].isNull())["SKU"]
    skus = explode(array_distinct(array_compact(unpriced_skus))).alias("SKU")
    requests = materialize_as_parquet(
        rejects.select(*RECORD_ID, "broker_time", skus), "missing-prices"
    )
    requested_skus = Lookup.of(requests.select("SKU").distinct())
    priced_items = invoices.select("broker_time", inline("prices")).filter(
        col("unit_price") > 0
    )
    known_prices = (
        requested_skus.join(priced_items, "SKU", "semi")
        .groupBy("SKU", "broker_time")
        .agg(F.min("unit_price").alias("price"))
    )
    has_price = col("price").isNotNull()
    forward_filled = scan_mixed_groups(
        requests.unionByName(known_prices, allowMissingColumns=True),
        by=["SKU"],
        order=["broker_time", has_price, *RECORD_ID],
        latest=running_max(when(has_price, struct("broker_time", "price"))),
    )
    prices = map_from_entries(collect_set(struct("SKU", "latest.price")))
    return (
        forward_filled.filter(~has_price)
        .groupBy(*RECORD_ID)
        .agg(prices.alias("latest_prices"))
    )
