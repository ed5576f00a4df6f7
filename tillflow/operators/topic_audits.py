"""Audits of the invoice topic: late data, duplicates, offset gaps and schema drift."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    flatten,
    inline,
    lit,
    map_entries,
    octet_length,
    shiftright,
    struct,
    to_date,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from tillflow import schemas
from tillflow.functions import payloads
from tillflow.functions.general import evaluate_once, safe_divide, sum_or_zero
from tillflow.functions.measures import basket_value, units
from tillflow.functions.times import HOUR, MINUTE, TEN_MINUTES, period_start
from tillflow.operators.invoices import ARRIVAL_ORDER, RECORD_ID, topic_invoices
from tillflow.operators.ordered import (
    preceding_max,
    running_max,
    scan_in_slices,
    scan_large_groups,
)
from tillflow.operators.skew import Lookup
from tillflow.workspace import materialize, materialize_as_parquet

DECLARED_FIELDS = (
    *schemas.INVOICE.names,
    *(f"items.{name}" for name in schemas.ITEM.names),
)

_OFFSET_BLOCK_BITS = 17
_JSON_OBJECT_SCHEMA = "map<string, variant>"


def late_invoices(
    messages: DataFrame,
    trigger_interval: timedelta = TEN_MINUTES,
    delay: timedelta = MINUTE,
) -> DataFrame:
    """Return the invoices, with raw records, that a KPI stream would drop at `trigger_interval`.

    An invoice is late if its one-minute window ends at or before the `watermark`: the maximum event
    time of all earlier micro-batches, minus `delay`. The topic is parsed once; the payloads of late
    invoices are then looked up by partition and offset.
    """
    batch_start = period_start("broker_time", trigger_interval).alias("delivery")
    projected = topic_invoices(messages).select(
        *RECORD_ID, batch_start, "country", "timestamp", "total_cost"
    )
    invoices = materialize_as_parquet(projected, "parsed-topic")
    batches = scan_in_slices(
        invoices.groupBy("delivery").agg(F.max("timestamp").alias("latest")),
        by=[],
        order=["delivery"],
        slices=to_date("delivery"),
        watermark=preceding_max(col("latest") - delay),
    )
    watermarks = Lookup.of(batches.select("delivery", "watermark"))
    is_late = period_start("timestamp", MINUTE) + MINUTE <= col("watermark")
    late_lookup = Lookup.of(watermarks.join(invoices, "delivery").filter(is_late))
    records = late_lookup.join(messages, RECORD_ID)
    return records.select(
        *messages.columns, "country", "timestamp", "watermark", "total_cost"
    )


def watermark_delay_losses(
    messages: DataFrame, delay_minutes: Sequence[int] = (0, 1, 2, 5, 10, 30, 60)
) -> DataFrame:
    """Compute the invoices and sales dropped per delay, assuming the watermark advances per record."""
    arrivals = (
        topic_invoices(messages)
        .groupBy(
            "broker_time",
            (period_start("timestamp", MINUTE) + MINUTE).alias("minute_end"),
        )
        .agg(
            count("*").alias("invoices"),
            F.sum("total_cost").alias("volume"),
            F.max("timestamp").alias("latest"),
        )
    )
    # Break ties by window end so that simultaneous arrivals cannot close each other's windows.
    sort_keys = ["broker_time", "minute_end"]
    with_high_mark = scan_large_groups(
        arrivals, [], sort_keys, high_mark=running_max("latest")
    )

    def aggregate_loss(minutes: int) -> Column:
        is_late = col("minute_end") <= col("high_mark") - minutes * MINUTE
        lost_invoices = sum_or_zero(when(is_late, col("invoices")))
        return struct(
            lit(minutes).alias("delay_minutes"),
            lost_invoices.alias("lost_invoices"),
            sum_or_zero(when(is_late, col("volume"))).alias("lost_volume"),
            safe_divide(lost_invoices, F.sum("invoices")).alias("lost_share"),
        )

    return with_high_mark.agg(
        array(*map(aggregate_loss, delay_minutes)).alias("losses")
    ).select(inline("losses"))


def duplicate_invoices(messages: DataFrame) -> DataFrame:
    """Return one row per duplicated invoice payload, with the excess sales its duplicates add."""
    payload_hash = payloads.hash_payload(col("msg_value"))
    payload_stats = (
        topic_invoices(messages)
        .groupBy(payload_hash, "total_cost")
        .agg(
            F.min(struct(*ARRIVAL_ORDER)).alias("first"),
            count("*").alias("copies"),
            F.max("broker_time").alias("last_seen"),
        )
    )
    return payload_stats.filter(col("copies") > 1).select(
        *(f"first.{name}" for name in RECORD_ID),
        "copies",
        col("first.broker_time").alias("first_seen"),
        "last_seen",
        (col("total_cost") * (col("copies") - 1)).alias("excess_volume"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive records in each partition."""
    with_previous = scan_in_slices(
        messages.select(*ARRIVAL_ORDER),
        by=["msg_partition"],
        order=["msg_offset"],
        slices=shiftright("msg_offset", _OFFSET_BLOCK_BITS),
        previous=preceding_max(struct("msg_offset", "broker_time")),
    )
    first_missing = col("previous.msg_offset") + 1
    return with_previous.filter(first_missing < col("msg_offset")).select(
        "msg_partition",
        first_missing.alias("first_missing"),
        (col("msg_offset") - 1).alias("last_missing"),
        col("previous.broker_time").alias("time_before"),
        col("broker_time").alias("time_after"),
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Return each partition's share of the topic's records and its most frequent key.

    A producer that uses a constant key sends everything to one partition, which then bottlenecks
    every consumer. Records with a null key count towards the load but not the key statistics.
    """
    key_stats = messages.groupBy("msg_partition", "msg_key").agg(
        count("*").alias("sent"), sum_or_zero(octet_length("msg_value")).alias("bytes")
    )
    key_ordering = when(
        col("msg_key").isNotNull(), struct(-col("sent"), "msg_key", "sent")
    )
    partition_stats = materialize(
        key_stats.groupBy("msg_partition").agg(
            F.sum("sent").alias("records"),
            F.sum("bytes").alias("payload_bytes"),
            count("msg_key").alias("distinct_keys"),
            F.min(key_ordering).alias("busiest"),
        )
    )
    return partition_stats.select(
        "msg_partition",
        "records",
        safe_divide("records", partition_stats.agg(F.sum("records")).scalar()).alias(
            "topic_share"
        ),
        "payload_bytes",
        "distinct_keys",
        payloads.decode(col("busiest.msg_key")).alias("busiest_key"),
        safe_divide("busiest.sent", "records").alias("busiest_key_share"),
    )


def wrongly_signed_returns(messages: DataFrame) -> DataFrame:
    """Report returns with negative quantities and the overstated sales, per hour and country.

    Return amounts are already negated based on the invoice type, so a negative quantity flips the
    sign back and overstates net sales by twice the item's amount.
    """
    returns = topic_invoices(messages).filter(col("is_return") == 1)
    quantities = col("items.quantity")
    expected_refund = basket_value(
        transform(quantities, units), col("items.unit_price")
    )
    hourly_stats = returns.groupBy(
        period_start("timestamp", HOUR).alias("hour_start"), "country"
    ).agg(
        count("*").alias("return_count"),
        count_if(array_min(quantities) < 0).alias("signed_returns"),
        F.sum(col("total_cost") + expected_refund).alias("overstatement"),
    )
    return hourly_stats.filter(col("signed_returns") > 0)


def field_usage(messages: DataFrame) -> DataFrame:
    """Profile the fields and value types in JSON object payloads, including undeclared fields.

    Covers top-level fields and the fields of objects in `items`. Payloads that differ only in their
    values are aggregated first, so each distinct structure is parsed only once.
    """
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    masked_payload = payloads.mask_json_values(col("msg_value").cast("string"))
    structures = messages.groupBy(masked_payload.alias("outline")).agg(
        count("*").alias("records"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
    json_text = payloads.replace_bare_nan(col("outline"), "0")
    parsed = (
        structures.withColumn("text", evaluate_once(json_text))
        .filter(payloads.is_json_object(col("text")))
        .withColumn("document", evaluate_once(try_parse_json("text")))
    )
    items = try_variant_get("document", "$.items", "array<variant>")
    item_fields = transform(
        coalesce(items, array()), lambda item: _extract_json_fields(item, "items.")
    )
    fields = array_union(
        _extract_json_fields(col("document"), ""), flatten(item_fields)
    )
    return (
        parsed.select("records", "first_seen", "last_seen", inline(fields))
        .groupBy("field_name", "value_kind")
        .agg(F.sum("records").alias("record_count"), *time_range_aggs)
        .withColumn("declared", col("field_name").isin(*DECLARED_FIELDS))
    )


def _extract_json_fields(value: Column, prefix: str) -> Column:
    """Return the name and type of each field in a JSON object, or an empty array for non-objects."""
    fields = transform(
        map_entries(value.try_cast(_JSON_OBJECT_SCHEMA)),
        lambda entry: struct(
            concat(lit(prefix), entry["key"]).alias("field_name"),
            payloads.get_json_type(entry["value"]).alias("value_kind"),
        ),
    )
    return coalesce(fields, array())
