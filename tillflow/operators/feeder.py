"""Convert flat sales lines to nested invoices and publish them as keyed JSON records.

Nested invoices of any size are processed and stored as *chunks* with a common schema: the invoice
keys, `item_count`, a `chunk` number and at most `MAX_GROUP_ROWS` sorted `items`. A single-chunk
invoice uses chunk number 0. The chunks of a larger invoice have ascending positive numbers and are
built and encoded in parallel. `reassemble_invoices` and `encode_records` merge them as a final
step, so their output does not depend on the chunk size.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    flatten,
    format_string,
    from_json,
    inline,
    inline_outer,
    lit,
    octet_length,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import LongType

from tillflow import schemas
from tillflow.functions import measures, payloads
from tillflow.functions.general import sum_or_null
from tillflow.operators import invoices, kpis
from tillflow.operators.ordered import with_even_slices
from tillflow.operators.skew import Lookup, split_hot_groups
from tillflow.session import MAX_MESSAGE_BYTES, MAX_NESTED_ROWS, settings, small_splits
from tillflow.sources.tables import read_lines_csv
from tillflow.sources.topic import FolderTopic, Topic
from tillflow.workspace import materialize_as_parquet

# Maps ledger column names to message field names.
MESSAGE_COLUMN_MAPPING = {
    "invoiceno": "invoice_no",
    "stockcode": "SKU",
    "description": "title",
    "invoicedate": "timestamp",
    "unitprice": "unit_price",
}
HEADER_COLUMNS = ("invoice_no", "country", "timestamp", "type")

# Negating the minimum 32-bit integer overflows, so published quantities are read back as longs.
_PUBLISHED_INVOICE_SCHEMA = schemas.invoice_schema(
    {"invoice_no", "SKU", "title"}, quantity_type=LongType()
)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a `type` column based on the sign of each line's quantity."""
    return lines.withColumn("type", measures.line_type(col("quantity")))


def rename_columns(lines: DataFrame) -> DataFrame:
    """Rename ledger columns to their message field names."""
    return lines.withColumnsRenamed(MESSAGE_COLUMN_MAPPING)


def item_rows(lines: DataFrame) -> DataFrame:
    """Select the invoice number and the four item fields of each line."""
    return rename_columns(lines).select("invoice_no", *schemas.ITEM.names)


def invoice_headers(lines: DataFrame) -> DataFrame:
    """Return the distinct combinations of invoice number, country, timestamp and type."""
    return rename_columns(classify_lines(lines)).select(*HEADER_COLUMNS).distinct()


def invoice_dates(lines: DataFrame) -> DataFrame:
    """Return the distinct pairs of invoice number and invoice timestamp."""
    return lines.select(
        col("invoiceno").alias("invoice_no"), col("invoicedate").alias("invoice_date")
    ).distinct()


def nest_items(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and collect the item fields into chunks, preserving duplicates.

    Items are sorted so that task retries write identical bytes. Rows are shuffled before they are
    collected: map-side aggregation would sort each input split and barely reduce the shuffle size.
    """
    regular_rows, hot_rows = split_hot_groups(df, keys, task_limit=MAX_NESTED_ROWS)
    chunks = _as_single_chunk(regular_rows.groupBy(*keys).agg(_collect_sorted_items()))
    return (
        chunks
        if hot_rows is None
        else chunks.unionByName(_split_into_chunks(hot_rows, keys))
    )


def reassemble_invoices(chunks: DataFrame) -> DataFrame:
    """Merge chunks into one row per invoice with its keys, `item_count` and all its `items`."""
    return _merge_chunks(chunks, flatten, col("items"))


def _collect_sorted_items() -> Column:
    return sort_array(collect_list(struct(*schemas.ITEM.names))).alias("items")


def _as_single_chunk(nested_invoices: DataFrame) -> DataFrame:
    item_count = size("items").cast("long")
    chunk_number = lit(0).cast("long")
    return nested_invoices.withColumns(
        {"item_count": item_count, "chunk": chunk_number}
    )


def _split_into_chunks(hot_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    sort_keys = [*keys, *schemas.ITEM.names]
    sliced = with_even_slices(
        hot_rows.select(*sort_keys, col("group_rows").alias("item_count")), sort_keys
    )
    return sliced.groupBy(*keys, "item_count", (col("slice") + 1).alias("chunk")).agg(
        _collect_sorted_items()
    )


def _merge_chunks(
    chunks: DataFrame, join: Callable[[Column], Column], items: Column
) -> DataFrame:
    """Merge chunks into one row per invoice.

    For multi-chunk invoices, `items` is evaluated per chunk and `join` combines the ordered values.
    """
    keys = chunks.drop("chunk", "items").columns
    multi_chunk_rows = chunks.filter(col("chunk") > 0).withColumn("items", items)
    ordered_items = sort_array(collect_list(struct("chunk", "items")))["items"]
    merged = multi_chunk_rows.groupBy(*keys).agg(join(ordered_items).alias("items"))
    return chunks.filter(col("chunk") == 0).select(*keys, "items").union(merged)


def assemble_invoices(lines: DataFrame) -> DataFrame:
    """Build one chunked invoice per header from that header's lines, with absolute quantities.

    Each line belongs to exactly one invoice and returns are negated once, based on their type, so
    invoice totals reconcile with the ledger. For large ledgers, write under `small_splits`.
    """
    rows = rename_columns(classify_lines(lines))
    rows = rows.withColumn("quantity", measures.units(col("quantity")))
    return nest_items(rows.select(*HEADER_COLUMNS, *schemas.ITEM.names), HEADER_COLUMNS)


def assemble_by_number(lines: DataFrame) -> DataFrame:
    """Build one chunked invoice per header from all lines with its invoice number, keeping signs.

    Existing consumers of the topic expect this layout. It duplicates the lines of an invoice with
    multiple headers and causes returns to be negated twice; `ledger_audits.feeder_distortion`
    measures the impact. A null invoice number matches no lines.
    """
    has_invoice_no = col("invoiceno").isNotNull()
    rows = rename_columns(classify_lines(lines.filter(has_invoice_no)))
    regular_rows, hot_rows = split_hot_groups(rows, ["invoice_no"])
    regular_invoices = (
        regular_rows.groupBy("invoice_no")
        .agg(
            collect_set(struct(*HEADER_COLUMNS[1:])).alias("headers"),
            _collect_sorted_items(),
        )
        .select("invoice_no", inline("headers"), "items")
    )
    empty_invoices = invoice_headers(lines.filter(~has_invoice_no)).withColumn(
        "items", array()
    )
    chunks = _as_single_chunk(regular_invoices.unionByName(empty_invoices))
    if hot_rows is None:
        return chunks
    headers = Lookup.of(hot_rows.select(*HEADER_COLUMNS).distinct())
    return chunks.unionByName(
        headers.join(_split_into_chunks(hot_rows, ["invoice_no"]), "invoice_no")
    )


def invoice_metrics(chunks: DataFrame) -> DataFrame:
    """Compute each invoice's line count, distinct SKU count, total units and total cost.

    Multi-chunk invoices are aggregated without collecting all their items in a single task.
    """
    single_chunk_metrics = invoices.enrich(chunks.filter(col("chunk") == 0)).select(
        *HEADER_COLUMNS,
        "item_count",
        size(array_distinct(array_compact("items.SKU")))
        .cast("long")
        .alias("distinct_skus"),
        "total_items",
        "total_cost",
    )
    lines = chunks.filter(col("chunk") > 0).select(*HEADER_COLUMNS, inline("items"))
    cost = measures.signed_amount(col("quantity") * col("unit_price"), col("type"))
    multi_chunk_metrics = lines.groupBy(*HEADER_COLUMNS).agg(
        count("*").alias("item_count"),
        count_distinct("SKU").alias("distinct_skus"),
        sum_or_null(col("quantity")).alias("total_items"),
        sum_or_null(cost).alias("total_cost"),
    )
    return single_chunk_metrics.unionByName(multi_chunk_metrics)


def encode_records(chunks: DataFrame) -> DataFrame:
    """Serialize each invoice to a binary `key` and `value`.

    Keying by invoice number distributes records across partitions. If an invoice's chunks total
    more than `MAX_MESSAGE_BYTES`, the job fails with an error that identifies the invoice.
    """
    max_bytes = MAX_MESSAGE_BYTES.value(chunks.sparkSession)
    size_bytes = F.sum(octet_length("items") + 1).over(
        Window.partitionBy(*HEADER_COLUMNS)
    )
    error = format_string(
        "Invoice %s needs %d bytes, too many for a message", "invoice_no", size_bytes
    )
    merged = _merge_chunks(
        chunks.withColumn("items", payloads.encode_items(col("items"))),
        join=payloads.join_encoded_items,
        items=when(size_bytes > max_bytes, raise_error(error)).otherwise(col("items")),
    )
    return merged.select(
        col("invoice_no").cast("binary").alias("key"),
        payloads.encode_invoice(*map(col, HEADER_COLUMNS), col("items")).alias("value"),
    )


def decode_records(messages: DataFrame) -> DataFrame:
    """Deserialize the key and payload fields of published messages without validation."""
    invoice = from_json(col("msg_value").cast("string"), schemas.INVOICE)
    key = payloads.decode(col("msg_key")).alias("msg_key")
    return messages.select(key, inline(array(invoice)))


def explode_items(nested_invoices: DataFrame) -> DataFrame:
    """Explode `items` into one row per item, with the array length as `item_count`.

    An empty array produces one row with null item fields.
    """
    rows = nested_invoices.select(
        *nested_invoices.drop("items", "item_count").columns,
        size("items").cast("long").alias("item_count"),
        inline_outer("items"),
    )
    return rows.withColumnRenamed("SKU", "sku")


def publish_invoices(
    lines: DataFrame, topic: Topic, conserve_money: bool = False
) -> None:
    """Publish the ledger to `topic` as invoices.

    Uses `assemble_invoices` if `conserve_money` is set, and `assemble_by_number` otherwise.
    """
    assemble = assemble_invoices if conserve_money else assemble_by_number
    records = encode_records(assemble(lines))
    with small_splits(lines.sparkSession) if conserve_money else nullcontext():
        topic.publish(records)


def publish_csv_ledger(
    spark: SparkSession,
    path: str,
    topic: Topic,
    conserve_money: bool = False,
    multiline: bool = False,
) -> None:
    """Publish a ledger from CSV files. With `multiline`, quoted fields may contain line breaks.

    Assembly scans the lines several times and CSV is not columnar, so the files are parsed once
    and persisted before anything is published.
    """
    lines = read_lines_csv(spark, path, multiline)
    try:
        with _persist_on_disk(lines.drop("customerid")) as persisted_lines:
            publish_invoices(persisted_lines, topic, conserve_money)
    except Py4JJavaError as error:
        if conserve_money or "MALFORMED_RECORD_IN_PARSING" not in str(error):
            raise
        # Prices on lines without an invoice number are never published, so they need not parse.
        # Reading directly from the files skips those prices but still fails on other bad values.
        publish_invoices(lines, topic)


@contextmanager
def _persist_on_disk(lines: DataFrame) -> Iterator[DataFrame]:
    """Persist `lines` on executor disks within the context. Lost partitions are recomputed."""
    # Column compression would cost more time than the cached scans save.
    with settings(
        lines.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        try:
            yield lines.persist(StorageLevel.DISK_ONLY)
        finally:
            lines.unpersist()


def run_ledger_to_kpis(
    lines: DataFrame, topic: FolderTopic, kpi_path: str, rejects_path: str
) -> None:
    """Publish the ledger, read the messages back and write their per-minute KPIs as JSON Lines.

    A missing timestamp, quantity or price rejects the entire invoice. Rejected messages are
    written to `rejects_path` with their payloads.
    """
    publish_invoices(lines, topic, conserve_money=True)
    messages = topic.read(lines.sparkSession)
    validated = invoices.enrich(
        invoices.validate_messages(messages, _PUBLISHED_INVOICE_SCHEMA)
    )
    is_rejected = col("reason").isNotNull()
    reject_columns = (
        when(is_rejected, col(name)).alias(name) for name in ("msg_key", "msg_value")
    )
    projected = validated.select(
        *reject_columns, "reason", "timestamp", "total_cost", "is_order", "is_return"
    )
    parsed = materialize_as_parquet(projected, "parsed-ledger")
    parsed.filter(is_rejected).select("msg_key", "reason", "msg_value").write.parquet(
        rejects_path
    )
    kpis.time_kpis(parsed.filter(~is_rejected)).write.json(kpi_path)
