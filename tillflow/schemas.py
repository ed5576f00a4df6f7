"""Explicit schemas for the tables and the invoice payload. Schema inference is never used."""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Use decimals for money so that sums do not depend on row order or partitioning.
PRICE = DecimalType(18, 4)
MONEY = DecimalType(38, 4)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _drop_fields(schema: StructType, names: Collection[str]) -> StructType:
    return StructType([field for field in schema if field.name not in names])


RETAIL_LINES = _struct(
    invoiceno=StringType(),
    stockcode=StringType(),
    description=StringType(),
    quantity=IntegerType(),
    invoicedate=TimestampType(),
    unitprice=PRICE,
    customerid=LongType(),
    country=StringType(),
)

RETAIL_EXPORTS = _struct(
    file_name=StringType(), line_no=LongType(), raw_line=StringType()
)

INVOICE_MESSAGES = _struct(
    msg_offset=LongType(),
    msg_partition=LongType(),
    broker_time=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

INVOICE_ARCHIVE = _struct(
    invoice_no=LongType(),
    country=StringType(),
    event_time=TimestampType(),
    invoice_type=StringType(),
    items=ArrayType(
        _struct(
            sku=StringType(),
            title=StringType(),
            unit_price=PRICE,
            quantity=IntegerType(),
        )
    ),
)

# Schema of the records published by the feeder.
INVOICE_RECORDS = _struct(key=BinaryType(), value=BinaryType())

ITEM = _struct(
    SKU=StringType(), title=StringType(), unit_price=PRICE, quantity=IntegerType()
)


def invoice_schema(
    skip: Collection[str] = (),
    number_type: DataType = LongType(),
    quantity_type: DataType = IntegerType(),
) -> StructType:
    """Build the JSON payload schema, omitting the fields in `skip` so they are not parsed.

    `timestamp` is a string here because Spark's JSON reader accepts many more timestamp formats
    than producers are allowed to use.
    """
    item_schema = _drop_fields(ITEM, {"quantity"}).add("quantity", quantity_type)
    schema = _struct(
        invoice_no=number_type,
        country=StringType(),
        timestamp=StringType(),
        type=StringType(),
        items=ArrayType(_drop_fields(item_schema, skip)),
    )
    return _drop_fields(schema, skip)


INVOICE = invoice_schema()
INVOICE_FOR_SUMMARY = invoice_schema(skip={"SKU", "title"})
INVOICE_FOR_KPIS = invoice_schema(skip={"invoice_no", "SKU", "title"})
INVOICE_FOR_PRODUCTS = invoice_schema(skip={"invoice_no", "title"})
