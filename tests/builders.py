"""Builders for small input tables. All data is synthetic, and malformed records are intentional."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import make_timestamp, normalize_arrow_table
from tillflow import schemas

SCHEMAS = {
    "retail_lines": schemas.RETAIL_LINES,
    "retail_exports": schemas.RETAIL_EXPORTS,
    "invoice_messages": schemas.INVOICE_MESSAGES,
    "invoice_archive": schemas.INVOICE_ARCHIVE,
}
EXPORT_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)


def make_item(price=2.5, quantity=1, sku="A", title="mug") -> dict:
    return {"SKU": sku, "title": title, "unit_price": price, "quantity": quantity}


def make_payload(
    time="10:00:00", kind="ORDER", items=None, country="FR", number=1, **extra
) -> str:
    invoice = {
        "invoice_no": number,
        "country": country,
        "timestamp": str(make_timestamp(time)),
        "type": kind,
    }
    return json.dumps(
        {**invoice, "items": [make_item()] if items is None else items, **extra}
    )


def make_message_rows(
    *payloads: str | bytes | None, first_offset=0, arrival="12:00:00"
) -> list[dict]:
    return [
        {
            "msg_offset": offset,
            "msg_partition": 0,
            "broker_time": make_timestamp(arrival),
            "msg_value": value.encode() if isinstance(value, str) else value,
        }
        for offset, value in enumerate(payloads, first_offset)
    ]


def line(
    invoice="1", code="A", quantity=1, time="10:00:00", price="2.5", customer=1, **other
):
    return {
        "invoiceno": invoice,
        "stockcode": code,
        "description": "mug",
        "quantity": quantity,
        "invoicedate": make_timestamp(time) if isinstance(time, str) else time,
        "unitprice": None if price is None else Decimal(price),
        "customerid": customer,
        "country": "FR",
        **other,
    }


def make_archive_row(
    number=1, time="10:00:00", quantity=1, kind="ORDER", country="FR"
) -> dict:
    item = {
        "sku": "A",
        "title": "mug",
        "unit_price": Decimal("2.5"),
        "quantity": quantity,
    }
    header = {"invoice_no": number, "country": country, "invoice_type": kind}
    return {**header, "event_time": time and make_timestamp(time), "items": [item]}


def make_export_rows(file_name: str, *raw_lines: str) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "raw_line": text}
        for line_no, text in enumerate(raw_lines, 1)
    ]


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of `table`."""
    return spark.createDataFrame(_to_arrow_table(rows, SCHEMAS[table]), SCHEMAS[table])


def write_parquet_file(path: Path, table: str, rows: list[dict]) -> None:
    """Atomically write `rows` to a Parquet file using the schema of `table`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f"_{path.name}")
    pq.write_table(
        normalize_arrow_table(_to_arrow_table(rows, SCHEMAS[table])), staging_path
    )
    staging_path.rename(path)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all four tables, each as a directory of two Parquet files. Omitted tables are empty."""
    for table in SCHEMAS:
        for part in (0, 1):
            rows = tables.get(table, [])[part::2]
            write_parquet_file(
                output_dir / f"{table}.parquet" / f"part-{part}.parquet", table, rows
            )
    return str(output_dir)


_COUNTRIES = ["FR"] * 6 + ["DE", "DE", "fr", "FR ", "", " ", "Île", "霧ノ島国", None]
_CODES = ["A"] * 5 + [*"BCDEFGH", "a", "A ", "", "x|y", "x\\", "12", "～", "🎁", None]
_TITLES = ["mug", "MUG ", " m\tug", 'a "b", c', "NaN", "back\\", "é\n🎁", "", " ", None]
_PRICES = ["2.5"] * 6 + [
    "2.5001",
    "0.0001",
    "0",
    "-3",
    "12.5",
    "250",
    "9999999999.9999",
]
_QUANTITIES = [1] * 5 + [2, 2, 3, 7, 0, -1, -1, -2, -9, 2**31 - 1]
_KINDS = ["ORDER"] * 6 + ["RETURN"] * 6 + ["order", "RETURN ", "EXCHANGE", None]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write random low-cardinality tables to cover combinations of ties, duplicates and nulls."""
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        retail_lines=generate_edge_case_lines(rng),
        retail_exports=_generate_edge_case_exports(rng),
        invoice_messages=_generate_edge_case_messages(rng),
        invoice_archive=_generate_edge_case_archive(rng),
    )


def _inject_nulls(rng: random.Random, row: dict, null_rate=0.02) -> dict:
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def generate_edge_case_lines(rng: random.Random, invoices=160) -> list[dict]:
    rows = []
    for _ in range(invoices):
        invoice_no = rng.choice(["", "C", "", "0", "9" * 17]) + str(rng.randrange(120))
        invoice_time = datetime(2023, 11, 1) + timedelta(
            days=rng.randrange(0, 150, 5),
            microseconds=rng.choice([0, 0, 0, -1, 500_000]),
        )
        customer = rng.choice([1] * 6 + [*range(12)])
        header = {"customer": customer, "country": rng.choice(_COUNTRIES)}
        for _ in range(rng.choice([1, 2, 4, 8, 30])):
            values = (
                rng.choice(_CODES),
                rng.choice(_QUANTITIES),
                invoice_time,
                rng.choice(_PRICES),
            )
            row = line(invoice_no, *values, description=rng.choice(_TITLES), **header)
            rows += [_inject_nulls(rng, row)] * rng.choice([1] * 9 + [2])
    return rows


def _generate_edge_case_exports(rng: random.Random) -> list[dict]:
    rows = []
    bad_values = [
        "dozen",
        "2.5",
        " 3",
        "3,75",
        "1e3",
        "2024-04-31 10:00:00",
        "9" * 20,
        "+4",
        "0.00001",
    ]
    for file_name in ("b.csv", "a.csv", "é.csv"):
        raw_lines = [
            EXPORT_HEADER,
            "",
            " ",
            ",,,,,,,",
            '"","","","","","","",""',
            EXPORT_HEADER,
        ]
        for row in generate_edge_case_lines(rng, invoices=12):
            fields = ["" if value is None else str(value) for value in row.values()]
            if rng.random() < 0.2:
                fields[rng.randrange(8)] = rng.choice(bad_values)
            text = format_csv_line([field.replace("\n", " ") for field in fields])
            pos = rng.randrange(len(text))
            raw_lines.append(
                rng.choice([text] * 12 + [text[:pos], f'{text[:pos]}"{text[pos:]}'])
            )
        rows += make_export_rows(file_name, *raw_lines)
    return rows


def format_csv_line(fields: list[str], quoting=csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_edge_case_messages(rng: random.Random) -> list[dict]:
    rows = []
    offsets = [5, 2**17 - 40, 2**40]
    value = None
    for step in range(600):
        arrival = datetime(2024, 1, 1, 23, 30) + timedelta(seconds=step // 5 * 30)
        if 300 <= step < 370:
            continue
        lag = timedelta(
            seconds=rng.choice([0] * 12 + [30, 60, 120, 300, 1800, 90_000, -60, -90]),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )
        items = [
            make_item(
                float(rng.choice(_PRICES)),
                rng.choice(_QUANTITIES),
                rng.choice([*_CODES, 12]),
                rng.choice([*_TITLES, float("nan")]),
            )
            for _ in range(rng.choice([0, 1, 1, 2, 5]))
        ]
        if rng.random() < 0.08:
            invalid_items = [
                None,
                3,
                make_item("2.5"),
                make_item(1, 3.0),
                make_item(float("nan")),
                {},
            ]
            items.append(rng.choice(invalid_items))
        invoice_no = rng.choice(
            [rng.randrange(120)] * 5 + ["C7", "12", 7.5, True, None]
        )
        extra = rng.choice(
            [{}] * 9 + [{"channel": {"unit_price": "1"}}, {"Type": [1], "": False}]
        )
        invoice_type = rng.choice(_KINDS)
        country = rng.choice(_COUNTRIES)
        payload = make_payload(
            str(arrival - lag), invoice_type, items, country, invoice_no, **extra
        )
        iso_payload = payload.replace("-01 ", "-01T")
        malformed = [
            None,
            "",
            "42",
            "{}",
            payload[:-9],
            payload + " x",
            f"[{payload}]",
            iso_payload,
        ]
        value = rng.choice([payload] * 12 + [value, rng.choice(malformed)])
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 9 + [2, 30])
        (row,) = make_message_rows(
            value, first_offset=offsets[partition], arrival=str(arrival)
        )
        key = (
            None
            if partition == 2
            else (None, None, b"till", b"", b"%d" % step)[step % 5]
        )
        rows.append({**row, "msg_partition": partition, "msg_key": key})
    return rows + make_message_rows(
        make_payload("23:31:00"), make_payload("23:31:00", None, [], None, None)
    )


def _generate_edge_case_archive(rng: random.Random) -> list[dict]:
    rows = [make_archive_row(1, "23:31:00")] * 2 + [
        make_archive_row(None, "23:31:00", 1, None, None)
    ]
    for _ in range(900):
        event_time = datetime(2023, 12, 12) + timedelta(
            days=rng.choice([*range(16), 17, 18, 18, 18, 20]),
            seconds=rng.choice([-61, -60, -30, 0, 0, 30, 59, 60, 540, 3600]),
            microseconds=rng.choice([0, 0, -1]),
        )
        invoice_no = rng.randrange(50)
        invoice_type = rng.choice(_KINDS)
        country = rng.choice(_COUNTRIES)
        row = make_archive_row(invoice_no, str(event_time), 1, invoice_type, country)
        items = [
            {
                "sku": rng.choice(_CODES),
                "unit_price": Decimal(rng.choice(_PRICES)),
                "quantity": rng.choice(_QUANTITIES),
            }
            for _ in range(rng.choice([0, 1, 1, 3]))
        ]
        row["items"] = [
            rng.choice([_inject_nulls(rng, item)] * 40 + [None]) for item in items
        ]
        rows += [_inject_nulls(rng, row)] * rng.choice([1] * 9 + [2])
    return rows
