"""Tests for the warehouse, change log, sales bridge and reject recovery on hand-computed cases."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    EXPORT_HEADER,
    make_export_rows,
    frame,
    make_item,
    line,
    make_message_rows,
    make_payload,
)
from tests.support import assert_matches_sql, make_timestamp, collect_sorted_rows
from tillflow.operators import change_log, recovery, sales_bridge, warehouse
from tillflow.plans import maintenance
from tillflow.plans.common import LINE_AMOUNT
from tillflow.sources.topic import FolderTopic
from tillflow.workspace import materialize


def test_star_schema_totals_match_ledger(spark, awkward_dir):
    result = materialize(maintenance.sales_star_schema(spark, awkward_dir))
    expected_sql = f"""SELECT invoicedate::DATE AS sale_date, stockcode, customerid, country,
        count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS net_units,
        coalesce(sum({LINE_AMOUNT}), 0)::DOUBLE AS net_sales FROM retail_lines GROUP BY ALL"""
    assert_matches_sql(result.drop(*warehouse.KEYS), expected_sql, awkward_dir)
    for key_col, value_col in zip(warehouse.KEYS, warehouse.DIMENSIONS.values()):
        keys, values = zip(*set(collect_sorted_rows(result.select(key_col, value_col))))
        assert None not in keys and len(keys) == len(set(keys)) == len(set(values))


def test_warehouse_loads_preserve_surrogate_keys_and_are_idempotent(
    spark, tmp_path, tight_limits
):
    store = warehouse.Warehouse(spark, str(tmp_path))
    first_df = frame(
        spark, "retail_lines", [line(code="M"), line(code="M"), line(code=None)]
    )
    second_df = frame(
        spark, "retail_lines", [line(code="A"), line(code="M "), line(code=None)]
    )
    for lines_df, load_name in ((first_df, "a"), (second_df, "b"), (first_df, "a")):
        store.load(lines_df, load_name)
    assert collect_sorted_rows(store.dimension("product")) == [
        (None, 1),
        ("A", 3),
        ("M", 2),
        ("M ", 4),
    ]
    facts_df = store.facts().select("product_key", "description")
    assert collect_sorted_rows(facts_df) == [(key, "mug") for key in (1, 1, 2, 2, 3, 4)]

    store.dimension("country").write.mode("append").parquet(
        f"{tmp_path}/load=b/country"
    )
    with pytest.raises(warehouse.DimensionIntegrityError):
        store.load(first_df, "c")
    assert store.facts().count() == 6


def test_change_log_diffs_each_file_against_previous_version(spark, tmp_path):
    def make_csv_record(invoice, code, quantity, price="2.5"):
        return f"{invoice},{code},mug,{quantity},,{price},,FR"

    ledger_df = frame(
        spark, "retail_lines", [line("1", "A"), line("1", "A"), line("1", "B")]
    )
    initial_rows = make_export_rows(
        "a",
        EXPORT_HEADER,
        make_csv_record(1, "A", 2),
        make_csv_record(1, "", ""),
        make_csv_record("", "A", 1),
    )
    initial_rows += make_export_rows(
        "b", make_csv_record(2, "A", 5), make_csv_record(1, "A", "dozen")
    )
    new_rows = make_export_rows(
        "c",
        make_csv_record(1, "A", -1),
        make_csv_record(1, "A", 4),
        make_csv_record(2, "A", 5, "3"),
    )
    for rows in (initial_rows, initial_rows, initial_rows + new_rows):
        change_log.append_changes(
            frame(spark, "retail_exports", rows), ledger_df, str(tmp_path)
        )
    assert collect_sorted_rows(change_log.read_changes(spark, str(tmp_path))) == [
        ("a", "1", None, 2.5, "insert", None, 0),
        ("a", "1", "B", 2.5, "delete", 1, None),
        ("b", "2", "A", 2.5, "insert", None, 5),
        ("c", "1", None, 2.5, "delete", 0, None),
        ("c", "1", "A", 2.5, "update", 2, 3),
        ("c", "2", "A", 2.5, "delete", 5, None),
        ("c", "2", "A", 3, "insert", None, 5),
    ]


def test_sales_bridge_rounds_half_away_from_zero_and_reconciles(spark):
    january = "2024-01-31 23:59:59"
    february = "2024-02-01"
    april = "2024-04-01"
    lines = [
        line(code="A", time=january, price="1.0001"),
        line(code="A", time=january, price="1"),
        line(code="B", quantity=3, time=january, price="2"),
        line(code="A", time=february, price="2"),
        line(code="B", quantity=-1, time=february, price="2"),
        line(code="C", time=february, price="7"),
        line(code="A", quantity=0, time=april, country=None),
    ]
    bridge_rows = collect_sorted_rows(
        sales_bridge.net_sales_bridge(frame(spark, "retail_lines", lines))
    )
    assert bridge_rows == [
        (None, date(2024, 4, 1), 0, 0, 0, 0, 0, 0),
        ("FR", date(2024, 2, 1), Decimal("-1.0001"), 1, 7, -6, -2, Decimal("-1.0001")),
        ("FR", date(2024, 3, 1), 0, 0, 0, -9, 2, -7),
    ]


def test_rejects_are_repaired_from_earlier_invoices_and_published_once(spark, tmp_path):
    # The payloads are synthetic; the malformed ones arriving at 10:02 are intentional.
    reference_payloads = [
        make_payload(items=[make_item(price)], kind="GIFT") for price in (5, 4, 0)
    ]
    malformed_payloads = [
        make_payload(
            items=[make_item("half", 3.0), make_item(1, sku="B")],
            number="C7",
            timestamp="soon",
        ),
        make_payload(items=[make_item(None, sku="B")]),
        make_payload(items=[make_item(quantity=2.5)]),
        make_payload(items=[make_item(quantity="3")]),
        make_payload(items=[make_item(quantity=2.0**31)]),
        make_payload()[:-1],
    ]
    rows = make_message_rows(make_payload(items=[make_item(1)]), arrival="10:00:00")
    rows += make_message_rows(*reference_payloads, first_offset=1, arrival="10:01:00")
    rows += make_message_rows(
        make_payload(items=[make_item(9)]),
        *malformed_payloads,
        first_offset=4,
        arrival="10:02:00",
    )
    messages_df = frame(
        spark, "invoice_messages", [{**row, "msg_key": b"key"} for row in rows]
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    journal_path = f"{tmp_path}/journal"
    for _ in range(2):
        recovery.recover_rejects(messages_df, topic, journal_path)

    assert collect_sorted_rows(recovery.recovered_invoices(topic.read(spark))) == [
        (0, 5, make_timestamp("10:02"), 13)
    ]
    (published,) = topic.read(spark).collect()
    expected = make_payload(
        "10:02:00", items=[make_item(4, 3), make_item(1, sku="B")], number="C7"
    )
    assert published.msg_key == b"key"
    assert json.loads(expected).items() <= json.loads(published.msg_value).items()
    unrecoverable_df = recovery.read_unrecoverable(spark, journal_path).select(
        "msg_offset", "msg_value"
    )
    assert collect_sorted_rows(unrecoverable_df) == [
        (offset, payload.encode())
        for offset, payload in enumerate(malformed_payloads[1:], 6)
    ]
