"""Tests for payload parsing and encoding. All payloads are synthetic; many are intentionally malformed."""

import json
import random
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.builders import frame, make_item, line, make_message_rows, make_payload
from tests.support import make_timestamp, sort_rows, collect_sorted_rows
from tillflow import schemas
from tillflow.functions import payloads
from tillflow.operators import feeder, invoices, topic_audits
from tillflow.session import settings as spark_settings

VALID_PAYLOAD = make_payload(items=[make_item(2.5, 4)])
NAN = float("nan")
REJECT_REASON_CASES = [
    (VALID_PAYLOAD, None),
    (f" \n{VALID_PAYLOAD}\n", None),
    (make_payload(items=[]), None),
    (VALID_PAYLOAD.replace("2.5", "25E-1"), None),
    (make_payload("10:00:00.000001"), None),
    (make_payload(number="C7"), None),
    (make_payload(number=2**70), None),
    (make_payload(kind=None, country={"code": 7}), None),
    (make_payload(items=[make_item(sku=71, title=NAN)]), None),
    (make_payload(offer={"unit_price": "half"}), None),
    (make_payload(items=[make_item(title='"unit_price":"NaN')]), None),
    (VALID_PAYLOAD.encode().replace(b"mug", b"m\xffg"), None),
    (None, "empty"),
    ("", "empty"),
    (" ", "not_json_object"),
    ("null", "not_json_object"),
    ("42", "not_json_object"),
    (b"\xff\xfe", "not_json_object"),
    (f"[{VALID_PAYLOAD}]", "not_json_object"),
    (VALID_PAYLOAD[:-1], "not_json_object"),
    (VALID_PAYLOAD + "}", "not_json_object"),
    (VALID_PAYLOAD + "]", "not_json_object"),
    (VALID_PAYLOAD + VALID_PAYLOAD, "not_json_object"),
    (f"{VALID_PAYLOAD},{VALID_PAYLOAD}", "not_json_object"),
    (VALID_PAYLOAD + ',{"end_of_payload":true}] junk', "not_json_object"),
    (
        make_payload(items=[make_item("2,5")]).replace(
            "unit_price", r"unit\u005fprice"
        ),
        "bad_item",
    ),
    (
        make_payload(items=[make_item("2,5")]).replace(
            "unit_price", r"u\u006Eit_pric\u0065"
        ),
        "bad_item",
    ),
    (VALID_PAYLOAD.replace("unit_price", r"unit\u005fprice"), None),
    (VALID_PAYLOAD.replace('"', "'"), "not_json_object"),
    (VALID_PAYLOAD.replace("4}", "4,}"), "not_json_object"),
    (make_payload(items=[make_item(float("inf"))]), "not_json_object"),
    ("[" * 5000, "not_json_object"),
    ("{}", "bad_timestamp"),
    (VALID_PAYLOAD.replace("timestamp", "Timestamp"), "bad_timestamp"),
    (VALID_PAYLOAD.replace("01 10", "01T10"), "bad_timestamp"),
    (VALID_PAYLOAD.replace("01-01", "04-31"), "bad_timestamp"),
    (VALID_PAYLOAD.replace("10:00:00", "24:00:00"), "bad_timestamp"),
    (VALID_PAYLOAD.replace("10:00:00", "10:00:00.1234567"), "bad_timestamp"),
    (VALID_PAYLOAD.replace("10:00:00", "10:00:00\\n"), "bad_timestamp"),
    (VALID_PAYLOAD.replace('"2024-01-01 10:00:00"', "1704103200"), "bad_timestamp"),
    (VALID_PAYLOAD.replace("items", "Items"), "no_items"),
    (make_payload(items={"SKU": "A"}), "no_items"),
    (make_payload(items="[]"), "no_items"),
    (make_payload(items=[None]), "bad_item"),
    (make_payload(items=[3, make_item()]), "bad_item"),
    (make_payload(items=[[make_item()]]), "bad_item"),
    (make_payload(items=[make_item(quantity=3.0)]), "bad_item"),
    (make_payload(items=[make_item(quantity="3")]), "bad_item"),
    (make_payload(items=[make_item(quantity=2**31)]), "bad_item"),
    (make_payload(items=[make_item(NAN)]), "bad_item"),
    (make_payload(items=[make_item(), make_item("2.5")]), "bad_item"),
    (make_payload(items=[make_item(1e30)]), "bad_item"),
    (make_payload(items=[make_item("9" * 10**6)]), "bad_item"),
    (VALID_PAYLOAD.replace("2.5", "1e99999999"), "bad_item"),
]


def collect_reject_reasons(spark, raw_payloads, schema=schemas.INVOICE):
    messages_df = frame(spark, "invoice_messages", make_message_rows(*raw_payloads))
    validated_df = invoices.validate_messages(messages_df, schema)
    rows = collect_sorted_rows(validated_df.select("msg_offset", "accepted", "reason"))
    assert all(accepted == (reason is None) for _, accepted, reason in rows)
    return [(payload, row[2]) for payload, row in zip(raw_payloads, rows, strict=True)]


def test_reject_reasons_are_consistent_across_schemas_and_ansi_modes(spark):
    raw_payloads = [payload for payload, _ in REJECT_REASON_CASES]
    assert collect_reject_reasons(spark, raw_payloads) == REJECT_REASON_CASES
    with spark_settings(spark, {"spark.sql.ansi.enabled": False}):
        assert (
            collect_reject_reasons(spark, raw_payloads, schemas.INVOICE_FOR_KPIS)
            == REJECT_REASON_CASES
        )


def get_expected_reject_reason(payload):
    if not payload:
        return "empty"
    try:
        invoice = json.loads(payload, parse_float=Decimal)
    except ValueError:
        return "not_json_object"
    if not isinstance(invoice, dict):
        return "not_json_object"
    try:
        timestamp = re.fullmatch(
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", invoice["timestamp"]
        )[0]
        datetime.strptime(timestamp[:19], "%Y-%m-%d %H:%M:%S")
    except (KeyError, TypeError, ValueError):
        return "bad_timestamp"
    if not isinstance(invoice.get("items"), list):
        return "no_items"
    item_checks = (
        isinstance(item, dict)
        and type(item.get("quantity")) is int
        and type(item.get("unit_price")) in (int, Decimal)
        for item in invoice["items"]
    )
    return None if all(item_checks) else "bad_item"


@pytest.fixture(scope="module")
def mutated():
    rng = random.Random(1)
    mutation_tokens = [
        *'{}[]",:\\\t -.0',
        "NaN",
        "null",
        "true",
        "\\u",
        '"x"',
        "[1]",
        '{"a":1}',
        "",
    ]
    base_payload = make_payload(
        items=[make_item(), make_item(3, 2, 71, NAN)], channel={"app": [1, "v2"]}
    )
    mutated_payloads = []
    for _ in range(20_000):
        tokens = re.findall(r"\w+|.", base_payload)
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(tokens) + 1)
            tokens[start : start + rng.choice([0, 0, 1, 1, 3])] = [
                rng.choice(mutation_tokens)
            ]
        mutated_payloads.append("".join(tokens))
    return mutated_payloads


def test_validation_of_mutated_payloads_matches_strict_parser(spark, mutated):
    for schema in (schemas.INVOICE, schemas.INVOICE_FOR_KPIS):
        results = collect_reject_reasons(spark, mutated, schema)
        assert [
            pair for pair in results if pair[1] != get_expected_reject_reason(pair[0])
        ] == []


def test_field_usage_of_mutated_payloads_matches_python_parser(spark, mutated):
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    expected = Counter()
    for payload in mutated:
        if get_expected_reject_reason(payload) != "not_json_object":
            document = json.loads(payload)
            items = document["items"] if isinstance(document.get("items"), list) else []
            objects = [
                ("", document),
                *(("items.", item) for item in items if isinstance(item, dict)),
            ]
            expected.update(
                {
                    (prefix + name, json_types.get(type(value), "number"))
                    for prefix, fields in objects
                    for name, value in fields.items()
                }
            )
    usage_df = topic_audits.field_usage(
        frame(spark, "invoice_messages", make_message_rows(*mutated))
    )
    assert {row[:2]: row[2] for row in collect_sorted_rows(usage_df)} == expected


def test_parsing_preserves_field_values(spark):
    items = [
        make_item(0.0001, -2, 71, NAN),
        make_item(3, 2**31 - 1, None, "NaN"),
        make_item(1, 1, "é\\", '"NaN" ' + "🎁\\" * 20_000),
    ]
    payload = make_payload("10:00:00.25", items=items, number="7")
    payload = payload.replace(": 3,", ": 99999999999999.9999,")
    parsed_df = invoices.parse_invoices(
        frame(spark, "invoice_messages", make_message_rows(payload))
    )
    items_df = invoices.item_lines(parsed_df)
    assert collect_sorted_rows(parsed_df.select("invoice_no", "timestamp")) == [
        (None, make_timestamp("10:00:00.25"))
    ]
    assert collect_sorted_rows(
        items_df.select("item_no", "sku", "title", "unit_price", "quantity")
    ) == [
        (1, "71", None, Decimal("0.0001"), -2),
        (2, None, "NaN", Decimal("99999999999999.9999"), 2**31 - 1),
        (3, "é\\", items[2]["title"], Decimal(1), 1),
    ]


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    messages_df = frame(spark, "invoice_messages", make_message_rows(b"a\xffb"))
    assert (
        messages_df.select(payloads.decode(col("msg_value"))).first()[0] == "a\ufffdb"
    )


TEXT_STRATEGY = st.none() | st.text(max_size=8)
LINE_STRATEGY = st.builds(
    line,
    invoice=st.sampled_from(["1", "C2", None]),
    code=TEXT_STRATEGY,
    quantity=st.integers(1 - 2**31, 2**31 - 1),
    time=st.datetimes(datetime(1990, 1, 1), datetime(2100, 1, 1)),
    price=st.decimals(-(10**13), 10**13, places=4),
    description=TEXT_STRATEGY,
    country=TEXT_STRATEGY,
)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(lines=st.lists(LINE_STRATEGY, min_size=10, max_size=30))
def test_encode_parse_round_trip(spark, lines):
    records_df = feeder.encode_records(
        feeder.assemble_invoices(frame(spark, "retail_lines", lines))
    )
    parsed_df = invoices.parse_invoices(
        records_df.select(col("value").alias("msg_value"))
    )
    sign = when(col("type") == "RETURN", -1).otherwise(1)
    items_df = invoices.item_lines(parsed_df).withColumn(
        "quantity", col("quantity") * sign
    )
    source_columns = (
        "stockcode",
        "description",
        "quantity",
        "invoicedate",
        "unitprice",
        "country",
    )
    assert collect_sorted_rows(
        items_df.select(
            "sku", "title", "quantity", "timestamp", "unit_price", "country"
        )
    ) == sort_rows([row[column] for column in source_columns] for row in lines)
