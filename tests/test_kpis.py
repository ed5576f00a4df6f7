"""Tests for invoice metrics and KPIs against hand-calculated expected values."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.builders import frame, make_item, make_message_rows, make_payload
from tests.support import make_timestamp, collect_sorted_rows
from tillflow.operators import invoices, kpis
from tillflow.plans.catalog import PLANS
from tillflow.session import settings


@pytest.fixture(scope="module")
def topic(spark):
    rows = make_message_rows(
        make_payload(
            "10:00:00", "ORDER", [make_item(2.5, 4), make_item(0.1, 5)], "FR", 1
        ),
        make_payload("10:00:30", "ORDER", [make_item(12.5, 1)], "DE", 2),
        make_payload("10:00:59.999999", "RETURN", [make_item(2.5, 2)], "FR", 3),
        make_payload("10:01:00", "ORDER", [make_item(2.5, 4)], "FR", 4),
        make_payload("10:01:10", "order", [make_item(2.5, 1)], "FR", 5),
        make_payload("10:03:00", "EXCHANGE", [make_item(0.1, 10)], "DE", 6),
        make_payload("10:04:00", "RETURN", [make_item(2.5, -2)], "DE", 7),
    )
    return frame(spark, "invoice_messages", rows)


def test_summary(topic):
    assert collect_sorted_rows(
        invoices.summarize(topic).drop("country", "timestamp")
    ) == [
        (1, Decimal("10.5"), 9, 1, 0),
        (2, Decimal("12.5"), 1, 1, 0),
        (3, -5, 2, 0, 1),
        (4, 10, 4, 1, 0),
        (5, Decimal("-2.5"), 1, 0, 0),
        (6, -1, 10, 0, 0),
        (7, 5, -2, 0, 1),
    ]


def test_summary_handles_empty_items_and_large_quantities(spark):
    rows = make_message_rows(
        make_payload(items=[]), make_payload(items=[make_item(0.0001, 2**31 - 1)] * 3)
    )
    summary_df = invoices.summarize(frame(spark, "invoice_messages", rows))
    assert collect_sorted_rows(summary_df.select("total_cost", "total_items")) == [
        (0, 0),
        (Decimal("644245.0941"), 6_442_450_941),
    ]


def test_time_kpis(topic):
    assert collect_sorted_rows(
        kpis.flatten_window(kpis.time_kpis(invoices.topic_invoices(topic)))
    ) == [
        (make_timestamp("10:00"), make_timestamp("10:01"), 2, 18.0, 6.0, 1 / 3),
        (make_timestamp("10:01"), make_timestamp("10:02"), 1, 7.5, 7.5, 0.0),
        (make_timestamp("10:03"), make_timestamp("10:04"), 0, -1.0, None, None),
        (make_timestamp("10:04"), make_timestamp("10:05"), 0, 5.0, 5.0, 1.0),
    ]


def test_country_kpis_with_custom_window_duration(topic):
    kpi_df = kpis.country_kpis(invoices.topic_invoices(topic), timedelta(minutes=2))
    assert collect_sorted_rows(kpis.flatten_window(kpi_df).drop("window_end")) == [
        (make_timestamp("10:00"), "DE", 1, 12.5, 0.0),
        (make_timestamp("10:00"), "FR", 2, 13.0, 1 / 3),
        (make_timestamp("10:02"), "DE", 0, -1.0, None),
        (make_timestamp("10:04"), "DE", 0, 5.0, 1.0),
    ]


@pytest.mark.parametrize("name", ["time_kpi", "kpi_week_over_week", "customer_rfm"])
def test_results_do_not_depend_on_session_time_zone_or_shuffle_partitions(
    spark, awkward_dir, name
):
    expected = collect_sorted_rows(PLANS[name].run(spark, awkward_dir))
    conf_overrides = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": 3,
    }
    with settings(spark, conf_overrides):
        assert collect_sorted_rows(PLANS[name].run(spark, awkward_dir)) == expected
