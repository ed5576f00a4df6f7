"""Tests for the physical plan properties that determine how jobs scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import EXPORT_HEADER
from tests.support import get_sample_dir
from tillflow.functions import payloads
from tillflow.operators import feeder, invoices, kpis, products, topic_audits, trends
from tillflow.operators.skew import Lookup
from tillflow.session import settings
from tillflow.sources import tables


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_kpis_parse_json_once_and_shuffle_only_partial_aggregates(spark, explain):
    messages_df = tables.invoice_messages(
        spark, get_sample_dir("sf0.001"), spread=False
    )
    plan = explain(kpis.country_kpis(invoices.topic_invoices(messages_df)))
    assert plan.count("StructField(country,") == 1
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert count_plan_nodes(plan, "Exchange") == 1 and "partial_sum" in plan
    assert "ReadSchema: struct<msg_value:binary>" in plan
    assert "title" not in plan and "Python" not in plan


def test_archive_reports_prune_sku_and_title_fields(spark, explain):
    archive_df = tables.invoice_archive(spark, get_sample_dir("sf0.001"))
    plan = explain(trends.rollup(invoices.archived_invoices(archive_df)))
    assert "items:array<struct<unit_price:decimal(18,4),quantity:int>>" in plan
    assert "IsNotNull(event_time)" in plan and count_plan_nodes(plan, "Scan") == 1


def test_rankings_apply_window_group_limit_before_shuffle(spark, explain):
    plan = explain(
        products.best_sellers(tables.retail_lines(spark, get_sample_dir("sf0.001")))
    )
    assert count_plan_nodes(plan, "WindowGroupLimit") == 2


def test_lookup_is_broadcast_only_within_size_limit(spark, explain, any_limits):
    lines_df = tables.retail_lines(spark, get_sample_dir("sf0.001"))
    price_lookup = Lookup.of(products.latest_prices(lines_df))
    plan = explain(price_lookup.join(lines_df, "stockcode"))
    assert count_plan_nodes(plan, "BroadcastExchange") == price_lookup.fits_broadcast


def test_feeder_shuffles_lines_once_and_samples_keys(spark, explain, monkeypatch):
    lookup_plans = []

    def capture_lookup_plan(df, original_of=Lookup.of):
        lookup_plans.append(explain(df))
        return original_of(df)

    monkeypatch.setattr(Lookup, "of", capture_lookup_plan)
    lines_df = tables.retail_lines(spark, get_sample_dir("sf0.001"))
    assert (
        count_plan_nodes(
            explain(feeder.encode_records(feeder.assemble_invoices(lines_df))),
            "Exchange",
        )
        == 1
    )
    assert [count_plan_nodes(plan, "Sample") for plan in lookup_plans] == [1]


def test_lines_are_nested_only_after_shuffle(spark, explain):
    plan = explain(
        feeder.assemble_invoices(tables.retail_lines(spark, get_sample_dir("sf0.001")))
    )
    node_names = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert node_names[: node_names.index("Exchange")] == ["Scan", "Project"]


def test_late_invoice_report_fetches_payloads_without_reparsing(spark, explain):
    messages_df = tables.invoice_messages(spark, get_sample_dir("sf0.001"))
    plan = explain(topic_audits.late_invoices(messages_df))
    assert "msg_value" in plan and "from_json" not in plan


def test_future_timestamp_prefilter_selects_few_payloads_for_reparsing(spark):
    messages_df = tables.invoice_messages(spark, get_sample_dir("sf0.01"))
    max_timestamp = col("broker_time") + timedelta(minutes=1)
    payload = col("msg_value").cast("string")
    is_future = col("timestamp") > max_timestamp
    candidates_df = messages_df.filter(
        payloads.may_have_timestamp_after(payload, max_timestamp)
    )
    future_dfs = [
        invoices.topic_invoices(df).filter(is_future)
        for df in (messages_df, candidates_df)
    ]
    assert (
        0
        < future_dfs[0].count()
        == future_dfs[1].count()
        <= candidates_df.count()
        < 0.05 * messages_df.count()
    )


def test_peak_order_rate_partitions_each_minute_by_slice(spark, explain):
    orders_df = invoices.archived_orders(
        tables.invoice_archive(spark, get_sample_dir("sf0.001"))
    )
    plan = explain(trends.peak_order_rate(orders_df))
    assert re.search(r"hashpartitioning\(country#\d+, minute#\d+, _slice#", plan)


def test_csv_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text(
        EXPORT_HEADER + "\n1,A,mug,1,,2.5,1,FR" * 3_000
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        lines_df = tables.read_lines_csv(spark, str(tmp_path))
        partition_sizes = [
            size for _, size in lines_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert len(partition_sizes) > 2 and sum(partition_sizes) == 3_000
