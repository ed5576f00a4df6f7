"""Tests that compare each plan's output with its reference SQL."""

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests import builders
from tests.support import LOW_LIMITS_CONF, assert_matches_sql, get_sample_dir
from tillflow.plans.catalog import PLANS
from tillflow.session import settings

PLANS_WITH_SQL = [name for name, plan in PLANS.items() if plan.sql]
PLANS_WITHOUT_SQL = [name for name, plan in PLANS.items() if not plan.sql]
PLANS_WITH_SIZE_CHECKS = [
    "nest_items",
    "assemble_invoices",
    "publish_invoice_messages",
    "lines_to_kpis_end_to_end",
    "late_invoice_report",
    "merge_topic_into_archive",
    "merge_exports_into_lines",
    "invoice_change_log",
    "recover_rejected_messages",
    "price_check_stream",
    "quick_return_match_stream",
    "price_outlier_lines",
    "returns_matched_to_orders",
    "returns_fifo_allocation",
    "bought_together_top5",
    "product_families",
    "repeat_basket_pairs",
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir):
    """Yield a future per selected test. Comparisons run concurrently because they mostly wait."""
    data_dirs = {"sample": get_sample_dir("sf0.01"), "empty": empty_dir}
    get_thread_session = cache(lambda _thread_id: spark.newSession())

    def compare_with_sql(name, tables):
        session = get_thread_session(threading.get_ident())
        data_dir = data_dirs.get(tables, awkward_dir)
        with settings(session, LOW_LIMITS_CONF if tables == "tight limits" else {}):
            assert_matches_sql(
                PLANS[name].run(session, data_dir), PLANS[name].sql, data_dir
            )

    # Run one comparison first: PySpark's lazy setup of foreachBatch callbacks is not thread-safe.
    compare_with_sql("invoice_summary_stream", "empty")
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(7) as pool:
        yield {
            test.name: pool.submit(compare_with_sql, **test.callspec.params)
            for test in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name, tables",
    [(name, "tight limits") for name in PLANS_WITH_SIZE_CHECKS]
    + [
        (name, tables)
        for name in PLANS_WITH_SQL
        for tables in ("sample", "awkward", "empty")
    ],
)
def test_plan_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_empty_tables_produce_no_predictions(spark, name, empty_dir):
    assert PLANS[name].run(spark, empty_dir).collect() == []
