"""Tests for sketch-based plans against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import connect_duckdb, sort_rows, collect_sorted_rows, get_sample_dir
from tillflow.plans import customers, monitoring, products
from tillflow.plans.common import WATERMARK, WITH_TOPIC_INVOICES


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return get_sample_dir("sf0.1") if request.param == "sample" else awkward_dir


def assert_counts_are_close(estimated, exact):
    """Assert that rows match, allowing the last column an error of 1 or 5%, whichever is larger."""
    exact = sort_rows(exact.fetchall())
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert all(
        abs(a[-1] - b[-1]) <= max(1, 0.05 * b[-1]) for a, b in zip(estimated, exact)
    )


def test_approx_active_customers(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT DISTINCT day, country, count(DISTINCT customerid) OVER (
            PARTITION BY country ORDER BY day RANGE INTERVAL 27 DAY PRECEDING)
        FROM (
            SELECT DISTINCT invoicedate::DATE AS day, country, customerid FROM retail_lines
            WHERE customerid IS NOT NULL AND invoicedate IS NOT NULL AND quantity > 0)"""
    )
    assert_counts_are_close(
        collect_sorted_rows(customers.approx_active_customers(spark, data_dir)), exact
    )


def test_approx_distinct_products(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""{WITH_TOPIC_INVOICES}
        SELECT window_start, count(*),
            list_unique(flatten(list(list_transform(items, lambda i: i.sku))))
        FROM invoices WHERE window_end <= {WATERMARK} GROUP BY window_start""")
    estimates = monitoring.approx_distinct_products_stream(spark, data_dir)
    assert_counts_are_close(collect_sorted_rows(estimates), exact)


def test_approx_order_value_percentiles(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""{WITH_TOPIC_INVOICES}
        SELECT time_bucket(INTERVAL 10 MINUTE, timestamp) AS opens, list_sort(list(total_cost))
        FROM invoices WHERE type = 'ORDER' AND opens + INTERVAL 10 MINUTE <= {WATERMARK}
        GROUP BY opens ORDER BY opens""")
    estimates = collect_sorted_rows(
        monitoring.approx_order_value_stream(spark, data_dir)
    )
    for estimate, (expected_start, costs) in zip(
        estimates, exact.fetchall(), strict=True
    ):
        window_start, n_orders, *percentiles = estimate
        values = [float(cost) for cost in costs]
        assert (window_start, n_orders) == (expected_start, len(values))
        for quantile, value in zip((0.5, 0.95), percentiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.01 * n_orders + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n_orders <= max_rank + tolerance
            )


def test_approx_heavy_hitter_products(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT date_trunc('month', invoicedate)::DATE AS first_day, stockcode,
            sum(count(*)) OVER (PARTITION BY first_day), count(*)
        FROM retail_lines WHERE stockcode IS NOT NULL AND invoicedate IS NOT NULL
        GROUP BY first_day, stockcode"""
    )
    heavy_hitters_df = products.approx_heavy_products(spark, data_dir)
    estimates = {row[:3]: row[3] for row in collect_sorted_rows(heavy_hitters_df)}
    for month, code, month_total, line_count in exact.fetchall():
        estimate = estimates.pop((month, code, month_total), None)
        if estimate is None:
            assert line_count < 0.01 * month_total
        else:
            assert line_count >= 0.005 * month_total >= abs(estimate - line_count)
    assert estimates == {}
