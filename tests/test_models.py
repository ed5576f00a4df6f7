"""Tests that models report exact actuals, beat baselines on held-out data and avoid data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.builders import (
    make_archive_row,
    frame,
    make_item,
    line,
    make_message_rows,
    make_payload,
)
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    normalize_arrow_table,
    collect_sorted_rows,
    get_sample_dir,
)
from tillflow.models import (
    forecast,
    recommendations,
    repeat_purchase,
    return_risk,
    segments,
)
from tillflow.models.unusual_invoices import InvoiceProfile
from tillflow.operators.invoices import archived_invoices, parse_invoices
from tillflow.plans import predictions
from tillflow.plans.common import WITH_TOPIC_INVOICES
from tillflow.sources.tables import retail_lines
from tillflow.workspace import materialize

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
ORDERS_SQL = """(
    SELECT * FROM retail_lines
    WHERE customerid IS NOT NULL AND invoicedate IS NOT NULL AND quantity > 0)"""


@pytest.fixture(params=["sf0.01", "sf0.1", "awkward"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_sample_dir(request.param)


@pytest.fixture
def has_patterns(data_dir, awkward_dir):
    """Return whether the dataset has learnable patterns; the edge-case tables are random."""
    return data_dir != awkward_dir


def to_pandas(df):
    return normalize_arrow_table(df.toArrow()).to_pandas()


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    num_negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].mean() - (num_positives + 1) / 2) / num_negatives


def test_forecast(spark, data_dir, has_patterns):
    result_df = materialize(predictions.hourly_order_forecast(spark, data_dir))
    reference_sql = """
    WITH counts AS (
        SELECT country, date_diff('hour', TIMESTAMP '2024-03-04', invoicedate) AS h, count(*) AS n
        FROM (
            SELECT DISTINCT invoiceno, country, invoicedate FROM retail_lines
            WHERE invoicedate IS NOT NULL AND coalesce(quantity, 0) >= 0
        ) GROUP BY ALL
    ), grid AS (
        SELECT country, unnest(range(672)) AS h, flat FROM (
            SELECT country, coalesce(sum(n) FILTER (h >= -672), 0) / 672 AS flat
            FROM counts WHERE h < 0 GROUP BY country)
    )
    SELECT g.country, TIMESTAMP '2024-03-04' + to_hours(g.h) AS hour_start,
        coalesce(a.n, 0) AS actual_orders, flat, coalesce(b.n, 0) AS last_week
    FROM grid g
    LEFT JOIN counts a ON a.country IS NOT DISTINCT FROM g.country AND a.h = g.h
    LEFT JOIN counts b ON b.country IS NOT DISTINCT FROM g.country AND b.h = g.h % 168 - 168"""
    actuals_sql = f"SELECT country, hour_start, actual_orders FROM ({reference_sql})"
    assert_matches_sql(result_df.drop("forecast_orders"), actuals_sql, data_dir)
    result_pdf = to_pandas(result_df)
    baseline_pdf = connect_duckdb(data_dir).sql(reference_sql).df()
    assert (result_pdf.forecast_orders >= 0).all() and np.isfinite(
        result_pdf.forecast_orders
    ).all()
    if has_patterns:
        squared_error = (
            (result_pdf.forecast_orders - result_pdf.actual_orders) ** 2
        ).sum()
        assert (
            squared_error
            <= 0.75 * ((baseline_pdf.last_week - baseline_pdf.actual_orders) ** 2).sum()
        )
        assert (
            squared_error
            <= ((baseline_pdf["flat"] - baseline_pdf.actual_orders) ** 2).sum()
        )


def test_return_risk(spark, data_dir, has_patterns):
    result_df = materialize(predictions.return_risk_scores(spark, data_dir))
    reference_sql = f"""
    WITH purchases AS (
        SELECT DISTINCT invoiceno, customerid, stockcode, invoicedate, EXISTS (
            FROM retail_lines r WHERE r.quantity < 0 AND r.customerid = p.customerid
                AND r.stockcode = p.stockcode
                AND r.invoicedate BETWEEN p.invoicedate AND p.invoicedate + INTERVAL 720 HOUR
        )::INT AS returned
        FROM {ORDERS_SQL} p WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL
    )
    SELECT *, coalesce(
        avg(returned) FILTER (invoicedate < '2024-01-01') OVER (PARTITION BY stockcode),
        avg(returned) FILTER (invoicedate < '2024-01-01') OVER ()) AS product_rate
    FROM purchases QUALIFY date_trunc('month', invoicedate) = '2024-02-01'"""
    actuals_sql = f"SELECT * EXCLUDE product_rate FROM ({reference_sql})"
    assert_matches_sql(result_df.drop("risk"), actuals_sql, data_dir)
    result_pdf = to_pandas(result_df)
    baseline_pdf = connect_duckdb(data_dir).sql(reference_sql).df()
    assert result_pdf.risk.between(0, 1).all()
    if has_patterns:
        product_rate_auc = compute_roc_auc(
            baseline_pdf.product_rate, baseline_pdf.returned
        )
        assert (
            compute_roc_auc(result_pdf.risk, result_pdf.returned)
            >= product_rate_auc - 0.02
        )


def test_repeat_purchase(spark, data_dir, has_patterns):
    result_df = materialize(predictions.repeat_purchase_scores(spark, data_dir))
    reference_sql = f"""
    SELECT customerid, max(invoicedate) FILTER (invoicedate < '2024-02-01') AS last_order,
        max(invoicedate >= '2024-02-01' AND invoicedate < '2024-04-01')::INT AS ordered_again
    FROM {ORDERS_SQL} GROUP BY customerid HAVING last_order IS NOT NULL"""
    assert_matches_sql(result_df.drop("probability"), reference_sql, data_dir)
    result_pdf = to_pandas(result_df)
    assert result_pdf.probability.between(0, 1).all()
    if has_patterns:
        recency_auc = compute_roc_auc(result_pdf.last_order, result_pdf.ordered_again)
        assert (
            compute_roc_auc(result_pdf.probability, result_pdf.ordered_again)
            >= recency_auc
        )
        baseline_brier_score = result_pdf.ordered_again.var(ddof=0)
        assert (
            (result_pdf.probability - result_pdf.ordered_again) ** 2
        ).mean() < baseline_brier_score


def test_recommendations(spark, data_dir, has_patterns):
    result_pdf = to_pandas(predictions.product_recommendations(spark, data_dir))
    orders_pdf = (
        connect_duckdb(data_dir)
        .sql(f"FROM {ORDERS_SQL} WHERE stockcode IS NOT NULL")
        .df()
    )
    train_pdf, holdout_pdf = (
        orders_pdf[(orders_pdf.invoicedate < "2024-02-01") == is_train]
        for is_train in (True, False)
    )
    buyer_counts = train_pdf.groupby("stockcode").customerid.nunique()
    popular_codes = sorted(
        buyer_counts.index, key=lambda code: (-buyer_counts[code], code)
    )
    train_purchases, holdout_purchases = (
        pdf.groupby("customerid").stockcode.agg(set) for pdf in (train_pdf, holdout_pdf)
    )
    assert set(result_pdf.customerid) == {
        c for c, codes in train_purchases.items() if len(codes) < len(popular_codes)
    }
    hits = baseline_hits = 0
    for customer, customer_pdf in result_pdf.sort_values("rec_rank").groupby(
        "customerid"
    ):
        train_codes, holdout_codes = train_purchases[customer], holdout_purchases.get(
            customer, set()
        )
        eligible_codes = [code for code in popular_codes if code not in train_codes]
        assert list(customer_pdf.rec_rank) == list(
            range(1, min(10, len(eligible_codes)) + 1)
        )
        assert customer_pdf.stockcode.is_unique and set(customer_pdf.stockcode) <= set(
            eligible_codes
        )
        assert customer_pdf.score.is_monotonic_decreasing
        hits += len(holdout_codes & set(customer_pdf.stockcode))
        baseline_hits += len(holdout_codes & set(eligible_codes[:10]))
    if has_patterns:
        assert hits > 1.1 * baseline_hits


def test_segments(spark, data_dir):
    result_df = materialize(predictions.customer_segments(spark, data_dir))
    reference_sql = f"""
    SELECT customerid,
        (max(max(invoicedate::DATE)) OVER () - max(invoicedate::DATE))::INT AS recency_days,
        count(DISTINCT invoiceno) AS frequency,
        sum(quantity::DECIMAL(20, 0) * unitprice)::DOUBLE AS spend
    FROM {ORDERS_SQL} WHERE invoiceno IS NOT NULL AND unitprice > 0 GROUP BY customerid"""
    assert_matches_sql(result_df.drop("segment"), reference_sql, data_dir)
    result_pdf = to_pandas(result_df).sort_values(["spend", "customerid"])
    log_rfm = np.log1p(
        result_pdf[["recency_days", "frequency", "spend"]].to_numpy(float)
    )
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = result_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))

    def compute_squared_distances(assignments):
        centroids = np.array(
            [features[assignments == cluster].mean(axis=0) for cluster in range(5)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(features)), assignments], distances.min(axis=1)

    assigned_distances, nearest_distances = compute_squared_distances(labels)
    assert (assigned_distances <= nearest_distances + 1e-9).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= compute_squared_distances(np.arange(len(features)) * 5 // len(features))[
            0
        ].sum()
    )


@pytest.mark.parametrize("prices", ["1", "111112", "1" * 30 + "2345"])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, prices):
    lines = [
        line(price=price, customer=customer_id)
        for customer_id, price in enumerate(prices)
    ]
    result_df = segments.segment_customers(frame(spark, "retail_lines", lines))
    pairs = collect_sorted_rows(result_df.select("spend", "segment").distinct())
    assert len(pairs) == len({segment for _, segment in pairs}) == len(set(prices))


@pytest.mark.parametrize(
    "predict",
    [
        lambda df: forecast.forecast_hourly_orders(df, FEBRUARY).drop("actual_orders"),
        lambda df: repeat_purchase.score_customers(df, FEBRUARY).drop("ordered_again"),
        lambda df: recommendations.recommend(df, FEBRUARY),
    ],
    ids=["forecast", "repeat purchase", "recommendations"],
)
def test_future_rows_do_not_leak_into_predictions(spark, predict):
    lines_df = retail_lines(spark, get_sample_dir("sf0.001"))
    assert collect_sorted_rows(predict(lines_df)) == collect_sorted_rows(
        predict(lines_df.where("invoicedate < '2024-02-01'"))
    )


def test_future_returns_do_not_leak_into_risk_scores(spark, any_limits):
    def collect_risk_scores(df):
        scored_df = return_risk.score_purchases(df, JANUARY, FEBRUARY, MARCH)
        return collect_sorted_rows(scored_df.drop("returned"))

    lines_df = retail_lines(spark, get_sample_dir("sf0.001"))
    assert collect_risk_scores(lines_df) == collect_risk_scores(
        lines_df.where("invoicedate < '2024-02-01' OR quantity > 0")
    )
    with pytest.raises(ValueError):
        return_risk.score_purchases(lines_df, FEBRUARY, FEBRUARY, MARCH)


def test_injected_anomalies_are_flagged_with_reason(spark):
    normal_rows = [make_archive_row(quantity=2 ** (n % 9)) for n in range(3000)]
    archive_df = frame(spark, "invoice_archive", normal_rows)
    message_rows = make_message_rows(
        make_payload(items=[make_item(2.5, 4)]),
        make_payload(items=[make_item(250, 1)]),
        make_payload(items=[make_item(0.0025, 100_000, sku="new")]),
        make_payload(items=[make_item()] * 40),
    )
    profile = InvoiceProfile.learn(archived_invoices(archive_df))
    scored_df = profile.score(
        parse_invoices(frame(spark, "invoice_messages", message_rows))
    )
    assert collect_sorted_rows(
        scored_df.select("msg_offset", when(col("needs_review"), col("reason")))
    ) == [
        (0, None),
        (1, "item_price"),
        (2, "item_quantity"),
        (3, "line_count"),
    ]


def test_every_streamed_invoice_is_scored_and_few_need_review(
    spark, data_dir, has_patterns
):
    result_df = predictions.unusual_invoice_scores(spark, data_dir)
    reference_sql = (
        f"{WITH_TOPIC_INVOICES} SELECT msg_partition, msg_offset FROM invoices"
    )
    assert_matches_sql(
        result_df.select("msg_partition", "msg_offset"), reference_sql, data_dir
    )
    if has_patterns:
        assert 0 < to_pandas(result_df).needs_review.mean() < 0.05
