"""Forecasts and scores from models trained on historical data, alongside actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.models import (
    forecast,
    recommendations,
    repeat_purchase,
    return_risk,
    segments,
)
from tillflow.models.unusual_invoices import SCORE_SCHEMA, InvoiceProfile
from tillflow.operators.invoices import archived_invoices
from tillflow.plans.common import money_as_double, run_stream_to_completion
from tillflow.sources.tables import invoice_archive, read_parquet, retail_lines


def hourly_order_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 4)
) -> DataFrame:
    """Return forecast and actual hourly orders per country for the four weeks from `cutoff`."""
    return forecast.forecast_hourly_orders(retail_lines(spark, data_dir), cutoff)


def return_risk_scores(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2024, 1, 1),
    score_from: date = date(2024, 2, 1),
    score_before: date = date(2024, 3, 1),
) -> DataFrame:
    """Predict the 30-day return probability of each purchase in the scoring period."""
    lines_df = retail_lines(spark, data_dir)
    return return_risk.score_purchases(lines_df, train_before, score_from, score_before)


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 1)
) -> DataFrame:
    """Predict the probability that each customer known at `cutoff` orders again within 60 days."""
    return repeat_purchase.score_customers(retail_lines(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 1)
) -> DataFrame:
    """Recommend ten products to each customer that they had not bought by `cutoff`."""
    return recommendations.recommend(retail_lines(spark, data_dir), cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return money_as_double(segments.segment_customers(retail_lines(spark, data_dir)))


def unusual_invoice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed invoice against the archive to detect fraud and data entry errors."""
    profile = InvoiceProfile.learn(archived_invoices(invoice_archive(spark, data_dir)))
    output = run_stream_to_completion(
        spark, data_dir, "invoice_scores", profile.start_scoring
    )
    return read_parquet(spark, output.path, SCORE_SCHEMA).drop("batch")
