"""Hourly order forecasts by country.

Each hourly forecast is the product of the global weekly total, the country's share of all orders,
and the country's hour-of-week seasonality. The seasonality of low-volume countries is shrunk
towards the global profile.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tillflow.functions.general import all_not_null
from tillflow.functions.measures import ORDER, line_type
from tillflow.functions.times import day_start
from tillflow.workspace import materialize

_HOURS_PER_WEEK = 7 * 24
_TREND_WEEKS = 8
# Prior strength: the order count at which observed seasonality and its prior have equal weight.
_SEASONALITY_PRIOR = 10_000


def forecast_hourly_orders(lines: DataFrame, cutoff: date, weeks: int = 4) -> DataFrame:
    """Forecast `weeks` weeks from `cutoff` using earlier orders, and include the actual counts."""
    cutoff_seconds = unix_seconds(day_start(cutoff))
    orders = lines.filter(
        all_not_null("invoicedate") & (line_type(col("quantity")) == ORDER)
    )
    hour = col("hour")
    hourly_counts = materialize(
        orders.select("invoiceno", "country", "invoicedate")
        .distinct()
        .groupBy(
            "country",
            floor((unix_seconds("invoicedate") - cutoff_seconds) / 3600).alias("hour"),
        )
        .count()
        .filter(hour < weeks * _HOURS_PER_WEEK)
    )
    # Safe to collect: one row per calendar hour, regardless of order volume.
    global_counts = dict(
        hourly_counts.filter(hour < 0).groupBy("hour").sum("count").collect()
    )
    weekly_matrix = _to_weekly_matrix(global_counts)

    # Map past hours onto the week before the cutoff to bound the number of slots per country.
    slot = when(hour < 0, pmod(hour, lit(_HOURS_PER_WEEK)) - _HOURS_PER_WEEK).otherwise(
        hour
    )
    countries = (
        hourly_counts.groupBy("country", slot.alias("slot"))
        .agg(F.sum("count").alias("count"))
        .groupBy("country")
        .agg(
            map_from_entries(collect_list(struct("slot", "count"))).alias("slots"),
            F.sum(when(col("slot") < 0, col("count"))).alias("past_orders"),
        )
        .filter(all_not_null("past_orders"))
    )
    past_orders = col("past_orders")
    hour_of_week = hour % _HOURS_PER_WEEK
    observed_count = coalesce(col("slots")[hour_of_week - _HOURS_PER_WEEK], lit(0))
    prior_count = (
        lit(_weekly_seasonality(weekly_matrix))[hour_of_week] * _SEASONALITY_PRIOR
    )
    seasonality = (observed_count + prior_count) / (past_orders + _SEASONALITY_PRIOR)
    level = lit(_forecast_weekly_totals(weekly_matrix, weeks))[
        (hour / _HOURS_PER_WEEK).cast("int")
    ]
    forecast_hours = explode(sequence(lit(0), lit(weeks * _HOURS_PER_WEEK - 1)))
    return countries.withColumn("hour", forecast_hours).select(
        "country",
        timestamp_seconds(cutoff_seconds + hour * 3600).alias("hour_start"),
        coalesce(col("slots")[hour], lit(0)).alias("actual_orders"),
        (level * past_orders / max(sum(global_counts.values()), 1) * seasonality).alias(
            "forecast_orders"
        ),
    )


def _to_weekly_matrix(orders_by_hour: dict[int, int]) -> np.ndarray:
    """Build a week-by-hour matrix, oldest week first, from counts keyed by negative hour offset."""
    num_weeks = -(min(orders_by_hour, default=-1) // _HOURS_PER_WEEK)
    hourly_counts = np.zeros(num_weeks * _HOURS_PER_WEEK)
    hourly_counts[list(orders_by_hour)] = list(orders_by_hour.values())
    return hourly_counts.reshape(num_weeks, _HOURS_PER_WEEK)


def _weekly_seasonality(weekly_matrix: np.ndarray) -> np.ndarray:
    """Return hour-of-week shares, shrunk towards the product of weekday and hour-of-day shares."""
    observed = weekly_matrix.sum(axis=0).reshape(7, 24)
    prior = (
        np.outer(observed.sum(axis=1), observed.sum(axis=0))
        / max(observed.sum(), 1) ** 2
    )
    return (
        (observed + prior * _SEASONALITY_PRIOR) / (observed.sum() + _SEASONALITY_PRIOR)
    ).ravel()


def _forecast_weekly_totals(weekly_matrix: np.ndarray, weeks: int) -> np.ndarray:
    """Extrapolate a linear trend from recent weekly totals, damping the slope by its variance."""
    # The first week of the history is usually incomplete.
    totals = (weekly_matrix[1:] if len(weekly_matrix) > 1 else weekly_matrix).sum(
        axis=1
    )[-_TREND_WEEKS:]
    week_offsets = np.arange(len(totals)) - (len(totals) - 1) / 2
    slope = 0.0
    if len(totals) > 3 and totals.std() > 0:
        (slope, _), covariance = np.polyfit(week_offsets, totals, 1, cov=True)
        slope *= slope**2 / (slope**2 + 4 * covariance[0, 0])
    return np.maximum(
        totals.mean() + slope * (week_offsets[-1] + np.arange(1, weeks + 1)), 0
    )
