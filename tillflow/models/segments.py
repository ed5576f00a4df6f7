"""Customer segmentation by k-means on recency, frequency and spend (RFM).

Centroids are initialized from spend quantiles rather than at random, an option MLlib's k-means
does not offer. The result is deterministic and never worse than the quantile split. Each iteration
is one aggregation that returns a row per segment.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    expr,
    floor,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillflow.operators import ordered
from tillflow.operators.customers import recency_frequency_monetary

_RFM_COLUMNS = ("recency_days", "frequency", "spend")
_SCALED_COLUMNS = tuple(f"scaled_{name}" for name in _RFM_COLUMNS)
# Squared distances below this are rounding noise.
_DISTANCE_EPSILON = 1e-20

Centroids = Mapping[int, Sequence[float]]


def segment_customers(
    lines: DataFrame, num_segments: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """Return the RFM metrics and zero-based `segment` of each customer with a purchase.

    Iteration stops only when the fraction of customers closer to another segment's centroid is at
    most `tolerance`. Each iteration lowers the sum of squared distances, guaranteeing convergence.
    """
    sales = lines.filter((F.col("quantity") > 0) & (F.col("unitprice") > 0))
    customers = recency_frequency_monetary(sales).withColumnRenamed("monetary", "spend")
    sort_keys = ["spend", "customerid"]
    points = ordered.with_even_slices(_standardize_features(customers), sort_keys)
    ranked = ordered.scan_in_slices(
        points,
        by=[],
        order=sort_keys,
        slices=F.col("slice"),
        place=ordered.running_sum(lit(1)),
        places=ordered.group_sum(lit(1)),
    )
    spend_quantile = floor((F.col("place") - 1) * num_segments / F.col("places")).cast(
        "int"
    )
    centroids, _ = _compute_centroids(ranked, spend_quantile, spend_quantile)

    segment = lit(-1)
    while centroids:
        centroids, reseeded = _reseed_empty_segments(points, centroids, num_segments)
        nearest_segment = _nearest_centroid(centroids)["segment"]
        centroids, reassigned_fraction = _compute_centroids(
            points, nearest_segment, segment
        )
        if reassigned_fraction <= tolerance and not reseeded:
            break
        segment = nearest_segment
    return points.select("customerid", *_RFM_COLUMNS, segment.alias("segment"))


def _standardize_features(customers: DataFrame) -> DataFrame:
    """Add the log1p of each RFM metric, scaled to zero mean and unit variance (0 if constant)."""
    log_cols = [log1p(name) for name in _RFM_COLUMNS]
    moments = customers.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    return customers.withColumns(
        {
            name: (col - mean) / stddev if stddev else lit(0.0)
            for name, col, (mean, stddev) in zip(_SCALED_COLUMNS, log_cols, moments)
        }
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `segment`."""

    def build_distance_sql(segment: int) -> str:
        terms = (
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(_SCALED_COLUMNS, centroids[segment])
        )
        return f"struct({' + '.join(terms)} AS distance, {segment} AS segment)"

    return expr(f"array_min(array({', '.join(map(build_distance_sql, centroids))}))")


def _compute_centroids(
    points: DataFrame, segment: Column, previous_segment: Column
) -> tuple[Centroids, float]:
    """Return each segment's centroid and the fraction of points that changed segment."""
    rows = (
        points.groupBy(segment.alias("segment"))
        .agg(
            array(*map(avg, _SCALED_COLUMNS)).alias("centre"),
            count("*").alias("members"),
            count_if(segment != previous_segment).alias("moved"),
        )
        .collect()
    )
    num_reassigned = sum(row.moved for row in rows)
    num_points = sum(row.members for row in rows)
    return {row.segment: row.centre for row in rows}, num_reassigned / max(
        num_points, 1
    )


def _reseed_empty_segments(
    points: DataFrame, centroids: Centroids, num_segments: int
) -> tuple[Centroids, bool]:
    """Reseed each empty segment at the point farthest from all centroids, unless it lies on one."""
    new_centroids = dict(centroids)
    for segment in sorted(set(range(num_segments)) - set(centroids)):
        distance, *point = points.agg(
            F.max(
                struct(_nearest_centroid(new_centroids)["distance"], *_SCALED_COLUMNS)
            )
        ).first()[0]
        if distance > _DISTANCE_EPSILON:
            new_centroids[segment] = point
    return new_centroids, len(new_centroids) > len(centroids)
