"""Repeat-purchase probability for existing customers, by logistic regression on order history."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_diff,
    lit,
    log1p,
    to_date,
    when,
)

from tillflow.operators.customers import customer_orders
from tillflow.workspace import materialize

_RECENT_DAYS = 90


def score_customers(
    lines: DataFrame, cutoff: date, horizon: timedelta = timedelta(days=60)
) -> DataFrame:
    """Predict each customer's `probability` of ordering within `horizon` of `cutoff`.

    The actual outcome is returned as `ordered_again`. The model is trained on a snapshot taken one
    horizon earlier, so all training labels are observed before the cutoff.
    """
    order_days = materialize(
        customer_orders(lines)
        .groupBy("customerid", to_date("invoicedate").alias("day"))
        .agg(F.max("invoicedate").alias("time"))
    )
    training = materialize(
        _build_feature_snapshot(order_days, cutoff - horizon, horizon)
    )
    scoring = _build_feature_snapshot(order_days, cutoff, horizon)
    num_customers, num_positives = training.agg(
        count("*"), count_if(col("ordered_again") == 1)
    ).first()
    if 0 < num_positives < num_customers:
        regression = LogisticRegression(
            labelCol="ordered_again",
            probabilityCol="chances",
            regParam=1 / num_customers,
            tol=1e-5,
        )
        scoring = regression.fit(training).transform(scoring)
        probability = vector_to_array(col("chances"))[1]
    else:
        probability = lit((num_positives + 1) / (num_customers + 2))
    return scoring.select(
        "customerid",
        "last_order",
        "ordered_again",
        F.round(probability, 6).alias("probability"),
    )


def _build_feature_snapshot(
    order_days: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build pre-cutoff `features` and a post-cutoff label for each customer known at `cutoff`."""
    age_days = date_diff(lit(cutoff), "day")
    is_before_cutoff = age_days > 0
    features = (
        F.min(when(is_before_cutoff, age_days)),
        F.max(when(is_before_cutoff, age_days)),
        count_if(is_before_cutoff),
        count_if(is_before_cutoff & (age_days <= _RECENT_DAYS)),
    )
    customers = order_days.groupBy("customerid").agg(
        F.max(when(is_before_cutoff, col("time"))).alias("last_order"),
        F.max(~is_before_cutoff & (age_days > -horizon.days))
        .cast("int")
        .alias("ordered_again"),
        array(*map(log1p, features)).alias("features"),
    )
    existing_customers = customers.filter(col("last_order").isNotNull())
    return existing_customers.withColumn("features", array_to_vector(col("features")))
