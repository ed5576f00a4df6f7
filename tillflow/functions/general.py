"""Shared helpers for sums, ratios and null checks with consistent edge-case handling."""

from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    explode,
    lit,
    try_divide,
    when,
)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this pushes down to Parquet."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def sum_or_zero(amount: Column) -> Column:
    """Sum the values, treating nulls as 0. The result is never null."""
    return coalesce(F.sum(amount), lit(0))


def sum_or_null(amount: Column) -> Column:
    """Sum the values, returning null if any value is null."""
    return when(bool_and(amount.isNotNull()), F.sum(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def meets_min_share(part: Column, total: Column, min_share: Fraction) -> Column:
    """Check that `part` is at least `min_share` of `total`, using exact arithmetic."""
    return part * min_share.denominator >= total * min_share.numerator


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so Catalyst cannot inline it."""
    return explode(array(expr))
