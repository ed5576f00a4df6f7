"""Registry of all plans by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import (
    audits,
    baskets,
    customers,
    feeder,
    invoices,
    kpi_streams,
    maintenance,
    monitoring,
    predictions,
    products,
    trends,
)

_MODULES = (
    feeder,
    invoices,
    kpi_streams,
    monitoring,
    maintenance,
    audits,
    trends,
    products,
    customers,
    baskets,
    predictions,
)


@dataclass(frozen=True)
class Plan:
    """A plan function and, if its result is exact, the equivalent DuckDB SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the plan function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


PLANS = {
    name: Plan(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
