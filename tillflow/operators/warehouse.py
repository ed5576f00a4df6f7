"""A star-schema warehouse: a ledger fact table with product, customer and country dimensions.

Each load publishes its new dimension members and facts to `load=<name>` with a single rename.
Loads are append-only, so surrogate keys stay stable. Concurrent loads are not supported.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.types import StructType

from tillflow.operators.ordered import scan_large_groups, running_sum
from tillflow.operators.skew import Lookup
from tillflow.schemas import RETAIL_LINES
from tillflow.session import configure
from tillflow.sources import folders

# Maps each dimension to its natural key column in the ledger.
DIMENSIONS = {"product": "stockcode", "customer": "customerid", "country": "country"}
KEYS = tuple(f"{name}_key" for name in DIMENSIONS)


class DimensionIntegrityError(ValueError):
    """Raised when a ledger line does not match exactly one member in each dimension."""


@dataclass(frozen=True)
class Warehouse:
    """Loads and reads the fact and dimension tables stored at `path`."""

    spark: SparkSession
    path: str

    def load(self, lines: DataFrame, name: str) -> None:
        """Append one fact per line and any new dimension members. No-op if `name` is already loaded.

        Natural keys are matched exactly, and nulls map to a single unknown member. A load that fails
        validation raises `DimensionIntegrityError` and is never visible to readers.
        """
        if not re.fullmatch(r"[\w.-]+", name):
            raise ValueError(f"{name!r} cannot name a load's folder")
        target = f"{self.path}/load={name}"
        if folders.exists(self.spark, target):
            return
        with folders.published(self.spark, target) as staging:
            facts = lines
            for dimension, column in DIMENSIONS.items():
                self._new_members(lines, dimension).write.parquet(
                    f"{staging}/{dimension}"
                )
                members = self._read(dimension, [*self._loads(), staging])
                # Wrap the join key in a struct to make the join null-safe.
                null_safe_key = {column: struct(column)}
                key_lookup = Lookup.of(members.withColumns(null_safe_key))
                facts = key_lookup.join(
                    facts.withColumns(null_safe_key), column, "left"
                ).drop(column)
            facts.write.parquet(f"{staging}/facts")
            _validate_facts(self._read("facts", [staging]), lines.count())

    def dimension(self, name: str) -> DataFrame:
        """Read one of `DIMENSIONS`: its natural key and 1-based surrogate key, `<name>_key`."""
        return self._read(name, self._loads())

    def facts(self) -> DataFrame:
        """Read the fact table: one row per ledger line, with surrogate keys replacing natural keys."""
        return self._read("facts", self._loads())

    def with_members(self, df: DataFrame) -> DataFrame:
        """Join `df` to each dimension to add the natural key columns."""
        for name in DIMENSIONS:
            df = Lookup.of(self.dimension(name)).join(df, f"{name}_key")
        return df

    def _new_members(self, lines: DataFrame, dimension: str) -> DataFrame:
        column = DIMENSIONS[dimension]
        surrogate_key = f"{dimension}_key"
        existing = self.dimension(dimension)
        new_members = lines.select(column).distinct().subtract(existing.select(column))
        numbered = scan_large_groups(
            new_members, [], [column], number=running_sum(lit(1))
        )
        return numbered.select(
            (col("number") + existing.count()).alias(surrogate_key), column
        )

    def _loads(self) -> list[str]:
        names = folders.list_partition_values(self.spark, self.path, "load")
        return [f"{self.path}/load={name}" for name in names]

    def _read(self, table: str, load_paths: list[str]) -> DataFrame:
        if table in DIMENSIONS:
            keys, columns = [f"{table}_key"], [DIMENSIONS[table]]
        else:
            keys, columns = KEYS, [
                c for c in RETAIL_LINES.names if c not in DIMENSIONS.values()
            ]
        schema = StructType([RETAIL_LINES[name] for name in columns])
        for key in keys:
            schema.add(key, "long")
        reader = configure(self.spark).read.schema(schema)
        return reader.parquet(*(f"{load_path}/{table}" for load_path in load_paths))


def _validate_facts(facts: DataFrame, line_count: int) -> None:
    counts = facts.agg(count("*"), *map(count, KEYS)).first()
    if set(counts) != {line_count}:
        raise DimensionIntegrityError(
            f"{line_count} lines gave {counts[0]} facts, with {counts[1:]} keys"
        )
