"""Join and grouping utilities for data skewed by hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from tillflow.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, SizeLimit
from tillflow.workspace import materialize

_SALT_BUCKETS = 16
# Expected sample rows for a group at the size limit. Groups above half of this are hot key candidates.
_SAMPLE_ROWS_AT_LIMIT = 200
# A small table is scanned with one task per core. Grouping needs more memory, so use more tasks.
_MIN_TASKS_PER_CORE = 3


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of known size, for joining to a much larger table."""

    frame: DataFrame
    rows: int
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize `df`, count its rows and estimate its in-memory size from its JSON length."""
        materialized = materialize(df)
        row_bytes = octet_length(to_json(struct("*")))
        row_count, size_bytes = materialized.agg(count("*"), F.sum(row_bytes)).first()
        return cls(
            materialized,
            row_count,
            (size_bytes or 0) <= MAX_BROADCAST_BYTES.value(df.sparkSession),
        )

    def hinted(self, df: DataFrame | None = None) -> DataFrame:
        """Return the lookup table, or a `df` no larger than it, with a broadcast hint if it fits.

        Otherwise hint a sort-merge join and rely on adaptive execution to split skewed partitions.
        """
        df = self.frame if df is None else df
        return broadcast(df) if self.fits_broadcast else df.hint("merge")

    def join(
        self, facts: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `facts` (left side) to the lookup table.

        Streaming queries cannot rely on adaptive execution, so their shuffle joins are salted instead.
        """
        join_keys = [on] if isinstance(on, str) else list(on)
        if self.fits_broadcast or not facts.isStreaming:
            return facts.join(self.hinted(), join_keys, how)
        salted = facts.withColumn(
            "_salt", pmod(F.hash(*facts.columns), lit(_SALT_BUCKETS))
        )
        replicated = self.frame.withColumn(
            "_salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
        )
        return salted.join(self.hinted(replicated), [*join_keys, "_salt"], how).drop(
            "_salt"
        )


def split_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    group_limit: SizeLimit = MAX_GROUP_ROWS,
    task_limit: SizeLimit | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows of regular groups, which fit in one task, and rows of hot groups.

    The second DataFrame is None if no group exceeds `group_limit`; otherwise it includes the group
    size as `group_rows`. Key comparison is null-safe. Every row appears in exactly one output.

    To avoid shuffling all keys, only candidate groups found in a small sample are counted exactly.
    The probability of missing a hot group is below 1e-14, and a miss only affects performance.

    If `task_limit` is set, the first DataFrame is repartitioned by `keys` into partitions of up to
    roughly that many rows. The partition count is estimated from the same sample.
    """
    spark = df.sparkSession
    max_rows = group_limit.value(spark)
    keyed = df.select("*", struct(*keys).alias("_group"))
    group_keys = keyed.select("_group")

    sample = group_keys
    fraction = 1
    threshold = max_rows
    if max_rows > _SAMPLE_ROWS_AT_LIMIT:
        fraction = _SAMPLE_ROWS_AT_LIMIT / max_rows
        threshold = _SAMPLE_ROWS_AT_LIMIT // 2
        sample = group_keys.sample(fraction, seed=0)
    if task_limit is None:
        hot_keys = _find_large_groups(threshold, sample)
        num_partitions = None
    else:
        hot_keys, sample_size = _find_large_groups_with_total(threshold, sample)
        required_partitions = ceil(sample_size / fraction / task_limit.value(spark))
        num_partitions = max(
            required_partitions,
            _MIN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    if fraction < 1 and hot_keys.rows > 0:
        hot_keys = _find_large_groups(
            max_rows, hot_keys.join(group_keys, "_group", "semi")
        )

    regular_df, hot_df = df, None
    if hot_keys.rows > 0:
        regular_df = hot_keys.join(keyed, "_group", "anti").drop("_group")
        hot_df = hot_keys.join(keyed, "_group").drop("_group")
    return (
        regular_df.repartition(num_partitions, *keys) if num_partitions else regular_df
    ), hot_df


def _find_large_groups(threshold: int, group_keys: DataFrame) -> Lookup:
    group_sizes = group_keys.groupBy("_group").agg(count("*").alias("group_rows"))
    return Lookup.of(group_sizes.filter(col("group_rows") > threshold))


def _find_large_groups_with_total(
    threshold: int, group_keys: DataFrame
) -> tuple[Lookup, int]:
    """Return the groups with more than `threshold` rows and the total row count, in a single pass."""
    # Only the rollup's grand total has a null `_group`: a struct of null keys is itself non-null.
    is_total = col("_group").isNull()
    group_sizes = group_keys.rollup("_group").agg(count("*").alias("group_rows"))
    lookup = Lookup.of(group_sizes.filter(is_total | (col("group_rows") > threshold)))
    totals = [row.group_rows for row in lookup.frame.filter(is_total).collect()]
    large_groups = replace(
        lookup, frame=lookup.frame.filter(~is_total), rows=lookup.rows - len(totals)
    )
    return large_groups, sum(totals)
