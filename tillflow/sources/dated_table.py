"""A date-partitioned Parquet table with atomic partition overwrites.

Overwriting Parquet in place loses data if the job fails midway, and a job cannot overwrite its own
input. Each write therefore adds a directory, `revision=N/<date column>=<date>/`, committed with an
atomic rename. Its manifest maps each date to a revision, so readers need only the latest manifest.
Files are never deleted. `superseded` lists the partition directories that a retention policy may
remove; the revision directories themselves must be kept. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tillflow.session import shuffle_partitions
from tillflow.sources import folders
from tillflow.sources.tables import create_empty_df

# Spark's partition name for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MANIFEST = "_manifest.json"
_REVISION_BITS = 24


def collect_partition_names(df: DataFrame, date: Column) -> list[str]:
    """Collect the distinct partition names in `df`. The result is bounded at one per date."""
    return [row[0] for row in df.select(partition_name(date)).distinct().collect()]


def partition_name(date: Column) -> Column:
    """Format a date as the value used in its partition directory name."""
    return coalesce(date.cast("string"), lit(_NULL_PARTITION))


@dataclass(frozen=True)
class DatedTable:
    """A date-partitioned table stored at `path`. `schema` includes the date column.

    With `compact`, writes are repartitioned by date to produce one file per date. This suits KPIs,
    which have a bounded row count per date. Otherwise, writes are rebalanced to split large dates.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    date_column: str = "day"
    compact: bool = True

    def exists(self) -> bool:
        """Return whether at least one write has been committed."""
        return folders.exists(self.spark, self._folder(1))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        empty_df = create_empty_df(self.spark, self.schema)
        paths = [
            self._folder(revision, name)
            for name, revision in self._manifest(self._newest()).items()
            if partitions is None or name in partitions
        ]
        if not paths:
            return empty_df
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*empty_df.columns)

    def replace(self, rows: DataFrame, emptied: Collection[str] = ()) -> None:
        """Overwrite the partitions present in `rows`, leaving the others unchanged.

        Partitions listed in `emptied` are overwritten even if `rows` has no data for them.
        """
        if self.compact:
            rows = rows.repartition(shuffle_partitions(self.spark), self.date_column)
        else:
            rows = rows.hint("rebalance", self.date_column)
        revision = self._newest() + 1
        with folders.published(self.spark, self._folder(revision)) as staging:
            rows.write.partitionBy(self.date_column).parquet(staging)
            for name in emptied:
                folders.create(self.spark, f"{staging}/{self.date_column}={name}")
            written_partitions = self._dates_in(staging)
            manifest = self._manifest(revision - 1) | dict.fromkeys(
                written_partitions, revision
            )
            folders.write_text(
                self.spark, f"{staging}/{_MANIFEST}", json.dumps(manifest)
            )

    def upsert(self, rows: DataFrame, keys: Collection[str]) -> None:
        """Upsert `rows` by `keys`, rewriting only the affected partitions.

        Each key must belong to one date. Materialize `rows` first, as it is read more than once.
        """
        affected_partitions = collect_partition_names(rows, col(self.date_column))
        if affected_partitions:
            existing_df = self.read(affected_partitions)
            unchanged_df = existing_df.join(
                rows, [existing_df[key].eqNullSafe(rows[key]) for key in keys], "anti"
            )
            self.replace(unchanged_df.unionByName(rows))

    def superseded(self) -> list[str]:
        """List the partition directories that the latest manifest no longer references."""
        latest_revision = self._newest()
        manifest = self._manifest(latest_revision)
        return [
            self._folder(revision, name)
            for revision in range(1, latest_revision)
            for name in self._dates_in(self._folder(revision))
            if manifest[name] != revision
        ]

    def _newest(self) -> int:
        """Return the latest revision number, or 0 if there is none.

        Revisions are contiguous, so a binary search avoids listing the directory.
        """
        latest_revision = 0
        for bit in reversed(range(_REVISION_BITS if self.exists() else 0)):
            if folders.exists(self.spark, self._folder(latest_revision + (1 << bit))):
                latest_revision += 1 << bit
        return latest_revision

    def _dates_in(self, path: str) -> list[str]:
        return folders.list_partition_values(self.spark, path, self.date_column)

    def _manifest(self, revision: int) -> dict[str, int]:
        """Map each date to its revision, listing directories for legacy tables with no manifest."""
        path = f"{self._folder(revision)}/{_MANIFEST}"
        if folders.exists(self.spark, path):
            return json.loads(folders.read_text(self.spark, path))
        revisions = range(1, revision + 1)
        return {
            name: rev for rev in revisions for name in self._dates_in(self._folder(rev))
        }

    def _folder(self, revision: int, partition: str | None = None) -> str:
        revision_dir = f"{self.path}/revision={revision}"
        return (
            f"{revision_dir}/{self.date_column}={partition}"
            if partition
            else revision_dir
        )
