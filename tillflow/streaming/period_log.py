"""Append-only log of streaming rows, partitioned by event time as `period=P/batch=N`.

A batch lists and reads only the periods it affects, so its cost does not grow with the stream's
history, and late rows can be matched to nearby events regardless of when those arrived.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, unix_seconds

from tillflow.functions.times import TEN_MINUTES
from tillflow.session import configure
from tillflow.sources import folders
from tillflow.streaming.outputs import write_batch

PERIOD = TEN_MINUTES


def with_period(df: DataFrame) -> DataFrame:
    """Add `period`, the number of whole `PERIOD` intervals from the Unix epoch to `timestamp`."""
    return df.withColumn("period", floor(unix_seconds("timestamp") / PERIOD.seconds))


@dataclass(frozen=True)
class PeriodLog:
    """A period-partitioned log stored at `path`. `schema` must include `period`."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> list[int]:
        """Append a batch idempotently and return the periods it contains."""
        partitioned_df = df.withColumns({"to": col("period"), "from": lit(batch_id)})
        partitioned_df = partitioned_df.hint("rebalance", "to")
        staging_path = write_batch(
            partitioned_df, f"{self.path}/_incoming", batch_id, ["to", "from"]
        )
        periods = list(
            map(int, folders.list_partition_values(self.spark, staging_path, "to"))
        )
        for period in periods:
            source_path = f"{staging_path}/to={period}/from={batch_id}"
            if folders.exists(self.spark, source_path):
                folders.create(self.spark, self._folder(period))
                folders.move(
                    self.spark, source_path, f"{self._folder(period)}/batch={batch_id}"
                )
        return periods

    def read(self, periods: Collection[int]) -> DataFrame:
        """Read all batches for the given periods."""
        paths = [
            path
            for path in map(self._folder, periods)
            if folders.exists(self.spark, path)
        ]
        return self._read(paths)

    def read_latest(self) -> DataFrame:
        """Read the latest batch for each period."""
        paths = []
        for path in map(
            self._folder, folders.list_partition_values(self.spark, self.path, "period")
        ):
            if batch_ids := folders.list_partition_values(self.spark, path, "batch"):
                paths.append(f"{path}/batch={max(map(int, batch_ids))}")
        return self._read(paths)

    def _folder(self, period: int | str) -> str:
        return f"{self.path}/period={period}"

    def _read(self, paths: list[str]) -> DataFrame:
        reader = configure(self.spark).read.schema(self.schema)
        return reader.option("recursiveFileLookup", True).parquet(*paths)
