"""Replay a landed topic as a stream in its original arrival order.

Which records a query drops as late depends on the input it has already processed. To reproduce a
live run, stored records are split into deliveries by `broker_time`, and each delivery is replayed
as one micro-batch. The records themselves are unchanged.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    least,
    lit,
    size,
    to_timestamp,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import period_start
from tillflow.operators.skew import Lookup
from tillflow.session import settings
from tillflow.sources import folders, tables
from tillflow.streaming.outputs import process_all_available

# Trigger interval for the outputs of a replayed stream.
NO_DELAY = timedelta(0)


class Replay:
    """Stages `messages` for replay in the new directory `work_dir`, split by `delivery_id`."""

    def __init__(self, messages: DataFrame, delivery_id: Column, work_dir: str):
        self._spark = messages.sparkSession
        self._no_messages = messages.filter(lit(False))
        self._waiting = f"{work_dir}/waiting"
        self.inbox = f"{work_dir}/inbox"
        deliveries = messages.withColumn("delivery", delivery_id)
        deliveries.write.partitionBy("delivery").parquet(self._waiting)
        folders.create(self._spark, self.inbox)

    @classmethod
    def by_clock(
        cls, messages: DataFrame, length: timedelta, work_dir: str
    ) -> "Replay":
        """Create one delivery per non-empty tumbling window of `length` over `broker_time`."""
        return cls(messages, unix_micros(period_start("broker_time", length)), work_dir)

    @classmethod
    def in_equal_spans(
        cls, messages: DataFrame, num_deliveries: int, work_dir: str
    ) -> "Replay":
        """Split the arrival time range into equal-width deliveries, 1 to `num_deliveries`."""
        arrival_us = unix_micros("broker_time")
        min_us, max_us = messages.agg(F.min(arrival_us), F.max(arrival_us)).first()
        if min_us == max_us:
            return cls(messages, lit(num_deliveries), work_dir)
        bucket = call_function(
            "div", (arrival_us - min_us) * num_deliveries, lit(max_us - min_us)
        )
        return cls(messages, least(bucket + 1, lit(num_deliveries)), work_dir)

    @classmethod
    def as_of(
        cls, messages: DataFrame, cutoffs: Sequence[str], work_dir: str
    ) -> "Replay":
        """Create deliveries that advance each topic partition to its offset as of each UTC cutoff.

        Deliveries are numbered from 0. A final delivery holds the remaining records.
        """
        offset = col("msg_offset")
        arrival_time = col("broker_time")
        end_offsets = (
            F.max(when(arrival_time < to_timestamp(lit(ts)), offset)) for ts in cutoffs
        )
        offset_lookup = Lookup.of(
            messages.groupBy("msg_partition").agg(array(*end_offsets).alias("ends"))
        )
        num_covering_cutoffs = size(
            F.filter("ends", lambda end_offset: offset <= end_offset)
        )
        joined_df = offset_lookup.join(messages, "msg_partition")
        deliveries = joined_df.withColumn(
            "delivery", len(cutoffs) - num_covering_cutoffs
        ).drop("ends")
        return cls(deliveries, col("delivery"), work_dir)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over past and future deliveries."""
        return tables.read_landed_topic_stream(self._spark, self.inbox)

    def deliver(self, delivery_id: int) -> None:
        """Move a delivery into the inbox so the stream sees all of its files at once."""
        source_path = f"{self._waiting}/delivery={delivery_id}"
        if folders.exists(self._spark, source_path):
            folders.move(self._spark, source_path, f"{self.inbox}/{delivery_id}")

    def run(
        self, start_queries: Callable[[DataFrame], Sequence[StreamingQuery]]
    ) -> None:
        """Start the queries, replay each delivery as one micro-batch, then stop the queries."""
        # Each delivery emits the windows closed by the previous one, so no-data batches aren't needed.
        with settings(
            self._spark, {"spark.sql.streaming.noDataMicroBatches.enabled": False}
        ):
            queries = start_queries(self.stream())
        try:
            pending_ids = folders.list_partition_values(
                self._spark, self._waiting, "delivery"
            )
            for delivery_id in sorted(map(int, pending_ids)):
                self.deliver(delivery_id)
                process_all_available(queries)
            with folders.published(self._spark, f"{self.inbox}/end") as staging_path:
                self._no_messages.write.parquet(staging_path)
            process_all_available(queries)
        finally:
            for query in queries:
                query.stop()
