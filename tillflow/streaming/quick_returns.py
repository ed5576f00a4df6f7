"""Detect instant cancellations: returned items that match a recently ordered item.

The query is stateless: each item is appended once to a log partitioned by event time. A batch reads
the periods within 30 minutes of its items and appends the matches that involve one of them. Orders
too old to match anything in the batch are not reread. A later match can only improve on an earlier
one, so the result is independent of arrival order and batching.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillflow import schemas
from tillflow.functions import measures
from tillflow.operators.invoices import RECORD_ID, item_lines, parse_invoices
from tillflow.operators.ordered import running_max, scan_mixed_groups
from tillflow.sources import folders
from tillflow.sources.tables import read_parquet
from tillflow.streaming.outputs import Output, for_each_batch, write_batch
from tillflow.streaming.period_log import PERIOD, PeriodLog, with_period

LOOKBACK_WINDOW = timedelta(minutes=30)

_ITEM_MATCH_KEY = ("country", "sku", "unit_price", "units")
_RETURNED_ITEM_SCHEMA = "msg_partition long, msg_offset long, item_no int, sku string"
_EVENT_SCHEMA = (
    f"{_RETURNED_ITEM_SCHEMA}, country string, unit_price decimal(18,4), units long, timestamp timestamp,"
    " returned boolean, period long, batch_id long"
)
_MATCH_SCHEMA = f"{_RETURNED_ITEM_SCHEMA}, return_time timestamp, order_time timestamp"


def start_quick_returns(messages: DataFrame, output: Output) -> StreamingQuery:
    """Match each returned item to its latest order in the same country within `LOOKBACK_WINDOW`."""
    lines = item_lines(parse_invoices(messages, schemas.INVOICE_FOR_PRODUCTS))
    is_return = col("type") == measures.RETURN
    is_matchable = col("country").isNotNull() & col("sku").isNotNull()
    events = lines.filter(
        is_return | ((col("type") == measures.ORDER) & is_matchable)
    ).select(
        *RECORD_ID,
        "item_no",
        "country",
        "sku",
        "unit_price",
        measures.units(col("quantity")).alias("units"),
        "timestamp",
        is_return.alias("returned"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log = PeriodLog(batch_df.sparkSession, f"{output.path}/items", _EVENT_SCHEMA)
        periods = log.append(
            batch_df.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )
        max_offset = math.ceil(LOOKBACK_WINDOW / PERIOD)
        candidates = log.read(
            {
                p + offset
                for p in periods
                for offset in range(-max_offset, max_offset + 1)
            }
        )
        write_batch(
            _find_new_matches(candidates, batch_id), f"{output.path}/matches", batch_id
        )

    folders.create(messages.sparkSession, f"{output.path}/matches")
    return for_each_batch(with_period(events), output, process_batch)


def read_quick_returns(spark: SparkSession, output: Output) -> DataFrame:
    """Read all returned items with the latest matching `order_time`, or null if unmatched."""
    matches = read_parquet(spark, f"{output.path}/matches", _MATCH_SCHEMA)
    matches_by_item = matches.groupBy(*RECORD_ID, "item_no", "sku", "return_time")
    return matches_by_item.agg(F.max("order_time").alias("order_time"))


def _find_new_matches(events: DataFrame, batch_id: int) -> DataFrame:
    """Find returns where the return or its latest matching order arrived in this batch.

    Forward-fills the latest order per match key to avoid generating return-order pairs.
    """
    latest_order = running_max(when(~col("returned"), struct("timestamp", "batch_id")))
    sort_columns = ["timestamp", "returned", *RECORD_ID]
    returns = scan_mixed_groups(
        events, _ITEM_MATCH_KEY, sort_columns, latest=latest_order
    ).filter("returned")
    in_lookback = col("latest.timestamp") >= col("timestamp") - LOOKBACK_WINDOW
    is_new = (col("batch_id") == batch_id) | (
        in_lookback & (col("latest.batch_id") == batch_id)
    )
    return returns.filter(is_new).select(
        *RECORD_ID,
        "item_no",
        "sku",
        col("timestamp").alias("return_time"),
        when(in_lookback, col("latest.timestamp")).alias("order_time"),
    )
