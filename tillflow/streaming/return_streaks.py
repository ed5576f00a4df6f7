"""Alert on streaks of consecutive returns in a country with no order between them.

A *run* is an optional opening order and the returns that follow it, aggregated into one row. Each
invoice starts as its own run, and adjacent runs are merged. To handle skew, runs are first merged
within slices of bounded size. Only a slice's first and last runs can cross its boundaries, so a
high-volume country sends just two rows per slice to the final merge task.

Each invoice is appended once to a log partitioned by event time. A batch recomputes runs only for
the periods it affects, so an invoice can extend or break a streak however late it arrives. Runs at
period boundaries are also stored, and are merged when alerts are read.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow import schemas
from tillflow.functions import measures
from tillflow.operators.invoices import RECORD_ID, parse_invoices
from tillflow.operators.ordered import with_even_slices
from tillflow.streaming.outputs import Output, for_each_batch
from tillflow.streaming.period_log import PeriodLog, with_period

MIN_ALERT_STREAK_LENGTH = 3

_SORT_COLUMNS = ("timestamp", *RECORD_ID)
_POSITION_SCHEMA = "timestamp timestamp, msg_partition long, msg_offset long"
_RUN_SCHEMA = (
    f"country string, period long, {_POSITION_SCHEMA}, opens_with_order boolean,"
    f" first_returns array<struct<{_POSITION_SCHEMA}>>, last_time timestamp, return_count long"
)


def start_return_streaks(messages: DataFrame, output: Output) -> StreamingQuery:
    """Detect streaks of at least `MIN_ALERT_STREAK_LENGTH` returns by event time, not arrival."""
    invoices = parse_invoices(messages, schemas.INVOICE_FOR_KPIS)
    is_order = col("type") == measures.ORDER
    runs = invoices.filter(col("type").isin(measures.ORDER, measures.RETURN)).select(
        "country",
        *_SORT_COLUMNS,
        is_order.alias("opens_with_order"),
        when(is_order, array())
        .otherwise(array(struct(*_SORT_COLUMNS)))
        .alias("first_returns"),
        col("timestamp").alias("last_time"),
        (~is_order).cast("long").alias("return_count"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log = PeriodLog(batch_df.sparkSession, f"{output.path}/invoices", _RUN_SCHEMA)
        affected_runs = log.read(log.append(batch_df, batch_id))
        _get_run_log(batch_df.sparkSession, output).append(
            _merge_runs_by_period(affected_runs), batch_id
        )

    return for_each_batch(with_period(runs), output, process_batch)


def read_return_streaks(spark: SparkSession, output: Output) -> DataFrame:
    """Read all streaks, including ongoing ones, each keyed by the ID of its first return."""
    runs = _get_run_log(spark, output).read_latest()
    # A run between two orders in the same slice is complete, so it gets its own merge group.
    return _build_streak_alerts(
        _merge_adjacent_runs(
            runs, when(_is_bounded_by_orders(), struct(*_SORT_COLUMNS))
        )
    )


def _get_run_log(spark: SparkSession, output: Output) -> PeriodLog:
    return PeriodLog(spark, f"{output.path}/runs", f"{_RUN_SCHEMA}, is_open boolean")


def _is_bounded_by_orders() -> Column:
    return col("opens_with_order") & ~col("is_open")


def _merge_adjacent_runs(runs: DataFrame, group_key: Column) -> DataFrame:
    """Merge consecutive runs per country and `group_key`, starting a new run at each order."""
    group_window = Window.partitionBy("country", "stretch")
    order_flag = col("opens_with_order").cast("int")
    numbered_runs = runs.withColumn("stretch", group_key).withColumns(
        {
            "run_no": F.sum(order_flag).over(group_window.orderBy(*_SORT_COLUMNS)),
            "runs": F.sum(order_flag).over(group_window),
        }
    )
    run_window = Window.partitionBy("country", "stretch", "run_no").orderBy(
        *_SORT_COLUMNS
    )
    prior_return_count = F.sum("return_count").over(run_window) - col("return_count")
    leading_returns = collect_list(when(col("leads"), col("first_returns")))
    merged_runs = (
        numbered_runs.withColumn("leads", prior_return_count < MIN_ALERT_STREAK_LENGTH)
        .groupBy("country", "stretch", "run_no")
        .agg(
            F.min(struct(*_SORT_COLUMNS)).alias("start"),
            F.max("opens_with_order").alias("opens_with_order"),
            F.slice(
                sort_array(flatten(leading_returns)), 1, MIN_ALERT_STREAK_LENGTH
            ).alias("first_returns"),
            F.max("last_time").alias("last_time"),
            F.sum("return_count").alias("return_count"),
            F.max(col("run_no") == col("runs")).alias("is_open"),
        )
    )
    return merged_runs.select("*", "start.*").drop("start", "run_no")


def _merge_runs_by_period(runs: DataFrame) -> DataFrame:
    """Merge runs per period and slice, keeping streaks and runs that may cross a slice boundary."""
    sliced_runs = with_even_slices(runs, ["country", *_SORT_COLUMNS])
    merged_runs = _merge_adjacent_runs(sliced_runs, struct("period", "slice"))
    candidates = merged_runs.filter(
        ~_is_bounded_by_orders() | (col("return_count") >= MIN_ALERT_STREAK_LENGTH)
    )
    return candidates.withColumn("period", col("stretch.period")).drop("stretch")


def _build_streak_alerts(runs: DataFrame) -> DataFrame:
    first_return = col("first_returns")[0]
    triggering_return = col("first_returns")[MIN_ALERT_STREAK_LENGTH - 1]
    return runs.filter(col("return_count") >= MIN_ALERT_STREAK_LENGTH).select(
        *(first_return[name].alias(name) for name in RECORD_ID),
        "country",
        first_return["timestamp"].alias("streak_start"),
        triggering_return["timestamp"].alias("alert_time"),
        col("last_time").alias("streak_end"),
        "return_count",
    )
