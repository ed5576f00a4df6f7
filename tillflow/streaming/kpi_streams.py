"""Per-minute KPI streams that append each finalized window once to a JSON Lines directory."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions import payloads
from tillflow.functions.kpis import aggregate_invoice_totals
from tillflow.functions.times import MINUTE, format_interval
from tillflow.operators import kpis
from tillflow.operators.invoices import topic_invoices
from tillflow.streaming.outputs import (
    Output,
    append_files,
    get_large_state_settings,
    get_small_state_settings,
    with_startup_batch,
)


@dataclass(frozen=True)
class WindowConfig:
    """The window length and event-time watermark delay for a KPI stream."""

    length: timedelta = MINUTE
    delay: timedelta = MINUTE


def with_watermark(invoices: DataFrame, delay: timedelta = MINUTE) -> DataFrame:
    """Add a watermark that trails the latest invoice timestamp across all countries by `delay`."""
    return invoices.withWatermark("timestamp", format_interval(delay))


def _append_kpis(kpi_df: DataFrame, output: Output) -> StreamingQuery:
    """Write the result of a single windowed aggregation as JSON Lines.

    By default, Spark filters late rows using the previous batch's watermark, so results would
    depend on idle triggers. With `allowMultiple` disabled, an invoice is late exactly when earlier
    batches have closed its window.
    """
    conf = get_small_state_settings(kpi_df.sparkSession)
    conf["spark.sql.streaming.statefulOperator.allowMultiple"] = False
    return append_files(with_startup_batch(kpi_df, output), output, "json", tuning=conf)


def write_time_kpis(
    invoices: DataFrame, output: Output, windowing: WindowConfig
) -> StreamingQuery:
    """Write global KPIs from a stream of enriched invoices or their subtotals."""
    kpi_df = kpis.time_kpis(with_watermark(invoices, windowing.delay), windowing.length)
    return _append_kpis(kpi_df, output)


def write_country_kpis(
    invoices: DataFrame, output: Output, windowing: WindowConfig, **labels: object
) -> StreamingQuery:
    """Write per-country KPIs, adding `labels` as literal columns to this run's rows."""
    kpi_df = kpis.country_kpis(
        with_watermark(invoices, windowing.delay), windowing.length
    )
    label_columns = (lit(value).alias(name) for name, value in labels.items())
    return _append_kpis(kpi_df.select("*", *label_columns), output)


def start_time_kpis(
    messages: DataFrame, output: Output, windowing: WindowConfig = WindowConfig()
) -> StreamingQuery:
    """Stream global KPIs from the topic's messages."""
    return write_time_kpis(topic_invoices(messages), output, windowing)


def start_country_kpis(
    messages: DataFrame,
    output: Output,
    windowing: WindowConfig = WindowConfig(),
    **labels: object
) -> StreamingQuery:
    """Stream per-country KPIs from the topic's messages."""
    return write_country_kpis(topic_invoices(messages), output, windowing, **labels)


def start_deduplicated_kpis(
    messages: DataFrame, output: Output, windowing: WindowConfig = WindowConfig()
) -> StreamingQuery:
    """Stream global KPIs after deduplicating byte-identical payloads.

    Duplicates share a window, so a payload's hash stays in state only until that window closes.
    Unlike streaming `dropDuplicates`, grouping merges duplicates before the shuffle.
    """
    invoices = with_watermark(topic_invoices(messages), windowing.delay)
    deduplicated_df = invoices.groupBy(
        kpis.tumbling_window(windowing.length),
        payloads.hash_payload(col("msg_value")).alias("digest"),
        "is_order",
        "is_return",
        "total_cost",
    ).count()
    totals = deduplicated_df.groupBy(
        window("window", format_interval(windowing.length))
    ).agg(*aggregate_invoice_totals())
    kpi_df = with_startup_batch(kpis.as_time_kpis(totals), output)
    return append_files(kpi_df, output, "json", tuning=get_large_state_settings())


def start_clock_guarded_kpis(
    messages: DataFrame,
    output: Output,
    quarantine: Output,
    windowing: WindowConfig = WindowConfig(),
    max_clock_skew: timedelta = MINUTE,
) -> list[StreamingQuery]:
    """Stream global KPIs for invoices timestamped at most `max_clock_skew` after broker time.

    A single producer with a fast clock would advance the watermark and close windows early for all
    producers. Future-dated invoices are instead written to `quarantine` with their payloads. The
    quarantine stream parses only the few payloads that may contain a future timestamp.
    """
    max_event_time = col("broker_time") + max_clock_skew
    is_future_dated = col("timestamp") > max_event_time
    may_be_future_dated = payloads.may_have_timestamp_after(
        col("msg_value").cast("string"), max_event_time
    )
    quarantined_df = topic_invoices(messages.filter(may_be_future_dated)).filter(
        is_future_dated
    )
    return [
        write_time_kpis(
            topic_invoices(messages).filter(~is_future_dated), output, windowing
        ),
        append_files(quarantined_df.select(*messages.columns, "timestamp"), quarantine),
    ]
