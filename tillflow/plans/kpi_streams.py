"""Plans that run the streaming application and its KPI queries over all landed topic records."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillflow.functions import payloads
from tillflow.functions.times import HOUR, MINUTE, TEN_MINUTES, period_start
from tillflow.operators import kpis
from tillflow.operators.invoices import RECORD_ID, topic_invoices
from tillflow.plans.common import (
    COUNTRY_KPIS,
    ORDERS,
    RETURN_RATE,
    TIME_KPIS,
    VOLUME,
    WATERMARK,
    WITH_TOPIC_INVOICES,
    money_as_double,
    run_stream_to_completion,
    with_delivery_watermarks,
)
from tillflow.plans.invoices import INVOICE_SUMMARY_SQL
from tillflow.schemas import INVOICE_MESSAGES, MONEY
from tillflow.sources.tables import (
    read_invoice_message_stream,
    invoice_messages,
    read_json,
    read_parquet,
)
from tillflow.sources.topic import FolderTopic, LandedTopic, get_configured_kafka_topic
from tillflow.streaming import app, kpi_streams, landing
from tillflow.streaming.kpi_streams import WindowConfig
from tillflow.streaming.outputs import (
    SHORT_TRIGGER_INTERVAL,
    Output,
    append_files,
    process_all_available,
    stopped_gracefully,
)
from tillflow.streaming.replay import NO_DELAY, Replay
from tillflow.workspace import generate_run_path


def _read_kpi_output(
    spark: SparkSession, output: Output, schema: str = kpis.TIME_KPI_SCHEMA
) -> DataFrame:
    return kpis.flatten_window(read_json(spark, output.path, schema))


LAND_TOPIC_RECORDS_SQL = """
SELECT msg_offset, msg_partition, broker_time, try(decode(msg_key)) AS msg_key,
    try(decode(msg_value)) AS msg_value
FROM invoice_messages"""


def land_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic from its earliest offsets into Parquet and return the decoded records.

    Reads the Kafka topic configured in the session, falling back to the records in `data_dir`.
    """
    run_dir = generate_run_path(spark, "landing")
    topic = get_configured_kafka_topic(spark) or LandedTopic(
        f"{data_dir}/invoice_messages.parquet"
    )
    messages_df = replace(topic, starting_offsets="earliest").subscribe(
        spark, f"{run_dir}/position"
    )
    output = Output.under(run_dir, "records", every=None)
    landing.start_record_landing(messages_df, output).awaitTermination()
    decoded_columns = {
        name: payloads.decode(col(name)) for name in ("msg_key", "msg_value")
    }
    return read_parquet(spark, output.path, INVOICE_MESSAGES).withColumns(
        decoded_columns
    )


INVOICE_SUMMARY_STREAM_SQL = INVOICE_SUMMARY_SQL


def invoice_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invoice summaries to the console and to files, and return all rows written."""
    output = run_stream_to_completion(spark, data_dir, "summary", app.start_summary)
    return money_as_double(app.read_summary(spark, output))


LIVE_TOPIC_SUBSCRIPTION_SQL = INVOICE_SUMMARY_SQL


def live_topic_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe from the latest offsets, publish the landed records, and summarize those consumed.

    This is a deployment smoke test: the result should match the summary of the landed records.
    The records are also published before subscribing, as a backlog that the consumer must skip.
    Uses the Kafka topic configured in the session, which should be a dedicated test topic.
    If none is configured, a new file-backed topic is used and no broker is exercised.
    """
    run_dir = generate_run_path(spark, "subscription")
    topic = get_configured_kafka_topic(spark) or FolderTopic(f"{run_dir}/topic")
    landed_df = invoice_messages(spark, data_dir).select("msg_key", "msg_value")
    records_df = landed_df.toDF("key", "value")
    topic.publish(records_df)
    output = Output.under(run_dir, "summary", SHORT_TRIGGER_INTERVAL)
    with stopped_gracefully() as queries:
        queries.append(
            app.start_summary(topic.subscribe(spark, f"{run_dir}/position"), output)
        )
        # The first trigger resolves the stream's starting offsets.
        process_all_available(queries)
        topic.publish(records_df)
        process_all_available(queries)
    return money_as_double(app.read_summary(spark, output))


SUBSCRIBE_FROM_LATEST_STREAM_SQL = f"""{WITH_TOPIC_INVOICES}
SELECT msg_partition, msg_offset, CASE WHEN msg_offset <= at_stop THEN 1 ELSE 2 END AS run_no,
    timestamp, country, total_cost::DOUBLE AS total_cost
FROM invoices JOIN (
    SELECT msg_partition, max(msg_offset) FILTER (broker_time < '2024-04-30 23:00:00') AS at_start,
        max(msg_offset) FILTER (broker_time < '2024-05-01 00:00:00') AS at_stop
    FROM invoice_messages GROUP BY ALL
) USING (msg_partition)
WHERE coalesce(msg_offset > at_start, true)"""


def subscribe_from_latest_stream(
    spark: SparkSession,
    data_dir: str,
    starting_offsets: str = "latest",
    start_and_stop: Sequence[str] = ("2024-04-30 23:00:00", "2024-05-01 00:00:00"),
) -> DataFrame:
    """Return the invoices read by a consumer that subscribes late, stops and then resumes.

    The topic is replayed as of the start time, as of the stop time, and then in full. The consumer
    sees only the replayed topic. A third run finds no new records and must not add any rows.
    """
    run_dir = generate_run_path(spark, "late_subscriber")
    landed_df = invoice_messages(spark, data_dir, spread=False)
    replay = Replay.as_of(landed_df, start_and_stop, run_dir)
    topic = LandedTopic(replay.inbox, starting_offsets)
    output = Output.under(run_dir, "invoices", every=None)
    replay.deliver(0)
    for run_no in (1, 2, 3):
        invoices_df = topic_invoices(topic.subscribe(spark, f"{run_dir}/position"))
        run_no_col = lit(run_no).alias("run_no")
        output_df = invoices_df.select(
            *RECORD_ID, run_no_col, "timestamp", "country", "total_cost"
        )
        replay.deliver(run_no)
        append_files(output_df, output).awaitTermination()
    return money_as_double(read_parquet(spark, output.path, output_df.schema))


_CLOSED = f"FROM invoices WHERE window_end <= {WATERMARK} GROUP BY ALL"
TIME_KPI_STREAM_SQL = f"{WITH_TOPIC_INVOICES} SELECT {TIME_KPIS} {_CLOSED}"


def time_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream global KPIs to JSON files and return the finalized one-minute windows."""
    return _read_kpi_output(
        spark,
        run_stream_to_completion(
            spark, data_dir, "time_kpi", kpi_streams.start_time_kpis
        ),
    )


COUNTRY_KPI_STREAM_SQL = f"{WITH_TOPIC_INVOICES} SELECT {COUNTRY_KPIS} {_CLOSED}"


def country_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream per-country KPIs to JSON files and return the finalized one-minute windows."""
    output = run_stream_to_completion(
        spark, data_dir, "country_kpi", kpi_streams.start_country_kpis
    )
    return _read_kpi_output(spark, output, kpis.COUNTRY_KPI_SCHEMA)


PATIENT_KPI_STREAM_SQL = f"""{WITH_TOPIC_INVOICES}
SELECT {TIME_KPIS} FROM invoices
WHERE window_end <= (SELECT max(timestamp) - INTERVAL 30 MINUTE FROM invoices) GROUP BY ALL"""


def patient_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream global KPIs with a 30-minute watermark, which delays output by the same amount."""
    start_query = partial(
        kpi_streams.start_time_kpis, windowing=WindowConfig(delay=30 * MINUTE)
    )
    return _read_kpi_output(
        spark, run_stream_to_completion(spark, data_dir, "time_kpi", start_query)
    )


TIMED_KPI_STREAM_SQL = TIME_KPI_STREAM_SQL


def timed_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream global KPIs on a processing-time trigger, stopping once the query has caught up."""
    output = Output.under(
        generate_run_path(spark, "timed"), "time_kpi", SHORT_TRIGGER_INTERVAL
    )
    with stopped_gracefully() as queries:
        queries.append(
            kpi_streams.start_time_kpis(
                read_invoice_message_stream(spark, data_dir), output
            )
        )
        process_all_available(queries)
    return _read_kpi_output(spark, output)


INVOICE_STREAM_APP_SQL = f"""{WITH_TOPIC_INVOICES}
SELECT 'summary' AS sink_name, window_start, count(*) AS row_count, {ORDERS} AS orders, {VOLUME}
FROM invoices GROUP BY ALL
UNION ALL
SELECT 'time_kpi', window_start, 1, {ORDERS}, {VOLUME} {_CLOSED}
UNION ALL
SELECT 'country_kpi', window_start, count(DISTINCT [country]), {ORDERS}, {VOLUME} {_CLOSED}"""


def invoice_stream_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full application and return per-minute totals for each of its three sinks."""
    outputs = app.AppOutputs.under(
        generate_run_path(spark, "app"), summary_every=None, kpis_every=None
    )
    app.run_invoice_app(read_invoice_message_stream(spark, data_dir), outputs)

    def normalize_sink(
        sink_name: str,
        df: DataFrame,
        minute_col: Column | str,
        orders_col: str,
        volume_col: str,
    ) -> DataFrame:
        selected_df = df.select(
            lit(sink_name), minute_col, orders_col, col(volume_col).cast(MONEY)
        )
        return selected_df.toDF("sink_name", "window_start", "orders", "volume")

    summary_df = app.read_summary(spark, outputs.summary)
    country_kpis_df = _read_kpi_output(
        spark, outputs.country_kpi, kpis.COUNTRY_KPI_SCHEMA
    )
    kpi_columns = ("window_start", "opm", "total_sale_volume")
    sink_dfs = [
        normalize_sink(
            "summary",
            summary_df,
            period_start("timestamp", MINUTE),
            "is_order",
            "total_cost",
        ),
        normalize_sink(
            "time_kpi", _read_kpi_output(spark, outputs.time_kpi), *kpi_columns
        ),
        normalize_sink("country_kpi", country_kpis_df, *kpi_columns),
    ]
    return (
        reduce(DataFrame.unionByName, sink_dfs)
        .groupBy("sink_name", "window_start")
        .agg(
            count("*").alias("row_count"),
            F.sum("orders").alias("orders"),
            F.sum("volume").cast("double").alias("total_sale_volume"),
        )
    )


KPI_STREAM_RESTART_SQL = f"""{WITH_TOPIC_INVOICES}, runs AS (
    SELECT *, 2 * epoch_us(broker_time) < (
        SELECT epoch_us(min(broker_time)) + epoch_us(max(broker_time)) FROM invoice_messages
    ) AS in_first_run
    FROM invoices
), marked AS (
    SELECT *, coalesce(window_end <= (
        SELECT max(timestamp) - INTERVAL 1 MINUTE FROM runs WHERE in_first_run
    ), false) AS closed_by_first_run
    FROM runs
)
SELECT window_start, country, {ORDERS} AS opm, {VOLUME}, {RETURN_RATE},
    CASE WHEN closed_by_first_run THEN 1 ELSE 2 END AS run_no
FROM marked
WHERE (in_first_run OR NOT closed_by_first_run) AND window_end <= {WATERMARK}
GROUP BY ALL"""


def kpi_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the country KPI stream from its checkpoint midway, tagging rows by run number.

    A third run finds no new records and must not add any rows.
    """
    run_dir = generate_run_path(spark, "restart")
    landed_df = invoice_messages(spark, data_dir, spread=False)
    replay = Replay.in_equal_spans(landed_df, 2, run_dir)
    output = Output.under(run_dir, "country_kpi", every=None)
    for run_no in (1, 2, 3):
        replay.deliver(run_no)
        kpi_streams.start_country_kpis(
            replay.stream(), output, run_no=run_no
        ).awaitTermination()
    return _read_kpi_output(
        spark, output, f"{kpis.COUNTRY_KPI_SCHEMA}, run_no int"
    ).drop("window_end")


KPI_STREAM_LATE_DROP_SQL = f"""{WITH_TOPIC_INVOICES}
SELECT {TIME_KPIS} FROM {with_delivery_watermarks("invoices")}
WHERE coalesce(window_end > watermark, true) AND window_end <= {WATERMARK}
GROUP BY ALL"""


def kpi_stream_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream global KPIs on a simulated ten-minute trigger, dropping late-arriving invoices."""
    run_dir = generate_run_path(spark, "live_replay")
    output = Output.under(run_dir, "time_kpi", NO_DELAY)
    landed_df = invoice_messages(spark, data_dir, spread=False)
    replay = Replay.by_clock(landed_df, TEN_MINUTES, run_dir)
    replay.run(lambda messages_df: [kpi_streams.start_time_kpis(messages_df, output)])
    return _read_kpi_output(spark, output)


HOURLY_DELIVERED_COUNTRY_KPIS_SQL = f"""{WITH_TOPIC_INVOICES}
SELECT {COUNTRY_KPIS} FROM {with_delivery_watermarks("invoices", minutes=60)}
WHERE coalesce(window_end > watermark, true) AND window_end <= {WATERMARK}
GROUP BY ALL"""


def hourly_delivered_country_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream per-country KPIs in hourly micro-batches, keeping open-window state between them."""
    run_dir = generate_run_path(spark, "hourly_replay")
    output = Output.under(run_dir, "country_kpi", NO_DELAY)
    landed_df = invoice_messages(spark, data_dir, spread=False)
    replay = Replay.by_clock(landed_df, HOUR, run_dir)
    replay.run(
        lambda messages_df: [kpi_streams.start_country_kpis(messages_df, output)]
    )
    return _read_kpi_output(spark, output, kpis.COUNTRY_KPI_SCHEMA)


KPI_STREAM_CLOCK_GUARD_SQL = f"""{WITH_TOPIC_INVOICES}, trusted AS (
    SELECT * FROM invoices WHERE timestamp <= broker_time + INTERVAL 1 MINUTE
)
SELECT window_start, window_end, {ORDERS} AS opm, {VOLUME}
FROM {with_delivery_watermarks("trusted")}
WHERE coalesce(window_end > watermark, true)
    AND window_end <= (SELECT max(timestamp) - INTERVAL 1 MINUTE FROM trusted)
GROUP BY ALL"""


def kpi_stream_clock_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream global KPIs, quarantining future-dated invoices so they don't advance the watermark.

    Uses the same simulated ten-minute trigger as `kpi_stream_late_drop`.
    """
    run_dir = generate_run_path(spark, "clock_guard")
    output, quarantine = (
        Output.under(run_dir, name, NO_DELAY) for name in ("time_kpi", "future")
    )
    landed_df = invoice_messages(spark, data_dir, spread=False)
    replay = Replay.by_clock(landed_df, TEN_MINUTES, run_dir)
    replay.run(
        lambda messages_df: kpi_streams.start_clock_guarded_kpis(
            messages_df, output, quarantine
        )
    )
    return _read_kpi_output(spark, output).select(
        "window_start", "window_end", "opm", "total_sale_volume"
    )


KPI_STREAM_DEDUPLICATED_SQL = f"""{WITH_TOPIC_INVOICES}
SELECT {TIME_KPIS} FROM (SELECT DISTINCT ON (msg_value) * FROM invoices)
WHERE window_end <= {WATERMARK} GROUP BY ALL"""


def kpi_stream_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream global KPIs after deduplicating resent messages."""
    output = run_stream_to_completion(
        spark, data_dir, "deduplicated_kpi", kpi_streams.start_deduplicated_kpis
    )
    return _read_kpi_output(spark, output)
