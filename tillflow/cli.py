"""Run the invoice jobs from the command line."""

import argparse
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow import schemas
from tillflow.functions.times import MINUTE, TEN_MINUTES, day_start
from tillflow.operators import (
    change_log,
    exports,
    feeder,
    kpi_tables,
    kpis,
    merges,
    recovery,
)
from tillflow.operators.invoices import archived_invoices
from tillflow.operators.warehouse import Warehouse
from tillflow.plans.catalog import PLANS
from tillflow.session import session_builder
from tillflow.sources import folders, tables
from tillflow.sources.topic import FolderTopic, KafkaTopic, LandedTopic, Topic
from tillflow.streaming import app, monitors
from tillflow.streaming.kpi_streams import WindowConfig
from tillflow.streaming.outputs import stopped_gracefully, supervise_queries

Job = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, plan in PLANS.items():
            print(f"{name}: {plan.summary}")
        return
    if getattr(args, "kafka", None) and not args.topic:
        parser.error("--kafka needs --topic")
    args.job(session_builder(f"tillflow {args.command}").getOrCreate(), args)


def _run_kpi_streams(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print invoice summaries and write the time and country KPIs until stopped."""
    trigger_intervals = (
        (None, None) if args.once else (args.summary_every, args.kpis_every)
    )
    outputs = app.AppOutputs.under(args.output, *trigger_intervals)
    window_config = WindowConfig(args.window, args.delay)
    with _listen_for_stop(spark, args) as should_stop:
        app.run_invoice_app(
            _messages(spark, args), outputs, should_stop, window_config, args.rows
        )


def _run_named_streams(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the named monitoring streams until stopped, each writing to its own folder."""
    messages = _messages(spark, args)
    interval = None if args.once else args.every
    with _listen_for_stop(spark, args) as should_stop, stopped_gracefully() as queries:
        for name in args.names:
            queries += monitors.start(
                name, messages, args.output, interval, args.data_dir
            )
        supervise_queries(queries, should_stop)


def _publish_invoices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert sales lines to JSON invoices and publish them."""
    topic = _build_topic(args)
    if args.format == "csv":
        feeder.publish_csv_ledger(
            spark, args.lines, topic, args.conserve_money, args.multiline
        )
    else:
        lines = tables.read_parquet(spark, args.lines, schemas.RETAIL_LINES)
        feeder.publish_invoices(lines, topic, args.conserve_money)


def _recover_rejected_records(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the landed topic's rejected records where possible and republish them."""
    messages = tables.invoice_messages(spark, args.data_dir)
    recovery.recover_rejects(messages, _build_topic(args), args.output)


def _load_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load sales lines into the reporting warehouse as one named batch."""
    lines = tables.read_parquet(spark, args.lines, schemas.RETAIL_LINES)
    Warehouse(spark, args.output).load(lines, args.name)


def _log_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the inserts, updates and deletes from new CSV exports to the change log."""
    export_files = tables.retail_exports(spark, args.data_dir)
    change_log.append_changes(
        export_files, tables.retail_lines(spark, args.data_dir), args.output
    )


def _load_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new CSV export lines into a typed table, quarantining invalid ones."""
    exports.load_exports(tables.retail_exports(spark, args.data_dir), args.output)


def _merge_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the CSV exports into a copy of the ledger."""
    merges.merge_into_ledger(
        tables.retail_exports(spark, args.data_dir),
        tables.retail_lines(spark, args.data_dir),
        merges.ledger_table(spark, f"{args.output}/lines"),
        f"{args.output}/quarantine",
    )


def _merge_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the landed topic into a copy of the archive."""
    merges.merge_into_archive(
        tables.invoice_messages(spark, args.data_dir),
        tables.invoice_archive(spark, args.data_dir),
        merges.archive_table(spark, args.output),
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild daily partitions of both KPI tables from the archive."""
    archive = tables.invoice_archive(spark, args.data_dir)
    if args.since:
        archive = archive.filter(col("event_time") >= day_start(args.since))
    if args.before:
        archive = archive.filter(col("event_time") < day_start(args.before))
    for name, compute_kpis in (
        ("time_kpi", kpis.time_kpis),
        ("country_kpi", kpis.country_kpis),
    ):
        kpi_df = kpis.flatten_window(compute_kpis(archived_invoices(archive)))
        kpi_tables.overwrite_daily_partitions(kpi_df, f"{args.output}/{name}")


def _compact_kpis(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the two KPI folders written by `stream` into one validated table."""
    paths = (f"{args.stream_output}/{name}" for name in ("time_kpi", "country_kpi"))
    kpi_tables.combine_kpi_folders(spark, *paths, args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the plans that `list` shows."""
    result = PLANS[args.name].run(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _messages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    landed = args.landed and LandedTopic(
        args.landed, args.starting_offsets, args.max_batch_bytes
    )
    return (landed or _build_topic(args)).subscribe(
        spark, f"{args.output}/checkpoints/position"
    )


@contextmanager
def _listen_for_stop(
    spark: SparkSession, args: argparse.Namespace
) -> Iterator[Callable[[], bool]]:
    """Yield a callable that returns True if the stop file exists or SIGTERM was received."""
    stop_file = args.stop_file or f"{args.output}/stop"
    print(f"To stop after the batches in hand, create {stop_file}", flush=True)
    terminated = threading.Event()
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: terminated.set())
    try:
        yield lambda: terminated.is_set() or folders.exists(spark, stop_file)
    finally:
        signal.signal(signal.SIGTERM, previous_handler)


def _build_topic(args: argparse.Namespace) -> Topic:
    starting_offsets = getattr(args, "starting_offsets", "latest")
    if args.topic_folder:
        return FolderTopic(args.topic_folder, starting_offsets)
    options = dict(option.split("=", 1) for option in args.kafka_option)
    return KafkaTopic(args.kafka, args.topic, starting_offsets, options)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Job, *path_flags: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for path_flag in path_flags:
            subparser.add_argument(path_flag, required=True, metavar="PATH")
        return subparser

    stream = add_command("stream", _run_kpi_streams, "--output")
    _add_stream_arguments(stream)
    for flag, default, description in (
        ("--summary-every", MINUTE, "between printed summaries"),
        ("--kpis-every", TEN_MINUTES, "between KPI files"),
        ("--window", MINUTE, "in a KPI window"),
        ("--delay", MINUTE, "that a window waits for late invoices"),
    ):
        help_text = f"seconds {description} (default {default.seconds})"
        stream.add_argument(
            flag,
            type=_parse_seconds,
            default=default,
            metavar="SECONDS",
            help=help_text,
        )
    stream.add_argument(
        "--rows", type=int, default=app.PRINTED_ROWS, help="printed per batch"
    )

    watch = add_command("watch", _run_named_streams, "--output")
    _add_stream_arguments(watch)
    watch.add_argument(
        "names",
        nargs="+",
        choices=monitors.MONITOR_NAMES,
        metavar="NAME",
        help="%(choices)s",
    )
    watch.add_argument(
        "--every", type=_parse_seconds, default=MINUTE, metavar="SECONDS"
    )
    watch.add_argument(
        "--data-dir", metavar="PATH", help="for price_check and unusual_invoices"
    )

    feed = add_command("feed", _publish_invoices, "--lines")
    _add_topic_arguments(feed)
    feed.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    feed.add_argument(
        "--multiline",
        action="store_true",
        help="quoted CSV fields may hold line breaks; each file is then read by one task",
    )
    feed.add_argument(
        "--conserve-money",
        action="store_true",
        help="send each line once, under its own header and with a positive quantity",
    )

    _add_topic_arguments(
        add_command("recover", _recover_rejected_records, "--data-dir", "--output")
    )
    load = add_command("load-warehouse", _load_warehouse, "--lines", "--output")
    load.add_argument(
        "--name", required=True, help="a load of this name is applied only once"
    )
    add_command("log-changes", _log_changes, "--data-dir", "--output")
    add_command("load-exports", _load_exports, "--data-dir", "--output")
    add_command("merge-ledger", _merge_ledger, "--data-dir", "--output")
    add_command("merge-archive", _merge_archive, "--data-dir", "--output")
    backfill = add_command("backfill", _backfill, "--data-dir", "--output")
    backfill.add_argument(
        "--since", type=date.fromisoformat, metavar="DAY", help="the first day"
    )
    backfill.add_argument(
        "--before", type=date.fromisoformat, metavar="DAY", help="the day after"
    )
    add_command("combine", _compact_kpis, "--stream-output", "--output")

    subparsers.add_parser("list", help="List the plans that `query` can run.")
    query = add_command("query", _run_query, "--data-dir")
    query.add_argument("name", choices=PLANS, metavar="NAME")
    query.add_argument(
        "--output", metavar="PATH", help="write all rows here as Parquet"
    )
    query.add_argument(
        "--rows", type=int, default=20, help="printed if there is no --output"
    )
    return parser


def _add_topic_arguments(
    parser: argparse.ArgumentParser, allow_landed: bool = False
) -> None:
    topic_group = parser.add_mutually_exclusive_group(required=True)
    topic_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    topic_group.add_argument(
        "--topic-folder", metavar="PATH", help="a folder in place of a topic"
    )
    if allow_landed:
        topic_group.add_argument(
            "--landed", metavar="PATH", help="topic records stored as Parquet"
        )
    parser.add_argument("--topic", help="the name of the Kafka topic")
    parser.add_argument(
        "--kafka-option", action="append", default=[], metavar="KEY=VALUE"
    )


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    _add_topic_arguments(parser, allow_landed=True)
    parser.add_argument(
        "--starting-offsets", default="latest", help="or earliest; of a first run"
    )
    parser.add_argument(
        "--max-batch-bytes", type=int, help="of landed files, oldest first"
    )
    parser.add_argument(
        "--once", action="store_true", help="work off what is there, then end"
    )
    parser.add_argument(
        "--stop-file", metavar="PATH", help="default: stop in the output folder"
    )
