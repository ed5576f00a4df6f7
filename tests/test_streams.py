"""Tests for streaming queries across micro-batches, restarts and failures."""

import json
import random
import time
from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import builders
from tests.builders import make_item, make_payload
from tests.support import (
    assert_matches_sql,
    make_timestamp,
    sort_rows,
    collect_sorted_rows,
    get_sample_dir,
)
from tillflow.functions.times import TEN_MINUTES
from tillflow.operators import kpis
from tillflow.plans import monitoring
from tillflow.session import settings
from tillflow.sources import folders, tables
from tillflow.streaming import (
    daily_totals,
    dashboards,
    kpi_streams,
    landing,
    quick_returns,
    return_streaks,
)
from tillflow.streaming.outputs import (
    Output,
    for_each_batch,
    stopped_gracefully,
    supervise_queries,
)
from tillflow.streaming.replay import NO_DELAY, Replay


class StreamHarness:
    """Test harness with an appendable landed topic and the output of one streaming query."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.sent = 0
        self.inbox = folder / "invoice_messages.parquet"
        self.inbox.mkdir()
        self.output = Output.under(str(folder), "out", every=None)

    def send(self, *payloads):
        rows = builders.make_message_rows(*payloads, first_offset=self.sent)
        builders.write_parquet_file(
            self.inbox / f"{self.sent}.parquet", "invoice_messages", rows
        )
        self.sent += len(rows)

    def stream(self):
        return tables.read_landed_topic_stream(self.spark, str(self.inbox))

    def run(self, start, *payloads):
        """Send the payloads, restart the query from its checkpoint and process available input."""
        if payloads:
            self.send(*payloads)
        start(self.stream(), self.output).awaitTermination()

    def volumes(self, output=None):
        kpi_df = tables.read_json(
            self.spark, (output or self.output).path, kpis.TIME_KPI_SCHEMA
        )
        return collect_sorted_rows(kpi_df.select("window.start", "total_sale_volume"))


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def make_sale_payload(event_time, amount, invoice_type="ORDER", country="FR"):
    return make_payload(event_time, invoice_type, [make_item(amount)], country)


def test_window_accepts_late_invoices_until_closed_and_is_written_once(feed):
    start = kpi_streams.start_time_kpis
    feed.run(
        start,
        make_sale_payload("10:00:05", 10),
        make_sale_payload("10:01:59.999999", 8),
    )
    assert feed.volumes() == []
    feed.run(
        start,
        make_sale_payload("10:00:59.999999", 6, "RETURN"),
        make_sale_payload("10:02:00", 12, country="DE"),
    )
    assert feed.volumes() == [(make_timestamp("10:00"), 4)]
    feed.run(
        start, make_sale_payload("10:00:30", 100), make_sale_payload("10:02:31", 3)
    )
    feed.run(
        start,
        make_sale_payload("10:01:10", 2, "RETURN"),
        "not json",
        make_sale_payload("10:10:00", 5),
    )
    feed.run(start)
    assert feed.volumes() == [
        (make_timestamp("10:00"), 4),
        (make_timestamp("10:01"), 6),
        (make_timestamp("10:02"), 15),
    ]


@pytest.fixture
def stopped_early(spark):
    """Disable no-data micro-batches so a run ends after closing a window but before writing it."""
    return settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": False})


@pytest.mark.parametrize(
    "start",
    [
        kpi_streams.start_time_kpis,
        kpi_streams.start_country_kpis,
        kpi_streams.start_deduplicated_kpis,
    ],
)
def test_restart_without_input_writes_closed_windows(feed, stopped_early, start):
    with stopped_early:
        feed.run(
            start, make_sale_payload("10:00:05", 10), make_sale_payload("10:02:00", 1)
        )
    assert feed.volumes() == []
    for _ in range(2):
        feed.run(start)
        assert feed.volumes() == [(make_timestamp("10:00"), 10)]


def test_kpi_files_are_json_lines(feed):
    feed.run(
        kpi_streams.start_country_kpis,
        make_sale_payload("10:00:05", 10),
        make_sale_payload("10:05:00", 1),
    )
    text = "".join(path.read_text() for path in Path(feed.output.path).glob("*.json"))
    assert json.loads(text) == {
        "window": {
            "start": "2024-01-01T10:00:00.000Z",
            "end": "2024-01-01T10:01:00.000Z",
        },
        "country": "FR",
        "OPM": 1,
        "total_sale_volume": 10.0,
        "rate_of_return": 0.0,
    }


def test_graceful_stop_commits_in_flight_batch(feed):
    events = []

    def process_batch_slowly(_batch, _batch_id):
        events.append("began")
        time.sleep(1)

    feed.send(make_sale_payload("10:00:05", 10))
    with stopped_gracefully() as queries:
        queries.append(
            for_each_batch(
                feed.stream(),
                Output.under(str(feed.folder), "out"),
                process_batch_slowly,
            )
        )
        supervise_queries(queries, lambda: bool(events))
    assert not queries[0].isActive
    assert Path(feed.output.checkpoint, "commits", "0").exists()


def test_deduplication_state_survives_restarts_and_expires(feed):
    start = kpi_streams.start_deduplicated_kpis
    duplicate = make_sale_payload("10:00:05", 10)
    feed.run(start, duplicate, duplicate, make_sale_payload("10:01:50", 1))
    feed.send(duplicate, f"{duplicate} ", make_sale_payload("10:09:00", 1))
    query = start(feed.stream(), feed.output)
    query.awaitTermination()
    assert feed.volumes() == [
        (make_timestamp("10:00"), 20),
        (make_timestamp("10:01"), 1),
    ]
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 1


def test_future_timestamp_does_not_advance_watermark(spark, feed):
    quarantine = Output.under(str(feed.folder), "future", every=None)
    future_payload = make_sale_payload("12:01:00.000001", 1000)
    for batch in (
        [make_sale_payload("11:59:00", 1), future_payload],
        [make_sale_payload("11:59:30", 2), make_sale_payload("12:01:00", 4)],
    ):
        feed.send(*batch)
        for query in kpi_streams.start_clock_guarded_kpis(
            feed.stream(), feed.output, quarantine
        ):
            query.awaitTermination()
    assert feed.volumes() == [(make_timestamp("11:59"), 3)]
    assert collect_sorted_rows(
        spark.read.parquet(quarantine.path).select("msg_value")
    ) == [(future_payload.encode(),)]


def test_validation_routes_each_record_to_one_output_across_restarts(spark, feed):
    for batch in ([make_payload(), "junk"], [None, make_payload()], []):
        feed.run(landing.start_validation, *batch)
    accepted_df = landing.read_accepted(spark, feed.output.path)
    rejected_df = landing.read_rejected(spark, feed.output.path)
    assert collect_sorted_rows(accepted_df.select("msg_offset", "items.title")) == [
        (0, ["mug"]),
        (3, ["mug"]),
    ]
    assert collect_sorted_rows(rejected_df.select("msg_offset", "msg_value")) == [
        (1, b"junk"),
        (2, None),
    ]


def test_items_are_written_once_and_partitioned_by_day(spark, feed):
    for batch in (
        [make_payload(items=[make_item(), make_item()])],
        [make_payload("2024-01-02 00:00:00")],
        [],
    ):
        feed.run(landing.start_item_landing, *batch)
    items_df = spark.read.parquet(feed.output.path).select("msg_offset", "item_no")
    assert collect_sorted_rows(items_df) == [(0, 1), (0, 2), (1, 1)]
    days = folders.list_partition_values(spark, feed.output.path, "day")
    assert sorted(days) == ["2024-01-01", "2024-01-02"]


def move_and_die(*arguments, move=folders.move):
    move(*arguments)
    raise OSError("made-up crash")


@pytest.fixture
def crash_after_writing(feed, monkeypatch):
    """Return a runner that fails a query between batch write and commit, then restarts it."""

    def crash_and_restart(start, *payloads):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(folders, "move", move_and_die)
            feed.run(start, *payloads)
        feed.run(start)

    return crash_and_restart


def test_daily_totals_include_late_invoices_and_apply_each_batch_once(
    spark, feed, crash_after_writing
):
    start = daily_totals.start_daily_totals
    feed.run(
        start,
        make_sale_payload("10:00:00", 1),
        make_sale_payload("10:00:00", 2, country=None),
        make_sale_payload("2024-02-01", 4),
    )
    crash_after_writing(start, make_sale_payload("09:00:00", 8, country=None))
    totals_df = daily_totals.get_daily_totals_table(spark, feed.output.path).read()
    assert collect_sorted_rows(
        totals_df.select("last_invoice_time", "country", "total_sale_volume")
    ) == [
        (make_timestamp("10:00"), None, 10),
        (make_timestamp("10:00"), "FR", 1),
        (make_timestamp("2024-02-01"), "FR", 4),
    ]


def test_top_products_are_correct_after_batch_retry(spark, feed, crash_after_writing):
    start = dashboards.start_top_products
    crash_after_writing(
        start,
        make_payload("10:00:00", items=[make_item(1, sku="A"), make_item(2, sku="B")]),
    )
    feed.run(
        start,
        make_payload("10:09:00", items=[make_item(3, sku="A")]),
        make_payload("10:11:00", items=[]),
    )
    top_products_df = tables.read_parquet(
        spark, feed.output.path, dashboards.TOP_PRODUCT_SCHEMA
    )
    assert collect_sorted_rows(
        top_products_df.select("sales_rank", "sku", "net_sales")
    ) == [(1, "A", 4), (2, "B", 2)]


def test_session_window_spans_restarts_and_gap_of_exactly_five_minutes(spark, feed):
    def start(messages_df, output):
        return dashboards.start_view(dashboards.activity_sessions(messages_df), output)

    feed.run(start, make_sale_payload("10:00:00", 1, country=None))
    later_payloads = [
        make_sale_payload(event_time, 2, country=None)
        for event_time in ("10:05:00", "10:10:00.000001")
    ]
    feed.run(start, *later_payloads, make_sale_payload("10:11:00", 4))
    assert collect_sorted_rows(spark.read.parquet(feed.output.path)) == [
        (None, make_timestamp("10:00"), make_timestamp("10:10"), 2, 3)
    ]


def generate_out_of_order_batches(seed):
    """Generate about three hours of invoices in five batches, out of order by up to two days."""
    rng = random.Random(seed)
    delays_seconds = [0] * 12 + [20, 40, 150, 150, -480, 2400, 172_800]
    invoices = [
        make_payload(
            str(
                make_timestamp("10:00")
                + timedelta(seconds=step * 20 - rng.choice(delays_seconds))
            ),
            (
                "RETURN"
                if 130 < step < 480
                else rng.choice(["ORDER", "RETURN", "RETURN", "GIFT"])
            ),
            [
                make_item(
                    rng.choice([1, 2]),
                    rng.choice([1, -1, 2]),
                    rng.choice(["A", "B", None]),
                )
            ],
            rng.choice(["FR", "FR", None]),
        )
        for step in range(500)
    ]
    return [invoices[start : start + 100] for start in range(0, 500, 100)]


def test_returns_match_orders_across_batches(spark, feed, crash_after_writing):
    first_batch, *remaining_batches = generate_out_of_order_batches(seed=1)
    crash_after_writing(quick_returns.start_quick_returns, *first_batch)
    for batch in remaining_batches:
        feed.run(quick_returns.start_quick_returns, *batch)
    matches_df = quick_returns.read_quick_returns(spark, feed.output)
    assert_matches_sql(
        matches_df, monitoring.QUICK_RETURN_MATCH_STREAM_SQL, str(feed.folder)
    )
    items_df = spark.read.parquet(f"{feed.output.path}/items/period=*/batch=*")
    assert (
        items_df.count() == items_df.select("msg_offset", "item_no").distinct().count()
    )


def test_orders_too_old_to_match_are_not_read_again(spark, feed):
    start = quick_returns.start_quick_returns
    feed.run(start, make_sale_payload("08:00:00", 1), make_sale_payload("10:00:00", 1))
    oldest_partition = min(Path(feed.output.path, "items").glob("period=*"))
    # Add a corrupt file so the query fails if it reads this partition.
    (oldest_partition / "batch=0" / "damaged.parquet").write_text("not Parquet")
    feed.run(
        start,
        make_sale_payload("10:30:00", 1, "RETURN"),
        make_sale_payload("10:30:00.000001", 1, "RETURN"),
    )
    matches_df = quick_returns.read_quick_returns(spark, feed.output)
    assert collect_sorted_rows(matches_df.select("msg_offset", "order_time")) == [
        (2, make_timestamp("10:00")),
        (3, None),
    ]


@pytest.mark.parametrize(
    "cut, size",
    [(Replay.in_equal_spans, 4), (Replay.by_clock, TEN_MINUTES)],
    ids=["four", "many"],
)
def test_return_stream_results_are_independent_of_batching(spark, tmp_path, cut, size):
    data_dir = get_sample_dir("sf0.01")
    work_dir = str(tmp_path)
    streaks_output, matches_output = (
        Output.under(work_dir, name, NO_DELAY) for name in ("streaks", "matches")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        cut(tables.invoice_messages(spark, data_dir, spread=False), size, work_dir).run(
            lambda messages_df: [
                return_streaks.start_return_streaks(messages_df, streaks_output),
                quick_returns.start_quick_returns(messages_df, matches_output),
            ]
        )
    actual_df = return_streaks.read_return_streaks(spark, streaks_output)
    assert_matches_sql(actual_df, monitoring.RETURN_STREAK_STREAM_SQL, data_dir)
    actual_df = quick_returns.read_quick_returns(spark, matches_output)
    assert_matches_sql(actual_df, monitoring.QUICK_RETURN_MATCH_STREAM_SQL, data_dir)


def test_late_order_breaks_streak_and_rewrites_only_its_partition(spark, feed):
    start = return_streaks.start_return_streaks
    feed.run(
        start,
        *(make_sale_payload(f"{hour}:00:00", 1, "RETURN") for hour in range(10, 15)),
    )
    feed.run(start, make_sale_payload("11:05:00", 1))
    streaks_df = return_streaks.read_return_streaks(spark, feed.output)
    assert collect_sorted_rows(streaks_df.select("streak_start", "return_count")) == [
        (make_timestamp("12:00"), 3)
    ]
    assert len(list(Path(feed.output.path, "runs").glob("period=*/batch=1"))) == 1


def test_streaks_continue_across_batches_and_restarts(spark, feed, crash_after_writing):
    batches = generate_out_of_order_batches(seed=2)
    crash_after_writing(return_streaks.start_return_streaks, *batches[0])
    for batch in batches[1:]:
        feed.run(return_streaks.start_return_streaks, *batch)

    invoices = [json.loads(payload) for batch in batches for payload in batch]
    expected = []
    for country in ("FR", None):
        events = sorted(
            (make_timestamp(invoice["timestamp"]), offset, invoice["type"])
            for offset, invoice in enumerate(invoices)
            if invoice["country"] == country and invoice["type"] != "GIFT"
        )
        return_runs = [
            list(run)
            for invoice_type, run in groupby(events, lambda e: e[2])
            if invoice_type == "RETURN"
        ]
        expected += [
            (0, run[0][1], country, run[0][0], run[2][0], run[-1][0], len(run))
            for run in return_runs
            if len(run) >= 3
        ]
    assert collect_sorted_rows(
        return_streaks.read_return_streaks(spark, feed.output)
    ) == sort_rows(expected)
    assert max(row[-1] for row in expected) > 100
