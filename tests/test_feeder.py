"""Tests for assembling sales lines into invoices and publishing them as topic records."""

import json
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from tests.builders import EXPORT_HEADER, frame, line, write_parquet_file
from tests.support import assert_matches_sql, collect_sorted_rows
from tillflow import schemas
from tillflow.operators import feeder, invoices, kpis
from tillflow.plans.catalog import PLANS
from tillflow.session import (
    MAX_GROUP_ROWS,
    MAX_MESSAGE_BYTES,
    MAX_NESTED_ROWS,
    MAX_SHUFFLED_SPLIT_BYTES,
    settings,
)
from tillflow.sources import tables, topic
from tillflow.streaming.kpi_streams import start_deduplicated_kpis
from tillflow.streaming.outputs import Output

LEDGER_CSV = f"""{EXPORT_HEADER}
100,A,mug,4,2024-01-01 10:00:00,2.50,1,FR
100,A,mug,4,2024-01-01 10:00:00,2.50,1,FR
C101,A,mug,-2,2024-01-01 10:00:10,2.50,1,FR
102,B,,0,2024-01-01 10:00:20.500000,0.10,,DE
103,A,mug,2,2024-01-01 10:00:30,2.50,2,DE
103,B,pen,-10,2024-01-01 10:00:30,0.10,2,DE
104,A,mug,1,2024-01-01 10:00:40,2.50,1,FR
104,C,"lamp, 9"" tall",1,2024-01-01 10:01:40,12.50,1,FR
"""


@pytest.fixture
def ledger(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text(LEDGER_CSV)
    return tables.read_lines_csv(spark, str(tmp_path / "ledger.csv"))


def collect_costs(invoices_df):
    enriched_df = invoices.enrich(invoices_df)
    rows = collect_sorted_rows(
        enriched_df.select("invoice_no", "type", "timestamp", "total_cost")
    )
    return [float(row[-1]) for row in rows]


def test_assemble_invoices_preserves_total_amount(ledger):
    assert collect_costs(feeder.assemble_invoices(ledger)) == [
        20,
        0,
        5,
        -1,
        2.5,
        12.5,
        -5,
    ]


def test_assemble_by_number_duplicates_lines_and_preserves_signs(ledger):
    assert collect_costs(feeder.assemble_by_number(ledger)) == [20, 0, 4, -4, 15, 15, 5]


def test_published_records(spark, ledger, tmp_path):
    folder_topic = topic.FolderTopic(str(tmp_path / "topic"))
    feeder.publish_invoices(ledger, folder_topic)
    records = folder_topic.read(spark).collect()
    assert len({(record.msg_partition, record.msg_offset) for record in records}) == 7
    payloads = {
        bytes(record.msg_key): json.loads(record.msg_value) for record in records
    }
    assert payloads[b"102"] == {
        "invoice_no": 102,
        "country": "DE",
        "timestamp": "2024-01-01 10:00:20.500000",
        "type": "ORDER",
        "items": [{"SKU": "B", "title": None, "unit_price": 0.1, "quantity": 0}],
    }
    assert payloads[b"C101"]["invoice_no"] is None
    assert payloads[b"C101"]["timestamp"] == "2024-01-01 10:00:10"
    assert [item["title"] for item in payloads[b"104"]["items"]] == [
        "mug",
        'lamp, 9" tall',
    ]


def feed_csv(spark, tmp_path, rows, **options):
    (tmp_path / "ledger.csv").write_bytes("\n".join([EXPORT_HEADER, *rows]).encode())
    folder_topic = topic.FolderTopic(str(tmp_path / "topic"))
    feeder.publish_csv_ledger(
        spark, str(tmp_path / "ledger.csv"), folder_topic, **options
    )
    return folder_topic


def read_published_titles(spark, folder_topic):
    return collect_sorted_rows(
        feeder.decode_records(folder_topic.read(spark)).select("msg_key", "items.title")
    )


@pytest.mark.parametrize("conserve_money", [False, True])
def test_csv_ledger_is_scanned_once(spark, tmp_path, any_limits, conserve_money):
    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    title = "mug\n" * 1_000
    rows = [f'{invoice_no},A,"{title}",1,,2.5,1,FR' for invoice_no in ["", *range(500)]]
    rows += ["C1,A,mug,-1,,2.5,1,FR"] * 20
    bytes_before = get_bytes_read()
    folder_topic = feed_csv(
        spark, tmp_path, rows, conserve_money=conserve_money, multiline=True
    )
    assert (
        round(
            (get_bytes_read() - bytes_before) / (tmp_path / "ledger.csv").stat().st_size
        )
        == 1
    )
    assert folder_topic.read(spark).count() == 502


@pytest.mark.parametrize("unsent_price", ["2.5", "n/a"])
def test_csv_feed_keeps_edge_case_lines_and_ignores_unpublished_fields(
    spark, tmp_path, unsent_price
):
    # Synthetic data; the customer ID and price are intentionally malformed.
    rows = [
        *['1,A,"a\r\nb",1,,2.5,guest,FR'] * 2,
        "2,,,,,,,",
        f",A,mug,1,,{unsent_price},1,FR",
    ]
    folder_topic = feed_csv(spark, tmp_path, rows, multiline=True)
    assert read_published_titles(spark, folder_topic) == [
        (None, []),
        ("1", ["a\r\nb"] * 2),
        ("2", [None]),
    ]


def test_csv_feed_runs_are_isolated_even_after_failure(spark, tmp_path):
    feed_csv(spark, tmp_path, ["1,A,mug,1,,2.5,1,FR"])
    # Synthetic data; the price is intentionally malformed.
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        feed_csv(spark, tmp_path, ["2,A,cup,1,,2.5,1,FR", "3,A,cup,1,,n/a,1,FR"])
    folder_topic = feed_csv(spark, tmp_path, ["4,A,pen,1,,2.5,1,FR"])
    assert read_published_titles(spark, folder_topic) == [
        ("1", ["mug"]),
        ("4", ["pen"]),
    ]


@pytest.fixture
def long_ledger(spark):
    """Return a ledger with two large invoices (one with three headers) and some small ones."""
    single_header_lines = [
        line("1", code=f"[{n % 7}]", quantity=n % 3, price=f"{n % 5}")
        for n in range(60)
    ]
    multi_header_lines = [
        line("2", code=None, quantity=n - 9, country=f"}}{n // 15}") for n in range(30)
    ]
    return frame(
        spark,
        "retail_lines",
        [*single_header_lines, *multi_header_lines, line("3"), *[line(None)] * 9],
    ).coalesce(2)


def test_large_invoice_is_split_into_bounded_chunks_and_reassembled(spark, long_ledger):
    expected_df = feeder.reassemble_invoices(feeder.assemble_invoices(long_ledger))
    with settings(spark, {MAX_GROUP_ROWS.key: 6}):
        chunks_df = feeder.assemble_invoices(long_ledger)
    assert chunks_df.agg(F.max(F.size("items"))).first()[0] == 6
    assert collect_sorted_rows(
        feeder.reassemble_invoices(chunks_df)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    "assemble", [feeder.assemble_invoices, feeder.assemble_by_number]
)
def test_chunk_size_does_not_affect_encoded_records(spark, long_ledger, assemble):
    records = collect_sorted_rows(feeder.encode_records(assemble(long_ledger)))
    assert [key for key, _ in records] == [None, b"1", b"2", b"2", b"2", b"3"]
    with settings(spark, {MAX_GROUP_ROWS.key: 6}):
        assert (
            collect_sorted_rows(feeder.encode_records(assemble(long_ledger))) == records
        )


def make_ten_line_invoices(spark, count):
    lines_df = spark.range(10 * count).crossJoin(
        broadcast(frame(spark, "retail_lines", [line()]))
    )
    return lines_df.withColumn("invoiceno", (col("id") % count).cast("string")).drop(
        "id"
    )


@pytest.mark.parametrize("count", [10_000, 30_000])
def test_assembly_partition_size_stays_bounded_as_ledger_grows(spark, count):
    with settings(spark, {MAX_NESTED_ROWS.key: 4_000}):
        chunks_df = feeder.assemble_invoices(make_ten_line_invoices(spark, count))
    partition_sizes = [
        size
        for _, size in chunks_df.groupBy(spark_partition_id())
        .sum("item_count")
        .collect()
    ]
    assert sum(partition_sizes) == 10 * count and max(partition_sizes) < 6_000


def test_assembly_preserves_null_headers_empty_strings_and_duplicate_lines(
    spark, any_limits
):
    null_line = dict.fromkeys(schemas.RETAIL_LINES.names)
    lines = [
        *[null_line] * 8,
        *[line("", code="")] * 2,
        line(None),
        line(None, quantity=-3),
    ]
    metrics_df = feeder.invoice_metrics(
        feeder.assemble_invoices(frame(spark, "retail_lines", lines))
    )
    assert collect_sorted_rows(metrics_df.drop("timestamp")) == [
        (None, None, "ORDER", 8, 0, None, None),
        (None, "FR", "ORDER", 1, 1, 1, Decimal("2.5")),
        (None, "FR", "RETURN", 1, 1, 3, Decimal("-7.5")),
        ("", "FR", "ORDER", 2, 1, 2, Decimal("5")),
    ]
    assert feeder.assemble_invoices(frame(spark, "retail_lines", [])).collect() == []


def test_partition_sizing_sample_also_detects_large_invoices(spark):
    lines_df = frame(
        spark, "retail_lines", [line(None)] * 3_000 + [line("1")] * 900 + [line("2")]
    )
    with settings(spark, {MAX_GROUP_ROWS.key: 1_000}):
        chunks_df = feeder.assemble_invoices(lines_df)
    chunk_summary_df = chunks_df.select(
        "invoice_no", "item_count", col("chunk") > 0
    ).distinct()
    assert collect_sorted_rows(chunk_summary_df) == [
        (None, 3_000, True),
        ("1", 900, False),
        ("2", 1, False),
    ]


def test_oversized_message_error_identifies_invoice(spark, long_ledger, tight_limits):
    low_message_limit = settings(spark, {MAX_MESSAGE_BYTES.key: 3_000})
    with low_message_limit, pytest.raises(PySparkException, match="Invoice 1 needs"):
        feeder.encode_records(feeder.assemble_invoices(long_ledger)).collect()


def test_invoice_is_accepted_or_rejected_atomically(spark, tmp_path, any_limits):
    lines = (
        [line("1")] * 20
        + [line("2")] * 20
        + [line("2", price=None), line("3", time=None)]
    )
    topic_path, kpi_path, rejects_path = (
        str(tmp_path / name) for name in ("topic", "kpi", "rejects")
    )
    feeder.run_ledger_to_kpis(
        frame(spark, "retail_lines", lines),
        topic.FolderTopic(topic_path),
        kpi_path,
        rejects_path,
    )
    kpi_df = tables.read_json(spark, kpi_path, kpis.TIME_KPI_SCHEMA)
    assert collect_sorted_rows(kpi_df.drop("window")) == [(1, 50.0, 50.0, 0.0)]
    rejected_rows = spark.read.parquet(rejects_path).collect()
    assert {(bytes(row.msg_key), row.reason) for row in rejected_rows} == {
        (b"2", "bad_item"),
        (b"3", "bad_timestamp"),
    }
    assert sum(len(json.loads(row.msg_value)["items"]) for row in rejected_rows) == 22


@pytest.mark.parametrize("name", ["lines_to_kpis_end_to_end", "assemble_invoices"])
def test_ledger_is_read_in_small_splits_before_shuffle(spark, tmp_path, name):
    lines = [
        line("1"),
        line("1"),
        line(None),
        line("2", price=None),
        line("3", time=None),
    ]
    parquet_path = tmp_path / "retail_lines.parquet"
    write_parquet_file(parquet_path, "retail_lines", lines)
    sc, job_group = spark.sparkContext, str(tmp_path)
    num_splits = 10 * sc.defaultParallelism
    sc.setJobGroup(job_group, name)
    with settings(
        spark, {MAX_SHUFFLED_SPLIT_BYTES.key: parquet_path.stat().st_size // num_splits}
    ):
        result_df = PLANS[name].run(spark, str(tmp_path))
    sc.setJobGroup(None, None)

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= num_splits
    assert_matches_sql(result_df, PLANS[name].sql, str(tmp_path))


def test_invoice_with_300000_lines_produces_one_message_and_one_order(spark, tmp_path):
    single_line_df = frame(spark, "retail_lines", [line("1", price="1")]).coalesce(1)
    large_invoice_df = single_line_df.withColumn(
        "copy", explode(sequence(lit(1), lit(300_000)))
    ).drop("copy")
    lines_df = large_invoice_df.union(
        frame(spark, "retail_lines", [line("2", time="10:05:00")])
    )
    folder_topic = topic.FolderTopic(str(tmp_path / "topic"))
    feeder.publish_invoices(lines_df, folder_topic)
    folder_topic.read(spark).write.parquet(f"{tmp_path}/landed")

    landed_df = tables.read_parquet(
        spark, f"{tmp_path}/landed", schemas.INVOICE_MESSAGES
    )
    summary_df = invoices.summarize(landed_df).select("invoice_no", "total_cost")
    assert collect_sorted_rows(summary_df) == [(1, 300_000), (2, Decimal("2.5"))]
    output = Output.under(str(tmp_path), "kpi", every=None)
    stream_df = tables.read_landed_topic_stream(spark, f"{tmp_path}/landed")
    start_deduplicated_kpis(stream_df, output).awaitTermination()
    kpi_df = tables.read_json(spark, output.path, kpis.TIME_KPI_SCHEMA)
    assert collect_sorted_rows(kpi_df.drop("window")) == [
        (1, 300_000.0, 300_000.0, 0.0)
    ]


def test_min_int_quantity_does_not_overflow_in_metrics_or_kpis(spark, tmp_path):
    lines_df = frame(spark, "retail_lines", [line(quantity=-(2**31), price="1")])
    metrics_df = feeder.invoice_metrics(feeder.assemble_invoices(lines_df))
    assert collect_sorted_rows(metrics_df.select("total_items", "total_cost")) == [
        (2**31, Decimal(-(2**31)))
    ]
    topic_path, kpi_path, rejects_path = (
        str(tmp_path / name) for name in ("topic", "kpi", "rejects")
    )
    feeder.run_ledger_to_kpis(
        lines_df, topic.FolderTopic(topic_path), kpi_path, rejects_path
    )
    kpi_df = tables.read_json(spark, kpi_path, kpis.TIME_KPI_SCHEMA)
    assert collect_sorted_rows(kpi_df.select("total_sale_volume")) == [(-(2**31),)]
