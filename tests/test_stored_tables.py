"""Tests for jobs that write tables: idempotency, incremental runs and failure handling."""

import csv
import random
import shutil
from datetime import date
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.builders import (
    EXPORT_HEADER,
    make_archive_row,
    format_csv_line,
    make_export_rows,
    frame,
    make_item,
    line,
    make_message_rows,
    make_payload,
)
from tests.support import make_timestamp, collect_sorted_rows
from tillflow.operators import exports, invoices, kpi_tables, kpis, merges
from tillflow.schemas import RETAIL_LINES
from tillflow.sources import folders, tables
from tillflow.sources.dated_table import DatedTable

DAYS = [date(2024, 1, day) for day in (1, 2, 3)]


def make_csv_record(
    invoice="1", quantity="1", time="2024-01-01 10:00:00", price="2.5", title="mug"
):
    return f"{invoice},A,{title},{quantity},{time},{price},7,FR"


def test_replace_overwrites_only_affected_date_partitions(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), "value int, day date")
    assert not table.exists() and table.read().collect() == []
    table.replace(
        spark.createDataFrame([(1, day) for day in (None, *DAYS)], table.schema)
    )
    table.replace(
        spark.createDataFrame([(2, DAYS[1])], table.schema), emptied=["2024-01-03"]
    )
    assert collect_sorted_rows(table.read()) == [(1, None), (1, DAYS[0]), (2, DAYS[1])]
    assert sorted(table.superseded()) == [
        f"{tmp_path}/revision=1/day={day}" for day in DAYS[1:]
    ]


def test_upsert_filesystem_calls_do_not_grow_with_revision_count(
    spark, tmp_path, monkeypatch
):
    table = DatedTable(spark, str(tmp_path), "value int, day date")
    table.replace(spark.createDataFrame([(0, DAYS[0])], table.schema))
    resolve_spy = Mock(wraps=folders._resolve)
    monkeypatch.setattr(folders, "_resolve", resolve_spy)

    def upsert_and_count_fs_calls(day: date) -> int:
        resolve_spy.reset_mock()
        table.upsert(spark.createDataFrame([(day.day, day)], table.schema), ["value"])
        assert table.path not in [call.args[1] for call in resolve_spy.call_args_list]
        return resolve_spy.call_count

    baseline_call_count = upsert_and_count_fs_calls(DAYS[1])
    for revision in range(3, 400):
        (tmp_path / f"revision={revision}").mkdir()
        shutil.copy(
            tmp_path / "revision=2" / "_manifest.json",
            tmp_path / f"revision={revision}",
        )
    assert upsert_and_count_fs_calls(DAYS[2]) == baseline_call_count
    assert collect_sorted_rows(table.read()) == list(zip([0, 2, 3], DAYS))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), "value int, day date")
    original_df = spark.createDataFrame(list(enumerate(DAYS)), table.schema)
    table.replace(original_df)
    failing_expr = when(col("value") == 2, raise_error("lost")).otherwise(9)
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(original_df.withColumn("value", failing_expr))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(original_df)


def test_parse_exports_flags_malformed_lines(spark):
    expected_statuses = {
        make_csv_record(title="back\\"): "loaded",
        make_csv_record(quantity='"-2147483648"', price="-0.0001"): "loaded",
        ",,,,,,,": "loaded",
        " ": "bad_shape",
        make_csv_record() + ",": "bad_shape",
        make_csv_record(title='9" wide'): "bad_shape",
        make_csv_record(title='"open'): "bad_shape",
        make_csv_record(title='"shut" '): "bad_shape",
        make_csv_record(quantity=" 1"): "bad_value",
        make_csv_record(quantity="2.0"): "bad_value",
        make_csv_record(quantity="2147483648"): "bad_value",
        make_csv_record(price='"3,75"'): "bad_value",
        make_csv_record(price="1e2"): "bad_value",
        make_csv_record(price="0.00001"): "bad_value",
        make_csv_record(price="1" * 15): "bad_value",
        make_csv_record(time="2024-04-31 10:00:00"): "bad_value",
        make_csv_record(time="2024-01-01"): "bad_value",
    }
    exports_df = frame(
        spark,
        "retail_exports",
        make_export_rows("a.csv", EXPORT_HEADER, "", *expected_statuses),
    )
    assert (
        dict(
            collect_sorted_rows(
                exports.parse_exports(exports_df).select("raw_line", "status")
            )
        )
        == expected_statuses
    )


def test_random_text_round_trips_through_csv(spark):
    rng = random.Random(3)
    text_rows = [
        ["".join(rng.choices('"",\\ \t#é🎁a', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(3000)
    ]
    quoting_modes = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
    lines = [
        format_csv_line([*row[:3], "", "", "", "", row[3]], rng.choice(quoting_modes))
        for row in text_rows
    ]
    parsed_df = exports.parse_exports(
        frame(spark, "retail_exports", make_export_rows("a.csv", *lines))
    )
    actual_df = parsed_df.select(
        "line_no", "invoiceno", "stockcode", "description", "country"
    )
    assert collect_sorted_rows(actual_df) == [
        (line_no, *(text or None for text in row))
        for line_no, row in enumerate(text_rows, 1)
    ]


def test_load_exports_adds_only_new_lines(spark, tmp_path):
    path = str(tmp_path / "exports")
    initial_rows = make_export_rows(
        "a.csv", make_csv_record(), make_csv_record(), "junk"
    )
    for rows in (
        initial_rows,
        initial_rows,
        make_export_rows(
            "a.csv", make_csv_record(), make_csv_record(), "junk", make_csv_record("2")
        ),
    ):
        exports.load_exports(frame(spark, "retail_exports", rows), path)
    loaded_df = exports.read_loaded_exports(spark, path)
    assert collect_sorted_rows(
        loaded_df.select("line_no", "area", "invoiceno", "raw_line")
    ) == [
        (1, "lines", "1", None),
        (2, "lines", "1", None),
        (3, "quarantine", None, "junk"),
        (4, "lines", "2", None),
    ]


def test_merge_into_ledger_is_idempotent_and_incremental(spark, tmp_path, any_limits):
    existing_rows = [
        line("1"),
        line("1"),
        line("2", time="2023-12-01"),
        line(None, time=None),
    ]
    ledger_df = frame(spark, "retail_lines", existing_rows)
    table = merges.ledger_table(spark, f"{tmp_path}/lines")
    quarantine_path = f"{tmp_path}/quarantine"

    def merge(rows):
        merges.merge_into_ledger(
            frame(spark, "retail_exports", rows), ledger_df, table, quarantine_path
        )
        return collect_sorted_rows(
            table.read().select(*RETAIL_LINES.names, "source_file")
        )

    export_rows = make_export_rows(
        "b", make_csv_record("1", "5"), make_csv_record("3"), "junk"
    )
    export_rows += make_export_rows("c", make_csv_record("1", "6"), make_csv_record(""))
    merged_rows = merge(export_rows)
    assert [(row[0], row[3], row[8]) for row in merged_rows] == [
        (None, 1, None),
        ("1", 6, "c"),
        ("2", 1, None),
        ("3", 1, "b"),
    ]
    assert merge(export_rows) == merged_rows
    assert merge(make_export_rows("a", make_csv_record("1", "99"))) == merged_rows
    assert collect_sorted_rows(spark.read.parquet(quarantine_path)) == [
        ("b", 3, "bad_shape", "junk"),
        ("c", 2, "no_invoice_number", make_csv_record("")),
    ]
    rows_after_date_change = merge(make_export_rows("d", make_csv_record("2")))
    assert [row[4] for row in rows_after_date_change] == [
        None,
        *[make_timestamp("10:00")] * 3,
    ]


def test_merge_into_archive_is_idempotent_and_incremental(spark, tmp_path, any_limits):
    existing_rows = [
        make_archive_row(1),
        make_archive_row(1),
        make_archive_row(2),
        make_archive_row(3, "2023-12-31"),
        make_archive_row(4, None),
    ]
    archive_df = frame(spark, "invoice_archive", existing_rows)
    table = merges.archive_table(spark, str(tmp_path))

    def merge(*payloads):
        messages_df = frame(spark, "invoice_messages", make_message_rows(*payloads))
        merges.merge_into_archive(messages_df, archive_df, table)
        return collect_sorted_rows(
            table.read().select("invoice_no", col("items.quantity")[0], "items.sku")
        )

    incoming_payloads = [
        make_payload(number=key, items=[make_item(quantity=n)])
        for key, n in [(1, 5), (1, 6), (9, 7)]
    ]
    merged_rows = merge(*incoming_payloads)
    assert merged_rows == [
        (number, n, ["A"]) for number, n in [(1, 6), (2, 1), (3, 1), (4, 1), (9, 7)]
    ]
    assert merge(*incoming_payloads) == merged_rows
    assert table.superseded() == [f"{tmp_path}/revision=1/day=2024-01-01"]


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    def backfill(*rows):
        invoices_df = invoices.archived_invoices(
            frame(spark, "invoice_archive", list(rows))
        )
        table = kpi_tables.overwrite_daily_partitions(
            kpis.flatten_window(kpis.time_kpis(invoices_df)), str(tmp_path)
        )
        return collect_sorted_rows(table.read().select("window_start", "opm"))

    backfill(
        make_archive_row(time="2024-01-01 10:00"),
        make_archive_row(time="2024-01-02 10:00"),
    )
    assert backfill(*[make_archive_row(time="2024-01-02 11:00")] * 2) == [
        (make_timestamp("2024-01-01 10:00"), 1),
        (make_timestamp("2024-01-02 11:00"), 2),
    ]


def test_repair_kpis_is_idempotent(spark, awkward_dir, tmp_path):
    invoices_df = invoices.topic_invoices(tables.invoice_messages(spark, awkward_dir))
    on_time_df, late_df = kpi_tables.split_totals_by_lateness(invoices_df)
    table = kpi_tables.write_on_time_kpis(on_time_df, str(tmp_path))
    snapshots = [collect_sorted_rows(table.read())]
    for _ in range(2):
        kpi_tables.repair_kpis(table, late_df)
        snapshots.append(collect_sorted_rows(table.read()))
    assert snapshots[0] != snapshots[1] == snapshots[2]


def test_combine_kpi_folders_checks_consistency_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    invoices_df = invoices.topic_invoices(tables.invoice_messages(spark, awkward_dir))
    global_df = kpis.time_kpis(invoices_df)
    country_df = kpis.country_kpis(invoices_df)
    paths = [str(tmp_path / name) for name in ("time", "country", "table")]
    global_df.repartition(5).write.json(paths[0])
    country_df.repartition(5).write.json(paths[1])
    kpi_tables.combine_kpi_folders(spark, *paths)
    combined_df = kpi_tables.combine_kpi_folders(spark, *paths).read()
    for scope, kpi_df in (("global", global_df), ("country", country_df)):
        expected_df = kpis.flatten_window(kpi_df)
        actual_df = combined_df.filter(col("scope") == scope).select(
            expected_df.columns
        )
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)

    country_df.filter("OPM > 0").limit(1).write.mode("append").json(paths[1])
    with pytest.raises(kpi_tables.KpiMismatchError):
        kpi_tables.combine_kpi_folders(spark, *paths)


def test_combine_kpi_folders_stops_at_last_window_of_lagging_stream(
    spark, tmp_path, caplog
):
    messages = make_message_rows(
        *(make_payload(f"10:0{minute}:00") for minute in range(3))
    )
    invoices_df = invoices.topic_invoices(frame(spark, "invoice_messages", messages))
    paths = [str(tmp_path / name) for name in ("time", "country", "table")]
    kpis.time_kpis(invoices_df).write.json(paths[0])
    kpis.country_kpis(invoices_df.filter("msg_offset = 0")).write.json(paths[1])
    combined_df = kpi_tables.combine_kpi_folders(spark, *paths).read()
    assert (
        collect_sorted_rows(combined_df.select("window_start"))
        == [(make_timestamp("10:00"),)] * 2
    )
    assert "2 minutes are in only one folder" in caplog.text
