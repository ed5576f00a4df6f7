"""End-to-end tests for the CLI."""

import json

import pytest

from tests.builders import EXPORT_HEADER
from tests.support import assert_matches_sql, collect_sorted_rows, get_sample_dir
from tillflow.cli import main
from tillflow.operators import kpis
from tillflow.plans.catalog import PLANS
from tillflow.sources import folders, tables
from tillflow.streaming import monitors

FROM_EARLIEST = "--starting-offsets earliest"


def run(command):
    main(command.split())


def test_feed_stream_and_combine(spark, tmp_path, capsys):
    data_dir = get_sample_dir("sf0.001")
    topic_dir = tmp_path / "topic"
    output_dir = tmp_path / "out"
    run(
        f"feed --lines {data_dir}/retail_lines.parquet --topic-folder {topic_dir} --conserve-money"
    )
    run(
        f"stream --topic-folder {topic_dir} --output {output_dir} --once --rows 3 {FROM_EARLIEST}"
    )
    assert "only showing top 3 rows" in capsys.readouterr().out

    streamed_df = tables.read_json(
        spark, f"{output_dir}/time_kpi", kpis.TIME_KPI_SCHEMA
    )
    closed_windows_sql = f"""FROM ({PLANS["lines_to_kpis_end_to_end"].sql})
        QUALIFY window_end < max(window_start) OVER ()"""
    assert_matches_sql(kpis.flatten_window(streamed_df), closed_windows_sql, data_dir)

    run(f"combine --stream-output {output_dir} --output {tmp_path}/table")
    combined_df = spark.read.parquet(f"{tmp_path}/table").filter("scope = 'global'")
    assert combined_df.count() == streamed_df.count()


def test_stop_file_terminates_stream(spark, tmp_path, awkward_dir):
    (tmp_path / "stop").touch()
    run(f"stream --landed {awkward_dir}/invoice_messages.parquet --output {tmp_path}")
    assert spark.streams.active == []


def test_all_monitors_run_concurrently(spark, tmp_path, awkward_dir):
    source_args = f"--landed {awkward_dir}/invoice_messages.parquet --max-batch-bytes 1 {FROM_EARLIEST}"
    names = " ".join(monitors.MONITOR_NAMES)
    run(
        f"watch {names} {source_args} --data-dir {awkward_dir} --output {tmp_path} --once"
    )
    for name in monitors.MONITOR_NAMES:
        assert list((tmp_path / name).rglob("part-*"))
        assert (tmp_path / "checkpoints" / name / "commits" / "1").exists()


def test_backfill_writes_only_partitions_in_date_range(spark, tmp_path, awkward_dir):
    date_args = "--since 2023-12-14 --before 2023-12-16"
    run(f"backfill --data-dir {awkward_dir} --output {tmp_path} {date_args}")
    partitions = folders.list_partition_values(
        spark, f"{tmp_path}/country_kpi/revision=1", "day"
    )
    assert sorted(partitions) == ["2023-12-14", "2023-12-15"]


@pytest.mark.parametrize(
    "job", ["load-exports", "merge-ledger", "merge-archive", "log-changes"]
)
def test_table_jobs_write_output(spark, tmp_path, awkward_dir, job):
    run(f"{job} --data-dir {awkward_dir} --output {tmp_path}")
    assert list(tmp_path.rglob("*.parquet"))


def test_recover_and_load_warehouse_write_output(spark, tmp_path, awkward_dir):
    output_args = f"--topic-folder {tmp_path}/to --output {tmp_path}/journal"
    run(f"recover --data-dir {awkward_dir} {output_args}")
    run(
        f"load-warehouse --lines {awkward_dir}/retail_lines.parquet --output {tmp_path} --name a"
    )
    for name in ("to", "journal", "load=a/facts"):
        assert list((tmp_path / name).rglob("*.parquet"))


def test_feed_preserves_multiline_titles(spark, tmp_path):
    text = (
        f'{EXPORT_HEADER}\n1,A,"one\ntwo\r\n""three""",1,2024-01-01 10:00:00,2.5,1,FR\n'
    )
    (tmp_path / "ledger.csv").write_bytes(text.encode())
    run(
        f"feed --lines {tmp_path}/ledger.csv --format csv --multiline --topic-folder {tmp_path}/to"
    )
    (record,) = spark.read.parquet(f"{tmp_path}/to").collect()
    assert json.loads(record.value)["items"][0]["title"] == 'one\ntwo\r\n"three"'


def test_list_and_query(spark, tmp_path, awkward_dir, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(PLANS)
    run(f"query kpi_rollup --data-dir {awkward_dir} --output {tmp_path}/rows")
    expected = PLANS["kpi_rollup"].run(spark, awkward_dir)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rows")
    ) == collect_sorted_rows(expected)


def test_kafka_source_requires_topic():
    with pytest.raises(SystemExit):
        run("stream --kafka broker.invalid:9092 --output out")
