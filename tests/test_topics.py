"""Tests for subscribing and publishing. Spark's reader and writer are mocked; no broker runs."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests import builders
from tests.support import make_timestamp, collect_sorted_rows
from tillflow import schemas
from tillflow.session import settings
from tillflow.sources import tables, topic
from tillflow.streaming.outputs import Output, append_files

BROKER = "broker.invalid:9092"
KAFKA_SOURCE_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def spy_on_method(target_class: type, method_name: str, **mock_kwargs):
    """Record calls to a method, delegating to the original unless `mock_kwargs` overrides it."""
    mock_kwargs = mock_kwargs or {"side_effect": getattr(target_class, method_name)}
    return patch.object(target_class, method_name, autospec=True, **mock_kwargs)


def test_kafka_subscribe_defaults_to_latest_offsets(spark):
    raw_df = spark.sql(
        "SELECT x'31', x'7B7D', 'invoices', 3, 1099511627776, timestamp'2024-01-01'"
    )
    source_df = raw_df.toDF(
        *(column.split()[0] for column in KAFKA_SOURCE_SCHEMA.split(", "))
    )
    kafka_topic = topic.KafkaTopic(BROKER, "invoices", options={"minPartitions": "64"})
    with (
        spy_on_method(DataStreamReader, "format") as format_spy,
        spy_on_method(DataStreamReader, "options") as options_spy,
        spy_on_method(DataStreamReader, "load", return_value=source_df),
    ):
        messages_df = kafka_topic.subscribe(spark, "unused")
    assert format_spy.call_args.args[1:] == ("kafka",)
    assert options_spy.call_args.kwargs == {
        "kafka.bootstrap.servers": BROKER,
        "subscribe": "invoices",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }
    assert messages_df.schema.simpleString() == schemas.INVOICE_MESSAGES.simpleString()
    assert collect_sorted_rows(messages_df) == [
        (2**40, 3, make_timestamp("00:00"), b"1", b"{}")
    ]


def test_kafka_publish_writes_binary_keys_and_values(spark):
    records_df = spark.sql("SELECT x'7B7D' AS value, 'other' AS topic, x'31' AS key")
    with (
        spy_on_method(DataFrameWriter, "format") as format_spy,
        spy_on_method(DataFrameWriter, "options") as options_spy,
        spy_on_method(DataFrameWriter, "save", return_value=None) as save_spy,
    ):
        topic.KafkaTopic(BROKER, "invoices").publish(records_df)
    assert format_spy.call_args.args[1:] == ("kafka",)
    assert options_spy.call_args.kwargs == {
        "kafka.bootstrap.servers": BROKER,
        "topic": "invoices",
    }
    assert save_spy.call_args.args[0]._df.dtypes == [
        ("key", "binary"),
        ("value", "binary"),
    ]


def test_kafka_topic_is_read_from_optional_session_config(spark):
    assert topic.get_configured_kafka_topic(spark) is None
    kafka_conf = {
        "spark.tillflow.kafka.servers": "broker.invalid",
        "spark.tillflow.kafka.topic": "try",
    }
    with settings(spark, kafka_conf):
        assert topic.get_configured_kafka_topic(spark) == topic.KafkaTopic(
            "broker.invalid", "try", "latest"
        )


def consume_payloads(spark, source, work_dir) -> list[bytes]:
    """Resume a subscriber and return all payloads it has consumed so far."""
    output = Output.under(str(work_dir), "out", every=None)
    append_files(
        source.subscribe(spark, f"{work_dir}/position"), output
    ).awaitTermination()
    output_df = tables.read_parquet(spark, output.path, "msg_value binary")
    return [value for (value,) in collect_sorted_rows(output_df)]


@pytest.mark.parametrize(
    "start, backlog", [("latest", []), ("earliest", [b"1 before"])]
)
def test_folder_topic_keeps_initial_starting_offsets_across_restarts(
    spark, tmp_path, start, backlog
):
    folder_topic = topic.FolderTopic(f"{tmp_path}/topic", start)
    folder_topic.publish(
        spark.createDataFrame([(None, b"1 before")], schemas.INVOICE_RECORDS)
    )
    assert consume_payloads(spark, folder_topic, tmp_path) == backlog
    folder_topic.publish(
        spark.createDataFrame([(None, b"2 while stopped")], schemas.INVOICE_RECORDS)
    )
    for _ in range(2):
        resumed_topic = topic.FolderTopic(folder_topic.path)
        assert consume_payloads(spark, resumed_topic, tmp_path) == [
            *backlog,
            b"2 while stopped",
        ]


def test_landed_topic_starts_from_latest_offset_per_partition(spark, tmp_path):
    def write_messages(name, *records):
        rows = [
            builders.make_message_rows(payload, first_offset=offset)[0]
            for _, offset, payload in records
        ]
        rows = [
            {**row, "msg_partition": record[0]} for row, record in zip(rows, records)
        ]
        builders.write_parquet_file(
            tmp_path / "topic" / f"{name}.parquet", "invoice_messages", rows
        )

    landed_topic = topic.LandedTopic(f"{tmp_path}/topic")
    write_messages("backlog", (0, 5, "old"), (0, 70, "old"), (1, 3, "old"))
    assert consume_payloads(spark, landed_topic, tmp_path) == []
    write_messages("later", (0, 71, "a"), (1, 9, "b"), (2, 0, "c"))
    assert consume_payloads(spark, landed_topic, tmp_path) == [b"a", b"b", b"c"]


def test_folder_topic_rejects_invalid_starting_offsets(spark, tmp_path):
    with pytest.raises(ValueError):
        topic.FolderTopic(f"{tmp_path}/topic", "newest").subscribe(
            spark, f"{tmp_path}/position"
        )
