"""The invoice topic, backed by Kafka or by a Parquet directory when no broker is available.

Kafka needs Spark's connector, `org.apache.spark:spark-sql-kafka-0-10_2.13`, on the classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tillflow.operators.skew import Lookup
from tillflow.schemas import INVOICE_MESSAGES, INVOICE_RECORDS
from tillflow.session import configure
from tillflow.sources import folders, tables

_START_OFFSETS_SCHEMA = "msg_partition long, last_skipped long"


def normalize_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema used by the jobs."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("long").alias("msg_partition"),
        col("timestamp").alias("broker_time"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster.

    `options` are passed through to the connector, for example `maxOffsetsPerTrigger` or the
    `kafka.*` security settings.
    """

    servers: str
    name: str
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, min_partitions: int) -> dict[str, str]:
        """Return the Kafka source options. `min_partitions` splits hot partitions across tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "minPartitions": str(min_partitions),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def subscribe(self, spark: SparkSession, offsets_path: str) -> DataFrame:
        """Stream the messages. The checkpoint stores start offsets, so `offsets_path` is unused."""
        options = self.reader_options(spark.sparkContext.defaultParallelism)
        reader = configure(spark).readStream.format("kafka").options(**options)
        return normalize_kafka_records(reader.load())

    def publish(self, records: DataFrame) -> None:
        """Publish records from all executors in parallel, with at-least-once delivery."""
        writer = records.select(*INVOICE_RECORDS.names).write
        writer.format("kafka").options(**self.writer_options()).save()


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet directory that emulates a topic.

    Each file acts as a partition, the row index as the offset, and the file modification time as
    the broker timestamp.
    """

    path: str
    starting_offsets: str = "latest"

    def publish(self, records: DataFrame) -> None:
        """Append the records to the directory."""
        records.select(*INVOICE_RECORDS.names).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        folders.create(spark, self.path)
        return self._messages(tables.read_parquet(spark, self.path, INVOICE_RECORDS))

    def subscribe(self, spark: SparkSession, offsets_path: str) -> DataFrame:
        """Stream the messages, storing the subscriber's start offsets at `offsets_path`."""
        folders.create(spark, self.path)
        stream = configure(spark).readStream.schema(INVOICE_RECORDS).parquet(self.path)
        return _apply_start_offsets(self._messages(stream), self, offsets_path)

    @staticmethod
    def _messages(records: DataFrame) -> DataFrame:
        return records.select(
            col("_metadata.row_index").alias("msg_offset"),
            xxhash64("_metadata.file_name").alias("msg_partition"),
            col("_metadata.file_modification_time").alias("broker_time"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )


@dataclass(frozen=True)
class LandedTopic:
    """Topic records landed as Parquet files with their original partitions and offsets."""

    path: str
    starting_offsets: str = "latest"
    max_batch_bytes: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages landed so far."""
        reader = configure(spark).read.schema(INVOICE_MESSAGES)
        return reader.option("recursiveFileLookup", True).parquet(self.path)

    def subscribe(self, spark: SparkSession, offsets_path: str) -> DataFrame:
        """Stream the messages, storing the subscriber's start offsets at `offsets_path`."""
        stream = tables.read_landed_topic_stream(spark, self.path, self.max_batch_bytes)
        return _apply_start_offsets(stream, self, offsets_path)


Topic = KafkaTopic | FolderTopic


def _apply_start_offsets(
    stream: DataFrame, topic: FolderTopic | LandedTopic, offsets_path: str
) -> DataFrame:
    """Skip messages that predate the first subscription when starting from `latest` offsets.

    As with Kafka, start offsets are resolved only on the first run. They are saved before the
    stream starts, so messages arriving during downtime are kept and new partitions are fully read.
    """
    spark = stream.sparkSession
    if topic.starting_offsets not in ("earliest", "latest"):
        raise ValueError(
            f"A folder starts at earliest or latest, not {topic.starting_offsets}"
        )
    if not folders.exists(spark, offsets_path):
        with folders.published(spark, offsets_path) as staging:
            if topic.starting_offsets == "latest":
                max_offset = F.max("msg_offset").alias("last_skipped")
                topic.read(spark).groupBy("msg_partition").agg(
                    max_offset
                ).write.parquet(staging)
            folders.create(spark, staging)
    if not folders.names(spark, offsets_path):
        return stream
    offset_lookup = Lookup.of(
        tables.read_parquet(spark, offsets_path, _START_OFFSETS_SCHEMA)
    )
    is_backlog = col("msg_offset") <= col("last_skipped")
    joined = offset_lookup.join(stream, "msg_partition", "left")
    return joined.filter(~is_backlog.eqNullSafe(True)).select(*stream.columns)


def get_configured_kafka_topic(spark: SparkSession) -> KafkaTopic | None:
    """The topic named by `spark.tillflow.kafka.servers` and `spark.tillflow.kafka.topic`."""
    servers = spark.conf.get("spark.tillflow.kafka.servers", None)
    return (
        KafkaTopic(servers, spark.conf.get("spark.tillflow.kafka.topic"))
        if servers
        else None
    )
