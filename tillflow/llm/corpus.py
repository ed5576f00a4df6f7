"""Readers for the corpus tables, each stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.tables import read_parquet, repartition_if_small

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training documents."""
    path = f"{data_dir}/documents.parquet"
    return repartition_if_small(
        read_parquet(spark, path, DOCUMENTS_SCHEMA), path, "doc_id"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data."""
    return read_parquet(spark, f"{data_dir}/benchmark.parquet", BENCHMARK_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return read_parquet(spark, f"{data_dir}/pages.parquet", PAGES_SCHEMA)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality and toxicity labels, which cover a subset of the documents."""
    return read_parquet(spark, f"{data_dir}/labels.parquet", LABELS_SCHEMA)


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat logs, with one row per message."""
    return read_parquet(
        spark, f"{data_dir}/conversations.parquet", CONVERSATIONS_SCHEMA
    )
