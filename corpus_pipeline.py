"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus
tables, and processes the full output of the previous stage. All stages except the last return
documents and preserve any extra input columns. Every stage handles texts of any length without
truncation and returns an empty result for empty input.

Usage: spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm import (
    corpus,
    decontamination,
    quality_rules,
    queries,
    secret_scan,
    simhash,
)
from tillflow.session import session_builder
from tillflow.workspace import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts.

    Each row is evaluated independently, regardless of its ID. A value equal to a threshold passes.
    """
    return quality_rules.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, from each group of exact and near duplicates.

    Texts with no words count as duplicates of each other. All rows with a null ID are kept.
    """
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove text spans that match benchmark items.

    A document is dropped if nothing remains, or if the removal joins its words into a new match.
    Null and empty texts count as clean. Duplicate rows and rows with a null ID are processed like
    any others.
    """
    return decontamination.remove_contamination(
        docs, corpus.read_benchmark(spark, sf_dir)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No rows are dropped; null texts stay null."""
    return secret_scan.redact_secrets(docs, queries.secret_scanner())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a 1,024-token sequence.

    A null or empty text yields only the end-of-text token. Duplicate rows and rows with a null ID
    are each packed.
    """
    return queries.pack(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    docs = corpus.read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline on the directory given on the command line and write the result."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
