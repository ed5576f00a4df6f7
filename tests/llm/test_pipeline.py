"""End-to-end pipeline tests on a synthetic corpus with known cases. The secret in it is fake."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import add_conflicting_columns, generate_text, create_text_df
from tillflow.llm import corpus
from tillflow.llm.tokenizing import vocabulary_path
from tillflow.workspace import materialize_as_parquet

QUESTION = "Which of these twelve made up words is the odd one out"
CLEAN_DOCS = {
    1: generate_text(1, 3_000),
    2: generate_text(2, 60),
    3: generate_text(3, 40_000),
    None: generate_text(4, 70),
}
DROPPED_DOCS = {
    10: None,
    11: "",
    12: "too short",
    13: generate_text(5, 80).upper(),
    14: CLEAN_DOCS[2],
}
DROPPED_DOCS[15] = f"{CLEAN_DOCS[1]} appended"
MODIFIED_DOCS = {
    20: (f"{generate_text(6, 60)} {QUESTION}? Yes.", f"{generate_text(6, 60)} ? Yes."),
    21: (
        f"{generate_text(7, 60)} password=not-a-real-one",
        f"{generate_text(7, 60)} password=[REDACTED]",
    ),
}
EXPECTED_DOCS = CLEAN_DOCS | {
    doc_id: after for doc_id, (_, after) in MODIFIED_DOCS.items()
}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    texts = (
        CLEAN_DOCS
        | DROPPED_DOCS
        | {doc_id: before for doc_id, (before, _) in MODIFIED_DOCS.items()}
    )
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    docs_df = spark.createDataFrame([*rows, rows[0]], corpus.DOCUMENTS_SCHEMA)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_text_df(spark, [(1, QUESTION)], "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_packed_tokens_decode_to_cleaned_documents(spark, planted_dir):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    token_ids_by_doc = defaultdict(list)
    for piece in sorted(
        corpus_pipeline.run(spark, planted_dir).collect(), key=lambda p: p.piece
    ):
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == EXPECTED_DOCS


def test_stages_preserve_extra_columns_and_update_n_chars(spark, planted_dir):
    docs_df = input_df = add_conflicting_columns(
        corpus.read_documents(spark, planted_dir)
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_parquet(stage(spark, docs_df, planted_dir), name)
        assert docs_df.dtypes == input_df.dtypes
    rows = docs_df.select("doc_id", "text", "n_chars").collect()
    assert len(rows) == len(EXPECTED_DOCS)
    assert all(
        (text, n_chars) == (EXPECTED_DOCS[doc_id], len(text))
        for doc_id, text, n_chars in rows
    )


def test_all_stages_handle_empty_input(spark, planted_dir):
    empty_df = corpus.read_documents(spark, planted_dir).filter("false")
    assert all(
        stage(spark, empty_df, planted_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
