"""Tests for tokenization, token files and packing against a whole-text reference tokenizer."""

import json
import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    make_edge_case_rows,
    add_conflicting_columns,
    collect_row_counts,
    generate_text,
    load_sample_rows,
    create_text_df,
)
from tests.support import get_sample_dir
from tillflow.llm import packing, queries, token_files
from tillflow.llm.packing import Packer
from tillflow.llm.ragged import Ragged
from tillflow.llm.tokenizing import Encoder, vocabulary_path

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
EOS_ID = 2
EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'qQsa1é́ \u0085　Σİ×",
    "  ",
    " q",
    "'ll",
    "<|endoftext|>",
    "word",
]


@cache
def whole_text_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_with_eos(text: str | None, vocab_name: str) -> list[int]:
    tokenizer = whole_text_tokenizer(vocabulary_path(vocab_name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_ID]


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module", params=[BYTE_LEVEL, WORD_LEVEL])
def vocabulary(request):
    return request.param, Encoder(vocabulary_path(request.param))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=6,
    )
)
def test_fragment_encoding_matches_whole_text_encoding(vocabulary, texts):
    vocab_name, encoder = vocabulary
    ids = encoder.encode(pa.array(texts, pa.string()), EOS_ID)
    assert ids.to_lists().to_pylist() == [
        encode_with_eos(text, vocab_name) for text in texts
    ]


def test_characters_at_word_boundaries_match_whole_text_encoding(vocabulary):
    vocab_name, encoder = vocabulary
    # Synthetic texts put each character, including combining accents, in every word position.
    texts = [
        f"{c} a{c}b J{c} É{c}s\n{c}'S I{c}1 {c}\u030c{c}"
        for c in map(chr, range(0x500))
    ]
    ids = encoder.encode(pa.array(texts), EOS_ID)
    assert ids.to_lists().to_pylist() == [
        encode_with_eos(text, vocab_name) for text in texts
    ]


def test_plain_words_skip_normalization_and_pre_tokenization(monkeypatch):
    encoder = Encoder(vocabulary_path(WORD_LEVEL))
    text = "Größere\nÉléphants unheardof WORDS"
    monkeypatch.setattr(encoder, "_tokenizer", None)
    assert encoder.encode(pa.array([text]), EOS_ID).values.tolist() == encode_with_eos(
        text, WORD_LEVEL
    )


def test_other_tokenizers_fall_back_to_whole_text_encoding(tmp_path):
    config = json.loads(whole_text_tokenizer(vocabulary_path(BYTE_LEVEL)).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    ids = Encoder(str(path)).encode(pa.array(["one, two.\nthree"]), EOS_ID)
    assert ids.values.tolist() == encode_with_eos("one, two.\nthree", str(path))


def test_token_files_round_trip_preserves_ids_and_order(spark, tmp_path):
    rows = make_edge_case_rows(*(generate_text(seed, 40) for seed in range(12)))
    rows += [rows[0], (None, "nameless"), (rows[1][0], "same id")]
    path = str(tmp_path / "tokens")
    documents_df = add_conflicting_columns(create_text_df(spark, rows))
    token_files.write_token_files(
        documents_df, path, vocabulary_path(WORD_LEVEL), EOS_ID, 2_000
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    token_ids = [encode_with_eos(text, WORD_LEVEL) for _, text in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    actual = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [(row.doc_id, row.start, row.n_tokens, row.ids) for row in actual] == [
        (row[0], start, len(ids), ids_to_bytes(ids))
        for row, start, ids in zip(rows, starts, token_ids)
    ]
    assert spark.read.parquet(f"{path}/blocks").count() > 3


def test_unpack_block_detects_corruption_in_any_byte():
    block = token_files.pack_block(
        Ragged(np.arange(40, dtype=np.uint32), np.array([0, 9, 40])), 50
    )
    assert token_files.unpack_block(block).lengths.tolist() == [9, 31]
    flipped = [
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [b"", block[:-1], *flipped]:
        with pytest.raises(token_files.CorruptBlockError):
            token_files.unpack_block(corrupt_block)


def test_round_trip_query_matches_reference_on_sample_corpus(spark):
    rows = sorted(load_sample_rows("documents", "doc_id", "text"))
    token_ids = [encode_with_eos(text, WORD_LEVEL) for _, text in rows]
    result = queries.token_round_trip(spark, get_sample_dir("sf0.01"))
    assert collect_row_counts(result, *result.columns) == Counter(
        (row[0], start, len(ids), zlib.crc32(ids_to_bytes(ids)))
        for row, start, ids in zip(
            rows, accumulate(map(len, token_ids), initial=0), token_ids
        )
    )


def brute_force_best_fit(lengths: list[int], packer: Packer) -> list[int]:
    capacity = (packer.max_tokens, packer.max_documents, packer.max_attention)
    bins, assignments = [], []
    for demand in ((length, 1, length**2) for length in lengths):
        candidates = []
        for bin_id, residual in enumerate(bins):
            remaining = [r - d for r, d in zip(residual, demand)]
            factors = remaining if packer.score == "norm" else demand
            terms = zip(packer.weights, remaining, factors, capacity)
            if min(remaining) >= 0:
                candidates.append(
                    (sum(w * a * b / c**2 for w, a, b, c in terms), bin_id)
                )
        assignments.append(min(candidates)[1] if candidates else len(bins))
        bins += [] if candidates else [capacity]
        bins[assignments[-1]] = [r - d for r, d in zip(bins[assignments[-1]], demand)]
    return assignments


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=40), st.sampled_from(["norm", "dot"]))
def test_packer_matches_brute_force_best_fit(lengths, score):
    packer = Packer(32, 4, 256, (1, 0.5, 0.25), score)
    sequence_ids, _ = packer.pack(np.array(lengths, np.int64))
    assert sequence_ids.tolist() == brute_force_best_fit(lengths, packer)


def assert_valid_packing(
    pieces: list, rows: list[tuple], max_piece_length: int
) -> dict[int, list]:
    """Assert that the pieces match the source documents and are contiguous in each sequence."""
    expected = Counter()
    for doc_id, ids in (
        (doc_id, encode_with_eos(text, BYTE_LEVEL)) for doc_id, text in rows
    ):
        ends = range(len(ids), 0, -max_piece_length)[::-1]
        for index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id,
                index,
                start,
                end - start,
                zlib.crc32(ids_to_bytes(ids[start:end])),
            ] += 1
    assert Counter(piece[:5] for piece in pieces) == expected
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece.length)
    return sequences


def test_packing_edge_case_documents_respects_capacity_limits(spark):
    rows = make_edge_case_rows(*(generate_text(seed, seed) for seed in range(60)))
    rows += [rows[5], (None, "nameless")]
    packed_df = packing.pack_documents(
        add_conflicting_columns(create_text_df(spark, rows)),
        vocabulary_path(BYTE_LEVEL),
        EOS_ID,
        Packer(128, 3, 10_000),
        900,
    )
    pieces = packed_df.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids)", "*"
    ).collect()
    sequences = assert_valid_packing(pieces, rows, 100)
    for lengths in sequences.values():
        assert (
            sum(lengths) <= 128
            and len(lengths) <= 3
            and sum(n * n for n in lengths) <= 10_000
        )
    assembled = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: row.lengths for sequence_id, row in assembled.items()
    } == sequences
    assert all(
        assembled[p.sequence_id].ids[4 * p.offset :].startswith(p.ids) for p in pieces
    )


def test_sample_corpus_packing_is_near_optimal(spark):
    pieces = queries.packed_pieces(spark, get_sample_dir("sf0.01")).collect()
    sequences = assert_valid_packing(
        pieces, load_sample_rows("documents", "doc_id", "text"), 1024
    )
    sizes = list(map(sum, sequences.values()))
    assert max(sizes) <= 1024 and len(sizes) <= 1.01 * math.ceil(sum(sizes) / 1024)


def test_empty_input_returns_no_tokens_or_sequences(spark, tmp_path):
    path = str(tmp_path / "tokens")
    vocab_path = vocabulary_path(BYTE_LEVEL)
    token_files.write_token_files(create_text_df(spark, []), path, vocab_path, EOS_ID)
    assert token_files.read_token_files(spark, path).isEmpty()
    assert packing.pack_documents(
        create_text_df(spark, []), vocab_path, EOS_ID
    ).isEmpty()


def test_hot_doc_id_rows_are_distributed_across_pools(spark):
    rows = [(None, "copy")] * 300 + [(7, f"text {i}") for i in range(300)]
    rows += [(10 + i, "alone") for i in range(300)]
    packed_rows = packing.pack_documents(
        add_conflicting_columns(create_text_df(spark, rows)),
        vocabulary_path(BYTE_LEVEL),
        EOS_ID,
        pool_pieces=100,
    ).collect()
    assert max(Counter(row.sequence_id >> 32 for row in packed_rows).values()) < 150
    assert Counter((row.doc_id, row.ids) for row in packed_rows) == Counter(
        (doc_id, ids_to_bytes(encode_with_eos(text, BYTE_LEVEL)))
        for doc_id, text in rows
    )
