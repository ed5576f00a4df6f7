"""Benchmark decontamination with an FM-index per training shard.

A shard is a few megabytes of consecutive documents, indexed by word in the task that reads it to
avoid shuffling text. Every window (word n-gram) of the benchmark items is looked up by backward
search, its occurrences are located, and overlapping occurrences are merged into spans to remove.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from tillflow.llm.batches import Columns, weigh_by_bytes, map_batches
from tillflow.llm.fm_index import FMIndex
from tillflow.llm.ragged import (
    Ragged,
    expand_ranges,
    lengths_to_offsets,
    mark_run_starts,
)
from tillflow.llm.text import (
    merge_spans,
    temp_column_name,
    text_hash,
    text_or_empty,
    total_length,
    with_text,
    remove_byte_spans,
)
from tillflow.operators.ordered import scan_large_groups, running_sum
from tillflow.operators.skew import Lookup
from tillflow.session import SizeLimit
from tillflow.workspace import materialize, materialize_as_parquet

# Maximum benchmark text to broadcast and search at once. A block may exceed this by one item.
MAX_BENCHMARK_BYTES = SizeLimit("spark.tillflow.llm.maxBenchmarkBytes", 8 << 20)

_SHARD_BYTES = 2 << 20
_WINDOW_BATCH_SIZE = 100_000
_SEPARATOR, _FIRST_WORD = 1, 2
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCHES_SCHEMA = (
    "doc_id long, text_hash long, text binary, n_words long, items array<long>,"
    f" words {_SPANS_TYPE}, bytes {_SPANS_TYPE}"
)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class _Words:
    """Tokenized texts: `symbols` index into `vocabulary`; `edges` holds each word's byte range."""

    vocabulary: pa.Array
    symbols: Ragged
    edges: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        data = Ragged.from_binary(texts)
        padded = np.insert(data.values, data.offsets, ord(" "))
        text_starts = data.offsets + np.arange(1, len(data) + 2)
        in_word = _IS_WORD_BYTE.take(padded)
        edges = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2)
        words = Ragged(
            _LOWERCASE_TABLE.take(padded.compress(in_word)),
            lengths_to_offsets(np.diff(edges)[:, 0]),
        )
        encoded = words.to_binary().dictionary_encode()
        symbols = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(edges[:, 0], text_starts)
        )
        return cls(encoded.dictionary, symbols, edges, text_starts)


@dataclass(frozen=True)
class _Windows:
    """Distinct n-grams to search for, stored as slices of `symbols` with their source item ids."""

    vocabulary: pa.Array
    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_ids: Ragged

    @classmethod
    def of(cls, items: pa.Table, window_size: int) -> "_Windows":
        words = _Words.of(items["text"].combine_chunks())
        item_lengths = words.symbols.lengths
        counts = np.where(
            item_lengths > 0, np.maximum(item_lengths - window_size, 0) + 1, 0
        )
        starts = expand_ranges(words.symbols.offsets[:-1], counts)
        lengths = np.repeat(np.minimum(item_lengths, window_size), counts)
        symbols = words.symbols.values
        ngrams = Ragged(
            symbols[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        ngram_ids = ngrams.to_binary().dictionary_encode().indices.to_numpy()
        first_indices = np.unique(ngram_ids, return_index=True)[1]
        item_ids = _group_distinct_values(
            np.repeat(items["item_id"].to_numpy(), counts),
            ngram_ids,
            len(first_indices),
        )
        return cls(
            words.vocabulary,
            symbols,
            starts[first_indices],
            lengths[first_indices],
            item_ids,
        )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Find runs of `window_size` benchmark words in each document (`doc_id`, `text`).

    A shorter benchmark item (`item_id`, `text`) is a single window, an item without words has no
    windows, and a null item id is reported as -1. Matches never cross documents. Returns `doc_id`,
    `text_hash`, `n_words`, `n_hit` (words covered by any match), `item_ids` (ascending) and `spans`
    (merged matches as `(start, end)` UTF-8 byte offsets). Rows are deduplicated by id and text,
    treating nulls as equal. A null text has no words, and a text larger than a shard gets its own
    shard. Other columns are ignored. Empty input yields no rows; an empty benchmark yields no hits.
    """
    texts = documents.select("doc_id", text_hash(), "text")
    return _find_matches(texts, _broadcast_blocks(benchmark, window_size)).drop("text")


def remove_contamination(
    documents: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Remove the spans found by `find_contamination` so that no text contains a benchmark window.

    The remaining text is searched again. A document is dropped if no words remain, or if the words
    around a removed span form a new match. Clean rows are unchanged, including null, empty and
    duplicate ones, and all columns are preserved.
    """
    blocks = list(_broadcast_blocks(benchmark, window_size))
    matches = _find_matches(documents.select("doc_id", text_hash(), "text"), blocks)
    contaminated = materialize_as_parquet(
        matches.filter(col("n_hit") > 0), "contaminated-texts"
    )
    cleaned = contaminated.withColumn(
        "text", remove_byte_spans(col("text"), col("spans"))
    )

    key_col = temp_column_name()
    spans_col = temp_column_name()
    drop_flag_col = temp_column_name()
    join_key = struct("doc_id", "text_hash").alias(key_col)
    should_drop = (col("n_words") == 0) | (col("n_hit") > 0)
    drop_flags = _find_matches(cleaned, blocks).select(
        join_key, should_drop.alias(drop_flag_col)
    )
    removals = Lookup.of(
        contaminated.select(join_key, col("spans").alias(spans_col)).join(
            drop_flags, key_col
        )
    )

    joined = removals.join(
        documents.withColumn(key_col, struct("doc_id", text_hash())), key_col, "left"
    )
    retained = joined.filter(~col(drop_flag_col).eqNullSafe(True))
    cleaned_text = when(
        col(spans_col).isNotNull(), remove_byte_spans(col("text"), col(spans_col))
    )
    return with_text(retained, cleaned_text).drop(key_col, spans_col, drop_flag_col)


def _find_matches(texts: DataFrame, blocks: Iterable[Broadcast]) -> DataFrame:
    """Return the `find_contamination` output, plus `text` as bytes for rows with a match."""

    def collect_flattened(column: str) -> Column:
        return flatten(collect_set(column)).alias(column)

    texts = texts.select("doc_id", "text_hash", col("text").cast("binary"))
    merged = (
        reduce(DataFrame.unionByName, (_search(texts, block) for block in blocks))
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            *map(collect_flattened, ("items", "words", "bytes")),
            F.max("text").alias("text"),
        )
    )
    return merged.select(
        "doc_id",
        "text_hash",
        "n_words",
        total_length(merge_spans(col("words"))).alias("n_hit"),
        sort_array(array_distinct("items")).alias("item_ids"),
        merge_spans(col("bytes")).alias("spans"),
        "text",
    )


def _broadcast_blocks(benchmark: DataFrame, window_size: int) -> Iterator[Broadcast]:
    """Split the benchmark into one or more blocks by size and broadcast each block's windows."""
    spark = benchmark.sparkSession
    limit = MAX_BENCHMARK_BYTES.value(spark)
    items = benchmark.select(
        coalesce(col("item_id").cast("long"), lit(-1)).alias("item_id"),
        text_or_empty().cast("binary").alias("text"),
    )
    item_bytes = octet_length("text") + 8
    n_blocks = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / limit)
    blocks = [items]
    if n_blocks > 1:
        with_offsets = materialize(
            scan_large_groups(items, [], items.columns, end=running_sum(item_bytes))
        )
        blocks = [
            with_offsets.filter(expr(f"(end - 1) div {limit}") == i)
            for i in range(n_blocks)
        ]
    for block in blocks:
        yield spark.sparkContext.broadcast(_Windows.of(block.toArrow(), window_size))


def _search(texts: DataFrame, block: Broadcast) -> DataFrame:
    def search_shard(shard: pa.RecordBatch) -> Columns:
        words = _Words.of(shard["text"])
        word_starts, word_ends, ngram_ids = _find_occurrences(words, block.value)
        symbols, n_rows = words.symbols, shard.num_rows
        doc_ngrams = _group_distinct_values(
            ngram_ids, symbols.owner_of(word_starts), n_rows
        )
        item_ids = block.value.item_ids.take(doc_ngrams.values)
        word_starts, word_ends = _merge_overlaps(word_starts, word_ends)
        doc_indices = symbols.owner_of(word_starts)
        has_hit = np.bincount(doc_indices, minlength=n_rows) > 0

        def group_spans_by_doc(
            starts: np.ndarray, ends: np.ndarray, doc_offsets: np.ndarray
        ) -> pa.Array:
            fields = [
                starts - doc_offsets[doc_indices],
                ends - doc_offsets[doc_indices],
            ]
            spans = pa.StructArray.from_arrays(fields, ["start", "end"])
            return Ragged.from_owners(spans, doc_indices, n_rows).to_lists()

        return {
            "doc_id": shard["doc_id"],
            "text_hash": shard["text_hash"],
            "text": pc.if_else(has_hit, shard["text"], None),
            "n_words": symbols.lengths,
            "items": _group_distinct_values(
                item_ids.values, doc_ngrams.owners[item_ids.owners], n_rows
            ).to_lists(),
            "words": group_spans_by_doc(word_starts, word_ends, symbols.offsets),
            "bytes": group_spans_by_doc(
                words.edges[word_starts, 0],
                words.edges[word_ends - 1, 1],
                words.text_starts,
            ),
        }

    return map_batches(
        texts, search_shard, _MATCHES_SCHEMA, weigh_by_bytes("text"), _SHARD_BYTES
    )


def _find_occurrences(words: _Words, windows: _Windows) -> np.ndarray:
    """Return a `(3, n)` array of each match's start word, exclusive end word and n-gram id."""
    symbols = words.symbols
    index = FMIndex(
        np.insert(symbols.values + _FIRST_WORD, symbols.offsets[1:], _SEPARATOR)
    )
    separators = symbols.offsets[1:] + np.arange(len(symbols))
    shard_word_ids = pc.index_in(windows.vocabulary, words.vocabulary).fill_null(
        -_FIRST_WORD
    )
    symbol_map = shard_word_ids.to_numpy() + _FIRST_WORD

    matches = [np.empty((3, 0), np.int64)]
    for batch_start in range(0, len(windows.starts), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        lengths = windows.lengths[batch]
        ngrams = symbol_map[
            windows.symbols[expand_ranges(windows.starts[batch], lengths)]
        ]
        ngram_indices, positions = index.find(
            Ragged(ngrams, lengths_to_offsets(lengths))
        )
        starts = positions - np.searchsorted(separators, positions)
        matches.append(
            np.stack(
                [starts, starts + lengths[ngram_indices], batch_start + ngram_indices]
            )
        )
    return np.concatenate(matches, axis=1)


def _group_distinct_values(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> Ragged:
    """Return the distinct values in each of `n_groups` groups."""
    order = np.lexsort([values, group_ids])
    order = order[mark_run_starts(values[order]) | mark_run_starts(group_ids[order])]
    return Ragged.from_owners(values[order], group_ids[order], n_groups)


def _merge_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] >= ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]
