"""Exact substring deduplication using bucketed suffix sorting over the whole corpus.

A *window* is a byte string of the minimum duplicate length. Its *anchor* (minimizer) is the minimum
hash of its shorter substrings, so identical windows have the same anchor at any position.
Consecutive windows with the same anchor form a *segment*, which is less than two windows long.

1. Shuffle only the anchors. A segment whose anchor occurs once in the corpus has no duplicates.
2. Extract the remaining segments and deduplicate them before the shuffle, keeping the earliest.
3. Group segments by anchor and index each group column by column in one task (`collection_bwt`).
   Adjacent suffixes with a common prefix of at least the window length are identical windows, and
   all but the earliest are duplicates. Short strings keep the number of columns small.
4. If an anchor has too many distinct segments for one task, split it by anchoring on whole windows.

Hashes only determine grouping; equality is always checked on the bytes.

Sets of windows are encoded as *boundaries*: the offsets at which membership toggles. Two equal
boundaries cancel out, so sets are combined by counting boundaries. This allows partial aggregation
and avoids a skewed join on a hot segment.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    crc32,
    explode,
    inline,
    lit,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
)

from tillflow.llm.batches import (
    Columns,
    weigh_by_bytes,
    weigh_by_list_length,
    map_batches,
)
from tillflow.llm.collection_bwt import build_index
from tillflow.llm.ragged import Ragged, expand_ranges, mark_run_starts
from tillflow.llm.text import (
    bind,
    merge_spans,
    positions,
    span,
    text_or_empty,
    remove_byte_spans,
)
from tillflow.operators.skew import split_hot_groups
from tillflow.session import SizeLimit
from tillflow.sources import folders
from tillflow.workspace import generate_run_path, materialize_as_parquet

# Maximum number of distinct segments per anchor to index together.
MAX_ANCHOR_SEGMENTS = SizeLimit("spark.tillflow.llm.maxAnchorSegments", 20_000)

_BATCH_BYTES = 4 << 20
_HASH_BATCH_SIZE = 1 << 15
_COLLECTION_BYTES = 4 << 20
_MAX_ANCHOR_LENGTH = 32
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Spark values are smaller than 2^31 bytes.
_OFFSET_BITS = 31


def remove_duplicate_substrings(
    documents: DataFrame, length: int = 100, scratch_dir: str | None = None
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that has an earlier occurrence.

    Occurrences are ordered by document ID, then by offset. Substrings may overlap, never cross
    documents, and are matched against the original input. Reads `doc_id` and `text`.

    Returns one row per input row: `doc_id`, `n_bytes`, `spans` (the maximal removed ranges as
    `(start, end)`) and `kept` (the remaining bytes, which may be split mid-character). Null text is
    treated as empty. Rows with the same ID and text count as one document; distinct texts that
    share an ID are ordered by checksum. Rows with a null ID cannot be ordered and are left intact.
    Long texts are not truncated, other columns are ignored, and empty input produces empty output.

    Index files are written to `scratch_dir` (by default in the shared folder) and deleted after use.
    """
    if length < 2:
        raise ValueError("A repeat must be at least 2 bytes long")
    spark = documents.sparkSession
    scratch_dir = folders.get_qualified_uri(
        spark, scratch_dir or generate_run_path(spark, "suffix-sorting")
    )
    # `origin` is a text's base offset among all texts with the same ID.
    texts_df = documents.select(
        "doc_id",
        shiftleft(crc32(text_or_empty()), _OFFSET_BITS).alias("origin"),
        text_or_empty().cast("binary").alias("data"),
    )
    anchor_length = min(_MAX_ANCHOR_LENGTH, length // 2)
    boundaries_df = _find_duplicate_boundaries(
        texts_df.filter("doc_id IS NOT NULL"), length, anchor_length, scratch_dir
    )
    spans_df = materialize_as_parquet(
        _boundaries_to_spans(boundaries_df, length), "repeated-spans"
    )
    spans_to_remove = coalesce("spans", array().cast(spans_df.schema["spans"].dataType))
    return texts_df.join(spans_df, ["doc_id", "origin"], "left").select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        spans_to_remove.alias("spans"),
        remove_byte_spans(col("data"), spans_to_remove).cast("binary").alias("kept"),
    )


def _find_duplicate_boundaries(
    texts_df: DataFrame, length: int, anchor_length: int, scratch_dir: str
) -> DataFrame:
    """Return the boundaries (`doc_id`, `edge`) of the duplicate windows in `texts_df`."""
    shared_df = materialize_as_parquet(
        _find_shared_segments(texts_df, length, anchor_length), "shared-segments"
    )
    earliest_df = materialize_as_parquet(
        _deduplicate_segments(texts_df, shared_df, length), "earliest-segments"
    )
    regular_df, skewed_df = split_hot_groups(
        earliest_df, ["anchor"], MAX_ANCHOR_SEGMENTS
    )

    # Take all shared-segment windows, subtract first occurrences, and add back duplicates in those.
    starts = col("segments.start")
    ends = col("segments.end")
    shared_boundaries = concat(array_except(starts, ends), array_except(ends, starts))
    earliest_boundaries = array(lit(0), F.length("data") - length + 1)
    boundaries_df = (
        _explode_boundaries(shared_df, shared_boundaries)
        .union(_explode_boundaries(earliest_df, earliest_boundaries))
        .union(_find_boundaries_by_suffix_sort(regular_df, length, scratch_dir))
    )
    if skewed_df is None:
        return boundaries_df
    if anchor_length == length:
        return boundaries_df.union(
            _find_boundaries_by_suffix_sort(skewed_df, length, scratch_dir)
        )
    return boundaries_df.union(
        _find_duplicate_boundaries(
            skewed_df.select(*texts_df.columns), length, length, scratch_dir
        )
    )


def _explode_boundaries(df: DataFrame, boundaries: Column) -> DataFrame:
    exploded_df = df.select("doc_id", "origin", explode(boundaries).alias("flip"))
    return exploded_df.select("doc_id", (col("origin") + col("flip")).alias("edge"))


def _find_shared_segments(
    texts_df: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return each text's `segments` with a non-unique anchor, as ranges of window start offsets."""
    schema = "doc_id long, origin long, anchor long, salt int, start int, end int"
    find_segments = partial(_segment_batch, length=length, anchor_length=anchor_length)
    segments_df = map_batches(
        texts_df, find_segments, schema, weigh_by_bytes("data"), _BATCH_BYTES
    )
    anchor_count = count("*").over(Window.partitionBy("anchor", "salt"))
    return (
        segments_df.withColumn("is_shared", (col("salt") != 0) | (anchor_count > 1))
        .filter("is_shared")
        .groupBy("doc_id", "origin")
        .agg(collect_set(struct("anchor", "start", "end")).alias("segments"))
    )


def _segment_batch(batch: pa.RecordBatch, length: int, anchor_length: int) -> Columns:
    """Split a batch of texts into segments.

    Segments whose anchor repeats within the batch are already known to be shared, so they are
    salted. One is also emitted unsalted so that other batches can match it, which limits a hot
    anchor to one unsalted row per batch.
    """
    texts = Ragged.from_binary(batch["data"])
    text_indices, starts, ends, anchors, repeats_nearby = _segment_texts(
        texts, length, anchor_length
    )
    _, first_indices, inverse_indices, counts = np.unique_all(anchors)
    repeated_indices = np.flatnonzero(repeats_nearby | (counts[inverse_indices] > 1))
    row_indices = np.concatenate([np.sort(first_indices), repeated_indices])
    text_indices = text_indices[row_indices]
    return {
        "doc_id": batch["doc_id"].take(text_indices),
        "origin": batch["origin"].take(text_indices),
        "anchor": anchors[row_indices].view(np.int64),
        "salt": np.concatenate([np.zeros_like(first_indices), repeated_indices + 1]),
        "start": starts[row_indices] - texts.offsets[text_indices],
        "end": ends[row_indices] - texts.offsets[text_indices],
    }


def _segment_texts(
    texts: Ragged, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start, end, anchor and whether the anchor repeats nearby."""
    change_offsets, anchors = _find_anchor_changes(texts.values, length, anchor_length)
    text_ends = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    split_points = np.sort(np.concatenate([change_offsets, texts.offsets, text_ends]))
    split_points = split_points[mark_run_starts(split_points)]
    text_indices = texts.owner_of(split_points[:-1])
    in_bounds = split_points[:-1] < text_ends[text_indices]
    text_indices = text_indices[in_bounds]
    starts = split_points[:-1][in_bounds]
    ends = split_points[1:][in_bounds]
    anchors = anchors[np.searchsorted(change_offsets, starts, side="right") - 1]

    # Periodic text produces runs of the same anchor. Merge each run, then re-split it by length.
    is_run_start = mark_run_starts(anchors) | mark_run_starts(text_indices)
    first_indices = np.flatnonzero(is_run_start)
    last_indices = np.flatnonzero(np.roll(is_run_start, -1))
    max_windows = length - anchor_length + 1
    segment_counts = -((starts[first_indices] - ends[last_indices]) // max_windows)
    first_indices = np.repeat(first_indices, segment_counts)
    last_indices = np.repeat(last_indices, segment_counts)
    starts = starts[first_indices] + max_windows * expand_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    ends = np.minimum(starts + max_windows, ends[last_indices])
    return (
        text_indices[first_indices],
        starts,
        ends,
        anchors[first_indices],
        last_indices > first_indices,
    )


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the offsets and anchors of the windows at which the anchor position changes."""
    padded = np.pad(data, (0, length + 8))
    offsets = np.arange(_HASH_BATCH_SIZE + length, dtype=np.uint64)
    offset_mask = np.uint64((1 << len(offsets).bit_length()) - 1)
    change_offsets = []
    anchors = []
    prev_anchor_offset = -1
    for chunk_start in range(0, len(data) + 1, _HASH_BATCH_SIZE):
        chunk_end = min(chunk_start + _HASH_BATCH_SIZE, len(data) + 1)
        hashes = _hash_substrings(
            padded[chunk_start : chunk_end + length + 6], anchor_length
        )
        # Pack each offset into its hash's low bits so the sliding minimum also tracks the position.
        min_hashes = (hashes & ~offset_mask) | offsets[: len(hashes)]
        for shift in _doubling_shifts(1, length - anchor_length + 1):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        run_starts = np.flatnonzero(mark_run_starts(min_hashes))
        anchor_offsets = (min_hashes[run_starts] & offset_mask).view(np.int64)
        num_skipped = int(chunk_start + anchor_offsets[0] == prev_anchor_offset)
        change_offsets.append(chunk_start + run_starts[num_skipped:])
        anchors.append(hashes[anchor_offsets[num_skipped:]])
        prev_anchor_offset = chunk_start + anchor_offsets[-1]
    return np.concatenate(change_offsets), np.concatenate(anchors)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes. The last 7 bytes of `data` are only padding."""
    word_size = min(length, 8)
    words = np.ndarray(len(data) - 6 - word_size, "<u8", data, strides=(1,))
    hashes = (words << np.uint64(64 - 8 * word_size)) * np.uint64(_HASH_MULTIPLIER)
    hashes ^= hashes >> np.uint64(29)
    multiplier = _HASH_MULTIPLIER
    for shift in _doubling_shifts(word_size, length):
        hashes = hashes[:-shift] * np.uint64(multiplier) + hashes[shift:]
        multiplier = multiplier**2 % 2**64
    return hashes


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow `width` to `target_width` by repeatedly merging two ranges."""
    while shift := min(width, target_width - width):
        yield shift
        width += shift


def _deduplicate_segments(
    texts_df: DataFrame, shared_df: DataFrame, length: int
) -> DataFrame:
    """Return the first occurrence of each distinct shared segment as a text row with its anchor."""

    def extract_segment(data: Column, segment: Column) -> Column:
        start, end = segment["start"], segment["end"]
        return struct(
            (col("origin") + start).alias("origin"),
            segment["anchor"].alias("anchor"),
            data.substr(start + 1, end - start + (length - 1)).alias("data"),
        )

    # Without `bind`, Spark copies the whole text out of its row for each segment.
    extracted_segments = bind(
        col("data"),
        lambda data: transform(
            "segments", lambda segment: extract_segment(data, segment)
        ),
    )
    joined_df = texts_df.join(shared_df, ["doc_id", "origin"])
    return (
        joined_df.select("doc_id", inline(extracted_segments))
        .groupBy("anchor", "data")
        .agg(F.min(struct("doc_id", "origin")).alias("first"))
        .select("first.*", "anchor", "data")
    )


def _find_boundaries_by_suffix_sort(
    segments_df: DataFrame, length: int, scratch_dir: str
) -> DataFrame:
    """Find duplicate-window boundaries among distinct segments, indexing in bounded-size batches."""

    def find_batch_boundaries(batch: pa.RecordBatch) -> Columns:
        members = pa.Table.from_struct_array(batch["members"].flatten())
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        shares_anchor = np.repeat(bucket_sizes > 1, bucket_sizes)
        may_repeat_internally = [
            _may_have_internal_duplicates(data, length)
            for data in members["data"].to_pylist()
        ]
        members = members.filter(shares_anchor | may_repeat_internally)
        members = members.sort_by([("doc_id", "ascending"), ("origin", "ascending")])
        strings = Ragged.from_binary(members["data"].combine_chunks())
        is_duplicate = _mark_duplicate_windows(strings, length, scratch_dir)
        boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False))
        segment_indices = strings.owner_of(boundaries)
        base_offsets = members["origin"].to_numpy() - strings.offsets[:-1]
        return {
            "doc_id": members["doc_id"].to_numpy()[segment_indices],
            "edge": base_offsets[segment_indices] + boundaries,
        }

    members = collect_list(struct("doc_id", "origin", "data")).alias("members")
    buckets_df = segments_df.groupBy("anchor").agg(members).select("members")
    max_segments = _COLLECTION_BYTES // (2 * length)
    return map_batches(
        buckets_df,
        find_batch_boundaries,
        "doc_id long, edge long",
        weigh_by_list_length("members"),
        max_segments,
    )


def _may_have_internal_duplicates(segment: bytes, length: int) -> bool:
    """Return whether a segment could contain two identical windows.

    This is only possible if the bytes covered by all of its windows occur again later in it.
    """
    last_window_start = len(segment) - length
    return segment.find(segment[last_window_start:length], last_window_start + 1) >= 0


def _mark_duplicate_windows(
    strings: Ragged, length: int, scratch_dir: str
) -> np.ndarray:
    """Return a mask marking the first byte of each window that also occurs earlier in `strings`."""
    is_duplicate = np.zeros(len(strings.values), bool)
    if len(strings):
        index = build_index(strings, scratch_dir)
        matches_previous = index.common >= length
        suffix_ranks = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
        starts = index.suffix_array(strings)[suffix_ranks]
        is_duplicate[starts] = True
        is_duplicate[
            np.minimum.reduceat(starts, np.flatnonzero(~matches_previous[suffix_ranks]))
        ] = False
    return is_duplicate


def _boundaries_to_spans(boundaries_df: DataFrame, length: int) -> DataFrame:
    """Return the maximal byte spans covered by duplicate windows, for each text that has any."""

    def to_byte_spans(boundaries: Column) -> Column:
        pair_indices = positions((size(boundaries) / 2).cast("int"))
        return transform(
            pair_indices,
            lambda i: span(boundaries[2 * i - 2], boundaries[2 * i - 1] + (length - 1)),
        )

    boundary = col("edge")
    offset = boundary % (1 << _OFFSET_BITS)
    counts_df = boundaries_df.groupBy("doc_id", "edge").count()
    return (
        counts_df.filter(col("count") % 2 == 1)
        .groupBy("doc_id", (boundary - offset).alias("origin"))
        .agg(
            merge_spans(bind(sort_array(collect_list(offset)), to_byte_spans)).alias(
                "spans"
            )
        )
    )
