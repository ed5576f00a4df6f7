"""Best-fit vector bin packing of documents into training sequences.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared piece
lengths). Pieces are processed longest first. Each is assigned to the best open sequence that has
room in all three dimensions, or to a new sequence if none does.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillflow.llm.batches import Columns, weigh_by_bytes, map_batches, prepare_workers
from tillflow.llm.ragged import Ragged, expand_ranges
from tillflow.llm.text import text_or_empty
from tillflow.llm.tokenizing import worker_encoder
from tillflow.operators.skew import split_hot_groups
from tillflow.session import SizeLimit, shuffle_partitions
from tillflow.workspace import materialize_as_parquet

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Maximum rows per document id before the id is salted. Defaults to a quarter of the pool size.
MAX_ID_ROWS_SETTING = "spark.tillflow.llm.maxIdRows"
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Packer:
    """Best-fit packer with configurable sequence capacities and scoring.

    `max_attention` defaults to the cost of one full-length piece, and must be at least the cost of
    every piece. Each dimension is normalized by its capacity, with `weights` for tokens,
    documents and attention. `norm` picks the sequence that is left with the shortest residual
    vector; `dot` picks the one whose load has the largest dot product with the piece.
    """

    max_tokens: int = 1024
    max_documents: int = 128
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    score: Literal["norm", "dot"] = "norm"

    @property
    def piece_tokens(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(
            self.max_tokens, math.isqrt(self.max_attention or self.max_tokens**2)
        )

    def pack(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign each piece a sequence id and offset, in order. Ties go to the oldest sequence."""
        max_attention = self.max_attention or self.max_tokens**2
        capacity = np.array([self.max_tokens, self.max_documents, max_attention], float)
        weights = np.array(self.weights) / capacity**2
        demands = np.stack(
            [lengths, np.ones_like(lengths), lengths**2], axis=1
        ).astype(float)
        if (demands > capacity).any():
            raise ValueError(f"A piece of {lengths.max()} tokens fits no sequence")
        min_demand = demands.min(axis=0, initial=np.inf)

        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        residuals = np.empty((3, len(lengths)))
        open_ids = np.empty(len(lengths), np.int64)
        n_open = n_sequences = 0
        for piece, demand in enumerate(demands):
            slack = residuals[:, :n_open] - demand[:, None]
            candidates = np.flatnonzero(slack.min(axis=0) >= 0)
            if len(candidates):
                slack = slack[:, candidates]
                scores = (
                    weights @ slack**2
                    if self.score == "norm"
                    else (weights * demand) @ slack
                )
                best = candidates[scores.argmin()]
            else:
                best = n_open
                residuals[:, best], open_ids[best] = capacity, n_sequences
                n_open, n_sequences = n_open + 1, n_sequences + 1
            sequence_ids[piece], offsets[piece] = (
                open_ids[best],
                capacity[0] - residuals[0, best],
            )
            residuals[:, best] -= demand
            if (residuals[:, best] < min_demand).any():
                residuals[:, best : n_open - 1] = residuals[:, best + 1 : n_open]
                open_ids[best : n_open - 1] = open_ids[best + 1 : n_open]
                n_open -= 1
        return sequence_ids, offsets


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    packer: Packer = Packer(),
    pool_pieces: int = 16_384,
) -> DataFrame:
    """Tokenize and pack all documents. Reads `doc_id` and `text`.

    Returns the rows of `tokenize_into_pieces` with a `sequence_id` and an `offset` in the sequence.
    A null or empty text yields only the EOS token. Null ids and duplicate rows are packed normally.
    Equal-length pieces are ordered by id, so the result does not depend on partitioning. Texts are
    never truncated, other columns are ignored, and empty input yields no rows.

    Pieces are hashed into pools that are packed independently. There are enough pools to expect at
    most `pool_pieces` in each, even if every byte were a token. Pieces of heavily skewed ids are
    salted by their position in the input, so their pool assignment depends on that position.
    """

    def tokenize(texts: DataFrame) -> DataFrame:
        return tokenize_into_pieces(texts, tokenizer_path, eos_id, packer.piece_tokens)

    max_pieces = F.sum(floor(octet_length(text_or_empty()) / packer.piece_tokens) + 1)
    n_pools = math.ceil((documents.agg(max_pieces).first()[0] or 1) / pool_pieces)
    max_id_rows = SizeLimit(MAX_ID_ROWS_SETTING, math.ceil(pool_pieces / 4))
    regular_docs, hot_docs = split_hot_groups(
        documents.select("doc_id", "text"), ["doc_id"], max_id_rows
    )
    pieces = tokenize(regular_docs).withColumn("salt", lit(None).cast("long"))
    if hot_docs is not None:
        # Materialize the salts so they stay stable across task retries.
        salted = tokenize(hot_docs).withColumn("salt", monotonically_increasing_id())
        pieces = pieces.union(materialize_as_parquet(salted, "salted-pieces"))
    return _pack_in_pools(pieces, packer, n_pools)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, eos_id: int, piece_tokens: int
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split into pieces of `piece_tokens` tokens.

    The first piece may be shorter. `start` is the piece's token offset within the document. `ids`
    are little-endian 32-bit integers.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids = worker_encoder(tokenizer_path).encode(batch["text"], eos_id)
        counts = -(-ids.lengths // piece_tokens)
        doc_indices = np.repeat(np.arange(len(ids)), counts)
        piece_indices = expand_ranges(np.zeros_like(counts), counts)
        ends = (
            ids.lengths[doc_indices]
            - (counts[doc_indices] - 1 - piece_indices) * piece_tokens
        )
        starts = np.maximum(ends - piece_tokens, 0)
        bounds = np.append(ids.offsets[doc_indices] + starts, len(ids.values))
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": starts,
            "length": ends - starts,
            "ids": Ragged(ids.values, bounds).to_binary(),
        }

    texts = documents.select("doc_id", col("text").cast("binary"))
    return map_batches(
        texts, tokenize_batch, PIECES_SCHEMA, weigh_by_bytes("text"), _BATCH_BYTES
    )


def _pack_in_pools(pieces: DataFrame, packer: Packer, n_pools: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces. The id's upper 32 bits hold the pool id."""

    def pack_pool(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        sort_keys = [
            ("length", "descending"),
            *((c, "ascending") for c in ("doc_id", "piece", "ids")),
        ]
        table = table.drop_columns("pool").sort_by(sort_keys)
        sequence_ids, offsets = packer.pack(table["length"].to_numpy())
        table = table.append_column(
            "sequence_id", [sequence_ids + (key[0].as_py() << 32)]
        )
        return table.append_column("offset", [offsets])

    spark = pieces.sparkSession
    prepare_workers(spark)
    pool_id = pmod(xxhash64("doc_id", "piece", "salt"), lit(n_pools)).cast("int")
    # Assign pools to partitions round-robin. Hash partitioning so few keys would cause skew.
    n_partitions = min(n_pools, 2 * shuffle_partitions(spark))
    pooled = (
        pieces.withColumn("pool", pool_id)
        .drop("salt")
        .repartitionById(n_partitions, "pool")
    )
    return pooled.groupBy("pool").applyInArrow(
        pack_pool, f"{PIECES_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated `ids` and per-piece `doc_ids` and `lengths`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            col("members.doc_id").alias("doc_ids"),
            col("members.length").alias("lengths"),
            aggregate("members.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )
