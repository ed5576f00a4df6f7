"""Compressed token files: all documents' token IDs in range-coded blocks, by ascending `doc_id`.

A store is a directory of two Parquet tables, so Spark's commit protocol handles executor loss on
any file system. `blocks` has one file per `doc_id` range partition (`part`) and one row per block;
`parts` holds each file's starting token offset. Each block contains whole documents and can be
decoded independently:

    magic "TFB1" | CRC-32 of the rest | CRC-32 of the token IDs | vocabulary size | document count |
    token count of each document ... | range-coded payload

All numbers are 32-bit little-endian integers. See `range_coder` for the payload format.
"""

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillflow.llm import range_coder
from tillflow.llm.batches import Columns, weigh_by_bytes, map_batches
from tillflow.llm.ragged import Ragged, lengths_to_offsets
from tillflow.llm.tokenizing import worker_encoder
from tillflow.operators.ordered import scan_small_groups, running_sum
from tillflow.operators.skew import Lookup
from tillflow.sources.tables import read_parquet

_BLOCK_SCHEMA = (
    "part int, start_in_part long, n_ids long, doc_ids array<long>, block binary"
)
_PART_SCHEMA = "part int, part_start long"
_MAGIC = b"TFB1"
_LEAD, _HEADER = struct.Struct("<4sI"), struct.Struct("<III")


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    block_bytes: int = 4 << 20,
) -> None:
    """Tokenize `text`, append `eos_token_id` to each document, and write a new store at `path`.

    Each block covers `block_bytes` of text, or a single larger document. Null or empty text encodes
    to just the EOS token. Null `doc_id` values sort first; rows that share an ID are all written,
    ordered by text. Other columns are ignored, and empty input produces a readable, empty store.
    """
    token_offset = 0

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        nonlocal token_offset
        encoder = worker_encoder(tokenizer_path)
        token_ids = encoder.encode(batch["text"], eos_token_id)
        block_start, token_offset = token_offset, token_offset + len(token_ids.values)
        return {
            "part": [TaskContext.get().partitionId()],
            "start_in_part": [block_start],
            "n_ids": [len(token_ids.values)],
            "doc_ids": [batch["doc_id"].to_pylist()],
            "block": [
                pack_block(token_ids, max(encoder.vocabulary_size, eos_token_id + 1))
            ],
        }

    texts_df = documents.select("doc_id", col("text").cast("binary"))
    # Partition by `doc_id` only, so the range partitioner's sample never holds text.
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    blocks_df = map_batches(
        sorted_df, encode_batch, _BLOCK_SCHEMA, weigh_by_bytes("text"), block_bytes
    )
    blocks_df.write.parquet(f"{path}/blocks", compression="none")

    written_df = read_parquet(documents.sparkSession, f"{path}/blocks", _BLOCK_SCHEMA)
    part_sizes_df = written_df.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    part_ends_df = scan_small_groups(
        part_sizes_df, [], ["part"], part_end=running_sum("n_ids")
    )
    part_starts_df = part_ends_df.select(
        "part", (col("part_end") - col("n_ids")).alias("part_start")
    )
    part_starts_df.write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a store into `doc_id`, `start` (the global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian 32-bit integers. A corrupt block fails the job.
    """

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        (row,) = batch.to_pylist()
        token_ids = unpack_block(row["block"])
        return {
            "doc_id": row["doc_ids"],
            "start": row["start"] + token_ids.offsets[:-1],
            "n_tokens": token_ids.lengths,
            "ids": token_ids.to_binary(),
        }

    part_lookup = Lookup.of(read_parquet(spark, f"{path}/parts", _PART_SCHEMA))
    blocks_df = part_lookup.join(
        read_parquet(spark, f"{path}/blocks", _BLOCK_SCHEMA), "part"
    ).select(
        (col("part_start") + col("start_in_part")).alias("start"), "doc_ids", "block"
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        blocks_df, decode_batch, schema, weigh_by_bytes("block"), limit=0
    )


def pack_block(token_ids: Ragged, vocabulary_size: int) -> bytes:
    """Serialize the documents' token IDs into a block."""
    header = _HEADER.pack(_checksum(token_ids.values), vocabulary_size, len(token_ids))
    body = (
        header
        + token_ids.lengths.astype("<u4").tobytes()
        + range_coder.encode(token_ids.values, vocabulary_size)
    )
    return _LEAD.pack(_MAGIC, zlib.crc32(body)) + body


def unpack_block(block: bytes) -> Ragged:
    """Return a block's token IDs per document, validating checksums before and after decoding."""
    body = block[_LEAD.size :]
    if block[: _LEAD.size] != _LEAD.pack(_MAGIC, zlib.crc32(body)):
        raise CorruptBlockError("The block's bytes do not match their checksum")
    expected_checksum, vocabulary_size, num_documents = _HEADER.unpack_from(body)
    offsets = lengths_to_offsets(
        np.frombuffer(body, "<u4", num_documents, _HEADER.size)
    )
    token_ids = range_coder.decode(
        body[_HEADER.size + 4 * num_documents :], int(offsets[-1]), vocabulary_size
    )
    if _checksum(token_ids) != expected_checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum")
    return Ragged(token_ids, offsets)


def _checksum(token_ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(token_ids, "<u4"))
