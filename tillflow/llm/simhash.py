"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, so exact duplicates count once. The distinct fingerprints are
sharded by bit blocks: two fingerprints within the Hamming radius match on some blocks, so they
share a shard. Each shard is indexed as a BK-tree and probed with its own fingerprints. A skewed
shard is split into several bounded-size trees, each broadcast to the members of the others. A shard
that would need too many trees is resharded on its remaining bits, so the work is never quadratic in
the group size. No edge is missed, and each task emits only the edges needed for connectivity.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillflow.llm import bk_trees
from tillflow.llm.batches import Columns, weigh_by_list_length, map_batches
from tillflow.llm.components import connected_components, find_spanning_edges
from tillflow.llm.ragged import Ragged
from tillflow.llm.text import (
    bind,
    lower_ascii,
    temp_column_name,
    text_hash,
    text_or_empty,
    word_ngrams,
    split_words,
)
from tillflow.operators.skew import Lookup, split_hot_groups
from tillflow.session import SizeLimit, shuffle_partitions
from tillflow.workspace import materialize, materialize_as_parquet

# Maximum expected number of fingerprints in a single tree of a shard.
MAX_TREE_NODES = SizeLimit("spark.tillflow.llm.maxTreeNodes", 1_024)
# Maximum number of trees per shard.
MAX_SHARD_TREES = SizeLimit("spark.tillflow.llm.maxShardTrees", 32)

_FINGERPRINT_BITS = 64
_MEAN_SHARD_SIZE = 256
_MAX_SHARD_MASKS = 128
_HASH_BATCH_SIZE = 1 << 18
_COMPARISON_BATCH_SIZE = 1 << 20
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, the `fingerprint` of `text`, and `component_id` for each input row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the minimum ID in the connected component. Texts with no words, including nulls, have
    fingerprint 0 and are matched normally. Rows with a null ID are also matched, but never supply
    the component ID. Ties in the bit vote resolve to 0. Long texts are not truncated, other columns
    are ignored, and empty input produces empty output.
    """
    members_df = _with_group_representatives(
        documents, col("doc_id"), shingle_words, max_distance
    )
    return members_df.select(
        "doc_id", "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the minimum ID, unchanged, from each `find_near_duplicate_groups` group.

    Distinct texts that share an ID are each evaluated in their own group; within a group, the
    minimum text hash breaks the tie. Duplicate rows are kept once, and all null-ID rows are kept.

    Only the keys of rows to drop are joined, so no text is shuffled if they fit in a broadcast.
    """
    join_key = temp_column_name()
    row_key = when(col("doc_id").isNotNull(), struct("doc_id", "text_hash"))
    members_df = _with_group_representatives(
        documents, row_key, shingle_words, max_distance
    ).filter(row_key.isNotNull())
    counts_df = members_df.groupBy(
        row_key.alias(join_key), (row_key == col("leader")).alias("leads")
    ).count()
    duplicate_lookup = Lookup.of(
        counts_df.filter(~col("leads") | (col("count") > 1)).drop("count")
    )

    keyed_df = documents.withColumn(join_key, struct("doc_id", text_hash()))
    deduplicated_df = duplicate_lookup.join(keyed_df, join_key, "anti")
    repeated_keys_df = duplicate_lookup.frame.filter("leads")
    if not repeated_keys_df.isEmpty():
        deduplicated_df = deduplicated_df.union(
            keyed_df.join(
                duplicate_lookup.hinted(repeated_keys_df), join_key, "semi"
            ).dropDuplicates([join_key])
        )
    return deduplicated_df.drop(join_key)


def _with_group_representatives(
    documents: DataFrame, row_key: Column, shingle_words: int, radius: int
) -> DataFrame:
    """Return the `compute_fingerprints` rows with `leader`, the minimum `row_key` in each group."""
    fingerprints_df = materialize_as_parquet(
        compute_fingerprints(documents, shingle_words), "fingerprints"
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(row_key).alias("least_equal")
    )
    distinct_df = materialize_as_parquet(distinct_df, "distinct-fingerprints")
    components_df = connected_components(link_fingerprints(distinct_df, radius))

    linked_df = components_df.toDF("fingerprint", "component")
    representatives = linked_df.join(distinct_df, "fingerprint").groupBy("component")
    # Spark can split a large component's skewed join partition only if neither side is an aggregate.
    representatives = materialize(
        representatives.agg(F.min("least_equal").alias("least_linked"))
    )
    mapping_df = distinct_df.join(
        linked_df.join(representatives, "component"), "fingerprint", "left"
    )
    mapping_df = mapping_df.select(
        "fingerprint", coalesce("least_linked", "least_equal").alias("leader")
    )
    return fingerprints_df.join(
        materialize_as_parquet(mapping_df, "fingerprint-groups"), "fingerprint"
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return `doc_id`, `text_hash` and the SimHash `fingerprint` of each document.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles
    are word n-grams with A-Z lowercased; a text with too few words is treated as a single shingle.
    """

    def build_shingles(words: Column) -> Column:
        single_shingle = array(array_join(words, " "))
        is_short = size(words).between(1, shingle_words - 1)
        return when(is_short, single_shingle).otherwise(
            word_ngrams(words, shingle_words)
        )

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        fingerprints = _majority_bits(Ragged.from_lists(batch["hashes"]))
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "fingerprint": fingerprints,
        }

    words = split_words(lower_ascii(text_or_empty()))
    hashes = transform(bind(words, build_shingles), lambda shingle: xxhash64(shingle))
    hashed_df = documents.select("doc_id", text_hash(), hashes.alias("hashes"))
    schema = "doc_id long, text_hash long, fingerprint long"
    return map_batches(
        hashed_df,
        fingerprint_batch,
        schema,
        weigh_by_list_length("hashes", 256),
        _HASH_BATCH_SIZE,
    )


def link_fingerprints(distinct_df: DataFrame, radius: int) -> DataFrame:
    """Return edges `(a, b)` between distinct `fingerprint` values.

    The edges form the same connected components as the full set of pairs within `radius`.
    """

    def search_batch(batch: pa.RecordBatch) -> Columns:
        nodes, parents, probes = map(Ragged.from_lists, batch.columns)
        probe_indices, match_indices = bk_trees.search_trees(
            nodes, parents, probes, radius
        )
        fingerprints, vertex_ids = np.unique(
            np.append(nodes.values, probes.values), return_inverse=True
        )
        a, b = find_spanning_edges(
            vertex_ids[len(nodes.values) + probe_indices],
            vertex_ids[match_indices],
            len(fingerprints),
        )
        return {"a": fingerprints[a], "b": fingerprints[b]}

    def estimate_comparisons(batch: pa.RecordBatch) -> np.ndarray:
        return weigh_by_list_length("nodes")(batch) * weigh_by_list_length("probes")(
            batch
        )

    masks = array(*map(lit, build_shard_masks(distinct_df.count(), radius))).cast(
        "array<long>"
    )
    tasks_df = _build_search_tasks(
        distinct_df.select("fingerprint", explode(masks).alias("mask")), radius
    )
    return map_batches(
        tasks_df,
        search_batch,
        "a long, b long",
        estimate_comparisons,
        _COMPARISON_BATCH_SIZE,
    )


def _build_search_tasks(members_df: DataFrame, radius: int) -> DataFrame:
    """Build rows of a tree (`nodes`, `parents`) and its `probes`, covering all pairs in each shard.

    A shard consists of the rows of `members_df` with the same `mask` and masked `fingerprint` bits.
    """
    spark = members_df.sparkSession
    shard_keys = ["mask", "bits"]
    members_df = members_df.withColumn(
        "bits", col("fingerprint").bitwiseAND(col("mask"))
    )
    regular_df, skewed_df = split_hot_groups(members_df, shard_keys, MAX_TREE_NODES)
    # Building and searching in one task would start a second Python worker for every core.
    regular_trees_df = materialize_as_parquet(
        _build_shard_trees(regular_df, lit(0)).select("nodes", "parents"), "trees"
    )
    tasks_df = regular_trees_df.selectExpr("nodes", "parents", "nodes AS probes")
    if skewed_df is None:
        return tasks_df

    num_trees = ceil(col("group_rows") / MAX_TREE_NODES.value(spark))
    needs_reshard = (num_trees > MAX_SHARD_TREES.value(spark)) & (
        bit_count("mask") < _FINGERPRINT_BITS - radius
    )
    tree_lookup = Lookup.of(
        _build_shard_trees(
            skewed_df.filter(~needs_reshard), pmod(xxhash64("fingerprint"), num_trees)
        )
    )
    probes_df = tree_lookup.frame.selectExpr(
        *shard_keys, "nodes AS probes", "explode(sequence(0, tree)) AS tree"
    )
    cross_tree_df = tree_lookup.join(
        probes_df.repartition(shuffle_partitions(spark)), [*shard_keys, "tree"]
    )
    tasks_df = tasks_df.union(cross_tree_df.select(*tasks_df.columns))

    refined_mask = explode(_refine_mask(col("mask"), radius)).alias("mask")
    resharded_df = materialize(
        skewed_df.filter(needs_reshard).select("fingerprint", refined_mask)
    )
    return (
        tasks_df
        if resharded_df.isEmpty()
        else tasks_df.union(_build_search_tasks(resharded_df.distinct(), radius))
    )


def _build_shard_trees(members_df: DataFrame, tree_id: Column) -> DataFrame:
    def build_batch_trees(batch: pa.RecordBatch) -> Columns:
        parents = bk_trees.build_trees(Ragged.from_lists(batch["nodes"]))
        return dict(zip(batch.column_names, batch.columns), parents=parents.to_lists())

    nodes = sort_array(collect_list("fingerprint")).alias("nodes")
    grouped_df = members_df.groupBy(
        "mask", "bits", tree_id.cast("long").alias("tree")
    ).agg(nodes)
    schema = "mask long, bits long, tree long, nodes array<long>, parents array<int>"
    return map_batches(
        grouped_df,
        build_batch_trees,
        schema,
        weigh_by_list_length("nodes"),
        _HASH_BATCH_SIZE,
    )


def _refine_mask(mask: Column, radius: int) -> Column:
    """Split the unset bits of `mask` into `radius + 1` blocks and return `mask` extended by each."""
    bits = expr(
        f"transform(sequence(0, {_FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    unset_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def extend_mask(block_index: int) -> Column:
        block_bits = F.filter(unset_bits, lambda _, i: i % (radius + 1) == block_index)
        return aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return array(*map(extend_mask, range(radius + 1)))


def build_shard_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `radius` match under at least one.

    With the bits split into `radius + k` blocks, at least `k` blocks match exactly. A larger `k`
    gives more masks but smaller shards, so this uses the smallest `k` that keeps shards small for
    `num_fingerprints`.
    """
    if not 0 <= radius < _FINGERPRINT_BITS:
        raise ValueError(f"The radius must be from 0 to {_FINGERPRINT_BITS - 1}")
    masks: list[int] = []
    for num_matching in range(1, _FINGERPRINT_BITS - radius + 1):
        bounds = [
            _FINGERPRINT_BITS * i // (radius + num_matching)
            for i in range(radius + num_matching + 1)
        ]
        blocks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
        candidate_masks = [
            sum(selected_blocks)
            for selected_blocks in combinations(blocks, num_matching)
        ]
        if len(candidate_masks) > _MAX_SHARD_MASKS:
            break
        masks = candidate_masks
        if (
            num_fingerprints >> min(mask.bit_count() for mask in masks)
            <= _MEAN_SHARD_SIZE
        ):
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _majority_bits(hashes: Ragged) -> np.ndarray:
    """Return the bits set in more than half of each row's hashes, counting one byte at a time."""
    bin_offsets = hashes.owners * 256
    hash_bytes = hashes.values.astype("<i8").view(np.uint8).reshape(-1, 8)
    bit_counts = [
        np.bincount(bin_offsets + byte_column, minlength=256 * len(hashes)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_column in hash_bytes.T
    ]
    bits = 2 * np.hstack(bit_counts) > hashes.lengths[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<i8")[:, 0]
