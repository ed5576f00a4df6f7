"""Connected components and PageRank on the product co-purchase graph.

Both algorithms iterate over DataFrames and truncate their lineage with reliable checkpoints.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, when

from tillflow.functions.general import meets_min_share
from tillflow.operators.baskets import Baskets, symmetrize_pairs
from tillflow.operators.skew import Lookup
from tillflow.session import shuffle_partitions
from tillflow.workspace import materialize

_ITERATIONS_PER_CHECK = 3


def product_families(
    lines: DataFrame, min_baskets: int = 3, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Assign each ordered product to a family, its connected component in the co-purchase graph.

    Two products are linked if they share at least `min_baskets` baskets and their basket sets have
    a Jaccard similarity of at least `min_jaccard`. A family's ID is its smallest stock code.
    """
    baskets = Baskets.of(lines)
    union_size = col("baskets") + col("partner_baskets") - col("pair_baskets")
    is_similar = meets_min_share(col("pair_baskets"), union_size, min_jaccard)
    pairs = baskets.named(baskets.pairs(min_baskets)).filter(is_similar)
    links = materialize(pairs.select("stockcode", "partner").toDF("product", "other"))

    roots_and_links = (
        baskets.products.frame.select("stockcode", "stockcode")
        .toDF("product", "root")
        .unionByName(find_component_roots(links))
        .unionByName(symmetrize_pairs(links), allowMissingColumns=True)
    )
    members = roots_and_links.groupBy(col("product").alias("stockcode")).agg(
        F.min("root").alias("family_id"), count("other").alias("links")
    )
    sizes = members.groupBy("family_id").agg(count("*").alias("family_size"))
    return members.join(sizes, "family_id").select(
        "stockcode", "family_id", "family_size", "links"
    )


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each linked non-root product to its `root`, the smallest code in its component.

    Uses the alternating star algorithm of Kiveris et al. (2014). It needs a logarithmic number of
    iterations even on a long chain, and never collects a product's neighbours in one place.
    """
    edges = links.select(
        greatest("product", "other").alias("product"),
        least("product", "other").alias("other"),
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("product").agg(
        F.min(least("product", "other")).alias("least")
    )
    return edges.join(min_neighbours, "product")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    to_larger = _with_min_neighbour(symmetrize_pairs(edges)).filter(
        col("other") > col("product")
    )
    return to_larger.select("other", "least").toDF("product", "other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbour = col("other")
    source = when(neighbour == col("least"), col("product")).otherwise(neighbour)
    new_edges = _with_min_neighbour(edges).select(source, "least")
    return new_edges.toDF("product", "other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    by_product = symmetrize_pairs(edges).groupBy("product")
    is_unconverged = (count("*") > 1) & (F.min("other") < col("product"))
    return (
        by_product.agg(is_unconverged.alias("unsettled")).filter("unsettled").isEmpty()
    )


def product_centrality(
    lines: DataFrame,
    min_baskets: int = 3,
    damping: float = 0.85,
    tolerance: float = 9e-4,
) -> DataFrame:
    """Compute each linked product's PageRank, weighting edges by the number of shared baskets.

    The relative error of every `score` is at most `tolerance`.
    """
    baskets = Baskets.of(lines)
    scores = _page_rank(materialize(baskets.pairs(min_baskets)), damping, tolerance)
    return baskets.products.join(scores, "product").select(
        "stockcode", "strength", "score"
    )


def _page_rank(pairs: DataFrame, damping: float, tolerance: float) -> DataFrame:
    weight, score, strength = map(col, ("pair_baskets", "score", "strength"))
    links = symmetrize_pairs(pairs)
    nodes = Lookup.of(links.groupBy("product").agg(F.sum(weight).alias("strength")))
    if nodes.rows == 0:
        return nodes.frame.withColumn("score", lit(0.0))
    restart = (1 - damping) / nodes.rows
    # Zero-weight self-loops carry each node's previous score for the convergence check.
    edges = links.union(nodes.frame.select("product", "product", lit(0)))
    # Partition once to avoid a shuffle in every iteration: by the aggregation key if the nodes
    # can be broadcast, otherwise by the join key.
    partition_key = "product" if nodes.fits_broadcast else "other"
    edges = edges.repartition(shuffle_partitions(pairs.sparkSession), partition_key)
    edges = edges.sortWithinPartitions(partition_key).persist()

    message_cols = col("product").alias("other"), (score / strength).alias("rate")
    aggregates = (
        F.sum(weight).alias("strength"),
        (restart + damping * F.sum(weight * col("rate"))).alias("score"),
        F.max(when(weight == 0, col("rate"))).alias("last_rate"),
    )
    # If every delta is within a fraction of the restart term, all later iterations change each
    # score by at most that fraction in total. The same bound holds for deltas proportional to
    # strength, scaled by the minimum score-to-strength ratio.
    delta = F.abs(score - col("last_rate") * strength)
    total_strength = nodes.frame.agg(F.sum(strength)).first()[0]
    scores = nodes.frame.withColumn(
        "score", restart + damping * strength / total_strength
    )
    try:
        while True:
            for _ in range(_ITERATIONS_PER_CHECK):
                contributions = edges.join(
                    nodes.hinted(scores.select(*message_cols)), "other"
                )
                scores = contributions.groupBy("product").agg(*aggregates)
            scores = materialize(scores)
            strength_bound = (
                (1 - damping)
                * scores.agg(F.min(score / strength)).first()[0]
                * strength
            )
            if (
                2 * scores.agg(F.max(delta / (restart + strength_bound))).first()[0]
                <= tolerance
            ):
                return scores
    finally:
        edges.unpersist()
