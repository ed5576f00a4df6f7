"""Find pairs of invoices from the same customer with near-duplicate product sets.

A marketplace account has too many baskets for an all-pairs comparison, so this uses a prefix-filter
similarity join (Xiao et al., 2008; Wang et al., 2012). With products sorted by ascending frequency,
the first few products shared by two similar baskets must fall within a short prefix of both, since
each can have only a few products that the other lacks. Each combination of prefix products forms a
signature, and only baskets that share a signature are compared. There are no false negatives, and
popular products, which would pair up unrelated baskets, rarely appear in a signature.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillflow.functions.general import all_not_null, safe_divide, meets_min_share
from tillflow.functions.payloads import hash_payload
from tillflow.operators.baskets import index_products_by_frequency
from tillflow.operators.skew import split_hot_groups
from tillflow.session import MAX_GROUP_ROWS
from tillflow.workspace import materialize

MIN_PRODUCTS = 5
MIN_SIMILARITY = Fraction(4, 5)

# Products per signature, keyed by an exclusive upper bound on the larger basket's size (default 1).
# Longer signatures yield fewer false positives, but too many combinations for a large basket.
_SIGNATURE_LENGTHS = {15: 5, 25: 4, 45: 3, 150: 2}
_BASKET_KEY = ("customerid", "invoiceno")


def find_similar_baskets(lines: DataFrame) -> DataFrame:
    """Return each customer's basket pairs with a Jaccard similarity of at least `MIN_SIMILARITY`.

    Only baskets with at least `MIN_PRODUCTS` distinct products are considered.
    """
    order_lines = lines.filter(
        all_not_null(*_BASKET_KEY, "stockcode") & (col("quantity") > 0)
    )
    items = (
        index_products_by_frequency(order_lines)
        .join(order_lines, "stockcode")
        .select(*_BASKET_KEY, "product")
    )
    regular, oversized = split_hot_groups(items, _BASKET_KEY)
    if oversized is not None:
        # An oversized invoice may fit within the limit once its products are deduplicated.
        items = materialize(items.distinct())
        regular, oversized = split_hot_groups(items, _BASKET_KEY)
    pairs = _pairs_by_signature(regular)
    if oversized is not None:
        pairs = pairs.unionByName(_pairs_with_oversized(items))
    return pairs.select(
        "customerid",
        least("invoiceno_a", "invoiceno_b").alias("invoice_a"),
        greatest("invoiceno_a", "invoiceno_b").alias("invoice_b"),
        col("shared").cast("long").alias("shared_products"),
        safe_divide("shared", "either").alias("similarity"),
    )


def _pairs_by_signature(items: DataFrame) -> DataFrame:
    """Compare each customer's distinct product sets, then join the matches back to their invoices."""
    baskets = materialize(
        items.groupBy(*_BASKET_KEY)
        .agg(sort_array(collect_set("product")).alias("products"))
        .filter(F.size("products") >= MIN_PRODUCTS)
        .withColumn("content", hash_payload(to_json(struct("customerid", "products"))))
    )
    product_sets = materialize(
        baskets.groupBy("content", "customerid", "products")
        .agg(count("*").alias("copies"))
        .withColumns({"id": monotonically_increasing_id(), "size": F.size("products")})
    )
    candidates = _candidate_pairs(product_sets).join(
        _suffix_columns(product_sets, "a"), "id_a"
    )
    candidates = candidates.join(_suffix_columns(product_sets, "b"), "id_b")
    overlap = F.size(array_intersect("products_a", "products_b"))
    similar = _filter_similar_pairs(
        candidates.withColumn("shared", overlap), "content_a", "content_b"
    )
    identical = product_sets.filter(col("copies") > 1).select(
        "content", "content", "size", "size"
    )

    invoices = baskets.drop("products")
    pairs = similar.union(identical).join(_suffix_columns(invoices, "a"), "content_a")
    pairs = pairs.join(_suffix_columns(invoices, "b"), "content_b")
    contents_differ = col("content_a") != col("content_b")
    is_canonical_pair = contents_differ | (col("invoiceno_a") < col("invoiceno_b"))
    return pairs.filter(
        is_canonical_pair & (col("customerid_a") == col("customerid_b"))
    ).select(
        col("customerid_a").alias("customerid"),
        "invoiceno_a",
        "invoiceno_b",
        "shared",
        "either",
    )


def _candidate_pairs(product_sets: DataFrame) -> DataFrame:
    """Return ID pairs of similarly sized product sets that share a signature, smaller set first."""
    smaller = _signatures(
        product_sets, (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY), 1 / MIN_SIMILARITY
    )
    larger = _signatures(product_sets, 1 - MIN_SIMILARITY, Fraction(1))
    size_a, size_b = col("size_a"), col("size_b")
    is_canonical_pair = (size_a < size_b) | (
        (size_a == size_b) & (col("id_a") < col("id_b"))
    )
    return (
        _suffix_columns(smaller, "a")
        .join(
            _suffix_columns(larger, "b").hint("merge"),
            col("signature_a") == col("signature_b"),
        )
        .filter(is_canonical_pair & meets_min_share(size_a, size_b, MIN_SIMILARITY))
        .select("id_a", "id_b")
        .distinct()
    )


def _signatures(
    product_sets: DataFrame, max_unmatched_ratio: Fraction, max_size_ratio: Fraction
) -> DataFrame:
    """Generate signatures for pairs whose larger basket is up to `max_size_ratio` times a set's size."""

    def scale_size(ratio: Fraction) -> Column:
        return floor(col("size") * ratio.numerator / ratio.denominator).cast("int")

    lengths = array(
        _signature_length(col("size")), _signature_length(scale_size(max_size_ratio))
    )
    df = product_sets.withColumn("length", explode(array_distinct(lengths)))
    # Even the smallest similar baskets share at least `MIN_PRODUCTS` products.
    max_unmatched = least(scale_size(max_unmatched_ratio), col("size") - MIN_PRODUCTS)
    signature_products, last_position = [], lit(-1)
    for step in range(max(_SIGNATURE_LENGTHS.values())):
        next_positions = sequence(last_position + 1, max_unmatched + step)
        positions = when(col("length") > step, next_positions).otherwise(
            array(last_position)
        )
        df = df.withColumn(f"position_{step}", explode(positions))
        last_position = col(f"position_{step}")
        signature_products.append(col("products")[last_position])
    return df.select(
        "id", "size", xxhash64("customerid", *signature_products).alias("signature")
    )


def _signature_length(larger_size: Column) -> Column:
    cases = (
        when(larger_size < size, length) for size, length in _SIGNATURE_LENGTHS.items()
    )
    return coalesce(*cases, lit(1))


def _pairs_with_oversized(items: DataFrame) -> DataFrame:
    """Find similar pairs for baskets too large to collect into an array, using a self-join on product.

    Only the few baskets near or above the size limit can match them, so the rest are filtered out.
    """
    limit = lit(MAX_GROUP_ROWS.value(items.sparkSession))
    size = col("size")
    basket_sizes = items.groupBy(*_BASKET_KEY).agg(count("*").alias("size"))
    large_baskets = basket_sizes.filter(
        meets_min_share(size, limit, MIN_SIMILARITY) & (size >= MIN_PRODUCTS)
    )
    join_keys = ["customerid", "product"]
    df = materialize(
        items.join(large_baskets, list(_BASKET_KEY)).select(
            *join_keys, "invoiceno", "size"
        )
    )
    left, right = (
        df.toDF(*join_keys, f"invoiceno_{suffix}", f"size_{suffix}") for suffix in "ab"
    )
    pair_keys = ("customerid", "invoiceno_a", "invoiceno_b")
    overlaps = (
        left.join(right, join_keys)
        .filter(col("invoiceno_a") < col("invoiceno_b"))
        .filter(greatest("size_a", "size_b") > limit)
        .groupBy(*pair_keys, "size_a", "size_b")
        .agg(count("*").alias("shared"))
    )
    return _filter_similar_pairs(overlaps, *pair_keys)


def _filter_similar_pairs(overlaps: DataFrame, *pair_keys: str) -> DataFrame:
    union_size = col("size_a") + col("size_b") - col("shared")
    similar = overlaps.filter(
        meets_min_share(col("shared"), union_size, MIN_SIMILARITY)
    )
    return similar.select(*pair_keys, "shared", union_size.alias("either"))


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))
