"""Frequent itemset mining and association rules for cross-selling.

Itemsets grow by one product per pass, as in AprioriTid (Agrawal and Srikant, 1994), and each pass
is a regular aggregation. MLlib's FP-growth is not used because it builds a tree of all baskets
containing a given product in a single task's memory.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from tillflow.functions.general import safe_divide, meets_min_share
from tillflow.functions.text import join_codes
from tillflow.operators.baskets import Baskets, slice_after, collect_baskets
from tillflow.operators.skew import Lookup
from tillflow.workspace import materialize


@dataclass(frozen=True)
class FrequentItemsets:
    """Mining result. `sets` holds each itemset's sorted `products` and support count, `baskets`."""

    sets: DataFrame
    all_baskets: int

    def listing(self) -> DataFrame:
        """Return one row per itemset, with its products concatenated into a string."""
        return self.sets.select(
            join_codes(col("products")).alias("itemset"),
            size("products").alias("set_size"),
            "baskets",
            safe_divide("baskets", lit(self.all_baskets)).alias("support"),
        )

    def rules(self, min_confidence: Fraction = Fraction(1, 2)) -> DataFrame:
        """Generate the single-consequent association rules that meet `min_confidence`."""
        candidate_rules = (
            self.sets.filter(size("products") > 1)
            .withColumn("consequent", explode("products"))
            .withColumn("rest", array_remove("products", col("consequent")))
        )
        singletons = self.sets.filter(size("products") == 1).select(
            col("products")[0].alias("consequent"),
            col("baskets").alias("consequent_baskets"),
        )
        strong_rules = candidate_rules.join(
            self.sets.toDF("rest", "rest_baskets"), "rest"
        ).filter(meets_min_share(col("baskets"), col("rest_baskets"), min_confidence))
        confidence = safe_divide("baskets", "rest_baskets")
        return strong_rules.join(singletons, "consequent").select(
            join_codes(col("rest")).alias("antecedent"),
            "consequent",
            "baskets",
            confidence.alias("confidence"),
            (
                confidence / safe_divide("consequent_baskets", lit(self.all_baskets))
            ).alias("lift"),
        )


def mine_frequent_itemsets(
    lines: DataFrame, min_baskets: int = 10, min_support: Fraction = Fraction(1, 500)
) -> FrequentItemsets:
    """Find all itemsets, of any size, that meet both `min_baskets` and `min_support`."""
    baskets = Baskets.of(lines)
    min_support_count = max(min_baskets, ceil(min_support * baskets.count))
    is_frequent = col("baskets") >= min_support_count
    levels = [
        baskets.products.frame.filter(is_frequent).select(array("product"), "baskets")
    ]

    # A projected basket is an itemset `prefix` plus the `tail` of products that can extend it.
    # The number of frequent products is bounded by the mean basket size divided by the support.
    projected_baskets = collect_baskets(baskets.items(min_support_count)).select(
        array().cast("array<long>").alias("prefix"), col("products").alias("tail")
    )
    while True:
        projected_baskets = _extend_prefixes(
            materialize(projected_baskets.filter(size("tail") > 1))
        )
        candidates = projected_baskets.select("prefix", explode("tail").alias("last"))
        level = materialize(
            candidates.groupBy("prefix", "last")
            .agg(count("*").alias("baskets"))
            .filter(is_frequent)
        )
        levels.append(level.select(array_append("prefix", col("last")), "baskets"))

        # A larger candidate requires two frequent itemsets that differ only in their last product.
        extensions = level.groupBy("prefix").agg(collect_list("last").alias("endings"))
        extendable_prefixes = Lookup.of(extensions.filter(size("endings") > 1))
        if extendable_prefixes.rows == 0:
            encoded_itemsets = reduce(DataFrame.union, levels).toDF(
                "numbers", "held_by"
            )
            return FrequentItemsets(
                _with_stock_codes(encoded_itemsets, baskets), baskets.count
            )
        projected_baskets = extendable_prefixes.join(
            projected_baskets, "prefix"
        ).select("prefix", array_intersect("tail", "endings").alias("tail"))


def _with_stock_codes(itemsets: DataFrame, baskets: Baskets) -> DataFrame:
    items = baskets.products.join(
        itemsets.withColumn("product", explode("numbers")), "product"
    )
    stock_codes = sort_array(collect_list("stockcode")).alias("products")
    decoded_itemsets = items.groupBy("numbers", "held_by").agg(stock_codes)
    return decoded_itemsets.select("products", col("held_by").alias("baskets"))


def _extend_prefixes(projected_baskets: DataFrame) -> DataFrame:
    """Extend each prefix with each tail product, using the products after it as the new tail."""
    exploded = projected_baskets.select(
        "*", posexplode("tail").alias("position", "next")
    )
    return exploded.select(
        array_append("prefix", col("next")).alias("prefix"),
        slice_after("tail", "position").alias("tail"),
    )
