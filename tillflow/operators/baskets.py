"""Product co-occurrence counts. A basket is the set of products ordered on one invoice.

Pairs are counted with the *stripes* pattern. Product IDs are assigned in ascending order of
frequency. For each of its products, a basket emits one stripe: the list of its products with higher
IDs. Stripes are then partitioned by product and counted. This shuffles one row per product rather
than per pair, and the most frequent products, which would be hot keys, get the shortest stripes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillflow.functions.general import all_not_null, safe_divide
from tillflow.operators.ordered import top_per_group
from tillflow.operators.skew import Lookup, split_hot_groups
from tillflow.session import (
    MAX_BASKET_PRODUCTS,
    MAX_GROUP_ROWS,
    shuffle_partitions,
    partitions_for_explode,
)
from tillflow.workspace import materialize


@dataclass(frozen=True)
class Baskets:
    """The baskets of a ledger and their summary statistics.

    `lines` holds the `invoiceno` and `stockcode` of each order line, and `most_lines` is the
    maximum line count per invoice. `products` maps each `stockcode` to its ID (`product`) and
    basket count (`baskets`). `line_pairs` counts the line pairs within invoices small enough for
    stripes.
    """

    lines: DataFrame
    products: Lookup
    count: int
    most_lines: int
    line_pairs: int

    @classmethod
    def of(cls, ledger: DataFrame) -> "Baskets":
        """Compute the ledger's basket statistics and assign product IDs."""
        orders = ledger.filter(
            all_not_null("invoiceno", "stockcode") & (col("quantity") > 0)
        )
        lines = orders.select("invoiceno", "stockcode")
        sizes = lines.groupBy("invoiceno").count()
        size = col("count")
        permutations = when(
            size <= MAX_BASKET_PRODUCTS.value(ledger.sparkSession), size * (size - 1)
        )
        count, max_lines, total_permutations = sizes.agg(
            F.count("*"), F.max(size), F.sum(permutations)
        ).first()
        products = index_products_by_frequency(lines.distinct())
        return cls(
            lines, products, count, max_lines or 0, (total_permutations or 0) // 2
        )

    def items(self, min_baskets: int) -> DataFrame:
        """Return `invoiceno` and `product` for lines of products in at least `min_baskets` baskets."""
        is_frequent = col("baskets") >= min_baskets
        products = self.products
        if not products.fits_broadcast:
            products = Lookup.of(products.frame.filter(is_frequent))
        return (
            products.join(self.lines, "stockcode")
            .filter(is_frequent)
            .select("invoiceno", "product")
        )

    def pairs(self, min_baskets: int = 3) -> DataFrame:
        """Return the exact count, `pair_baskets`, of each pair in at least `min_baskets` baskets.

        Each pair appears once, with `product` < `other`. Baskets are never truncated; see
        `_add_oversized_basket_counts` for how very large ones are handled.
        """
        regular, oversized = self.items(min_baskets), None
        if self.most_lines > MAX_BASKET_PRODUCTS.value(regular.sparkSession):
            regular, oversized = split_hot_groups(
                regular, ["invoiceno"], MAX_BASKET_PRODUCTS
            )
        counts = self._partner_counts(regular)
        is_frequent = col("pair_baskets") >= min_baskets
        if oversized is not None:
            return _add_oversized_basket_counts(
                counts.drop("shards"), oversized, min_baskets
            ).filter(is_frequent)
        # Single-shard counts are final and mostly below the threshold, so filter them early.
        return _sum_pair_counts(
            counts.filter(is_frequent | (col("shards") > 1))
        ).filter(is_frequent)

    def named(self, pairs: DataFrame) -> DataFrame:
        """Add stock codes (`stockcode`, `partner`) and counts (`baskets`, `partner_baskets`)."""
        partners = self.products.frame.toDF("partner", "partner_baskets", "other")
        return self.products.join(pairs, "product").join(
            self.products.hinted(partners), "other"
        )

    def best_partners(self, count: int, min_baskets: int = 3) -> DataFrame:
        """Return each product's top `count` co-occurring products, with confidence and lift."""
        ranked = top_per_group(
            self.named(symmetrize_pairs(self.pairs(min_baskets))),
            ["product"],
            [desc("pair_baskets"), "partner"],
            count,
            "partner_rank",
        )
        confidence = safe_divide("pair_baskets", "baskets")
        return ranked.select(
            "stockcode",
            "partner_rank",
            "partner",
            "pair_baskets",
            confidence.alias("confidence"),
            (confidence / safe_divide("partner_baskets", lit(self.count))).alias(
                "lift"
            ),
        )

    def _partner_counts(self, items: DataFrame) -> DataFrame:
        """Count pairs from each product's stripes, salting hot products across several `shards`."""
        spark = items.sparkSession
        num_partitions = partitions_for_explode(spark, self.line_pairs)
        stripes = (
            collect_baskets(items.repartition(num_partitions, "invoiceno"))
            .select("*", posexplode("products").alias("position", "product"))
            .select(
                "invoiceno",
                "product",
                slice_after("products", "position").alias("stripe"),
            )
        )
        return (
            self.products.join(stripes, "product")
            .withColumn("shards", ceil(col("baskets") / MAX_GROUP_ROWS.value(spark)))
            .withColumn("shard", pmod(xxhash64("invoiceno"), "shards"))
            .repartition(num_partitions, "product", "shard")
            .withColumn("other", explode("stripe"))
            .groupBy("product", "shard", "shards", "other")
            .agg(F.count("*").alias("pair_baskets"))
            .drop("shard")
        )


def index_products_by_frequency(df: DataFrame) -> Lookup:
    """Count rows per `stockcode` as `baskets` and assign `product` IDs by ascending count."""
    counts = df.groupBy("stockcode").agg(F.count("*").alias("baskets"))
    sorted_counts = counts.orderBy("baskets", "stockcode")
    return Lookup.of(sorted_counts.withColumn("product", monotonically_increasing_id()))


def collect_baskets(items: DataFrame) -> DataFrame:
    """Collect each basket's distinct `products` as a sorted array. Basket size must be bounded."""
    return items.groupBy("invoiceno").agg(
        sort_array(collect_set("product")).alias("products")
    )


def slice_after(array_col: str, position_col: str) -> Column:
    """Return the array elements after a zero-based position."""
    return F.slice(array_col, col(position_col) + 2, F.size(array_col))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions by swapping `product` and `other`."""
    swapped = struct(col("other").alias("product"), col("product").alias("other"))
    value_columns = pairs.drop("product", "other").columns
    return pairs.select(
        inline(array(struct("product", "other"), swapped)), *value_columns
    )


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("product", "other").agg(
        F.sum("pair_baskets").alias("pair_baskets")
    )


def _add_oversized_basket_counts(
    counts: DataFrame, oversized: DataFrame, min_baskets: int
) -> DataFrame:
    """Add pair counts from baskets that are too large to collect into one array.

    No pair can reach `min_baskets` from the `min_baskets - 1` largest baskets alone, so those are
    only checked for pairs found elsewhere. The remaining baskets are counted in tiles.
    """
    items = materialize(oversized.select("invoiceno", "product").distinct())
    sizes = Lookup.of(items.groupBy("invoiceno").agg(F.count("*").alias("size")))
    largest = sizes.frame.orderBy(desc("size"), "invoiceno").take(min_baskets - 1)
    in_largest = col("invoiceno").isin([row.invoiceno for row in largest])
    tile_counts = _count_pairs_by_tile(
        sizes.join(items.filter(~in_largest), "invoiceno")
    )
    counts = _sum_pair_counts(counts.unionByName(tile_counts))

    invoice_sets = Lookup.of(
        items.filter(in_largest).groupBy("product").agg(collect_set("invoiceno"))
    )
    for side in ("product", "other"):
        counts = counts.join(
            invoice_sets.hinted(invoice_sets.frame.toDF(side, f"{side}_in")),
            side,
            "left",
        )
    shared_count = coalesce(
        array_size(array_intersect("product_in", "other_in")), lit(0)
    )
    return counts.select(
        "product", "other", (col("pair_baskets") + shared_count).alias("pair_baskets")
    )


def _count_pairs_by_tile(items: DataFrame) -> DataFrame:
    """Hash each basket into bounded-size blocks and distribute block pairs (tiles) across tasks."""
    spark = items.sparkSession
    blocks = (
        items.withColumn("blocks", ceil(col("size") / MAX_BASKET_PRODUCTS.value(spark)))
        .groupBy(
            "invoiceno", "blocks", pmod(xxhash64("product"), "blocks").alias("block")
        )
        .agg(collect_list("product").alias("products"))
    )
    block = col("block")
    tile_key = ["invoiceno", "row", "column"]
    row_blocks = blocks.select(
        "invoiceno", block, explode(sequence(block, col("blocks") - 1)), "products"
    ).toDF(*tile_key, "down")
    column_blocks = blocks.select(
        "invoiceno", explode(sequence(lit(0), block)), block, "products"
    ).toDF(*tile_key, "across")
    tiles = row_blocks.repartition(shuffle_partitions(spark), *tile_key).join(
        column_blocks.hint("merge"), tile_key
    )
    pairs = tiles.withColumn("x", explode("down")).withColumn("y", explode("across"))
    return pairs.filter((col("row") < col("column")) | (col("x") < col("y"))).select(
        least("x", "y").alias("product"),
        greatest("x", "y").alias("other"),
        lit(1).alias("pair_baskets"),
    )
