"""Product recommendations using item-to-item collaborative filtering.

Each purchased product adds a weighted vote to the scores of its k nearest neighbours, the products
most often ordered with it. Cost scales with k times purchases, not customers times products.
"""

from dataclasses import dataclass
from datetime import date
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
)

from tillflow.functions.general import all_not_null, safe_divide, sum_or_null
from tillflow.functions.times import day_start
from tillflow.operators import baskets, ordered
from tillflow.operators.customers import customer_orders
from tillflow.operators.skew import Lookup, split_hot_groups
from tillflow.session import partitions_for_explode
from tillflow.workspace import materialize

# Popularity weight per purchase, split across products in proportion to their buyer counts.
_POPULARITY_VOTE = 1.0
# Votes are summed as fixed-point integers (millionths) so scores do not depend on row order.
_VOTE_UNITS = 1_000_000
# Number of best-seller neighbours to broadcast (a few megabytes). Does not affect scores.
_BROADCAST_NEIGHBOURS = 50_000


def recommend(
    lines: DataFrame,
    cutoff: date,
    count: int = 10,
    neighbours: int = 20,
    min_baskets: int = 3,
) -> DataFrame:
    """Recommend `count` products per customer that only other customers bought before `cutoff`.

    `neighbours` is the model's k. A neighbour must co-occur with its product in at least
    `min_baskets` baskets, and is ranked on exact counts over all baskets. Weaker associations
    mostly reflect overall popularity, which is scored separately.
    """
    history = customer_orders(lines).filter(
        all_not_null("stockcode") & (col("invoicedate") < day_start(cutoff))
    )
    purchases = materialize(
        history.groupBy("customerid", "stockcode").agg(F.count("*").alias("times"))
    )
    partners = baskets.Baskets.of(history).best_partners(neighbours, min_baskets)
    catalog = _Catalog.of(
        purchases, partners, ceil(_BROADCAST_NEIGHBOURS / (neighbours + 1))
    )

    def select_top_products(packed_votes: DataFrame) -> DataFrame:
        votes = catalog.votes(packed_votes).groupBy("customerid", "product")
        candidates = votes.agg(sum_or_null(col("vote")).alias("votes")).filter(
            all_not_null("votes")
        )
        sort_keys = [desc("votes"), "product"]
        return ordered.top_per_group(
            candidates, ["customerid"], sort_keys, count, "rec_rank"
        )

    # Partition by customer so votes are summed and ranked without another shuffle.
    regular, hot = split_hot_groups(purchases, ["customerid"])
    num_partitions = partitions_for_explode(
        lines.sparkSession, purchases.count() * (neighbours + 2)
    )
    ranked = select_top_products(
        catalog.ballots(regular, count).repartition(num_partitions, "customerid")
    )
    if hot is not None:
        ranked = ranked.unionByName(
            select_top_products(catalog.ballots(hot.drop("group_rows"), count))
        )
    with_codes = catalog.codes.join(ranked, "product")
    score = col("votes") / _VOTE_UNITS
    return with_codes.select(
        "customerid", "rec_rank", "stockcode", score.alias("score")
    )


@dataclass(frozen=True)
class _Catalog:
    """Lookups of each `stockcode`'s popularity rank (`place`), buyer `share` and `neighbours`.

    `codes` maps each stock code to an integer ID, `product`, with the same sort order. A product
    appears in its own neighbour list with a null weight. `best_sellers` is small enough to
    broadcast at any catalog size, so only purchases of `others` shuffle their neighbour lists.
    """

    codes: Lookup
    best_sellers: Lookup
    others: Lookup

    @classmethod
    def of(
        cls, purchases: DataFrame, partners: DataFrame, num_best_sellers: int
    ) -> "_Catalog":
        """Index and rank the products, splitting the top `num_best_sellers` from the rest."""
        row_number = ordered.running_sum(lit(1))
        buyer_counts = purchases.groupBy("stockcode").agg(F.count("*").alias("buyers"))
        indexed = ordered.scan_large_groups(
            buyer_counts, [], ["stockcode"], product=row_number
        )
        indexed = indexed.withColumn("product", col("product").cast("int"))
        codes = Lookup.of(indexed.select("stockcode", "product"))
        ranked = ordered.scan_large_groups(
            indexed,
            by=[],
            order=[desc("buyers"), "product"],
            place=row_number,
            all_buyers=ordered.group_sum("buyers"),
        )
        partners = partners.join(
            codes.hinted(codes.frame.toDF("partner", "product")), "partner"
        )
        entries = ranked.unionByName(partners, allowMissingColumns=True)
        neighbour = struct(col("confidence").alias("weight"), "product")
        products = materialize(
            entries.groupBy("stockcode").agg(
                F.max("place").alias("place"),
                max_by("product", "place").alias("product"),
                F.max(safe_divide("buyers", "all_buyers")).alias("share"),
                sort_array(collect_list(neighbour)).alias("neighbours"),
            )
        )
        is_best_seller = col("place") <= num_best_sellers
        return cls(
            codes,
            Lookup.of(products.filter(is_best_seller)),
            Lookup.of(products.filter(~is_best_seller)),
        )

    def ballots(self, purchases: DataFrame, count: int) -> DataFrame:
        """Pack the votes of each `customerid` into compact rows, with `times` as their multiplier.

        Each purchase votes for its neighbours. Each customer also votes for enough popular products
        to leave `count` they have not bought. A row holds the rank of a purchased best seller
        (`place`), a number of top best sellers (`places`), or inline `weights` and `products`.
        """
        num_popular = col("places")
        num_best_sellers = lit(self.best_sellers.rows)
        customers = purchases.groupBy("customerid").agg(
            F.sum("times").alias("times"), (F.count("*") + count).alias("places")
        )
        overflow_votes = (
            customers.filter(num_popular > num_best_sellers)
            .withColumn("place", explode(sequence(num_best_sellers + 1, num_popular)))
            .join(
                _select_with_hint(
                    self.others, "place", _popularity_vote().alias("neighbours")
                ),
                "place",
            )
        )
        best_seller_ranks = _select_with_hint(self.best_sellers, "stockcode", "place")
        long_tail_votes = purchases.join(best_seller_ranks, "stockcode", "anti").join(
            _select_with_hint(self.others, "stockcode", "neighbours"), "stockcode"
        )
        # Two flat arrays are less than half the size of an array of structs.
        flat_arrays = [
            col("neighbours")[name].alias(f"{name}s") for name in ("weight", "product")
        ]
        vote_dfs = (
            purchases.join(best_seller_ranks, "stockcode").drop("stockcode"),
            customers.withColumn("places", least(num_popular, num_best_sellers)),
            *(
                df.select("customerid", "times", *flat_arrays)
                for df in (overflow_votes, long_tail_votes)
            ),
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), vote_dfs
        )

    def votes(self, packed_votes: DataFrame) -> DataFrame:
        """Unpack into (`customerid`, `product`, `vote`) rows. A null vote marks a past purchase."""
        rank = explode(coalesce(sequence(lit(1), "places"), array("place")))
        with_rank = packed_votes.withColumn("place", rank)
        inline_votes = arrays_zip(
            col("weights").alias("weight"), col("products").alias("product")
        )
        lookup_votes = when(all_not_null("places"), _popularity_vote()).otherwise(
            col("neighbours")
        )
        exploded = self.best_sellers.join(with_rank, "place", "left").select(
            "customerid", "times", inline(coalesce(inline_votes, lookup_votes))
        )
        vote = col("times") * col("weight") * _VOTE_UNITS
        return exploded.select("customerid", "product", vote.cast("long").alias("vote"))


def _popularity_vote() -> Column:
    """Return a product's popularity vote, with the same schema as `neighbours`."""
    return array(struct((col("share") * _POPULARITY_VOTE).alias("weight"), "product"))


def _select_with_hint(lookup: Lookup, *columns: Column | str) -> DataFrame:
    return lookup.hinted(lookup.frame.select(*columns))
