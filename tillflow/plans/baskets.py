"""Market basket analysis reports built from the sales ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import baskets, itemsets, product_network, similar_baskets
from tillflow.sources.tables import retail_lines

_WITH_BASKETS = """
WITH RECURSIVE items AS (
    SELECT DISTINCT invoiceno, stockcode FROM retail_lines
    WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL AND quantity > 0
), products AS (
    SELECT stockcode, count(*) AS baskets,
        (SELECT count(DISTINCT invoiceno) FROM items) AS all_baskets
    FROM items GROUP BY stockcode
), pairs AS (
    SELECT a.stockcode, b.stockcode AS partner, count(*) AS pair_baskets
    FROM items a JOIN items b ON a.invoiceno = b.invoiceno AND a.stockcode <> b.stockcode
    GROUP BY ALL HAVING pair_baskets >= 3
), sized_pairs AS (
    SELECT pairs.*, own.baskets, other.baskets AS partner_baskets, own.all_baskets
    FROM pairs JOIN products own USING (stockcode) JOIN products other ON other.stockcode = partner
)"""

BOUGHT_TOGETHER_TOP5_SQL = f"""{_WITH_BASKETS}
SELECT stockcode,
    row_number() OVER (PARTITION BY stockcode ORDER BY pair_baskets DESC, partner)::INT
        AS partner_rank,
    partner, pair_baskets, pair_baskets / baskets AS confidence,
    pair_baskets / baskets / (partner_baskets / all_baskets) AS lift
FROM sized_pairs QUALIFY partner_rank <= 5"""


def bought_together_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased products for each product."""
    return baskets.Baskets.of(retail_lines(spark, data_dir)).best_partners(count=5)


_WITH_FREQUENT_SETS = rf"""{_WITH_BASKETS}, frequent AS (
    SELECT *, greatest(10, (all_baskets + 499) // 500) AS needed
    FROM items JOIN products USING (stockcode) WHERE baskets >= needed
), held AS (
    SELECT invoiceno, [stockcode] AS codes FROM frequent
    UNION ALL
    SELECT invoiceno, list_append(codes, stockcode)
    FROM held JOIN frequent USING (invoiceno) WHERE stockcode > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, stockcode) >= needed
), frequent_sets AS (
    SELECT codes, count(*) AS baskets, array_to_string(list_transform(
        codes, lambda code: replace(replace(code, '\', '\\'), '|', '\|')), '|') AS itemset
    FROM held GROUP BY codes
)"""
FREQUENT_ITEMSETS_SQL = f"""{_WITH_FREQUENT_SETS}
SELECT itemset, len(codes)::INT AS set_size, baskets,
    baskets / (SELECT max(all_baskets) FROM products) AS support
FROM frequent_sets"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all itemsets that appear in at least ten baskets and have at least 0.2% support."""
    return itemsets.mine_frequent_itemsets(retail_lines(spark, data_dir)).listing()


ASSOCIATION_RULES_SQL = f"""{_WITH_FREQUENT_SETS}
SELECT rest.itemset AS antecedent, consequent, whole.baskets,
    whole.baskets / rest.baskets AS confidence,
    confidence / (products.baskets / all_baskets) AS lift
FROM (SELECT *, unnest(codes) AS consequent FROM frequent_sets) whole
JOIN frequent_sets rest ON rest.codes = list_filter(whole.codes, lambda code: code <> consequent)
JOIN products ON stockcode = consequent
WHERE 2 * whole.baskets >= rest.baskets"""


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-selling association rules with at least 50% confidence."""
    return itemsets.mine_frequent_itemsets(retail_lines(spark, data_dir)).rules()


PRODUCT_FAMILIES_SQL = f"""{_WITH_BASKETS}, strong AS (
    SELECT * FROM sized_pairs WHERE 10 * pair_baskets >= baskets + partner_baskets - pair_baskets
), reached AS (
    SELECT stockcode AS origin, stockcode FROM products
    UNION
    SELECT origin, partner FROM reached JOIN strong USING (stockcode)
)
SELECT origin AS stockcode, min(reached.stockcode) AS family_id, count(*) AS family_size,
    (SELECT count(*) FROM strong WHERE strong.stockcode = origin) AS links
FROM reached GROUP BY origin"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families using connected components over strong co-purchase edges."""
    return product_network.product_families(retail_lines(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return product_network.product_centrality(retail_lines(spark, data_dir))


REPEAT_BASKET_PAIRS_SQL = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY customerid, invoiceno) AS size
    FROM (
        SELECT DISTINCT customerid, invoiceno, stockcode FROM retail_lines
        WHERE stockcode IS NOT NULL AND quantity > 0
    ) QUALIFY size >= 5
)
SELECT customerid, a.invoiceno AS invoice_a, b.invoiceno AS invoice_b, count(*) AS shared_products,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM items a JOIN items b USING (customerid, stockcode) WHERE a.invoiceno < b.invoiceno
GROUP BY customerid, invoice_a, invoice_b, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""


def repeat_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's invoice pairs with near-duplicate baskets, such as recurring orders."""
    return similar_baskets.find_similar_baskets(retail_lines(spark, data_dir))
