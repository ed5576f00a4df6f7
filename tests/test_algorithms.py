"""Tests for distributed algorithms against single-node reference implementations."""

import random
from collections import Counter, defaultdict, deque
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, greatest, least

from tests.builders import generate_edge_case_lines, frame, line
from tests.support import sort_rows, collect_sorted_rows, get_sample_dir
from tillflow.operators import itemsets, ordered, product_network, returns
from tillflow.operators.baskets import Baskets
from tillflow.operators.similar_baskets import find_similar_baskets
from tillflow.operators.skew import Lookup, split_hot_groups
from tillflow.sources.tables import retail_lines


def test_sliced_scan_matches_window_functions(spark, tight_limits):
    rng = random.Random(1)
    keys = [rng.choice(["a", str(n), None]) for n in range(200)]
    rows = [(key, n, rng.choice([None, -3, 1, n])) for n, key in enumerate(keys)]
    df = spark.createDataFrame(rows, "key string, position int, value int")

    def run_scan(scan_fn, *slice_exprs):
        result = scan_fn(
            df,
            ["key"],
            ["position"],
            *slice_exprs,
            total=ordered.running_sum("value"),
            highest=ordered.running_max("value"),
            lowest=ordered.running_min("value"),
            earlier=ordered.preceding_max("value"),
            overall=ordered.group_sum("value"),
        )
        return collect_sorted_rows(result)

    expected = run_scan(ordered.scan_small_groups)
    assert run_scan(ordered.scan_in_slices, floor(col("position") / 7)) == expected
    assert run_scan(ordered.scan_large_groups) == expected
    assert run_scan(ordered.scan_mixed_groups) == expected


def test_null_key_is_detected_as_hot_key(spark, tight_limits):
    df = spark.createDataFrame([(None,)] * 7 + [("a",)] * 6, "key string")
    regular_df, hot_df = split_hot_groups(df, ["key"])
    assert (collect_sorted_rows(regular_df), collect_sorted_rows(hot_df)) == (
        [("a",)] * 6,
        [(None, 7)] * 7,
    )
    assert not Lookup.of(df).fits_broadcast


def test_return_allocation_matches_fifo_queue(spark, any_limits):
    lines = generate_edge_case_lines(random.Random(5))
    lines += [
        line(str(n), "Z", -1 if n % 5 else 3, f"2024-01-{n // 2 + 1:02}")
        for n in range(60)
    ]
    units_by_key = Counter()
    for row in lines:
        key = (
            row["customerid"],
            row["stockcode"],
            row["invoicedate"],
            row["invoiceno"],
        )
        if None not in key and row["quantity"]:
            units_by_key[(*key[:3], row["quantity"] < 0, key[3])] += abs(
                row["quantity"]
            )
    expected, queues = [], defaultdict(deque)
    for (customer, code, time, is_return, invoice), units in sorted(
        units_by_key.items()
    ):
        queue = queues[customer, code]
        if not is_return:
            queue.append((invoice, time, units))
        while is_return and units:
            *purchase, available = queue.popleft() if queue else (None, None, units)
            allocated = min(units, available)
            expected.append((customer, code, invoice, time, *purchase, allocated))
            units -= allocated
            if available > allocated:
                queue.appendleft((*purchase, available - allocated))
    allocation_df = returns.allocate_returns_fifo(frame(spark, "retail_lines", lines))
    assert collect_sorted_rows(allocation_df) == sort_rows(expected)


def create_basket_df(spark, baskets, customer=lambda _basket_id: 1):
    rows = [
        line(f"{basket_id:03}", code, customer=customer(basket_id))
        for basket_id, codes in enumerate(baskets)
        for code in codes
    ]
    edge_cases = [
        line(None),
        line("000", None),
        line("000", "returned", -1),
        line("000", "none", None),
    ]
    return frame(spark, "retail_lines", rows + rows[:9] + edge_cases)


def collect_pair_counts(lines_df, min_baskets=3):
    baskets = Baskets.of(lines_df)
    pair_cols = least("stockcode", "partner").alias("a"), greatest(
        "stockcode", "partner"
    )
    return collect_sorted_rows(
        baskets.named(baskets.pairs(min_baskets)).select(*pair_cols, "pair_baskets")
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_pair_counts_match_brute_force(spark, any_limits, min_baskets):
    rng = random.Random(2)
    baskets = [
        rng.sample("ABCDEFGHIJKLMNOPQRST", rng.choice([1, 3, 4, 12])) for _ in range(25)
    ]
    counts = Counter(
        pair for codes in baskets for pair in combinations(sorted(codes), 2)
    )
    expected = sort_rows((*pair, n) for pair, n in counts.items() if n >= min_baskets)
    assert (
        collect_pair_counts(create_basket_df(spark, baskets), min_baskets) == expected
    )


def test_frequent_itemsets_match_brute_force(spark, any_limits):
    rng = random.Random(3)
    baskets = [rng.sample("ABCDEFGH", rng.randint(1, 7)) for _ in range(120)]
    counts = Counter(
        "|".join(codes)
        for basket in baskets
        for size in range(1, 8)
        for codes in combinations(sorted(basket), size)
    )
    itemsets_df = itemsets.mine_frequent_itemsets(
        create_basket_df(spark, baskets)
    ).listing()
    assert dict(collect_sorted_rows(itemsets_df.select("itemset", "baskets"))) == {
        itemset: count for itemset, count in counts.items() if count >= 10
    }


def test_connected_components_on_path_and_star_graphs(spark):
    codes = [f"{i:03}" for i in range(300)]
    random.Random(4).shuffle(codes)
    paths = [codes[:150], codes[150:200]]
    star = codes[200:]
    edges = [pair for path in paths for pair in zip(path, path[1:])]
    edges += [(star[0], code) for code in star[1:]]
    roots_df = product_network.find_component_roots(
        spark.createDataFrame(edges, ["product", "other"])
    )
    assert dict(collect_sorted_rows(roots_df)) == {
        code: min(component)
        for component in (*paths, star)
        for code in component
        if code != min(component)
    }


def assert_matches_pagerank(scores, edges):
    codes = sorted({code for edge in edges for code in edge[:2]})
    index = {code: position for position, code in enumerate(codes)}
    weights = np.zeros((len(codes), len(codes)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] = weights[index[dst], index[src]] = weight
    coefficients = np.eye(len(codes)) - 0.85 * weights / weights.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(len(codes), 0.15 / len(codes)))
    assert [row[:2] for row in scores] == list(zip(codes, weights.sum(axis=0)))
    np.testing.assert_allclose([row[2] for row in scores], expected, rtol=1e-3)


def test_centrality_matches_pagerank_on_slow_mixing_graphs(spark):
    edges = [(f"p{n:02}", f"p{n + 1:02}", 3 + n % 4 * 5) for n in range(20)]
    edges += [("hub", f"s{n}", 3) for n in range(9)] + [("x", "y", 200)]
    baskets = [edge[:2] for edge in edges for _ in range(edge[2])] + [("x", "rare")] * 2
    scores_df = product_network.product_centrality(create_basket_df(spark, baskets))
    assert_matches_pagerank(collect_sorted_rows(scores_df), edges)


def test_centrality_matches_pagerank_on_sample_ledger(spark, any_limits):
    lines_df = retail_lines(spark, get_sample_dir("sf0.001"))
    assert_matches_pagerank(
        collect_sorted_rows(product_network.product_centrality(lines_df)),
        collect_pair_counts(lines_df),
    )


def test_similar_baskets_match_brute_force_across_sizes(spark, any_limits):
    rng = random.Random(6)
    baskets = [set(rng.sample("ABCDEFGHIJ", rng.randint(4, 10))) for _ in range(150)]
    for size in (15, 18, 25, 30, 45, 52, 150, 170):
        codes = [f"{size}-{i}" for i in range(size)]
        baskets += [
            set(rng.sample(codes, rng.randint(size * 3 // 4, size))) for _ in range(20)
        ]
        baskets += [set(codes)] * 2 + [set(codes[size // 5 :])] * 2
    expected = [
        (id_a % 2, f"{id_a:03}", f"{id_b:03}", len(a & b), len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(enumerate(baskets), 2)
        if id_a % 2 == id_b % 2
        and min(len(a), len(b)) >= 5
        and 5 * len(a & b) >= 4 * len(a | b)
    ]
    similar_df = find_similar_baskets(
        create_basket_df(spark, baskets, customer=lambda basket_id: basket_id % 2)
    )
    assert collect_sorted_rows(similar_df) == sort_rows(expected)
