"""Tests that recommendations match a pure-Python reference and that their plans limit shuffling."""

import random
import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from tests.builders import frame, line
from tests.support import sort_rows, collect_sorted_rows
from tillflow.models import recommendations
from tillflow.operators.baskets import Baskets
from tillflow.session import MAX_BROADCAST_BYTES, settings

FEBRUARY = date(2024, 2, 1)
NEIGHBOURS = 3


@pytest.fixture
def few_best_sellers(monkeypatch):
    monkeypatch.setattr(recommendations, "_BROADCAST_NEIGHBOURS", 20, raising=False)


def generate_orders() -> list[tuple[str, int, str]]:
    rng = random.Random(5)
    codes = [f"P{i}" for i in range(30)]
    return [
        (str(invoice), customer, code)
        for invoice, customer in enumerate([0] * 120 + rng.choices(range(1, 30), k=50))
        for code in rng.choices(codes, range(6, 36), k=rng.randint(1, 6))
    ]


def ledger(spark):
    rows = [
        line(invoice, code, customer=customer)
        for invoice, customer, code in generate_orders()
    ]
    return frame(spark, "retail_lines", rows)


def compute_expected_recommendations() -> list[tuple]:
    invoices_by_code = defaultdict(set)
    purchases_by_customer = defaultdict(Counter)
    for invoice, customer, code in generate_orders():
        invoices_by_code[code].add(invoice)
        purchases_by_customer[customer][code] += 1
    buyer_counts = Counter(
        code for purchases in purchases_by_customer.values() for code in purchases
    )

    def get_top_k(scores: dict, k: int) -> list[tuple]:
        return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]

    rows = []
    for customer, purchases in purchases_by_customer.items():
        candidate_scores = Counter()
        for code, count in get_top_k(buyer_counts, len(purchases) + 10):
            candidate_scores[code] += int(
                purchases.total() * (count / buyer_counts.total()) * 1e6
            )
        for code, purchase_count in purchases.items():
            cooccurrences = {
                other: len(invoices_by_code[code] & invoices_by_code[other])
                for other in invoices_by_code
            }
            neighbours = {
                other: n
                for other, n in cooccurrences.items()
                if n >= 3 and other != code
            }
            for other, count in get_top_k(neighbours, NEIGHBOURS):
                candidate_scores[other] += int(
                    purchase_count * (count / len(invoices_by_code[code])) * 1e6
                )
        top_candidates = get_top_k(
            {
                code: score
                for code, score in candidate_scores.items()
                if code not in purchases
            },
            10,
        )
        rows += [
            (customer, rank, code, score / 1e6)
            for rank, (code, score) in enumerate(top_candidates, 1)
        ]
    return sort_rows(rows)


def test_scores_match_reference_implementation(spark, any_limits, few_best_sellers):
    result_df = recommendations.recommend(
        ledger(spark), FEBRUARY, neighbours=NEIGHBOURS
    )
    assert collect_sorted_rows(result_df) == compute_expected_recommendations()


def test_candidate_scores_are_not_shuffled_when_catalog_exceeds_broadcast_limit(
    spark, capsys, few_best_sellers
):
    with settings(spark, {MAX_BROADCAST_BYTES.key: 2_000}):
        result_df = recommendations.recommend(
            ledger(spark), FEBRUARY, neighbours=NEIGHBOURS
        )
        result_df.explain()
        downstream_plan, generate_node, _ = capsys.readouterr().out.partition(
            "Generate inline"
        )
        assert generate_node and "Exchange" not in downstream_plan
        assert collect_sorted_rows(result_df) == compute_expected_recommendations()


def test_partition_count_scales_with_number_of_product_pairs(spark, capsys):
    lines_df = frame(
        spark, "retail_lines", [line("1", str(code)) for code in range(101)]
    )
    with settings(spark, {"spark.tillflow.maxUnfoldedRows": 10}):
        Baskets.of(lines_df).pairs(1).explain()
    assert re.search(
        r"hashpartitioning\(product#\w+, shard#\w+, 505\)", capsys.readouterr().out
    )
