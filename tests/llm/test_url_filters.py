"""Tests for URL classification, using synthetic URLs on reserved example domains."""

import random

import pytest

from tests.llm.support import add_conflicting_columns
from tests.support import connect_duckdb, sort_rows, collect_sorted_rows, get_sample_dir
from tillflow.llm import queries, url_filters

OUTCOMES = "url string, bad boolean"
PAGES = "page_id long, url string"


def collect_url_verdicts(spark, urls: list, reputation, rules=()) -> list:
    pages_df = add_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), PAGES)
    )
    return (
        url_filters.classify_urls(pages_df, reputation, rules)
        .orderBy("page_id")
        .collect()
    )


def test_parses_urls_and_applies_longest_matching_rule_without_labels(spark):
    long_path = "/es/" + "x" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://EXAMPLE.com", "example.com", "", None, "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "http://example.com/en/?to=a://b",
            "example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://example.com/en/?to=a://b",
            "example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "a://m.www.example.com/en/#",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "a://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("a://Ä.example.net:80/es/\n1", "Ä.example.net:80", "/es/\n1", None, "allow"),
        ("://net?/es/", "net", "", None, "allow"),
        (f"://net{long_path}", "net", long_path, "net/es/", "block"),
    ]
    reputation = url_filters.fit_reputation(spark.createDataFrame([], OUTCOMES))
    rows = collect_url_verdicts(
        spark, [case[0] for case in cases], reputation, queries.URL_RULES
    )
    assert [row[1:5] for row in rows] == [case[1:] for case in cases]
    assert collect_url_verdicts(spark, [], reputation) == []


def test_hosts_inherit_domain_prior_and_are_blocked_only_with_evidence(
    spark, any_limits
):
    def make_outcomes(host, n_bad, n_good):
        return [(f"http://{host}/", True)] * n_bad + [
            (f"http://{host}/", False)
        ] * n_good

    outcomes = [
        (None, True),
        ("http://a.spam.test/", None),
        *make_outcomes("once.fine0.test", 1, 0),
    ]
    for i in range(6):
        outcomes += make_outcomes(f"h{i}.spam.test", 18, 2) + make_outcomes(
            f"www.fine{i}.test", 2, 38
        )
    outcomes += make_outcomes("user@h0.spam.test.:8080", 9, 1)
    reputation = url_filters.fit_reputation(
        add_conflicting_columns(spark.createDataFrame(outcomes, OUTCOMES))
    )
    hosts = [
        "h0.spam.test",
        "new.spam.test",
        "once.fine0.test",
        "unknown.test",
        "unknown.invalid",
    ]
    rows = collect_url_verdicts(
        spark, [f"http://{host}/" for host in hosts], reputation
    )
    assert [row.verdict for row in rows] == [
        "block",
        "block",
        "allow",
        "allow",
        "allow",
    ]

    bad_rate = (130 + 1) / (371 + 2)
    for level, n_bad, n_total in (
        ("suffix", 130, 371),
        ("domain", 117, 130),
        ("site", 27, 30),
    ):
        weight = reputation.prior_weights[level]
        bad_rate = (n_bad + weight * bad_rate) / (n_total + weight)
    assert rows[0].bad_share == pytest.approx(bad_rate)
    assert rows[0].bad_share_bound == pytest.approx(
        bad_rate - 1.645 * (bad_rate * (1 - bad_rate) / (31 + weight)) ** 0.5
    )


def test_shrinkage_recovers_prior_and_outperforms_raw_rates(spark):
    rng = random.Random(1)
    true_rates = {
        f"http://h{n}.example.co.uk/": rng.betavariate(2, 6) for n in range(600)
    }
    samples = {
        url: [rng.random() < rate for _ in range(8)] for url, rate in true_rates.items()
    }
    outcomes = [(url, is_bad) for url, labels in samples.items() for is_bad in labels]
    reputation = url_filters.fit_reputation(spark.createDataFrame(outcomes, OUTCOMES))
    assert 6 < reputation.prior_weights["site"] < 11
    assert reputation.posteriors["domain"].frame.first().domain == "example.co.uk"
    rows = collect_url_verdicts(spark, list(true_rates), reputation)
    squared_error = sum(
        (row.bad_share - rate) ** 2 for row, rate in zip(rows, true_rates.values())
    )
    assert squared_error < 0.7 * sum(
        (sum(samples[url]) / 8 - rate) ** 2 for url, rate in true_rates.items()
    )


def test_query_rule_verdicts_match_sql_on_sample_pages(spark):
    data_dir = get_sample_dir("sf0.01")
    connection = connect_duckdb(data_dir)
    connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
    verdicts_df = queries.url_verdicts(spark, data_dir).selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert collect_sorted_rows(verdicts_df) == sort_rows(
        connection.sql(queries.URL_RULE_VERDICTS_SQL).fetchall()
    )
