"""Boundary-case tests for reports, using small inputs and hand-computed expected results."""

from datetime import date

import pytest

from tests import builders
from tests.builders import make_archive_row, line, make_message_rows, make_payload
from tests.support import make_timestamp, collect_sorted_rows
from tillflow.plans.catalog import PLANS

JAN_1, JAN_2, JAN_8, FEB_1 = (
    date(2024, *day) for day in ((1, 1), (1, 2), (1, 8), (2, 1))
)
MIDNIGHT = "2024-01-02 00:00:00"
JUST_BEFORE = "23:59:59.999999"


@pytest.fixture
def report(spark, tmp_path):
    """Return a plan runner over ledger, archive and topic rows. The archive unit price is 2.5."""

    def run_plan(plan_name, ledger=(), archive=(), topic=(), where="true"):
        data_dir = builders.write_tables(
            tmp_path,
            retail_lines=ledger,
            invoice_archive=archive,
            invoice_messages=topic,
        )
        return collect_sorted_rows(PLANS[plan_name].run(spark, data_dir).filter(where))

    return run_plan


def make_messages_with_arrivals(*records):
    """Build topic message rows from `(arrival, payload)` pairs."""
    rows = make_message_rows(*(payload for _, payload in records))
    return [
        {**row, "broker_time": make_timestamp(arrival)}
        for row, (arrival, _) in zip(rows, records)
    ]


def test_peak_order_window_is_under_sixty_seconds_and_spans_midnight(report):
    times = [
        "23:59:00",
        "23:59:00.000001",
        "23:59:30",
        MIDNIGHT,
        MIDNIGHT,
        "2024-01-02 00:01:00",
    ]
    assert report(
        "peak_orders_per_minute",
        archive=[make_archive_row(time=time) for time in times],
    ) == [
        ("FR", JAN_1, 3, make_timestamp("23:59:30"), 3),
        ("FR", JAN_2, 4, make_timestamp(MIDNIGHT), 2),
    ]


def test_spike_requires_over_three_deviations_and_at_least_three_orders(report):
    counts_by_country = {
        "three spreads": [1, 3] * 7 + [5],
        "more": [1, 3] * 7 + [6],
        "two orders": [2] * 14 + [0],
        "three orders": [3] * 14 + [0],
    }
    archive = [
        make_archive_row(time=f"2024-01-{day:02} 10:30:00", country=country)
        for country, daily_counts in counts_by_country.items()
        for day, count in enumerate(daily_counts, 1)
        for _ in range(count)
    ]
    assert report("order_spike_hours", archive=archive) == [
        ("more", make_timestamp("2024-01-15 10:00"), 6, 2, 1, "spike"),
        ("three orders", make_timestamp("2024-01-15 10:00"), 0, 3, 0, "drop"),
    ]


AROUND_MIDNIGHT = [
    make_archive_row(time="23:50:00", quantity=4),
    make_archive_row(time=JUST_BEFORE, kind="RETURN"),
    make_archive_row(time=MIDNIGHT, kind="order"),
]


def test_day_to_date_kpis_reset_at_midnight(report):
    assert report("country_day_to_date", archive=AROUND_MIDNIGHT) == [
        (make_timestamp("23:50"), "FR", 1, 10, 0),
        (make_timestamp("23:59"), "FR", 1, 7.5, 0.5),
        (make_timestamp(MIDNIGHT), "FR", 0, -2.5, None),
    ]


def test_trailing_ten_minute_window_spans_midnight(report):
    where = "window_start BETWEEN '2024-01-01 23:58' AND '2024-01-02 00:00'"
    assert report("time_kpi_gap_filled", archive=AROUND_MIDNIGHT, where=where) == [
        (make_timestamp("23:58"), 0, 0, 1, 10, 0),
        (make_timestamp("23:59"), 0, -2.5, 1, 7.5, 0.5),
        (make_timestamp(MIDNIGHT), 0, -2.5, 0, -5, 1),
    ]


def test_rollup_ratios_are_computed_from_invoices(report):
    where = "scope = 'global' AND time_level <> 'hour'"
    assert report("kpi_rollup", archive=AROUND_MIDNIGHT, where=where) == [
        ("all", None, "global", None, 1, 5, 2.5, 0.5),
        ("day", make_timestamp("00:00"), "global", None, 1, 7.5, 3.75, 0.5),
        ("day", make_timestamp(MIDNIGHT), "global", None, 0, -2.5, None, None),
    ]


def test_week_over_week_normalizes_country_and_divides_by_absolute_baseline(report):
    archive = [
        make_archive_row(country=" fR", kind="RETURN"),
        make_archive_row(time=MIDNIGHT, country=" "),
        make_archive_row(time="2024-01-08", quantity=3),
        make_archive_row(time="2024-01-08", country=None),
    ]
    assert report(
        "kpi_week_over_week", archive=archive, where="sale_date = '2024-01-08'"
    ) == [
        (JAN_8, None, 1, 2.5, None, None, None),
        (JAN_8, "fr", 1, 7.5, 0, -2.5, 4),
    ]


def test_tied_countries_share_rank_and_previous_rank_is_null_after_empty_hour(report):
    sales = [
        ("10", "A", 2),
        ("10", "B", 1),
        ("10", "B", 1),
        ("10", "C", 1),
        ("11", "C", 1),
    ]
    archive = [
        make_archive_row(time=f"{hour}:00:00", country=c, quantity=q)
        for hour, c, q in sales
    ]
    archive.append(make_archive_row(time="12:00", country="A"))
    assert report("country_hourly_ranking", archive=archive) == [
        (make_timestamp("10:00"), "A", 5, 0.25, 1, None),
        (make_timestamp("10:00"), "B", 5, 0.5, 1, None),
        (make_timestamp("10:00"), "C", 2.5, 0.25, 3, None),
        (make_timestamp("11:00"), "C", 2.5, 1, 1, 3),
        (make_timestamp("12:00"), "A", 2.5, 1, 1, None),
    ]


def test_return_wave_requires_50_percent_returns_and_ends_at_empty_minute(report):
    codes_by_minute = {0: "R", 1: "RO", 2: "ROO", 3: "R", 5: "R", 6: "R"}
    invoice_types = {"R": "RETURN", "O": "ORDER"}
    payloads = [
        make_payload(f"10:0{minute}", invoice_types[code])
        for minute in codes_by_minute
        for code in codes_by_minute[minute]
    ]
    assert report("return_wave_episodes", topic=make_message_rows(*payloads)) == [
        (make_timestamp("10:00"), make_timestamp("10:02"), 1, 2, -2.5),
        (make_timestamp("10:05"), make_timestamp("10:07"), 0, 2, -5),
    ]


def test_percentiles_use_nearest_rank_method(report):
    archive = [make_archive_row(quantity=quantity) for quantity in range(1, 11)]
    assert report("order_value_percentiles", archive=archive) == [
        ("FR", 10, 13.75, 12.5, 22.5, 25, 25)
    ]


def test_abc_classes_change_at_exactly_80_and_95_percent(report):
    prices = {"A": "50", "B": "30", "C": "15", "E": "2.5", "D": "2.5", "F": "0"}
    assert report(
        "product_abc_classes", [line(code=c, price=p) for c, p in prices.items()]
    ) == [
        ("A", 50, 1, 0.5, "A"),
        ("B", 30, 2, 0.8, "A"),
        ("C", 15, 3, 0.95, "B"),
        ("D", 2.5, 4, 0.975, "C"),
        ("E", 2.5, 5, 1, "C"),
    ]


def test_product_catalog_breaks_ties_by_lowest_value(report):
    ledger = [
        line(code=" a", description="tea\t mug", price="3"),
        line(description="CUP", price="2", time=None),
        line(description=" ", price="0", time="11:00:00"),
        line(code=" "),
    ]
    assert report("product_catalog", ledger) == [
        ("A", 3, "CUP", 2, 2, make_timestamp("10:00"), make_timestamp("11:00"))
    ]


def test_reverting_to_earlier_price_starts_new_period(report):
    sales = [(JAN_1, "2"), (JAN_2, "1"), (JAN_2, "2"), (JAN_8, "3"), (FEB_1, "2")]
    assert report(
        "product_price_history", [line(time=str(d), price=p) for d, p in sales]
    ) == [
        ("A", JAN_1, JAN_8, 2, 2),
        ("A", JAN_8, FEB_1, 3, 1),
        ("A", FEB_1, None, 2, 1),
    ]


def test_top_products_break_tenth_place_tie_by_stock_code(report):
    ledger = [line(code=code) for code in "aJIHGFEDCBA"]
    top_products = report(
        "top_products_by_country_month", ledger, where="sales_rank >= 10"
    )
    assert top_products == [(JAN_1, "FR", 10, "J", 2.5, 1)]


def test_mixed_sign_invoice_counts_as_both_sale_and_return(report):
    ledger = [
        line("1"),
        line("1", quantity=-3),
        line("2", quantity=0),
        line("3"),
        line(None),
    ]
    assert report("product_return_rates", ledger) == [("A", 3, 1, 0.25, 2, 3, 7.5, 1.5)]


def test_price_at_exactly_five_times_median_is_not_an_outlier(report):
    ledger = [
        line(price=price) for price in ("1.9999", "2", "9", "11", "50", "50.0001")
    ]
    outliers = report("price_outlier_lines", ledger)
    assert [row[4:] for row in outliers] == [(1.9999, 10), (50.0001, 10)]


def test_elasticity_requires_twenty_observations(report):
    ledger = [
        line(code=c, quantity=q, price=p)
        for c in "AB"
        for q, p in [(4, "1"), (1, "2")] * 10
    ]
    assert report("price_elasticity", ledger[:-1]) == [("A", 20, -2, 1.386294, 1)]


def test_customers_with_equal_values_get_equal_rfm_scores(report):
    ledger = [
        line(str(n), customer=n, quantity=q) for n, q in enumerate([1, 1, 2, 2, 2])
    ]
    ledger += [line("9", customer=4, time=MIDNIGHT), line("8", customer=3, quantity=-2)]
    assert report("customer_rfm", ledger) == [
        (0, 1, 1, 2.5, 1, 1, 2),
        (1, 1, 1, 2.5, 1, 1, 2),
        (2, 1, 1, 5, 1, 1, 4),
        (3, 1, 1, 0, 1, 1, 1),
        (4, 0, 2, 7.5, 5, 5, 5),
    ]


def test_cohorts_count_calendar_months_and_ignore_returns(report):
    ledger = [line(customer=n, time="2024-01-31 23:59:59") for n in (1, 2)]
    ledger += [
        line(time=str(FEB_1), price=None),
        line(customer=2, quantity=-1, time=str(FEB_1)),
    ]
    assert report("customer_cohort_retention", ledger) == [
        (JAN_1, 0, 2, 2, 1, 5),
        (JAN_1, 1, 1, 2, 0.5, 0),
    ]


BARELY_LATE_MESSAGES = make_messages_with_arrivals(
    ("10:09:59.999999", make_payload("10:05:00")),
    ("10:09:59.999999", make_payload("09:00:00")),
    ("10:10:00", make_payload("10:03:59.999999")),
    ("10:10:00", make_payload("10:04:00")),
)


def test_invoice_is_late_if_its_window_ends_at_watermark(report):
    late_invoices = report("late_invoice_report", topic=BARELY_LATE_MESSAGES)
    assert late_invoices == [
        (0, 2, "FR", make_timestamp("10:03:59.999999"), make_timestamp("10:04"), 2.5)
    ]


def test_simultaneous_arrivals_share_the_same_watermark(report):
    losses = report(
        "watermark_delay_loss", topic=BARELY_LATE_MESSAGES, where="delay_minutes <= 2"
    )
    assert losses == [(0, 2, 5, 0.5), (1, 1, 2.5, 0.25), (2, 0, 0, 0)]


def test_duplicates_are_byte_identical_and_identified_by_first_arrival(report):
    duplicates = [(time, make_payload()) for time in ("12:00", "11:00", "11:00")]
    messages = make_messages_with_arrivals(*duplicates, ("10:00", f"{make_payload()} "))
    assert report("resent_message_audit", topic=messages) == [
        (0, 1, 3, make_timestamp("11:00"), make_timestamp("12:00"), 5)
    ]


def test_detects_single_and_very_large_offset_gaps(report):
    topic = [
        make_message_rows(None, first_offset=n)[0]
        for n in (5, 6, 8, 2**17, 2**17 + 1, 2**40)
    ]
    gaps = [row[1:3] for row in report("topic_offset_gaps", topic=topic)]
    assert gaps == [(7, 7), (9, 2**17 - 1), (2**17 + 2, 2**40 - 1)]


def test_reconciliation_assigns_every_status(report):
    ledger = [line("1"), line("3"), line("4", price="2.5001"), line("C5", quantity=-1)]
    topic = make_message_rows(
        *(make_payload(number=number) for number in (2, 3, "3", 4, "C5", None))
    )
    assert report("reconcile_lines_with_topic", ledger, topic=topic) == [
        ("1", 1, 0, 2.5, None, "ledger_only"),
        ("2", 0, 1, None, 2.5, "topic_only"),
        ("3", 1, 2, 2.5, 5, "sent_repeatedly"),
        ("4", 1, 1, 2.5001, 2.5, "amount_differs"),
        ("C5", 1, 1, 2.5, 2.5, "matched"),
    ]


DIRTY_LEDGER = [
    *[line("1")] * 2,
    line("2", quantity=-2),
    line("3"),
    line("3", quantity=0, country=None, description=" "),
    line(None, price="0", quantity=None, time=None),
]


def test_distortion_audit_detects_sign_flips_and_conflicting_headers(report):
    assert report("feeder_distortion_audit", DIRTY_LEDGER) == [
        ("2", 0, 1, -5, 5, 10),
        ("3", 2, 0, 2.5, 5, 2.5),
    ]


def test_counts_each_ledger_data_quality_issue(report):
    assert report("retail_lines_quality", DIRTY_LEDGER) == [
        (None, 1, 0, 1, 1, 0, 0, 1, 0),
        (JAN_1, 5, 1, 1, 0, 1, 1, 0, 2),
    ]
