"""Tests for calendar and review aggregations."""

import statistics
from datetime import date

import pytest

from fairnight.operators import activity
from fairnight.sources import schemas
from tests.support import collect_by_key, raw_table, collect_tuples

THURSDAY, FRIDAY = "2025-04-03", "2025-04-04"


def summarize_calendar(spark, rows):
    columns = ("listing_id", "date", "price", "available", "minimum_nights")
    raw_df = raw_table(
        spark, schemas.CALENDAR, (dict(zip(columns, row)) for row in rows)
    )
    return collect_by_key(activity.calendar_aggregate(raw_df), "listing_id")


def test_calendar_edge_cases(spark):
    summary = summarize_calendar(
        spark,
        [
            ("1", THURSDAY, "$100", "t", 1),
            ("1.0", FRIDAY, "$150", "yes", 4),
            ("2", FRIDAY, "$80", None, None),
            ("3", FRIDAY, "closed", "t", 2),
            *[
                ("4", day, "$0.10", "f", 1)
                for day in (THURSDAY, THURSDAY, THURSDAY, FRIDAY)
            ],
            *[("5", day, "$0", "f", 1) for day in (THURSDAY, FRIDAY)],
            (None, FRIDAY, "$70", "t", 1),
        ],
    )
    assert summary.keys() == set("12345")
    std = statistics.stdev([100, 150])
    assert summary["1"][1:] == pytest.approx(
        (2, 125, 125, 100, 150, std, 1, 2.5, std / 125, 1, 0.5, 150, 100, 0.5)
    )
    assert summary["2"][1:] == (
        1,
        80,
        80,
        80,
        80,
        None,
        0,
        None,
        None,
        1,
        0,
        80,
        None,
        None,
    )
    assert summary["3"][1:] == (
        1,
        None,
        None,
        None,
        None,
        None,
        1,
        2,
        None,
        0,
        1,
        None,
        None,
        None,
    )
    assert (summary["4"].calendar_price_std, summary["4"].weekend_price_premium) == (
        0,
        0,
    )
    assert (
        summary["5"].calendar_price_volatility,
        summary["5"].weekend_price_premium,
    ) == (None, None)


def test_stddev_is_numerically_stable_for_large_prices(spark):
    prices = [1_000_000.00] * 300 + [1_000_000.01]
    summary = summarize_calendar(
        spark, [("1", FRIDAY, f"{price:.2f}") for price in prices]
    )
    assert summary["1"].calendar_price_std == pytest.approx(
        statistics.stdev(prices), rel=1e-4
    )


def test_medians_are_exact_for_skewed_listing(spark, as_if_huge):
    hot_key_values = [(100 + (7 * i % 150) / 100, i % 4) for i in range(400)]
    rows = [
        ("1", FRIDAY, f"${price}", "t", nights) for price, nights in hot_key_values
    ] + [("2", FRIDAY, "$9", "t", 3)]
    summary = summarize_calendar(spark, rows)
    assert summary["1"].calendar_days == 400
    assert summary["1"].calendar_median_price == statistics.median(
        price for price, _ in hot_key_values
    )
    assert summary["1"].calendar_minimum_nights_median == 1.5
    assert summary["2"].calendar_median_price == 9


@pytest.fixture
def reviews(spark):
    rows = [
        ("1", "2025-12-30 23:59:59", 10, "Ada"),
        ("1", "2025-12-31", 11, "Ada"),
        ("1.0", "2025-12-31", 11, "Ada"),
        ("2", "2026-03-29 00:00:01", None, "NA"),
        ("3", "2026-03-31 00:00:01", 12, "Bo"),
    ]
    columns = ("listing_id", "date", "reviewer_id", "reviewer_name")
    return raw_table(spark, schemas.REVIEWS, (dict(zip(columns, row)) for row in rows))


def test_review_recency_is_relative_to_window_end(reviews):
    assert collect_tuples(activity.review_aggregate(reviews)) == [
        ("1", 3, date(2025, 12, 30), date(2025, 12, 31), 2, 2, 3, 3, 90),
        ("2", 1, date(2026, 3, 29), date(2026, 3, 29), 0, 1, 1, 1, 1),
    ]


@pytest.mark.parametrize(
    ("dropped", "guests"), [(["reviewer_id"], 1), (["reviewer_id", "reviewer_name"], 0)]
)
def test_unique_reviewer_count_falls_back_to_name_without_id_column(
    reviews, dropped, guests
):
    summary_df = activity.review_aggregate(reviews.drop(*dropped))
    assert collect_tuples(summary_df, "listing_id", "unique_reviewers_in_window") == [
        ("1", guests),
        ("2", 0),
    ]
