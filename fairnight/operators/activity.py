"""Per-listing aggregates of the nightly calendar and reviews.

Both use two-stage aggregation. The first stage builds a partial aggregate (tally) at a finer grain than the
listing, so that a skewed listing is combined map-side and spread over many tasks. Partial aggregates from
separate batches can be unioned, which is how the streaming jobs reuse this code.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fairnight.execution import checkpoint
from fairnight.functions.numeric import (
    weighted_count,
    weighted_mean,
    weighted_squared_deviation,
)
from fairnight.operators import cleaning
from fairnight.operators.quantiles import median, summarize
from fairnight.settings import StudyWindow

CALENDAR_COLUMNS = (
    "calendar_days",
    "calendar_avg_price",
    "calendar_median_price",
    "calendar_min_price",
    "calendar_max_price",
    "calendar_price_std",
    "calendar_available_days",
    "calendar_minimum_nights_median",
    "calendar_price_volatility",
    "calendar_unavailable_days",
    "calendar_available_rate",
    "calendar_weekend_avg_price",
    "calendar_weekday_avg_price",
    "weekend_price_premium",
)

# Lookback periods for recent review counts, in days before the end of the window.
RECENT_REVIEW_DAYS = {
    "reviews_last_90d": 90,
    "reviews_last_180d": 180,
    "reviews_last_365d": 365,
}
REVIEW_COUNTS = ("reviews_in_window", "unique_reviewers_in_window", *RECENT_REVIEW_DAYS)
REVIEW_COLUMNS = (
    "reviews_in_window",
    "first_review_in_window",
    "last_review_in_window",
    "unique_reviewers_in_window",
    *RECENT_REVIEW_DAYS,
    "days_since_last_review_in_window",
)


def tally_calendar(raw: DataFrame, window: StudyWindow = StudyWindow()) -> DataFrame:
    """Count the nights in the window per listing, price and minimum stay."""
    counts_df = (
        cleaning.calendar_in_window(raw, window)
        .groupBy("listing_id", "calendar_price", "minimum_nights")
        .agg(
            expr("count(*) AS nights"),
            expr("sum(is_weekend) AS weekend_nights"),
            expr("count_if(is_available = 1) AS available_nights"),
        )
    )
    return cleaning.parse_key_and_price(counts_df).filter("listing_id IS NOT NULL")


def combine_calendar_tallies(stacked: DataFrame) -> DataFrame:
    """Merge a union of partial calendar aggregates."""
    counts = (
        F.sum(name).alias(name)
        for name in ("nights", "weekend_nights", "available_nights")
    )
    return stacked.groupBy("listing_id", "calendar_price", "minimum_nights").agg(
        *counts
    )


def summarize_calendar(tally: DataFrame) -> DataFrame:
    """Compute per-listing price statistics, availability and weekend premium from a materialised partial aggregate."""
    price_col = "calendar_price"
    aggregations = {
        "calendar_days": F.sum("nights"),
        "calendar_avg_price": weighted_mean(price_col, "nights"),
        "calendar_median_price": median(price_col, "nights"),
        "calendar_min_price": F.min(price_col),
        "calendar_max_price": F.max(price_col),
        "calendar_available_days": F.sum("available_nights"),
        "calendar_minimum_nights_median": median("minimum_nights", "nights"),
        "calendar_weekend_avg_price": weighted_mean(price_col, "weekend_nights"),
        "calendar_weekday_avg_price": weighted_mean(
            price_col, "nights - weekend_nights"
        ),
        "prices": weighted_count(price_col, "nights"),
        "squared_deviation": weighted_squared_deviation(price_col, "nights"),
    }
    stats_df = summarize(tally, ["listing_id"], aggregations).selectExpr(
        "*",
        "if(prices > 1, sqrt(squared_deviation / (prices - 1)), NULL) AS calendar_price_std",
        "calendar_days - calendar_available_days AS calendar_unavailable_days",
        "calendar_available_days / calendar_days AS calendar_available_rate",
        "calendar_weekend_avg_price - calendar_weekday_avg_price AS surcharge",
    )
    return stats_df.selectExpr(
        "*",
        "if(calendar_avg_price > 0, calendar_price_std / calendar_avg_price, NULL) AS calendar_price_volatility",
        "if(calendar_weekday_avg_price > 0, surcharge / calendar_weekday_avg_price, NULL) AS weekend_price_premium",
    ).selectExpr("listing_id", *CALENDAR_COLUMNS)


def calendar_aggregate(
    raw: DataFrame, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Aggregate the raw calendar to one row per listing. Rows and dates are not deduplicated."""
    return summarize_calendar(checkpoint(tally_calendar(raw, window)))


def tally_reviews(raw: DataFrame, window: StudyWindow = StudyWindow()) -> DataFrame:
    """Compute review counts and first and last review times in the window per listing and reviewer."""
    recent_counts = (
        expr(
            f"count_if(time >= TIMESTAMP_NTZ '{window.end - timedelta(days=days)}') AS {name}"
        )
        for name, days in RECENT_REVIEW_DAYS.items()
    )
    return (
        cleaning.clean_reviews(raw, window)
        .groupBy("listing_id", "reviewer")
        .agg(
            expr("count(*) AS reviews"),
            expr("min(time) AS earliest"),
            expr("max(time) AS latest"),
            *recent_counts,
        )
        .filter("listing_id IS NOT NULL")
    )


def combine_review_tallies(stacked: DataFrame) -> DataFrame:
    """Merge a union of partial review aggregates."""
    counts = (F.sum(name).alias(name) for name in ("reviews", *RECENT_REVIEW_DAYS))
    time_bounds = F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    return stacked.groupBy("listing_id", "reviewer").agg(*counts, *time_bounds)


def summarize_reviews(
    tally: DataFrame, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Compute per-listing review counts, distinct reviewers and recency from a partial aggregate.

    Recency is measured from the end of the window.
    """
    return tally.groupBy("listing_id").agg(
        expr("sum(reviews) AS reviews_in_window"),
        expr("date(min(earliest)) AS first_review_in_window"),
        expr("date(max(latest)) AS last_review_in_window"),
        expr("count(DISTINCT reviewer) AS unique_reviewers_in_window"),
        *(expr(f"sum({name}) AS {name}") for name in RECENT_REVIEW_DAYS),
        expr(
            f"bigint(datediff(DATE '{window.end}', date(max(latest))) - int(max(latest) > date(max(latest)))) "
            "AS days_since_last_review_in_window"
        ),
    )


def review_aggregate(raw: DataFrame, window: StudyWindow = StudyWindow()) -> DataFrame:
    """Aggregate raw reviews to one row per listing reviewed in the window. Rows are not deduplicated."""
    return summarize_reviews(tally_reviews(raw, window), window)
