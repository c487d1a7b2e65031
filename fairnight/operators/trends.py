"""Monthly price, availability and review trends by neighbourhood."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from fairnight.execution import checkpoint, run_concurrently
from fairnight.operators import cleaning
from fairnight.operators.model_table import with_defaults
from fairnight.operators.neighbourhoods import AREA_KEYS
from fairnight.operators.quantiles import median, summarize
from fairnight.settings import StudyWindow

_MONTH = "trunc(date(time), 'month') AS month"


def monthly_trends(
    listings: DataFrame,
    calendar: DataFrame,
    reviews: DataFrame,
    window: StudyWindow = StudyWindow(),
) -> DataFrame:
    """Return one row per neighbourhood in the raw listings and month in the window, including inactive months.

    Each listing counts once per month, regardless of its number of calendar rows. ``price_ratio`` compares the same
    listings month over month, so it is unaffected by cheap or expensive listings entering the market.
    """
    areas, monthly = run_concurrently(
        listings.sparkSession,
        [
            lambda: checkpoint(
                with_defaults(
                    cleaning.clean_listings(listings).select("id", *AREA_KEYS)
                )
            ),
            lambda: _aggregate_listing_months(calendar, window),
        ],
    )
    areas = areas.withColumnRenamed("id", "listing_id")
    keys = [*AREA_KEYS, "month"]
    measures = {
        "listing_count": count("*"),
        "available_rate": avg("available_rate"),
        "median_price": median("price"),
        "matched_listings": count("price_ratio"),
        "price_ratio": median("price_ratio"),
    }
    calendar_stats = summarize(
        checkpoint(monthly.join(areas, "listing_id").drop("listing_id")), keys, measures
    )
    listing_reviews = (
        cleaning.clean_reviews(reviews, window)
        .groupBy("listing_id", expr(_MONTH))
        .count()
    )
    review_counts = (
        listing_reviews.join(areas, "listing_id")
        .groupBy(*keys)
        .agg(F.sum("count").alias("review_count"))
    )

    months = f"explode(sequence(DATE '{window.start.replace(day=1)}', DATE '{window.end}', INTERVAL 1 MONTH)) AS month"
    month_spine = areas.select(*AREA_KEYS).distinct().selectExpr("*", months)
    joined = month_spine.join(calendar_stats, keys, "left").join(
        review_counts, keys, "left"
    )
    return joined.fillna(0, ["listing_count", "matched_listings", "review_count"])


def _aggregate_listing_months(calendar: DataFrame, window: StudyWindow) -> DataFrame:
    grouped = cleaning.calendar_in_window(calendar, window).groupBy(
        "listing_id", expr(_MONTH), "calendar_price"
    )
    raw_counts = grouped.agg(
        expr("count(*) AS nights"),
        expr("count_if(is_available = 1) AS available_nights"),
    )
    price_counts = checkpoint(
        cleaning.parse_key_and_price(raw_counts).filter("listing_id IS NOT NULL")
    )
    measures = {
        "price": median("calendar_price", "nights"),
        "available_rate": expr("sum(available_nights) / sum(nights)"),
    }
    monthly = summarize(price_counts, ["listing_id", "month"], measures)
    monthly = monthly.withColumn("price", expr("if(price > 0, price, NULL)"))
    lag_expr = "lag(struct(month, price)) OVER (PARTITION BY listing_id ORDER BY month) AS before"
    ratio_expr = "if(before.month = add_months(month, -1), price / before.price, NULL) AS price_ratio"
    return monthly.selectExpr("*", lag_expr).selectExpr("* EXCEPT (before)", ratio_expr)
