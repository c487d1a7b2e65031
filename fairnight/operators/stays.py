"""Availability, check-in dates and prices for stays of consecutive nights at each listing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fairnight.operators import cleaning
from fairnight.settings import StudyWindow
from fairnight.sources.columns import require_columns

# A weekend, a week and a month.
STAY_LENGTHS = (2, 7, 30)


def cheapest_stays(
    scored: DataFrame,
    calendar: DataFrame,
    lengths: Sequence[int] = STAY_LENGTHS,
    window: StudyWindow = StudyWindow(),
) -> DataFrame:
    """Return the number of bookable stays and the cheapest one, per scored listing and stay length (``nights``).

    A raw calendar row is bookable if it is available at a positive price and the length satisfies both its minimum
    and the listing's maximum; null limits are ignored. Each date uses its lowest bookable price. Stays may overlap.
    ``check_in`` and ``total_price`` come from the cheapest stay, compared to the cent with ties broken by earliest
    date. ``stay_ratio`` is the predicted price of the stay divided by that total, so a value above 1 means it is
    underpriced. All three are null if no stay is bookable.
    """
    if not lengths or min(lengths) < 1:
        raise ValueError("A stay lasts at least one night")
    require_columns(
        scored,
        "scored_table",
        ["id", "maximum_nights", "predicted_price", "undervalued_candidate"],
    )
    lengths = sorted(set(lengths))
    stays = _cheapest_consecutive_nights(
        _daily_offers(calendar, lengths, window), lengths
    )
    stack_args = (
        f"{nights}, if(maximum_nights < {nights}, NULL, stays_{nights})"
        for nights in lengths
    )
    unpivot_expr = f"stack({len(lengths)}, {', '.join(stack_args)}) AS (nights, stays)"
    return (
        scored.join(stays, "id", "left")
        .selectExpr("*", unpivot_expr)
        .selectExpr(
            "id",
            "nights",
            "undervalued_candidate",
            "coalesce(stays.count, 0) AS stay_count",
            "stays.best.date AS check_in",
            "stays.best.total AS total_price",
            "nights * predicted_price / stays.best.total AS stay_ratio",
        )
    )


def _daily_offers(
    calendar: DataFrame, lengths: Sequence[int], window: StudyWindow
) -> DataFrame:
    """Return the lowest prices per listing and date, so even hotels with a row per room have one row per day."""
    nights = cleaning.clean_calendar(calendar, window).withColumnRenamed(
        "listing_id", "id"
    )
    min_prices = (
        f"min(if(minimum_nights > {length}, NULL, calendar_price)) AS price_{length}"
        for length in lengths
    )
    available = nights.filter(
        "id IS NOT NULL AND is_available = 1 AND calendar_price > 0"
    )
    return available.groupBy("id", "date").agg(*map(expr, min_prices))


def _cheapest_consecutive_nights(
    daily_prices: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Count the stays and find the cheapest per listing and length. All lengths share one sort by date."""
    total_exprs, agg_exprs = [], []
    for length in lengths:
        price = f"price_{length}"
        total = f"total_{length}"
        over_clause = f"OVER (PARTITION BY id ORDER BY date RANGE BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)"
        total_exprs.append(
            f"if(count({price}) {over_clause} = {length}, sum({price}) {over_clause}, NULL) AS {total}"
        )
        cheapest = f"min(if({total} IS NULL, NULL, struct(round({total}, 2) AS rounded, date, {total} AS total)))"
        agg_exprs.append(
            expr(
                f"struct(count({total}) AS count, {cheapest} AS best) AS stays_{length}"
            )
        )
    return (
        daily_prices.selectExpr("id", "date", *total_exprs)
        .groupBy("id")
        .agg(*agg_exprs)
    )
