"""Recommendation scores from 0 to 100, based on a listing's discount, quality and location."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, coalesce, col, desc, expr, lit

from fairnight.execution import inherit_row_bound
from fairnight.functions.numeric import min_max_scale
from fairnight.functions.parsing import parse_number
from fairnight.operators.quantiles import median, summarize

# Maximum score contribution of each feature. A negative weight favours low values.
SCORE_WEIGHTS = {
    "discount_pct": 45,
    "rating_score_raw": 25,
    "review_evidence_score_raw": 15,
    "transit_score_raw": -10,
    "crime_intensity_log_1000m": -5,
}
# Columns of the scored table used to compute the recommendation score.
SCORE_SOURCES = (
    "effective_price",
    "predicted_price",
    "review_scores_rating",
    "number_of_reviews",
    "reviews_in_window",
    "distance_to_nearest_subway_km",
    "crime_intensity_log_1000m",
)
DISPLAY_NAME_LENGTH = 80


def with_recommendation_scores(
    scored: DataFrame, weights: Mapping[str, float] = SCORE_WEIGHTS
) -> DataFrame:
    """Add the discount, score features, recommendation score and display name to a materialized scored table.

    Each feature is min-max scaled over the whole table, so a listing has the same score in every
    search. A null or missing feature contributes half of its maximum.
    """
    dtypes = dict(scored.dtypes)

    def to_numeric(name: str) -> Column:
        if name not in dtypes:
            return lit(None).cast("double")
        return parse_number(name) if dtypes[name] == "string" else col(name)

    features = scored.withColumns(
        {name: to_numeric(name) for name in SCORE_SOURCES}
    ).selectExpr(
        "*",
        "if(predicted_price > 0 AND effective_price IS NOT NULL, "
        "greatest(100 * (predicted_price - effective_price) / predicted_price, 0D), NULL) AS discount_pct",
        "log1p(coalesce(number_of_reviews, 0) + 2D * coalesce(reviews_in_window, 0)) AS review_evidence_score_raw",
        "double(review_scores_rating) AS rating_score_raw",
        "distance_to_nearest_subway_km AS transit_score_raw",
    )
    # Imputing missing ratings with the median does not change the min or max, so one pass computes all statistics.
    bounds = {name: expr(f"array(min({name}), max({name}))") for name in weights}
    measures = {**bounds, "typical_rating": median("review_scores_rating")}
    stats = summarize(inherit_row_bound(scored, features), [], measures).first()
    features = features.withColumn(
        "rating_score_raw", coalesce("rating_score_raw", lit(stats["typical_rating"]))
    )

    def score_feature(name: str, weight: float) -> Column:
        scaled = min_max_scale(col(name), *stats[name])
        return abs(weight) * (scaled if weight > 0 else 1 - scaled)

    score = sum(score_feature(name, weight) for name, weight in weights.items())
    ranked = features.withColumns(
        {"recommendation_score": score, "display_name": _display_name(scored)}
    )
    return inherit_row_bound(
        scored, ranked.drop(*(name for name in SCORE_SOURCES if name not in dtypes))
    )


def recommendation_order() -> list[Column]:
    """Return the sort order for recommendations: score, then discount, with id as the tiebreaker."""
    return [desc("recommendation_score"), desc("discount_pct"), asc("id")]


def _display_name(listings: DataFrame) -> Column:
    if "name" not in listings.columns:
        return expr("concat('Listing ', id)")
    return expr(f"coalesce(left(name, {DISPLAY_NAME_LENGTH}), 'Unnamed listing')")
