"""Compare each listing with its peer group: listings with the same neighbourhood and room type."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr

from fairnight.functions.numeric import indicator
from fairnight.operators.joins import lookup_join
from fairnight.operators.quantiles import Quantile, median, summarize
from fairnight.operators.surroundings import CRIME_INTENSITY, SUBWAY_DISTANCE

PEER_KEYS = ("neighbourhood_cleansed", "room_type")
PEER_QUANTILES = {
    "group_price_q25": Quantile("effective_price", 0.25),
    "group_price_q75": Quantile("effective_price", 0.75),
    "group_rating_q75": Quantile("review_scores_rating", 0.75),
    "group_rating_median": median("review_scores_rating"),
    "group_value_median": median("review_scores_value"),
    "group_location_median": median("review_scores_location"),
    "group_subway_distance_median": median(SUBWAY_DISTANCE),
    "group_crime_intensity_median": median(CRIME_INTENSITY),
}
PEER_COLUMNS = ("comparison_group", *PEER_QUANTILES)
LABEL_COLUMNS = ("hidden_gem_label", "overpriced_trap_label", "consumer_value_class")

# Ratings are considered reliable once either the lifetime or the study-window review count reaches its minimum.
MIN_LIFETIME_REVIEWS = 5
MIN_WINDOW_REVIEWS = 2


def has_enough_reviews() -> Column:
    """Return a boolean column indicating whether a listing has enough reviews for reliable scores."""
    return expr(
        f"coalesce(number_of_reviews, 0) >= {MIN_LIFETIME_REVIEWS} "
        f"OR coalesce(reviews_in_window, 0) >= {MIN_WINDOW_REVIEWS}"
    )


def with_peer_quantiles(
    listings: DataFrame, names: Iterable[str] = PEER_QUANTILES
) -> DataFrame:
    """Add the peer group name and the requested group quantiles, skipping any whose source column is absent.

    The quantiles are aggregated and joined back; a window would put a whole neighbourhood into one task.
    """
    measures = {
        name: PEER_QUANTILES[name]
        for name in names
        if PEER_QUANTILES[name].column in listings.columns
    }
    with_group = listings.withColumn("comparison_group", concat_ws(" | ", *PEER_KEYS))
    return (
        lookup_join(with_group, summarize(listings, PEER_KEYS, measures), PEER_KEYS)
        if measures
        else with_group
    )


def with_value_labels(listings: DataFrame) -> DataFrame:
    """Add value labels to listings that already have peer quantiles and ``has_enough_reviews``.

    A hidden gem (class 1) is in the bottom price quartile and at least as good as its peers on every metric.
    An overpriced trap (class 2) is in the top price quartile and worse on at least one metric. Comparisons with
    null count towards neither label.
    """
    gem_conditions = [
        "review_scores_rating >= group_rating_q75",
        "review_scores_value >= group_value_median",
        "review_scores_location >= group_location_median",
        f"{SUBWAY_DISTANCE} <= group_subway_distance_median",
    ]
    trap_conditions = [
        "review_scores_rating < group_rating_median",
        "review_scores_value < group_value_median",
        f"{SUBWAY_DISTANCE} > group_subway_distance_median",
    ]
    if CRIME_INTENSITY in listings.columns:
        gem_conditions.append(f"{CRIME_INTENSITY} <= group_crime_intensity_median")
        trap_conditions.append(f"{CRIME_INTENSITY} > group_crime_intensity_median")
    value_class = expr(f"""CASE WHEN NOT has_enough_reviews THEN 0
                 WHEN effective_price <= group_price_q25 AND {' AND '.join(gem_conditions)} THEN 1
                 WHEN effective_price >= group_price_q75 AND ({' OR '.join(trap_conditions)}) THEN 2
                 ELSE 0 END""")
    return listings.withColumns(
        {
            "hidden_gem_label": indicator(value_class == 1),
            "overpriced_trap_label": indicator(value_class == 2),
            "consumer_value_class": value_class,
        }
    )
