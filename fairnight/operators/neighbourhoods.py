"""Neighbourhood-level listing medians and rankings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from fairnight.execution import checkpoint, union_all
from fairnight.operators.quantiles import median, summarize
from fairnight.operators.ranking import top_rows
from fairnight.sources.columns import get_existing_columns, require_columns

# Neighbourhood names are not unique across boroughs, so the borough is part of the key.
AREA_KEYS = ("neighbourhood_cleansed", "neighbourhood_group_cleansed")
AREA_MEDIANS = {
    "median_effective_price": "effective_price",
    "median_rating": "review_scores_rating",
    "median_subway_distance": "distance_to_nearest_subway_km",
    "median_calendar_available_rate": "calendar_available_rate",
    "median_reviews_in_window": "reviews_in_window",
    "median_crime_intensity": "crime_intensity_log_1000m",
}
RANKINGS = {"price": "median_effective_price", "count": "listing_count"}


def neighbourhood_summary(table: DataFrame, min_listings: int = 30) -> DataFrame:
    """Compute the listing count and medians per neighbourhood, excluding those too small for reliable medians."""
    require_columns(table, "model_table", ["neighbourhood_cleansed", "effective_price"])
    medians = {
        name: median(column)
        for name, column in AREA_MEDIANS.items()
        if column in table.columns
    }
    summary = summarize(
        table,
        get_existing_columns(table, AREA_KEYS),
        {"listing_count": count("*"), **medians},
    )
    return summary.filter(col("listing_count") >= min_listings)


def top_neighbourhoods(summary: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top neighbourhoods by median price and by listing count, distinguished by the ``ranking`` column."""
    keys = get_existing_columns(summary, AREA_KEYS)
    areas = checkpoint(summary.select(*keys, "listing_count", "median_effective_price"))
    return union_all(
        top_rows(areas, [desc(column), *keys], limit).select(
            lit(ranking).alias("ranking"), "*"
        )
        for ranking, column in RANKINGS.items()
    )
