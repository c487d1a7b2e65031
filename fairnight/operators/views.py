"""Dashboard views of search results. The input results should be stored or checkpointed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, count, desc, expr, lit, xxhash64

from fairnight.execution import inherit_row_bound
from fairnight.operators.distributions import box_stats
from fairnight.operators.model_table import BOROUGH
from fairnight.operators.quantiles import median, quantile_of, summarize
from fairnight.operators.ranking import rank_rows, top_rows
from fairnight.operators.recommendations import recommendation_order
from fairnight.operators.search import MAX_TOP_N, MIN_TOP_N, Search
from fairnight.sources.columns import conform_to_schema, get_existing_columns

# Maximum number of points to render in the browser.
CHART_POINTS = 3000
# The red channel of a map marker.
CANDIDATE_COLOR = 255
OTHER_COLOR = 90
# Cap price axes at these quantiles so that expensive outliers do not flatten a chart.
BOX_AXIS_QUANTILE = 0.95
SCATTER_AXIS_QUANTILE = 0.98

# Columns shown in the recommendations table.
RECOMMENDATION_COLUMNS = (
    "id",
    "display_name",
    BOROUGH,
    "neighbourhood_cleansed",
    "room_type",
    "effective_price",
    "predicted_price",
    "price_gap",
    "discount_pct",
    "review_scores_rating",
    "number_of_reviews",
    "reviews_in_window",
    "distance_to_nearest_subway_km",
    "crime_intensity_log_1000m",
    "undervaluation_ratio",
    "recommendation_score",
    "undervalued_candidate",
    "undervalued_cluster",
)
MAP_COLUMNS = (
    "id",
    "latitude",
    "longitude",
    "display_name",
    "effective_price",
    "discount_pct",
    "recommendation_score",
)
SCATTER_COLUMNS = (
    "id",
    BOROUGH,
    "room_type",
    "effective_price",
    "predicted_price",
    "discount_pct",
    "distance_to_nearest_subway_km",
    "undervalued_candidate",
)
HEADLINE_MEDIANS = {
    "median_observed_price": "effective_price",
    "median_predicted_price": "predicted_price",
    "median_discount": "discount_pct",
}
MODEL_ERROR_COLUMNS = {
    "model": "string",
    "mae": "double",
    "rmse": "double",
    "r2": "double",
}


def model_errors(comparison: DataFrame) -> DataFrame:
    """Rank the models in a stored comparison by RMSE. Missing metrics are null."""
    ranked = rank_rows(
        conform_to_schema(comparison, MODEL_ERROR_COLUMNS),
        [asc_nulls_last("rmse"), "model"],
    )
    return ranked.select("rank", *MODEL_ERROR_COLUMNS)


def overview(
    results: DataFrame, keys: Sequence[str] = (), max_group_rows: int | None = None
) -> DataFrame:
    """Return the headline metrics: listing and flagged deal counts, median prices and median discount."""
    key_types = {key: dict(results.dtypes)[key] for key in keys}
    schema = {
        **key_types,
        "undervalued_candidate": "int",
        **dict.fromkeys(HEADLINE_MEDIANS.values(), "double"),
    }
    measures = {
        "listings_shown": count("*"),
        "flagged_deals": expr("count_if(undervalued_candidate = 1)"),
        **{name: median(column) for name, column in HEADLINE_MEDIANS.items()},
    }
    return summarize(
        inherit_row_bound(results, conform_to_schema(results, schema)),
        keys,
        measures,
        max_group_rows,
    )


def top_recommendations(results: DataFrame, top_n: int = Search.top_n) -> DataFrame:
    """Return the top-ranked recommendations, clamping ``top_n`` to the allowed range."""
    selected = results.selectExpr(
        *get_existing_columns(results, RECOMMENDATION_COLUMNS)
    )
    return top_rows(
        selected, recommendation_order(), min(max(top_n, MIN_TOP_N), MAX_TOP_N)
    )


def map_points(results: DataFrame, limit: int = CHART_POINTS) -> DataFrame:
    """Return the top-scoring results with a marker colour and their mean coordinates for centring the map."""
    is_candidate = (
        "undervalued_candidate = 1"
        if "undervalued_candidate" in results.columns
        else "false"
    )
    markers = results.dropna(subset=["latitude", "longitude"]).selectExpr(
        *get_existing_columns(results, MAP_COLUMNS),
        f"if({is_candidate}, {CANDIDATE_COLOR}, {OTHER_COLOR}) AS candidate_color",
    )
    top_markers = markers.orderBy(desc("recommendation_score"), "id").limit(limit)
    return top_markers.selectExpr(
        "*",
        *(
            f"avg({axis}) OVER () AS centre_{axis}"
            for axis in ("latitude", "longitude")
        ),
    )


def borough_discount(results: DataFrame) -> DataFrame:
    """Rank boroughs by the median discount of their results."""
    measures = {
        "median_discount": median("discount_pct"),
        "median_price": median("effective_price"),
        "listings": count("*"),
    }
    boroughs = summarize(
        inherit_row_bound(results, results.dropna(subset=BOROUGH)), [BOROUGH], measures
    )
    return rank_rows(boroughs, [desc("median_discount"), BOROUGH])


def room_type_price_boxes(results: DataFrame) -> DataFrame:
    """Return price box plot statistics per room type, with a shared axis limit that does not filter any rows."""
    axis_max = lit(quantile_of(results, "effective_price", BOX_AXIS_QUANTILE)).cast(
        "double"
    )
    return box_stats(results, ["room_type"], "effective_price").withColumn(
        "axis_max", axis_max
    )


def chart_sample(
    results: DataFrame, size: int = CHART_POINTS, seed: int = 42
) -> DataFrame:
    """Uniformly sample exactly ``size`` rows (all if fewer), with one axis limit for observed and predicted prices.

    Selects the rows with the lowest seeded hash of their id, so the sample does not depend on partitioning.
    """
    selected = results.selectExpr(*get_existing_columns(results, SCATTER_COLUMNS))
    sampled = selected.orderBy(xxhash64(lit(seed), "id"), "id").limit(size)
    exploded = sampled.selectExpr(
        "*",
        "posexplode(array(effective_price, predicted_price)) AS (side, pooled_price)",
    )
    with_axis_max = exploded.selectExpr(
        "*", f"percentile(pooled_price, {SCATTER_AXIS_QUANTILE}D) OVER () AS axis_max"
    )
    return with_axis_max.filter("side = 0").drop("side", "pooled_price")
