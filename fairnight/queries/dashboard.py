"""Listing recommendation queries: the default search, its views, and batch evaluation of saved searches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fairnight.models.cross_validation import CrossValidation
from fairnight.operators import clusters, recommendations, saved_searches, views
from fairnight.operators.model_table import BOROUGH
from fairnight.operators.search import search_listings
from fairnight.plans.dashboard import write_dashboard, write_model_errors
from fairnight.plans.pricing import compare_models
from fairnight.queries import tables
from fairnight.sources.inputs import Inputs
from fairnight.sources.workspace import SCORED_TABLE, Workspace


def _run_default_search(
    spark: SparkSession, folder: str, columns: Sequence[str] = ()
) -> DataFrame:
    return search_listings(tables.ranked_table(spark, folder, columns))


def _load_listings_and_searches(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    searches = Inputs(spark, folder)["saved_searches"]
    return tables.ranked_table(spark, folder, columns), searches


def dashboard_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Write all dashboard views for the default search, and return its summary metrics."""
    workspace = Workspace.fresh(spark)
    columns = [
        "name",
        *recommendations.SCORE_SOURCES,
        *views.RECOMMENDATION_COLUMNS,
        *views.MAP_COLUMNS,
    ]
    workspace.table(SCORED_TABLE).replace(tables.scored_table(spark, folder, columns))
    return write_dashboard(workspace)


def dashboard_model_view(spark: SparkSession, folder: str) -> DataFrame:
    """Write the price model comparison, and return the dashboard view built from it."""
    workspace = Workspace.fresh(spark)
    compare_models(CrossValidation(tables.training_table(spark, folder)), workspace)
    return write_model_errors(workspace)


def recommendation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scored listing's discount, recommendation score, score inputs and display name."""
    return tables.ranked_table(spark, folder).select(
        "id",
        "discount_pct",
        "review_evidence_score_raw",
        "rating_score_raw",
        "transit_score_raw",
        "recommendation_score",
        "display_name",
    )


def default_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listings that match the default search filters."""
    return _run_default_search(spark, folder).select(
        "id",
        BOROUGH,
        "room_type",
        "effective_price",
        "predicted_price",
        "review_scores_rating",
        "number_of_reviews",
        "discount_pct",
        "recommendation_score",
        "price_cap",
    )


def top_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 recommendations for the default search."""
    return views.top_recommendations(
        _run_default_search(spark, folder, views.RECOMMENDATION_COLUMNS)
    )


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 3,000 default search results as map markers."""
    return views.map_points(_run_default_search(spark, folder, views.MAP_COLUMNS))


def borough_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Rank boroughs by the median discount of their default search results."""
    return views.borough_discount(_run_default_search(spark, folder))


def room_type_price_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Return box plot statistics of price by room type for the default search."""
    return views.room_type_price_boxes(_run_default_search(spark, folder))


def chart_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 3,000 default search results for scatter plots."""
    return views.chart_sample(_run_default_search(spark, folder))


def saved_search_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary metrics for each saved search."""
    return saved_searches.overview(
        *_load_listings_and_searches(spark, folder, [clusters.CLUSTER])
    )


def saved_search_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top recommendations for each saved search."""
    return saved_searches.recommendations(
        *_load_listings_and_searches(spark, folder, [clusters.CLUSTER])
    )


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the borough, room type and cluster facet values for each saved search."""
    return saved_searches.facet_values(
        *_load_listings_and_searches(spark, folder, [clusters.CLUSTER])
    )


def listing_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the details of the selected listing for each saved search."""
    return saved_searches.opened_listings(
        *_load_listings_and_searches(spark, folder, saved_searches.DETAIL_COLUMNS)
    )
