"""Approximate queries that trade bounded error for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fairnight.execution import checkpoint
from fairnight.models import scoring
from fairnight.models.cross_validation import ridge_out_of_fold
from fairnight.models.predictors import PREDICTION
from fairnight.operators import cleaning, estimates
from fairnight.operators.model_table import MODEL_COLUMNS, model_table
from fairnight.operators.profiling import DESCRIBED_FIELDS
from fairnight.queries import tables
from fairnight.sources.inputs import Inputs


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles and trimming thresholds for the main model table columns."""
    columns = [name for name in DESCRIBED_FIELDS if name in MODEL_COLUMNS]
    return estimates.feature_quantiles(
        model_table(Inputs(spark, folder), columns=columns)
    )


def approx_calendar_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate median nightly price per listing."""
    return estimates.calendar_medians(
        cleaning.clean_calendar(Inputs(spark, folder)["listing_calendar"])
    )


def approx_unique_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct reviewer counts per neighbourhood, per borough and overall."""
    inputs = Inputs(spark, folder)
    listings = cleaning.clean_listings(inputs["listings"])
    reviews = cleaning.clean_reviews(inputs["listing_reviews"])
    return estimates.unique_reviewers(listings, reviews)


def approx_incident_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count complaints within 0.5 and 1 km of each listing, with a radius tolerance of 50 m."""
    inputs = Inputs(spark, folder)
    listings = cleaning.listing_positions(inputs["listings"])
    return estimates.incident_counts(
        listings, cleaning.clean_incidents(inputs["incidents"])
    )


def approx_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Flag undervalued listings using an approximate residual threshold."""
    predictions = ridge_out_of_fold(
        tables.training_table(spark, folder, scoring.SCORING_INPUTS)
    )
    predictions = checkpoint(
        predictions.select("id", *scoring.SCORING_INPUTS, PREDICTION)
    )
    threshold = scoring.residual_threshold(predictions, exact=False)
    return scoring.score_listings(predictions, threshold).select(
        "id",
        "price_residual_log",
        "review_scores_rating",
        "has_enough_reviews",
        lit(threshold).cast("double").alias("threshold"),
        "undervalued_candidate",
    )
