"""Queries that train the price models, score listings and cluster undervalued candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fairnight.execution import new_scratch_path
from fairnight.models import (
    cross_validation,
    evaluation,
    explanations,
    importance,
    predictors,
    scoring,
)
from fairnight.models.cross_validation import CrossValidation
from fairnight.models.predictors import HOLDOUT_FOLD, PREDICTION, TARGET
from fairnight.models.preprocessing import fit_preprocessors
from fairnight.operators import clusters, hotspots, stays
from fairnight.operators.model_table import BOROUGH, model_table
from fairnight.plans import clustering, pricing
from fairnight.plans.study import run_study
from fairnight.queries import tables
from fairnight.settings import Training
from fairnight.sources.inputs import Inputs
from fairnight.sources.workspace import SCORED_TABLE, Workspace


def run_all_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline with complaints from the feeds and return the main columns of the final table."""
    return run_study(spark, folder, new_scratch_path(spark, "study")).select(
        "id",
        "latitude",
        "longitude",
        "effective_price",
        "crime_count_1000m",
        "review_scores_rating",
        "has_enough_reviews",
        "consumer_value_class",
        "predicted_price",
        "price_residual_log",
        "undervalued_candidate",
        "undervalued_cluster",
    )


def select_predictors(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training table: the target and allowed predictors for each listing with a positive price."""
    columns = ["id", "effective_price", TARGET, *predictors.PREDICTORS]
    return predictors.select_predictors(
        model_table(Inputs(spark, folder), columns=columns)
    )


def assign_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a fold and holdout flag to each listing with a positive price."""
    listings = predictors.filter_priced_listings(
        model_table(Inputs(spark, folder), columns=["id", "effective_price"])
    )
    return predictors.with_folds(listings.select("id"))


def fit_preprocessing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the imputation values, scaling parameters and category counts fitted on the training set."""
    return fit_preprocessors(tables.training_table(spark, folder), [HOLDOUT_FOLD])[
        HOLDOUT_FOLD
    ].describe(spark)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Scale and one-hot encode every listing's features using the preprocessor fitted on the training set."""
    df = tables.training_table(spark, folder)
    features = fit_preprocessors(df, [HOLDOUT_FOLD])[HOLDOUT_FOLD].long_features(
        df, ["id", "is_holdout"]
    )
    return features.select("id", "feature", "is_holdout", "value")


def ridge_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coefficients of the ridge model fitted on the training set."""
    return cross_validation.fit_holdout_ridge(
        tables.training_table(spark, folder)
    ).coefficients(spark)


def random_forest_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return random forest predictions for the holdout set."""
    return CrossValidation(tables.training_table(spark, folder)).holdout(
        cross_validation.RANDOM_FOREST
    )


def full_forest_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the holdout set with 300 unlimited-depth trees on all features, to assess if the cost is justified."""
    cv = CrossValidation(
        tables.training_table(spark, folder), Training(full_forest=True)
    )
    return cv.holdout(cross_validation.RANDOM_FOREST)


def gradient_boosting_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return gradient boosting predictions for the holdout set."""
    return CrossValidation(tables.training_table(spark, folder)).holdout(
        cross_validation.GRADIENT_BOOSTING
    )


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the errors of the three price models on the same holdout set and identify the best model."""
    return pricing.compare_models(
        CrossValidation(tables.training_table(spark, folder)), Workspace.fresh(spark)
    )


def predictor_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute permutation importance: the increase in each model's holdout error when a predictor is permuted."""
    return importance.predictor_importance(tables.training_table(spark, folder))


def predict_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Score every listing using out-of-fold predictions from the best of the three price models."""
    result = pricing.predict_prices(tables.workspace_with_model_table(spark, folder))
    model_col = lit(result.model).alias("model")
    return result.table.select(
        "id", model_col, *scoring.SCORING_INPUTS, *scoring.SCORE_COLUMNS
    )


def ridge_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the out-of-fold ridge prediction of each listing's log price."""
    predictions = cross_validation.ridge_out_of_fold(
        tables.training_table(spark, folder)
    )
    return predictions.select("id", "fold", TARGET, PREDICTION)


def score_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price residuals from out-of-fold ridge predictions and flag undervalued, well-rated listings."""
    return tables.scored_table(spark, folder)


def explain_price_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each predictor group's contribution to each listing's out-of-fold ridge prediction."""
    return explanations.explain_estimates(
        tables.training_table(spark, folder, scoring.SCORING_INPUTS)
    )


def cheapest_bookable_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Find each listing's cheapest two-night, one-week and one-month stays and compare with the predicted price."""
    calendar = Inputs(spark, folder)["listing_calendar"]
    return stays.cheapest_stays(
        tables.scored_table(spark, folder, ["maximum_nights"]), calendar
    )


def deal_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rate of undervalued candidates near each listing and find statistically significant hotspots."""
    return hotspots.deal_hotspots(
        tables.scored_table(spark, folder, ["latitude", "longitude"])
    )


def prediction_errors_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute out-of-fold ridge errors overall and by fold, borough and room type."""
    return evaluation.errors_by_segment(
        cross_validation.ridge_out_of_fold(tables.training_table(spark, folder))
    )


def rule_and_model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between rule-based value classes and the model's undervalued candidates, by borough."""
    return evaluation.rule_and_model_agreement(
        tables.scored_table(spark, folder, [BOROUGH, "consumer_value_class"])
    )


def cluster_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return all scored listings, with geographic cluster assignments for undervalued candidates."""
    clustered_df = clustering.cluster_candidates(
        tables.workspace_with_scored_table(spark, folder, clustered=False)
    )
    return clustered_df.select(
        "id", "latitude", "longitude", "undervalued_candidate", clusters.CLUSTER
    )


def undervalued_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return undervalued candidates with their model table columns, price residuals and cluster."""
    workspace = tables.workspace_with_scored_table(spark, folder, clustered=True)
    return workspace.table(SCORED_TABLE).read().filter("undervalued_candidate = 1")


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each candidate cluster's size, median prices, proximity features and top neighbourhoods."""
    columns = [
        clusters.CLUSTER,
        "neighbourhood_cleansed",
        *clusters.CLUSTER_MEDIANS.values(),
    ]
    return clusters.cluster_summary(tables.scored_table(spark, folder, columns))


def top_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 largest clusters of undervalued candidates."""
    return clusters.top_clusters(cluster_summary(spark, folder))
