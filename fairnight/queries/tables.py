"""Intermediate tables shared by the queries, pruned to the required columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fairnight.execution import checkpoint
from fairnight.models import predictors, scoring
from fairnight.models.cross_validation import ridge_out_of_fold
from fairnight.operators import clusters, recommendations
from fairnight.operators.model_table import BOROUGH, MODEL_COLUMNS, model_table
from fairnight.plans.preparation import store_model_table
from fairnight.sources.inputs import Inputs
from fairnight.sources.workspace import MODEL_TABLE, SCORED_TABLE, Workspace

_TRAINING_COLUMNS = ("id", "effective_price", predictors.TARGET, *predictors.PREDICTORS)


def select_model_columns(
    spark: SparkSession, folder: str, columns: Sequence[str] = MODEL_COLUMNS
) -> DataFrame:
    """Select ``columns`` from the model table and checkpoint the result."""
    return checkpoint(model_table(Inputs(spark, folder), columns=columns))


def training_table(
    spark: SparkSession, folder: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint the priced listings with their target, predictors, fold and extra model table ``columns``."""
    model_df = model_table(
        Inputs(spark, folder), columns=[*_TRAINING_COLUMNS, *columns]
    )
    return checkpoint(
        predictors.with_folds(predictors.select_predictors(model_df, keep=columns))
    )


def scored_table(
    spark: SparkSession, folder: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Score the priced listings with out-of-fold ridge regression, which is deterministic, unlike a random forest.

    The result includes any requested ``columns`` available from the model table or the clustering step.
    """
    keep_cols = list(
        dict.fromkeys(
            [
                "id",
                *scoring.SCORING_INPUTS,
                *(name for name in columns if name in MODEL_COLUMNS),
            ]
        )
    )
    clustered = clusters.CLUSTER in columns
    if clustered:
        keep_cols = list(dict.fromkeys([*keep_cols, "latitude", "longitude"]))
    predictions_df = ridge_out_of_fold(training_table(spark, folder, keep_cols))
    predictions_df = checkpoint(
        predictions_df.selectExpr(*keep_cols, predictors.PREDICTION)
    )
    scored_df = scoring.score_listings(
        predictions_df, scoring.residual_threshold(predictions_df)
    )
    return checkpoint(clusters.with_clusters(scored_df)) if clustered else scored_df


def ranked_table(
    spark: SparkSession, folder: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``scored_table`` with recommendation scores and the columns used by search filters."""
    required_cols = [
        "name",
        BOROUGH,
        "room_type",
        *recommendations.SCORE_SOURCES,
        *columns,
    ]
    return recommendations.with_recommendation_scores(
        scored_table(spark, folder, required_cols)
    )


def workspace_with_model_table(spark: SparkSession, folder: str) -> Workspace:
    """Create a new workspace containing the full model table."""
    inputs = Inputs(spark, folder)
    workspace = Workspace.fresh(spark)
    store_model_table(model_table(inputs), inputs, workspace)
    return workspace


def workspace_with_scored_table(
    spark: SparkSession, folder: str, *, clustered: bool
) -> Workspace:
    """Create a new workspace containing the model table and the full table scored by out-of-fold ridge regression."""
    workspace = workspace_with_model_table(spark, folder)
    priced_df = predictors.filter_priced_listings(workspace.table(MODEL_TABLE).read())
    predictions_df = ridge_out_of_fold(predictors.with_folds(priced_df))
    keep_cols = ["id", "latitude", "longitude", *scoring.SCORING_INPUTS]
    predictions_df = checkpoint(
        predictions_df.select(*keep_cols, predictors.PREDICTION)
    )
    scored_df = scoring.score_listings(
        predictions_df, scoring.residual_threshold(predictions_df)
    )
    if clustered:
        scored_df = clusters.with_clusters(scored_df)
    added_cols = [name for name in scored_df.columns if name not in priced_df.columns]
    workspace.table(SCORED_TABLE).replace(
        priced_df.join(scored_df.select("id", *added_cols), "id")
    )
    return workspace
