"""Flag underpriced, well-rated listings based on predicted prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from fairnight.execution import inherit_row_bound
from fairnight.functions.numeric import indicator
from fairnight.models.predictors import PREDICTION, TARGET
from fairnight.operators.estimates import estimated_quantile
from fairnight.operators.quantiles import quantile_of
from fairnight.settings import CandidateRule

# The model table columns that scoring reads, and the columns that it adds.
SCORING_INPUTS = (
    "effective_price",
    TARGET,
    "review_scores_rating",
    "has_enough_reviews",
)
SCORE_COLUMNS = (
    PREDICTION,
    "predicted_price",
    "price_residual_log",
    "price_gap",
    "undervaluation_ratio",
    "undervalued_candidate",
)


def with_price_gaps(predictions: DataFrame) -> DataFrame:
    """Add columns comparing predicted and effective price. A positive residual or gap means underpriced."""
    return predictions.selectExpr(
        "*",
        f"expm1({PREDICTION}) AS predicted_price",
        f"{PREDICTION} - {TARGET} AS price_residual_log",
        f"expm1({PREDICTION}) - effective_price AS price_gap",
        f"if(effective_price > 0, expm1({PREDICTION}) / effective_price, NULL) AS undervaluation_ratio",
    )


def residual_threshold(
    predictions: DataFrame, rule: CandidateRule = CandidateRule(), *, exact: bool = True
) -> float | None:
    """Compute the minimum residual for a listing to count as underpriced, over a full materialised prediction table.

    Ratings and reviews are ignored. If ``exact`` is false, the quantile is approximated in a single pass.
    """
    residuals_df = inherit_row_bound(
        predictions, predictions.selectExpr(f"{PREDICTION} - {TARGET} AS residual")
    )
    return (quantile_of if exact else estimated_quantile)(
        residuals_df, "residual", rule.residual_quantile
    )


def score_listings(
    predictions: DataFrame,
    threshold: float | None,
    rule: CandidateRule = CandidateRule(),
) -> DataFrame:
    """Add price gaps and flag listings that meet the residual, rating and review count thresholds."""
    is_candidate = (
        (col("price_residual_log") >= lit(threshold))
        & (col("review_scores_rating") >= rule.min_rating)
        & expr("has_enough_reviews AND effective_price > 0")
    )
    return inherit_row_bound(
        predictions,
        with_price_gaps(predictions).withColumn(
            "undervalued_candidate", indicator(is_candidate)
        ),
    )
