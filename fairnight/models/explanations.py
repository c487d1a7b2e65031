"""Explain each listing's price estimate using the ridge model's feature contributions, by predictor group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    exp,
    expm1,
    lit,
)

from fairnight.execution import checkpoint
from fairnight.models import ridge, scoring
from fairnight.models.cross_validation import fit_ridge_by_fold
from fairnight.models.predictors import PREDICTION, PREDICTOR_GROUPS, PREDICTORS
from fairnight.settings import Study


def explain_estimates(rows: DataFrame, study: Study = Study()) -> DataFrame:
    """Explain each row's out-of-fold prediction, given a materialized training table with folds and scoring inputs.

    ``base_price`` is the fold model's prediction for its average training row. Each group factor is the combined
    multiplicative effect of its predictors, so ``(1 + base_price) * product(factors) = 1 + predicted_price``.
    ``top_predictor`` raises the price most, by ``top_factor``. Ties are broken by predictor order.
    """
    explained = ridge.explain_by_fold(rows, fit_ridge_by_fold(rows, study.training))
    explained = checkpoint(
        explained.select("id", *scoring.SCORING_INPUTS, PREDICTION, "base", "effects")
    )
    threshold = scoring.residual_threshold(explained, study.candidates)
    factors = (
        exp(sum(col("effects")[PREDICTORS.index(name)] for name in names)).alias(
            f"{group}_factor"
        )
        for group, names in PREDICTOR_GROUPS.items()
    )
    top_position = array_position("effects", array_max("effects")).cast("int")
    return scoring.score_listings(explained, threshold, study.candidates).select(
        "id",
        "undervalued_candidate",
        "predicted_price",
        expm1("base").alias("base_price"),
        *factors,
        element_at(lit(list(PREDICTORS)), top_position).alias("top_predictor"),
        exp(array_max("effects")).alias("top_factor"),
    )
