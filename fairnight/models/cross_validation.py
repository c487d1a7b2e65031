"""Compare the price models on a holdout set and generate out-of-fold predictions for every listing."""

import threading
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fairnight.errors import InputError
from fairnight.execution import checkpoint, run_concurrently, union_all
from fairnight.models import ridge
from fairnight.models.boosting import Boosting
from fairnight.models.codes import CodedRows
from fairnight.models.evaluation import regression_metrics
from fairnight.models.forest import Forest
from fairnight.models.predictors import HOLDOUT_FOLD, PREDICTION, TARGET
from fairnight.models.preprocessing import Preprocessor, fit_preprocessors
from fairnight.operators.ranking import top_rows
from fairnight.settings import Training

RIDGE = "Ridge"
RANDOM_FOREST = "RandomForest"
GRADIENT_BOOSTING = "GradientBoosting"
MODEL_NAMES = (RIDGE, RANDOM_FOREST, GRADIENT_BOOSTING)
ENSEMBLES = {RANDOM_FOREST: Forest.of, GRADIENT_BOOSTING: lambda _: Boosting()}


def fit_holdout_ridge(
    rows: DataFrame, training: Training = Training()
) -> ridge.RidgeModel:
    """Fit a ridge model on the non-holdout rows of a materialized training table with folds."""
    return ridge.fit_ridge(
        rows, fit_preprocessors(rows, [HOLDOUT_FOLD]), training.ridge_alpha
    )[HOLDOUT_FOLD]


def fit_ridge_by_fold(
    rows: DataFrame, training: Training = Training()
) -> dict[int, ridge.RidgeModel]:
    """For each fold of a materialized training table, fit a ridge model on the other folds."""
    preprocessors = fit_preprocessors(rows, range(training.folds), for_other_rows=False)
    return ridge.fit_ridge(rows, preprocessors, training.ridge_alpha)


def ridge_out_of_fold(rows: DataFrame, training: Training = Training()) -> DataFrame:
    """Add out-of-fold ridge predictions to a materialized training table with folds."""
    return ridge.predict_by_fold(rows, fit_ridge_by_fold(rows, training))


class FoldModels:
    """Fits models on all folds but one and predicts the ``test_rows``, which are identified by ``keys``.

    Each model is fitted at most once, and the tree models share one encoding of the rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        fold: int,
        preprocessor: Preprocessor,
        training: Training,
        test_rows: DataFrame,
        keys: Sequence[str] = ("id",),
    ) -> None:
        self._rows = rows.filter(f"fold <> {fold}")
        self._fold = fold
        self._questions = test_rows
        self._keys = keys
        self._preprocessor = preprocessor
        self._training = training
        self._predictions: dict[str, DataFrame] = {}
        self._coded: CodedRows | None = None
        self._encoding = threading.Lock()

    def predict(self, model: str) -> DataFrame:
        """Return the keys, target and prediction for each test row."""
        if model not in self._predictions:
            self._predictions[model] = checkpoint(
                self._fit_and_predict(model).select(*self._keys, TARGET, PREDICTION)
            )
        return self._predictions[model]

    def _fit_and_predict(self, model: str) -> DataFrame:
        if model == RIDGE:
            fitted = ridge.fit_ridge(
                self._rows, {self._fold: self._preprocessor}, self._training.ridge_alpha
            )
            return fitted[self._fold].predict(self._questions)
        with self._encoding:
            self._coded = self._coded or CodedRows.of(
                self._preprocessor, self._rows, self._questions
            )
        return ENSEMBLES[model](self._training).answer(
            self._preprocessor, self._coded, self._keys
        )


class CrossValidation:
    """Generates held-out predictions for a materialized training table with folds.

    Preprocessing is fitted separately for each fold. A fold is predicted at most once per model, so the best model's
    holdout fit is reused as the first of the out-of-fold fits.
    """

    def __init__(self, rows: DataFrame, training: Training = Training()) -> None:
        self._rows = rows
        self._training = training
        self._fold_sizes = dict(rows.groupBy("fold").count().collect())
        if HOLDOUT_FOLD not in self._fold_sizes or len(self._fold_sizes) < 2:
            raise InputError(
                "Too few priced listings to have both training rows and a holdout"
            )
        self._preprocessors = fit_preprocessors(
            rows, sorted(self._fold_sizes), for_other_rows=False
        )
        self._folds = {
            fold: FoldModels(
                rows, fold, preprocessor, training, rows.filter(f"fold = {fold}")
            )
            for fold, preprocessor in self._preprocessors.items()
        }

    def holdout(self, model: str) -> DataFrame:
        """Return the id, target and prediction for each holdout row."""
        return self._folds[HOLDOUT_FOLD].predict(model)

    def out_of_fold(self, model: str) -> DataFrame:
        """Return the id, target and out-of-fold prediction for every row."""
        if model == RIDGE:
            models = ridge.fit_ridge(
                self._rows, self._preprocessors, self._training.ridge_alpha
            )
            return ridge.predict_by_fold(self._rows, models).select(
                "id", TARGET, PREDICTION
            )
        jobs = (partial(fold.predict, model) for fold in self._folds.values())
        return union_all(run_concurrently(self._rows.sparkSession, jobs))

    def compare(self, models: Sequence[str] = MODEL_NAMES) -> DataFrame:
        """Return each model's holdout metrics by ascending RMSE, with the first flagged ``is_best``."""
        holdouts = run_concurrently(
            self._rows.sparkSession, (partial(self.holdout, model) for model in models)
        )
        predictions = union_all(
            rows.withColumn("model", lit(model))
            for model, rows in zip(models, holdouts)
        )
        return top_rows(
            regression_metrics(predictions, ["model"]), ["rmse", "model"], len(models)
        ).selectExpr(
            "model",
            "mae",
            "rmse",
            "r2",
            "rank = 1 AS is_best",
            f"{sum(self._fold_sizes.values())}L - listing_count AS training_rows",
            "listing_count AS holdout_rows",
        )
