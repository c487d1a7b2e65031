"""Estimate market prices for a stream of listings using a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import log1p
from pyspark.sql.streaming import StreamingQuery

from fairnight.models.cross_validation import fit_holdout_ridge
from fairnight.models.predictors import PREDICTION, TARGET, with_folds
from fairnight.models.ridge import RidgeModel
from fairnight.models.scoring import with_price_gaps
from fairnight.settings import Training
from fairnight.sources.workspace import Workspace
from fairnight.streaming.runner import create_checkpointed_writer


class PriceEstimateStream:
    """Scores listings with a saved ridge model and appends the estimates to a table."""

    NAME = "price_estimates"
    MODEL = "price_model"

    def __init__(self, workspace: Workspace, training: Training = Training()) -> None:
        self._workspace = workspace
        self._training = training
        self._path = f"{workspace.root}/tables/{self.NAME}"

    def train(self, training_df: DataFrame) -> None:
        """Fit and save the preprocessing and model on a stored training table, excluding the holdout set."""
        fit_holdout_ridge(with_folds(training_df, self._training), self._training).save(
            self._workspace, self.MODEL
        )

    def start(
        self, listings_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume scoring a stream of listings with ``id``, ``effective_price`` and the predictor columns.

        Scoring needs no refit or shuffle. The file sink's metadata log ensures exactly-once output across restarts.
        """
        predictions_df = RidgeModel.load(self._workspace, self.MODEL).predict(
            with_folds(listings_df, self._training)
        )
        price_gaps_df = with_price_gaps(
            predictions_df.withColumn(TARGET, log1p("effective_price"))
        )
        estimates_df = price_gaps_df.select(
            "id",
            "is_holdout",
            "effective_price",
            PREDICTION,
            "predicted_price",
            "price_gap",
        )
        return (
            create_checkpointed_writer(
                estimates_df, self._workspace, self.NAME, interval
            )
            .format("parquet")
            .start(self._path)
        )

    def read(self) -> DataFrame:
        """Read all estimates written so far."""
        return self._workspace.spark.read.parquet(self._path)
