"""Predictor selection and cross-validation fold assignment for the price models."""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from fairnight.errors import MissingColumnError
from fairnight.settings import Training
from fairnight.sources.columns import get_existing_columns, require_columns

TARGET = "log_effective_price"
PREDICTION = "predicted_log_price"
HOLDOUT_FOLD = 0

# Allowlist of model input columns. Price levels, revenue, peer labels and model outputs would leak the
# target. Volatility and the weekend premium are price ratios and do not reveal the price level.
PREDICTORS = (
    "room_type",
    "property_type",
    "accommodates",
    "bedrooms",
    "beds",
    "bathrooms",
    "amenity_count",
    "minimum_nights",
    "maximum_nights",
    "neighbourhood_cleansed",
    "neighbourhood_group_cleansed",
    "latitude",
    "longitude",
    "distance_to_nearest_subway_km",
    "subway_stations_within_500m",
    "subway_stations_within_1000m",
    "crime_intensity_log_1000m",
    "violent_crime_count_1000m",
    "property_crime_count_1000m",
    "host_is_superhost",
    "host_response_rate",
    "host_acceptance_rate",
    "review_scores_rating",
    "review_scores_cleanliness",
    "review_scores_location",
    "review_scores_value",
    "number_of_reviews",
    "reviews_in_window",
    "calendar_available_rate",
    "calendar_price_volatility",
    "weekend_price_premium",
)
# The first predictor of each group. A group spans PREDICTORS up to the start of the next group.
_GROUP_STARTS = {
    "listing": "room_type",
    "location": "neighbourhood_cleansed",
    "transit": "distance_to_nearest_subway_km",
    "crime": "crime_intensity_log_1000m",
    "host": "host_is_superhost",
    "review": "review_scores_rating",
    "calendar": "calendar_available_rate",
}
_GROUP_SPANS = itertools.pairwise(
    [*map(PREDICTORS.index, _GROUP_STARTS.values()), len(PREDICTORS)]
)
PREDICTOR_GROUPS = {
    group: PREDICTORS[start:end]
    for group, (start, end) in zip(_GROUP_STARTS, _GROUP_SPANS)
}


class Predictors(NamedTuple):
    """The allowed predictors present in a table, split into numeric and categorical."""

    numeric: list[str]
    categorical: list[str]

    @classmethod
    def of(cls, table: DataFrame) -> "Predictors":
        """Classify the predictors in ``table`` by data type. Raise ``MissingColumnError`` if there are none."""
        names = get_existing_columns(table, PREDICTORS)
        if not names:
            raise MissingColumnError(
                "Table model_table has none of the allowed predictors"
            )
        numeric = [
            name
            for name in names
            if isinstance(table.schema[name].dataType, NumericType)
        ]
        return cls(numeric, [name for name in names if name not in numeric])


def filter_priced_listings(table: DataFrame) -> DataFrame:
    """Return the listings eligible for training and scoring: those with a positive effective price."""
    require_columns(table, "model_table", ["effective_price"])
    return table.filter("effective_price > 0")


def select_predictors(table: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the id, target, available predictors and ``keep`` columns from the priced listings."""
    require_columns(table, "model_table", ["id", TARGET])
    Predictors.of(table)
    return filter_priced_listings(table).selectExpr(
        *dict.fromkeys(["id", TARGET, *get_existing_columns(table, PREDICTORS), *keep])
    )


def id_digest(training: Training = Training()) -> str:
    """Return a SQL expression for the hexadecimal MD5 digest of the seed and listing id."""
    return f"md5(concat('{training.seed}:', id))"


def with_folds(listings: DataFrame, training: Training = Training()) -> DataFrame:
    """Add ``fold`` and ``is_holdout``, derived from an MD5 digest of seed and id so any tool can reproduce them."""
    fold = expr(
        f"int(bigint(conv(left({id_digest(training)}, 8), 16, 10)) % {training.folds})"
    )
    return listings.withColumns({"fold": fold, "is_holdout": fold == HOLDOUT_FOLD})
