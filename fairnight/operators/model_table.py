"""The model table: one row per cleaned listing with activity, location and peer comparison features."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fairnight.execution import checkpoint, run_concurrently, run_in_background
from fairnight.operators import activity, cleaning, peers, surroundings
from fairnight.settings import Study
from fairnight.sources.columns import get_existing_columns
from fairnight.sources.inputs import Inputs

UNKNOWN = "Unknown"
BOROUGH = "neighbourhood_group_cleansed"
CATEGORIES = ("neighbourhood_cleansed", BOROUGH, "property_type", "room_type")
PRICE_COLUMNS = ("effective_price", "log_effective_price", "missing_calendar_data")

# Fields where a missing value is informative, so each gets a missing-value indicator column.
MISSING_INDICATOR_SOURCES = (
    "review_scores_rating",
    "review_scores_cleanliness",
    "review_scores_location",
    "review_scores_value",
    "host_response_rate",
    "host_acceptance_rate",
    "bedrooms",
    "beds",
    "bathrooms",
    "calendar_median_price",
    "calendar_available_rate",
)

_PART_COLUMNS = {
    "listings": cleaning.LISTING_COLUMNS,
    "calendar_aggregate": activity.CALENDAR_COLUMNS,
    "review_aggregate": activity.REVIEW_COLUMNS,
    "transit_features": surroundings.TRANSIT_COLUMNS,
    "incident_features": surroundings.INCIDENT_COLUMNS,
}
MODEL_COLUMNS = (
    *(column for part in _PART_COLUMNS.values() for column in part),
    *PRICE_COLUMNS,
    *(f"missing_{name}" for name in MISSING_INDICATOR_SOURCES),
    *peers.PEER_COLUMNS,
    "has_enough_reviews",
    *peers.LABEL_COLUMNS,
)

# Maps each derived column to the columns it depends on.
_DERIVED_FROM = {
    **dict.fromkeys(PRICE_COLUMNS, ("price", "calendar_median_price")),
    **{f"missing_{name}": (name,) for name in MISSING_INDICATOR_SOURCES},
    "comparison_group": peers.PEER_KEYS,
    **{
        name: (quantile.column, "comparison_group")
        for name, quantile in peers.PEER_QUANTILES.items()
    },
    "has_enough_reviews": ("number_of_reviews", "reviews_in_window"),
    **dict.fromkeys(peers.LABEL_COLUMNS, ("has_enough_reviews", *peers.PEER_QUANTILES)),
}


def model_table(
    inputs: Inputs, study: Study = Study(), columns: Sequence[str] = MODEL_COLUMNS
) -> DataFrame:
    """Build the model table from the raw inputs: 104 columns, or 95 without incident data.

    Pass the required ``columns`` instead of selecting them afterwards. Some steps checkpoint their output, so
    pruning columns or skipping those steps is only possible if the columns are known up front.
    """
    return assemble(build_parts(inputs, study, columns), columns)


def build_parts(
    inputs: Inputs, study: Study = Study(), columns: Sequence[str] = MODEL_COLUMNS
) -> dict[str, DataFrame]:
    """Concurrently build a checkpointed, listing-level table for each input that ``columns`` depend on."""
    spark = inputs.spark
    required = _include_source_columns(["id", *columns])
    if "incidents" not in inputs:
        required.difference_update(surroundings.INCIDENT_COLUMNS)
    if required.intersection(
        [*surroundings.TRANSIT_COLUMNS, *surroundings.INCIDENT_COLUMNS]
    ):
        positions = run_in_background(
            spark, lambda: cleaning.candidate_positions(inputs["listings"])
        )

    def build_transit_features() -> DataFrame:
        return surroundings.TransitMap(
            cleaning.clean_stations(inputs["stations"])
        ).features(positions.result())

    def build_incident_features() -> DataFrame:
        incidents = cleaning.clean_incidents(
            inputs["incidents"], study.window, study.city
        )
        return surroundings.IncidentMap(incidents).features(positions.result())

    builders: dict[str, Callable[[], DataFrame]] = {
        "listings": lambda: cleaning.clean_listings(inputs["listings"]),
        "calendar_aggregate": lambda: activity.calendar_aggregate(
            inputs["listing_calendar"], study.window
        ),
        "review_aggregate": lambda: activity.review_aggregate(
            inputs["listing_reviews"], study.window
        ),
        "transit_features": build_transit_features,
        "incident_features": build_incident_features,
    }

    def build_part(name: str) -> DataFrame:
        part = builders[name]()
        return checkpoint(
            part.selectExpr(
                *(
                    column
                    for column in part.columns
                    if column in {"listing_id", *required}
                )
            )
        )

    part_names = [
        name
        for name, part_columns in _PART_COLUMNS.items()
        if required.intersection(part_columns)
    ]
    return dict(
        zip(
            part_names,
            run_concurrently(spark, (partial(build_part, name) for name in part_names)),
        )
    )


def assemble(
    parts: Mapping[str, DataFrame], columns: Sequence[str] = MODEL_COLUMNS
) -> DataFrame:
    """Join the parts and derive prices, missing-value indicators, peer quantiles and value labels."""
    required = _include_source_columns(columns)
    table = parts["listings"]
    for name, features in parts.items():
        if name != "listings":
            table = table.join(
                features.withColumnRenamed("listing_id", "id"), "id", "left"
            )
    table = with_missing_indicators(with_defaults(table), MISSING_INDICATOR_SOURCES)
    if required.intersection(PRICE_COLUMNS):
        table = with_effective_price(table)
    if "has_enough_reviews" in required:
        table = table.withColumn("has_enough_reviews", peers.has_enough_reviews())
    if "comparison_group" in required:
        table = checkpoint(
            table.selectExpr(*(name for name in table.columns if name in required))
        )
        table = peers.with_peer_quantiles(
            table, [name for name in peers.PEER_QUANTILES if name in required]
        )
    if required.intersection(peers.LABEL_COLUMNS):
        table = peers.with_value_labels(table)
    return table.selectExpr(*get_existing_columns(table, dict.fromkeys(columns)))


def with_effective_price(table: DataFrame) -> DataFrame:
    """Add the effective nightly price: the calendar median, falling back to the listed price."""
    return table.selectExpr(
        "*",
        "coalesce(calendar_median_price, price) AS effective_price",
        "log1p(coalesce(calendar_median_price, price)) AS log_effective_price",
        "int(calendar_median_price IS NULL) AS missing_calendar_data",
    )


def with_defaults(table: DataFrame) -> DataFrame:
    """Fill null review and incident counts with 0, and null or empty categories with ``Unknown``."""
    count_columns = get_existing_columns(
        table, [*activity.REVIEW_COUNTS, *surroundings.INCIDENT_COUNTS]
    )
    return table.withColumns(
        {
            **{name: expr(f"coalesce({name}, 0)") for name in count_columns},
            **{
                name: expr(f"if({name} <> '', {name}, '{UNKNOWN}')")
                for name in get_existing_columns(table, CATEGORIES)
            },
        }
    )


def with_missing_indicators(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a 0/1 indicator ``missing_NAME`` for each of ``columns`` present in the table."""
    return table.selectExpr(
        "*",
        *(
            f"int({name} IS NULL) AS missing_{name}"
            for name in get_existing_columns(table, columns)
        ),
    )


def _include_source_columns(columns: Iterable[str]) -> set[str]:
    """Return ``columns`` and their transitive dependencies."""
    required = set(columns)
    unknown = required.difference(MODEL_COLUMNS)
    if unknown:
        raise ValueError(f"The model table has no column {', '.join(sorted(unknown))}")
    return required.union(
        *(_include_source_columns(_DERIVED_FROM.get(name, ())) for name in required)
    )
