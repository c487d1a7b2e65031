"""Cheaper approximations of the exact operators, each with a documented error."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    posexplode,
)

from fairnight.execution import checkpoint
from fairnight.operators.joins import lookup_join
from fairnight.operators.model_table import BOROUGH, with_defaults
from fairnight.operators.profiling import DESCRIBED_FIELDS, long_form_of_all
from fairnight.operators.spatial.geometry import EARTH_RADIUS_KM
from fairnight.operators.spatial.radius import RadiusCounter, Within
from fairnight.operators.surroundings import LONG_WALK_KM, SHORT_WALK_KM, as_points
from fairnight.sources.columns import get_existing_columns

# The relative rank error of a quantile sketch is at most 1 / accuracy.
TABLE_ACCURACY = 10_000
LISTING_ACCURACY = 500
# A HyperLogLog sketch with 2**15 registers has a standard error of 0.6%.
SKETCH_BITS = 15
REPORTED_PERCENTS = (25, 50, 75, 95, 99)


def estimated_quantile(table: DataFrame, column: str, share: float) -> float | None:
    """Return an approximate quantile of a column in a single pass, or ``None`` if it has no values."""
    return table.select(percentile_approx(column, share, TABLE_ACCURACY)).first()[0]


def feature_quantiles(
    table: DataFrame,
    fields: Sequence[str] = DESCRIBED_FIELDS,
    percentiles: Sequence[int] = REPORTED_PERCENTS,
) -> DataFrame:
    """Compute approximate percentiles and the exact non-null count for each field present in the table."""
    field_stats = (
        long_form_of_all(table, get_existing_columns(table, fields))
        .groupBy("field")
        .agg(
            expr("count(value) AS value_count"),
            percentile_approx(
                "value", [p / 100 for p in percentiles], TABLE_ACCURACY
            ).alias("estimates"),
        )
    )
    by_percentile = field_stats.select(
        "*", posexplode(lit(list(percentiles))).alias("position", "percent")
    )
    return by_percentile.selectExpr(
        "field", "percent", "value_count", "estimates[position] AS estimate"
    )


def calendar_medians(calendar: DataFrame) -> DataFrame:
    """Estimate each listing's median price from the cleaned calendar. The sketch stays small for any listing."""
    return (
        calendar.dropna(subset="listing_id")
        .groupBy("listing_id")
        .agg(
            expr("count(calendar_price) AS price_count"),
            percentile_approx("calendar_price", 0.5, LISTING_ACCURACY).alias(
                "approx_median_price"
            ),
        )
    )


def unique_reviewers(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimate distinct reviewers in the cleaned reviews at neighbourhood, borough and market level.

    Reviews are pre-aggregated to one sketch per listing, so heavily reviewed listings do not skew the join.
    """
    per_listing = reviews.groupBy(col("listing_id").alias("id")).agg(
        expr("count(*) AS reviews"),
        hll_sketch_agg("reviewer", SKETCH_BITS).alias("guests"),
    )
    merge_exprs = expr("sum(reviews) AS reviews"), expr(
        "hll_union_agg(guests) AS guests"
    )
    listing_areas = with_defaults(
        listings.select("id", "neighbourhood_cleansed", BOROUGH)
    )
    per_area = (
        listing_areas.join(per_listing, "id")
        .groupBy("neighbourhood_cleansed", BOROUGH)
        .agg(*merge_exprs)
    )
    levels_sql = f"stack(3, 'neighbourhood', neighbourhood_cleansed, 'borough', {BOROUGH}, 'market', 'all')"
    return (
        per_area.selectExpr("reviews", "guests", f"{levels_sql} AS (level, area)")
        .groupBy("level", "area")
        .agg(*merge_exprs)
        .selectExpr(
            "level",
            "area",
            "reviews AS review_count",
            "hll_sketch_estimate(guests) AS approx_reviewers",
        )
    )


def incident_counts(
    listings: DataFrame, incidents: DataFrame, tolerance_km: float = 0.05
) -> DataFrame:
    """Count cleaned incidents within walking distance of each listing, with a radius error of up to ``tolerance_km``.

    Both inputs are snapped to a grid, on which the counts are exact. The cost is therefore bounded by the area
    covered, regardless of listing and incident density.
    """
    # Snapping moves each of the two endpoints by at most half a cell diagonal.
    step = math.degrees(0.99 * tolerance_km / math.sqrt(2) / EARTH_RADIUS_KM)

    def snap_to_grid(points: DataFrame) -> DataFrame:
        indexed = points.selectExpr(
            "*",
            f"rint(latitude / {step}D) AS north",
            f"rint(longitude / {step}D) AS east",
        )
        return indexed.withColumns(
            {"latitude": col("north") * step, "longitude": col("east") * step}
        )

    count_specs = {
        "approx_count_500m": Within(SHORT_WALK_KM),
        "approx_count_1000m": Within(LONG_WALK_KM),
    }
    snapped_listings = snap_to_grid(listings.select("id", "latitude", "longitude"))
    counter = RadiusCounter(snap_to_grid(as_points(incidents, "crime")), count_specs)
    cell_counts = counter.around(
        checkpoint(snapped_listings.drop("id").distinct()), ["north", "east"]
    )
    return lookup_join(snapped_listings, cell_counts, ["north", "east"]).selectExpr(
        "id", *count_specs, "log1p(approx_count_1000m) AS approx_intensity"
    )
