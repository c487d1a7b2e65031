"""Queries that compute listing features: activity, proximity and peer comparisons."""

from pyspark.sql import DataFrame, SparkSession

from fairnight.execution import run_in_background
from fairnight.operators import (
    activity,
    cleaning,
    comparables,
    peers,
    surroundings,
    trends,
)
from fairnight.operators.model_table import model_table
from fairnight.operators.spatial.dbscan import dbscan
from fairnight.queries import tables
from fairnight.sources.inputs import Inputs
from fairnight.sources.schemas import OPTIONAL_TABLES, RAW_TABLES


def calendar_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate nightly prices, availability and weekend premium per listing over the study window."""
    return activity.calendar_aggregate(Inputs(spark, folder)["listing_calendar"])


def review_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate review counts, distinct reviewers and recency per listing over the study window."""
    return activity.review_aggregate(Inputs(spark, folder)["listing_reviews"])


def transit_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each listing's distance to the nearest subway station and station counts within 0.5 and 1 km."""
    inputs = Inputs(spark, folder)
    listings_future = run_in_background(
        spark, lambda: cleaning.listing_positions(inputs["listings"])
    )
    return surroundings.TransitMap(
        cleaning.clean_stations(inputs["stations"])
    ).features(listings_future.result())


def incident_features(spark: SparkSession, folder: str) -> DataFrame:
    """Count complaints within 0.5 and 1 km of each listing, in total and by category."""
    inputs = Inputs(spark, folder)
    listings_future = run_in_background(
        spark, lambda: cleaning.listing_positions(inputs["listings"])
    )
    return surroundings.IncidentMap(
        cleaning.clean_incidents(inputs["incidents"])
    ).features(listings_future.result())


def nearest_incident_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each listing's distance to the nearest complaint and the nearest violent crime complaint."""
    inputs = Inputs(spark, folder)
    listings = cleaning.listing_positions(inputs["listings"])
    return surroundings.nearest_incidents(
        listings, cleaning.clean_incidents(inputs["incidents"])
    )


def station_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Count listings and complaints within 0.5 and 1 km of each subway station."""
    inputs = Inputs(spark, folder)
    stations = cleaning.clean_stations(inputs["stations"])
    incidents = cleaning.clean_incidents(inputs["incidents"])
    return surroundings.station_catchments(
        stations, cleaning.listing_positions(inputs["listings"]), incidents
    )


def listing_density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run DBSCAN on all listings and return each listing's cluster ID and role (core, border or noise)."""
    return dbscan(cleaning.clean_listings(Inputs(spark, folder)["listings"]))


def build_model_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full 104-column model table."""
    return model_table(Inputs(spark, folder))


def model_table_without_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 95-column model table for a market without complaint data. Its value labels ignore crime."""
    inputs = Inputs(spark, folder)
    return model_table(
        Inputs(
            spark,
            **{name: inputs[name] for name in RAW_TABLES.keys() - OPTIONAL_TABLES}
        )
    )


def peer_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price, rating, transit and incident quantiles for each listing's neighbourhood and room type."""
    return model_table(Inputs(spark, folder), columns=["id", *peers.PEER_COLUMNS])


def value_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each listing as good value, overpriced or neither relative to its peer group."""
    return model_table(
        Inputs(spark, folder),
        columns=["id", "has_enough_reviews", *peers.LABEL_COLUMNS],
    )


def cheapest_peer_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """Return listings in the lowest price quartile for their neighbourhood and room type, including ties."""
    columns = ["id", "comparison_group", "effective_price", "group_price_q25"]
    return model_table(Inputs(spark, folder), columns=columns).filter(
        "effective_price <= group_price_q25"
    )


def nearest_comparables(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each listing's price with the median of its ten nearest neighbours of the same room type."""
    return comparables.nearest_comparables(
        tables.select_model_columns(spark, folder, comparables.COMPARED_COLUMNS)
    )


def monthly_market_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate prices, availability and reviews by neighbourhood and month, with a like-for-like price ratio."""
    inputs = Inputs(spark, folder)
    return trends.monthly_trends(
        inputs["listings"], inputs["listing_calendar"], inputs["listing_reviews"]
    )
