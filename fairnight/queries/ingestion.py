"""Queries that read, parse and clean the raw inputs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from fairnight.execution import checkpoint
from fairnight.operators import audit, cleaning
from fairnight.plans import ingestion
from fairnight.sources import feeds, schemas, snapshots
from fairnight.sources.inputs import Inputs
from fairnight.sources.workspace import Workspace

log = logging.getLogger(__name__)


def _log_cleaning_counts(
    table_name: str, raw_df: DataFrame, cleaned_df: DataFrame
) -> DataFrame:
    checkpointed_df = checkpoint(cleaned_df)
    log.info(
        "Kept %d of %d rows of %s", checkpointed_df.count(), raw_df.count(), table_name
    )
    return checkpointed_df


def listings_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write listings to CSV and read them back, unchanged except that missing-value markers become null."""
    export = Workspace.fresh(spark).export("listings")
    export.write(Inputs(spark, folder)["listings"])
    return export.read(schemas.LISTINGS)


def parse_incident_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the complaint feed pages and return all records dated within the study window."""
    return ingestion.read_feed_pages(
        Inputs(spark, folder)["incident_pages"], Workspace.fresh(spark)
    )


def unreadable_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed pages that need to be refetched, with the failure reason for each."""
    return feeds.unreadable_pages(
        feeds.decode_pages(Inputs(spark, folder)["incident_pages"])
    )


def ingest_incident_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Merge both feeds into a deduplicated complaint file, keeping the last record per complaint."""
    return ingestion.ingest_feeds(
        Inputs(spark, folder)["incident_pages"], Workspace.fresh(spark)
    )


def snapshot_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the available snapshot dates per market and file from the saved download pages."""
    return snapshots.snapshot_catalog(Inputs(spark, folder)["snapshot_pages"])


def resolve_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each request to the snapshot for its target date, falling back to the nearest one."""
    return snapshots.resolve_snapshots(
        Inputs(spark, folder)["snapshot_requests"], snapshot_catalog(spark, folder)
    )


def conform_incident_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Map another agency's complaint extract to the standard schema."""
    return cleaning.conform_incidents(
        Inputs(spark, folder)["incident_extract"], key="report_no"
    )


def parse_listing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the key, price, coordinates, rates, flags and amenity count of every raw listing row."""
    return cleaning.parse_listings(Inputs(spark, folder)["listings"]).select(
        *cleaning.PARSED_LISTING_FIELDS
    )


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per listing with a valid price and coordinates."""
    raw_df = Inputs(spark, folder)["listings"]
    return _log_cleaning_counts("listings", raw_df, cleaning.clean_listings(raw_df))


def clean_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Parse calendar rows and filter them to the study window."""
    return cleaning.clean_calendar(Inputs(spark, folder)["listing_calendar"])


def clean_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subway station rows that have coordinates."""
    raw_df = Inputs(spark, folder)["stations"]
    return _log_cleaning_counts("stations", raw_df, cleaning.clean_stations(raw_df))


def clean_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Filter complaints to the study window and city bounds, and add category flags."""
    return cleaning.clean_incidents(Inputs(spark, folder)["incidents"])


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Count kept and dropped rows for each raw table, broken down by drop reason."""
    return audit.cleaning_outcomes(Inputs(spark, folder))
