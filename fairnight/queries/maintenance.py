"""Queries that upsert complaint feed records into the stored complaints."""

from pyspark.sql import DataFrame, SparkSession

from fairnight.execution import run_in_background
from fairnight.plans.maintenance import ComplaintStore, Delivery, refresh_from_feeds
from fairnight.sources.inputs import Inputs
from fairnight.sources.workspace import Workspace


def upsert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert feed records into the stored complaints and return every row with its merge action."""
    inputs = Inputs(spark, folder)
    workspace = Workspace.fresh(spark)
    delivery_future = run_in_background(
        spark, lambda: Delivery.from_pages(inputs["incident_pages"], workspace)
    )
    store = ComplaintStore(workspace)
    store.load(inputs["incidents"])
    store.merge(delivery_future.result())
    return store.with_actions(delivery_future.result())


def refresh_incident_features(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh each listing's stored incident counts after the feed upsert and flag the rows that changed."""
    return refresh_from_feeds(Inputs(spark, folder), Workspace.fresh(spark))
