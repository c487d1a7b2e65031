"""Hotspot detection: zones with a higher deal rate than the market, rather than just high listing density."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sqrt, try_divide

from fairnight.execution import checkpoint, row_count
from fairnight.operators.spatial.dbscan import dbscan
from fairnight.operators.spatial.radius import RadiusCounter, Within
from fairnight.settings import Density
from fairnight.sources.columns import require_columns

# Critical z-score for a one-sided test at the 2.5% significance level.
HOTSPOT_Z_THRESHOLD = 1.96
_COLUMNS = ["id", "latitude", "longitude", "undervalued_candidate"]


def deal_hotspots(
    scored: DataFrame,
    radius_km: float = Density.radius_km,
    z_threshold: float = HOTSPOT_Z_THRESHOLD,
) -> DataFrame:
    """Compare the local deal rate around each listing with the overall rate, for scored listings with coordinates.

    ``nearby_listings`` and ``nearby_candidates`` are counts within the radius, including the listing itself.
    ``deal_lift`` is the local rate divided by the overall rate. ``z_score`` is the excess deal count in standard
    deviations under sampling without replacement (the Getis-Ord statistic, 1992); it is null if the variance is zero.
    Listings at or above ``z_threshold`` are clustered into zones by transitively linking those within the radius of
    each other. Zones are numbered from 0 in order of their smallest id. Other listings have a null ``zone_id``.
    """
    require_columns(scored, "scored_table", _COLUMNS)
    listings = checkpoint(
        scored.select(*_COLUMNS).dropna(subset=["latitude", "longitude"])
    )
    total_count = row_count(listings)
    deal_rate = listings.filter("undervalued_candidate = 1").count() / max(
        total_count, 1
    )
    is_deal = "int(undervalued_candidate <=> 1)"
    count_specs = {
        "nearby_listings": Within(radius_km),
        "nearby_candidates": Within(radius_km, is_deal),
    }

    nearby_count = col("nearby_listings").cast("double")
    nearby_deals = col("nearby_candidates")
    variance = (
        deal_rate
        * (1 - deal_rate)
        * nearby_count
        * (total_count - nearby_count)
        / max(total_count - 1, 1)
    )
    metrics = {
        "deal_lift": try_divide(nearby_deals, nearby_count * deal_rate),
        "z_score": try_divide(nearby_deals - nearby_count * deal_rate, sqrt(variance)),
    }
    local_stats = checkpoint(
        RadiusCounter(listings, count_specs)
        .around(listings, ["id"])
        .withColumns(metrics)
    )
    hotspot_listings = listings.join(
        local_stats.filter(col("z_score") >= z_threshold), "id", "left_semi"
    )
    zones = dbscan(hotspot_listings, Density(radius_km, min_points=1)).selectExpr(
        "id", "cluster_id AS zone_id"
    )
    return local_stats.join(zones, "id", "left")
