"""Proximity features for listings and stations: nearby subway stops, police complaints and listings.

Input listings are read several times, so they should be stored or checkpointed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, log1p

from fairnight.execution import checkpoint, run_concurrently
from fairnight.operators.spatial.nearest import NearestFinder
from fairnight.operators.spatial.radius import RadiusCounter, Within

SHORT_WALK_KM = 0.5
LONG_WALK_KM = 1.0

SUBWAY_DISTANCE = "distance_to_nearest_subway_km"
STATION_COUNTS = {
    "subway_stations_within_500m": Within(SHORT_WALK_KM),
    "subway_stations_within_1000m": Within(LONG_WALK_KM),
}
TRANSIT_COLUMNS = (SUBWAY_DISTANCE, *STATION_COUNTS)

CRIME_INTENSITY = "crime_intensity_log_1000m"
INCIDENT_COUNTS = {
    "crime_count_500m": Within(SHORT_WALK_KM),
    "crime_count_1000m": Within(LONG_WALK_KM),
    "violent_crime_count_1000m": Within(LONG_WALK_KM, "violent_crime_flag"),
    "property_crime_count_1000m": Within(LONG_WALK_KM, "property_crime_flag"),
    "felony_count_1000m": Within(LONG_WALK_KM, "felony_flag"),
    "misdemeanor_count_1000m": Within(LONG_WALK_KM, "misdemeanor_flag"),
    "violation_count_1000m": Within(LONG_WALK_KM, "violation_flag"),
}
INCIDENT_COLUMNS = (*INCIDENT_COUNTS, CRIME_INTENSITY)


def as_points(df: DataFrame, prefix: str) -> DataFrame:
    """Add unprefixed ``latitude`` and ``longitude`` to cleaned stations (``subway``) or complaints (``crime``)."""
    return df.selectExpr(
        "*", f"{prefix}_latitude AS latitude", f"{prefix}_longitude AS longitude"
    )


class TransitMap:
    """Spatial index of cleaned stations for computing listing features."""

    def __init__(self, stations: DataFrame) -> None:
        self._counter = RadiusCounter(as_points(stations, "subway"), STATION_COUNTS)
        self._finder = NearestFinder(self._counter.grid)

    def features(self, listings: DataFrame) -> DataFrame:
        """Return each listing's distance to the nearest station and its station counts within walking distance."""
        nearest = self._finder.distances(listings, ["id"], SUBWAY_DISTANCE)
        return nearest.join(self._counter.around(listings, ["id"]), "id")


class IncidentMap:
    """Spatial index of cleaned complaints for computing listing features."""

    def __init__(self, incidents: DataFrame) -> None:
        self._counter = RadiusCounter(as_points(incidents, "crime"), INCIDENT_COUNTS)

    def features(self, listings: DataFrame) -> DataFrame:
        """Return total and per-category complaint counts and intensity within walking distance of each listing."""
        return with_intensity(self._counter.around(listings, ["id"]))


def with_intensity(counts: DataFrame) -> DataFrame:
    """Add crime intensity, the ``log1p`` of the complaint count within 1 km."""
    return counts.withColumn(CRIME_INTENSITY, log1p("crime_count_1000m"))


def incident_count_changes(
    listings: DataFrame, added: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """Return the count deltas from adding and removing cleaned complaints, for affected listings only."""
    signed = added.withColumn("sign", lit(1))
    if removed is not None:
        signed = signed.unionByName(removed.withColumn("sign", lit(-1)))
    counts = {
        f"{name}_change": Within(km, f"sign * {weight}")
        for name, (km, weight) in INCIDENT_COUNTS.items()
    }
    counter = RadiusCounter(as_points(signed, "crime"), counts)
    deltas = counter.around(checkpoint(counter.within_reach(listings)), ["id"])
    return deltas.filter(" OR ".join(f"{name} <> 0" for name in counts))


def apply_count_changes(joined: DataFrame) -> DataFrame:
    """Apply count deltas to features joined with ``incident_count_changes``, treating null deltas as zero."""
    updated = joined.withColumns(
        {name: expr(f"{name} + coalesce({name}_change, 0)") for name in INCIDENT_COUNTS}
    )
    return with_intensity(updated).drop(*(f"{name}_change" for name in INCIDENT_COUNTS))


def nearest_incidents(listings: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return each listing's distance to the nearest cleaned complaint and to the nearest violent one."""
    locations = as_points(incidents, "crime").groupBy("latitude", "longitude")
    locations = checkpoint(
        locations.agg(expr("max(violent_crime_flag) = 1 AS violent"))
    )
    nearest_any, nearest_violent = run_concurrently(
        listings.sparkSession,
        [
            lambda: NearestFinder.of(locations).distances(
                listings, ["id"], "nearest_incident_km"
            ),
            lambda: NearestFinder.of(locations.filter("violent")).distances(
                listings, ["id"], "nearest_violent_incident_km"
            ),
        ],
    )
    return nearest_any.join(nearest_violent, "id")


def station_catchments(
    stations: DataFrame, listings: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Count the listings and complaints within walking distance of each distinct station. Expects cleaned inputs."""
    stops = stations.select(
        "station_id", "subway_latitude", "subway_longitude"
    ).distinct()
    stops = checkpoint(as_points(stops.selectExpr("struct(*) AS stop", "*"), "subway"))

    def count_nearby(points: DataFrame, prefix: str) -> DataFrame:
        counts = {
            f"{prefix}_within_500m": Within(SHORT_WALK_KM),
            f"{prefix}_within_1000m": Within(LONG_WALK_KM),
        }
        return RadiusCounter(points, counts).around(stops, ["stop"])

    listing_counts, incident_counts = run_concurrently(
        stations.sparkSession,
        [
            lambda: count_nearby(listings, "listings"),
            lambda: count_nearby(as_points(incidents, "crime"), "incidents"),
        ],
    )
    return listing_counts.join(incident_counts, "stop").selectExpr(
        "stop.*", "* EXCEPT (stop)"
    )
