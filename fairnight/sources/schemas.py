"""Schemas of the raw input tables, as mappings from column name to Spark SQL type.

Columns parsed by downstream jobs are declared as strings; pass-through columns have their final types.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

LISTINGS: Schema = {
    "id": "string",
    "listing_url": "string",
    "last_scraped": "string",
    "name": "string",
    "description": "string",
    "host_id": "bigint",
    "host_since": "string",
    "host_is_superhost": "string",
    "host_response_rate": "string",
    "host_acceptance_rate": "string",
    "host_listings_count": "bigint",
    "host_total_listings_count": "bigint",
    "host_identity_verified": "string",
    "neighbourhood_cleansed": "string",
    "neighbourhood_group_cleansed": "string",
    "latitude": "string",
    "longitude": "string",
    "property_type": "string",
    "room_type": "string",
    "accommodates": "bigint",
    "bathrooms": "double",
    "bathrooms_text": "string",
    "bedrooms": "double",
    "beds": "double",
    "amenities": "string",
    "price": "string",
    "minimum_nights": "bigint",
    "maximum_nights": "bigint",
    "availability_365": "bigint",
    "number_of_reviews": "bigint",
    "number_of_reviews_ltm": "bigint",
    "number_of_reviews_l30d": "bigint",
    "estimated_occupancy_l365d": "bigint",
    "estimated_revenue_l365d": "double",
    "review_scores_rating": "double",
    "review_scores_accuracy": "double",
    "review_scores_cleanliness": "double",
    "review_scores_checkin": "double",
    "review_scores_communication": "double",
    "review_scores_location": "double",
    "review_scores_value": "double",
    "instant_bookable": "string",
    "calculated_host_listings_count": "bigint",
    "reviews_per_month": "double",
}

CALENDAR: Schema = {
    "listing_id": "string",
    "date": "string",
    "available": "string",
    "price": "string",
    "adjusted_price": "string",
    "minimum_nights": "bigint",
    "maximum_nights": "bigint",
}

REVIEWS: Schema = {
    "listing_id": "string",
    "id": "bigint",
    "date": "string",
    "reviewer_id": "bigint",
    "reviewer_name": "string",
    "comments": "string",
}

STATIONS: Schema = {
    "station_id": "bigint",
    "stop_name": "string",
    "line": "string",
    "borough": "string",
    "gtfs_latitude": "string",
    "gtfs_longitude": "string",
    "georeference": "string",
}

INCIDENTS: Schema = {
    "cmplnt_num": "string",
    "cmplnt_fr_dt": "string",
    "cmplnt_fr_tm": "string",
    "ofns_desc": "string",
    "law_cat_cd": "string",
    "boro_nm": "string",
    "latitude": "string",
    "longitude": "string",
}

INCIDENT_PAGES: Schema = {
    "page_id": "bigint",
    "feed": "string",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

RAW_TABLES: Mapping[str, Schema] = {
    "listings": LISTINGS,
    "listing_calendar": CALENDAR,
    "listing_reviews": REVIEWS,
    "stations": STATIONS,
    "incidents": INCIDENTS,
}

# Complaint data is optional; without it, the study has no incident features.
OPTIONAL_TABLES = frozenset({"incidents"})


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())
