"""DuckDB SQL reference implementations of the ingestion and maintenance queries."""

from fairnight.operators.cleaning import LISTING_COLUMNS, PARSED_LISTING_FIELDS
from fairnight.queries.sql import (
    parse_flag,
    in_window,
    normalize_key,
    parse_money,
    number,
    statement,
    strip_whitespace,
    parse_timestamp,
)
from fairnight.sources.columns import NULL_MARKERS
from fairnight.sources.schemas import INCIDENTS, RAW_TABLES


def _nullify_missing(name: str, dtype: str = "string") -> str:
    is_valid = {
        "string": f'"{name}" NOT IN {NULL_MARKERS}',
        "double": f'isfinite("{name}")',
    }.get(dtype, "true")
    return f'CASE WHEN {is_valid} THEN "{name}" END'


def _nullify_missing_in_table(table_name: str) -> str:
    columns = ", ".join(
        f'{_nullify_missing(name, dtype)} AS "{name}"'
        for name, dtype in RAW_TABLES[table_name].items()
    )
    return f"SELECT {columns} FROM {table_name}"


NULL_NORMALIZED_TABLES = {
    table_name: _nullify_missing_in_table(table_name) for table_name in RAW_TABLES
}
NULL_NORMALIZED_LISTINGS = NULL_NORMALIZED_TABLES["listings"]

FEED_RECORDS = statement(
    f"""SELECT * FROM page_fields
        WHERE {parse_timestamp("cmplnt_fr_dt")} BETWEEN TIMESTAMP '2025-04-01' AND TIMESTAMP '2026-03-31 23:59:59'""",
    page_arrays="""
        SELECT page_id, feed, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS records
        FROM incident_pages""",
    page_elements="""
        SELECT page_id, generate_subscripts(records, 1) - 1 AS position, feed, unnest(records) AS record
        FROM page_arrays""",
    page_fields=f"""
        SELECT page_id, position::INT AS position, feed,
               {", ".join(f"record->>'{name}' AS {name}" for name in INCIDENTS)}
        FROM page_elements""",
)

UNREADABLE_PAGES = """
    SELECT page_id, feed, if(body IS NULL, 'no body', 'not one complete JSON array') AS problem
    FROM incident_pages WHERE (CASE WHEN json_valid(body) THEN json_type(body) END) IS DISTINCT FROM 'ARRAY'"""

MERGED_FEEDS = statement(
    f"""SELECT {", ".join(f"nullif(r.{name}, '') AS {name}" for name in INCIDENTS)}
        FROM feed_records r
        QUALIFY coalesce(r.cmplnt_num, '') = '' OR row_number() OVER (
            PARTITION BY r.cmplnt_num ORDER BY feed = 'current' DESC, page_id DESC, position DESC) = 1""",
    feed_records=FEED_RECORDS,
)

UPSERTED_COMPLAINTS = statement(
    """SELECT *, 'kept' AS action FROM blanked_incidents s
       WHERE NOT EXISTS (FROM merged_feeds c WHERE c.cmplnt_num = s.cmplnt_num)
       UNION ALL
       SELECT *, if(EXISTS (FROM blanked_incidents s WHERE c.cmplnt_num = s.cmplnt_num), 'updated', 'inserted')
       FROM merged_feeds c""",
    blanked_incidents=NULL_NORMALIZED_TABLES["incidents"],
    merged_feeds=MERGED_FEEDS,
)

_SNAPSHOT_URL_PATTERN = (
    r"'https://data\.stays\.example/([a-z0-9-]+/[a-z0-9-]+/[a-z0-9-]+)/(\d{4}-\d\d-\d\d)"
    r"/data/((?:listings|calendar|reviews)\.csv\.gz)'"
)
SNAPSHOT_CATALOG = statement(
    f"""SELECT DISTINCT regexp_extract(link, {_SNAPSHOT_URL_PATTERN}, 1) AS market, regexp_extract(link, {_SNAPSHOT_URL_PATTERN}, 3) AS file_name,
                        regexp_extract(link, {_SNAPSHOT_URL_PATTERN}, 2) AS snapshot_date
        FROM (SELECT unnest(regexp_extract_all(html, {_SNAPSHOT_URL_PATTERN})) AS link FROM snapshot_pages)"""
)

RESOLVED_SNAPSHOTS = statement(
    """SELECT request_id, market, file_name, target_date, snapshot_date,
              'https://data.stays.example/' || market || '/' || snapshot_date || '/data/' || file_name AS url,
              CASE WHEN distance = 0 THEN 'exact' WHEN distance > 0 THEN 'fallback' ELSE 'unavailable' END AS status
       FROM offers QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance, snapshot_date) = 1""",
    snapshot_catalog=SNAPSHOT_CATALOG,
    offers="""
        SELECT r.*, snapshot_date,
               abs(replace(snapshot_date, '-', '')::BIGINT - strftime(target_date, '%Y%m%d')::BIGINT) AS distance
        FROM snapshot_requests r LEFT JOIN snapshot_catalog c
            ON r.market = c.market AND r.file_name = c.file_name AND target_date IS NOT NULL""",
)

_POINT_PATTERN = r"'POINT\s*\(\s*([-0-9.]+)\s+([-0-9.]+)\s*\)'"
CONFORMED_EXTRACT = statement(
    f"""SELECT {_nullify_missing("report_no")} AS report_no, {parse_timestamp("occurrence_date")} AS crime_date,
               {_nullify_missing("offense")} AS ofns_desc, {_nullify_missing("law_cat")} AS law_cat_cd, NULL::TEXT AS boro_nm,
               if(x IS NULL, NULL, y) AS crime_latitude, if(y IS NULL, NULL, x) AS crime_longitude
        FROM (SELECT *, {number(f"regexp_extract(geo_point, {_POINT_PATTERN}, 1)")} AS x,
                        {number(f"regexp_extract(geo_point, {_POINT_PATTERN}, 2)")} AS y FROM incident_extract)"""
)

_AMENITY = f"""trim(trim({strip_whitespace("piece")}, '"'), '''')"""
PARSED_LISTINGS = statement(
    f"""SELECT * REPLACE (
                {normalize_key("id")} AS id, {parse_money("price")} AS price, host_id::TEXT AS host_id,
                {number("latitude")} AS latitude, {number("longitude")} AS longitude,
                {number("replace(host_response_rate, '%', '')")} / 100 AS host_response_rate,
                {number("replace(host_acceptance_rate, '%', '')")} / 100 AS host_acceptance_rate,
                {parse_flag("host_is_superhost")} AS host_is_superhost, {parse_flag("instant_bookable")} AS instant_bookable,
                {parse_flag("host_identity_verified")} AS host_identity_verified),
            coalesce(len([piece FOR piece IN string_split(trim({strip_whitespace("amenities")}, '{{}}[]'), ',')
                          IF {_AMENITY} <> '']), 0)::INT AS amenity_count
        FROM blanked_listings""",
    blanked_listings=NULL_NORMALIZED_TABLES["listings"],
)
LISTING_FIELDS = statement(
    f"SELECT {', '.join(PARSED_LISTING_FIELDS)} FROM parsed", parsed=PARSED_LISTINGS
)

CLEAN_LISTINGS = statement(
    "SELECT * FROM (SELECT DISTINCT * FROM usable) QUALIFY count(*) OVER (PARTITION BY id) = 1",
    parsed=PARSED_LISTINGS,
    usable=f"""
        SELECT {", ".join(LISTING_COLUMNS)} FROM parsed
        WHERE id IS NOT NULL AND price > 0 AND latitude IS NOT NULL AND longitude IS NOT NULL""",
)

CLEAN_CALENDAR = statement(
    f"""SELECT {normalize_key("listing_id")} AS listing_id, moment::DATE AS date,
               {parse_money("coalesce(adjusted_price, price)")} AS calendar_price, {parse_flag("available")} AS is_available,
               (isodow(moment) IN (5, 6))::INT AS is_weekend, minimum_nights
        FROM timed_calendar WHERE {in_window("moment")}""",
    timed_calendar=f"SELECT *, {parse_timestamp('date')} AS moment FROM ({NULL_NORMALIZED_TABLES['listing_calendar']})",
)

CLEAN_REVIEWS = statement(
    f"SELECT {normalize_key('listing_id')} AS listing_id, moment, reviewer_id FROM timed_reviews WHERE {in_window('moment')}",
    timed_reviews=f"SELECT *, {parse_timestamp('date')} AS moment FROM ({NULL_NORMALIZED_TABLES['listing_reviews']})",
)

CLEAN_STATIONS = statement(
    "SELECT * FROM located_stations WHERE subway_latitude IS NOT NULL AND subway_longitude IS NOT NULL",
    located_stations=f"""
        SELECT station_id, stop_name, line,
               {number("gtfs_latitude")} AS subway_latitude, {number("gtfs_longitude")} AS subway_longitude
        FROM ({NULL_NORMALIZED_TABLES["stations"]})""",
)

_IN_CITY_BOUNDS = "(crime_latitude BETWEEN 40.45 AND 40.95 AND crime_longitude BETWEEN -74.30 AND -73.65)"


def build_clean_incidents_sql(complaints_sql: str) -> str:
    """Build SQL that cleans the raw complaints returned by ``complaints_sql``."""
    return statement(
        f"""SELECT *,
                coalesce(ofns_desc_std IN ('ROBBERY', 'FELONY ASSAULT', 'RAPE', 'MURDER & NON-NEGL. MANSLAUGHTER'),
                         false)::INT AS violent_crime_flag,
                coalesce(ofns_desc_std IN ('BURGLARY', 'GRAND LARCENY', 'PETIT LARCENY',
                                           'GRAND LARCENY OF MOTOR VEHICLE'), false)::INT AS property_crime_flag,
                coalesce(law_cat_cd_std = 'FELONY', false)::INT AS felony_flag,
                coalesce(law_cat_cd_std = 'MISDEMEANOR', false)::INT AS misdemeanor_flag,
                coalesce(law_cat_cd_std = 'VIOLATION', false)::INT AS violation_flag
            FROM parsed_incidents WHERE {in_window("crime_date")} AND {_IN_CITY_BOUNDS}""",
        complaints=complaints_sql,
        parsed_incidents=f"""
            SELECT {_nullify_missing("cmplnt_num")} AS cmplnt_num, {parse_timestamp("cmplnt_fr_dt")} AS crime_date,
                   {number("latitude")} AS crime_latitude, {number("longitude")} AS crime_longitude,
                   upper({strip_whitespace(_nullify_missing("ofns_desc"))}) AS ofns_desc_std,
                   upper({strip_whitespace(_nullify_missing("law_cat_cd"))}) AS law_cat_cd_std
            FROM complaints""",
    )


CLEAN_INCIDENTS = build_clean_incidents_sql("FROM incidents")

CLEANING_OUTCOMES = statement(
    "SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL",
    clean_listings=CLEAN_LISTINGS,
    clean_calendar=CLEAN_CALENDAR,
    clean_reviews=CLEAN_REVIEWS,
    clean_stations=CLEAN_STATIONS,
    clean_incidents=CLEAN_INCIDENTS,
    outcomes=f"""
        SELECT 'listings' AS table_name,
               CASE WHEN id IS NULL THEN 'no_id' WHEN coalesce(price, 0) <= 0 THEN 'no_price'
                    ELSE 'no_coordinates' END AS outcome
        FROM parsed WHERE id IS NULL OR coalesce(price, 0) <= 0 OR latitude IS NULL OR longitude IS NULL
        UNION ALL
        SELECT 'listings', CASE WHEN id NOT IN (SELECT id FROM clean_listings) THEN 'conflict'
                                WHEN row_number() OVER (PARTITION BY id) > 1 THEN 'repeat' ELSE 'kept' END
        FROM usable
        UNION ALL
        SELECT source, CASE WHEN moment IS NULL THEN 'no_date' WHEN {in_window("moment")} THEN 'kept'
                            ELSE 'outside_window' END
        FROM (SELECT 'listing_calendar' AS source, moment FROM timed_calendar
              UNION ALL SELECT 'listing_reviews', moment FROM timed_reviews)
        UNION ALL
        SELECT 'stations', if(subway_latitude + subway_longitude IS NULL, 'no_coordinates', 'kept')
        FROM located_stations
        UNION ALL
        SELECT 'incidents', CASE WHEN crime_date IS NULL THEN 'no_date'
                                 WHEN NOT {in_window("crime_date")} THEN 'outside_window'
                                 WHEN crime_latitude + crime_longitude IS NULL THEN 'no_coordinates'
                                 WHEN {_IN_CITY_BOUNDS} THEN 'kept' ELSE 'outside_box' END
        FROM parsed_incidents""",
)
