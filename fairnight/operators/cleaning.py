"""Parse and clean raw tables into typed rows.

Each input has a ``parse_`` step that keeps every row and a ``clean_`` step that drops invalid rows, so
that the input audit can explain every dropped row using the same rules.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, upper

from fairnight.errors import MissingColumnError
from fairnight.execution import checkpoint, with_expensive_columns
from fairnight.functions import parsing
from fairnight.functions.numeric import indicator
from fairnight.settings import BoundingBox, StudyWindow
from fairnight.sources import schemas
from fairnight.sources.columns import (
    resolve_text_column,
    conform_to_schema,
    resolve_coordinates,
    resolve_column_alias,
    get_existing_columns,
    require_columns,
    normalize_nulls,
)

LISTING_RATES = ("host_response_rate", "host_acceptance_rate")
LISTING_FLAGS = ("host_is_superhost", "host_identity_verified", "instant_bookable")
PARSED_LISTING_FIELDS = (
    "id",
    "price",
    "latitude",
    "longitude",
    *LISTING_RATES,
    *LISTING_FLAGS,
    "amenity_count",
)

# Exclude the scrape date so that two scrapes of an unchanged listing count as duplicates.
_LISTING_SOURCES = {
    name: "string" if name == "host_id" else dtype
    for name, dtype in schemas.LISTINGS.items()
    if name != "last_scraped"
}
LISTING_COLUMNS = tuple(
    column
    for name in _LISTING_SOURCES
    for column in ((name, "amenity_count") if name == "amenities" else (name,))
)

# Column aliases used by different data providers, in order of preference.
LATITUDE_ALIASES = ("latitude", "lat")
LONGITUDE_ALIASES = ("longitude", "lon", "long")
STATION_LATITUDE_ALIASES = ("gtfs_latitude", *LATITUDE_ALIASES)
STATION_LONGITUDE_ALIASES = ("gtfs_longitude", *LONGITUDE_ALIASES)
INCIDENT_DATE_ALIASES = ("cmplnt_fr_dt", "complaint_date", "occurrence_date", "date")
OFFENCE_ALIASES = ("ofns_desc", "offense_description", "offense", "ofns")
LEGAL_CATEGORY_ALIASES = ("law_cat_cd", "law_category", "law_cat", "category")
REVIEWER_ALIASES = ("reviewer_id", "reviewer_name")

# Police offence descriptions classified as violent crime or property crime.
VIOLENT_OFFENCES = (
    "ROBBERY",
    "FELONY ASSAULT",
    "RAPE",
    "MURDER & NON-NEGL. MANSLAUGHTER",
)
PROPERTY_OFFENCES = (
    "BURGLARY",
    "GRAND LARCENY",
    "PETIT LARCENY",
    "GRAND LARCENY OF MOTOR VEHICLE",
)


def in_window(time_col: str, window: StudyWindow) -> Column:
    """Check whether a timestamp is in the window. Times after 00:00 on the last day are excluded."""
    return expr(
        f"{time_col} >= TIMESTAMP_NTZ '{window.start}' AND {time_col} <= TIMESTAMP_NTZ '{window.end}'"
    )


def in_city(latitude_col: str, longitude_col: str, city: BoundingBox) -> Column:
    """Check whether coordinates are within the city's bounding box."""
    return col(latitude_col).between(city.south, city.north) & col(
        longitude_col
    ).between(city.west, city.east)


def _prefilter_by_window(
    raw: DataFrame, date_col: str | None, window: StudyWindow
) -> DataFrame:
    """Drop rows whose date string sorts outside the window, before parsing.

    The predicate is pushed down to the file scan. Strings that do not start with a digit may be padded, so they are kept.
    """
    if dict(raw.dtypes).get(date_col) != "string":
        return raw
    column = schemas.quoted(date_col)
    end_exclusive = window.end + timedelta(days=1)
    return raw.filter(
        f"({column} >= '{window.start}' AND {column} < '{end_exclusive}') OR {column} < '0' OR {column} >= ':'"
    )


def parse_listings(raw: DataFrame) -> DataFrame:
    """Parse raw listings without dropping rows. Missing optional columns are filled with null."""
    require_columns(raw, "listings", ["id", "price"])
    core_exprs = {
        "id": parsing.parse_key("id"),
        "price": parsing.parse_money("price"),
        "latitude": parsing.parse_number("latitude"),
        "longitude": parsing.parse_number("longitude"),
    }
    detail_exprs = {
        **{name: parsing.parse_percent(name) for name in LISTING_RATES},
        **{name: parsing.parse_flag(name) for name in LISTING_FLAGS},
    }
    # Parse in two steps to keep each generated method small enough for the JVM to compile.
    df = with_expensive_columns(
        normalize_nulls(conform_to_schema(raw, _LISTING_SOURCES), core_exprs),
        core_exprs,
    )
    df = with_expensive_columns(
        normalize_nulls(df, _LISTING_SOURCES.keys() - core_exprs.keys()), detail_exprs
    )
    return df.withColumn(
        "amenity_count", parsing.count_list_items("amenities")
    ).selectExpr(*LISTING_COLUMNS)


def listing_rejection_reason() -> Column:
    """Return the rejection reason for a parsed listing row, or null if it is valid."""
    return expr("""CASE WHEN id IS NULL THEN 'no_id'
                WHEN (price > 0) IS NOT TRUE THEN 'no_price'
                WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates' END""")


def listing_fingerprint() -> Column:
    """Return a 64-bit hash of a whole parsed listing row. ``xxhash64`` skips nulls, so null flags are hashed too."""
    return expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in _LISTING_SOURCES)})"
    )


def clean_listings(raw: DataFrame) -> DataFrame:
    """Return one row per listing that has a positive price and coordinates.

    Identical rows are deduplicated. An id with conflicting rows is dropped, since there is no way to tell which
    is correct. Both are handled in one aggregation, so even a hot key is reduced before the shuffle, and columns
    that the caller does not select are not shuffled at all.
    """
    return consistent_listings(tally_listings(raw))


def tally_listings(raw: DataFrame) -> DataFrame:
    """Aggregate valid listings to one row per id, with the minimum and maximum row fingerprint."""
    valid_df = (
        parse_listings(raw)
        .filter(listing_rejection_reason().isNull())
        .withColumn("_least_print", listing_fingerprint())
    )
    return combine_listing_tallies(
        valid_df.withColumn("_greatest_print", col("_least_print"))
    )


def combine_listing_tallies(stacked: DataFrame) -> DataFrame:
    """Merge a union of partial listing aggregates."""
    min_exprs = (
        expr(f"min({name}) AS {name}")
        for name in (*LISTING_COLUMNS, "_least_print")
        if name != "id"
    )
    return stacked.groupBy("id").agg(
        *min_exprs, expr("max(_greatest_print) AS _greatest_print")
    )


def consistent_listings(tally: DataFrame) -> DataFrame:
    """Keep the aggregated listings whose source rows all have the same fingerprint."""
    return tally.filter("_least_print = _greatest_print").drop(
        "_least_print", "_greatest_print"
    )


def listing_positions(raw: DataFrame) -> DataFrame:
    """Return the id and coordinates of each cleaned listing, checkpointed for the spatial joins."""
    return checkpoint(clean_listings(raw).select("id", "latitude", "longitude"))


def candidate_positions(raw: DataFrame) -> DataFrame:
    """Like ``listing_positions``, but may include ids that cleaning drops for conflicting rows.

    Reads only four narrow columns, so the spatial joins do not have to wait for the cleaned listings.
    """
    parsed_df = parse_listings(
        raw.select(get_existing_columns(raw, ["id", "price", "latitude", "longitude"]))
    )
    coordinates = expr("min(latitude) AS latitude"), expr("min(longitude) AS longitude")
    return checkpoint(
        parsed_df.filter(listing_rejection_reason().isNull())
        .groupBy("id")
        .agg(*coordinates)
    )


def _with_time(raw: DataFrame, table_name: str, schema: schemas.Schema) -> DataFrame:
    require_columns(raw, table_name, ["listing_id", "date"])
    return with_expensive_columns(
        conform_to_schema(raw, schema), {"time": parsing.parse_time("date")}
    )


def parse_calendar(raw: DataFrame) -> DataFrame:
    """Parse the ``time`` of every calendar row, leaving ``listing_id`` and ``calendar_price`` as strings.

    An adjusted price overrides the regular price even if it later fails to parse.
    """
    return normalize_nulls(
        _with_time(raw, "listing_calendar", schemas.CALENDAR), ["adjusted_price"]
    ).select(
        "listing_id",
        "time",
        expr("coalesce(adjusted_price, price) AS calendar_price"),
        parsing.parse_flag("available").alias("is_available"),
        indicator(parsing.is_weekend_night("time")).alias("is_weekend"),
        "minimum_nights",
    )


def calendar_in_window(raw: DataFrame, window: StudyWindow) -> DataFrame:
    """Return the output of ``parse_calendar`` filtered to the window."""
    return parse_calendar(_prefilter_by_window(raw, "date", window)).filter(
        in_window("time", window)
    )


def parse_key_and_price(df: DataFrame) -> DataFrame:
    """Parse the columns that ``parse_calendar`` leaves as strings. This is much cheaper after aggregation."""
    parse_exprs = {
        "listing_id": parsing.parse_key("listing_id"),
        "calendar_price": parsing.parse_money("calendar_price"),
    }
    return with_expensive_columns(normalize_nulls(df, parse_exprs), parse_exprs)


def clean_calendar(raw: DataFrame, window: StudyWindow = StudyWindow()) -> DataFrame:
    """Return the parsed calendar rows in the window, keeping duplicates and null keys."""
    return parse_key_and_price(calendar_in_window(raw, window)).selectExpr(
        "listing_id",
        "date(time) AS date",
        "calendar_price",
        "is_available",
        "is_weekend",
        "minimum_nights",
    )


def parse_reviews(raw: DataFrame) -> DataFrame:
    """Parse every review into ``listing_id``, ``time`` and ``reviewer`` (the id column, else name column, else null)."""
    reviewer_col = resolve_column_alias(raw, REVIEWER_ALIASES) or REVIEWER_ALIASES[0]
    schema = {
        "listing_id": "string",
        "date": "string",
        reviewer_col: dict(raw.dtypes).get(reviewer_col, "string"),
    }
    return normalize_nulls(_with_time(raw, "listing_reviews", schema)).select(
        parsing.parse_key("listing_id").alias("listing_id"),
        "time",
        col(reviewer_col).alias("reviewer"),
    )


def clean_reviews(raw: DataFrame, window: StudyWindow = StudyWindow()) -> DataFrame:
    """Return the parsed reviews in the window, keeping duplicates and null keys."""
    return parse_reviews(_prefilter_by_window(raw, "date", window)).filter(
        in_window("time", window)
    )


def parse_stations(raw: DataFrame) -> DataFrame:
    """Resolve the coordinates of every station row."""
    df = normalize_nulls(raw)
    latitude, longitude = resolve_coordinates(
        df, STATION_LATITUDE_ALIASES, STATION_LONGITUDE_ALIASES
    )
    stations_df = df.withColumns(
        {"subway_latitude": latitude, "subway_longitude": longitude}
    )
    base_schema = {
        name: schemas.STATIONS[name] for name in ("station_id", "stop_name", "line")
    }
    return conform_to_schema(
        stations_df,
        {**base_schema, "subway_latitude": "double", "subway_longitude": "double"},
    )


def clean_stations(raw: DataFrame) -> DataFrame:
    """Return the station rows that have coordinates. Stops have one row per line and are not deduplicated."""
    return parse_stations(raw).filter(
        "subway_latitude IS NOT NULL AND subway_longitude IS NOT NULL"
    )


def conform_incidents(raw: DataFrame, key: str = "cmplnt_num") -> DataFrame:
    """Map every complaint from provider-specific columns to the standard schema. ``key`` is passed through."""
    if resolve_column_alias(raw, INCIDENT_DATE_ALIASES) is None:
        raise MissingColumnError(
            f"Table incidents lacks a date column, one of {', '.join(INCIDENT_DATE_ALIASES)}"
        )
    df = normalize_nulls(raw)
    latitude, longitude = resolve_coordinates(df, LATITUDE_ALIASES, LONGITUDE_ALIASES)
    timestamp = parsing.parse_time(resolve_text_column(df, INCIDENT_DATE_ALIASES))
    return with_expensive_columns(
        df,
        {
            "crime_date": timestamp,
            "crime_latitude": latitude,
            "crime_longitude": longitude,
        },
    ).select(
        resolve_text_column(df, [key]).alias(key),
        "crime_date",
        resolve_text_column(df, OFFENCE_ALIASES).alias("ofns_desc"),
        resolve_text_column(df, LEGAL_CATEGORY_ALIASES).alias("law_cat_cd"),
        resolve_text_column(df, ["boro_nm"]).alias("boro_nm"),
        "crime_latitude",
        "crime_longitude",
    )


def clean_incidents(
    raw: DataFrame,
    window: StudyWindow = StudyWindow(),
    city: BoundingBox = BoundingBox(),
) -> DataFrame:
    """Filter complaints to the window and city, and add 0/1 offence type flags. Duplicates are kept."""
    conformed_df = conform_incidents(
        _prefilter_by_window(
            raw, resolve_column_alias(raw, INCIDENT_DATE_ALIASES), window
        )
    )
    valid_df = conformed_df.filter(
        in_window("crime_date", window)
        & in_city("crime_latitude", "crime_longitude", city)
    )
    standardised_df = valid_df.select(
        "cmplnt_num",
        "crime_date",
        "crime_latitude",
        "crime_longitude",
        upper(parsing.strip("ofns_desc")).alias("ofns_desc_std"),
        upper(parsing.strip("law_cat_cd")).alias("law_cat_cd_std"),
    )
    offence = col("ofns_desc_std")
    category = col("law_cat_cd_std")
    return standardised_df.withColumns(
        {
            "violent_crime_flag": indicator(offence.isin(*VIOLENT_OFFENCES)),
            "property_crime_flag": indicator(offence.isin(*PROPERTY_OFFENCES)),
            "felony_flag": indicator(category == "FELONY"),
            "misdemeanor_flag": indicator(category == "MISDEMEANOR"),
            "violation_flag": indicator(category == "VIOLATION"),
        }
    )
