"""Tests for cleaning and auditing the raw tables. All rows are synthetic."""

from datetime import date, datetime

import pytest

from fairnight.errors import MissingColumnError, MissingInputError
from fairnight.execution import create_small_dataframe
from fairnight.operators import audit, cleaning
from fairnight.settings import BoundingBox, StudyWindow
from fairnight.sources import schemas
from fairnight.sources.inputs import Inputs
from tests.support import collect_by_key, physical_plan, raw_table, collect_tuples

BASE_LISTING = {"price": "$90.00", "latitude": "40.7", "longitude": "-73.9"}
LISTINGS = [
    {
        **BASE_LISTING,
        "id": "1",
        "last_scraped": "2025-04-01",
        "name": "N/A",
        "beds": float("nan"),
        "host_id": 7,
    },
    {
        **BASE_LISTING,
        "id": " 1.0",
        "last_scraped": "2025-04-02",
        "price": "90",
        "host_id": 7,
    },
    {**BASE_LISTING, "id": "2"},
    {**BASE_LISTING, "id": "2", "price": "$95.00"},
    {**BASE_LISTING, "id": "3", "beds": 1.0},
    {**BASE_LISTING, "id": "3", "bedrooms": 1.0},
    {**BASE_LISTING, "id": "4", "latitude": "95"},
    {**BASE_LISTING, "id": "4", "price": "$0.00"},
    {**BASE_LISTING, "id": "nan"},
    {**BASE_LISTING, "id": "5", "longitude": "hidden"},
]


def test_deduplicates_listings_and_drops_conflicting_ids(spark):
    cleaned_df = cleaning.clean_listings(raw_table(spark, schemas.LISTINGS, LISTINGS))
    assert len(cleaned_df.columns) == 44
    assert collect_tuples(cleaned_df, "id", "price", "name", "beds", "host_id") == [
        ("1", 90.0, None, None, "7"),
        ("4", 90.0, None, None, None),
    ]


def test_missing_optional_listing_columns_are_typed_nulls(spark):
    raw_df = create_small_dataframe(
        spark,
        [(1, "$9", 1.5, 2.5)],
        "id bigint, price string, latitude double, longitude double",
    )
    cleaned_df = cleaning.clean_listings(raw_df)
    assert (
        cleaned_df.dtypes
        == cleaning.clean_listings(raw_table(spark, schemas.LISTINGS, [])).dtypes
    )
    assert collect_tuples(
        cleaned_df, "id", "latitude", "accommodates", "amenity_count"
    ) == [("1", 1.5, None, 0)]


@pytest.mark.parametrize(
    ("clean", "table", "column"),
    [
        (cleaning.clean_listings, "listings", "id"),
        (cleaning.clean_listings, "listings", "price"),
        (cleaning.clean_calendar, "listing_calendar", "date"),
        (cleaning.clean_reviews, "listing_reviews", "listing_id"),
        (cleaning.clean_incidents, "incidents", "cmplnt_fr_dt"),
    ],
)
def test_missing_required_column_error_includes_table_and_column(
    spark, clean, table, column
):
    with pytest.raises(MissingColumnError, match=f"{table}.*{column}"):
        clean(raw_table(spark, schemas.RAW_TABLES[table], []).drop(column))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="stations"):
        Inputs(spark, tmp_path)["stations"]


def test_calendar_window_and_price_precedence(spark):
    rows = [
        {"listing_id": "1", "date": "2025-03-31 23:59:59"},
        {
            "listing_id": "2",
            "date": "\t2025-04-01",
            "price": "$90",
            "adjusted_price": "ask",
        },
        {
            "listing_id": "3",
            "date": "\xa02025-04-04",
            "price": "$90",
            "adjusted_price": "N/A",
        },
        {"listing_id": "null", "date": "2026-03-31T00:00:00", "price": "1.#IND"},
        {"listing_id": "5", "date": "2026-03-31 10:00:00"},
    ]
    rows_by_id = collect_by_key(
        cleaning.clean_calendar(raw_table(spark, schemas.CALENDAR, rows)), "listing_id"
    )
    assert {
        listing_id: (row.date, row.calendar_price, row.is_weekend)
        for listing_id, row in rows_by_id.items()
    } == {
        "2": (date(2025, 4, 1), None, 0),
        "3": (date(2025, 4, 4), 90.0, 1),
        None: (date(2026, 3, 31), None, 0),
    }


def test_calendar_requires_only_listing_id_and_date(spark):
    raw_df = create_small_dataframe(
        spark, [(8, date(2020, 2, 29))], "listing_id bigint, date date"
    )
    cleaned_df = cleaning.clean_calendar(
        raw_df, StudyWindow(date(2020, 1, 1), date(2020, 12, 31))
    )
    assert collect_tuples(cleaned_df) == [("8", date(2020, 2, 29), None, None, 1, None)]


def test_review_scan_uses_predicate_pushdown_and_column_pruning(spark, small_folder):
    plan = physical_plan(
        cleaning.clean_reviews(Inputs(spark, small_folder)["listing_reviews"])
    )
    assert "GreaterThanOrEqual(date,2025-04-01)" in plan
    assert "comments" not in plan


def test_station_coordinates_come_from_one_source_per_table(spark):
    rows = [(1, "1", "2", "POINT (4 3)"), (2, "hidden", "2", "POINT (6 5)")]
    raw_df = create_small_dataframe(
        spark, rows, "station_id bigint, LAT string, Long string, `The Location` string"
    )
    columns = ("station_id", "subway_latitude", "subway_longitude")
    assert collect_tuples(cleaning.clean_stations(raw_df), *columns) == [(1, 1.0, 2.0)]
    assert collect_tuples(cleaning.clean_stations(raw_df.drop("Long")), *columns) == [
        (1, 3.0, 4.0),
        (2, 5.0, 6.0),
    ]
    assert cleaning.clean_stations(raw_df.select("station_id")).isEmpty()


def test_incidents_with_column_aliases_are_filtered_by_bounding_box_and_flagged(spark):
    rows = [
        (
            "1999-01-01",
            "2025-05-01",
            "\xa0robbery\t",
            "Felony ",
            "park",
            "POINT (-74.30 40.45)",
        ),
        (
            "1999-01-01",
            "2025-05-02",
            "GRAND LARCENY!",
            None,
            "VIOLATION",
            "POINT (-73.65 40.95)",
        ),
        ("2025-05-01", "2025-05-03", "BURGLARY", "FELONY", None, "POINT (0 0)"),
    ]
    schema = "date string, Occurrence_Date string, offense string, law_cat string, category string, geo string"
    raw_df = create_small_dataframe(spark, rows, schema)
    assert collect_tuples(
        cleaning.clean_incidents(raw_df).drop(
            "cmplnt_num", "crime_latitude", "crime_longitude"
        )
    ) == [
        (datetime(2025, 5, 1), "ROBBERY", "FELONY", 1, 0, 1, 0, 0),
        (datetime(2025, 5, 2), "GRAND LARCENY!", None, 0, 0, 0, 0, 0),
    ]
    assert collect_tuples(
        cleaning.clean_incidents(raw_df, city=BoundingBox(-1, 1, -1, 1)),
        "property_crime_flag",
    ) == [(1,)]


def test_audit_assigns_one_outcome_per_listing_row(spark):
    empty_tables = {
        name: raw_table(spark, schema, [])
        for name, schema in schemas.RAW_TABLES.items()
    }
    inputs = Inputs(
        spark,
        **{**empty_tables, "listings": raw_table(spark, schemas.LISTINGS, LISTINGS)},
    )
    assert dict(
        collect_tuples(audit.cleaning_outcomes(inputs), "outcome", "row_count")
    ) == {
        "kept": 2,
        "repeat": 1,
        "conflict": 4,
        "no_id": 1,
        "no_price": 1,
        "no_coordinates": 1,
    }
