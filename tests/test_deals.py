"""Tests for bookable stays and deal hotspots, using synthetic listings and the CLI."""

import math
from datetime import date

import pytest

from fairnight.__main__ import main
from fairnight.execution import create_small_dataframe
from fairnight.operators.hotspots import deal_hotspots
from fairnight.operators.stays import cheapest_stays
from fairnight.queries.tables import workspace_with_scored_table
from fairnight.sources import schemas
from fairnight.sources.workspace import SCORED_TABLE
from tests.support import assert_same_rows, collect_by_key, raw_table, collect_tuples

LOCATIONS_SCHEMA = (
    "id string, latitude double, longitude double, undervalued_candidate int"
)


def test_stay_requires_every_night_to_be_bookable(spark):
    nights_by_listing = {
        "tie": [(1, "0.1"), (2, "0.2"), (3, "0.15"), (4, "0.15")],
        "gaps": [
            (1, "9"),
            (3, "9"),
            (4, "0"),
            (5, "9"),
            (6, "ask"),
            (7, "9"),
            (8, "9", "f"),
            (9, "9"),
        ],
        "rooms": [
            (1, "50"),
            (1, "10", "f"),
            (1, "20", "t", 3),
            (2, "40"),
            (2, "30"),
            (3, "99"),
        ],
        "brief": [(1, "10"), (2, "10"), (3, "10")],
        "unlisted": [(1, "10"), (2, "10")],
    }
    columns = "date", "price", "available", "minimum_nights"
    rows = (
        {
            "listing_id": listing_id,
            "available": "t",
            **dict(zip(columns, (f"2025-05-0{day}", *rest))),
        }
        for listing_id in nights_by_listing
        for day, *rest in nights_by_listing[listing_id]
    )
    max_nights = {"tie": None, "gaps": 9, "rooms": 3, "brief": 2, "closed": None}
    scored_df = create_small_dataframe(
        spark, max_nights.items(), "id string, maximum_nights bigint"
    )
    scored_df = scored_df.selectExpr(
        "*", "60D AS predicted_price", "1 AS undervalued_candidate"
    )
    stays_df = cheapest_stays(
        scored_df, raw_table(spark, schemas.CALENDAR, rows), [3, 2, 2]
    ).drop("undervalued_candidate")

    check_in = date(2025, 5, 1)
    expected = [
        ("tie", 2, 3, check_in, 0.3, 400),
        ("tie", 3, 2, check_in, 0.45, 400),
        ("brief", 2, 2, check_in, 20, 6),
    ]
    expected += [
        ("rooms", 2, 2, check_in, 80, 1.5),
        ("rooms", 3, 1, check_in, 149, 180 / 149),
    ]
    unbookable_stays = (
        ("brief", 3),
        ("gaps", 2),
        ("gaps", 3),
        ("closed", 2),
        ("closed", 3),
    )
    assert_same_rows(
        stays_df.collect(),
        expected + [(*stay, 0, None, None, None) for stay in unbookable_stays],
    )


def test_dense_area_is_not_a_hotspot_without_elevated_deal_rate(spark):
    # Each area is (km north, listing count, deal count). Areas "m" and "z" are within walking distance of each other.
    areas = {
        "crowd": (0, 400, 30),
        "m": (5, 10, 8),
        "z": (5.7, 10, 7),
        "b": (9, 6, 5),
        "quiet": (20, 74, 0),
    }
    rows = [
        (f"{name}{i}", 40 + north_km / 111.2, -74.0, int(i < deal_count))
        for name, (north_km, listing_count, deal_count) in areas.items()
        for i in range(listing_count)
    ]
    rows_by_id = collect_by_key(
        deal_hotspots(
            create_small_dataframe(
                spark, [*rows, ("nowhere", None, None, 1)], LOCATIONS_SCHEMA
            )
        )
    )
    zones = {
        (listing_id.rstrip("0123456789"), row.zone_id)
        for listing_id, row in rows_by_id.items()
    }
    assert zones == {("b", 0), ("m", 1), ("z", 1), ("crowd", None), ("quiet", None)}
    assert rows_by_id["z9"][1:5] == pytest.approx(
        (20, 15, 7.5, 13 / math.sqrt(0.1 * 0.9 * 20 * 480 / 499))
    )


def test_hotspot_scores_are_null_without_deals(spark):
    hotspots_df = deal_hotspots(
        create_small_dataframe(spark, [("only", 40.0, -74.0, 0)], LOCATIONS_SCHEMA)
    )
    assert collect_tuples(hotspots_df) == [("only", 1, 0, None, None, None)]


def test_cli_commands_write_one_row_per_scored_listing(spark, small_folder):
    workspace = workspace_with_scored_table(spark, small_folder, clustered=False)
    expected_ids = collect_tuples(workspace.table(SCORED_TABLE).read(), "id")
    for command, table in (
        ("explain", "price_explanations"),
        ("stays --nights 3", "stays"),
        ("hotspots", "hotspots"),
    ):
        assert (
            main(
                [*command.split(), "--input", small_folder, "--output", workspace.root]
            )
            == 0
        )
        assert collect_tuples(workspace.table(table).read(), "id") == expected_ids
