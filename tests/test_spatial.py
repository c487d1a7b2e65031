"""Tests for distance joins and clustering against brute-force pairwise reference implementations."""

import numpy as np
import pytest

from fairnight.execution import create_small_dataframe
from fairnight.operators import estimates, surroundings
from fairnight.operators.comparables import nearest_comparables
from fairnight.operators.spatial.dbscan import dbscan
from fairnight.operators.spatial.nearest import NearestFinder
from fairnight.operators.spatial.radius import LEAF_POSITIONS, RadiusCounter, Within
from fairnight.settings import Density
from tests.support import (
    assert_same_rows,
    collect_by_key,
    haversine_km,
    physical_plan,
    collect_tuples,
)

RADIUS_COUNT_SPECS = {
    "near": Within(0.5),
    "far": Within(1.0),
    "odd": Within(1.0, "int(id) % 2"),
}
DEGREES_PER_KM = 1 / 111.195


def make_blob(rng, latitude, longitude, spread_km, size):
    return (
        rng.normal([latitude, longitude], spread_km * DEGREES_PER_KM, (size, 2))
    ).tolist()


def table(spark, positions):
    rows = [(str(i), *position) for i, position in enumerate(positions)]
    return create_small_dataframe(
        spark, rows, "id string, latitude double, longitude double"
    )


def make_edge_case_positions(seed, density):
    """Generate positions covering a city with a dense block and duplicates, the antimeridian, a pole and a distant outlier."""
    rng = np.random.default_rng(seed)
    return [
        *make_blob(rng, 40.7, -73.9, 3, 150),
        *make_blob(rng, 40.7, -73.9, 0.4, density),
        *make_blob(rng, 40.704, -73.9, 0.01, density // 4),
        *[(40.71, -73.9)] * 40,
        *(
            (lat, (lon + 180) % 360 - 180)
            for lat, lon in make_blob(rng, -16.8, 180, 0.5, 30)
        ),
        *(
            (90 - rng.random() * DEGREES_PER_KM, rng.uniform(-180, 180))
            for _ in range(20)
        ),
        (float(seed), 0.0),
    ]


def expected_counts(centres, points):
    distances = haversine_km(centres, points)
    is_odd = np.arange(len(points)) % 2 == 1
    masks = [distances <= 0.5, distances <= 1, (distances <= 1) & is_odd]
    return [
        (str(i), *(int(mask[i].sum()) for mask in masks)) for i in range(len(centres))
    ]


@pytest.mark.parametrize("density", [40, 3000])
def test_radius_counts(spark, density):
    centres = make_edge_case_positions(1, 100)
    points = make_edge_case_positions(2, density)
    result = RadiusCounter(table(spark, points), RADIUS_COUNT_SPECS).around(
        table(spark, centres), ["id"]
    )
    assert_same_rows(result.collect(), expected_counts(centres, points))
    assert "NestedLoop" not in physical_plan(
        result
    ) and "Cartesian" not in physical_plan(result)


def test_dense_hotspot_uses_one_join_per_grid_level(spark):
    rng = np.random.default_rng(5)
    points = [
        *make_blob(rng, 40.7, -73.9, 5, 2000),
        *make_blob(rng, 40.7, -73.9, 0.0003, 600),
    ]
    centres = [
        *make_blob(rng, 40.7, -73.9, 1, 100),
        (40.7 + DEGREES_PER_KM, -73.9),
        (40.7 - DEGREES_PER_KM / 2, -73.9),
    ]
    counter = RadiusCounter(table(spark, points), RADIUS_COUNT_SPECS)
    result = counter.around(table(spark, centres), ["id"])
    assert (
        5
        <= physical_plan(result).count("Join")
        == counter.grid.leaf_level(LEAF_POSITIONS) + 1
        <= 8
    )
    assert_same_rows(result.collect(), expected_counts(centres, points))


@pytest.mark.parametrize("tile_centres", [7, 1000])
def test_large_input_counts_are_exact_without_per_level_joins(
    spark, monkeypatch, tile_centres
):
    monkeypatch.setattr("fairnight.operators.spatial.radius.JOINED_POSITIONS", 1000)
    monkeypatch.setattr("fairnight.operators.spatial.tiles.TILE_CENTRES", tile_centres)
    centres = make_edge_case_positions(1, 800)
    points = make_edge_case_positions(2, 3000)
    result = RadiusCounter(table(spark, points), RADIUS_COUNT_SPECS).around(
        table(spark, [*centres, (None, 1.0)]), ["id"]
    )
    assert physical_plan(result).count("Join") == 2
    assert_same_rows(result.collect(), expected_counts(centres, points))


def test_nearest_comparables_match_brute_force(spark, any_size):
    positions = make_edge_case_positions(7, 200)
    room_types = [
        "alone",
        "pair",
        "pair",
        *("ab"[i % 3 == 0] for i in range(len(positions) - 3)),
    ]
    rows = [
        (str(i), room_types[i], *position, 50.0 + i % 37)
        for i, position in enumerate(positions)
    ]
    schema = "id string, room_type string, latitude double, longitude double, effective_price double"
    result = nearest_comparables(
        create_small_dataframe(spark, [*rows, ("free", "a", 40.71, -73.9, 0.0)], schema)
    )

    expected = []
    for (listing_id, room_type, *_, price), distances_km in zip(
        rows, haversine_km(positions, positions)
    ):
        candidates = (
            row for row in rows if row[1] == room_type and row[0] != listing_id
        )
        nearest = sorted(
            candidates, key=lambda row: (round(distances_km[int(row[0])] * 1e6), row[0])
        )[:10]
        ids = [row[0] for row in nearest]
        median_price = nearest and float(np.median([row[-1] for row in nearest]))
        stats = (
            (
                " | ".join(ids),
                distances_km[list(map(int, ids))].max(),
                median_price,
                median_price / price,
            )
            if ids
            else [None] * 4
        )
        expected.append((listing_id, price, len(ids), *stats))
    assert_same_rows(result.collect(), expected)


def test_radius_counts_without_broadcasts(spark, as_if_huge):
    centres = make_edge_case_positions(3, 100)
    points = make_edge_case_positions(4, 400)
    result = RadiusCounter(table(spark, points), RADIUS_COUNT_SPECS).around(
        table(spark, centres), ["id"]
    )
    assert_same_rows(result.collect(), expected_counts(centres, points))


def test_within_reach_prunes_only_centres_without_nearby_points(spark):
    centres = make_edge_case_positions(15, 100)
    points = make_edge_case_positions(16, 0)[::4]
    candidates = collect_by_key(
        RadiusCounter(table(spark, points), RADIUS_COUNT_SPECS).within_reach(
            table(spark, centres)
        )
    )
    assert {
        centre_id
        for centre_id, _, far_count, _ in expected_counts(centres, points)
        if far_count
    } <= candidates.keys()
    assert len(candidates) < len(centres)


def assert_nearest(spark, centres, points):
    result = NearestFinder.of(table(spark, points)).distances(
        table(spark, centres), ["id"], "km"
    )
    min_distances = haversine_km(centres, points).min(axis=1)
    assert_same_rows(
        result.collect(),
        [(str(i), float(distance_km)) for i, distance_km in enumerate(min_distances)],
    )


@pytest.mark.parametrize("density", [8, 1500])
def test_nearest_distances_have_unbounded_search_radius(spark, density):
    assert_nearest(
        spark,
        [*make_edge_case_positions(5, 100), (-40.0, 106.0)],
        make_edge_case_positions(6, density),
    )


def test_nearest_distances_without_broadcasts(spark, as_if_huge):
    assert_nearest(
        spark, make_edge_case_positions(7, 100), make_edge_case_positions(8, 100)
    )


def test_without_stations_distance_is_null_and_counts_are_zero(spark):
    stations_df = create_small_dataframe(
        spark, [], "subway_latitude double, subway_longitude double"
    )
    assert collect_tuples(
        surroundings.TransitMap(stations_df).features(table(spark, [(40.7, -73.9)]))
    ) == [("0", None, 0, 0)]


def test_approximate_counts_stay_within_fifty_metre_tolerance(spark):
    centres = make_edge_case_positions(9, 200)
    points = make_edge_case_positions(10, 2000)
    incidents_df = table(spark, points).toDF(
        "number", "crime_latitude", "crime_longitude"
    )
    result = collect_by_key(
        estimates.incident_counts(table(spark, centres), incidents_df)
    )
    for i, distances in enumerate(haversine_km(centres, points)):
        for radius, count in zip((0.5, 1.0), result[str(i)][1:3]):
            assert (
                (distances <= radius - 0.05).sum()
                <= count
                <= (distances <= radius + 0.05).sum()
            )


def reference_dbscan(positions, density):
    """Run sequential DBSCAN, expanding one cluster at a time and visiting points in lexicographic ID order."""
    neighbours = [
        np.flatnonzero(row)
        for row in haversine_km(positions, positions) <= density.radius_km
    ]
    is_core = [len(neighbour_ids) >= density.min_points for neighbour_ids in neighbours]
    labels, cluster_id = {}, 0
    for start in sorted(range(len(positions)), key=str):
        if is_core[start] and start not in labels:
            frontier = [start]
            while frontier:
                unvisited = [
                    point for point in neighbours[frontier.pop()] if point not in labels
                ]
                labels.update(dict.fromkeys(unvisited, cluster_id))
                frontier += [point for point in unvisited if is_core[point]]
            cluster_id += 1
    return [
        (
            str(point),
            labels.get(point, -1),
            "core" if is_core[point] else "border" if point in labels else "noise",
        )
        for point in range(len(positions))
    ]


def assert_clusters(spark, positions, density=Density()):
    assert_same_rows(
        dbscan(table(spark, positions), density).collect(),
        reference_dbscan(positions, density),
    )


@pytest.mark.parametrize("density", [Density(), Density(0.3, 3), Density(0.5, 1)])
def test_dbscan_on_scattered_points(spark, density):
    scattered_points = make_blob(np.random.default_rng(11), 40.7, -73.9, 6, 900)
    assert_clusters(spark, scattered_points + make_edge_case_positions(12, 40), density)


def test_dbscan_merges_dense_blobs_only_if_a_pair_is_within_radius(spark):
    rng = np.random.default_rng(13)
    offsets_km = np.cumsum([0, 0.85, 0.88, 0.9, 0.92, 0.95, 1.2])
    assert_clusters(
        spark,
        [
            point
            for offset in offsets_km
            for point in make_blob(
                rng, 40.7 + offset * DEGREES_PER_KM, -73.9, 0.02, 300
            )
        ],
    )


def test_dbscan_without_broadcasts(spark, as_if_huge):
    chain = [(40 + 0.35 * step * DEGREES_PER_KM, -73.0) for step in range(40)]
    assert_clusters(spark, chain + make_edge_case_positions(14, 150))


@pytest.mark.parametrize("size", [0, 4, 5])
def test_dbscan_counts_duplicate_points_individually(spark, size):
    assert_clusters(spark, [(40.7, -73.9)] * size)
