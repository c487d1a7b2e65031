"""Test nearest-neighbour search on inputs that span multiple Arrow batches."""

import numpy as np

from fairnight.execution import checkpoint, create_small_dataframe
from fairnight.operators.spatial.neighbours import nearest_neighbours
from tests.support import collect_by_key, haversine_km, shuffled_bytes


def test_neighbours_are_exact_across_arrow_batches_with_bounded_shuffle(spark):
    positions = np.random.default_rng(0).normal([40.7, -73.9], 0.03, (3000, 2))
    rows = [
        (point_id, None, *position)
        for point_id, position in enumerate(positions.tolist())
    ]
    points = checkpoint(
        create_small_dataframe(
            spark, rows, "id int, kind string, latitude double, longitude double"
        )
    )
    results_by_id = {}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        shuffle_size = shuffled_bytes(
            spark,
            lambda: results_by_id.update(
                collect_by_key(nearest_neighbours(points, "kind", 2))
            ),
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = np.argsort(
        np.floor(haversine_km(positions, positions) * 1e6 + 0.5), kind="stable"
    )[:, 1:3]
    assert [
        [neighbour.id for neighbour in results_by_id[point_id].neighbours]
        for point_id in range(3000)
    ] == expected.tolist()
    assert shuffle_size < 600 * 3000
