"""Distances from many centres to a small set of points, such as a city's stations.

The points are broadcast to every task, which avoids replicating each centre across its neighbouring cells.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from fairnight.batches import Columns, map_partitions
from fairnight.execution import has_at_most_rows, row_count, estimate_task_count
from fairnight.operators.spatial.geometry import arc_km, in_space
from fairnight.operators.spatial.tiles import Sums, coordinates, squared_distances

# Maximum number of distinct positions to broadcast.
MAX_BROADCAST_POSITIONS = 1_500
# Up to this many centres, a join is faster than starting Python workers.
JOINED_CENTRES = 100_000
# Number of pairwise distances held in memory at once, sized to fit in the CPU cache.
_MAX_PAIRS_IN_MEMORY = 32_000

# Reduces a matrix of squared chord distances (rows are centres, columns are positions) to one value per centre.
Measure = Callable[[np.ndarray], np.ndarray]


def has_many_centres(centres: DataFrame) -> bool:
    """Return whether there are enough centres for vectorized computation to be cheaper than a grid join."""
    return not has_at_most_rows(centres, JOINED_CENTRES)


def should_broadcast(positions: DataFrame, centres: DataFrame) -> bool:
    """Return whether there are few enough materialized positions, and enough centres, to justify a broadcast."""
    return 0 < row_count(positions) <= MAX_BROADCAST_POSITIONS and has_many_centres(
        centres
    )


def sums_around(
    positions: DataFrame, centres: DataFrame, keys: Sequence[str], sums: Sums
) -> DataFrame:
    """Return ``keys`` and the ``sums`` over the materialized points ``at`` for each centre with non-null coordinates."""
    points = positions.toArrow()

    def make_radius_sum(chord_radius: float, column: str) -> Measure:
        weights = points[column].fill_null(0).to_numpy()
        return lambda squared_chords: (squared_chords <= chord_radius**2) @ weights

    measures = {name: make_radius_sum(*spec) for name, spec in sums.items()}
    return _compute_measures(
        coordinates(points),
        centres.dropna(subset=["latitude", "longitude"]),
        keys,
        measures,
        "bigint",
    )


def nearest_distances(
    positions: DataFrame, centres: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Return each centre's ``keys`` and distance in km to the nearest point ``at`` (null if it has no coordinates)."""
    measures = {output_column: lambda squared_chords: squared_chords.min(axis=1)}
    nearest = _compute_measures(
        coordinates(positions.toArrow()), centres, keys, measures, "double"
    )
    return nearest.withColumn(output_column, expr(arc_km(output_column)))


def _compute_measures(
    points: np.ndarray,
    centres: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    dtype: str,
) -> DataFrame:
    chunk_size = max(_MAX_PAIRS_IN_MEMORY // points.shape[1], 1)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            centre_coords, results = coordinates(pa.Table.from_batches([batch])), {
                name: [] for name in measures
            }
            for start in range(0, batch.num_rows, chunk_size):
                squared_chords = squared_distances(
                    centre_coords[:, start : start + chunk_size], points
                )
                for name, chunks in results.items():
                    chunks.append(measures[name](squared_chords))
            values = {
                name: pa.array(np.concatenate(chunks), from_pandas=True)
                for name, chunks in results.items()
            }
            yield {"centre": batch["centre"], **values}

    cartesian = in_space(
        centres.select(struct(*keys).alias("centre"), "latitude", "longitude"), "at"
    )
    if cartesian.rdd.getNumPartitions() < (
        task_count := estimate_task_count(cartesian)
    ):
        cartesian = cartesian.repartition(task_count, "centre")
    schema = ", ".join(
        [
            f"centre {dict(cartesian.dtypes)['centre']}",
            *(f"{name} {dtype}" for name in measures),
        ]
    )
    return map_partitions(cartesian, process_batches, schema).select(
        "centre.*", *measures
    )
