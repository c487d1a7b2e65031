"""Exact sums over the points near each centre, for when both inputs are too large for a cell-by-cell join.

A *tile* is a bucket of centres from one cell. Each position is shuffled once to every tile in range, and no further
shuffle is needed, regardless of density. Within a tile, the centres are bisected recursively. Points in range of all or
none of a subset are resolved in bulk, so only those in a narrow boundary band are compared with individual centres.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr, isnull, pmod, struct, xxhash64

from fairnight.batches import Columns, map_partitions
from fairnight.execution import checkpoint, row_count, union_all
from fairnight.operators.joins import lookup_join
from fairnight.operators.spatial.geometry import in_space, point_columns
from fairnight.operators.spatial.grid import (
    MARGIN_KM,
    cell_of,
    cell_side_for_radius,
    reachable_cells,
)

# Approximate limit on the centres a task holds in memory. Larger cells are salted across several tiles.
TILE_CENTRES = 50_000
# Positions are streamed in chunks of this many batches.
_MAX_BUFFERED_BATCHES = 32
_LEAF_CENTRES = 48
# Up to this many pairs, brute-force comparison is faster than splitting the centres again.
_LEAF_PAIRS = 20_000

# Maps each output column to its radius (as a chord length) and the position column to sum.
Sums = Mapping[str, tuple[float, str]]


def sums_around(
    positions: DataFrame, centres: DataFrame, keys: Sequence[str], sums: Sums
) -> DataFrame:
    """For each centre with coordinates, return its ``keys`` and ``sums`` over the materialized ``at_*`` positions."""
    radius = max(chord for chord, _ in sums.values())
    valid = centres.select(
        struct(*keys).alias("centre"), "latitude", "longitude"
    ).dropna()
    probes = checkpoint(
        in_space(valid, "at").selectExpr(
            "*", f"{cell_of('at', cell_side_for_radius(radius))} AS cell"
        )
    )
    cells = checkpoint(
        probes.groupBy("cell").agg(ceil(count("*") / TILE_CENTRES).alias("tiles"))
    )
    tiled_centres = lookup_join(probes, cells, ["cell"]).withColumn(
        "tile", pmod(xxhash64("centre"), "tiles")
    )
    tiled_positions = lookup_join(
        reachable_cells(positions, "at", radius, "cell"), cells, ["cell"]
    )
    tiled_positions = tiled_positions.withColumn(
        "tile", expr("explode(sequence(0, tiles - 1))")
    )

    num_rows = row_count(probes) + row_count(positions)
    num_partitions = max(
        centres.sparkSession.sparkContext.defaultParallelism,
        num_rows // (2 * TILE_CENTRES),
    )
    combined = (
        union_all([tiled_centres, tiled_positions])
        .drop("tiles")
        .repartition(num_partitions, "cell", "tile")
    )
    centres_first = combined.sortWithinPartitions("cell", "tile", isnull("centre"))
    schema = ", ".join(
        [
            f"centre {dict(probes.dtypes)['centre']}",
            *(f"{name} bigint" for name in sums),
        ]
    )
    return map_partitions(centres_first, partial(_add_up, sums=sums), schema).select(
        "centre.*", *sums
    )


def _add_up(batches: Iterator[pa.RecordBatch], sums: Sums) -> Iterator[Columns]:
    names_by_chord = {
        chord: [name for name in sums if sums[name][0] == chord]
        for chord, _ in sums.values()
    }
    runs = itertools.chain.from_iterable(map(_split_into_runs, batches))
    for _, tile_runs in itertools.groupby(
        runs, lambda run: (run["cell"][0].as_py(), run["tile"][0].as_py())
    ):
        runs_by_type = itertools.groupby(
            tile_runs, lambda run: run["centre"][0].is_valid
        )
        has_centres, first_group = next(runs_by_type)
        if not has_centres:
            continue
        centres = pa.Table.from_batches(list(first_group))
        totals = {name: np.zeros(len(centres), np.int64) for name in sums}
        for chunk in itertools.batched(
            (run for _, group in runs_by_type for run in group), _MAX_BUFFERED_BATCHES
        ):
            points = pa.Table.from_batches(chunk)
            for chord, names in names_by_chord.items():
                weights = np.array(
                    [points[sums[name][1]].fill_null(0).to_numpy() for name in names],
                    float,
                )
                for name, subtotal in zip(
                    names,
                    _sum_within_radius(
                        coordinates(centres), coordinates(points), weights, chord
                    ),
                ):
                    totals[name] += subtotal.astype(np.int64)
        yield {"centre": centres["centre"], **totals}


def _split_into_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices that each hold only centres or only positions of one tile."""
    labels = np.array(
        [batch["cell"], batch["tile"], batch["centre"].is_null().cast("int64")]
    )
    offsets = [0, *np.flatnonzero(np.diff(labels).any(axis=0)) + 1, batch.num_rows]
    return (
        batch.slice(start, end - start) for start, end in itertools.pairwise(offsets)
    )


def coordinates(table: pa.Table) -> np.ndarray:
    """Return the ``at_*`` coordinates as an array with one row per axis."""
    return np.array([table[name].to_numpy() for name in point_columns("at")])


def _sum_within_radius(
    centres: np.ndarray, points: np.ndarray, weights: np.ndarray, chord: float
) -> np.ndarray:
    """Sum each row of ``weights`` over the points at most ``chord`` away from each centre."""
    low = centres.min(axis=1, keepdims=True)
    high = centres.max(axis=1, keepdims=True)
    bounding_radius = np.linalg.norm(high - low) / 2 + MARGIN_KM
    signed_distance = np.sqrt(squared_distances((low + high) / 2, points)[0]) - chord
    totals = np.repeat(
        (weights @ (signed_distance < -bounding_radius))[:, None],
        centres.shape[1],
        axis=1,
    )
    boundary_indices = np.flatnonzero(np.abs(signed_distance) <= bounding_radius)
    if not len(boundary_indices):
        return totals
    points = points.take(boundary_indices, axis=1)
    weights = weights.take(boundary_indices, axis=1)
    if centres.shape[1] <= max(_LEAF_CENTRES, _LEAF_PAIRS // len(boundary_indices)):
        return (
            totals
            + weights @ (squared_distances(centres, points) <= chord**2).astype(float).T
        )
    middle = centres.shape[1] // 2
    order = np.argpartition(centres[np.argmax(high - low)], middle)
    for half in (order[:middle], order[middle:]):
        totals[:, half] += _sum_within_radius(
            centres.take(half, axis=1), points, weights, chord
        )
    return totals


def squared_distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return pairwise squared chord distances, with one row per centre and one column per point."""
    dist_sq = np.zeros((centres.shape[1], points.shape[1]))
    for centre_coords, point_coords in zip(centres, points):
        differences = centre_coords[:, None] - point_coords
        dist_sq += np.square(differences, out=differences)
    return dist_sq
