"""Exact k-nearest neighbours of every point within its group, with no limit on the search radius.

Each position gets a search radius from its nearest neighbours along a Z-order curve, so the radius is guaranteed to
contain enough points. It probes cells of about that size, and a point is indexed only at the levels that are probed
within its ancestor cell. The cost therefore stays proportional to the number of points, regardless of spatial skew.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, expr, lit, sort_array, struct

from fairnight.batches import Columns, map_partitions
from fairnight.execution import checkpoint, row_count, estimate_task_count
from fairnight.operators.joins import lookup_join
from fairnight.operators.ranking import top_rows_per_group
from fairnight.operators.spatial.geometry import (
    AXES,
    EARTH_RADIUS_KM,
    arc_km,
    in_space,
    point_columns,
    squared_distance,
    sum_of_squares,
)

# Level 0 is a single cell containing the globe. Each level halves the side length, down to 1-2 mm.
_ROOT_KM = 12_800
_LEVELS = 34
# Distances are compared in whole millimetres, so the search radius is padded to include all ties.
_TOLERANCE_KM = 2e-6
_SIDE = f"({_ROOT_KM}D / shiftleft(1L, level))"
# The ``district`` column identifies the ancestor cell this many levels up.
_ANCESTOR_LEVELS = 3
# Shifts and masks for Morton encoding, which moves bit i of an index to bit 3 * i.
_MORTON_MASKS = {
    32: 0x1F00000000FFFF,
    16: 0x1F0000FF0000FF,
    8: 0x100F00F00F00F00F,
    4: 0x10C30C30C30C30C3,
    2: 2**63 // 7,
}


def nearest_neighbours(
    points: DataFrame, group_col: str, k: int, carried: Sequence[str] = ()
) -> DataFrame:
    """Add a ``neighbours`` array with up to ``k`` nearest other points that have the same ``group_col`` value.

    ``points`` should be stored or checkpointed, and have ``latitude``, ``longitude`` and a unique ``id``. Each
    neighbour contains its ``id``, its distance in ``km`` and the ``carried`` columns. Neighbours are sorted by
    distance in whole millimetres, then by id.
    """
    # Fetch one extra neighbour per position, since each point is later removed from its own list.
    limit = k + 1
    keys = [group_col, *point_columns("at")]
    points_xyz = in_space(
        points.selectExpr("struct(*) AS point", group_col, "latitude", "longitude"),
        "at",
    )
    candidates = points_xyz.select(
        *keys, "point.id", *(f"point.{name}" for name in carried)
    )
    candidates = top_rows_per_group(
        candidates.dropna(subset=point_columns("at")), keys, ["id"], limit
    )
    candidates = checkpoint(_sort_by_z_order(checkpoint(candidates), group_col))
    max_rows = row_count(candidates)
    centres = checkpoint(
        _with_search_radius(candidates.select(*keys, "rank"), group_col, limit)
    )
    probes = _explode_search_cells(centres, group_col).withColumnRenamed(
        group_col, "centre_kind"
    )
    ancestors = checkpoint(probes.select("level", "district").distinct())

    levels = lit(
        [row.level for row in ancestors.select("level").distinct().collect()]
    ).cast("array<int>")
    indexed = candidates.drop("rank").withColumn("level", explode(levels))
    indexed = indexed.selectExpr(
        "*",
        *_cell_and_ancestor_keys(
            group_col, [_cell_index(f"at_{axis}") for axis in AXES]
        ),
    )
    indexed = lookup_join(
        indexed,
        ancestors.drop("level"),
        ["district"],
        "left_semi",
        lookup_rows=row_count(ancestors),
    )
    indexed, probes = (df.drop("level", "district") for df in (indexed, probes))
    dist_sq = squared_distance("centre", "at")
    pairs = lookup_join(
        indexed,
        probes,
        ["cell"],
        where=f"{group_col} <=> centre_kind AND {dist_sq} <= reach * reach",
    )
    pairs = pairs.selectExpr(
        group_col,
        *(f"centre_{axis} AS at_{axis}" for axis in AXES),
        "id",
        f"{arc_km(dist_sq)} AS km",
        *carried,
    ).withColumn("mm", expr("floor(km * 1e6 + 0.5)"))
    neighbour_struct = struct("mm", "id", "km", *carried)
    nearest = top_rows_per_group(pairs, keys, ["mm", "id"], limit).groupBy(*keys)
    nearest = nearest.agg(sort_array(collect_list(neighbour_struct)).alias("nearest"))
    knn_expr = (
        f"slice(filter(nearest, other -> other.id <> point.id), 1, {k}) AS neighbours"
    )
    return lookup_join(
        points_xyz, nearest, keys, lookup_rows=max_rows, row_weight=limit
    ).selectExpr("point.*", knn_expr)


def _cell_index(coordinate: str) -> str:
    return f"floor(({coordinate} + {_ROOT_KM / 2}D) / {_SIDE})"


def _cell_and_ancestor_keys(group_col: str, indices: Sequence[str]) -> list[str]:
    ancestor_indices = [f"shiftright({index}, {_ANCESTOR_LEVELS})" for index in indices]
    keys = {"cell": indices, "district": ancestor_indices}
    return [
        f"xxhash64({group_col}, level, {', '.join(key_parts)}) AS {name}"
        for name, key_parts in keys.items()
    ]


def _sort_by_z_order(points: DataFrame, group_col: str) -> DataFrame:
    """Sort materialized points by group and Z-order so that each cell is contiguous. The key needs two longs."""
    half_bits = _LEVELS // 2
    finest = points.withColumn("level", lit(_LEVELS - 1))
    bits = {
        f"_high_{axis}": expr(f"shiftright({_cell_index(f'at_{axis}')}, {half_bits})")
        for axis in AXES
    }
    bits |= {
        f"_low_{axis}": expr(f"{_cell_index(f'at_{axis}')} % {2**half_bits}")
        for axis in AXES
    }
    keyed = finest.withColumns(bits)
    for shift, mask in _MORTON_MASKS.items():
        keyed = keyed.withColumns(
            {
                name: expr(f"({name} | shiftleft({name}, {shift})) & {mask}L")
                for name in bits
            }
        )
    z_order = {
        part: expr(f"4 * {part}_x + 2 * {part}_y + {part}_z")
        for part in ("_high", "_low")
    }
    partitioned = keyed.withColumns(z_order).repartitionByRange(
        estimate_task_count(points), group_col, *z_order
    )
    return partitioned.sortWithinPartitions(group_col, *z_order).select(*points.columns)


def _with_search_radius(sorted_points: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return each position with a search radius (``reach``) covering ``k`` points and the grid ``level`` to probe."""
    half_window = 2 * k
    keys = [group_col, *point_columns("at")]

    def process_slice(table: pa.Table, start: int, end: int) -> Columns:
        rows = table.append_column(
            "reach", pa.array(_compute_search_radii(table, group_col, k, half_window))
        )[start:end]
        deduplicated = rows.filter(rows["rank"].to_numpy() == 1)
        return {name: deduplicated[name] for name in (*keys, "reach")}

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Buffer the trailing rows of each batch, since their window extends into the next batch.
        buffer, start = [], 0
        for batch in batches:
            table = pa.Table.from_batches([*buffer, batch])
            end = max(len(table) - half_window, start)
            yield process_slice(table, start, end)
            start = min(end, half_window)
            buffer = table[end - start :].to_batches()
        if buffer:
            table = pa.Table.from_batches(buffer)
            yield process_slice(table, start, len(table))

    fields = [f"{name} {dtype}" for name, dtype in sorted_points.select(*keys).dtypes]
    level = f"int(greatest(floor(log2({_ROOT_KM / 2}D / reach)), 0)) AS level"
    return map_partitions(
        sorted_points, process_partition, ", ".join([*fields, "reach double"])
    ).selectExpr("*", level)


def _compute_search_radii(
    sorted_points: pa.Table, group_col: str, k: int, half_window: int
) -> np.ndarray:
    """Return radii covering ``k`` same-group points within ``half_window`` rows, or the globe if there are too few."""
    groups = (
        sorted_points[group_col]
        .combine_chunks()
        .dictionary_encode("encode")
        .indices.to_numpy()
    )
    xyz = np.array([sorted_points[name].to_numpy() for name in point_columns("at")])
    window_dist_sq = np.full(
        (len(sorted_points), 2 * half_window + 1), float(_ROOT_KM**2)
    )
    window_dist_sq[:, 0] = 0
    for lag in range(1, half_window + 1):
        dist_sq = np.where(
            groups[lag:] == groups[:-lag],
            ((xyz[:, lag:] - xyz[:, :-lag]) ** 2).sum(axis=0),
            _ROOT_KM**2,
        )
        window_dist_sq[lag:, lag] = window_dist_sq[:-lag, -lag] = dist_sq
    return np.sqrt(np.partition(window_dist_sq, k - 1)[:, k - 1]) + _TOLERANCE_KM


def _explode_search_cells(centres: DataFrame, group_col: str) -> DataFrame:
    """Explode each centre into the cells at its level that may overlap its search area on the Earth's surface."""
    for axis in AXES:
        low = _cell_index(f"at_{axis} - reach")
        high = _cell_index(f"at_{axis} + reach")
        centres = centres.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS index_{axis}"
        )
    origin_dist_sq = sum_of_squares(
        f"(index_{axis} + 0.5D) * {_SIDE} - {_ROOT_KM / 2}D" for axis in AXES
    )
    return centres.filter(
        f"abs(sqrt({origin_dist_sq}) - {EARTH_RADIUS_KM}D) <= 0.87D * {_SIDE}"
    ).selectExpr(
        group_col,
        *(f"at_{axis} AS centre_{axis}" for axis in AXES),
        "reach",
        "level",
        *_cell_and_ancestor_keys(group_col, [f"index_{axis}" for axis in AXES]),
    )
