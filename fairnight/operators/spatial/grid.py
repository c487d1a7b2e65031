"""A hierarchical grid of cubic cells that turns distance predicates into equi-joins.

The caller sets the cell side length at level 0. Each higher level divides it by four, and negative
levels are coarser. Only occupied cells have rows, so deeper levels add cost only where points are dense.
"""

import itertools
import math
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fairnight.execution import checkpoint, inherit_row_bound, row_count, union_all
from fairnight.operators.joins import lookup_join
from fairnight.operators.spatial.geometry import (
    AXES,
    EARTH_RADIUS_KM,
    box,
    in_space,
    point_columns,
    squared_span,
    sum_of_squares,
)

BRANCHING = 4
SURROUNDING_CELLS = 27
# Cells at this level are far smaller than the coordinate precision, so further subdivision has no benefit.
DEEPEST_LEVEL = 12
# Tolerance that prevents missed neighbours from floating-point error at cell boundaries.
MARGIN_KM = 1e-7
# The grid origin is a corner outside the Earth, so that a single coarse cell covers the whole globe.
_CORNER_KM = 6400
_BITS_PER_AXIS = 21
# Number of levels whose occupancy is computed per job when searching for the leaf level.
_OCCUPANCY_LEVELS = 3
# Minimum side length (about 6 m) at which a cell's three indices can be packed into one long.
SMALLEST_PACKED_SIDE_KM = 2 * _CORNER_KM / 2**_BITS_PER_AXIS

Step = tuple[int, int, int]


def cell_of(prefix: str, side_km: float) -> str:
    """Return SQL for the key of the cell that contains a point.

    The indices of the finest cells are hashed instead of bit-packed. A hash collision can only add a
    false-positive candidate, which the distance predicate rejects.
    """
    x, y, z = (
        f"floor(({prefix}_{axis} + {_CORNER_KM}) * {1 / side_km}D)" for axis in AXES
    )
    if side_km < SMALLEST_PACKED_SIDE_KM:
        return f"xxhash64({x}, {y}, {z})"
    # A non-nullable join key lets Spark use its specialized hash table for longs.
    return f"coalesce(shiftleft({x}, {2 * _BITS_PER_AXIS}) | shiftleft({y}, {_BITS_PER_AXIS}) | {z}, -1L)"


def with_cell(df: DataFrame, side_km: float, output_column: str) -> DataFrame:
    """Add the cell key for each row's ``latitude`` and ``longitude`` as ``output_column``."""
    cartesian = in_space(
        df.selectExpr("struct(*) AS original", "latitude", "longitude"), "at"
    )
    return cartesian.selectExpr(
        "original.*", f"{cell_of('at', side_km)} AS {output_column}"
    )


def key_offset(step: Step) -> int:
    """Return the packed key offset for a step to a nearby cell."""
    x, y, z = step
    return (x << 2 * _BITS_PER_AXIS) + (y << _BITS_PER_AXIS) + z


def cell_side_for_radius(radius_km: float) -> float:
    """Return the cell side length that ``reachable_cells`` uses for a chord radius."""
    return max(radius_km + MARGIN_KM, SMALLEST_PACKED_SIDE_KM)


def reachable_cells(
    df: DataFrame, prefix: str, radius_km: float, output_column: str
) -> DataFrame:
    """Explode each row to one row per cell (``output_column``) that may have a position within the chord radius.

    Of the 27 cells around the row's point, those too far from it or from the Earth's surface are pruned.
    Rows are sorted by cell within each partition to improve CPU cache locality when probing a join.
    """
    side = cell_side_for_radius(radius_km)
    half_diagonal = side * math.sqrt(3) / 2 + MARGIN_KM
    steps = ", ".join(
        f"struct({key_offset(step)}L, {', '.join(f'{delta * side}D' for delta in step)})"
        for step in itertools.product((-1, 0, 1), repeat=len(AXES))
    )
    cell_centre = (
        f"(floor(({prefix}_{axis} + {_CORNER_KM}) * {1 / side}D) + 0.5D) * {side}D - {_CORNER_KM} AS _middle_{axis}"
        for axis in AXES
    )
    sq_dist_to_point = sum_of_squares(
        f"greatest(abs(_middle_{axis} + _step_{axis} - {prefix}_{axis}) - {side / 2}D, 0D)"
        for axis in AXES
    )
    sq_dist_to_earth_centre = sum_of_squares(
        f"_middle_{axis} + _step_{axis}" for axis in AXES
    )
    return (
        df.selectExpr("*", f"{cell_of(prefix, side)} AS _home", *cell_centre)
        .sortWithinPartitions("_home")
        .selectExpr(
            "*", f"inline(array({steps})) AS (_offset, _step_x, _step_y, _step_z)"
        )
        .filter(
            f"abs(sqrt({sq_dist_to_earth_centre}) - {EARTH_RADIUS_KM}D) <= {half_diagonal}D"
        )
        .filter(f"{sq_dist_to_point} <= {(radius_km + MARGIN_KM) ** 2}D")
        .selectExpr(*df.columns, f"_home + _offset AS {output_column}")
    )


def cell_bounding_boxes(
    points: DataFrame,
    source_prefix: str,
    prefix: str,
    side_km: float,
    parent_side_km: float,
    aggregations: Mapping[str, str],
) -> DataFrame:
    """Return one row per occupied cell: ``PREFIX_parent``, ``PREFIX_cell``, and its points' bounding box and aggregates.

    Also includes the box centre as a point, and ``PREFIX_spread``, an upper bound on any point's distance from it.
    """
    bounds = (
        f"{function}({source_prefix}_{axis}) AS {prefix}_{axis}_{suffix}"
        for axis in AXES
        for function, suffix in (("min", "low"), ("max", "high"))
    )
    agg_exprs = (
        f"{function}({name}) AS {prefix}_{name}"
        for name, function in aggregations.items()
    )
    boxes = points.groupBy(
        expr(cell_of(source_prefix, parent_side_km)).alias(f"{prefix}_parent"),
        expr(cell_of(source_prefix, side_km)).alias(f"{prefix}_cell"),
    ).agg(*map(expr, (*bounds, *agg_exprs)))
    centre = (
        f"({low} + {high}) / 2 AS {name}"
        for name, (low, high) in zip(point_columns(prefix), box(prefix))
    )
    diagonal = f"sqrt({squared_span(box(prefix), box(prefix))})"
    return boxes.selectExpr(
        "*",
        *centre,
        f"{diagonal} / 2 + signum({diagonal}) * {MARGIN_KM}D AS {prefix}_spread",
    )


class OccupancyStats(NamedTuple):
    """Distinct position count, occupied cell count and maximum positions per cell for one grid level."""

    positions: int = 0
    cells: int = 0
    fullest: int = 0


class PointGrid:
    """A grid index for spatial joins over points deduplicated by position.

    ``points`` has ``latitude``, ``longitude`` and the columns in ``aggregations``, which maps each to its aggregate
    function (``sum`` or ``min``). Points at the same position are aggregated into one row. Points with null
    coordinates are ignored.
    """

    def __init__(
        self, points: DataFrame, side_km: float, aggregations: Mapping[str, str]
    ) -> None:
        self.side_km = side_km
        self.totals = aggregations
        agg_exprs = [
            expr(f"{function}({name}) AS {name}")
            for name, function in aggregations.items()
        ]
        valid_points = points.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
        self._positions = checkpoint(
            in_space(
                valid_points.groupBy("latitude", "longitude").agg(*agg_exprs), "at"
            )
        )
        self._censuses: dict[int, OccupancyStats] = {}

    @property
    def positions(self) -> DataFrame:
        """The checkpointed distinct positions, as point ``at``, with their aggregates."""
        return self._positions

    @property
    def root_level(self) -> int:
        """The level at which a single cell covers the whole globe."""
        return -math.ceil(math.log(2 * _CORNER_KM / self.side_km, BRANCHING))

    def side(self, level: int) -> float:
        """Return the cell side length in km at ``level``."""
        return self.side_km / BRANCHING**level

    def take_census(self, levels: Iterable[int]) -> None:
        """Compute and cache occupancy statistics for several levels in one job."""
        levels = [level for level in levels if level not in self._censuses]
        if not levels:
            return
        cells = ", ".join(
            f"struct({level} AS level, {cell_of('at', self.side(level))} AS cell)"
            for level in levels
        )
        cell_counts = (
            self._positions.selectExpr(f"inline(array({cells}))")
            .groupBy("level", "cell")
            .count()
        )
        level_counts = cell_counts.groupBy("level").agg(
            expr("sum(count)"), expr("count(*)"), expr("max(count)")
        )
        stats_by_level = {
            level: OccupancyStats(*counts) for level, *counts in level_counts.collect()
        }
        self._censuses.update(
            {level: stats_by_level.get(level, OccupancyStats()) for level in levels}
        )

    def census(self, level: int) -> OccupancyStats:
        """Return the occupancy statistics for ``level``."""
        self.take_census([level])
        return self._censuses[level]

    def leaf_level(self, capacity: int, start: int = 0) -> int:
        """Return the first level from ``start`` with at most ``capacity`` positions per cell, or ``DEEPEST_LEVEL``."""
        if row_count(self._positions) <= capacity:
            return start
        for level in range(start, DEEPEST_LEVEL):
            if level not in self._censuses:
                self.take_census(range(level, level + _OCCUPANCY_LEVELS))
            if self.census(level).fullest <= capacity:
                return level
        return DEEPEST_LEVEL

    def contents(self, capacity: int, prefix: str) -> list[DataFrame]:
        """Return one DataFrame per level, starting at 0, with each cell's children keyed by ``PREFIX_parent``.

        A cell with at most ``capacity`` positions is a leaf, and its children are those positions with zero spread.
        Other cells have their sub-cells as children, and only those sub-cells are expanded at the next level.
        """
        count = row_count(self._positions)
        depth = self.leaf_level(capacity)

        def as_cells(positions: DataFrame, level: int) -> DataFrame:
            return self._as_content(positions, level, prefix).selectExpr(
                "*", f"0D AS {prefix}_spread"
            )

        levels, remaining = [], self._positions
        for level in range(depth):
            indexed = remaining.selectExpr(
                "*", f"{cell_of('at', self.side(level))} AS cell"
            )
            dense_cells = indexed.groupBy("cell").count().filter(f"count > {capacity}")
            indexed = checkpoint(
                lookup_join(
                    indexed,
                    dense_cells,
                    ["cell"],
                    "left",
                    lookup_rows=count // capacity,
                )
            )
            remaining = indexed.filter("count IS NOT NULL").drop("cell", "count")
            leaves = as_cells(indexed.filter("count IS NULL"), level)
            cells = cell_bounding_boxes(
                remaining,
                "at",
                prefix,
                self.side(level + 1),
                self.side(level),
                self.totals,
            )
            levels.append(
                union_all([leaves, cells.select(*leaves.columns, f"{prefix}_cell")])
            )
        levels.append(as_cells(remaining, depth))
        return [
            inherit_row_bound(
                self._positions, children.sortWithinPartitions(f"{prefix}_parent")
            )
            for children in levels
        ]

    def cells(
        self, level: int, prefix: str, parent_level: int | None = None
    ) -> DataFrame:
        """Return the occupied cells at ``level``. See ``cell_bounding_boxes`` for the schema."""
        parent_side = self.side(level - 1 if parent_level is None else parent_level)
        return cell_bounding_boxes(
            self._positions, "at", prefix, self.side(level), parent_side, self.totals
        )

    def reached_cells(self, radius_km: float) -> DataFrame:
        """Return the distinct cells that ``reachable_cells`` produces for the grid's positions."""
        return (
            reachable_cells(self._positions, "at", radius_km, "cell")
            .select("cell")
            .distinct()
        )

    def join_cells(
        self,
        df: DataFrame,
        level: int,
        prefix: str,
        where: str = "true",
        how: str = "inner",
    ) -> DataFrame:
        """Join each row to the cells at ``level`` inside its ``PREFIX_parent`` cell."""
        return _join_on_parent_cell(
            df, self.cells(level, prefix), self.census(level).cells, prefix, where, how
        )

    def join_positions(
        self,
        df: DataFrame,
        level: int,
        prefix: str,
        where: str = "true",
        how: str = "inner",
    ) -> DataFrame:
        """Join each row to the positions inside ``PREFIX_parent``, which is a cell at ``level``."""
        positions = self._as_content(self._positions, level, prefix)
        return _join_on_parent_cell(
            df, positions, row_count(self._positions), prefix, where, how
        )

    def _as_content(self, positions: DataFrame, level: int, prefix: str) -> DataFrame:
        return positions.selectExpr(
            f"{cell_of('at', self.side(level))} AS {prefix}_parent",
            *(f"at_{axis} AS {prefix}_{axis}" for axis in AXES),
            *(f"{name} AS {prefix}_{name}" for name in self.totals),
        )


def _join_on_parent_cell(
    df: DataFrame,
    children: DataFrame,
    child_count: int,
    prefix: str,
    where: str,
    how: str,
) -> DataFrame:
    # Sorting keeps a cell's children contiguous in the join's hash table, which makes probing cheaper.
    join_key = f"{prefix}_parent"
    return lookup_join(
        df,
        children.sortWithinPartitions(join_key),
        [join_key],
        how,
        where=where,
        lookup_rows=child_count,
    )
