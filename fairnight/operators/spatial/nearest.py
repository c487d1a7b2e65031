"""Exact distance from each centre to its nearest point, with no limit on the search radius."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fairnight.execution import repartition_for_compute, estimate_task_count
from fairnight.operators.joins import lookup_join
from fairnight.operators.spatial import few_points
from fairnight.operators.spatial.geometry import (
    Extent,
    arc_km,
    box,
    in_space,
    point,
    point_columns,
    squared_distance,
    squared_gap,
    squared_span,
)
from fairnight.operators.spatial.grid import PointGrid, cell_bounding_boxes, cell_of

# The search starts at the finest level with at most this many occupied cells.
START_CELLS = 256
# The search stops at the first level with at most this many positions per cell.
LEAF_POSITIONS = 128


class NearestFinder:
    """Grid index for nearest-neighbour queries from any number of centres.

    Cells of centres (the ``home_*`` columns) are joined to cells of points, from coarse to fine. A pair is pruned
    once another cell is guaranteed to be closer to every centre in the home cell. Individual centres are joined
    only in the last step, to the few candidate positions that remain for their cell.
    """

    def __init__(self, grid: PointGrid) -> None:
        self._grid = grid
        coarse_levels = range(grid.root_level, 1)
        grid.take_census(coarse_levels)
        self._start = max(
            level for level in coarse_levels if grid.census(level).cells <= START_CELLS
        )
        self._leaf = grid.leaf_level(LEAF_POSITIONS, self._start)

    @classmethod
    def of(cls, points: DataFrame) -> "NearestFinder":
        """Build a finder from a DataFrame with ``latitude`` and ``longitude`` columns."""
        return cls(
            PointGrid(
                points.selectExpr("latitude", "longitude", "1 AS points"),
                1.0,
                {"points": "sum"},
            )
        )

    def distances(
        self, centres: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        """Return each centre's ``keys`` (must be unique) and nearest distance in km, null if there are no points."""
        if few_points.should_broadcast(self._grid.positions, centres):
            return few_points.nearest_distances(
                self._grid.positions, centres, keys, output_col
            )
        centres = centres.select(*keys, "latitude", "longitude")
        candidates = self._candidates(
            in_space(centres, "centre"), estimate_task_count(centres)
        )
        cell = cell_of("centre", self._home_side(self._leaf))
        probes = in_space(repartition_for_compute(centres, *keys), "centre").selectExpr(
            "*", f"{cell} AS home_cell"
        )
        min_km = arc_km(f"min({squared_distance('centre', 'near')})")
        return (
            lookup_join(probes, candidates, ["home_cell"], "left")
            .groupBy(*keys)
            .agg(expr(min_km).alias(output_col))
        )

    def _home_side(self, level: int) -> float:
        """Return the home cell size, which is one level finer than the point cells to reduce candidates per cell."""
        return self._grid.side(level + 1)

    def _candidates(self, centres: DataFrame, num_partitions: int) -> DataFrame:
        """Return the candidate nearest positions for the centres in each ``home_cell``."""
        grid = self._grid

        def build_home_cells(level: int, parent_side_km: float) -> DataFrame:
            cells = cell_bounding_boxes(
                centres, "centre", "home", self._home_side(level), parent_side_km, {}
            )
            return cells.repartition(num_partitions, "home_cell")

        point_cells = grid.cells(
            self._start, "near", grid.root_level
        ).withColumnRenamed("near_parent", "home_parent")
        home_cells = build_home_cells(self._start, grid.side(grid.root_level))
        pairs = lookup_join(
            home_cells, point_cells, ["home_parent"], lookup_rows=START_CELLS
        )
        for level in range(self._start + 1, self._leaf + 1):
            parents = _prune(pairs, box("near")).selectExpr(
                "home_cell AS home_parent", "near_cell AS near_parent"
            )
            children = lookup_join(
                build_home_cells(level, self._home_side(level - 1)),
                parents,
                ["home_parent"],
            )
            pairs = grid.join_cells(children, level, "near")

        home_cols = [name for name in pairs.columns if name.startswith("home_")]
        leaves = _prune(pairs, box("near")).selectExpr(
            *home_cols, "near_cell AS near_parent", "assured"
        )
        pairs = grid.join_positions(
            leaves,
            self._leaf,
            "near",
            f"{squared_gap(box('home'), point('near'))} <= assured",
        )
        return _prune(pairs, point("near")).select("home_cell", *point_columns("near"))


def _prune(pairs: DataFrame, extent: Extent) -> DataFrame:
    """Drop pairs beyond ``assured``, the home cell's upper bound on the squared nearest-neighbour distance."""
    upper_bound = expr(
        f"min({squared_span(box('home'), extent)}) OVER (PARTITION BY home_parent, home_cell)"
    )
    return pairs.withColumn("assured", upper_bound).filter(
        f"{squared_gap(box('home'), extent)} <= assured"
    )
