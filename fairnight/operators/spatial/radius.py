"""Exact counts of the points within given distances of each centre."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from fairnight.execution import row_count, repartition_for_compute
from fairnight.operators.joins import lookup_join
from fairnight.operators.spatial import few_points
from fairnight.operators.spatial.geometry import (
    chord_km,
    in_space,
    point_columns,
    squared_distance,
)
from fairnight.operators.spatial.grid import (
    SURROUNDING_CELLS,
    PointGrid,
    cell_side_for_radius,
    reachable_cells,
    with_cell,
)
from fairnight.operators.spatial.tiles import sums_around

# Maximum number of positions per cell that a centre is compared with.
LEAF_POSITIONS = 256
# Maximum number of positions for the level-by-level join strategy.
JOINED_POSITIONS = 100_000
_SQUARED_DISTANCE = squared_distance("centre", "near")


class Within(NamedTuple):
    """Specifies a count of the points within ``radius_km`` (inclusive), weighted by an integer SQL expression."""

    radius_km: float
    weight: str = "1"


class RadiusCounter:
    """Grid index over points (``latitude``, ``longitude``) for radius counts around any number of centres.

    In dense areas, cells entirely inside or outside each circle are resolved from their pre-aggregated totals, and
    only boundary cells are expanded. The cost per centre then scales with the perimeter rather than the area. Sparse
    cells expand directly to their positions, so only centres near a hotspot descend to the finer levels.

    Intermediate results have one row per centre and boundary cell. With many positions they would outgrow the input,
    so ``tiles`` is used instead, which does not materialize them. Large sets of centres also use ``tiles`` or
    ``few_points``, since a join produces one row per centre for every position in the surrounding cells.
    """

    def __init__(self, points: DataFrame, counts: Mapping[str, Within]) -> None:
        weights = dict.fromkeys(spec.weight for spec in counts.values())
        aliases = {weight: f"weight_{index}" for index, weight in enumerate(weights)}
        self._counts = {
            name: (chord_km(spec.radius_km), aliases[spec.weight])
            for name, spec in counts.items()
        }
        self._reach_km = max(chord for chord, _ in self._counts.values())
        weighted = points.selectExpr(
            "latitude",
            "longitude",
            *(f"{sql} AS {name}" for sql, name in aliases.items()),
        )
        self.grid = PointGrid(
            weighted,
            cell_side_for_radius(self._reach_km),
            dict.fromkeys(aliases.values(), "sum"),
        )

    @cached_property
    def _levels(self) -> list[DataFrame]:
        return self.grid.contents(LEAF_POSITIONS, "near")

    def around(self, centres: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each centre's ``keys`` (must be unique) and counts, which are zero if no point is in range."""
        if few_points.should_broadcast(self.grid.positions, centres):
            return few_points.sums_around(
                self.grid.positions, centres, keys, self._counts
            )
        if row_count(
            self.grid.positions
        ) > JOINED_POSITIONS or few_points.has_many_centres(centres):
            return sums_around(self.grid.positions, centres, keys, self._counts)
        centres_xyz = in_space(
            repartition_for_compute(
                centres.select(*keys, "latitude", "longitude"), *keys
            ),
            "centre",
        )
        probes = reachable_cells(centres_xyz, "centre", self._reach_km, "near_parent")
        chords = sorted({chord for chord, _ in self._counts.values()})
        on_boundary = " OR ".join(
            f"abs(sqrt({_SQUARED_DISTANCE}) - {chord}D) < near_spread"
            for chord in chords
        )
        in_range = f"{_SQUARED_DISTANCE} <= pow({self._reach_km}D + near_spread, 2)"

        # One join per level. Left joins preserve rows that only hold partial counts and have no cell to expand.
        totals = probes.withColumns(dict.fromkeys(self._counts, lit(0)))
        cell_to_expand = expr(f"if({on_boundary}, near_cell, NULL) AS near_parent")
        for level_df in self._levels:
            joined = lookup_join(
                totals, level_df, ["near_parent"], "left", where=in_range
            )
            if level_df is self._levels[-1]:
                totals = self._add_up(joined, keys, "false")
            else:
                totals = self._add_up(
                    joined,
                    [*keys, *point_columns("centre"), cell_to_expand],
                    on_boundary,
                )
        return totals

    def within_reach(self, centres: DataFrame) -> DataFrame:
        """Prefilter centres to those that may have a point in range. Avoids a shuffle if there are few points."""
        cells = self.grid.reached_cells(self._reach_km)
        probes = with_cell(centres, self.grid.side(0), "_home")
        max_cells = self.grid.census(0).cells * SURROUNDING_CELLS
        return lookup_join(
            probes, cells.toDF("_home"), ["_home"], "left_semi", lookup_rows=max_cells
        ).drop("_home")

    def _add_up(
        self, joined: DataFrame, keys: Sequence[Column | str], on_boundary: str
    ) -> DataFrame:
        sums = (
            expr(
                f"sum({name} + if(_distance <= {chord ** 2}D, near_{weight}, 0)) AS {name}"
            )
            for name, (chord, weight) in self._counts.items()
        )
        with_distance = joined.withColumn(
            "_distance", expr(f"if({on_boundary}, NULL, {_SQUARED_DISTANCE})")
        )
        return with_distance.groupBy(*keys).agg(*sums)
