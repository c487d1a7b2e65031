"""Exact DBSCAN (Ester et al., KDD 1996) using the grid method (Gan and Tao, SIGMOD 2015).

Cells are sized so that all points in a cell are neighbours. A dense cell therefore contains only core points
of a single cluster and needs no pairwise comparisons. The remaining work is to count neighbours for points
in sparse cells and to find the cells connected by at least one pair of core points.
"""

import itertools
import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from fairnight.execution import (
    checkpoint,
    row_count,
    repartition_for_compute,
    union_all,
)
from fairnight.operators.components import connected_components
from fairnight.operators.joins import lookup_join
from fairnight.operators.ranking import rank_rows, top_rows_per_group
from fairnight.operators.spatial.geometry import (
    box,
    chord_km,
    in_space,
    squared_distance,
    squared_gap,
    squared_span,
)
from fairnight.operators.spatial.grid import (
    MARGIN_KM,
    SMALLEST_PACKED_SIDE_KM,
    SURROUNDING_CELLS,
    PointGrid,
    cell_of,
    key_offset,
    cell_side_for_radius,
    reachable_cells,
    with_cell,
)
from fairnight.settings import Density

NOISE = -1
# The positions of two cells are compared pairwise once neither cell has more than this many.
LEAF_POSITIONS = 256
# Neighbours can be up to two cells apart on each axis. Using half of the offsets visits each cell pair once.
_FORWARD_STEPS = [
    step for step in itertools.product(range(-2, 3), repeat=3) if step > (0, 0, 0)
]


def dbscan(points: DataFrame, density: Density = Density()) -> DataFrame:
    """Cluster points with a unique ``id``, ``latitude`` and ``longitude``, dropping those with null coordinates.

    Returns ``id``, ``cluster_id`` and ``role`` (core, border or noise). Clusters are numbered from 0 by their
    minimum core point id, border points take the lowest cluster id within the radius, and noise is -1. The
    labels are therefore deterministic regardless of input order or partitioning.
    """
    chord_radius = chord_km(density.radius_km)
    side = (chord_radius - MARGIN_KM) / math.sqrt(3)
    if side < SMALLEST_PACKED_SIDE_KM:
        raise ValueError(
            f"The radius must be at least {SMALLEST_PACKED_SIDE_KM * math.sqrt(3):.3f} km"
        )
    points = checkpoint(points.select("id", "latitude", "longitude").dropna())
    count = row_count(points)

    neighbours = _with_neighbours(
        _in_sparse_cells(points, side, density.min_points),
        points.drop("id"),
        chord_radius,
        count,
    )
    non_core_ids = (
        neighbours.groupBy("id")
        .count()
        .filter(f"count < {density.min_points}")
        .selectExpr("id", "true AS lonely")
    )
    points = checkpoint(
        lookup_join(points, non_core_ids, ["id"], "left", lookup_rows=count)
    )
    cores = points.filter("lonely IS NULL").drop("lonely")
    non_cores = points.filter("lonely").drop("lonely")

    cores = _with_cluster_ids(cores, side, chord_radius)
    return cores.selectExpr("id", "cluster_id", "'core' AS role").unionByName(
        _label_non_core_points(non_cores, cores, chord_radius, count)
    )


def _with_neighbours(
    sparse_points: DataFrame,
    candidates: DataFrame,
    chord_radius: float,
    max_sparse: int,
) -> DataFrame:
    """Join points in sparse cells to the ``candidates`` within the radius. The fan-out per candidate is bounded."""
    probes = reachable_cells(
        in_space(sparse_points, "own"), "own", chord_radius, "area"
    )
    candidates = in_space(candidates, "other").selectExpr(
        "*", f"{cell_of('other', cell_side_for_radius(chord_radius))} AS area"
    )
    within_radius = f"{squared_distance('own', 'other')} <= {chord_radius ** 2}D"
    return lookup_join(
        candidates,
        probes,
        ["area"],
        where=within_radius,
        lookup_rows=max_sparse * SURROUNDING_CELLS,
    )


def _label_non_core_points(
    non_cores: DataFrame, cores: DataFrame, chord_radius: float, max_non_cores: int
) -> DataFrame:
    """Label each non-core point as a border point of a cluster or as noise."""
    candidates = _with_neighbours(
        non_cores, cores.drop("id"), chord_radius, max_non_cores
    ).select("id", "cluster_id")
    assignments = (
        union_all([candidates, non_cores.select("id")])
        .groupBy("id")
        .agg(expr("min(cluster_id) AS nearby"))
    )
    return assignments.selectExpr(
        "id",
        f"coalesce(nearby, {NOISE}) AS cluster_id",
        "if(nearby IS NULL, 'noise', 'border') AS role",
    )


def _in_sparse_cells(points: DataFrame, side: float, min_points: int) -> DataFrame:
    """Return the points in cells with fewer than ``min_points`` points."""
    top_per_cell = top_rows_per_group(
        with_cell(points, side, "cell"), ["cell"], ["id"], min_points
    )
    with_counts = top_per_cell.withColumn(
        "found", expr("count(*) OVER (PARTITION BY cell)")
    )
    return with_counts.filter(f"found < {min_points}").select(*points.columns)


def _with_cluster_ids(cores: DataFrame, side: float, chord_radius: float) -> DataFrame:
    """Assign a ``cluster_id`` to each core point. Each cell is a graph node identified by its minimum point id."""
    grid = PointGrid(cores, side, {"id": "min"})
    boxes = checkpoint(grid.cells(0, "a"))
    components = connected_components(
        _linked_cells(grid, boxes, chord_radius), max_edges=_max_links(boxes)
    )
    cell_count = row_count(boxes)
    join = partial(lookup_join, lookup_rows=cell_count)

    cells = join(
        boxes.selectExpr("a_cell AS cell", "a_id AS node"), components, ["node"], "left"
    )
    cells = checkpoint(cells.withColumn("component", coalesce("component", "node")))
    clusters = cells.groupBy("component").agg(expr("min(node) AS first_id"))
    cluster_ids = rank_rows(clusters, ["first_id"], max_rows=cell_count).selectExpr(
        "component", "rank - 1 AS cluster_id"
    )
    cell_clusters = join(cells, cluster_ids, ["component"]).select("cell", "cluster_id")
    return join(with_cell(cores, side, "cell"), cell_clusters, ["cell"]).drop("cell")


def _max_links(boxes: DataFrame) -> int:
    return row_count(boxes) * len(_FORWARD_STEPS)


def _linked_cells(grid: PointGrid, boxes: DataFrame, chord_radius: float) -> DataFrame:
    """Return the edges (``source``, ``target``) between cells that have a pair of positions within the radius.

    Dense cells are subdivided until the bounding boxes of two sub-cells guarantee an edge or
    few enough positions remain to compare pairwise.
    """
    squared_radius = f"{chord_radius ** 2}D"
    maybe_within_radius = f"{squared_gap(box('a'), box('b'))} <= {squared_radius}"
    fully_within_radius = f"{squared_span(box('a'), box('b'))} <= {squared_radius}"
    cell_count = row_count(boxes)
    depth = grid.leaf_level(LEAF_POSITIONS)

    def as_parents(pairs: DataFrame) -> DataFrame:
        return pairs.selectExpr(
            "source", "target", "a_cell AS a_parent", "b_cell AS b_parent"
        )

    offsets = ", ".join(f"{key_offset(step)}L" for step in _FORWARD_STEPS)
    sources = repartition_for_compute(boxes, "a_cell").selectExpr(
        "*", f"explode(array({offsets})) AS step"
    )
    targets = boxes.toDF(*(name.replace("a_", "b_", 1) for name in boxes.columns))
    pairs = lookup_join(
        sources.selectExpr("*", "a_cell + step AS b_cell"),
        targets,
        ["b_cell"],
        where=maybe_within_radius,
        lookup_rows=cell_count,
    )
    candidates = as_parents(
        pairs.withColumnsRenamed({"a_id": "source", "b_id": "target"})
    )
    edges = []
    for level in range(1, depth + 1):
        pairs = grid.join_cells(
            grid.join_cells(candidates, level, "a"), level, "b", maybe_within_radius
        )
        edges.append(
            checkpoint(
                pairs.filter(fully_within_radius).select("source", "target").distinct()
            )
        )
        unresolved = lookup_join(
            pairs,
            edges[-1],
            ["source", "target"],
            "left_anti",
            lookup_rows=_max_links(boxes),
        )
        candidates = checkpoint(as_parents(unresolved))

    within_radius = f"{squared_distance('a', 'b')} <= {squared_radius}"
    leaf_matches = grid.join_positions(
        grid.join_positions(candidates, depth, "a"),
        depth,
        "b",
        within_radius,
        "left_semi",
    )
    return union_all([*edges, leaf_matches.select("source", "target").distinct()])
