"""SQL expressions for 3D Cartesian coordinates and for distances between points and bounding boxes.

Chord length (the straight line through the Earth) is monotonic in great-circle distance, so comparing chords
gives the same results as the haversine formula. It needs no per-pair trigonometry and no special cases at
the poles or the antimeridian.

Columns are named by a prefix: point ``a`` is ``a_x, a_y, a_z``, and box ``a`` is ``a_x_low`` to ``a_z_high``.
"""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

EARTH_RADIUS_KM = 6371.0088
AXES = ("x", "y", "z")

# The (min, max) coordinate columns for each axis.
Extent = list[tuple[str, str]]


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def arc_km(squared_chord: str) -> str:
    """Return SQL that converts a squared chord length to a great-circle distance, preserving nulls."""
    diameter = f"{2 * EARTH_RADIUS_KM}D"
    sine = f"sqrt({squared_chord}) / {diameter}"
    return f"{diameter} * asin(if({sine} > 1, 1, {sine}))"


def in_space(df: DataFrame, prefix: str) -> DataFrame:
    """Replace ``latitude`` and ``longitude`` with Earth-centred Cartesian coordinates in kilometres."""
    axis_distance = f"{EARTH_RADIUS_KM}D * cos(radians(latitude))"
    return df.selectExpr(
        "* EXCEPT (latitude, longitude)",
        f"{axis_distance} * cos(radians(longitude)) AS {prefix}_x",
        f"{axis_distance} * sin(radians(longitude)) AS {prefix}_y",
        f"{EARTH_RADIUS_KM}D * sin(radians(latitude)) AS {prefix}_z",
    )


def point_columns(prefix: str) -> list[str]:
    """Return the names of a point's coordinate columns."""
    return [f"{prefix}_{axis}" for axis in AXES]


def point(prefix: str) -> Extent:
    """Return the extent of a point as a zero-volume bounding box."""
    return [(name, name) for name in point_columns(prefix)]


def box(prefix: str) -> Extent:
    """Return the extent of an axis-aligned bounding box."""
    return [(f"{name}_low", f"{name}_high") for name in point_columns(prefix)]


def sum_of_squares(terms: Iterable[str]) -> str:
    """Return SQL for a sum of squares. Each term appears once, as the JVM won't JIT-compile oversized generated methods."""
    return "(" + " + ".join(f"pow({term}, 2)" for term in terms) + ")"


def squared_distance(first: str, second: str) -> str:
    """Return SQL for the squared chord distance between two points."""
    differences = (f"({first}_{axis} - {second}_{axis})" for axis in AXES)
    return (
        "("
        + " + ".join(f"{difference} * {difference}" for difference in differences)
        + ")"
    )


def squared_gap(first: Extent, second: Extent) -> str:
    """Return SQL for the minimum squared distance between two bounding boxes."""
    return sum_of_squares(
        f"greatest({a[0]} - {b[1]}, {b[0]} - {a[1]}, 0D)" for a, b in zip(first, second)
    )


def squared_span(first: Extent, second: Extent) -> str:
    """Return SQL for the maximum squared distance between two bounding boxes."""
    return sum_of_squares(
        f"greatest({a[1]} - {b[0]}, {b[1]} - {a[0]})" for a, b in zip(first, second)
    )
