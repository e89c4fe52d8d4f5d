"""3D grid shared by all distance searches.

Positions are converted to unit vectors and bucketed into cubes. Unlike a latitude-longitude grid,
this has no discontinuity at the antimeridian and no singularity at the poles. Distances are
*chord lengths*: Euclidean distances between unit vectors, comparable without trigonometry.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, floor, sequence

from aerostrata.functions.sphere import km_to_chord, is_valid_position, unit_vector

VECTOR_COLUMNS = ("_x", "_y", "_z")
CENTRE_COLUMNS = ("_centre_x", "_centre_y", "_centre_z")
CUBE_COLUMNS = ("_i", "_j", "_k")
# Tolerance well above a unit vector's rounding error, so no pair is missed at a cube boundary.
EPSILON = 1e-12


def with_vector(points: DataFrame) -> DataFrame:
    """Filter to valid ``latitude``/``longitude`` and add the unit vector as ``VECTOR_COLUMNS``."""
    return points.filter(is_valid_position()).withColumns(
        dict(zip(VECTOR_COLUMNS, unit_vector()))
    )


def vector_length(components: Iterable[str]) -> Column:
    """Return the Euclidean norm of a vector whose components are SQL expressions."""
    return expr(
        "sqrt(" + " + ".join(f"pow({component}, 2)" for component in components) + ")"
    )


def chord_distance(left_cols: Sequence[str], right_cols: Sequence[str]) -> Column:
    """Return the Euclidean distance between two vectors, each given as three column names."""
    return vector_length(f"{a} - {b}" for a, b in zip(left_cols, right_cols))


def is_within(chord: Column, distance_km: Column, radius_km: float) -> Column:
    """Test ``distance_km < radius_km``, using the cheaper ``chord`` except near the boundary."""
    threshold = km_to_chord(radius_km)
    return (chord <= threshold + EPSILON) & (
        (chord < threshold - EPSILON) | (distance_km < radius_km)
    )


def bounding_ball() -> list[Column]:
    """Return aggregates for the ``CENTRE_COLUMNS`` and ``_radius`` of a group's bounding ball."""
    centre = (
        expr(f"(min({axis}) + max({axis})) / 2 AS {name}")
        for axis, name in zip(VECTOR_COLUMNS, CENTRE_COLUMNS)
    )
    diameter = vector_length(f"max({axis}) - min({axis})" for axis in VECTOR_COLUMNS)
    return [*centre, (diameter / 2).alias("_radius")]


def cube_index(coordinate: Column, cube_size: float | Column) -> Column:
    """Return the zero-based cube index of a unit vector coordinate along its axis."""
    return floor((coordinate + 1) / cube_size)


def containing_cube(cube_size: float | Column) -> dict[str, Column]:
    """Return the ``CUBE_COLUMNS`` expressions for the cube containing a row's unit vector."""
    return {
        index_col: cube_index(col(axis), cube_size)
        for index_col, axis in zip(CUBE_COLUMNS, VECTOR_COLUMNS)
    }


def explode_to_nearby_cubes(
    points: DataFrame, radius: float, cube_size: float
) -> DataFrame:
    """Replicate each row for every cube within ``radius`` on all axes, adding ``CUBE_COLUMNS``.

    Produces at most eight copies per row when ``cube_size`` is at least twice ``radius``.
    """
    for index_col, axis in zip(CUBE_COLUMNS, VECTOR_COLUMNS):
        first, last = (
            cube_index(col(axis) + offset, cube_size) for offset in (-radius, radius)
        )
        points = points.withColumn(index_col, explode(sequence(first, last)))
    return points
