"""Spatial distance join, implemented as an equi-join on 3D grid cubes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, get, lit, xxhash64, zeroifnull

from aerostrata import limits
from aerostrata.functions.binding import add_codegen_barrier
from aerostrata.functions.sphere import POSITION_COLUMNS, km_to_chord, haversine_km
from aerostrata.operators.balanced_join import balanced_join, repartition_evenly
from aerostrata.operators.cubes import (
    CUBE_COLUMNS,
    EPSILON,
    VECTOR_COLUMNS,
    chord_distance,
    explode_to_nearby_cubes,
    is_within,
    containing_cube,
    with_vector,
)
from aerostrata.scratch import checkpoint_with_metrics


def distance_join(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    *,
    on: Sequence[str] = (),
    cube_radii: float = 4.0,
) -> DataFrame:
    """Join rows strictly less than ``radius_km`` apart, returning each pair exactly once.

    Both sides need ``latitude`` and ``longitude``; rows without a valid position never match.
    The result has the left columns, the right columns except the position, and ``distance_km``.
    The ``on`` columns are additional equi-join keys.

    Each right row is assigned to one cube, while each left row is replicated to every cube in
    range, so pass the smaller side as ``left``. ``cube_radii`` is the cube size as a multiple of
    the radius: larger cubes mean less replication but more comparisons.
    """
    if math.isnan(radius_km):
        raise ValueError("the radius must be a number")
    if not cube_radii >= 2:
        raise ValueError("a cube must be at least two radii wide")
    chord_radius = km_to_chord(radius_km) + EPSILON
    cube_size = chord_radius * cube_radii
    probes = checkpoint_with_metrics(
        with_vector(left), fullest=_estimate_max_cube_rows(cube_size)
    )
    is_skewed = probes.metrics["fullest"] > limits.TILE_ROWS
    probes = probes.derive(
        lambda df: explode_to_nearby_cubes(df, chord_radius, cube_size), copies=8
    )
    if is_skewed and probes.is_small:
        # A broadcast join does not shuffle the right side, so spread out the rows matching hot cubes.
        right = repartition_evenly(right)
    right_aliases = {
        name: f"_other{name}" for name in (*VECTOR_COLUMNS, *POSITION_COLUMNS)
    }
    targets = (
        with_vector(add_codegen_barrier(right))
        .withColumns(containing_cube(cube_size))
        .withColumnsRenamed(right_aliases)
    )

    chord_length = chord_distance(
        VECTOR_COLUMNS, [right_aliases[axis] for axis in VECTOR_COLUMNS]
    )
    distance = haversine_km(
        *POSITION_COLUMNS, *(right_aliases[name] for name in POSITION_COLUMNS)
    )
    return (
        balanced_join(targets, probes, [*CUBE_COLUMNS, *on])
        .filter(is_within(chord_length, distance, radius_km))
        .withColumn("distance_km", distance)
        .drop(*CUBE_COLUMNS, *VECTOR_COLUMNS, *right_aliases.values())
    )


def _estimate_max_cube_rows(cube_size: float) -> Column:
    """Estimate the maximum row count per cube using an approximate top-k sketch."""
    cube_hash = xxhash64(*containing_cube(cube_size).values())
    most_frequent = call_function("approx_top_k", cube_hash, lit(1), lit(256))
    return zeroifnull(get(most_frequent, 0)["count"])
