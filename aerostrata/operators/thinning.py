"""Greedy spatial thinning in rank order, without enumerating all pairs in dense areas."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aerostrata.functions.sphere import POSITION_COLUMNS, km_to_chord
from aerostrata.kernels.markers import select_guaranteed_markers
from aerostrata.operators.cubes import (
    CUBE_COLUMNS,
    EPSILON,
    VECTOR_COLUMNS,
    explode_to_nearby_cubes,
    with_vector,
)
from aerostrata.operators.distance_join import distance_join
from aerostrata.operators.grouped import top_n_per_key, union_all
from aerostrata.scratch import cut_lineage, checkpoint_with_metrics

# Tile size and overlap margin with neighbouring tiles, as multiples of the spacing.
TILE_SPACINGS = 24
MARGIN_SPACINGS = 6
# Maximum number of pending points processed per tile in one pass, taken in rank order.
POINTS_PER_PASS = 1000


def thin_points(points: DataFrame, rank: Sequence[str], spacing_km: float) -> DataFrame:
    """Select points in ``rank`` order, skipping any strictly within ``spacing_km`` of a selected one.

    Points must have valid positions and distinct ranks. The result matches a sequential greedy scan.

    Whether a point is selected depends only on earlier points nearby. In each pass, every tile
    scans its earliest pending points and emits those guaranteed to be selected. A distance join
    then removes all pending points near them, however many. This repeats until none remain.
    """
    if spacing_km <= 0:
        return points
    chord_radius = km_to_chord(spacing_km)
    tile_size = TILE_SPACINGS * chord_radius
    margin = MARGIN_SPACINGS * chord_radius
    inner_half_width = tile_size / 2 + margin - chord_radius - EPSILON
    offsets = (
        col(axis) + 1 - (col(index) + 0.5) * tile_size
        for index, axis in zip(CUBE_COLUMNS, VECTOR_COLUMNS)
    )
    is_inner = reduce(and_, (F.abs(offset) < inner_half_width for offset in offsets))

    selected_dfs = [points.limit(0)]
    pending = checkpoint_with_metrics(points)
    while pending.count:
        tiled_points = explode_to_nearby_cubes(
            with_vector(pending.rows), margin, tile_size
        )
        candidates = top_n_per_key(
            tiled_points, CUBE_COLUMNS, rank, POINTS_PER_PASS
        ).withColumn("inner", is_inner)
        selected = candidates.sortWithinPartitions(*CUBE_COLUMNS, *rank).mapInArrow(
            lambda batches: select_guaranteed_markers(batches, chord_radius),
            candidates.schema.toNullable(),
        )
        selected_dfs.append(cut_lineage(selected.select(*points.columns).distinct()))
        resolved = distance_join(
            selected_dfs[-1].select(*POSITION_COLUMNS), pending.rows, spacing_km
        )
        pending = checkpoint_with_metrics(
            pending.rows.join(resolved, list(rank), "anti")
        )
    return union_all(selected_dfs)
