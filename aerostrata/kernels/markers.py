"""Greedy marker selection within a map tile."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def select_guaranteed_markers(
    batches: Iterator[pa.RecordBatch], chord_radius: float
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that greedy selection keeps regardless of rows outside their tile.

    Input must be grouped by tile and sorted within each tile by the 1-based ``place`` column.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = len(rows) - rows["place"][-1].as_py()
        yield _filter_complete_tiles(rows[:last_tile_start], chord_radius)
        pending = [rows[last_tile_start:]]
    yield from (_filter_complete_tiles(rows, chord_radius) for rows in pending)


def _filter_complete_tiles(rows: pa.RecordBatch, chord_radius: float) -> pa.RecordBatch:
    vectors = np.column_stack([rows[axis] for axis in ("_x", "_y", "_z")])
    is_interior = rows["inner"].to_numpy(zero_copy_only=False)
    tile_starts = np.flatnonzero(rows["place"].to_numpy() == 1)
    tiles = zip(np.split(vectors, tile_starts), np.split(is_interior, tile_starts))
    return rows.filter(
        np.concatenate(
            [_compute_guaranteed_mask(*tile, chord_radius) for tile in tiles]
        )
    )


def _compute_guaranteed_mask(
    vectors: np.ndarray, is_interior: np.ndarray, chord_radius: float
) -> np.ndarray:
    """Return a mask of the rows in one tile that are guaranteed to be selected.

    Only interior rows have all their neighbours in the tile. Any other row is undecided unless a
    selected row suppresses it, and the undecided state propagates to later rows nearby.
    """
    is_undecided = ~is_interior
    is_suppressed, is_selected = np.zeros((2, len(vectors)), bool)
    for row in range(len(vectors)):
        if is_suppressed[row]:
            continue
        is_near = (
            np.square(vectors[row:] - vectors[row]).sum(axis=1)
            < chord_radius * chord_radius
        )
        if is_undecided[row]:
            is_undecided[row:] |= is_near
        else:
            is_suppressed[row:] |= is_near
            is_selected[row] = True
    return is_selected
