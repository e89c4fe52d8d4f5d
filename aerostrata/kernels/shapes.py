"""Vectorised geometry kernels for batches of shapes stored as nested Arrow arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Maximum scanline crossings held in memory at once, unless a single polygon has more.
CROSSINGS_PER_PASS = 2_000_000


def _flatten_with_parents(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array, returning its elements and their parent list indices."""
    return lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths())


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index repeated by its count, and the zero-based offset of each repetition."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def _to_xy_arrays(vertices: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return vertices.field("x").to_numpy(), vertices.field("y").to_numpy()


def douglas_peucker(rings: pa.Array, tolerance: float) -> pa.Array:
    """Return the vertex indices kept by Douglas-Peucker simplification, at least four per ring.

    Rings may be nested in lists, as in polygons or shapes. The result has the same nesting.
    """
    if not pa.types.is_struct(rings.type.value_type):
        offsets = pa.array(np.append(0, np.cumsum(rings.value_lengths())), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, douglas_peucker(rings.flatten(), tolerance)
        )
    vertices, vertex_to_ring = _flatten_with_parents(rings)
    x, y = _to_xy_arrays(vertices)
    points = x + 1j * y
    bounds = np.searchsorted(vertex_to_ring, np.arange(len(rings) + 1))
    first, last = bounds[:-1], bounds[1:] - 1
    keep_mask = np.zeros(len(points), bool)
    keep_mask[first] = keep_mask[last] = True
    kept_count = np.full(len(rings), 2)

    # Process all rings at once: each pass splits segments at their farthest vertex.
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        segment, step = expand_counts(last - first - 1)
        interior = first[segment] + 1 + step
        offset = points[interior] - points[first[segment]]
        direction = (points[last] - points[first])[segment]
        projection = np.divide(
            offset, direction, out=np.zeros_like(offset), where=direction != 0
        ).real
        distance = np.abs(offset - np.clip(projection, 0, 1) * direction)
        max_distance = np.maximum.reduceat(distance, np.flatnonzero(step == 0))
        is_farthest = distance == max_distance[segment]
        farthest = interior[is_farthest][
            np.unique(segment[is_farthest], return_index=True)[1]
        ]

        ring_idx = vertex_to_ring[first]
        should_split = max_distance > tolerance
        np.add.at(kept_count, ring_idx[should_split], 1)
        candidates = np.flatnonzero(~should_split & (kept_count[ring_idx] < 4))
        candidates = candidates[np.argsort(-max_distance[candidates], kind="stable")]
        forced_splits = candidates[
            np.unique(ring_idx[candidates], return_index=True)[1]
        ]
        should_split[forced_splits] = True
        kept_count[ring_idx[forced_splits]] += 1

        split_idx = farthest[should_split]
        keep_mask[split_idx] = True
        first = np.append(first[should_split], split_idx)
        last = np.append(split_idx, last[should_split])

    kept_idx = np.flatnonzero(keep_mask)
    offsets = pa.array(np.searchsorted(kept_idx, bounds), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.array(kept_idx - bounds[vertex_to_ring[kept_idx]], pa.int32())
    )


def scanline_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the longitude intervals where scanlines intersect the ``polygons`` of each ``group``.

    Scanline n lies at latitude (n + 0.5) times the group's ``spacing``. Overlapping intervals are
    merged within the task to reduce shuffle volume in dense areas.
    """
    for batch in batches:
        polygons, polygon_to_row = _flatten_with_parents(batch["polygons"])
        rings, ring_to_polygon = _flatten_with_parents(polygons)
        vertices, vertex_to_ring = _flatten_with_parents(rings)
        x, y = _to_xy_arrays(vertices)
        vertex_to_polygon = ring_to_polygon[vertex_to_ring]
        y = y / batch["spacing"].to_numpy()[polygon_to_row[vertex_to_polygon]] - 0.5
        codes = (
            batch["group"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        group_row = np.unique(codes, return_index=True)[1][codes]

        edges = np.flatnonzero(vertex_to_ring[:-1] == vertex_to_ring[1:])
        next_scanline = np.ceil(y).astype(np.int64)
        crossing_counts = np.abs(next_scanline[edges + 1] - next_scanline[edges])
        chunk_ids = (
            np.bincount(
                vertex_to_polygon[edges], crossing_counts, len(polygons)
            ).cumsum()
            // CROSSINGS_PER_PASS
        )
        for chunk in np.split(
            edges, np.flatnonzero(np.diff(chunk_ids[vertex_to_polygon[edges]])) + 1
        ):
            edge_idx, step = expand_counts(
                np.abs(next_scanline[chunk + 1] - next_scanline[chunk])
            )
            a, b = chunk[edge_idx], chunk[edge_idx] + 1
            scanline = np.minimum(next_scanline[a], next_scanline[b]) + step
            crossing_x = x[a] + (x[b] - x[a]) * (scanline - y[a]) / (y[b] - y[a])

            # Crossings along a scanline alternate between entering and exiting the polygon.
            depth_delta = np.empty(len(crossing_x), np.int64)
            depth_delta[np.lexsort((crossing_x, scanline, vertex_to_polygon[a]))] = (
                np.tile([1, -1], len(crossing_x) // 2)
            )
            row = group_row[polygon_to_row[vertex_to_polygon[a]]]
            order = np.lexsort((-depth_delta, crossing_x, scanline, row))
            depth = np.cumsum(depth_delta[order])
            starts, ends = (
                order[(depth == 1) & (depth_delta[order] == 1)],
                order[depth == 0],
            )
            group_cols = {
                name: batch[name].take(row[starts]) for name in ("group", "spacing")
            }
            yield pa.record_batch(
                group_cols
                | {
                    "line": scanline[starts],
                    "west": crossing_x[starts],
                    "east": crossing_x[ends],
                }
            )
