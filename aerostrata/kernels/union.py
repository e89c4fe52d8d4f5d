"""Polygon union for small polygon sets. Points are complex numbers: longitude + i latitude."""

from collections import defaultdict

import numpy as np
import pyarrow as pa

from aerostrata.kernels.shapes import expand_counts

# Rounding precision for intersections, and the distance within which a point lies on an edge.
DECIMALS = 9
TOUCH_TOLERANCE = 2e-9
# Distance from an edge to the two probe points that test which of its sides is covered.
PROBE_OFFSET = 1e-8


def union_of_polygons(shapes: pa.Array) -> pa.Array:
    """Return the union of each list of possibly overlapping polygons as disjoint polygons."""
    return pa.array(
        [_compute_union(polygons) for polygons in shapes.to_pylist()], shapes.type
    )


def clipped_polygons(shapes: pa.Array, boxes: pa.Array) -> pa.Array:
    """Return the union of each list of polygons, clipped to the corresponding box."""
    frames = (
        [west, east, east, west, west]
        + 1j * np.array([south, south, north, north, south])
        for west, south, east, north in map(dict.values, boxes.to_pylist())
    )
    return pa.array(list(map(_compute_union, shapes.to_pylist(), frames)), shapes.type)


def _compute_union(polygons: list, frame: np.ndarray | None = None) -> list:
    points = [
        [np.array([complex(v["x"], v["y"]) for v in ring]) for ring in p]
        for p in polygons
    ]
    merged = _rings_to_polygons(_stitch_rings(*_find_boundary_segments(points, frame)))
    return [
        [[{"x": z.real, "y": z.imag} for z in ring] for ring in rings]
        for rings in merged
    ]


def _extract_edges(polygons: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start point, end point and polygon index of every edge of nonzero length."""
    rings = [(ring, i) for i, polygon in enumerate(polygons) for ring in polygon]
    a = np.concatenate([ring[:-1] for ring, _ in rings])
    b = np.concatenate([ring[1:] for ring, _ in rings])
    polygon_idx = np.concatenate([np.full(len(ring) - 1, i) for ring, i in rings])
    return a[a != b], b[a != b], polygon_idx[a != b]


def _find_containing_polygons(
    points: np.ndarray, polygons: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired indices of points and the polygons containing them, using ray casting."""
    a, b, polygon_idx = _extract_edges(polygons)
    order = np.argsort(points.imag)
    low, high = np.searchsorted(points.imag[order], np.sort([a.imag, b.imag], axis=0))
    edge, step = expand_counts(high - low)
    point_idx = order[low[edge] + step]
    direction = (b - a)[edge]
    offset = points[point_idx] - a[edge]
    is_crossed = offset.real < direction.real * offset.imag / direction.imag
    pairs, crossings = np.unique(
        (point_idx * len(polygons) + polygon_idx[edge])[is_crossed], return_counts=True
    )
    return np.divmod(pairs[crossings % 2 == 1], len(polygons))


def _find_boundary_segments(
    polygons: list, frame: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Split edges at intersections and return boundary segments with the interior on their left.

    If ``frame`` is given, everything outside that ring counts as exterior.
    """
    a, b, _ = _extract_edges(polygons if frame is None else [*polygons, [frame]])
    sweep_order = np.argsort(np.minimum(a.real, b.real))
    a, b = a[sweep_order], b[sweep_order]
    index, length = np.arange(len(a)), np.abs(b - a)
    ends = np.searchsorted(
        np.minimum(a.real, b.real), np.maximum(a.real, b.real) + TOUCH_TOLERANCE
    )
    edge_i, step = expand_counts(ends - index - 1)
    edge_j = edge_i + 1 + step

    def to_edge_coords(edge: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Return a point's distance along an edge (real) and to the left of it (imaginary)."""
        return (point - a[edge]) * np.conj(b[edge] - a[edge]) / length[edge]

    splits, crosses = [(index, a), (index, b)], True
    for edge, other_edge in ((edge_i, edge_j), (edge_j, edge_i)):
        start = to_edge_coords(edge, a[other_edge])
        end = to_edge_coords(edge, b[other_edge])
        for coords, point in ((start, a[other_edge]), (end, b[other_edge])):
            touches = (
                (np.abs(coords.imag) <= TOUCH_TOLERANCE)
                & (coords.real > 0)
                & (coords.real < length[edge])
            )
            splits.append((edge[touches], point[touches]))
        crosses &= np.minimum(start.imag, end.imag) < -TOUCH_TOLERANCE
        crosses &= np.maximum(start.imag, end.imag) > TOUCH_TOLERANCE
    edge_i, edge_j = edge_i[crosses], edge_j[crosses]
    dist_a = to_edge_coords(edge_j, a[edge_i]).imag
    dist_b = to_edge_coords(edge_j, b[edge_i]).imag
    intersection = np.round(
        a[edge_i] + (b - a)[edge_i] * dist_a / (dist_a - dist_b), DECIMALS
    )

    edge, point = map(
        np.concatenate, zip(*splits, (edge_i, intersection), (edge_j, intersection))
    )
    order = np.lexsort((to_edge_coords(edge, point).real, edge))
    edge, point = edge[order], point[order]
    is_segment = (edge[:-1] == edge[1:]) & (point[:-1] != point[1:])
    start = point[:-1][is_segment]
    end = point[1:][is_segment]

    def is_covered(points: np.ndarray) -> np.ndarray:
        layers = [polygons] if frame is None else [polygons, [[frame]]]
        masks = [
            np.isin(np.arange(len(points)), _find_containing_polygons(points, layer)[0])
            for layer in layers
        ]
        return np.all(masks, axis=0)

    left = is_covered(_left_probe_point(start, end))
    right = is_covered(_left_probe_point(end, start))
    return (
        np.where(left, start, end)[left != right],
        np.where(left, end, start)[left != right],
    )


def _left_probe_point(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (start + end) / 2 + 1j * PROBE_OFFSET * (end - start) / np.abs(end - start)


def _stitch_rings(starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Link directed segments into closed rings, taking the sharpest left turn at each junction."""
    successors = defaultdict(list)
    for start, end in dict.fromkeys(zip(starts.tolist(), ends.tolist())):
        successors[start].append(end)
    rings = []
    while successors:
        ring = [next(iter(successors))]
        while len(ring) == 1 or ring[-1] != ring[0]:
            vertex = ring[-1]
            if vertex not in successors:
                # Rounding can leave a tiny gap where three edges nearly meet.
                ring.append(
                    min([ring[0], *successors], key=lambda start: abs(start - vertex))
                )
                continue
            if len(successors[vertex]) > 1 and len(ring) > 1:
                successors[vertex].sort(
                    key=lambda end: np.angle((end - vertex) / (vertex - ring[-2]))
                )
            ring.append(successors[vertex].pop())
            if not successors[vertex]:
                del successors[vertex]
        if len(ring) >= 4:
            rings.append(np.array(ring))
    return rings


def _rings_to_polygons(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Build polygons from anticlockwise rings, adding each hole to the smallest enclosing one."""
    areas = [
        (np.conj(ring[:-1] - ring[0]) * (ring[1:] - ring[0])).imag.sum()
        for ring in rings
    ]
    polygons = [[rings[i]] for i in np.argsort(areas) if areas[i] > 0]
    holes = [ring for ring, area in zip(rings, areas) if area < 0]
    if holes and polygons:
        hole_idx, polygon_idx = _find_containing_polygons(
            np.array([_left_probe_point(ring[0], ring[1]) for ring in holes]), polygons
        )
        for first_match in np.unique(hole_idx, return_index=True)[1]:
            polygons[polygon_idx[first_match]].append(holes[hole_idx[first_match]])
    return polygons
