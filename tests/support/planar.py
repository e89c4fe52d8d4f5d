"""Brute-force planar geometry. A polygon is a list of rings, and a ring is an (n, 2) array."""

import numpy as np

from tests.support.plain import haversine_distances


def edges(polygons) -> tuple[np.ndarray, np.ndarray]:
    rings = [ring for polygon in polygons for ring in polygon]
    return np.concatenate([ring[:-1] for ring in rings]), np.concatenate(
        [r[1:] for r in rings]
    )


def bounds(polygons) -> tuple[np.ndarray, np.ndarray]:
    vertices, _ = edges(polygons)
    return vertices.min(axis=0), vertices.max(axis=0)


def _orientation(a, b, c):
    ab, ac = b - a, c - a
    return np.sign(ab[..., 0] * ac[..., 1] - ab[..., 1] * ac[..., 0])


def covers_points(points, polygons) -> np.ndarray:
    """Return a mask of the (longitude, latitude) points inside any polygon or on its boundary."""
    points = np.asarray(points, float).reshape(-1, 2)
    is_covered = np.zeros(len(points), bool)
    for polygon in polygons:
        (a, b), (bbox_min, bbox_max) = edges([polygon]), bounds([polygon])
        in_bbox = ((points >= bbox_min) & (points <= bbox_max)).all(axis=1)
        p = points[in_bbox, None]
        in_edge_bbox = ((p >= np.minimum(a, b)) & (p <= np.maximum(a, b))).all(axis=2)
        with np.errstate(divide="ignore", invalid="ignore"):
            x = a[:, 0] + (p[..., 1] - a[:, 1]) * (b - a)[:, 0] / (b - a)[:, 1]
        ray_crossings = ((a[:, 1] > p[..., 1]) != (b[:, 1] > p[..., 1])) & (
            p[..., 0] < x
        )
        is_covered[in_bbox] |= (ray_crossings.sum(axis=1) % 2 == 1) | (
            in_edge_bbox & (_orientation(a, b, p) == 0)
        ).any(1)
    return is_covered


def edges_cross(left, right) -> bool:
    """Return whether an edge of ``left`` crosses an edge of ``right``, excluding endpoints."""
    (a, b), (c, d) = (endpoints[:, None] for endpoints in edges(left)), edges(right)
    return bool(
        (
            (_orientation(a, b, c) * _orientation(a, b, d) < 0)
            & (_orientation(c, d, a) * _orientation(c, d, b) < 0)
        ).any()
    )


def intersecting_pairs(airspaces):
    """Yield each pair of airspaces that overlap or touch."""
    bbox_min, bbox_max = (
        np.array([bounds(a.polygons) for a in airspaces])
        .reshape(-1, 2, 2)
        .swapaxes(0, 1)
    )
    for i, airspace in enumerate(airspaces):
        for j in np.flatnonzero(
            ((bbox_min <= bbox_max[i]) & (bbox_max >= bbox_min[i])).all(axis=1)
        ):
            a, b = airspace.polygons, airspaces[j].polygons
            if j > i and (
                covers_points(edges(a)[0], b).any()
                or covers_points(edges(b)[0], a).any()
                or edges_cross(a, b)
            ):
                yield airspace, airspaces[j]


def outline_distance_km(lat, lon, polygons) -> float:
    """Approximate the distance to the nearest edge using progressively finer sampling."""
    a, b = (endpoints[:, None] for endpoints in edges(polygons))
    centre = np.full((len(a), 1), 0.5)
    half_width = 0.5
    for _ in range(6):
        fractions = np.clip(centre + np.linspace(-half_width, half_width, 33), 0, 1)
        points = a + (b - a) * fractions[..., None]
        distances = haversine_distances(lat, lon, points[..., 1], points[..., 0])
        centre = np.take_along_axis(fractions, distances.argmin(axis=1)[:, None], 1)
        half_width = half_width / 16
    return float(distances.min())


def distances_to_segment(points, start, end) -> np.ndarray:
    direction = end - start
    fractions = np.clip(
        (points - start) @ direction / (direction @ direction or 1.0), 0, 1
    )
    return np.linalg.norm(points - start - fractions[:, None] * direction, axis=1)


def douglas_peucker_count(ring, tolerance) -> int:
    distances = distances_to_segment(ring[1:-1], ring[0], ring[-1])
    if not len(distances) or distances.max() <= tolerance:
        return 2
    split = int(distances.argmax()) + 1
    return (
        sum(
            douglas_peucker_count(p, tolerance)
            for p in (ring[: split + 1], ring[split:])
        )
        - 1
    )


def random_points(polygon, count, rng) -> np.ndarray:
    """Return quasi-random points spread evenly over a polygon's bounding box."""
    bbox_min, bbox_max = bounds([polygon])
    lattice = np.arange(count)[:, None] * np.array([1 / count, (5**0.5 - 1) / 2])
    return bbox_min + (bbox_max - bbox_min) * ((lattice + rng.random(2)) % 1)


def union_area_km2(polygons, num_samples=4000) -> float:
    """Estimate the union area by sampling each polygon, excluding overlap with earlier ones."""
    rng, area = np.random.default_rng(0), 0.0
    bbox_min, bbox_max = np.array([bounds([polygon]) for polygon in polygons]).swapaxes(
        0, 1
    )
    for i, polygon in enumerate(polygons):
        points = random_points(polygon, num_samples, rng)
        candidates = np.flatnonzero(
            ((bbox_min[:i] <= bbox_max[i]) & (bbox_max[:i] >= bbox_min[i])).all(axis=1)
        )
        is_new = covers_points(points, [polygon]) & ~covers_points(
            points, [polygons[j] for j in candidates]
        )
        weighted_fraction = (is_new * np.cos(np.radians(points[:, 1]))).mean()
        area += (
            weighted_fraction
            * np.prod(np.radians(bbox_max[i] - bbox_min[i]))
            * 6371.0**2
        )
    return area
