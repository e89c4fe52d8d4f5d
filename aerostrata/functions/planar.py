"""Geometry in the longitude-latitude plane, where airspace edges are straight.

An edge is a struct of ``x1``, ``y1``, ``x2`` and ``y2``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    exists,
    flatten,
    greatest,
    least,
    lit,
    radians,
    signum,
    sin,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from aerostrata.functions.binding import let
from aerostrata.functions.sphere import EARTH_RADIUS_KM


def total(values: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each array element and sum the results."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + func(value))


def ring_edges(ring: Column) -> Column:
    """Return the edges between consecutive vertices of a ring."""
    edge_count = size(ring) - 1
    return zip_with(
        F.slice(ring, 1, edge_count),
        F.slice(ring, 2, edge_count),
        lambda a, b: struct(
            a["x"].alias("x1"),
            a["y"].alias("y1"),
            b["x"].alias("x2"),
            b["y"].alias("y2"),
        ),
    )


def rings_to_edges(rings: Column) -> Column:
    """Return the edges of all rings as a flat array."""
    return flatten(transform(rings, ring_edges))


def box(west: Column, south: Column, east: Column, north: Column) -> Column:
    """Build a bounding box struct with inclusive bounds."""
    bounds = {"west": west, "south": south, "east": east, "north": north}
    return struct(*(value.alias(name) for name, value in bounds.items()))


def box_around(vertices: Column) -> Column:
    """Return the bounding ``box`` of an array of vertices."""
    xs, ys = vertices["x"], vertices["y"]
    return box(array_min(xs), array_min(ys), array_max(xs), array_max(ys))


def boxes_intersect(box_a: Column, box_b: Column) -> Column:
    """Check whether two bounding boxes overlap or touch."""
    return (
        (box_a["west"] <= box_b["east"])
        & (box_b["west"] <= box_a["east"])
        & (box_a["south"] <= box_b["north"])
        & (box_b["south"] <= box_a["north"])
    )


def polygon_area_km2(rings: Column) -> Column:
    """Compute the spherical area of a polygon's exterior ring minus its holes."""

    def edge_area_term(edge: Column) -> Column:
        sin_lat_sum = sin(radians(edge["y1"])) + sin(radians(edge["y2"]))
        return radians(edge["x2"] - edge["x1"]) * sin_lat_sum

    def signed_area(ring: Column, ring_idx: Column) -> Column:
        area = F.abs(total(ring_edges(ring), edge_area_term)) * (EARTH_RADIUS_KM**2 / 2)
        return area * when(ring_idx == 0, 1).otherwise(-1)

    return total(transform(rings, signed_area), lambda area: area)


def _orientation(edge: Column, x: Column, y: Column) -> Column:
    """Return 1 if a point is left of an edge's line, -1 if right, or 0 if collinear."""
    x1, y1 = edge["x1"], edge["y1"]
    return signum((edge["x2"] - x1) * (y - y1) - (edge["y2"] - y1) * (x - x1))


def spans(edge: Column, axis: str, low: Column, high: Column) -> Column:
    """Check whether an edge's extent along ``axis`` ('x' or 'y') overlaps a closed interval."""
    endpoints = edge[f"{axis}1"], edge[f"{axis}2"]
    return (least(*endpoints) <= high) & (greatest(*endpoints) >= low)


def covers(edges: Column, x: Column, y: Column) -> Column:
    """Check whether a point is inside a polygon (even-odd ray casting) or on its boundary.

    ``edges`` only needs to include the edges that span the point's latitude.
    """

    def contains_point(edge: Column) -> Column:
        return (_orientation(edge, x, y) == 0) & spans(edge, "x", x, x)

    def crosses_eastward_ray(edge: Column) -> Column:
        ends_above = edge["y2"] > y
        return ((edge["y1"] > y) != ends_above) & (
            (_orientation(edge, x, y) > 0) == ends_above
        )

    return let(
        F.filter(edges, lambda edge: spans(edge, "y", y, y)),
        lambda candidates: (size(F.filter(candidates, crosses_eastward_ray)) % 2 == 1)
        | exists(candidates, contains_point),
    )


def _extents_overlap(edge_a: Column, edge_b: Column) -> Column:
    def overlaps_on_axis(axis: str) -> Column:
        endpoints = edge_b[f"{axis}1"], edge_b[f"{axis}2"]
        return spans(edge_a, axis, least(*endpoints), greatest(*endpoints))

    return overlaps_on_axis("x") & overlaps_on_axis("y")


def _classify_intersection(edge_a: Column, edge_b: Column) -> Column:
    """Return -1 if the edges straddle each other, 0 if they touch or are collinear, else 1."""

    def orientation_product(line: Column, edge: Column) -> Column:
        return _orientation(line, edge["x1"], edge["y1"]) * _orientation(
            line, edge["x2"], edge["y2"]
        )

    return greatest(
        orientation_product(edge_a, edge_b), orientation_product(edge_b, edge_a)
    )


def edges_intersect(edge_a: Column, edge_b: Column) -> Column:
    """Check whether two edges share at least one point."""
    return _extents_overlap(edge_a, edge_b) & (
        _classify_intersection(edge_a, edge_b) <= 0
    )


def edges_cross(edge_a: Column, edge_b: Column) -> Column:
    """Check whether two edges cross at a single point that is not an endpoint of either."""
    return _extents_overlap(edge_a, edge_b) & (
        _classify_intersection(edge_a, edge_b) < 0
    )
