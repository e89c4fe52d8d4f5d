"""Polygon joins and predicates: containment, intersection, boundary distance, self-intersection.

Shapes are rows with a valid ``polygons`` column. Polygons with many vertices are first split into
latitude *strips*, each holding only the edges that overlap it. Each predicate then evaluates a few
dozen edges, however detailed the boundary is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asin,
    ceil,
    col,
    concat,
    cos,
    exists,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    hypot,
    inline,
    least,
    lit,
    radians,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from aerostrata.functions.binding import let, once
from aerostrata.functions.planar import (
    box,
    covers,
    edges_cross,
    edges_intersect,
    rings_to_edges,
    spans,
    total,
)
from aerostrata.functions.sphere import (
    EARTH_RADIUS_KM,
    POSITION_COLUMNS,
    is_valid_position,
    unit_vector,
)
from aerostrata.operators.box_join import box_join, prepare_boxes
from aerostrata.operators.cubes import vector_length
from aerostrata.operators.distance_join import distance_join
from aerostrata.scratch import Measured, cut_lineage
from aerostrata.session import parallel_map, run_concurrently

STRIP_EDGES = 32
# Boundary distances use segments of at most this length, each approximated by a straight line
# that deviates from the true edge by no more than the tolerance.
SEGMENT_KM = 10.0
SEGMENT_TOLERANCE_KM = 0.002


def _polygon_strips(rings: Column) -> Column:
    """Split a polygon into an array of strips, each a struct of ``edges`` and ``box``."""

    def plan_strips(edges: Column) -> Column:
        south = array_min(edges["y1"])
        north = array_max(edges["y1"])
        # A zigzag has many edges at every latitude, so narrower strips would only duplicate them.
        avg_crossings = try_divide(
            total(edges, lambda e: F.abs(e["y2"] - e["y1"])), north - south
        )
        num_strips = size(edges) / greatest(
            avg_crossings, sqrt(size(edges)), lit(STRIP_EDGES)
        )
        return let(
            array(south, north, ceil(num_strips)),
            lambda layout: split_into_strips(edges, layout),
        )

    def split_into_strips(edges: Column, layout: Column) -> Column:
        south = layout[0]
        north = layout[1]
        num_strips = layout[2]

        def latitude_at(index: Column) -> Column:
            return when(index == num_strips, north).otherwise(
                south + (north - south) * index / num_strips
            )

        lat_ranges = transform(
            sequence(lit(1), num_strips.cast("int")),
            lambda i: array(latitude_at(i - 1), latitude_at(i)),
        )
        return transform(
            lat_ranges, lambda bounds: build_strip(edges, bounds[0], bounds[1])
        )

    def build_strip(edges: Column, south: Column, north: Column) -> Column:
        def to_struct(strip_edges: Column) -> Column:
            xs = concat(strip_edges["x1"], strip_edges["x2"])
            bbox = box(array_min(xs), south, array_max(xs), north)
            return struct(strip_edges.alias("edges"), bbox.alias("box"))

        return let(
            F.filter(edges, lambda edge: spans(edge, "y", south, north)), to_struct
        )

    return let(rings_to_edges(rings), plan_strips)


def build_strips(shapes: DataFrame) -> Measured:
    """Materialise one row per strip, replacing ``polygons`` with ``edges``, ``box`` and ``anchors``.

    ``anchors`` holds the first vertex of each ring that starts in the strip.
    """
    attribute_columns = [column for column in shapes.columns if column != "polygons"]
    anchors = F.filter(
        transform("rings", lambda ring: ring[0]),
        lambda vertex: vertex["y"].between(col("box.south"), col("box.north")),
    )
    return prepare_boxes(
        shapes.select(*attribute_columns, explode("polygons").alias("rings"))
        .select("*", inline(_polygon_strips(col("rings"))))
        .filter(size("edges") > 0)
        .select(*attribute_columns, "edges", "box", anchors.alias("anchors"))
    )


def is_self_intersecting(polygons: Column) -> Column:
    """Return whether any ring of a shape has two edges that cross."""

    def has_crossing(strip: Column) -> Column:
        edges = strip["edges"]

        def crosses_earlier(edge: Column, index: Column) -> Column:
            return exists(
                F.slice(edges, 1, index), lambda earlier: edges_cross(edge, earlier)
            )

        return size(F.filter(edges, crosses_earlier)) > 0

    return exists(
        flatten(polygons),
        lambda ring: exists(_polygon_strips(array(ring)), has_crossing),
    )


def points_in_shapes(
    points: DataFrame, shapes: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Run a point-in-polygon join, returning each matching pair once.

    Points on a boundary match; points in holes or without a valid position do not. The result has
    all columns of both sides except ``polygons``, and each side must include an ID column. Pairs
    must also satisfy ``condition``, which is evaluated before the geometry check.
    """
    lat, lon = map(col, POSITION_COLUMNS)
    probes = points.filter(is_valid_position()).withColumn(
        "box", box(lon, lat, lon, lat)
    )
    join_inputs = run_concurrently(
        points.sparkSession, lambda: build_strips(shapes), lambda: prepare_boxes(probes)
    )
    matches = box_join(*join_inputs).filter(
        lit(condition) & covers(col("edges"), lon, lat)
    )
    return matches.select(*points.columns, *shapes.drop("polygons").columns).distinct()


def find_intersecting_shapes(
    shapes: DataFrame,
    id_column: str,
    condition: Column | bool = True,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return distinct pairs of intersecting shapes with equal ``on`` keys that satisfy ``condition``.

    Columns of the shape with the greater ``id_column`` are prefixed with ``other_``. Two shapes
    intersect if their boundaries share a point, or if one contains a ring of the other, which is
    detected by testing the ring's anchor vertex.
    """
    strips = build_strips(shapes)
    attribute_columns = shapes.drop("polygons", *on).columns
    aliases = {
        name: f"other_{name}" for name in (*attribute_columns, "edges", "anchors")
    }
    other_strips = strips.derive(lambda df: df.withColumnsRenamed(aliases))

    def contains_anchor(outer_prefix: str, inner_prefix: str) -> Column:
        bbox = col(f"{outer_prefix}box")
        edges = col(f"{outer_prefix}edges")
        return exists(
            f"{inner_prefix}anchors",
            lambda anchor: anchor["y"].between(bbox["south"], bbox["north"])
            & covers(edges, anchor["x"], anchor["y"]),
        )

    def filter_edges_by_box(edges_column: str, bbox: Column) -> Column:
        return F.filter(
            edges_column,
            lambda edge: spans(edge, "x", bbox["west"], bbox["east"])
            & spans(edge, "y", bbox["south"], bbox["north"]),
        )

    boundaries_intersect = let(
        filter_edges_by_box("other_edges", col("box")),
        lambda other_edges: exists(
            filter_edges_by_box("edges", col("other_box")),
            lambda edge: exists(
                other_edges, lambda other: edges_intersect(edge, other)
            ),
        ),
    )
    is_candidate = (col(id_column) < col(f"other_{id_column}")) & condition
    shapes_intersect = (
        contains_anchor("", "other_")
        | contains_anchor("other_", "")
        | boundaries_intersect
    )
    return (
        box_join(strips, other_strips, on)
        .filter(is_candidate & shapes_intersect)
        .select(
            *attribute_columns, *(f"other_{column}" for column in attribute_columns)
        )
        .distinct()
    )


def shapes_within(points: DataFrame, shapes: DataFrame, radius_km: float) -> DataFrame:
    """Join each point with a valid position to all shapes less than ``radius_km`` away.

    ``distance_km`` is 0 inside a shape; otherwise it is the distance to the nearest edge, accurate
    to a few metres. The result also has all columns of both sides except the position and
    ``polygons``.
    """
    points, shapes = parallel_map(points.sparkSession, cut_lineage, [points, shapes])
    pair_columns = [
        *points.drop(*POSITION_COLUMNS).columns,
        *shapes.drop("polygons").columns,
    ]
    axes = range(3)
    dot_product = " + ".join(f"(at{i} - start{i}) * step{i}" for i in axes)
    squared_length = " + ".join(f"step{i} * step{i}" for i in axes)
    chord_length = vector_length(f"at{i} - start{i} - share * step{i}" for i in axes)
    probes = points.withColumns(
        {f"at{i}": value for i, value in enumerate(unit_vector())}
    )
    segment_distances = (
        distance_join(probes, _boundary_segments(shapes), radius_km + SEGMENT_KM / 2)
        .withColumn(
            "share",
            expr(f"least(greatest(try_divide({dot_product}, {squared_length}), 0), 1)"),
        )
        .select(
            *pair_columns, (asin(chord_length / 2) * (2 * EARTH_RADIUS_KM)).alias("km")
        )
    )
    contained_pairs = points_in_shapes(points, shapes).select(
        *pair_columns, lit(0.0).alias("km")
    )
    nearby_pairs = segment_distances.union(contained_pairs).filter(
        col("km") < radius_km
    )
    return nearby_pairs.groupBy(*pair_columns).agg(F.min("km").alias("distance_km"))


def _boundary_segments(shapes: DataFrame) -> DataFrame:
    """Split edges into short segments with a midpoint position and ``start`` and ``step`` vectors."""
    attribute_columns: Sequence[str] = shapes.drop("polygons").columns
    x1, y1, x2, y2 = map(col, ("x1", "y1", "x2", "y2"))
    delta_lon = F.abs(radians(x2 - x1))
    max_cos_lat = when(
        y1 * y2 > 0, cos(radians(least(F.abs(y1), F.abs(y2))))
    ).otherwise(1.0)
    length_km = hypot(radians(y2 - y1), delta_lon * max_cos_lat) * EARTH_RADIUS_KM
    # An edge deviates from a straight line by at most length_km * delta_lon / 4.
    min_segments = greatest(
        length_km / SEGMENT_KM, sqrt(length_km * delta_lon / 4 / SEGMENT_TOLERANCE_KM)
    )

    def interpolate(offset: float) -> tuple[Column, Column]:
        fraction = (col("piece") + offset) / col("pieces")
        return y1 + (y2 - y1) * fraction, x1 + (x2 - x1) * fraction

    segments = (
        shapes.select(*attribute_columns, inline(rings_to_edges(flatten("polygons"))))
        .withColumn("pieces", floor(min_segments) + 1)
        .withColumn("piece", explode(sequence(lit(0), col("pieces") - 1)))
    )
    start = unit_vector(*interpolate(0))
    end = unit_vector(*interpolate(1))
    return segments.select(
        *attribute_columns,
        once(**dict(zip(POSITION_COLUMNS, interpolate(0.5)))),
        *(start[i].alias(f"start{i}") for i in range(3)),
        *((end[i] - start[i]).alias(f"step{i}") for i in range(3)),
    )
