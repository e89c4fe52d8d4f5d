"""Conversions between GeoJSON strings and typed columns.

A vertex is a struct of ``x`` (longitude) and ``y`` (latitude). A ring is an array of vertices, a
polygon is an array of rings with the exterior ring first, and a shape is an array of polygons.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    element_at,
    exists,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    when,
)

from aerostrata.functions.binding import let
from aerostrata.functions.json_text import STRICT_JSON_OPTIONS, parse_json_strict

_NUMBER_PATTERN = r"-?[0-9][0-9.eE+-]*+"
_FIRST_VERTEX_PATTERN = rf"\A[\[\s]++({_NUMBER_PATTERN})\s*+,\s*+({_NUMBER_PATTERN})"
_COORDINATES_ARRAY_PATTERN = r'"coordinates"\s*+:\s*+\['
# Matches a vertex with extra elements after longitude and latitude, up to its closing bracket.
_ALTITUDE_PATTERN = (
    rf"(\[\s*+{_NUMBER_PATTERN}\s*+,\s*+{_NUMBER_PATTERN})\s*+,[^\[\]]*+"
)


def extract_first_vertex(geometry: Column) -> Column:
    """Return a struct of the geometry ``type`` and first vertex's ``longitude`` and ``latitude``.

    Takes the first element at each nesting level of ``coordinates``, regardless of geometry type.
    Altitude is ignored. Returns null if the input is not a JSON object.
    """

    def build_vertex_struct(parsed: Column) -> Column:
        coordinates = when(
            geometry.rlike(_COORDINATES_ARRAY_PATTERN), parsed["coordinates"]
        )
        return let(
            regexp_extract(coordinates, _FIRST_VERTEX_PATTERN, 0),
            lambda pair: struct(
                parsed["type"].alias("type"),
                regexp_extract(pair, _FIRST_VERTEX_PATTERN, 1)
                .try_cast("double")
                .alias("longitude"),
                regexp_extract(pair, _FIRST_VERTEX_PATTERN, 2)
                .try_cast("double")
                .alias("latitude"),
            ),
        )

    return let(
        parse_json_strict(geometry, "struct<type: string, coordinates: string>"),
        build_vertex_struct,
    )


def parse_geometry(geometry: Column) -> Column:
    """Parse a Polygon or MultiPolygon into a struct of ``polygons`` and ``fault``.

    ``fault`` is the first validation error. If parsing fails, it is 'missing', 'unreadable',
    'not_area' or 'malformed'. Otherwise it is 'short_ring', 'open_ring', 'out_of_range', or null
    for a valid shape. Self-intersections are not checked.
    """

    def parse_by_type(header: Column) -> Column:
        def validate_polygons(polygons: Column) -> Column:
            error = (
                when(isnull(geometry) | (geometry == ""), "missing")
                .when(isnull(header), "unreadable")
                .when(isnotnull(polygons), _get_ring_error(flatten(polygons)))
                .when(header["type"].isin("Polygon", "MultiPolygon"), "malformed")
                .otherwise("not_area")
            )
            return struct(polygons.alias("polygons"), error.alias("fault"))

        return let(
            let(_parse_coordinates(geometry, header["type"]), _to_polygons),
            validate_polygons,
        )

    return let(parse_json_strict(geometry, "struct<type: string>"), parse_by_type)


def to_multipolygon(polygons: Column) -> Column:
    """Convert a shape to a struct that ``to_json`` serialises as a GeoJSON MultiPolygon."""

    def to_coordinate_pairs(ring: Column) -> Column:
        return transform(ring, lambda vertex: array(vertex["x"], vertex["y"]))

    coordinates = transform(
        polygons, lambda rings: transform(rings, to_coordinate_pairs)
    )
    return struct(lit("MultiPolygon").alias("type"), coordinates.alias("coordinates"))


def feature(polygons: Column, *property_cols: str) -> Column:
    """Serialise a shape as a GeoJSON Feature with the given columns as its properties."""
    return to_json(
        struct(
            lit("Feature").alias("type"),
            struct(*property_cols).alias("properties"),
            to_multipolygon(polygons).alias("geometry"),
        ),
        {"ignoreNullFields": "false"},
    )


def _parse_coordinates(geometry: Column, geometry_type: Column) -> Column:
    """Parse polygonal coordinates into MultiPolygon nesting. Invalid nesting yields null."""

    def parse_at_depth(depth: int) -> Column:
        schema = "coordinates " + "array<" * depth + "double" + ">" * depth
        # Fall back to stripping altitudes, which are occasionally non-numeric.
        candidates = (geometry, regexp_replace(geometry, _ALTITUDE_PATTERN, "$1"))
        return coalesce(
            *(
                from_json(text, schema, STRICT_JSON_OPTIONS)["coordinates"]
                for text in candidates
            )
        )

    return when(geometry_type == "Polygon", array(parse_at_depth(3))).when(
        geometry_type == "MultiPolygon", parse_at_depth(4)
    )


def _to_polygons(coordinates: Column) -> Column:
    """Convert coordinate arrays to polygons of vertex structs.

    Returns null if there are no polygons, a polygon has no rings, or a vertex lacks a coordinate.
    """

    def is_vertex(position: Column) -> Column:
        return isnotnull(get(position, 0)) & isnotnull(get(position, 1))

    def is_polygon(rings: Column) -> Column:
        return (size(rings) > 0) & forall(flatten(rings), is_vertex)

    def to_vertex_structs(ring: Column) -> Column:
        return transform(
            ring, lambda pair: struct(pair[0].alias("x"), pair[1].alias("y"))
        )

    return when(
        (size(coordinates) > 0) & forall(coordinates, is_polygon),
        transform(coordinates, lambda rings: transform(rings, to_vertex_structs)),
    )


def _get_ring_error(rings: Column) -> Column:
    def is_open(ring: Column) -> Column:
        return element_at(ring, 1) != element_at(ring, -1)

    def is_out_of_range(vertex: Column) -> Column:
        return (F.abs(vertex["x"]) > 180) | (F.abs(vertex["y"]) > 90)

    return (
        when(exists(rings, lambda ring: size(ring) < 4), "short_ring")
        .when(exists(rings, is_open), "open_ring")
        .when(exists(flatten(rings), is_out_of_range), "out_of_range")
    )
