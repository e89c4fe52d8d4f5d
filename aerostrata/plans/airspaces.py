"""Spatial queries on full airspace geometries (the gold layer uses only the first vertex)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    when,
)

from aerostrata.feeds import AIRPORTS, AIRSPACES, OBSTACLES
from aerostrata.functions.binding import once
from aerostrata.functions.fields import GROUND_DATUM
from aerostrata.functions.geojson import parse_geometry
from aerostrata.functions.planar import (
    box_around,
    rings_to_edges,
    polygon_area_km2,
    total,
)
from aerostrata.functions.sphere import POSITION_COLUMNS, haversine_km
from aerostrata.layers.documents import (
    read_geolocated_documents,
    sound_airspaces,
    with_polygons,
)
from aerostrata.operators.covered_area import estimate_covered_area
from aerostrata.operators.ordered import with_running_aggregates
from aerostrata.operators.shape_joins import (
    is_self_intersecting,
    find_intersecting_shapes,
    points_in_shapes,
    shapes_within,
)
from aerostrata.scratch import cut_lineage
from aerostrata.sources.tables import read_documents


def airspace_geometry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each airspace's geometry and count its vertices.

    ``status`` is the first error reported by ``parse_geometry``. If there is none, it is
    'self_crossing' when two edges of the same ring cross, and 'ok' otherwise.
    """
    polygons = col("shape.polygons")
    topology_status = when(is_self_intersecting(polygons), "self_crossing").otherwise(
        "ok"
    )
    return (
        read_documents(spark, data_dir, AIRSPACES)
        .select("doc_id", once(shape=parse_geometry(col("geometry"))))
        .select(
            "doc_id",
            coalesce("shape.fault", topology_status).alias("status"),
            array_size(flatten(flatten(polygons))).alias("vertices"),
        )
    )


def airspace_shape_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box, perimeter, area and centre of each valid airspace geometry.

    The centre is the mean of the first ring's vertices. Holes add to the perimeter and are
    subtracted from the area. Coordinates do not wrap at the antimeridian.
    """
    rings = flatten("polygons")
    first_ring = rings[0]
    vertices = F.slice(first_ring, 1, size(first_ring) - 1)
    perimeter = total(
        rings_to_edges(rings),
        lambda e: haversine_km(e["y1"], e["x1"], e["y2"], e["x2"]),
    )
    shapes = sound_airspaces(spark, data_dir).select(
        "*", once(box=box_around(flatten(rings)))
    )
    return shapes.select(
        "doc_id",
        col("box.west").alias("min_lon"),
        col("box.east").alias("max_lon"),
        col("box.south").alias("min_lat"),
        col("box.north").alias("max_lat"),
        perimeter.alias("perimeter_km"),
        F.round(total(col("polygons"), polygon_area_km2), 4).alias("area_km2"),
        (total(vertices, lambda vertex: vertex["x"]) / size(vertices)).alias(
            "centre_lon"
        ),
        (total(vertices, lambda vertex: vertex["y"]) / size(vertices)).alias(
            "centre_lat"
        ),
    )


def _read_airport_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    airports = read_geolocated_documents(spark, data_dir, AIRPORTS)
    return airports.selectExpr("doc_id AS airport_id", *POSITION_COLUMNS)


def airports_inside_airspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airspaces over each airport, ranked from lowest to highest in ``layer_no``.

    Layers are ordered by lower limit in metres (nulls last), then by id. An airport in a polygon
    hole counts as outside.
    """
    shapes = sound_airspaces(spark, data_dir).selectExpr(
        "doc_id AS airspace_id", "lower_m", "upper_m", "polygons"
    )
    pairs = points_in_shapes(_read_airport_positions(spark, data_dir), shapes).drop(
        *POSITION_COLUMNS
    )
    ranked = with_running_aggregates(
        pairs.withColumn("is_unknown", isnull("lower_m")),
        ["airport_id"],
        ["is_unknown", "lower_m", "airspace_id"],
        sums={"below": lit(1)},
    )
    return ranked.select(
        *pairs.columns, (col("below") + 1).cast("int").alias("layer_no")
    )


def airport_airspace_edge_distance(
    spark: SparkSession, data_dir: str, radius_km: float = 30.0
) -> DataFrame:
    """Join airports to airspaces that contain them or whose boundary is under ``radius_km`` away.

    ``airport_airspaces`` approximates this using the first vertex. ``distance_km`` is 0 when the
    airport is inside the airspace.
    """
    shapes = sound_airspaces(spark, data_dir).selectExpr(
        "doc_id AS airspace_id", "polygons"
    )
    return shapes_within(_read_airport_positions(spark, data_dir), shapes, radius_km)


def obstacles_piercing_airspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find obstacles that penetrate an airspace whose floor is above the surface.

    Ground-referenced floors are compared with the obstacle's height, and all others with its top
    (elevation plus height).
    """
    obstacles = (
        read_geolocated_documents(spark, data_dir, OBSTACLES, "elevation", "height")
        .filter(isnotnull("height_m"))
        .selectExpr(
            "doc_id AS obstacle_id",
            "height_m",
            "elevation_m + height_m AS top_m",
            *POSITION_COLUMNS
        )
    )
    elevated_airspaces = sound_airspaces(spark, data_dir).filter(col("lower_m") > 0)
    shapes = elevated_airspaces.select(
        col("doc_id").alias("airspace_id"),
        col("lower_m").alias("floor_m"),
        col("lowerlimit_referencedatum").eqNullSafe(GROUND_DATUM).alias("over_ground"),
        "polygons",
    )
    top_above_datum = when(col("over_ground"), col("height_m")).otherwise(col("top_m"))
    penetrations = points_in_shapes(
        obstacles, shapes, top_above_datum - col("floor_m") > 0.00005
    )
    return penetrations.select(
        "obstacle_id", "airspace_id", "floor_m", top_above_datum.alias("reach_m")
    )


def airspace_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of intersecting airspaces with their shared altitude range.

    These pairs indicate conflicts or duplicates. Touching and containment count as horizontal
    intersection, but altitude ranges that share only an endpoint do not overlap.
    """
    airspaces = sound_airspaces(spark, data_dir).filter(col("lower_m") < col("upper_m"))
    lower = greatest("lower_m", "other_lower_m")
    upper = least("upper_m", "other_upper_m")
    shapes = airspaces.select("doc_id", "lower_m", "upper_m", "polygons")
    return find_intersecting_shapes(shapes, "doc_id", lower < upper).select(
        col("doc_id").alias("doc_id_a"),
        col("other_doc_id").alias("doc_id_b"),
        lower.alias("lower_m"),
        upper.alias("upper_m"),
    )


def airspace_covered_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ground area that each type of airspace covers, counting overlaps once."""
    geometry_counts = (
        read_documents(spark, data_dir, AIRSPACES).groupBy("type", "geometry").count()
    )
    shapes = cut_lineage(with_polygons(geometry_counts).drop("geometry"))
    areas = estimate_covered_area(shapes, "type").selectExpr(
        "type", "0L AS count", "covered_km2"
    )
    return (
        areas.union(shapes.selectExpr("type", "count", "0D"))
        .groupBy(col("type").alias("airspace_type"))
        .agg(
            F.sum("count").alias("airspaces"), F.sum("covered_km2").alias("covered_km2")
        )
    )
