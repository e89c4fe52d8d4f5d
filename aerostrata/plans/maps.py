"""Map layers for rendering the stored features on a world map without loading all of them."""

import math
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asinh,
    col,
    count,
    exists,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    radians,
    sequence,
    struct,
    tan,
    to_json,
    transform,
    zip_with,
)

from aerostrata.feeds import (
    AIRPORTS,
    AIRSPACES,
    FEEDS,
    INTERNATIONAL_AIRPORT_TYPE,
    OBSTACLES,
    Feed,
)
from aerostrata.functions.geojson import feature, to_multipolygon
from aerostrata.functions.planar import box, box_around, polygon_area_km2, total
from aerostrata.functions.sphere import POSITION_COLUMNS
from aerostrata.kernels.shapes import douglas_peucker
from aerostrata.layers.documents import (
    read_geolocated_documents,
    sound_airspaces,
    with_polygons,
)
from aerostrata.operators.dissolve import dissolve
from aerostrata.operators.distance_join import distance_join
from aerostrata.operators.grouped import union_labelled
from aerostrata.operators.thinning import thin_points
from aerostrata.scratch import cut_lineage
from aerostrata.sources.store import Release, Store
from aerostrata.sources.tables import read_documents


class Viewport(NamedTuple):
    """A map view with inclusive bounds. It crosses the antimeridian if ``west > east``."""

    west: float
    south: float
    east: float
    north: float

    def shows(self, bbox: Column) -> Column:
        """Test whether ``bbox`` intersects the viewport, using predicates that push down to Parquet."""
        within_west = bbox["east"] >= self.west
        within_east = bbox["west"] <= self.east
        overlaps_lon = (
            within_west | within_east
            if self.west > self.east
            else within_west & within_east
        )
        return (
            overlaps_lon & (bbox["north"] >= self.south) & (bbox["south"] <= self.north)
        )


VIEWPORTS = {
    "city": Viewport(-32.0, 44.0, -30.4, 45.2),
    "date_line": Viewport(170.0, -60.0, -170.0, 60.0),
    "arctic": Viewport(-180.0, 80.0, 180.0, 90.0),
}


def map_tile_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, max_zoom: int = 12
) -> DataFrame:
    """Count airports and obstacles per Web Mercator tile, and write each zoom level as a slice.

    Points are counted once, at ``max_zoom``; the other levels are rolled up from those tiles.
    """
    tiles_per_axis = 2**max_zoom
    # Clamp to 86 degrees: points beyond it are in an outermost tile row anyway, and the projection
    # diverges at the poles.
    clamped_lat = greatest(least("latitude", lit(86.0)), lit(-86.0))
    x_fraction = (col("longitude") + 180) / 360
    y_fraction = (1 - asinh(tan(radians(clamped_lat))) / math.pi) / 2
    x, y = (
        greatest(
            least(floor(fraction * tiles_per_axis), lit(tiles_per_axis - 1)), lit(0)
        ).cast("int")
        for fraction in (x_fraction, y_fraction)
    )
    points = {
        f.name: read_geolocated_documents(spark, data_dir, f)
        for f in (AIRPORTS, OBSTACLES)
    }
    counts = (
        union_labelled("feed", points)
        .groupBy("feed", x.alias("x"), y.alias("y"))
        .agg(
            count("*").alias("points"),
            *(F.sum(axis).alias(axis) for axis in POSITION_COLUMNS),
        )
        .withColumn("zoom", explode(sequence(lit(0), lit(max_zoom))))
        .withColumns(
            {f"tile_{a}": expr(f"shiftright({a}, {max_zoom:d} - zoom)") for a in "xy"}
        )
        .groupBy("feed", "zoom", "tile_x", "tile_y")
        .agg(
            F.sum("points").alias("points"),
            (F.sum("latitude") / F.sum("points")).alias("mean_lat"),
            (F.sum("longitude") / F.sum("points")).alias("mean_lon"),
        )
    )
    by_zoom = counts.hint("rebalance", "zoom")
    return Store(spark, output).replace("map_tiles", by_zoom, slice_by=col("zoom"))


def build_map_layer(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Return a feed's renderable documents, each with an overall bounding box and one per part.

    Rows are clustered spatially so that a viewport query skips most of the stored row groups.
    """
    if feed is AIRSPACES:
        outer_rings = transform("polygons", lambda rings: rings[0])
        features = sound_airspaces(spark, data_dir)
        bbox = box_around(flatten(outer_rings))
        part_bboxes = transform(outer_rings, box_around)
    else:
        lat, lon = map(col, POSITION_COLUMNS)
        features = read_geolocated_documents(spark, data_dir, feed)
        bbox = box(lon, lat, lon, lat)
        part_bboxes = array(bbox)
    return (
        features.select("doc_id", "name", bbox.alias("box"), part_bboxes.alias("parts"))
        .withColumn("square", expr("floor(box.south / 5) * 100 + floor(box.west / 5)"))
        .hint("rebalance", "square")
        .sortWithinPartitions("square", "box.west")
        .drop("square")
    )


def features_in_view(release: Release, viewport: Viewport) -> DataFrame:
    """Return the ``feed``, ``doc_id`` and ``name`` of the stored map features in a viewport."""
    layers = union_labelled(
        "feed", {f.name: release.read(f"{f.name}_map") for f in FEEDS}
    )
    visible = layers.filter(
        viewport.shows(col("box")) & exists("parts", viewport.shows)
    )
    return visible.select("feed", "doc_id", "name")


def map_viewport(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    viewports: Mapping[str, Viewport] = VIEWPORTS,
) -> DataFrame:
    """Write the three map layers and query them for each viewport.

    An airspace is included if the bounding box of any of its outer rings intersects the viewport.
    """
    with Store(spark, output).release() as draft:
        draft.replace_all(
            {
                f"{feed.name}_map": build_map_layer(spark, data_dir, feed)
                for feed in FEEDS
            }
        )
    features_by_viewport = {
        name: features_in_view(draft, viewport) for name, viewport in viewports.items()
    }
    return union_labelled("viewport", features_by_viewport)


def map_marker_thinning(
    spark: SparkSession, data_dir: str, spacing_km: float = 20.0
) -> DataFrame:
    """Select airport markers at least ``spacing_km`` apart, preferring international, then older ones.

    ``marker_id`` is the highest-priority marker covering the airport, which is its own if ``shown``.
    """
    if not spacing_km > 0:
        raise ValueError("the spacing must be positive")
    rank_cols = ("is_minor", "doc_id")
    airports = read_geolocated_documents(spark, data_dir, AIRPORTS).select(
        (~col("type").eqNullSafe(INTERNATIONAL_AIRPORT_TYPE)).alias("is_minor"),
        "doc_id",
        *POSITION_COLUMNS,
    )
    selected = thin_points(airports, rank_cols, spacing_km)
    markers = selected.select(struct(*rank_cols).alias("marker"), *POSITION_COLUMNS)
    return (
        distance_join(markers, airports, spacing_km)
        .groupBy("doc_id")
        .agg(F.min("marker")["doc_id"].alias("marker_id"))
        .select(
            "doc_id", (col("marker_id") == col("doc_id")).alias("shown"), "marker_id"
        )
    )


def simplify_shapes(shapes: DataFrame, tolerance: float) -> DataFrame:
    """Simplify every ring in ``polygons``, tagging retained vertices with their original ``vertex_no``."""

    def find_retained_indexes(batch: pa.Array) -> pa.Array:
        return douglas_peucker(batch, tolerance)

    def select_vertices(ring: Column, indexes: Column) -> Column:
        return transform(
            indexes, lambda index: ring[index].withField("vertex_no", index)
        )

    retained_indexes = arrow_udf(find_retained_indexes, "array<array<array<int>>>")(
        "polygons"
    )
    polygons = zip_with(
        "polygons",
        "kept",
        lambda rings, indexes: zip_with(rings, indexes, select_vertices),
    )
    return (
        shapes.withColumn("kept", retained_indexes)
        .withColumn("polygons", polygons)
        .drop("kept")
    )


def airspace_simplify(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance: float = 0.01,
) -> DataFrame:
    """Simplify airspace outlines to within ``tolerance`` degrees and write them as GeoJSON features.

    Returns the retained vertices with their original indexes.
    """
    shapes = sound_airspaces(spark, data_dir).select(
        "doc_id", "name", "type", "polygons"
    )
    simplified = cut_lineage(simplify_shapes(shapes, tolerance))
    features = simplified.select(feature(col("polygons"), "doc_id", "name", "type"))
    Store(spark, output).replace(
        "airspaces_simplified_geojson", features, format="text"
    )
    return (
        simplified.select("doc_id", posexplode("polygons").alias("polygon_no", "rings"))
        .select("doc_id", "polygon_no", posexplode("rings").alias("ring_no", "ring"))
        .select("doc_id", "polygon_no", "ring_no", inline("ring"))
        .selectExpr(
            "doc_id", "polygon_no", "ring_no", "vertex_no", "x AS lon", "y AS lat"
        )
    )


def airspace_dissolve(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tile_degrees: float = 2.0,
) -> DataFrame:
    """Write an overview layer that dissolves touching or overlapping airspaces by country and type.

    Each outline is stored as one piece per map tile, whose south-west corner is ``tile_x`` and
    ``tile_y`` times ``tile_degrees``; an isolated airspace is one piece with a null tile.
    ``outline_id`` is the minimum ``doc_id`` of the outline's ``airspaces``. ``geometry`` (a GeoJSON
    MultiPolygon) and ``area_km2`` describe the individual piece. Vertical limits are ignored.
    """
    deduplicated = (
        read_documents(spark, data_dir, AIRSPACES)
        .groupBy(struct("country", "type").alias("group"), "geometry")
        .agg(F.min("doc_id").alias("id"), count("*").alias("members"))
    )
    outlines = dissolve(
        with_polygons(deduplicated).drop("geometry"), tile_degrees
    ).select(
        "group.*",
        col("id").alias("outline_id"),
        col("members").alias("airspaces"),
        *(col(f"tile.{axis}").alias(f"tile_{axis}") for axis in "xy"),
        F.round(total(col("polygons"), polygon_area_km2), 4).alias("area_km2"),
        to_json(to_multipolygon(col("polygons"))).alias("geometry"),
    )
    return Store(spark, output).replace("airspace_outlines", outlines)
