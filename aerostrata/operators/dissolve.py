"""Dissolve overlapping or touching shapes into merged geometries, split by map tile."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from aerostrata.functions.binding import let
from aerostrata.functions.planar import box, box_around, covers, rings_to_edges
from aerostrata.kernels.union import clipped_polygons, union_of_polygons
from aerostrata.operators.balanced_join import repartition_evenly, with_group_aggregates
from aerostrata.operators.components import connected_components
from aerostrata.operators.grouped import union_all
from aerostrata.operators.ordered import with_running_aggregates
from aerostrata.operators.shape_joins import find_intersecting_shapes
from aerostrata.scratch import cut_lineage, checkpoint_with_metrics

# Maximum number of shapes merged in one union step.
FAN_IN = 16
# Stop merging shapes that share a grid point once their union reaches this many vertices.
STACK_VERTICES = 2048


def dissolve(shapes: DataFrame, tile_degrees: float) -> DataFrame:
    """Merge each connected component of intersecting shapes within each ``group``.

    Input and output both have ``group``, ``id``, ``members`` and ``polygons``. A merged geometry
    may span a continent, so it is never built in full. It is returned as one row per covered
    ``tile`` (``x``, ``y``), each with the component's minimum id and total member count. A single
    airspace that intersects no other is returned unchanged, with a null tile.
    """
    premerged = merge_by_grid_point(shapes)
    edges = find_intersecting_shapes(
        premerged.drop("members"), "id", on=["group"]
    ).toDF("src", "dst")
    roots = connected_components(edges).withColumnRenamed("node", "id")
    with_roots = premerged.join(roots, "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    component_stats = struct(F.min("id").alias("id"), F.sum("members").alias("members"))
    with_stats = with_group_aggregates(
        with_roots, ["root"], component_stats.alias("outline")
    )

    clipped = _clip_to_tiles(with_stats.filter("outline.members > 1"), tile_degrees)
    tile_key = struct("group", "outline", "tile")
    tile_unions = _union_shapes_by_key(
        clipped.select(
            to_json(tile_key).alias("key"),
            tile_key.alias("group"),
            *premerged.columns[1:],
        )
    )
    merged = tile_unions.select(
        "group.group", "group.outline.*", "polygons", "group.tile"
    )
    return union_all(
        [merged, with_stats.filter("outline.members = 1").select(premerged.columns)]
    )


def merge_by_grid_point(shapes: DataFrame) -> DataFrame:
    """Merge shapes that share an interior point on a coarse grid, without pairwise comparisons.

    This reduces dense areas to a few geometries before the spatial join. A union that reaches the
    vertex limit stays split across several rows, which are later joined like any other shapes.
    """
    grid_point = let(get("polygons", 0), _interior_grid_point)
    merge_key = let(
        grid_point,
        lambda point: struct("group", point, when(point.isNull(), col("id"))),
    )
    vertex_count = size(flatten(flatten("polygons")))
    return _union_shapes_by_key(
        shapes.withColumn("key", to_json(merge_key)), vertex_count >= STACK_VERTICES
    )


def _clip_to_tiles(shapes: DataFrame, tile_degrees: float) -> DataFrame:
    """Clip each polygon to every ``tile`` it overlaps, dropping results with no area."""

    def explode_tile_indexes(min_field: str, max_field: str) -> Column:
        first = floor(col(f"area.{min_field}") / tile_degrees)
        last = ceil(col(f"area.{max_field}") / tile_degrees) - 1
        return explode(sequence(first, greatest(first, last)))

    x, y = col("x"), col("y")
    tile_bbox = box(
        x * tile_degrees,
        y * tile_degrees,
        (x + 1) * tile_degrees,
        (y + 1) * tile_degrees,
    )
    clip_udf = arrow_udf(
        clipped_polygons, shapes.schema.toNullable()["polygons"].dataType
    )
    tiled = (
        shapes.withColumn("rings", explode("polygons"))
        .withColumn("area", box_around(flatten("rings")))
        .withColumn("x", explode_tile_indexes("west", "east"))
        .withColumn("y", explode_tile_indexes("south", "north"))
    )
    clipped = repartition_evenly(tiled, "id", "x", "y").withColumns(
        {"polygons": clip_udf(array("rings"), tile_bbox), "tile": struct("x", "y")}
    )
    return cut_lineage(clipped.select(*shapes.columns, "tile")).filter(
        size("polygons") > 0
    )


def _interior_grid_point(rings: Column) -> Column:
    """Snap a polygon's bounding box centre to a grid; return null if the point falls outside it.

    The grid spacing is about a quarter of the polygon's width.
    """

    def snap_centre_to_grid(bbox: Column) -> Column:
        width = least(bbox["east"] - bbox["west"], bbox["north"] - bbox["south"])
        step = F.pow(lit(2.0), floor(log2(width)) - 1)
        x = rint((bbox["west"] + bbox["east"]) / 2 / step) * step
        y = rint((bbox["south"] + bbox["north"]) / 2 / step) * step
        return struct(x.alias("x"), y.alias("y"))

    centre = let(box_around(rings[0]), snap_centre_to_grid)
    return let(
        centre,
        lambda point: when(
            covers(rings_to_edges(rings), point["x"], point["y"]), point
        ),
    )


def _spatial_sort_key(polygons: Column) -> Column:
    """Return a sort key that approximately preserves spatial locality."""
    vertex = polygons[0][0][0]
    cell_sizes = (4.0**power for power in range(3, -5, -1))
    return array(
        *(floor(vertex[axis] / cell_size) for cell_size in cell_sizes for axis in "xy")
    )


def _union_shapes_by_key(
    shapes: DataFrame, stop_condition: Column | None = None
) -> DataFrame:
    """Union shapes per ``key``, emitting partial unions that meet ``stop_condition`` separately.

    Large groups use a tree reduction (cascaded union). Neighbours are merged first, so internal
    boundaries are removed early and the final union only processes outlines.
    """
    union_udf = arrow_udf(
        union_of_polygons, shapes.schema.toNullable()["polygons"].dataType
    )
    with_counts = checkpoint_with_metrics(
        with_group_aggregates(shapes, ["key"], count("*").alias("parts")),
        largest=zeroifnull(F.max("parts")),
    )
    levels = [with_counts.rows]
    max_parts = with_counts.metrics["largest"]
    with_sort_key = with_counts.rows.filter("parts > 1").withColumn(
        "place", _spatial_sort_key(col("polygons"))
    )
    pending = with_running_aggregates(
        with_sort_key, ["key"], ["place", "id"], sums={"part_no": lit(1)}
    )
    while max_parts > 1:
        next_level_columns = {
            "parts": ceil(col("parts") / FAN_IN),
            "part_no": floor(col("part_no") / FAN_IN),
        }
        batches = (
            repartition_evenly(
                pending.withColumns(next_level_columns), "key", "part_no"
            )
            .groupBy("key", "part_no", "group", "parts")
            .agg(
                F.min("id").alias("id"),
                F.sum("members").alias("members"),
                flatten(sort_array(collect_list("polygons"))).alias("polygons"),
            )
        )
        merged = batches.withColumn("polygons", union_udf("polygons"))
        if stop_condition is not None:
            merged = merged.withColumn(
                "parts", when(stop_condition, 1).otherwise(col("parts"))
            )
        levels.append(cut_lineage(merged))
        pending = levels[-1].filter("parts > 1")
        max_parts = math.ceil(max_parts / FAN_IN)
    output_columns = ("group", "id", "members", "polygons")
    return union_all(
        level.filter("parts = 1").select(*output_columns) for level in levels
    )
