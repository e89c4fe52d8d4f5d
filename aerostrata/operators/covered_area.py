"""Estimate the area of a union of shapes using scanlines of constant latitude."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    radians,
    sequence,
    struct,
    try_divide,
)

from aerostrata.functions.planar import rings_to_edges, polygon_area_km2, total
from aerostrata.functions.sphere import EARTH_RADIUS_KM
from aerostrata.kernels.shapes import scanline_intervals
from aerostrata.operators.balanced_join import with_group_aggregates
from aerostrata.session import shuffle_partitions

# Scanline spacing keeps the worst-case error within this fraction of the shapes' areas or this
# many square kilometres, whichever is larger. Errors from individual edges mostly cancel out.
MAX_RELATIVE_ERROR = 0.015
MAX_ABSOLUTE_ERROR_KM2 = 10.0
MAX_SPACING_KM = 5.0
# Merge intervals in longitude segments of this width so that no task gets an entire scanline.
SEGMENT_DEGREES = 2.0

_INTERVAL_SCHEMA = "group string, spacing double, line bigint, west double, east double"
_KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


def estimate_covered_area(shapes: DataFrame, group_col: str) -> DataFrame:
    """Estimate the union area, ``covered_km2``, for each value of the string column ``group_col``.

    Each scanline represents the latitude band around it. Cost scales with the number of shapes,
    not the number of overlaps. Groups too small to intersect a scanline are omitted.
    """
    rings = col("rings")
    width_km = total(rings_to_edges(rings), _east_west_km) / 2
    polygons = shapes.select(group_col, explode("polygons").alias("rings")).select(
        struct(group_col).alias("key"),
        array(rings).alias("polygons"),
        greatest(polygon_area_km2(rings), lit(0.0)).alias("area"),
        width_km.alias("width"),
    )
    # The error is at most half the band height for each east-west kilometre of boundary.
    spacing_limits = (
        try_divide(
            greatest(agg_fn("area") * MAX_RELATIVE_ERROR, lit(MAX_ABSOLUTE_ERROR_KM2)),
            agg_fn("width"),
        )
        for agg_fn in (F.sum, F.max)
    )
    # Round down to a power of two so floating-point error in the sums does not affect the spacing.
    spacing_km = F.pow(
        lit(2.0), floor(log2(least(*spacing_limits, lit(MAX_SPACING_KM))))
    )
    intervals = (
        with_group_aggregates(
            polygons, ["key"], (spacing_km / _KM_PER_DEGREE).alias("spacing")
        )
        .select(col("key")[group_col].alias("group"), "spacing", "polygons")
        .repartition(shuffle_partitions(shapes.sparkSession))
        .mapInArrow(scanline_intervals, _INTERVAL_SCHEMA)
    )

    first_segment, last_segment = (
        floor(col(bound) / SEGMENT_DEGREES) for bound in ("west", "east")
    )
    segment_start = col("stretch") * SEGMENT_DEGREES
    preceding_window = (
        Window.partitionBy("line", "stretch", "group")
        .orderBy("west")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = greatest(
        "west", segment_start, F.max("east").over(preceding_window)
    )
    added_degrees = greatest(
        least("east", segment_start + SEGMENT_DEGREES) - uncovered_start, lit(0.0)
    )
    band_weight = col("spacing") * cos(radians((col("line") + 0.5) * col("spacing")))
    return (
        intervals.withColumn("stretch", explode(sequence(first_segment, last_segment)))
        .select(
            col("group").alias(group_col),
            (added_degrees * band_weight * _KM_PER_DEGREE**2).alias("km2"),
        )
        .groupBy(group_col)
        .agg(F.sum("km2").alias("covered_km2"))
    )


def _east_west_km(edge: Column) -> Column:
    """Return an edge's east-west extent in kilometres, measured at its midpoint latitude."""
    longitude_scale = cos(radians((edge["y1"] + edge["y2"]) / 2))
    return F.abs(edge["x2"] - edge["x1"]) * longitude_scale * _KM_PER_DEGREE
