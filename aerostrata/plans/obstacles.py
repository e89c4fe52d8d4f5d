"""Obstacle analytics: duplicate detection, clustering, outlier detection and height statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    min_by,
    percentile_approx,
    pmod,
    struct,
    upper,
    when,
)

from aerostrata.feeds import OBSTACLES
from aerostrata.functions.sphere import POSITION_COLUMNS, haversine_km
from aerostrata.layers.documents import read_geolocated_documents, read_point_documents
from aerostrata.operators.balanced_join import balanced_join, with_group_aggregates
from aerostrata.operators.cell_tree import BLOCK, CellTree
from aerostrata.operators.grouped import union_all
from aerostrata.operators.neighbour_medians import find_median_outliers
from aerostrata.operators.ordered import with_running_aggregates
from aerostrata.operators.point_clusters import single_linkage_clusters
from aerostrata.scratch import cut_lineage


def duplicate_obstacles(
    spark: SparkSession, data_dir: str, radius_m: float = 50.0
) -> DataFrame:
    """Find obstacles within ``radius_m`` of an earlier document of the same type, ignoring case.

    Returns the lowest directly matching ``doc_id``, its distance, and the count of earlier matches.
    """
    obstacles = read_geolocated_documents(spark, data_dir, OBSTACLES).filter(
        isnotnull("type")
    )
    obstacles = obstacles.select(
        "doc_id", upper("type").alias("kind"), *POSITION_COLUMNS
    )
    tree = CellTree(obstacles, radius_m / 1000, by="kind")
    members = tree.members()
    block_stats = members.groupBy(*BLOCK).agg(
        F.min("doc_id").alias("first_id"),
        *(min_by(axis, "doc_id").alias(f"first_{axis}") for axis in POSITION_COLUMNS),
        F.max("doc_id").alias("last_id"),
        count("*").alias("size"),
    )
    distance = (
        haversine_km(*POSITION_COLUMNS, "first_latitude", "first_longitude") * 1000
    )
    matched = cut_lineage(
        tree.blocks_within(tree.points, block_stats)
        .filter(col("first_id") < col("doc_id"))
        .select(
            "doc_id",
            *BLOCK,
            "first_id",
            "last_id",
            "size",
            distance.alias("distance_m"),
        )
    )

    # If a block has both earlier and later documents, use a running count of the earlier ones.
    is_partial = col("doc_id") <= col("last_id")
    partial_matches = (
        matched.filter(is_partial)
        .drop("last_id", "size")
        .withColumn("is_member", lit(False))
    )
    block_members = balanced_join(
        members, partial_matches.select(*BLOCK).distinct(), BLOCK
    )
    ranked = with_running_aggregates(
        union_all(
            [
                partial_matches,
                block_members.select(*BLOCK, "doc_id", lit(True).alias("is_member")),
            ]
        ),
        BLOCK,
        ["doc_id", "is_member"],
        sums={"size": col("is_member").cast("int")},
    )
    return (
        union_all([matched.filter(~is_partial), ranked.filter(~col("is_member"))])
        .groupBy("doc_id")
        .agg(
            F.min("first_id").alias("duplicate_of"),
            min_by("distance_m", "first_id").alias("distance_m"),
            F.sum("size").alias("earlier_matches"),
        )
    )


def obstacle_clusters(
    spark: SparkSession, data_dir: str, link_km: float = 0.5
) -> DataFrame:
    """Group obstacles into wind farms, power lines, etc. using single-linkage clustering.

    The cluster ID is the lowest ``doc_id`` in the cluster. An obstacle with no neighbour closer
    than ``link_km`` forms a singleton cluster.
    """
    obstacles = read_geolocated_documents(spark, data_dir, OBSTACLES).select(
        "doc_id", *POSITION_COLUMNS
    )
    return with_group_aggregates(
        single_linkage_clusters(obstacles, "doc_id", link_km),
        ["cluster"],
        F.min("doc_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
    ).select("doc_id", "cluster_id", "cluster_size")


def obstacle_elevation_outliers(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 2.0,
    limit_m: float = 100.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Find obstacles whose elevation is more than ``limit_m`` from their neighbours' exact median.

    Terrain rarely varies that much locally, so most outliers are values in feet entered as metres.
    """
    obstacles = read_geolocated_documents(spark, data_dir, OBSTACLES, "elevation")
    points = obstacles.select("doc_id", "elevation_m", *POSITION_COLUMNS)
    is_outlier = F.round(F.abs(col("elevation_m") - col("median")), 5) > limit_m
    return (
        find_median_outliers(points, "elevation_m", radius_km, limit_m)
        .filter(is_outlier & (col("neighbours") >= min_neighbours))
        .select("doc_id", "elevation_m", col("median").alias("median_m"), "neighbours")
    )


def obstacle_height_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 of positive heights per obstacle type, ignoring case.

    Uses mergeable quantile sketches: each result is an observed height with at most 0.1% rank error.
    """
    probabilities = {"p50_m": 0.5, "p90_m": 0.9, "p99_m": 0.99}
    quantiles = percentile_approx("height_m", list(probabilities.values()), 1000)
    return (
        read_point_documents(spark, data_dir, OBSTACLES, "height")
        .filter(col("height_m") > 0)
        .groupBy(upper("type").alias("obstacle_type"))
        .agg(
            count("*").alias("obstacles"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def obstacle_grid_ceiling(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 2
) -> DataFrame:
    """Compute the highest obstacle top in each grid cell and in its 3x3 neighbourhood.

    ``around_top_m`` is the elevation that a flight over the cell must clear. Grid columns wrap at
    the antimeridian, and empty cells are omitted.
    """
    num_columns = 360 * cells_per_degree
    num_rows = 180 * cells_per_degree
    x = floor((col("longitude") + 180) * cells_per_degree) % num_columns
    y = least(floor((col("latitude") + 90) * cells_per_degree), lit(num_rows - 1))
    cells = (
        read_geolocated_documents(spark, data_dir, OBSTACLES, "elevation", "height")
        .withColumn("top_m", F.round(col("elevation_m") + col("height_m"), 4))
        .filter(isnotnull("top_m"))
        .groupBy(x.cast("int").alias("x"), y.cast("int").alias("y"))
        .agg(
            count("*").alias("obstacles"),
            F.max("top_m").alias("top_m"),
            min_by("doc_id", struct(-col("top_m"), "doc_id")).alias("obstacle_id"),
        )
    )
    # Explode each cell over its 3x3 neighbourhood; the zero-offset row supplies its own columns.
    offsets = explode(lit([-1, 0, 1]))
    is_centre = expr("east = 0 AND north = 0")
    centre_aggs = (
        F.max(when(is_centre, col(c))).alias(c)
        for c in ("obstacles", "top_m", "obstacle_id")
    )
    return (
        cells.withColumn("east", offsets)
        .withColumn("north", offsets)
        .groupBy(
            pmod(col("x") + col("east"), lit(num_columns)).alias("cell_x"),
            (col("y") + col("north")).alias("cell_y"),
        )
        .agg(*centre_aggs, F.max("top_m").alias("around_top_m"))
        .filter(isnotnull("obstacles"))
    )
