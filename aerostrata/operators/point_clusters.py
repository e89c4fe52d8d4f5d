"""Single-linkage clustering of points with a distance threshold."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    least,
    struct,
)

from aerostrata.functions.sphere import POSITION_COLUMNS, km_to_chord, haversine_km
from aerostrata.operators.balanced_join import balanced_join
from aerostrata.operators.components import connected_components
from aerostrata.operators.cubes import (
    CENTRE_COLUMNS,
    EPSILON,
    VECTOR_COLUMNS,
    bounding_ball,
    chord_distance,
    containing_cube,
    with_vector,
)
from aerostrata.operators.distance_join import distance_join
from aerostrata.operators.grouped import top_n_per_key
from aerostrata.scratch import Measured, cut_lineage, checkpoint_with_metrics

# Number of representative points per cube that are compared with all nearby points.
SCOUTS = 8


def single_linkage_clusters(
    points: DataFrame, id_column: str, link_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Return the ID and ``cluster`` label of each point with a valid position.

    Points are linked if they are strictly less than ``link_km`` apart and match on the ``on``
    columns, which must not be null.

    To avoid enumerating all pairs in dense areas, points are grouped into cubes small enough to be
    fully connected, and cubes are linked through a few representative points each. This can only
    miss links between two dense cubes, so those still in different clusters get an exact check.
    """
    if not link_km > 0:
        raise ValueError("the link distance must be positive")
    cube_key = concat_ws(
        " ", *containing_cube(0.99 * km_to_chord(link_km) / math.sqrt(3)).values(), *on
    )
    valid_points = cut_lineage(
        with_vector(points).withColumns({"cube": cube_key, "cluster": cube_key})
    )
    top_per_cube = top_n_per_key(valid_points, ["cube"], [id_column], SCOUTS)
    representatives = checkpoint_with_metrics(
        top_per_cube.select("cube", "place", *POSITION_COLUMNS, *on),
        full_cubes=count_if(col("place") == SCOUTS),
    )
    sources = representatives.rows.selectExpr("cube AS src", *POSITION_COLUMNS, *on)
    links = (
        distance_join(
            sources,
            valid_points.selectExpr("cube AS dst", *POSITION_COLUMNS, *on),
            link_km,
            on=on,
        )
        .filter("src != dst")
        .groupBy(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .agg(F.min("latitude").alias("latitude"))
    )
    labelled = _relabel_clusters(
        valid_points, connected_components(links, ["latitude"])
    )

    if representatives.metrics["full_cubes"] > 1:
        labelled = cut_lineage(labelled)
        dense_cubes = representatives.rows.filter(col("place") == SCOUTS).select("cube")
        dense_points = balanced_join(labelled, dense_cubes, ["cube"])
        candidate_pairs = checkpoint_with_metrics(
            _find_candidate_cube_pairs(dense_points, link_km, on)
        )
        if candidate_pairs.count:
            labelled = _relabel_clusters(
                labelled,
                connected_components(
                    _find_cluster_links(candidate_pairs, dense_points, link_km)
                ),
            )
    return labelled.select(id_column, "cluster")


def _relabel_clusters(points: DataFrame, roots: DataFrame) -> DataFrame:
    joined = balanced_join(
        points, roots.withColumnRenamed("node", "cluster"), ["cluster"], "left"
    )
    return joined.withColumn("cluster", coalesce("root", "cluster")).drop("root")


def _find_candidate_cube_pairs(
    points: DataFrame, link_km: float, on: Sequence[str]
) -> DataFrame:
    """Pair each dense ``cube`` with nearby dense cubes (``facing``) in other clusters.

    Each row includes the bounding ball of the ``facing`` cube.
    """
    dense_cubes = cut_lineage(
        points.groupBy("cube", "cluster", *on)
        .agg(
            count("*").alias("size"),
            F.min(struct(*POSITION_COLUMNS)).alias("at"),
            *bounding_ball()
        )
        .filter(col("size") > SCOUTS)
        .select("*", "at.*")
        .drop("size", "at")
    )
    other_cubes = dense_cubes.withColumnsRenamed(
        {"cube": "facing", "cluster": "facing_cluster"}
    )
    # Points in one cube are under link_km apart, so points in linked cubes are under 3 * link_km.
    nearby_pairs = distance_join(
        dense_cubes.select("cube", "cluster", *POSITION_COLUMNS, *on),
        other_cubes,
        3 * link_km,
        on=on,
    )
    return nearby_pairs.filter("cluster != facing_cluster").drop(
        "cluster", "distance_km", *POSITION_COLUMNS, *on
    )


def _find_cluster_links(
    candidate_pairs: Measured, points: DataFrame, link_km: float
) -> DataFrame:
    """Return cluster links for the candidate cube pairs with points under ``link_km`` apart."""
    # Only points in range of the other cube's bounding ball can form a link.
    positions = points.select(
        "cube", "cluster", *POSITION_COLUMNS, *VECTOR_COLUMNS
    ).distinct()
    boundary_points = checkpoint_with_metrics(
        balanced_join(positions, candidate_pairs, ["cube"])
        .filter(
            chord_distance(VECTOR_COLUMNS, CENTRE_COLUMNS) - col("_radius")
            <= km_to_chord(link_km) + EPSILON
        )
        .select("cube", "facing", "cluster", "facing_cluster", *POSITION_COLUMNS)
    )
    other_points = boundary_points.derive(
        lambda df: df.filter("cube < facing").selectExpr(
            "facing AS cube", "cube AS facing", "latitude AS lat", "longitude AS lon"
        )
    )
    return (
        balanced_join(boundary_points, other_points, ["cube", "facing"])
        .filter(haversine_km(*POSITION_COLUMNS, "lat", "lon") < link_km)
        .selectExpr("cluster AS src", "facing_cluster AS dst")
        .distinct()
    )
