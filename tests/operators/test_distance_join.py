import math

import pytest
from pyspark.sql.functions import spark_partition_id

from aerostrata import limits
from aerostrata.operators.distance_join import distance_join
from tests.support import plain
from tests.support.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.support.points import create_points_df, make_points, random_positions

EDGE_CASES = [
    (90.0, 0.0),
    (90.0, 123.0),
    (-90.0, 5.0),
    (0.0, 180.0),
    (0.0, -180.0),
    (0.0, 0.0),
]
INVALID_POSITIONS = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 1.0),
    (91.0, 0.0),
    (0.0, -181.0),
]
POINTS = make_points(
    EDGE_CASES * 2
    + INVALID_POSITIONS
    + random_positions(60, 0, 0, 90)
    + random_positions(60, 10, 180, 0.1)
    + random_positions(40, 89.9, 0, 0.2)
)


def pairs(spark, radius_km: float, points=POINTS):
    left_df, right_df = (
        create_points_df(spark, points, id_col).coalesce(1) for id_col in "ab"
    )
    return distance_join(left_df, right_df, radius_km).select("a", "b", "distance_km")


@pytest.mark.parametrize("radius_km", [-1, 0, 0.001, 5, 500, 10_000, 20_016])
def test_distance_join_matches_brute_force(spark, any_size, radius_km):
    reference = plain.neighbours(POINTS, POINTS, radius_km)
    expected = [
        (a.doc_id, b.doc_id, km) for a, neighbours in reference for km, b in neighbours
    ]
    assert_rows_equal(pairs(spark, radius_km), expected)


def test_radius_is_exclusive(spark):
    points = make_points([(48.5, 2.1), (48.52, 2.13)])
    distance_km = max(km for _, _, km in collect_rows(pairs(spark, 9, points)))
    assert pairs(spark, distance_km, points).count() == 2
    assert pairs(spark, math.nextafter(distance_km, 9), points).count() == 4


def test_plan_uses_equi_join_without_python_udfs(spark, any_size):
    plan = get_physical_plan(pairs(spark, 30))
    assert not any(
        operator in plan for operator in ("CartesianProduct", "NestedLoop", "Python")
    )


def test_skewed_points_are_spread_across_partitions_in_broadcast_join(
    spark, monkeypatch
):
    monkeypatch.setattr(limits, "TILE_ROWS", 32)
    pairs_df = pairs(spark, 1, make_points([(1.0, 2.0)] * 200))
    partition_sizes = [
        size for _, size in collect_rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 200 * 200 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )


def test_rejects_nan_radius(spark):
    with pytest.raises(ValueError, match="radius"):
        pairs(spark, math.nan)
