import math
from bisect import bisect_left, bisect_right
from itertools import product
from statistics import median

from aerostrata.plans import obstacles
from tests.support import plain
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain import group_by_key, neighbours


def test_detects_duplicate_obstacles(spark, tables):
    typed_obstacles = [o for o in tables.located("obstacles") if o.type is not None]
    expected = []
    for type_group in group_by_key(typed_obstacles, lambda o: o.type.upper()).values():
        for o, matches in neighbours(type_group, type_group, 0.05):
            lower_id_matches = [
                (other.doc_id, km * 1000)
                for km, other in matches
                if other.doc_id < o.doc_id
            ]
            if lower_id_matches:
                expected.append(
                    (o.doc_id, *min(lower_id_matches), len(lower_id_matches))
                )
    assert_rows_equal(obstacles.duplicate_obstacles(spark, tables.folder), expected)


def test_clusters_are_connected_components(spark, tables, any_size):
    geolocated = tables.located("obstacles")
    edges = (
        (src.doc_id, dst.doc_id)
        for src, matches in neighbours(geolocated, geolocated, 0.5)
        for _, dst in matches
    )
    clusters = map(sorted, plain.components([o.doc_id for o in geolocated], edges))
    assert_rows_equal(
        obstacles.obstacle_clusters(spark, tables.folder),
        [
            (doc_id, cluster[0], len(cluster))
            for cluster in clusters
            for doc_id in cluster
        ],
    )


def test_elevation_outliers(spark, tables):
    with_elevation = [
        o for o in tables.located("obstacles") if o.elevation_m is not None
    ]
    expected = []
    for o, matches in neighbours(with_elevation, with_elevation, 2):
        neighbour_elevations = [
            other.elevation_m for _, other in matches if other is not o
        ]
        if (
            len(neighbour_elevations) >= 3
            and round(abs(o.elevation_m - median(neighbour_elevations)), 5) > 100
        ):
            expected.append(
                (
                    o.doc_id,
                    o.elevation_m,
                    median(neighbour_elevations),
                    len(neighbour_elevations),
                )
            )
    assert_rows_equal(
        obstacles.obstacle_elevation_outliers(spark, tables.folder), expected
    )


def test_height_quantiles(spark, tables):
    with_height = [o for o in tables.documents("obstacles") if (o.height_m or 0) > 0]
    obstacles_by_type = group_by_key(with_height, lambda o: o.type and o.type.upper())
    actual = collect_rows(obstacles.obstacle_height_quantiles(spark, tables.folder))
    assert_rows_equal(
        [row[:2] for row in actual],
        [
            (obstacle_type, len(group))
            for obstacle_type, group in obstacles_by_type.items()
        ],
    )
    for obstacle_type, count, *quantiles in actual:
        heights = sorted(o.height_m for o in obstacles_by_type[obstacle_type])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(heights, value) + 1, bisect_right(heights, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_grid_ceiling(spark, tables):
    obstacles_by_cell = group_by_key(
        (o for o in tables.located("obstacles") if o.top_m is not None),
        lambda o: (
            math.floor(2 * (o.at[1] + 180)) % 720,
            min(math.floor(2 * (o.at[0] + 90)), 359),
        ),
    )
    highest_by_cell = {
        cell: max((plain.round_half_up(o.top_m, 4), -o.doc_id) for o in group)
        for cell, group in obstacles_by_cell.items()
    }
    expected = []
    for (x, y), (top_m, negated_id) in highest_by_cell.items():
        neighbourhood = (
            ((x + dx) % 720, y + dy) for dx, dy in product((-1, 0, 1), repeat=2)
        )
        neighbourhood_top_m = max(
            highest_by_cell[cell][0]
            for cell in neighbourhood
            if cell in highest_by_cell
        )
        expected.append(
            (
                x,
                y,
                len(obstacles_by_cell[x, y]),
                top_m,
                -negated_id,
                neighbourhood_top_m,
            )
        )
    assert_rows_equal(obstacles.obstacle_grid_ceiling(spark, tables.folder), expected)
