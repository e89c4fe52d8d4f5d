import random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aerostrata import limits
from aerostrata.operators.cell_tree import BLOCK, CellTree
from aerostrata.operators.neighbour_medians import find_median_outliers
from aerostrata.plans.airports import obstacle_distance_rings
from aerostrata.plans.obstacles import obstacle_elevation_outliers
from tests.support import plain
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.made_up import write_tables
from tests.support.points import create_points_df, make_points, random_positions

# A dense cluster on the antimeridian, with a third of all points at one position, plus some distant points.
CLUSTERED_POINTS = make_points(
    random_positions(200, 10, 180, 0.05)
    + [(10.0, 179.99)] * 110
    + random_positions(20, 0, 0, 80)
)


def test_count_within_matches_brute_force(spark, any_size):
    tree = CellTree(create_points_df(spark, CLUSTERED_POINTS, "point"), 4)
    assert_rows_equal(
        tree.count_within(create_points_df(spark, CLUSTERED_POINTS, "probe"), "probe"),
        [
            (point.doc_id, len(neighbours))
            for point, neighbours in plain.neighbours(
                CLUSTERED_POINTS, CLUSTERED_POINTS, 4
            )
        ],
    )


def test_counts_dense_cluster_without_enumerating_pairs(spark, monkeypatch):
    monkeypatch.setattr(limits, "RADIUS_LEAF_SITES", 16)
    dense_points = make_points(random_positions(1000, 45, 7, 0.01))
    tree = CellTree(create_points_df(spark, dense_points, "point"), 5)
    blocks_df = tree.blocks_within(tree.points, tree.members().groupBy(*BLOCK).count())
    [(num_rows, num_pairs)] = collect_rows(blocks_df.agg(F.count("*"), F.sum("count")))
    assert num_pairs == 1000 * 1000 and num_rows <= 8 * 1000


@pytest.mark.parametrize("count, min_km", [(1, 0.0), (3, 100.0)])
def test_nearest_matches_brute_force(spark, any_size, count, min_km):
    points = make_points(random_positions(150, 20, 175, 15) + [(20.0, 170.0)] * 70)
    probes = (
        points
        + make_points([(0.0, 0.0)] * 220 + random_positions(40, 0, 0, 90, seed=1))[220:]
    )
    tree = CellTree(create_points_df(spark, points, "point"))
    nearest_df = tree.nearest(
        create_points_df(spark, probes, "probe"), "probe", "point", count, min_km
    )
    assert tree.depth > 0
    assert_rows_equal(
        nearest_df.select("probe", "place", "point", "distance_km"),
        [
            (probe.doc_id, rank, point.doc_id, km)
            for probe, neighbours in plain.nearest(probes, points, count, min_km)
            for rank, (km, point) in enumerate(neighbours, start=1)
        ],
    )


def test_empty_tree_returns_no_rows(spark):
    probes_df = create_points_df(spark, CLUSTERED_POINTS, "probe")
    tree = CellTree(
        probes_df.withColumnRenamed("probe", "point").filter("latitude > 90")
    )
    assert tree.nearest(probes_df, "probe", "point").isEmpty()
    assert tree.count_within(probes_df, "probe").isEmpty()


def test_medians_are_exact_for_ties_and_extreme_values(spark):
    rng = random.Random(0)
    values = [
        rng.choice([rng.uniform(-300, 300), 50.0, 1e12, -1e300])
        for _ in CLUSTERED_POINTS
    ]
    expected = []
    for point, neighbours in plain.neighbours(CLUSTERED_POINTS, CLUSTERED_POINTS, 1.2):
        neighbour_values = [
            values[other.doc_id] for _, other in neighbours if other is not point
        ]
        if (
            neighbour_values
            and abs(values[point.doc_id] - median(neighbour_values)) >= 20
        ):
            expected.append(
                (point.doc_id, median(neighbour_values), len(neighbour_values))
            )
    points_df = create_points_df(spark, CLUSTERED_POINTS, "id").withColumn(
        "value", lit(values)[col("id")]
    )
    outliers_df = find_median_outliers(points_df, "value", 1.2, 20)
    assert_rows_equal(outliers_df.select("id", "median", "neighbours"), expected)


@pytest.fixture
def joined_rows(monkeypatch) -> list[int]:
    """Record the number of rows joined by each call to `CellTree.blocks_within`."""
    original_blocks_within = CellTree.blocks_within
    row_counts = []

    def blocks_within_spy(*args, **kwargs):
        blocks_df = original_blocks_within(*args, **kwargs)
        row_counts.append(blocks_df.count())
        return blocks_df

    monkeypatch.setattr(CellTree, "blocks_within", blocks_within_spy)
    return row_counts


def write_city(
    data_dir, num_obstacles: int, spread: float
) -> tuple[np.ndarray, np.ndarray]:
    """Write obstacles, reusing every tenth as an airport; return their distance matrix and elevations."""
    positions = random_positions(num_obstacles, 0, 30, spread)
    rng = random.Random(0)
    elevations = [round(rng.uniform(0, 400), 2) for _ in positions]
    rows = [
        dict.fromkeys(("lat", "latitude"), str(lat))
        | dict.fromkeys(("lon", "longitude"), str(lon))
        | {"doc_id": doc_id, "elevation": f'{{"value":{elevation},"unit":0}}'}
        for doc_id, ((lat, lon), elevation) in enumerate(zip(positions, elevations))
    ]
    write_tables(data_dir, obstacle_docs=rows, airport_docs=rows[::10])
    lats, lons = np.array(positions).T
    return plain.haversine_distances(
        lats[:, None], lons[:, None], lats, lons
    ), np.array(elevations)


def test_distance_rings_scale_subquadratically_in_dense_cluster(
    spark, tmp_path, joined_rows
):
    for size in (1000, 4000):
        distances_km, _ = write_city(tmp_path / str(size), size, 0.01)
        assert_rows_equal(
            obstacle_distance_rings(spark, str(tmp_path / str(size))).drop(
                "max_height_m"
            ),
            [
                (doc_id, ring, int(count), int((distances_km[doc_id] < ring + 1).sum()))
                for doc_id in range(0, size, 10)
                for ring, count in enumerate(
                    np.bincount(distances_km[doc_id].astype(int))
                )
                if count
            ],
        )
    assert joined_rows[1] < 10 * joined_rows[0] and joined_rows[1] < 400 * 4000 / 4


def test_medians_scale_subquadratically_in_dense_cluster(spark, tmp_path, joined_rows):
    totals = []
    for size in (750, 3000):
        distances_km, elevations = write_city(tmp_path / str(size), size, 0.007)
        np.fill_diagonal(distances_km, np.inf)
        medians = [
            float(np.median(elevations[neighbour_mask]))
            for neighbour_mask in distances_km < 2
        ]
        assert_rows_equal(
            obstacle_elevation_outliers(spark, str(tmp_path / str(size))),
            [
                (
                    doc_id,
                    float(elevation),
                    local_median,
                    int((distances_km[doc_id] < 2).sum()),
                )
                for doc_id, (elevation, local_median) in enumerate(
                    zip(elevations, medians)
                )
                if round(abs(elevation - local_median), 5) > 100
            ],
        )
        totals.append(sum(joined_rows) - sum(totals))
    assert totals[1] < 11 * totals[0]
