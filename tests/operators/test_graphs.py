import random
from itertools import pairwise

import numpy as np

from aerostrata import limits
from aerostrata.operators import point_clusters, routes, thinning
from aerostrata.operators.components import connected_components
from aerostrata.session import create_literal_df
from tests.support import plain
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.points import create_points_df, make_points, random_positions


def group_nodes_by_label(labelled_df) -> list[list]:
    by_label = plain.group_by_key(collect_rows(labelled_df), lambda row: row[1])
    return sorted(sorted(node for node, _ in rows) for rows in by_label.values())


def test_connected_components_of_long_chain_star_and_pair(spark, any_size):
    chain = random.Random(0).sample(range(400), 400)
    edges = [
        *pairwise(chain),
        *((1000, 1000 + i) for i in range(250)),
        (7000, 7001),
        (7001, 7000),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "src bigint, dst bigint")
    )
    nodes = {node for edge in edges for node in edge}
    assert group_nodes_by_label(components_df) == sorted(
        map(sorted, plain.components(nodes, edges))
    )


def assert_routes_match_reference(spark, points) -> None:
    """Assert that shortest routes from the first point match a Bellman-Ford reference."""
    lats, lons = np.array([point.at for point in points]).T
    distances_km = plain.haversine_distances(lats[:, None], lons[:, None], lats, lons)
    edge_weights = np.where(
        distances_km < 50, [np.ones_like(distances_km), distances_km], np.inf
    )
    min_costs = np.tile(np.where(np.arange(len(points)), np.inf, 0.0), (2, 1))
    while (
        (relaxed_costs := (min_costs[:, :, None] + edge_weights).min(axis=1))
        < min_costs
    ).any():
        min_costs = np.minimum(min_costs, relaxed_costs)

    nodes_df = create_points_df(spark, points, "node")
    source_df = nodes_df.filter("node = 0").selectExpr("*", "0 AS legs", "0D AS km")
    assert_rows_equal(
        routes.shortest_routes(source_df, nodes_df.filter("node > 0"), 50),
        [
            (node, int(hops), float(km))
            for node, (hops, km) in enumerate(min_costs.T)
            if hops < np.inf
        ],
    )


def test_routes_minimize_hops_and_distance_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(limits, "TILE_ROWS", 100)
    assert_routes_match_reference(
        spark,
        make_points(
            random_positions(250, 10, 180, 2.2) + random_positions(20, -40, 0, 1)
        ),
    )


def test_routes_avoid_enumerating_edges_in_dense_cluster_without_source(
    spark, monkeypatch
):
    monkeypatch.setattr(limits, "TILE_ROWS", 100)
    original_improvements = routes._improvements
    candidate_counts = []

    def improvements_spy(candidates_df, *args):
        candidate_counts[-1] += candidates_df.count()
        return original_improvements(candidates_df, *args)

    monkeypatch.setattr(routes, "_improvements", improvements_spy)
    for size in (200, 800):
        candidate_counts.append(0)
        clustered_positions = random_positions(size, 0, 0.3, 0.05) + random_positions(
            size, 30, 0, 0.05
        )
        assert_routes_match_reference(
            spark, make_points([(0.0, 0.0), (0.0, 0.65), *clustered_positions])
        )
    assert (
        candidate_counts[1] < 6 * candidate_counts[0] and candidate_counts[1] < 10 * 800
    )


def test_clustering_finds_edges_missed_by_representative_points(spark, monkeypatch):
    monkeypatch.setattr(point_clusters, "SCOUTS", 1)
    centres = random_positions(50, 10, 180, 0.025)
    points = make_points(
        pos
        for i, centre in enumerate(centres)
        for pos in random_positions(8, *centre, 0.001, seed=i)
    )
    reference = plain.neighbours(points, points, 0.5)
    edges = [(a.doc_id, b.doc_id) for a, neighbours in reference for _, b in neighbours]
    clusters_df = point_clusters.single_linkage_clusters(
        create_points_df(spark, points, "id"), "id", 0.5
    )
    assert group_nodes_by_label(clusters_df) == sorted(
        map(sorted, plain.components(range(len(points)), edges))
    )


def test_thins_point_chain_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(thinning, "POINTS_PER_PASS", 40)
    # Only adjacent points are within the minimum spacing, so retaining a point depends on all earlier ones.
    points = make_points((5.0, 0.06 * i) for i in range(90))
    thinned_df = thinning.thin_points(create_points_df(spark, points, "id"), ["id"], 10)
    assert_rows_equal(thinned_df.select("id"), [(i,) for i in range(0, 90, 2)])
