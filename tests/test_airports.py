import math

import numpy as np
import pytest
from pytest import approx

from aerostrata.operators import pair_counts
from aerostrata.plans import airports
from tests.support import plain
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain import group_by_key, neighbours


def obstacles_around(tables, radius_km):
    return neighbours(
        tables.located("airports"), tables.located("obstacles"), radius_km
    )


def test_neighbours(spark, tables):
    valid_airports = tables.located("airports")
    assert_rows_equal(
        airports.airport_neighbours(spark, tables.folder),
        [
            (a.doc_id, b.doc_id, km)
            for a, nearby in neighbours(valid_airports, valid_airports, 50)
            for km, b in nearby
            if a.doc_id < b.doc_id
        ],
    )


def test_alternates(spark, tables):
    valid_airports = tables.located("airports")
    assert_rows_equal(
        airports.airport_alternates(spark, tables.folder),
        [
            (a.doc_id, rank, b.doc_id, km)
            for a, nearby in plain.nearest(
                valid_airports, valid_airports, count=3, min_km=1
            )
            for rank, (km, b) in enumerate(nearby, start=1)
        ],
    )


def test_nearest_airport(spark, tables):
    obstacles = tables.documents("obstacles")
    matches = plain.nearest(obstacles, tables.located("airports"))
    nearest_by_obstacle = {
        o.doc_id: (a.doc_id, km) for o, nearby in matches for km, a in nearby
    }
    assert_rows_equal(
        airports.obstacle_nearest_airport(spark, tables.folder),
        [
            (o.doc_id, *nearest_by_obstacle.get(o.doc_id, (None, None)))
            for o in obstacles
        ],
    )


def test_hub_routes(spark, tables):
    valid_airports = tables.located("airports")
    adjacency = {
        a.doc_id: nearby for a, nearby in neighbours(valid_airports, valid_airports, 50)
    }
    min_costs = {a.doc_id: (0, 0.0) for a in valid_airports if a.type == "3"}
    frontier = set(min_costs)
    while frontier:
        sources, frontier = frontier, set()
        for source in sources:
            for km, target in adjacency[source]:
                old_cost = min_costs.get(target.doc_id, (math.inf, math.inf))
                new_cost = (
                    min(old_cost[0], min_costs[source][0] + 1),
                    min(old_cost[1], min_costs[source][1] + km),
                )
                if new_cost != old_cost:
                    min_costs[target.doc_id] = new_cost
                    frontier.add(target.doc_id)
    assert_rows_equal(
        airports.airport_hub_routes(spark, tables.folder),
        [(doc_id, *min_costs.get(doc_id, (None, None))) for doc_id in adjacency],
    )


def test_tallest_obstacles(spark, tables):
    expected = []
    for airport, nearby in obstacles_around(tables, 5):
        ranked = sorted(
            (-o.height_m, o.doc_id, km) for km, o in nearby if o.height_m is not None
        )
        expected += [
            (airport.doc_id, rank, doc_id, -negated_height, km)
            for rank, (negated_height, doc_id, km) in enumerate(ranked[:3], start=1)
        ]
    assert_rows_equal(
        airports.tallest_obstacles_per_airport(spark, tables.folder), expected
    )


def test_distance_rings(spark, tables):
    expected = []
    for airport, nearby in obstacles_around(tables, 15):
        cumulative_count = 0
        for ring, group in sorted(
            group_by_key(nearby, lambda pair: int(pair[0])).items()
        ):
            cumulative_count += len(group)
            max_height = max(
                (o.height_m for _, o in group if o.height_m is not None), default=None
            )
            expected.append(
                (airport.doc_id, ring, len(group), cumulative_count, max_height)
            )
    assert_rows_equal(airports.obstacle_distance_rings(spark, tables.folder), expected)


def test_slope_breaches(spark, tables):
    pairs = [
        (a.doc_id, o.doc_id, km, o.top_m, o.top_m - (a.elevation_m + 20 * km))
        for a, nearby in obstacles_around(tables, 5)
        for km, o in nearby
        if None not in (a.elevation_m, o.top_m)
    ]
    assert_rows_equal(
        airports.obstacle_slope_breaches(spark, tables.folder),
        [p for p in pairs if p[-1] > 0.001],
    )


def test_pair_estimate(spark, tables):
    radii = [5, 30, 100, 500, 10_000]
    valid_airports = tables.located("airports")
    lats, lons = np.array([o.at for o in tables.located("obstacles")]).reshape(-1, 2).T
    counts = np.zeros(len(radii), int)
    for airport in valid_airports:
        counts += (
            plain.haversine_distances(*airport.at, lats, lons)[:, None] < radii
        ).sum(axis=0)
    assert collect_rows(airports.proximity_pair_estimate(spark, tables.folder)) == [
        (radius, len(valid_airports), len(lats), approx(count, rel=0.15, abs=50))
        for radius, count in zip(radii, counts)
    ]


def test_pair_estimate_raises_when_not_converged(spark, odd, monkeypatch):
    monkeypatch.setattr(pair_counts, "_MOST_LEVELS", 2)
    with pytest.raises(RuntimeError, match="to be estimated"):
        airports.proximity_pair_estimate(spark, odd.folder, radii_km=(5,))
