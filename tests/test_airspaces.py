import numpy as np
from pytest import approx

from aerostrata.plans import airspaces
from tests.support import plain, planar
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain import group_by_key


def points_inside(points, shapes):
    positions = np.array([point.at[::-1] for point in points])
    for shape in shapes:
        for i in np.flatnonzero(planar.covers_points(positions, shape.polygons)):
            yield points[i], shape


def test_geometry_validation(spark, tables):
    expected = []
    for airspace in tables.documents("airspaces"):
        status, polygons = plain.shape(airspace.fields["geometry"])
        rings = [ring for polygon in polygons or () for ring in polygon]
        if status is None:
            is_self_intersecting = any(
                planar.edges_cross([[ring]], [[ring]]) for ring in rings
            )
            status = "self_crossing" if is_self_intersecting else "ok"
        expected.append((airspace.doc_id, status, polygons and sum(map(len, rings))))
    assert_rows_equal(
        airspaces.airspace_geometry_validation(spark, tables.folder), expected
    )


def test_shape_metrics(spark, tables):
    def compute_ring_area(ring):
        lons = np.radians(ring[:, 0])
        sin_lats = np.sin(np.radians(ring[:, 1]))
        return 6371**2 / 2 * abs((np.diff(lons) * (sin_lats[:-1] + sin_lats[1:])).sum())

    expected = []
    for airspace in tables.sound_airspaces():
        polygons = airspace.polygons
        (a, b), (bbox_min, bbox_max) = planar.edges(polygons), planar.bounds(polygons)
        perimeter = plain.haversine_distances(a[:, 1], a[:, 0], b[:, 1], b[:, 0]).sum()
        area = sum(
            compute_ring_area(exterior) - sum(map(compute_ring_area, holes))
            for exterior, *holes in polygons
        )
        centre = polygons[0][0][:-1].mean(axis=0)
        metrics = (
            bbox_min[0],
            bbox_max[0],
            bbox_min[1],
            bbox_max[1],
            perimeter,
            round(area, 4),
            *centre,
        )
        expected.append((airspace.doc_id, *map(float, metrics)))
    assert_rows_equal(airspaces.airspace_shape_metrics(spark, tables.folder), expected)


def test_airports_inside_airspaces(spark, tables):
    matches = points_inside(tables.located("airports"), tables.sound_airspaces())
    expected = []
    for doc_id, pairs in group_by_key(matches, lambda pair: pair[0].doc_id).items():
        layers = sorted(
            (s for _, s in pairs),
            key=lambda s: (s.lower_m is None, s.lower_m, s.doc_id),
        )
        expected += [
            (doc_id, s.doc_id, s.lower_m, s.upper_m, rank)
            for rank, s in enumerate(layers, 1)
        ]
    assert_rows_equal(
        airspaces.airports_inside_airspaces(spark, tables.folder), expected
    )


def test_edge_distance(spark, tables):
    actual = collect_rows(
        airspaces.airport_airspace_edge_distance(spark, tables.folder)
    )
    distance_by_pair = {
        (airport_id, airspace_id): km for airport_id, airspace_id, km in actual
    }
    assert len(distance_by_pair) == len(actual)

    airports_by_position = group_by_key(
        tables.located("airports"), lambda airport: airport.at
    )
    lats, lons = np.array(list(airports_by_position)).reshape(-1, 2).T
    for airspace in tables.sound_airspaces():
        bbox_min, bbox_max = planar.bounds(airspace.polygons)
        search_radius_km = 31 + 112 * np.linalg.norm(bbox_max - bbox_min)
        is_inside = planar.covers_points(
            np.column_stack([lons, lats]), airspace.polygons
        )
        for i in np.flatnonzero(
            plain.haversine_distances(bbox_min[1], bbox_min[0], lats, lons)
            < search_radius_km
        ):
            position = lats[i], lons[i]
            expected_km = (
                0.0
                if is_inside[i]
                else planar.outline_distance_km(*position, airspace.polygons)
            )
            for airport in airports_by_position[position]:
                km = distance_by_pair.pop((airport.doc_id, airspace.doc_id), None)
                if km is None:
                    assert expected_km > 29.99
                else:
                    assert km < 30 and km == (
                        0 if is_inside[i] else approx(expected_km, abs=0.005)
                    )
    assert not distance_by_pair


def test_piercing_obstacles(spark, tables):
    elevated_airspaces = [
        airspace for airspace in tables.sound_airspaces() if (airspace.lower_m or 0) > 0
    ]
    expected = []
    for o, airspace in points_inside(tables.located("obstacles"), elevated_airspaces):
        obstacle_top_m = (
            o.height_m if airspace.fields["lowerlimit_referencedatum"] == 0 else o.top_m
        )
        if obstacle_top_m is not None and obstacle_top_m - airspace.lower_m > 0.00005:
            expected.append(
                (o.doc_id, airspace.doc_id, airspace.lower_m, obstacle_top_m)
            )
    assert_rows_equal(
        airspaces.obstacles_piercing_airspaces(spark, tables.folder), expected
    )


def test_overlaps(spark, tables):
    airspaces_with_limits = [
        a for a in tables.sound_airspaces() if None not in (a.lower_m, a.upper_m)
    ]
    pairs = [
        (a.doc_id, b.doc_id, max(a.lower_m, b.lower_m), min(a.upper_m, b.upper_m))
        for a, b in planar.intersecting_pairs(airspaces_with_limits)
    ]
    assert_rows_equal(
        airspaces.airspace_overlaps(spark, tables.folder),
        [p for p in pairs if p[2] < p[3]],
    )


def test_covered_area(spark, tables):
    groups = group_by_key(tables.sound_airspaces(), lambda airspace: airspace.type)
    actual = collect_rows(airspaces.airspace_covered_area(spark, tables.folder))
    assert_rows_equal(
        [row[:2] for row in actual],
        [(airspace_type, len(group)) for airspace_type, group in groups.items()],
    )
    for airspace_type, _, area_km2 in actual:
        polygons = [
            polygon
            for airspace in groups[airspace_type]
            for polygon in airspace.polygons
        ]
        assert area_km2 == approx(planar.union_area_km2(polygons), rel=0.02, abs=20)
