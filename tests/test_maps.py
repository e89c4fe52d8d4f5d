import json
import math
from itertools import product
from statistics import fmean

import numpy as np

from aerostrata.plans import maps
from tests.support import made_up, plain, planar
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain import POSITION_FIELDS, group_by_key


def test_tile_counts(spark, tables, store):
    def get_tile(point, n):
        lat, lon = point.at
        mercator_y = (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2
        return tuple(
            min(max(math.floor(n * v), 0), n - 1)
            for v in ((lon + 180) / 360, mercator_y)
        )

    expected = [
        (
            feed,
            zoom,
            *xy,
            len(points),
            *map(fmean, zip(*(point.at for point in points))),
        )
        for feed in POSITION_FIELDS
        for zoom in range(13)
        for xy, points in group_by_key(
            tables.located(feed), lambda p: get_tile(p, 2**zoom)
        ).items()
    ]
    assert_rows_equal(maps.map_tile_counts(spark, tables.folder, store.root), expected)
    assert_rows_equal(
        store.read("map_tiles", [3]), [row for row in expected if row[1] == 3]
    )


def test_viewports(spark, tables):
    features = [
        (f, d, [(d.at[::-1],) * 2]) for f in POSITION_FIELDS for d in tables.located(f)
    ]
    features += [
        (
            "airspaces",
            airspace,
            [planar.bounds([polygon[:1]]) for polygon in airspace.polygons],
        )
        for airspace in tables.sound_airspaces()
    ]
    expected = []
    for viewport, (west, south, east, north) in maps.VIEWPORTS.items():
        lon_ranges = [(west, east)] if west <= east else [(west, 180), (-180, east)]
        expected += [
            (viewport, feed, document.doc_id, document.name)
            for feed, document, bboxes in features
            if any(
                low[0] <= right
                and high[0] >= left
                and low[1] <= north
                and high[1] >= south
                for low, high in bboxes
                for left, right in lon_ranges
            )
        ]
    assert_rows_equal(maps.map_viewport(spark, tables.folder), expected)


def test_marker_thinning_matches_greedy_pass_in_rank_order(spark, tables):
    ranked = sorted(tables.located("airports"), key=lambda a: (a.type != "3", a.doc_id))
    markers = {}
    for airport, neighbours in plain.neighbours(ranked, ranked, 20):
        if airport.doc_id not in markers:
            for _, neighbour in neighbours:
                markers.setdefault(neighbour.doc_id, airport.doc_id)
    assert_rows_equal(
        maps.map_marker_thinning(spark, tables.folder),
        [
            (doc_id, doc_id == marker_id, marker_id)
            for doc_id, marker_id in markers.items()
        ],
    )


def test_simplified_rings_stay_within_tolerance(spark, tables, store):
    actual = sorted(
        collect_rows(maps.airspace_simplify(spark, tables.folder, store.root))
    )
    rings = group_by_key(actual, lambda row: row[:3])
    reference_count = 0
    for airspace in tables.sound_airspaces():
        for polygon_no, polygon in enumerate(airspace.polygons):
            for ring_no, ring in enumerate(polygon):
                ring_rows = rings.pop((airspace.doc_id, polygon_no, ring_no))
                indices = [row[3] for row in ring_rows]
                assert len(set(indices)) == len(indices) >= 4 and (
                    indices[0],
                    indices[-1],
                ) == (
                    0,
                    len(ring) - 1,
                )
                assert [list(row[4:]) for row in ring_rows] == ring[indices].tolist()
                for a, b in zip(indices, indices[1:]):
                    assert (
                        planar.distances_to_segment(ring[a:b], ring[a], ring[b])
                        <= 0.01 + 1e-12
                    ).all()
                reference_count += max(planar.douglas_peucker_count(ring, 0.01), 4)
    assert not rings and len(actual) <= 1.05 * reference_count

    features = [
        plain.loads(text)
        for (text,) in collect_rows(store.read("airspaces_simplified_geojson"))
    ]
    assert_rows_equal(
        [tuple(feature["properties"].values()) for feature in features],
        [(a.doc_id, a.name, a.type) for a in tables.sound_airspaces()],
    )


def test_dissolved_outlines_match_union_of_members(spark, tables):
    members = {}
    for group_key, airspaces in group_by_key(
        tables.sound_airspaces(), lambda a: (a.country, a.type)
    ).items():
        shapes = {airspace.doc_id: airspace.polygons for airspace in airspaces}
        edges = [(a.doc_id, b.doc_id) for a, b in planar.intersecting_pairs(airspaces)]
        for ids in plain.components(shapes, edges):
            members[*group_key, min(ids), len(ids)] = [
                p for doc_id in ids for p in shapes[doc_id]
            ]

    actual = group_by_key(
        collect_rows(maps.airspace_dissolve(spark, tables.folder)), lambda row: row[:4]
    )
    assert_rows_equal(actual, members)
    rng = np.random.default_rng(0)
    for key, tile_rows in actual.items():
        errors, shapes = zip(*(plain.shape(row[-1]) for row in tile_rows))
        polygons, outline = members[key], [
            polygon for shape in shapes for polygon in shape
        ]
        points = np.concatenate([planar.random_points(p, 200, rng) for p in polygons])
        assert set(errors) == {None} and len({row[4:6] for row in tile_rows}) == len(
            tile_rows
        )
        assert (
            planar.covers_points(points, outline)
            == planar.covers_points(points, polygons)
        ).all()


def test_adjacent_sectors_dissolve_into_one_polygon_per_tile(spark, tmp_path):
    corners = [corner for corner in product(range(18), repeat=2) if corner != (7, 7)]
    sectors = [
        {
            "doc_id": i,
            "geometry": json.dumps(made_up.polygon(made_up.square(x, y, x + 1, y + 1))),
        }
        for i, (x, y) in enumerate(corners)
    ]
    folder = made_up.write_tables(tmp_path, airspace_docs=sectors)
    tile_rows = collect_rows(maps.airspace_dissolve(spark, folder, tile_degrees=6.0))
    tiles = product(range(3), repeat=2)
    assert_rows_equal(
        [row[2:6] for row in tile_rows], [(0, len(sectors), *tile) for tile in tiles]
    )
    for *_, x, y, _, geometry in tile_rows:
        error, [(exterior, *holes)] = plain.shape(geometry)
        assert (error, len(exterior)) == (None, 4 * 6 + 1)
        expected_holes = [set(product((7, 8), repeat=2))] if (x, y) == (1, 1) else []
        assert [set(map(tuple, hole)) for hole in holes] == expected_holes
