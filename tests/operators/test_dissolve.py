import cmath
import json

import numpy as np
from pyspark.sql.functions import col, to_json

from aerostrata.functions.geojson import to_multipolygon
from aerostrata.layers.documents import with_polygons
from aerostrata.operators import dissolve
from aerostrata.session import create_literal_df
from tests.support import made_up, plain, planar

NUM_SPOKES = 48


def make_spoke(index: int) -> str:
    """Return a thin GeoJSON rectangle rotated about the origin. Each spoke adds vertices to the union."""
    rotation = cmath.rect(1, cmath.pi * index / NUM_SPOKES)
    corners = (
        rotation * z for z in (-1 - 0.01j, 1 - 0.01j, 1 + 0.01j, -1 + 0.01j, -1 - 0.01j)
    )
    return json.dumps(
        made_up.polygon([[corner.real, corner.imag] for corner in corners])
    )


def test_union_over_vertex_limit_spans_multiple_rows_but_dissolves_to_one_shape(
    spark, monkeypatch
):
    monkeypatch.setattr(dissolve, "STACK_VERTICES", 50)
    rows = [("star", i, 1, make_spoke(i)) for i in range(NUM_SPOKES)]
    input_df = create_literal_df(
        spark, rows, "group string, id long, members long, geometry string"
    )
    shapes_df = with_polygons(input_df).drop("geometry")

    partial_unions = dissolve.merge_by_grid_point(shapes_df).select("members").collect()
    assert [row.members for row in partial_unions] == [dissolve.FAN_IN] * 3

    geometry = to_json(to_multipolygon(col("polygons")))
    dissolved_rows = (
        dissolve.dissolve(shapes_df, 2.0).select("id", "members", geometry).collect()
    )
    assert [row[:2] for row in dissolved_rows] == [(0, NUM_SPOKES)] * 4
    dissolved_polygons, spokes = (
        [polygon for *_, geojson in records for polygon in plain.shape(geojson)[1]]
        for records in (dissolved_rows, rows)
    )
    rng = np.random.default_rng(0)
    points = np.concatenate([planar.random_points(spoke, 50, rng) for spoke in spokes])
    assert (
        planar.covers_points(points, dissolved_polygons)
        == planar.covers_points(points, spokes)
    ).all()
