"""Synthetic points for the operator tests."""

import random
from types import SimpleNamespace

from aerostrata.session import create_literal_df


def make_points(positions) -> list:
    return [
        SimpleNamespace(doc_id=i, at=position) for i, position in enumerate(positions)
    ]


def random_positions(
    count: int, lat: float, lon: float, spread: float, seed: int = 0
) -> list[tuple]:
    """Generate positions within ``spread`` degrees of a point, wrapped at the antimeridian."""
    rng = random.Random(seed)

    def jitter(centre: float) -> float:
        return centre + rng.uniform(-spread, spread)

    return [
        (min(jitter(lat), 90.0), (jitter(lon) + 180) % 360 - 180) for _ in range(count)
    ]


def create_points_df(spark, points, id_column: str):
    rows = [(point.doc_id, *point.at) for point in points]
    return create_literal_df(
        spark, rows, f"{id_column} bigint, latitude double, longitude double"
    )
