"""Positions and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    coalesce,
    col,
    cos,
    floor,
    hypot,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0
POSITION_COLUMNS = ("latitude", "longitude")


def _to_columns(*values: Column | str) -> list[Column]:
    return [col(value) if isinstance(value, str) else value for value in values]


def is_valid_position(
    lat: Column | str = "latitude", lon: Column | str = "longitude"
) -> Column:
    """Check whether both coordinates are numbers within range. Never returns null."""
    return coalesce((F.abs(lat) <= 90) & (F.abs(lon) <= 180), lit(False))


def haversine_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Compute the great-circle distance between positions in degrees. Null inputs yield null."""
    lat1, lon1, lat2, lon2 = _to_columns(lat1, lon1, lat2, lon2)

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    half_chord = sqrt(haversine(lat2 - lat1) + cos_lat_product * haversine(lon2 - lon1))
    # Clamp to 1, which rounding can exceed for antipodes. The bound propagates null and NaN inputs.
    upper_bound = (lat1 + lon1 + lat2 + lon2) * 0 + 1
    return asin(least(half_chord, upper_bound)) * (2 * EARTH_RADIUS_KM)


def grid_cell_id(cell_size_deg: float) -> Column:
    """Return the ID of the grid cell containing a row's position, or null if it is invalid."""
    row, column = (
        floor((col(axis) + 180) / cell_size_deg) for axis in POSITION_COLUMNS
    )
    return when(
        is_valid_position(), row * (math.floor(360 / cell_size_deg) + 1) + column
    )


def unit_vector(
    lat: Column | str = "latitude", lon: Column | str = "longitude"
) -> list[Column]:
    """Convert a position to Cartesian x, y and z coordinates on the unit sphere."""
    phi, lam = radians(lat), radians(lon)
    return [cos(phi) * cos(lam), cos(phi) * sin(lam), sin(phi)]


def vector_to_lat_lon(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a Cartesian vector of any magnitude to latitude and longitude."""
    return F.degrees(atan2(z, hypot(x, y))), F.degrees(atan2(y, x))


def km_to_chord(distance_km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(min(max(distance_km, 0.0) / EARTH_RADIUS_KM, math.pi) / 2)


def chord_to_km(chord_length: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in kilometres."""
    return asin(least(chord_length / 2, lit(1.0))) * (2 * EARTH_RADIUS_KM)
