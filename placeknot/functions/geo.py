"""Geospatial expressions for points on a spherical Earth.

Joins convert each point to a unit vector once. Comparing two points then takes a few multiplications, and the poles
and the antimeridian need no special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0088
AXES = ("x", "y", "z")


def is_valid_point(lon: str = "lon", lat: str = "lat") -> Column:
    """Check that the coordinates are in range. Returns false for NaN and null for a null coordinate."""
    return expr(f"{lon} >= -180 AND {lon} <= 180 AND {lat} >= -90 AND {lat} <= 90")


def unit_vector(
    lon: str = "lon", lat: str = "lat", prefix: str = ""
) -> dict[str, Column]:
    """Return a point's unit vector as columns `<prefix>x`, `<prefix>y` and `<prefix>z`, for `withColumns`."""
    return {
        f"{prefix}x": expr(f"cos(radians({lat})) * cos(radians({lon}))"),
        f"{prefix}y": expr(f"cos(radians({lat})) * sin(radians({lon}))"),
        f"{prefix}z": expr(f"sin(radians({lat}))"),
    }


def _squared_chord_sql(prefix: str, other_prefix: str) -> str:
    deltas = [f"({prefix}{axis} - {other_prefix}{axis})" for axis in AXES]
    return " + ".join(f"{delta} * {delta}" for delta in deltas)


def squared_chord(prefix: str, other_prefix: str) -> Column:
    """Return the squared Euclidean distance between two unit vectors."""
    return expr(_squared_chord_sql(prefix, other_prefix))


def distance_km_sql(prefix: str, other_prefix: str) -> str:
    """Return `distance_km` as a SQL string, for use inside a SQL lambda."""
    return f"{2 * EARTH_RADIUS_KM}D * asin(least(1D, sqrt({_squared_chord_sql(prefix, other_prefix)}) / 2))"


def distance_km(prefix: str, other_prefix: str) -> Column:
    """Return the great-circle distance between two unit vectors, in kilometres."""
    return expr(distance_km_sql(prefix, other_prefix))


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
