"""Distances on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.functions.columns import ColumnOrName, as_column

# All published distances are based on this radius and conversion factor.
EARTH_RADIUS_MI = 3961
KM_PER_MI = 1.60934

EARTH_RADIUS_KM = EARTH_RADIUS_MI * KM_PER_MI

Degrees = ColumnOrName | float


def haversine_distance(
    lat1: Degrees, lon1: Degrees, lat2: Degrees, lon2: Degrees, unit: str = "mi"
) -> Column:
    """Return the great-circle distance in ``mi`` or ``km``. The result is null if any coordinate is null, never NaN."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    haversine = _haversine(lat2 - lat1) + cos_lat_product * _haversine(lon2 - lon1)
    # Floating-point error can push the haversine just outside [0, 1] for identical or antipodal points.
    clamped = F.when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    miles = 2 * EARTH_RADIUS_MI * F.asin(F.sqrt(clamped))
    return miles if unit == "mi" else miles * KM_PER_MI


def cartesian_km(lat: Degrees, lon: Degrees) -> Column:
    """Convert coordinates to a geocentric ``struct<x, y, z>``, avoiding edge cases at the poles and antimeridian."""
    lat_rad = F.radians(as_column(lat))
    lon_rad = F.radians(as_column(lon))
    return F.struct(
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat_rad)).alias("z"),
    )


def chord_km(distance_km: float) -> float:
    """Return the chord length for a great-circle distance of ``distance_km``."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)
