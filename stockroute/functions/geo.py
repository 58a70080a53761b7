"""Coordinate and distance expressions using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, floor, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def is_located(place: Column) -> Column:
    """Check whether a struct has valid coordinates. Devices without a GPS fix report (0, 0)."""
    latitude = place["latitude"]
    longitude = place["longitude"]
    return (
        (F.abs(latitude) <= 90)
        & (F.abs(longitude) <= 180)
        & ((latitude != 0) | (longitude != 0))
    )


def to_cartesian(
    latitude_col: str = "latitude", longitude_col: str = "longitude"
) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` in metres, avoiding special cases at the poles and antimeridian."""
    lat_rad = radians(latitude_col)
    lon_rad = radians(longitude_col)
    return {
        "x": cos(lat_rad) * cos(lon_rad) * EARTH_RADIUS_M,
        "y": cos(lat_rad) * sin(lon_rad) * EARTH_RADIUS_M,
        "z": sin(lat_rad) * EARTH_RADIUS_M,
    }


def great_circle_distance(dx: Column, dy: Column, dz: Column) -> Column:
    """Return the great-circle distance in metres between two points, given their Cartesian coordinate differences."""
    chord = sqrt(dx * dx + dy * dy + dz * dz)
    return asin(least(chord / (2 * EARTH_RADIUS_M), lit(1.0))) * (2 * EARTH_RADIUS_M)


def round_to_metres(distance: Column) -> Column:
    """Round a distance to the nearest metre. Avoids ``round``, which converts every double to a decimal."""
    return floor(distance + 0.5)
