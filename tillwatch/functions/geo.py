"""Geospatial distance and coordinate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of one degree of a great circle: 60 nautical miles * 1.1515 miles per nautical mile * 1.609344 km per mile.
KM_PER_DEGREE = 111.18957696


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in km between two points in degrees, or null if any coordinate is null.

    The haversine formula gives exactly 0 for identical points and stays accurate at a few metres. It never
    returns NaN, which matters because Spark treats NaN as greater than any speed limit.
    """
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        F.degrees(2 * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine))))
        * KM_PER_DEGREE
    )


def km_between(from_prefix: str, to_prefix: str = "") -> Column:
    """Return the distance in km between two pairs of ``lat`` and ``lon`` columns, identified by prefix."""
    return great_circle_km(
        *(
            F.col(prefix + axis)
            for prefix in (from_prefix, to_prefix)
            for axis in ("lat", "lon")
        )
    )


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert a point to (x, y, z) on the unit sphere, avoiding special cases at the poles and the antimeridian."""
    cos_lat = F.cos(F.radians(lat))
    return (
        cos_lat * F.cos(F.radians(lon)),
        cos_lat * F.sin(F.radians(lon)),
        F.sin(F.radians(lat)),
    )
