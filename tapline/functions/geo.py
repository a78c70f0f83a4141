"""Coordinate checks and great-circle distance as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres (IUGG).
EARTH_RADIUS_KM = 6371.0088


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """Both present, latitude in [-90, 90], longitude in [-180, 180], not both 0."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
        & ~((lat == 0.0) & (lon == 0.0))
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius ``EARTH_RADIUS_KM``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))
