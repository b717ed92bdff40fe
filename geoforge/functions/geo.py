"""Coordinate checks and distances as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG), used for all great-circle distances.
EARTH_RADIUS_M = 6371008.8


def usable_coordinates(lat: Column, lng: Column) -> Column:
    """Coordinates a lookup may return: present, in range and not the (0, 0) placeholder."""
    return (
        lat.isNotNull()
        & lng.isNotNull()
        & lat.between(-90.0, 90.0)
        & lng.between(-180.0, 180.0)
        & ~((lat == 0.0) & (lng == 0.0))
    )


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius EARTH_RADIUS_M."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lng2) - F.radians(lng1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
