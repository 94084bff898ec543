"""Great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance between two points given in degrees, on a sphere (haversine formula)."""
    north, east = F.radians(lat2 - lat1) / 2, F.radians(lng2 - lng1) / 2
    chord = F.pow(F.sin(north), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))
