"""One clean row per real fix, and the distances trips cover.

A fix can be delivered several times, with latitude and longitude exchanged, or
with values that stand for "unknown".  Later jobs read the cleaned table and
need not know any of this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gpsflow.functions.distance import distance_km
from gpsflow.operators.trips import TRIP, with_previous
from gpsflow.sources.tracks import nan_to_null

SERVICE_AREA = {"lat": (50.0, 52.5), "lng": (70.0, 73.0)}
UNKNOWN_SPEED = -1.0
FIX = [TRIP, "ts", "lat", "lng", "alt", "spd", "azm"]


def repaired(points: DataFrame, area=SERVICE_AREA) -> DataFrame:
    """Points with unknown values as NULL, exchanged coordinates put right and a ``reason``.

    ``reason`` tells why a row is unusable ("no position", "outside the service
    area") and is NULL for a good one.
    """
    def inside(lat, lng):
        return F.coalesce(F.col(lat).between(*area["lat"]) & F.col(lng).between(*area["lng"]), F.lit(False))

    swap = ~inside("lat", "lng") & inside("lng", "lat")
    known = nan_to_null(points).withColumn("spd", F.when(F.col("spd") != UNKNOWN_SPEED, F.col("spd")))
    fixed = known.withColumns({"lat": F.when(swap, F.col("lng")).otherwise(F.col("lat")),
                               "lng": F.when(swap, F.col("lat")).otherwise(F.col("lng"))})
    return fixed.withColumn("reason", F.when(F.col("lat").isNull() | F.col("lng").isNull(), "no position")
                            .when(~inside("lat", "lng"), "outside the service area"))


def unique_fixes(points: DataFrame) -> DataFrame:
    """One row per fix: rows equal in trip, time and all measures are merged.

    The row received first gives point_id and received_at (ties: the least
    point_id); ``copies`` counts the merged rows.  NULL equals NULL.
    """
    first = F.min(F.struct("received_at", "point_id"))
    return (points.groupBy(*FIX).agg(first.alias("first"), F.count("*").alias("copies"))
            .select("first.point_id", *FIX, "first.received_at", "copies"))


def trip_detours(fixes: DataFrame) -> DataFrame:
    """Per trip: fixes, distance along them in time order, distance between its ends, and their ratio.

    ``detour`` is NULL for a trip that ends where it began.  Fixes without a
    trip or a time are left out; fixes of one time go by point_id.
    """
    timed = fixes.where(F.col("ts").isNotNull()).select("point_id", TRIP, "ts", "lat", "lng")
    step = distance_km(F.col("previous.lat"), F.col("previous.lng"), F.col("lat"), F.col("lng"))
    place = F.struct("lat", "lng")
    trips = with_previous(timed, "ts", ("lat", "lng")).groupBy(TRIP).agg(
        F.count("*").alias("fixes"), F.coalesce(F.sum(step), F.lit(0.0)).alias("path_km"),
        F.min_by(place, "seq").alias("a"), F.max_by(place, "seq").alias("b"))
    direct = distance_km(F.col("a.lat"), F.col("a.lng"), F.col("b.lat"), F.col("b.lng"))
    return trips.withColumn("direct_km", direct).select(
        TRIP, "fixes", "path_km", "direct_km",
        F.when(F.col("a") != F.col("b"), F.try_divide("path_km", "direct_km")).alias("detour"))
