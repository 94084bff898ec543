"""Origin-destination routes between trip endpoint cells.

Route counts are built trip by trip: points are counted per trip (combined
map-side, so a trip with millions of rows costs one row per map task), joined
to the trip's endpoints (one row per trip) and summed per route.  No join ever
touches individual points, and the hot trip is one row after the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gpsflow.operators.ranking import global_rank, top_n
from gpsflow.operators.trips import CELL, TRIP, trip_endpoints, trip_point_counts

OD = ["start_h3_index", "end_h3_index"]


def route_order():
    """Busiest first, ties by start then end cell."""
    return [F.desc("count"), F.asc("start_h3_index"), F.asc("end_h3_index")]


def trip_routes(cells: DataFrame, order_by: str = "azm") -> DataFrame:
    """Per trip: its route and its point count."""
    return trip_point_counts(cells).join(trip_endpoints(cells, order_by), TRIP)


def od_matrix(cells: DataFrame, order_by: str = "azm") -> DataFrame:
    """Points per (start cell, end cell) over trips that have both endpoints."""
    return (trip_routes(cells, order_by).groupBy(*OD)
            .agg(F.sum("points").cast("long").alias("count")))


def route_flow_by_day(cells: DataFrame, order_by: str = "azm") -> DataFrame:
    """Points per calendar day of fix time and route; a trip has one route on all its days.

    Points are counted per trip and day before the join with the trips' routes.
    """
    days = (cells.where(F.col(TRIP).isNotNull() & F.col("ts").isNotNull())
            .groupBy(TRIP, F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("points")))
    return (days.join(trip_endpoints(cells, order_by), TRIP).groupBy("day", *OD)
            .agg(F.sum("points").cast("long").alias("count")))


def route_trip_counts(cells: DataFrame, order_by: str = "azm") -> DataFrame:
    """Per route: distinct trips and points (each trip has exactly one route)."""
    return (trip_routes(cells, order_by).groupBy(*OD)
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("points").cast("long").alias("points")))


def popular_routes(od: DataFrame) -> DataFrame:
    """The whole matrix with rank 1..n, busiest first, ties by cell ids."""
    return global_rank(od, route_order()).select(*OD, "count", "rank")


def top_routes(od: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` busiest routes with their rank."""
    return top_n(od, route_order(), n).select(*OD, "count", "rank")


def top_trip_cells(dwell: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest trip-cell dwell counts."""
    order = [F.desc("count"), F.asc(TRIP), F.asc(CELL)]
    return top_n(dwell, order, n).select(TRIP, CELL, "count", "rank")
