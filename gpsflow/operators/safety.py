"""Safety checks: physical limits, sharp turns and rare routes.

Each rule is a plain filter; the report stacks the three branches by column
name and collapses rows equal in every output column.  NULL (and NaN, read as
NULL on entry) fails every test, so a point is flagged only by a real value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gpsflow.operators.demand import RARE_QUANTILE, at_most_quantile
from gpsflow.operators.routes import OD
from gpsflow.operators.trips import TRIP, trip_endpoints, trip_point_counts, with_previous

SPEED_LIMIT = 120.0
ALTITUDE_LIMIT = 2000.0
TURN_LIMIT = 90.0

REASON_PHYSICAL = "speed/altitude"
REASON_TURN = "azimuth_change"
REASON_RARE = "rare_route"


def _above(c: str, limit: float):
    """Greater than ``limit``.  NaN counts as the greatest number, so infinity keeps it out, in a form that scans can use."""
    return (F.col(c) > limit) & (F.col(c) <= float("inf"))


def physical_anomalies(points: DataFrame, threshold_speed: float = SPEED_LIMIT,
                       threshold_alt: float = ALTITUDE_LIMIT) -> DataFrame:
    """Rows with spd > threshold_speed or alt > threshold_alt (both strict)."""
    return points.where(_above("spd", threshold_speed) | _above("alt", threshold_alt)).withColumn("reason", F.lit(REASON_PHYSICAL))


def turns(points: DataFrame, order_by: str = "azm", circular: bool = False) -> DataFrame:
    """Every point of a trip with azm_prev and azm_diff (plain or compass-circle degrees)."""
    before = with_previous(points, order_by).withColumn("azm_prev", F.col("previous.azm")).drop("seq", "previous")
    d = F.abs(F.col("azm") - F.col("azm_prev"))
    if circular:
        d = F.least(d, F.lit(360.0) - d)
    return before.withColumn("azm_diff", d)


def sudden_turns(points: DataFrame, threshold: float = TURN_LIMIT, order_by: str = "azm",
                 circular: bool = False) -> DataFrame:
    """Points whose heading changed by more than ``threshold`` since the previous point."""
    return (turns(points, order_by, circular)
            .where(F.col("azm_diff") > threshold)
            .withColumn("reason", F.lit(REASON_TURN)))


def rare_routes(od: DataFrame, q: float = RARE_QUANTILE) -> DataFrame:
    """Routes whose count is at most the interpolated q-quantile of route counts."""
    return at_most_quantile(od, "count", q)


def with_rare_routes(cells: DataFrame, q: float = RARE_QUANTILE) -> DataFrame:
    """``cells`` with start_h3_index, end_h3_index and rare_route, by one join on the trip.

    Trips are aggregated to one row each, and rarity is settled among these rows.
    """
    trips = trip_endpoints(cells).join(trip_point_counts(cells), TRIP)
    od = trips.groupBy(*OD).agg(F.sum("points").alias("count"))
    rare = rare_routes(od, q).select(*OD, F.lit(True).alias("rare_route"))
    marked = trips.join(rare, OD, "left").select(TRIP, *OD, F.coalesce("rare_route", F.lit(False)).alias("rare_route"))
    return cells.join(marked, TRIP, "left").select(*cells.columns, *OD, F.coalesce("rare_route", F.lit(False)).alias("rare_route"))


def rare_route_points(marked: DataFrame) -> DataFrame:
    """Every point whose trip lies on a rare route."""
    return marked.where("rare_route").drop("rare_route")


def safety_report(marked: DataFrame, threshold_speed: float = SPEED_LIMIT,
                  threshold_alt: float = ALTITUDE_LIMIT, azm_change_threshold: float = TURN_LIMIT) -> DataFrame:
    """One row per distinct (point, reason) of a stored :func:`with_rare_routes` table, without ``point_id``."""
    cols = [c for c in marked.columns if c not in ("point_id", "rare_route")]
    physical = physical_anomalies(marked, threshold_speed, threshold_alt).select(*cols, "reason")
    turning = sudden_turns(marked, azm_change_threshold).select(*cols, "reason", "azm_prev", "azm_diff")
    rare = rare_route_points(marked).withColumn("reason", F.lit(REASON_RARE)).select(*cols, "reason")
    stacked = physical.unionByName(turning, allowMissingColumns=True).unionByName(rare, allowMissingColumns=True)
    return stacked.select(*cols, "reason", "azm_prev", "azm_diff").distinct()


def flagged_trips(report: DataFrame) -> DataFrame:
    """Per trip: report rows for each reason and their total."""
    def n(reason):
        return F.sum(F.when(F.col("reason") == reason, 1).otherwise(0)).cast("long")
    return (report.where(F.col(TRIP).isNotNull()).groupBy(TRIP)
            .agg(n(REASON_PHYSICAL).alias("speed_altitude"), n(REASON_TURN).alias("azimuth_change"),
                 n(REASON_RARE).alias("rare_route"), F.count(F.lit(1)).alias("total")))
