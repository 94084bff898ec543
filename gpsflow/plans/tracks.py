"""Point-level queries: cells, trip order, endpoints, routes and safety rules.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame; all of them read ``track_points`` whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gpsflow.operators import cleaning as C
from gpsflow.operators import routes as R
from gpsflow.operators import safety as S
from gpsflow.operators import trips as TR
from gpsflow.operators.demand import quantile_thresholds as _quantile_thresholds
from gpsflow.operators.demand import cell_demand as _cell_demand
from gpsflow.session import fresh_path, job_path
from gpsflow.sources.tracks import POINT_COLUMNS, nan_to_null, read_points, read_points_raw, stored, write_table


def _cells(spark, folder, res=9):
    return TR.with_cells(read_points(spark, folder), res)


def index_points(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution-9 cell of every point."""
    return TR.with_cells(read_points(spark, folder).select("point_id", "lat", "lng")).select("point_id", "h3_index")


def enriched_points(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched points, not yet written.  Cells are stored first: both the points and their trips' ends need them."""
    cells = stored(_cells(spark, folder), "indexed_points")
    return TR.attach_endpoints(cells, TR.trip_endpoints(cells))


def enrich_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every point with its cell and its trip's endpoints and write the table for later jobs."""
    path = job_path(spark, "enriched_tracks", folder)
    write_table(enriched_points(spark, folder).select(*POINT_COLUMNS, "h3_index", "start_h3_index", "end_h3_index"),
                path)
    return spark.read.parquet(path)


def trip_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return TR.trip_endpoints(_cells(spark, folder))


def time_ordered_trip_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return TR.trip_endpoints(_cells(spark, folder), order_by="ts")


def od_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return R.od_matrix(_cells(spark, folder))


def time_ordered_od_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return R.od_matrix(_cells(spark, folder), order_by="ts")


def route_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.route_trip_counts(_cells(spark, folder))


def route_flow_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return R.route_flow_by_day(_cells(spark, folder))


def popular_routes(spark: SparkSession, folder: str) -> DataFrame:
    return R.popular_routes(R.od_matrix(_cells(spark, folder)))


def top_routes(spark: SparkSession, folder: str, top_n: int = 50) -> DataFrame:
    return R.top_routes(R.od_matrix(_cells(spark, folder)), top_n)


def trip_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    return TR.trip_cell_counts(_cells(spark, folder))


def top_trip_cells(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_trip_cells(TR.trip_cell_counts(_cells(spark, folder)))


def trip_point_order(spark: SparkSession, folder: str) -> DataFrame:
    return TR.trip_sequence(read_points(spark, folder)).select("point_id", "randomized_id", "seq")


def heading_change(spark: SparkSession, folder: str) -> DataFrame:
    return TR.heading_change(read_points(spark, folder))


def physical_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    # the rule first, on the columns as stored, so that the scan can skip what is within the limits
    found = S.physical_anomalies(read_points_raw(spark, folder)).select("point_id", "randomized_id", "spd", "alt", "reason")
    return nan_to_null(found, ["spd", "alt"])


def sudden_turns(spark: SparkSession, folder: str) -> DataFrame:
    return S.sudden_turns(read_points(spark, folder)).select(
        "point_id", "randomized_id", "azm", "azm_prev", "azm_diff", "reason")


def circular_sudden_turns(spark: SparkSession, folder: str) -> DataFrame:
    return S.sudden_turns(read_points(spark, folder), circular=True).select(
        "point_id", "randomized_id", "azm", "azm_prev", "azm_diff")


def time_ordered_sudden_turns(spark: SparkSession, folder: str) -> DataFrame:
    return S.sudden_turns(read_points(spark, folder), order_by="ts").select(
        "point_id", "randomized_id", "azm", "azm_prev", "azm_diff")


def quantile_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    cells = _cells(spark, folder)
    return _quantile_thresholds(_cell_demand(cells), R.od_matrix(cells))


def rare_routes(spark: SparkSession, folder: str) -> DataFrame:
    return S.rare_routes(R.od_matrix(_cells(spark, folder)))


def _marked_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points with cell, route and whether the route is rare, written once for all rules."""
    cells, marked = (os.path.join(fresh_path(spark, "safety"), name) for name in ("cells", "marked"))
    write_table(_cells(spark, folder), cells)
    write_table(S.with_rare_routes(spark.read.parquet(cells)), marked)
    return spark.read.parquet(marked)


def rare_route_points(spark: SparkSession, folder: str) -> DataFrame:
    return S.rare_route_points(_marked_points(spark, folder)).select(
        "point_id", "randomized_id", "h3_index", "start_h3_index", "end_h3_index")


def safety_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the safety check and write the report as a table."""
    path = job_path(spark, "safety_report", folder)
    write_table(S.safety_report(_marked_points(spark, folder)), path)
    return spark.read.parquet(path)


def flagged_trips(spark: SparkSession, folder: str) -> DataFrame:
    return S.flagged_trips(S.safety_report(_marked_points(spark, folder)))


def clean_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Write one clean row per real fix for later jobs, and the unusable rows with a reason to a quarantine table."""
    path = job_path(spark, "clean_tracks", folder)
    rows = C.repaired(read_points(spark, folder))
    write_table(rows.where(F.col("reason").isNotNull()), f"{path}/quarantine")
    write_table(C.unique_fixes(rows.where(F.col("reason").isNull())), f"{path}/points")
    return spark.read.parquet(f"{path}/points")


def trip_detours(spark: SparkSession, folder: str) -> DataFrame:
    """Distance driven per trip against the straight line between its ends."""
    rows = C.repaired(read_points(spark, folder))
    return C.trip_detours(C.unique_fixes(rows.where(F.col("reason").isNull())))
