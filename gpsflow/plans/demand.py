"""Cell-level queries: demand, features, thresholds and the tables behind the maps."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gpsflow.functions.hexgrid import cell_centre
from gpsflow.operators import backtest as B
from gpsflow.operators import demand as D
from gpsflow.operators import dispatch as DI
from gpsflow.operators import layers as L
from gpsflow.operators import rise as RI
from gpsflow.operators import routes as R
from gpsflow.operators import trips as TR
from gpsflow.operators.allocation import allocate_observed as _allocate_observed
from gpsflow.session import job_path, write_text
from gpsflow.sources.tracks import read_forecasts, read_points, stored, table_path, write_json_layer, write_table


def _cells(spark, folder, res=9):
    return TR.with_cells(read_points(spark, folder), res)


def cell_demand(spark: SparkSession, folder: str) -> DataFrame:
    return D.cell_demand(_cells(spark, folder))


def cell_features(spark: SparkSession, folder: str) -> DataFrame:
    return D.cell_features(_cells(spark, folder))


def cell_value_sum(spark: SparkSession, folder: str) -> DataFrame:
    return D.cell_value_sum(read_forecasts(spark, folder))


def hot_cells(spark: SparkSession, folder: str) -> DataFrame:
    return D.hot_cells(D.cell_demand(_cells(spark, folder)))


def heat_layer_table(spark: SparkSession, folder: str) -> DataFrame:
    return L.heat_layer(stored(D.cell_demand(_cells(spark, folder)), "counts")).select("h3_index", "count", "lat", "lng", "normalized")


def heat_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The heat layer; the layer and its centre are exported as JSON."""
    layer = heat_layer_table(spark, folder)
    path = job_path(spark, "heat_layer", folder)
    write_json_layer(layer, path + "/layer")
    write_json_layer(L.layer_center(spark.read.schema(layer.schema).json(path + "/layer")), path + "/center")
    return spark.read.schema(layer.schema).json(path + "/layer")


def heat_layer_center(spark: SparkSession, folder: str) -> DataFrame:
    return L.layer_center(heat_layer_table(spark, folder))


def density_layer(spark: SparkSession, folder: str) -> DataFrame:
    return L.density_layer(D.cell_demand(_cells(spark, folder))).select("h3_index", "count", "lat", "lng")


def od_flow_layer_table(spark: SparkSession, folder: str, top_n: int = 50) -> DataFrame:
    return L.od_flow_layer(stored(R.od_matrix(_cells(spark, folder)), "counts"), top_n)


def od_flow_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The route layer; the layer and its centre are exported as JSON."""
    layer = od_flow_layer_table(spark, folder)
    path = job_path(spark, "od_flow_layer", folder)
    write_json_layer(layer, path + "/layer")
    written = spark.read.schema(layer.schema).json(path + "/layer")
    write_json_layer(L.route_layer_center(written), path + "/center")
    return written


def route_layer_center(spark: SparkSession, folder: str) -> DataFrame:
    return L.route_layer_center(od_flow_layer_table(spark, folder))


def cell_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Centre of every distinct cell id named in the forecasts (trimmed, lower-cased)."""
    ids = read_forecasts(spark, folder).select(D.normalize_cell_id(F.col("h3_index")).alias("h3_index")).distinct()
    c = cell_centre(F.col("h3_index"))
    return ids.select("h3_index", c["lat"].alias("lat"), c["lng"].alias("lng"))


def approx_hot_cells(spark: SparkSession, folder: str) -> DataFrame:
    return D.approx_at_least_quantile(D.cell_demand(_cells(spark, folder)), "count", D.HOT_QUANTILE)


def approx_rare_routes(spark: SparkSession, folder: str) -> DataFrame:
    return D.approx_at_most_quantile(R.od_matrix(_cells(spark, folder)), "count", D.RARE_QUANTILE)


def approx_cell_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return D.approx_cell_trip_counts(_cells(spark, folder))


def approx_predicted_hot_cells(spark: SparkSession, folder: str) -> DataFrame:
    values = D.cell_value_sum(read_forecasts(spark, folder))
    return D.approx_at_least_quantile(values, "value", D.HOT_QUANTILE, keys=["run_id"]).select(
        "run_id", "h3_index", "value")


def cell_demand_multi_resolution(spark: SparkSession, folder: str, resolutions=(7, 8, 9)) -> DataFrame:
    """Point counts per cell at several resolutions, from one scan of the points."""
    points = read_points(spark, folder).select("lat", "lng")
    for r in resolutions:
        points = TR.with_cells(points, r, f"cell_{r}")
    cells = F.explode(F.array(*[F.struct(F.lit(r).cast("long").alias("res"), F.col(f"cell_{r}").alias("h3_index")) for r in resolutions]))
    return points.select(cells.alias("cell")).select("cell.*").where("h3_index IS NOT NULL").groupBy("res", "h3_index").agg(F.count("*").alias("count"))


def predicted_heat_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Per forecast run: hot cells by predicted value, their centre and min-max weight."""
    values = D.cell_value_sum(read_forecasts(spark, folder))
    return L.heat_layer(values, "value", keys=["run_id"]).select(
        "run_id", "h3_index", "value", "lat", "lng", "normalized")


def allocate_observed(spark: SparkSession, folder: str) -> DataFrame:
    return _allocate_observed(D.cell_demand(_cells(spark, folder)), 100)


def cell_demand_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Points per cell and hour of day of fix time."""
    return D.cell_demand_by_hour(TR.with_cells(read_points(spark, folder).select("ts", "lat", "lng")))


def forecast_vs_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted demand of every forecast run and cell beside the observed point count."""
    observed = D.cell_demand(TR.with_cells(read_points(spark, folder).select("lat", "lng")))
    return D.forecast_vs_observed(read_forecasts(spark, folder), observed)


def hot_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring hot cells joined into zones with their total demand."""
    return DI.hot_zones(stored(hot_cells(spark, folder), "hot_cells"))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Every forecast run judged by the points in the time window it predicted."""
    cells = TR.with_cells(read_points(spark, folder).select("ts", "lat", "lng"))
    horizons = spark.read.parquet(table_path(folder, "forecast_horizons"))
    return B.forecast_backtest(read_forecasts(spark, folder), horizons, stored(B.time_counts(cells), "time_counts"))


def demand_rise_alerts(spark: SparkSession, folder: str, replay_day: str = "2026-03-29") -> DataFrame:
    """Forecast every cell's next quarter hour through one day; write the alerts and the fitted weights."""
    path = job_path(spark, "demand_rise_alerts", folder)
    cells = TR.with_cells(read_points(spark, folder).select("ts", "received_at", "lat", "lng"))
    seen = stored(RI.arrivals(cells), "arrivals")
    day = (date.fromisoformat(replay_day) - date(1970, 1, 1)).days * RI.DAY
    weights = RI.fit(seen, day)
    write_text(spark, f"{path}/model.json", json.dumps(dict(zip(RI.INPUTS, weights))))
    rows = stored(RI.forecast(RI.day_inputs(seen, day), weights), "demand_rise")
    write_table(rows.where("alert"), f"{path}/alerts")
    return rows
