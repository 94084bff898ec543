"""The project's batch runs and its table exports.

``demand_forecast_job`` is the main run: points to enriched tracks, the route
layer, per-cell features, a fitted demand model, the scored cell table (CSV),
a heat layer of predicted demand and a driver allocation.
``exploration_job`` is the exploratory run: cell density, dwell ranking,
observed allocation and sudden turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpsflow.functions.hexgrid import cell_id_from_string
from gpsflow.operators import allocation as A
from gpsflow.operators import demand as D
from gpsflow.operators import features as FE
from gpsflow.operators import layers as L
from gpsflow.operators import model as M
from gpsflow.operators import routes as R
from gpsflow.operators import safety as S
from gpsflow.operators import trips as TR
from gpsflow.operators.quality import late_arrivals as _late_arrivals
from gpsflow.operators.quality import point_quality_report as _point_quality_report
from gpsflow.operators.quality import preview_points as _preview_points
from gpsflow.operators.quality import trip_summary as _trip_summary
from gpsflow.plans.tracks import enriched_points
from gpsflow.session import job_path
from gpsflow.sources.tracks import (
    MEASURES, read_csv_table, read_points, read_points_raw, write_csv_table, write_json_layer,
    write_table,
)

CELL_TABLE_SCHEMA = T.StructType(
    [T.StructField("h3_index", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
    + [T.StructField("demand", T.LongType())]
)
SCORED_SCHEMA = T.StructType(CELL_TABLE_SCHEMA.fields + [T.StructField("predicted_demand", T.DoubleType())])


def export_cell_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-cell feature table as a CSV folder (header, no row numbers) and read it back."""
    table = D.cell_features(TR.with_cells(read_points(spark, folder))).select(*[f.name for f in CELL_TABLE_SCHEMA])
    path = job_path(spark, "cell_table_csv", folder)
    write_csv_table(table, path)
    return read_csv_table(spark, path, CELL_TABLE_SCHEMA)


def point_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return _point_quality_report(read_points_raw(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return _late_arrivals(read_points(spark, folder))


def preview_points(spark: SparkSession, folder: str) -> DataFrame:
    return _preview_points(read_points_raw(spark, folder))


def _single_plan(spark: SparkSession, total_drivers=100, min_drivers=0, threshold=0.0) -> DataFrame:
    return spark.createDataFrame([(0, total_drivers, min_drivers, float(threshold))],
                                 "plan_id BIGINT, total_drivers BIGINT, min_drivers_per_cell BIGINT, "
                                 "demand_threshold DOUBLE")


def allocate_cells(spark: SparkSession, scored: DataFrame, total_drivers=100, min_drivers=0,
                   threshold=0.0) -> DataFrame:
    """The constrained allocation over one scored cell table (one run)."""
    rows = scored.select(
        cell_id_from_string(F.col("h3_index")).alias("forecast_id"), F.lit(0).cast("long").alias("run_id"),
        F.lit(0).cast("long").alias("plan_id"), "h3_index", "predicted_demand")
    alloc = A.allocate_drivers(rows, _single_plan(spark, total_drivers, min_drivers, threshold))
    return alloc.select("h3_index", "predicted_demand", "driver_allocation")


def fit_cells(spark: SparkSession, features: DataFrame, out: str, seed: int = 42) -> M.DemandModel:
    """Fit the demand model on the training share of a cell table; writes the model and its loss under ``out``."""
    complete = FE.complete_cells(features)
    split = complete.join(FE.train_test_split(complete, seed=seed), "h3_index")
    model = M.fit(spark, split.where(~F.col("is_test")), seed=seed, state_dir=f"{out}/training_state")
    model.save(spark, f"{out}/model.json")
    M.loss_history(spark, model).write.mode("overwrite").parquet(f"{out}/training_loss")
    return model


def demand_forecast_job(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """The main batch run; returns the scored cell table and writes every product."""
    out = job_path(spark, "demand_forecast_job", folder)
    enriched_path = f"{out}/enriched_tracks"
    write_table(enriched_points(spark, folder), enriched_path)
    enriched = spark.read.parquet(enriched_path)

    flows = L.od_flow_layer(R.od_matrix(enriched), 50)
    write_json_layer(flows, f"{out}/od_flow_layer")

    features = D.cell_features(enriched)
    write_table(features, f"{out}/cell_features")
    features = spark.read.parquet(f"{out}/cell_features")
    model = fit_cells(spark, features, out, seed)

    scored = model.transform(features).select(*[f.name for f in SCORED_SCHEMA])
    write_csv_table(scored, f"{out}/scored_cells_csv")
    scored = read_csv_table(spark, f"{out}/scored_cells_csv", SCORED_SCHEMA)

    heat = L.heat_layer(scored.where(F.col("predicted_demand").isNotNull()), "predicted_demand")
    write_json_layer(heat, f"{out}/heat_layer")
    write_table(allocate_cells(spark, scored.where(F.col("predicted_demand").isNotNull())), f"{out}/allocation")
    return scored


def exploration_job(spark: SparkSession, folder: str) -> DataFrame:
    """The exploratory run; returns the density table and writes the other results."""
    out = job_path(spark, "exploration_job", folder)
    points = read_points(spark, folder)
    cells_path = f"{out}/indexed_points"
    write_table(TR.with_cells(points), cells_path)
    cells = spark.read.parquet(cells_path)
    counts = D.cell_demand(cells)
    write_table(R.top_trip_cells(TR.trip_cell_counts(cells)), f"{out}/top_trip_cells")
    write_table(A.allocate_observed(counts, 100), f"{out}/allocate_observed")
    write_table(S.sudden_turns(points).select("point_id", "randomized_id", "azm", "azm_prev", "azm_diff", "reason"),
                f"{out}/sudden_turns")
    density = L.density_layer(counts).select("h3_index", "count", "lat", "lng")
    write_table(density, f"{out}/density_layer")
    return spark.read.parquet(f"{out}/density_layer")



def trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip: rows, located rows, first and last fix time, span in seconds and mean known speed."""
    return _trip_summary(read_points(spark, folder))
