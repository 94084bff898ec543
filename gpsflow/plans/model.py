"""Model queries: features, split, training, scoring and evaluation."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gpsflow.operators import demand as D
from gpsflow.operators import features as FE
from gpsflow.operators import model as M
from gpsflow.operators import trips as TR
from gpsflow.session import job_path
from gpsflow.sources.tracks import read_points, read_points_raw

SEED = 42


def _features(spark, folder):
    return D.cell_features(TR.with_cells(read_points(spark, folder)))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    return FE.standardize(FE.complete_cells(_features(spark, folder)))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    return FE.drop_incomplete(read_points_raw(spark, folder))


def prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    return FE.standardize(FE.drop_incomplete(read_points_raw(spark, folder)), keys=("point_id",))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return FE.train_test_split(FE.complete_cells(_features(spark, folder)), seed=SEED)


def split_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Complete cells with their features, demand and test flag."""
    cells = FE.complete_cells(_features(spark, folder))
    return cells.join(FE.train_test_split(cells, seed=SEED), "h3_index")


def fitted_model(spark: SparkSession, folder: str, seed: int = SEED) -> M.DemandModel:
    """Fit on the training cells, or take up the last fit on equal cells where it ended."""
    train = split_cells(spark, folder).where(~F.col("is_test"))
    place = job_path(spark, "demand_model", folder)
    model = M.fit(spark, train, seed=seed, state_dir=os.path.join(place, "training"))
    model.save(spark, os.path.join(place, "model.json"))
    return model


def train_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted parameters: one row per weight matrix or bias vector."""
    model = fitted_model(spark, folder)
    params = M.unflatten(model.weights)
    names = []
    for layer in range(len(params) // 2):
        names += [f"layer{layer + 1}.weight", f"layer{layer + 1}.bias"]
    rows = [(n, [int(s) for s in p.shape], [float(x) for x in np.ravel(p)]) for n, p in zip(names, params)]
    return spark.createDataFrame(rows, "name STRING, shape ARRAY<INT>, values ARRAY<DOUBLE>")


def training_loss(spark: SparkSession, folder: str) -> DataFrame:
    return M.loss_history(spark, fitted_model(spark, folder))


def predict_demand(spark: SparkSession, folder: str) -> DataFrame:
    model = fitted_model(spark, folder)
    return model.transform(_features(spark, folder)).select("h3_index", "demand", "predicted_demand")


def holdout_mse(spark: SparkSession, folder: str) -> DataFrame:
    model = fitted_model(spark, folder)
    scored = model.transform(split_cells(spark, folder))
    err = F.pow(F.col("predicted_demand") - F.col("demand"), 2)
    return scored.agg(
        F.sum((~F.col("is_test")).cast("long")).alias("n_train"),
        F.sum(F.col("is_test").cast("long")).alias("n_test"),
        F.avg(F.when(~F.col("is_test"), err)).alias("mse_train"),
        F.avg(F.when(F.col("is_test"), err)).alias("mse_test"),
    )

