"""Routes, safety rules, features, allocations and approximate queries against plain pandas versions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from conftest import read_pandas
from gpsflow.operators import allocation, demand
from gpsflow.plans import allocation as PA


def test_exact_allocation_places_the_whole_fleet(spark, small_dir):
    fleet = {r.plan_id: r.total_drivers for r in spark.read.parquet(f"{small_dir}/fleet_plans.parquet").collect()}
    plans = dict(read_pandas(small_dir, "demand_forecasts")[["run_id", "plan_id"]].drop_duplicates().values.tolist())
    for r in PA.exact_allocation(spark, small_dir).groupBy("run_id").agg(F.sum("driver_allocation").alias("n")).collect():
        assert r.n == fleet[plans[r.run_id]]


def test_a_run_that_adds_up_to_nothing_gets_no_drivers(spark):
    forecasts = spark.createDataFrame([(1, 1, 1, "a", 2.0), (2, 1, 1, "b", -2.0), (3, 2, 1, "a", 1.0)],
                                      "forecast_id long, run_id long, plan_id long, h3_index string, predicted_demand double")
    plans = spark.createDataFrame([(1, 10, 0, -5.0)], "plan_id long, total_drivers long, min_drivers_per_cell long, demand_threshold double")
    got = {r.forecast_id: r.driver_allocation for r in allocation.allocate_drivers(forecasts, plans).collect()}
    assert got == {1: 0, 2: 0, 3: 10}


def test_approximate_hot_cells_stay_within_a_percent_of_rank(spark):
    values = [(n, k, float((k * 7919) % n)) for n in range(1, 101) for k in range(n)]
    df = spark.createDataFrame(values, "run_id int, cell int, value double")
    got = demand.approx_at_least_quantile(df, "value", 0.6, ["run_id"]).toPandas().groupby("run_id").value.agg(["min", "size"])
    for n, v in pd.DataFrame(values, columns=["run", "cell", "value"]).groupby("run").value:
        low, high = v.quantile(0.59), v.quantile(0.61)
        assert got.loc[n, "min"] >= low and got.loc[n, "size"] >= (v >= high).sum()
