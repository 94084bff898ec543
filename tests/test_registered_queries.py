"""Registered queries against plain pandas versions, on the small tables and on odd rows."""

import os
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from conftest import read_pandas
from gpsflow.functions.hexgrid import cell_centre
from gpsflow.operators.safety import physical_anomalies
from gpsflow.plans import allocation, demand
from gpsflow.sources.tracks import MEASURES
from gpsflow.sources.uploads import parse_track_lines


def counts(df, *keys):
    return {tuple(r[k] for k in keys): r["count"] for r in df.collect()}


def centres(spark, cells):
    rows = spark.createDataFrame([(c,) for c in cells], "h3_index string").select("h3_index", cell_centre(F.col("h3_index")).alias("c")).collect()
    return {r.h3_index: (r.c.lat, r.c.lng) for r in rows}


def test_a_rerun_clears_runs_that_are_no_longer_eligible(spark, small_dir, tmp_path):
    shutil.copy(os.path.join(small_dir, "demand_forecasts.parquet"), tmp_path)
    plans = read_pandas(small_dir, "fleet_plans")
    for threshold in (0.0, 1e12, 0.0):
        plans.assign(demand_threshold=threshold).to_parquet(tmp_path / "fleet_plans.parquet")
        eligible = allocation.eligible_cells(spark, str(tmp_path)).count()
        assert allocation.allocate_drivers(spark, str(tmp_path)).count() == eligible and (eligible == 0) == (threshold > 0)


def test_layers_of_an_empty_table(spark, small_dir, tmp_path):
    read_pandas(small_dir, "track_points").head(0).to_parquet(tmp_path / "track_points.parquet")
    assert demand.heat_layer(spark, str(tmp_path)).count() == demand.od_flow_layer(spark, str(tmp_path)).count() == 0


def test_upload_times_are_clock_readings_in_every_time_zone(spark):
    # made-up upload; in Berlin summer time skips the second fix
    lines = ["randomized_id,lat,lng,alt,spd,azm,ts", "1,51.1,71.4,350,10,90,2026-03-29 01:30:00", "1,51.1,71.4,350,10,90,2026-03-29 02:30:00",
             "1,51.1,71.4,350,10,90,2026-02-30 02:30:00"]
    table = spark.createDataFrame([(k, "a.csv", k + 1, line) for k, line in enumerate(lines)], "line_id long, file_name string, line_no long, line string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Europe/Berlin", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert [str(r.ts) for r in parse_track_lines(table).orderBy("ts").collect()] == ["2026-03-29 01:30:00", "2026-03-29 02:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_values_that_are_not_numbers_are_no_anomaly(spark):
    nan = float("nan")
    rows = [(1, nan, nan), (2, 130.0, nan), (3, nan, 2001.0), (4, 120.0, 2000.0), (5, float("inf"), None), (6, None, None)]
    assert {r.point_id for r in physical_anomalies(spark.createDataFrame(rows, "point_id long, spd double, alt double")).collect()} == {2, 3, 5}
