"""Rides, stops, speeds, published routes and missing drivers against plain pandas versions."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from gpsflow.functions.hexgrid import cell_centre
from gpsflow.operators.paths import frequent_paths
from gpsflow.operators.rides import rides, trip_stops, with_rides
from gpsflow.plans import rides as plans
from gpsflow.session import job_path

SILENCE = pd.Timedelta(minutes=10)


def centres(spark, cells):
    rows = spark.createDataFrame([(c,) for c in cells], "cell string").select("cell", cell_centre(F.col("cell")).alias("c")).collect()
    return {r.cell: (r.c.lat, r.c.lng) for r in rows}


def by_id(fixes):
    known = fixes.dropna(subset=["randomized_id", "ts"]).sort_values(["ts", "point_id"])
    return [(int(trip), list(rows.itertuples())) for trip, rows in known.groupby("randomized_id")]


def test_paths_count_a_ride_once_and_keep_directions_apart(spark):
    start = dt.datetime(2026, 3, 2)
    driven = {1: "abcabc", 2: "aabbc", 3: "cba", 4: "d"}
    rows = [(100 * trip + k, trip, start + dt.timedelta(seconds=k), c, 100 * trip) for trip, cells in driven.items() for k, c in enumerate(cells)]
    fixes = spark.createDataFrame(rows, "point_id long, randomized_id long, ts timestamp_ntz, h3_index string, ride_id long")
    assert [tuple(r) for r in frequent_paths(fixes).collect()] == [("a b c", 3, 2)]
    assert frequent_paths(fixes.limit(0)).count() == 0


def test_ride_times_are_no_worse_than_the_median(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = plans.ride_time_forecast(spark, folder).toPandas()
    driven = rides(spark.read.parquet(job_path(spark, "ride_fixes", folder))).where("start_h3_index != end_h3_index").toPandas()
    cut = pd.Timestamp("2026-03-23")
    assert sorted(got.ride_id) == sorted(driven.ride_id[driven.started_at >= cut]) and len(got) >= 200
    learned = driven[driven.ended_at < cut]
    median = ((learned.ended_at - learned.started_at) / pd.Timedelta(seconds=1)).median()
    assert np.isfinite(got.predicted_seconds).all() and (got.predicted_seconds >= 0).all() and len(learned) >= 500
    error, plain = (got.predicted_seconds - got.seconds).abs().mean(), (median - got.seconds).abs().mean()
    assert error <= plain


def test_ride_times_without_rides_to_learn_from(spark, small_dir):
    early = plans.ride_time_forecast(spark, small_dir, "2026-01-01 00:00:00").collect()
    assert early and all(r.predicted_seconds is None for r in early)
    assert plans.ride_time_forecast(spark, small_dir, "2027-01-01 00:00:00").count() == 0


def test_exactly_ten_minutes_do_not_split(spark):
    start = dt.datetime(2026, 3, 29, 1, 55)
    times = [0, 600, 1200.001, 1200.001, 5000]
    rows = [(k, 7, start + dt.timedelta(seconds=s), "a", 0.0) for k, s in enumerate(times)] + [(8, None, start, "a", 0.0), (9, 7, None, "a", 0.0)]
    fixes = spark.createDataFrame(rows, "point_id long, randomized_id long, ts timestamp_ntz, h3_index string, spd double")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # its clocks skip an hour in between
        assert sorted((r.ride_id, r.fixes) for r in rides(with_rides(fixes)).collect()) == [(0, 2), (2, 2), (4, 1)]
        assert sorted((r.stop_id, r.seconds) for r in trip_stops(fixes).collect()) == [(0, 600.0), (2, 0.0), (4, 0.0)]
        assert rides(with_rides(fixes.limit(0))).count() == trip_stops(fixes.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def check_speeds(got, fixes):
    groups = {k: np.sort(g.spd.to_numpy()) for k, g in fixes.groupby(["h3", fixes.ts.dt.hour])}
    assert {(r.h3_index, r.hour): r.fixes for r in got} == {k: len(v) for k, v in groups.items()} and len(got) == len(groups)
    for r in got:
        speeds = groups[r.h3_index, r.hour]
        for value, q in ((r.p15, 0.15), (r.p50, 0.5), (r.p85, 0.85)):
            low, high = (speeds[max(int(np.ceil(round(s * len(speeds), 9))) - 1, 0)] for s in (q - 0.01, q + 0.01))
            assert low <= value <= high
