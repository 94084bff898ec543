"""Queries over cleaned fixes: rides, stops, speeds, published routes and missing drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gpsflow.operators import allocation as A
from gpsflow.operators import cleaning as C
from gpsflow.operators import paths as P
from gpsflow.operators import ride_time as RT
from gpsflow.operators import rides as R
from gpsflow.operators import trips as TR
from gpsflow.session import job_path
from gpsflow.sources.tracks import read_forecasts, read_plans, read_points, stored, write_table


def clean_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One row per real fix with its cell, written once for the steps that follow."""
    rows = C.repaired(read_points(spark, folder))
    return stored(TR.with_cells(C.unique_fixes(rows.where(F.col("reason").isNull()))), "clean_cells")


def split_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Single rides of every id, split at long silences; writes each fix with its ride for later jobs."""
    path = job_path(spark, "ride_fixes", folder)
    write_table(R.with_rides(clean_cells(spark, folder)), path)
    return R.rides(spark.read.parquet(path)).select(
        "ride_id", "randomized_id", "fixes", "started_at", "ended_at", "start_h3_index", "end_h3_index")


def frequent_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The ways that many rides share, as cells in driving order."""
    return P.frequent_paths(stored(R.with_rides(clean_cells(spark, folder)), "ride_fixes"))


def ride_time_forecast(spark: SparkSession, folder: str, learn_until: str = "2026-03-23 00:00:00") -> DataFrame:
    """Learn from the rides that ended before ``learn_until``, save the model and predict the rides that started later."""
    rides = stored(RT.described(split_rides(spark, folder)), "described_rides")
    cut = F.lit(learn_until).cast("timestamp_ntz")
    path = job_path(spark, "ride_time_model", folder)
    write_table(RT.fit_ride_times(rides.where(F.col("ended_at") < cut)), path)
    return RT.predict_ride_times(rides.where(F.col("started_at") >= cut), spark.read.parquet(path)).select(
        "ride_id", "start_h3_index", "end_h3_index", "started_at", "seconds", "predicted_seconds")


def trip_stops(spark: SparkSession, folder: str) -> DataFrame:
    return R.trip_stops(clean_cells(spark, folder))


def speed_profile(spark: SparkSession, folder: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Store the speeds of each day, then make the profile of the period from them."""
    path = job_path(spark, "daily_speeds", folder)
    write_table(R.daily_speeds(clean_cells(spark, folder)), path, partition_by=["day"])
    return stored_speed_profile(spark, folder, first_day, last_day)


def stored_speed_profile(spark: SparkSession, folder: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """The profile of any period (days inclusive, all by default) from the stored days, without reading the points."""
    schema = "h3_index string, hour long, fixes long, speeds binary, day date"
    days = spark.read.schema(schema).parquet(job_path(spark, "daily_speeds", folder))
    if first_day:
        days = days.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day:
        days = days.where(F.col("day") <= F.lit(last_day).cast("date"))
    return R.speed_profile(days)


def shareable_routes(spark: SparkSession, folder: str, least: int = 10) -> DataFrame:
    """Route flows of at least ``least`` trips a row; writes the number of withheld trips beside them."""
    ends = stored(TR.trip_endpoints(TR.with_cells(read_points(spark, folder))), "trip_endpoints")
    routes, withheld = R.shareable_routes(ends, least)
    write_table(withheld, job_path(spark, "withheld_trips", folder))
    return routes


def driver_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers allocated to each cell by every forecast against the vehicles last seen there."""
    forecasts = read_forecasts(spark, folder)
    moments = forecasts.groupBy("run_id").agg(F.min("made_at").cast("timestamp_ntz").alias("made_at"))
    return R.driver_gaps(A.allocate_drivers(forecasts, read_plans(spark, folder)), R.vehicles_present(clean_cells(spark, folder), moments))
