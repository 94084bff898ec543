"""Fleet allocation queries over forecast runs and their plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpsflow.operators import allocation as A
from gpsflow.operators import dispatch as D
from gpsflow.session import job_path
from gpsflow.sources.tracks import read_forecasts, read_plans, stored


def _inputs(spark, folder):
    return read_forecasts(spark, folder), read_plans(spark, folder)


def eligible_cells(spark: SparkSession, folder: str) -> DataFrame:
    f, p = _inputs(spark, folder)
    return A.eligible_rows(f, p).select("forecast_id", "run_id", "h3_index", "predicted_demand")


def allocate_predicted(spark: SparkSession, folder: str) -> DataFrame:
    return A.allocate_predicted(*_inputs(spark, folder))


def allocation_floor(spark: SparkSession, folder: str) -> DataFrame:
    return A.allocation_floor(*_inputs(spark, folder))


def write_allocations(alloc: DataFrame, runs: DataFrame, path: str) -> None:
    """Replace the allocations of ``runs`` (run_id) in the table at ``path``; other runs keep theirs.

    A run without any allocation is written as a row of NULLs, so that nothing is
    left of what it had before.
    """
    rows = runs.distinct().join(alloc, "run_id", "left").select(*alloc.columns)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)


def read_allocations(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """All allocations in a table that :func:`write_allocations` wrote."""
    return spark.read.schema(schema).parquet(path).where(F.col("forecast_id").isNotNull()).select(*schema.names)


def allocate_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate every run and write the allocations as a table keyed by run."""
    forecasts, plans = _inputs(spark, folder)
    alloc = A.allocate_drivers(forecasts, plans)
    path = job_path(spark, "allocations", folder)
    runs = forecasts.select("run_id").distinct()
    write_allocations(alloc, runs, path)
    return read_allocations(spark, alloc.schema, path).join(runs, "run_id", "left_semi").select(*alloc.columns)


def top_allocations(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_allocations(A.allocate_drivers(*_inputs(spark, folder)))


def allocation_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    f, p = _inputs(spark, folder)
    return A.allocation_shortfall(f, p, A.allocate_drivers(f, p))


def exact_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return A.exact_allocation(*_inputs(spark, folder))


def driver_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Which drivers go from which cell to which when a plan's next allocation takes effect."""
    forecasts, plans = _inputs(spark, folder)
    return D.driver_moves(stored(A.exact_allocation(forecasts, plans), "exact_allocation"), forecasts)
