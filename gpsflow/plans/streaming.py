"""Streaming and incremental queries over the point table.

The streaming queries read the point table's folder as a file stream and run
until every file present is processed (``availableNow``), then return the
table the job maintains.  A job's state has a fixed place for each folder, so a
rerun takes up where the last one ended.  The incremental queries load the points received
before a cutoff and then merge the points received since, as a scheduled
refresh would; each later run merges what has arrived after the last one.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gpsflow.operators import incremental as I
from gpsflow.operators.trips import with_cells
from gpsflow.session import job_path
from gpsflow.sources.tracks import read_points, table_path
from gpsflow.streaming import points as SP
from gpsflow.streaming.silences import SILENCE_SCHEMA, start_trip_silences
from gpsflow.streaming.tables import Ledger, VersionedTable

REFRESH_CUTOFF = dt.datetime(2026, 3, 16)  # points received before it form the first load
ARRIVED_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"
UPLOADED = "upload-"


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return SP.point_stream(spark, table_path(folder, "track_points"))


def _drain(job, spark: SparkSession, folder: str) -> DataFrame:
    job.start(_stream(spark, folder), available_now=True).awaitTermination()
    return job.result()


def streaming_cell_demand(spark: SparkSession, folder: str) -> DataFrame:
    return _drain(SP.CellDemandJob(spark, job_path(spark, "stream_cell_demand", folder)), spark, folder)


def streaming_window_demand(spark: SparkSession, folder: str) -> DataFrame:
    return _drain(SP.WindowDemandJob(spark, job_path(spark, "stream_window_demand", folder)), spark, folder)


def streaming_od_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return _drain(SP.RouteJob(spark, job_path(spark, "stream_od_matrix", folder)), spark, folder)


def streaming_sudden_turns(spark: SparkSession, folder: str) -> DataFrame:
    return _drain(SP.SuddenTurnJob(spark, job_path(spark, "stream_sudden_turns", folder)), spark, folder)


def streaming_physical_alerts(spark: SparkSession, folder: str) -> DataFrame:
    root = job_path(spark, "stream_physical_alerts", folder)
    out = os.path.join(root, "alerts")
    SP.start_physical_alerts(_stream(spark, folder), out, os.path.join(root, "_checkpoint"),
                             available_now=True).awaitTermination()
    return spark.read.parquet(out)


def trip_end_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every silence of a trip so far; its driver counts as free from then on."""
    root = job_path(spark, "trip_sessions", folder)
    out = os.path.join(root, "silences")
    start_trip_silences(_stream(spark, folder), out, os.path.join(root, "_checkpoint"), available_now=True).awaitTermination()
    return spark.read.schema(SILENCE_SCHEMA).parquet(out)


def arrivals(points: DataFrame, ledger: Ledger, cutoff: dt.datetime = REFRESH_CUTOFF) -> Iterator[tuple[str, DataFrame]]:
    """The points that no batch in ``ledger`` holds yet, as up to two new batches: received before ``cutoff``, and since.

    Points arrive in the order of (received_at, point_id).  A batch is named by the
    last one in it, so the newest name in the ledger tells how far points have been
    merged.  The ledger is read again for the second batch.  Batches of uploaded
    files in it, named by :data:`UPLOADED`, do not count.
    """
    arrived = F.struct("received_at", "point_id")
    early = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    for part in (points.where(early), points.where(~early)):
        merged = [name for name in ledger.batches() if not name.startswith(UPLOADED)]
        if merged:
            at, point_id = merged[-1].rsplit("-", 1)
            last = F.struct(F.to_timestamp_ntz(F.lit(at), F.lit(ARRIVED_FORMAT)).alias("received_at"), F.lit(int(point_id)).alias("point_id"))
            part = part.where(arrived > last)
        end = part.agg(F.max(arrived).alias("last")).select(F.date_format("last.received_at", ARRIVED_FORMAT), "last.point_id").first()
        if end[1] is not None:
            yield f"{end[0]}-{end[1]}", part


def merge_cell_table(points: DataFrame, root: str) -> DataFrame:
    """Upsert the points that are new since the last call into the stored cell sums; the cell feature table after it."""
    ledger = Ledger(points.sparkSession, root)
    sums = VersionedTable(points.sparkSession, root, "cell_sums", I.CELL_SUMS_SCHEMA, ledger)
    for name, new in arrivals(points, ledger):
        sums.write(I.merge_cell_sums(sums.current(), I.cell_sums(with_cells(new))), name)
        ledger.commit(name)
    return I.features_from_sums(sums.current())


def refresh_route_table(points: DataFrame, root: str, order_by: str = "azm") -> DataFrame:
    """Merge the points that are new since the last call into the stored routes and trip endpoints; the routes after it."""
    job = SP.RouteJob(points.sparkSession, root, order_by)
    for name, new in arrivals(points, job.ledger):
        job.apply(new, name)
        job.ledger.commit(name)
    return job.result()


def incremental_cell_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return merge_cell_table(read_points(spark, folder), job_path(spark, "cell_table_by_arrival", folder))


def incremental_route_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_route_table(read_points(spark, folder), job_path(spark, "route_table_by_arrival", folder))
