"""New uploads into everything at once: points, cell table, routes, predictions and driver allocation."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpsflow.operators import incremental as I
from gpsflow.operators.trips import CELL, with_cells
from gpsflow.plans.jobs import allocate_cells, fit_cells
from gpsflow.plans.streaming import UPLOADED, arrivals
from gpsflow.session import job_path
from gpsflow.sources.tracks import POINT_SCHEMA, read_lines, read_points, write_table
from gpsflow.sources.uploads import UploadStore
from gpsflow.streaming.points import RouteJob
from gpsflow.streaming.tables import AppendTable, VersionedTable

STORED_POINTS = T.StructType(POINT_SCHEMA.fields + [T.StructField(CELL, T.StringType())])
CELL_SUMS = T.StructType(I.CELL_SUMS_SCHEMA.fields + [T.StructField("added", T.LongType())])


def uploaded_points(lines: DataFrame) -> DataFrame:
    """Parsed upload lines as rows of the point table; file and line decide the id, so the order of loading doesn't matter."""
    return lines.select(F.xxhash64("file_name", "line_no").alias("point_id"), *POINT_SCHEMA.names[1:-1],
                        F.lit(None).cast("timestamp_ntz").alias("received_at"))


class PointTables:
    """The stored points with their cells, and the cell sums and routes made from them.

    All are written under the name of the batch that brought new points and count
    once the shared ledger holds that name, so a run that stopped half way is
    simply done again.  Only new points are read in full.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.routes = RouteJob(spark, root)
        self.ledger = self.routes.ledger
        self.points = AppendTable(spark, root, "points", STORED_POINTS, self.ledger)
        self.sums = VersionedTable(spark, root, "cell_sums", CELL_SUMS, self.ledger)

    def take_in(self, new: DataFrame, name: str) -> None:
        self.points.write(with_cells(new), name)
        cells = self.spark.read.schema(STORED_POINTS).parquet(os.path.join(self.points.path, f"batch={name}"))
        added = F.col("demand") if name.startswith(UPLOADED) else F.lit(0).cast("long")
        self.sums.write(I.merge_cell_sums(self.sums.current(), I.cell_sums(cells).withColumn("added", added)), name)
        routes, state = I.refresh_routes(self.routes.routes.current(), self.routes.state.current(), cells)
        self.routes.state.write(state, name)
        self.routes.routes.write(routes, name)
        self.ledger.commit(name)


def take_in_uploads(points: DataFrame, lines: DataFrame, root: str) -> PointTables:
    """Bring the tables at ``root`` up to date with ``points`` and with the upload files in ``lines`` that are new to them.

    Rejected lines go to the quarantine table of the :class:`UploadStore` beside them.
    """
    spark = points.sparkSession
    tables, uploads = PointTables(spark, root), UploadStore(spark, os.path.join(root, "uploads"))
    for name, new in arrivals(points, tables.ledger, dt.datetime.max):
        tables.take_in(new, name)
    uploads.load(lines)
    known = set(tables.ledger.batches())
    for batch in sorted(r.batch for r in uploads.ledger().select("batch").distinct().collect()):
        if UPLOADED + batch not in known:
            parsed = spark.read.parquet(os.path.join(uploads.points_path, f"batch={batch}"))
            tables.take_in(uploaded_points(parsed), UPLOADED + batch)
    return tables


def upload_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load new uploads, then renew the cell table, routes, demand predictions and driver allocation; the cell table."""
    out = job_path(spark, "upload_refresh", folder)
    tables = take_in_uploads(read_points(spark, folder), read_lines(spark, folder), f"{out}/tables")
    cells = I.features_from_sums(tables.sums.current())
    scored = fit_cells(spark, cells, out).transform(cells)
    write_table(scored.select(CELL, "demand", "predicted_demand"), f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions").where(F.col("predicted_demand").isNotNull())
    write_table(allocate_cells(spark, predictions), f"{out}/allocation")
    return cells
