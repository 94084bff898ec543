"""Streaming jobs over arriving GPS fixes.

Fixes arrive as files of the point table's schema.  Each job is a Structured
Streaming query whose micro-batches merge into durable tables (see
``tables``): the source offsets live in the query's checkpoint, and every
table write is committed under the micro-batch id, so a restart resumes from
the last committed batch and a replayed batch writes nothing twice.

* cell demand: running point count per cell;
* window demand: point count per cell and 15-minute window of fix time, late
  rows included however late (no watermark drops them); stored by day, and a
  batch rewrites only the days it touches;
* physical alerts: fixes above the speed or altitude limit, appended by the
  file sink, which commits each batch once;
* OD matrix: per-trip endpoint state; a batch moves a trip's points from its
  old route to its new one;
* sudden turns: a late point changes the previous heading of its neighbours,
  so the flags of every trip a batch touches are recomputed from the stored
  points of those trips and replace the trip's earlier flags.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gpsflow.operators import incremental as I
from gpsflow.operators import safety as S
from gpsflow.operators.trips import CELL, TRIP, with_cells
from gpsflow.sources.tracks import POINT_SCHEMA, nan_to_null, stream_table
from gpsflow.streaming.tables import AppendTable, Ledger, PartitionedVersionedTable, VersionedTable

ALERT_COLUMNS = ["point_id", "randomized_id", "h3_index", "ts", "received_at", "spd", "alt"]
TURN_SCHEMA = T.StructType([T.StructField("point_id", T.LongType()), T.StructField(TRIP, T.LongType()),
                            T.StructField("azm", T.DoubleType()), T.StructField("azm_prev", T.DoubleType()),
                            T.StructField("azm_diff", T.DoubleType())])
TURN_POINT_SCHEMA = T.StructType([T.StructField("point_id", T.LongType()), T.StructField(TRIP, T.LongType()),
                                  T.StructField("azm", T.DoubleType())])


def point_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of point files landing in the folder ``path`` (or the one file there), typed and with NaN read as missing."""
    reader = spark.readStream.schema(POINT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return nan_to_null(stream_table(reader, path))


def _run(stream: DataFrame, handle: Callable[[DataFrame, str], None], ledger: Ledger, checkpoint: str,
         available_now: bool) -> StreamingQuery:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        name = str(batch_id)
        if ledger.has(name):
            return
        batch = batch.persist()
        try:
            handle(batch, name)
        finally:
            batch.unpersist()
        ledger.commit(name)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class CellDemandJob:
    """Running point count per cell."""

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = Ledger(spark, root)
        self.counts = VersionedTable(spark, root, "cell_counts", I.CELL_COUNT_SCHEMA, self.ledger)
        self.checkpoint = os.path.join(root, "_checkpoint")

    def apply(self, batch: DataFrame, name: str) -> None:
        new = I.cell_counts(with_cells(batch.select("lat", "lng")))
        self.counts.write(I.merge_counts(self.counts.current(), new, [CELL]), name)

    def start(self, stream: DataFrame, available_now: bool = False) -> StreamingQuery:
        return _run(stream, self.apply, self.ledger, self.checkpoint, available_now)

    def result(self) -> DataFrame:
        return self.counts.current()


class WindowDemandJob(CellDemandJob):
    """Point count per cell and 15-minute window of fix time, stored by day of the window.

    A batch rewrites only the days its rows fall in, so late rows reopen their
    own day and the rest of the table is left as it is.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = Ledger(spark, root)
        schema = T.StructType(I.WINDOW_COUNT_SCHEMA.fields + [T.StructField("day", T.DateType())])
        self.counts = PartitionedVersionedTable(spark, root, "window_counts", schema, "day", self.ledger)
        self.checkpoint = os.path.join(root, "_checkpoint")

    def apply(self, batch: DataFrame, name: str) -> None:
        new = I.window_counts(with_cells(batch.select("ts", "lat", "lng"))) \
            .withColumn("day", F.to_date("window_start")).persist()
        try:
            days = new.select(F.col("day").cast("string")).distinct()
            stored = self.counts.current(days)
            merged = I.merge_counts(stored.drop("day"), new.drop("day"), [CELL, "window_start"])
            self.counts.write(merged.withColumn("day", F.to_date("window_start")), name)
        finally:
            new.unpersist()

    def result(self) -> DataFrame:
        return self.counts.current().drop("day")


class RouteJob:
    """Origin-destination matrix kept current from per-trip endpoint state."""

    def __init__(self, spark: SparkSession, root: str, order_by: str = "azm"):
        self.order_by = order_by
        self.ledger = Ledger(spark, root)
        self.routes = VersionedTable(spark, root, "routes", I.ROUTE_SCHEMA, self.ledger)
        self.state = VersionedTable(spark, root, "trip_state", I.TRIP_STATE_SCHEMA, self.ledger)
        self.checkpoint = os.path.join(root, "_checkpoint")

    def apply(self, batch: DataFrame, name: str) -> None:
        cells = with_cells(batch.select("point_id", TRIP, self.order_by, "lat", "lng")).persist()
        try:
            routes, state = I.refresh_routes(self.routes.current(), self.state.current(), cells, self.order_by)
            self.state.write(state, name)
            self.routes.write(routes, name)
        finally:
            cells.unpersist()

    def start(self, stream: DataFrame, available_now: bool = False) -> StreamingQuery:
        return _run(stream, self.apply, self.ledger, self.checkpoint, available_now)

    def result(self) -> DataFrame:
        return self.routes.current()


class SuddenTurnJob:
    """Sudden-turn flags, revised for every trip a batch touches."""

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = Ledger(spark, root)
        self.points = AppendTable(spark, root, "turn_points", TURN_POINT_SCHEMA, self.ledger)
        self.flags = VersionedTable(spark, root, "turn_flags", TURN_SCHEMA, self.ledger)
        self.checkpoint = os.path.join(root, "_checkpoint")

    def apply(self, batch: DataFrame, name: str) -> None:
        new = batch.where(F.col(TRIP).isNotNull()).select("point_id", TRIP, "azm")
        stored = self.points.current()
        self.points.write(new, name)
        touched = new.select(TRIP).distinct()
        trips = stored.join(touched, TRIP, "left_semi").unionByName(new)
        flags = S.sudden_turns(trips).select(*[f.name for f in TURN_SCHEMA.fields])
        kept = self.flags.current().join(touched, TRIP, "left_anti")
        self.flags.write(kept.unionByName(flags), name)

    def start(self, stream: DataFrame, available_now: bool = False) -> StreamingQuery:
        return _run(stream, self.apply, self.ledger, self.checkpoint, available_now)

    def result(self) -> DataFrame:
        return self.flags.current()


def start_physical_alerts(stream: DataFrame, out_path: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Append an alert for every arriving fix over the speed or altitude limit (file sink, exactly once)."""
    alerts = with_cells(S.physical_anomalies(stream)).select(*ALERT_COLUMNS)
    writer = (alerts.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
