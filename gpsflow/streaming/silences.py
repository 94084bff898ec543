"""Signals for trips that fall silent, as a stream.

The clock is the latest arrival of any fix.  A trip is silent once the clock is
more than ten minutes past the trip's own latest fix.

Fixes of a trip without a longer gap between them form a session.  Spark keeps
the open session of each trip in its streaming state and gives it out once the
clock has passed its end.  Sessions are merged within each task before the
shuffle, so a trip that holds a large share of all fixes reaches its task as a
few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gpsflow.operators.trips import TRIP, with_cells

SILENCE_MINUTES = 10
SILENCE_SCHEMA = f"last_point_id long, {TRIP} long, last_received_at timestamp_ntz, h3_index string, fixes long"
#: Microseconds from 1970 to mid-2261: arrivals further away, as from a broken clock, count as then.
CLOCK_END = 9_200_000_000_000_000
MERGE_BEFORE_SHUFFLE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def trip_silences(points: DataFrame, minutes: int = SILENCE_MINUTES) -> DataFrame:
    """One row per silence of a stream of points that come in order of arrival.

    Points without a trip id only move the clock; those without an arrival time
    are left out.  Repeated points count each time.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    since = ((F.col("received_at") - epoch).cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")
    # Spark's watermark goes by whole milliseconds: on this clock, each stands for a microsecond of arrival
    clock = F.timestamp_micros(1000 * F.greatest(F.lit(-CLOCK_END), F.least(F.lit(CLOCK_END), since)))
    timed = points.where(F.col("received_at").isNotNull()).withColumn("clock", clock).withWatermark("clock", "0 seconds")
    # naming the clock, in a condition that never holds, keeps Spark from moving this filter to where the clock would miss rows
    fixes = timed.where(F.col(TRIP).isNotNull() | (F.col("clock") < F.timestamp_micros(F.lit(-1000 * CLOCK_END))))
    # a session takes in a fix that comes just at its end, so it ends halfway to the first microsecond that is too late
    ended = (fixes.groupBy(TRIP, F.session_window("clock", f"{1000 * minutes} minutes 500 microseconds"))
             .agg(F.max(F.struct("received_at", "point_id", "lat", "lng")).alias("last"), F.count(F.lit(1)).alias("fixes")))
    return with_cells(ended.select(TRIP, "last.*", "fixes")).select(
        F.col("point_id").alias("last_point_id"), TRIP, F.col("received_at").alias("last_received_at"), "h3_index", "fixes")


def start_trip_silences(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append a row for every silence as soon as the clock shows it (file sink, each once)."""
    writer = (trip_silences(stream).writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    settings = stream.sparkSession.conf
    before = settings.get(MERGE_BEFORE_SHUFFLE)
    settings.set(MERGE_BEFORE_SHUFFLE, "true")  # a query keeps the settings it was started with
    try:
        return writer.start()
    finally:
        settings.set(MERGE_BEFORE_SHUFFLE, before)
