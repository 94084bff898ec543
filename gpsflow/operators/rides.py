"""Rides, stops, speeds by hour and routes that are safe to publish, from cleaned fixes.

A device id can be in use for weeks and hold a large share of all fixes, so its
fixes are never ordered in one task.  They are ordered within each minute; one
row per id and minute tells what carries over from the minutes before, and an
id has no more of those rows than the period has minutes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gpsflow.functions.hexgrid import DEFAULT_RES, cell_parent
from gpsflow.operators.routes import OD
from gpsflow.operators.trips import CELL, TRIP

SILENCE_MINUTES = 10
SHARES = {"p15": 0.15, "p50": 0.5, "p85": 0.85}
SKETCH_SIZE = 1000  # ranks are off by about 0.3 % of a group's rows


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds with fractions from one clock reading to another, whatever the session's time zone."""
    return (end - start).cast("interval second").cast("decimal(18,6)").cast("double")


def longer_than(start: Column, end: Column, minutes: int) -> Column:
    return end - start > F.make_dt_interval(mins=F.lit(minutes))


def with_runs(fixes: DataFrame, breaks: Callable[[Column, Column], Column], compare=()) -> DataFrame:
    """Fixes with ``run`` (the point_id of the first fix of their run), ``run_no`` (the id's runs so far) and ``next_ts`` (of its next fix).

    Within an id, fixes go by ts, then point_id.  A run begins at the first one
    and wherever ``breaks(before, here)`` holds for two neighbours, given as
    structs of ts, point_id and the columns ``compare``.  ts and the id must not
    be NULL, and ``breaks`` must not give NULL.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    minute = (F.col("ts") - epoch).cast("interval minute").cast("long")
    inside = Window.partitionBy(TRIP, "_minute").orderBy("ts", "point_id")
    rows = (fixes.withColumns({"_minute": minute, "_here": F.struct("ts", "point_id", *compare)})
            .withColumns({"_before": F.lag("_here").over(inside), "_next": F.lead("ts").over(inside)}))
    begins = F.when(F.col("_before").isNotNull() & breaks(F.col("_before"), F.col("_here")), F.col("point_id"))
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("_begins", begins)
            .withColumns({"_run": F.last("_begins", ignorenulls=True).over(so_far), "_no": F.count("_begins").over(so_far)}))

    along = Window.partitionBy(TRIP).orderBy("_minute")
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    minutes = (rows.groupBy(TRIP, "_minute")
               .agg(F.min("_here").alias("first"), F.max(F.struct("_here", "_run", "_no")).alias("last"))
               .withColumn("before", F.lag("last._here").over(along)))
    first_begins = F.when(F.col("before").isNull() | breaks(F.col("before"), F.col("first")), F.col("first.point_id"))
    begun = F.col("begun").isNotNull().cast("long")
    carried = (minutes.withColumn("begun", first_begins)
               .withColumns({"at_end": F.coalesce("last._run", "begun"), "runs": F.col("last._no") + begun})
               .select(TRIP, "_minute", F.coalesce("begun", F.last("at_end", ignorenulls=True).over(earlier)).alias("_carried"),
                       (F.coalesce(F.sum("runs").over(earlier), F.lit(0)) + begun).alias("_runs"),
                       F.lead("first.ts").over(along).alias("_following")))
    return rows.join(carried, [TRIP, "_minute"]).select(
        *fixes.columns, F.coalesce("_run", "_carried").alias("run"), (F.col("_no") + F.col("_runs")).alias("run_no"),
        F.coalesce("_next", "_following").alias("next_ts"))


def with_rides(fixes: DataFrame, silence: int = SILENCE_MINUTES) -> DataFrame:
    """Fixes that have an id and a time, with ``ride_id``: a new ride begins after more than ``silence`` minutes without a fix."""
    known = fixes.where(F.col(TRIP).isNotNull() & F.col("ts").isNotNull())
    return (with_runs(known, lambda before, here: longer_than(before["ts"], here["ts"], silence))
            .withColumnRenamed("run", "ride_id").drop("run_no", "next_ts"))


def rides(fixes: DataFrame) -> DataFrame:
    """One row per ride of :func:`with_rides`: its fixes, times and end cells."""
    order = F.struct("ts", "point_id")
    return fixes.groupBy("ride_id", TRIP).agg(
        F.count("*").alias("fixes"), F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.min_by(CELL, order).alias("start_h3_index"), F.max_by(CELL, order).alias("end_h3_index"))


def trip_stops(fixes: DataFrame, silence: int = SILENCE_MINUTES) -> DataFrame:
    """Where and how long vehicles stand: longest runs of fixes at speed 0 without a longer silence.

    A stop lasts until the id's next fix, or until its own last one if a
    silence follows.  Fixes without id, time or speed are left out.
    """
    known = (fixes.where(F.col(TRIP).isNotNull() & F.col("ts").isNotNull() & F.col("spd").isNotNull())
             .select("point_id", TRIP, "ts", CELL, (F.col("spd") == 0).alias("standing")))
    runs = with_runs(known, lambda before, here: longer_than(before["ts"], here["ts"], silence) | (before["standing"] != here["standing"]),
                     ["standing"])
    order = F.struct("ts", "point_id")
    stops = runs.where("standing").groupBy(F.col("run").alias("stop_id"), TRIP).agg(
        F.min_by(CELL, order).alias(CELL), F.count("*").alias("fixes"), F.min("ts").alias("started_at"),
        F.max("ts").alias("last"), F.max_by("next_ts", order).alias("next"))
    ended = F.when(~longer_than(F.col("last"), F.col("next"), silence), F.col("next")).otherwise(F.col("last"))
    return (stops.withColumn("ended_at", ended).withColumn("seconds", seconds_between(F.col("started_at"), F.col("ended_at")))
            .select("stop_id", TRIP, CELL, "fixes", "started_at", "ended_at", "seconds"))


def daily_speeds(fixes: DataFrame) -> DataFrame:
    """Per day, cell and hour: the number of fixes with a speed and a mergeable sketch of their speeds."""
    return (fixes.where(F.col("ts").isNotNull() & F.col("spd").isNotNull())
            .groupBy(F.to_date("ts").alias("day"), CELL, F.hour("ts").cast("long").alias("hour"))
            .agg(F.count("*").alias("fixes"), F.kll_sketch_agg_double("spd", SKETCH_SIZE).alias("speeds")))


def speed_profile(days: DataFrame) -> DataFrame:
    """Typical speeds per cell and hour of day over all rows of :func:`daily_speeds` given."""
    merged = days.groupBy(CELL, "hour").agg(F.sum("fixes").alias("fixes"), F.kll_merge_agg_double("speeds", SKETCH_SIZE).alias("speeds"))
    return merged.select(CELL, "hour", "fixes", *[F.kll_sketch_get_quantile_double("speeds", F.lit(q)).alias(name) for name, q in SHARES.items()])


def shareable_routes(endpoints: DataFrame, least: int = 10, finest: int = DEFAULT_RES, coarsest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Routes that at least ``least`` trips share, and the number of trips withheld.

    Trips on rarer routes are counted again between the parents of their cells,
    one resolution coarser each time.  Only counts per route move on, never trips.
    """
    left = endpoints.groupBy(*OD).agg(F.count("*").alias("trips"))
    released = []
    for res in range(finest, coarsest - 1, -1):
        released.append(left.where(F.col("trips") >= least).select(F.lit(res).cast("long").alias("res"), *OD, "trips"))
        left = left.where(F.col("trips") < least)
        if res > coarsest:
            left = left.groupBy(*[cell_parent(F.col(c), res).alias(c) for c in OD]).agg(F.sum("trips").alias("trips"))
    routes = released[0]
    for more in released[1:]:
        routes = routes.unionByName(more)
    return routes, left.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("withheld"))


def vehicles_present(fixes: DataFrame, moments: DataFrame, minutes: int = SILENCE_MINUTES) -> DataFrame:
    """Vehicles last seen in each cell at given moments (run_id, made_at).

    Only fixes that had arrived by then and are less than ``minutes`` old count.
    Fixes meet the moments of their own stretch of that length and of the next
    one, so no fix is compared with all moments.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def stretch(at):
        return F.floor((at - epoch).cast("interval minute").cast("long") / minutes)

    asked = moments.select("run_id", "made_at", F.explode(F.array(stretch(F.col("made_at")), stretch(F.col("made_at")) - 1)).alias("_stretch"))
    known = (fixes.where(F.col(TRIP).isNotNull() & F.col("ts").isNotNull())
             .select("point_id", TRIP, "ts", "received_at", CELL, stretch(F.col("ts")).alias("_stretch")))
    seen = known.join(asked, "_stretch").where((F.col("received_at") <= F.col("made_at")) & (F.col("ts") <= F.col("made_at"))
                                               & (F.col("made_at") - F.col("ts") < F.make_dt_interval(mins=F.lit(minutes))))
    return (seen.groupBy("run_id", TRIP).agg(F.max_by(CELL, F.struct("ts", "point_id")).alias(CELL))
            .groupBy("run_id", CELL).agg(F.count("*").alias("present")))


def driver_gaps(allocations: DataFrame, present: DataFrame) -> DataFrame:
    """Drivers allocated to each cell against the vehicles there; cells with neither are left out."""
    wanted = allocations.groupBy("run_id", F.lower(F.trim(F.col(CELL), F.lit(" \t\r\n"))).alias(CELL)).agg(F.sum("driver_allocation").cast("long").alias("wanted"))
    both = wanted.join(present, ["run_id", CELL], "full").select(
        "run_id", CELL, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("wanted", "present")])
    return both.where((F.col("wanted") != 0) | (F.col("present") != 0)).withColumn("gap", F.col("wanted") - F.col("present"))
