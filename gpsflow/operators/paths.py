"""Stretches of road that many rides share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gpsflow.operators.rides import with_runs
from gpsflow.operators.trips import CELL, TRIP
from gpsflow.sources.tracks import stored

PLACE = [TRIP, "no"]


def visits(fixes: DataFrame) -> DataFrame:
    """The cells each ride passes: one row per stay in a cell, numbered along the id (``no``)."""
    stays = with_runs(fixes.select("point_id", TRIP, "ts", CELL, "ride_id"),
                      lambda before, here: (before["ride_id"] != here["ride_id"]) | (before[CELL] != here[CELL]), ["ride_id", CELL])
    return stays.where(F.col("run") == F.col("point_id")).select(TRIP, F.col("run_no").alias("no"), "ride_id", CELL)


def frequent_paths(fixes: DataFrame, least: int = 2, share: int = 1000) -> DataFrame:
    """Longest stretches of two or more successive cells that enough rides share.

    ``fixes`` have a cell and a ``ride_id``.  Enough is ``least`` rides and one
    ``share``-th of all.  Stretches grow by a cell a round, until none is shared
    by enough rides: a longer one can only be frequent if both stretches that it
    is made of are, so each round reads only where those occur.  A stretch is
    known by the first place where it occurs, whatever its length, and its cells
    are looked up at the end.  One that is part of a longer frequent stretch is
    left out.  Without any fix there are no rows.
    """
    passed = stored(visits(fixes), "visits")
    enough = max(least, -(-passed.select("ride_id").distinct().count() // share))
    found, length = [], 1
    places, frequent = passed.withColumnRenamed(CELL, "stretch"), None
    while True:
        after = places.select(TRIP, (F.col("no") - 1).alias("no"), "ride_id", F.col("stretch").alias("tail"))
        longer = places.withColumnRenamed("stretch", "head").join(after, [*PLACE, "ride_id"])
        # rides first: one that drives a stretch many times counts once
        counted = (longer.groupBy("head", "tail", "ride_id").agg(F.min(F.struct(*PLACE)).alias("first"))
                   .groupBy("head", "tail").agg(F.count("*").alias("rides"), F.min("first").alias("stretch")))
        shared = stored(counted.where(F.col("rides") >= enough), "frequent_stretches")
        if frequent is not None:
            parts = shared.select(F.col("head").alias("stretch")).union(shared.select("tail"))
            found.append(frequent.join(parts, "stretch", "left_anti").select("stretch", "rides", F.lit(length).cast("long").alias("cells")))
        if shared.isEmpty():
            break
        length += 1
        places = stored(longer.join(shared, ["head", "tail"]).select(*PLACE, "ride_id", "stretch"), "stretch_places")
        frequent = shared
    if not found:
        return passed.limit(0).select(F.col(CELL).alias("path"), F.col("no").alias("cells"), F.col("no").alias("rides"))
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    steps = whole.select("stretch", "rides", "cells", f"stretch.{TRIP}",
                         F.explode(F.sequence("stretch.no", F.col("stretch.no") + F.col("cells") - 1)).alias("no"))
    in_order = F.array_sort(F.collect_list(F.struct("no", CELL)))
    return (steps.join(passed, PLACE).groupBy("stretch", "rides", "cells").agg(in_order[CELL].alias("path"))
            .select(F.array_join("path", " ").alias("path"), "cells", "rides"))
