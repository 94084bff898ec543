"""How long a ride takes, learned from earlier rides.

The model is one table of typical durations: per route, per distance and hour
of day, per distance, and over all rides.  A ride gets the duration of the
first of these groups in which enough rides were learned from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gpsflow.functions.distance import distance_km
from gpsflow.functions.hexgrid import cell_centre
from gpsflow.operators.rides import seconds_between
from gpsflow.operators.routes import OD

#: The groups, most specific first.
GROUPS = {"route": OD, "distance and hour": ["km", "hour"], "distance": ["km"], "all": []}
KEYS = [*OD, "km", "hour"]
ACCURACY = 10_000  # ranks of the medians are off by at most 1 in so many


def described(rides: DataFrame) -> DataFrame:
    """Rides between two different cells, with their seconds, whole kilometres between the cells and hour of day."""
    a, b = cell_centre(F.col("start_h3_index")), cell_centre(F.col("end_h3_index"))
    return (rides.where(F.col("start_h3_index") != F.col("end_h3_index"))
            .withColumns({"seconds": seconds_between(F.col("started_at"), F.col("ended_at")), "_a": a, "_b": b})
            .withColumns({"km": F.floor(distance_km(F.col("_a.lat"), F.col("_a.lng"), F.col("_b.lat"), F.col("_b.lng"))),
                          "hour": F.hour("started_at").cast("long")}).drop("_a", "_b"))


def fit_ride_times(rides: DataFrame, least: int = 30) -> DataFrame:
    """Median seconds of every group with at least ``least`` of the :func:`described` rides; "all" needs only one."""
    medians = F.percentile_approx("seconds", 0.5, ACCURACY).alias("typical")
    levels = [rides.groupBy(*keys).agg(medians, F.count("*").alias("learned")).where(F.col("learned") >= (least if keys else 1))
              .select(F.lit(name).alias("level"), *[F.col(k) if k in keys else F.lit(None).cast(rides.schema[k].dataType).alias(k) for k in KEYS],
                      "typical", "learned") for name, keys in GROUPS.items()]
    model = levels[0]
    for level in levels[1:]:
        model = model.unionByName(level)
    return model


def predict_ride_times(rides: DataFrame, model: DataFrame) -> DataFrame:
    """:func:`described` rides with ``predicted_seconds``; NULL only if the model learned from no ride."""
    found = []
    for n, (name, keys) in enumerate(GROUPS.items()):
        level = model.where(F.col("level") == name).select(*keys, F.col("typical").alias(f"_typical{n}"))
        # the last level is a single row at most
        rides = rides.join(level, keys, "left") if keys else rides.join(F.broadcast(level), F.lit(True), "left")
        found.append(f"_typical{n}")
    return rides.withColumn("predicted_seconds", F.coalesce(*found)).drop(*found)
