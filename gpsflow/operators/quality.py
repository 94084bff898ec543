"""Input validation and delivery checks on the raw point table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILED = ["randomized_id", "ts", "lat", "lng", "alt", "spd", "azm"]
LATE_AFTER_SECONDS = 600


def naive_seconds(col) -> F.Column:
    """Seconds since 1970-01-01 00:00 of a zone-less timestamp's clock reading."""
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return F.timestamp_diff("MICROSECOND", epoch, col) / 1e6


def point_quality_report(raw: DataFrame, columns=PROFILED) -> DataFrame:
    """Per column: rows, NULLs, NaNs and range (ignoring NULL and NaN) in one pass.

    Timestamps are measured as seconds since 1970-01-01 00:00 of their naive
    (zone-less) clock reading.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        dt = raw.schema[c].dataType
        is_double = isinstance(dt, (T.DoubleType, T.FloatType))
        v = naive_seconds(F.col(c).cast("timestamp_ntz")) if isinstance(dt, (T.TimestampType, T.TimestampNTZType)) \
            else F.col(c).cast("double")
        real = F.when(~F.isnan(F.col(c)), v) if is_double else v
        aggs += [
            F.sum(F.col(c).isNull().cast("long")).alias(f"{c}__nulls"),
            (F.sum(F.isnan(F.col(c)).cast("long")) if is_double else F.lit(0).cast("long")).alias(f"{c}__nans"),
            F.min(real).alias(f"{c}__lo"),
            F.max(real).alias(f"{c}__hi"),
        ]
    profile = F.array(*[F.struct(
        F.lit(c).alias("column"), F.col("rows").cast("long").alias("rows"),
        F.coalesce(F.col(f"{c}__nulls"), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.col(f"{c}__nans"), F.lit(0)).cast("long").alias("nans"),
        F.col(f"{c}__lo").cast("double").alias("lo"), F.col(f"{c}__hi").cast("double").alias("hi")) for c in columns])
    return raw.agg(*aggs).select(F.inline(profile))


def late_arrivals(points: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows received more than ``late_after_seconds`` after their device time."""
    delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at")) / 1e6
    return (points.where(F.col("ts").isNotNull())
            .select("point_id", "randomized_id", "ts", "received_at", delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > late_after_seconds))


def preview_points(points: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in file order (smallest point_id)."""
    return points.orderBy("point_id").limit(n)


def trip_summary(points: DataFrame) -> DataFrame:
    """Per non-NULL trip: rows, located rows, first and last fix time, span and mean known speed.

    A located row has both coordinates (NaN counts as missing); a known speed
    is non-negative (-1 marks an unknown speed).  One aggregation, combined
    map-side, so a trip of any size costs no single task more than its share.
    """
    real = {c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in ("lat", "lng", "spd")}
    spd = real["spd"]
    return (points.where(F.col("randomized_id").isNotNull())
            .groupBy("randomized_id")
            .agg(F.count(F.lit(1)).alias("points"),
                 F.count(F.when(real["lat"].isNotNull() & real["lng"].isNotNull(), 1)).alias("located_points"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.avg(F.when(spd >= 0, spd)).alias("mean_speed"))
            .withColumn("span_seconds",
                        (F.unix_micros(F.col("last_ts").cast("timestamp"))
                         - F.unix_micros(F.col("first_ts").cast("timestamp"))) / F.lit(1e6))
            .select("randomized_id", "points", "located_points", "first_ts", "last_ts", "span_seconds",
                    "mean_speed"))
