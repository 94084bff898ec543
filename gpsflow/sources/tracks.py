"""Reading GPS track points and writing the tables jobs produce.

Points are read with a declared schema, required columns are checked, and NaN
in measured columns becomes NULL: every rule downstream treats a NaN value as
missing, while Spark would otherwise let it win comparisons (``NaN > 120`` is
true) and spread through means.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpsflow.session import fresh_path, path_exists

POINT_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType(), False),
    T.StructField("randomized_id", T.LongType(), True),
    T.StructField("ts", T.TimestampNTZType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lng", T.DoubleType(), True),
    T.StructField("alt", T.DoubleType(), True),
    T.StructField("spd", T.DoubleType(), True),
    T.StructField("azm", T.DoubleType(), True),
    T.StructField("received_at", T.TimestampNTZType(), True),
])
POINT_COLUMNS = [f.name for f in POINT_SCHEMA.fields]
MEASURES = ["lat", "lng", "alt", "spd", "azm"]
REQUIRED = ["point_id", "randomized_id", "lat", "lng", "alt", "spd", "azm"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def check_columns(df: DataFrame, required=REQUIRED) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"track points lack required columns: {missing}")
    return df


def nan_to_null(df: DataFrame, columns=MEASURES) -> DataFrame:
    """Read NaN as missing in the given double columns."""
    return df.select(*[
        F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ])


def read_points_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The track point table as stored (NaN kept), columns cast by name."""
    df = spark.read.parquet(table_path(folder, "track_points"))
    check_columns(df)
    cols = []
    for f in POINT_SCHEMA.fields:
        if f.name in df.columns and isinstance(df.schema[f.name].dataType, T.TimestampType):
            # zone-aware input: keep its clock reading in the session time zone
            cols.append(F.to_timestamp_ntz(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias(f.name))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    """Track points with a declared schema and NaN read as NULL."""
    return nan_to_null(read_points_raw(spark, folder))


def read_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, "demand_forecasts"))
    return df.select(
        F.col("forecast_id").cast("long"),
        F.col("run_id").cast("long"),
        F.col("plan_id").cast("long"),
        F.col("made_at"),
        F.col("h3_index").cast("string"),
        F.nanvl(F.col("predicted_demand").cast("double"), F.lit(None).cast("double")).alias("predicted_demand"),
    )


def read_plans(spark: SparkSession, folder: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, "fleet_plans"))
    return df.select(
        F.col("plan_id").cast("long"),
        F.col("plan_name"),
        F.col("total_drivers").cast("long"),
        F.col("min_drivers_per_cell").cast("long"),
        F.col("demand_threshold").cast("double"),
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "track_lines"))


def stream_table(reader, path: str) -> DataFrame:
    """A table as a file stream, whether it is a folder of part files or a single file."""
    if path_exists(SparkSession.active(), path, folder=True):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the written table.

    Later jobs read the files instead of computing ``df`` again, and a lost
    executor costs only its unfinished tasks.  ``options`` go to the writer.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv_table(df: DataFrame, path: str) -> None:
    """CSV folder with a header line, NULL as an empty field, replacing earlier output.

    Doubles are written in their shortest round-trip form, so reading the
    folder back gives the same values.
    """
    (df.write.mode("overwrite")
       .option("header", True)
       .option("nullValue", "")
       .option("emptyValue", "")
       .csv(path))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.option("header", True).option("nullValue", "")
            .schema(schema).csv(path))


def write_json_layer(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)
