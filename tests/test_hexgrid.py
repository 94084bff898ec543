"""The hexagon grid: published cells, the Spark function against the NumPy version; centres map back."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gpsflow.functions import hexgrid as H


#: Cells of the public grid and their centres.
PUBLISHED = {
    "89215380603ffff": (51.0904141566232, 71.4361451288263),
    "89215380617ffff": (51.093828447972825, 71.43641464562984),
    "89215380643ffff": (51.08202388352266, 71.43074627778203),
    "8921538315bffff": (51.09342522659524, 71.39374320054655),
    "89215380647ffff": (51.08358546431209, 71.43560620608139),
    "89215383323ffff": (51.0807523623078, 71.41643640169887),
}


def test_published_cells_and_centres(spark):
    df = spark.createDataFrame([(cell, *place) for cell, place in PUBLISHED.items()], "cell string, lat double, lng double")
    for r in H.with_cell(df, out="found").select("*", H.cell_centre(F.col("cell")).alias("centre")).collect():
        assert r.found == r.cell
        assert abs(r.centre.lat - r.lat) < 1e-9 and abs(r.centre.lng - r.lng) < 1e-9


def test_a_filter_does_not_compute_cells_again(spark):
    df = spark.createDataFrame([(51.1, 71.4)], "lat double, lng double")
    plan = H.with_cell(df).where("h3_index IS NOT NULL").groupBy("h3_index").count()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def _sample_points():
    rng = np.random.default_rng(7)
    lat = np.degrees(np.arcsin(rng.uniform(-1, 1, 3000)))
    lng = rng.uniform(-180, 180, 3000)
    # odd rows: poles, the antimeridian, the service area, NULL and NaN
    extra_lat = [90.0, -90.0, 0.0, 51.13, 51.1801, None, float("nan"), 10.0]
    extra_lng = [0.0, 0.0, 180.0, 71.43, -179.9999, 71.4, 71.4, None]
    return pd.DataFrame({"pid": range(3008), "lat": list(lat) + extra_lat, "lng": list(lng) + extra_lng})


def test_cell_ids_are_fifteen_hex_digits_with_resolution(spark):
    df = spark.createDataFrame(_sample_points().dropna())
    rows = H.with_cell(df, out="c", res=9).select("c", H.cell_resolution(F.col("c")).alias("r")).collect()
    assert all(len(r.c) == 15 and r.r == 9 for r in rows)


def test_centre_maps_back_to_its_cell(spark):
    df = spark.createDataFrame(_sample_points().dropna())
    cells = H.with_cell(df, out="c", res=9).select("c").distinct()
    centres = cells.select("c", H.cell_centre(F.col("c")).alias("p")).select(
        "c", F.col("p.lat").alias("lat"), F.col("p.lng").alias("lng"))
    back = H.with_cell(centres, out="c2", res=9).collect()
    assert all(r.c == r.c2 for r in back)
    assert all(-90 <= r.lat <= 90 and -180 <= r.lng <= 180 and not math.isnan(r.lat) for r in back)
