"""Spark queries against their reference SQL run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from gpsflow import reference_sql
from gpsflow.plans import allocation as PA
from gpsflow.plans import demand as PD
from gpsflow.plans import jobs as PJ
from gpsflow.plans import tracks as PT

QUERIES = {
    "physical_anomalies": PT.physical_anomalies,
    "late_arrivals": PJ.late_arrivals,
    "preview_points": PJ.preview_points,
    "cell_value_sum": PD.cell_value_sum,
    "eligible_cells": PA.eligible_cells,
    "allocate_predicted": PA.allocate_predicted,
    "trip_summary": PJ.trip_summary,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    con = duckdb.connect()
    for table in ("track_points", "demand_forecasts", "fleet_plans"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    sql = reference_sql.QUERIES[name]
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    got = QUERIES[name](spark, folder).select(*cols).collect()
    assert _rows(got) == _rows(want)
