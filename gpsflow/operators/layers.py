"""Tables behind the maps: route flows, demand heat and cell density.

Cell centres are computed last, on the few rows that survive the cut, and
always from the grid -- never from a mean of points.  Scalars (min, max,
threshold) are one-row aggregates attached by a broadcast cross join; their
size is one row by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gpsflow.functions.hexgrid import cell_centre
from gpsflow.operators.demand import HOT_QUANTILE, at_least_quantile
from gpsflow.operators.routes import OD, top_routes
from gpsflow.operators.trips import CELL


def with_centre(df: DataFrame, cell_col: str = CELL, lat: str = "lat", lng: str = "lng") -> DataFrame:
    c = cell_centre(F.col(cell_col))
    return df.withColumn("__c", c).withColumn(lat, F.col("__c.lat")).withColumn(lng, F.col("__c.lng")).drop("__c")


def min_max_scale(df: DataFrame, col: str, out: str = "normalized", keys=None) -> DataFrame:
    """(v - lo) / (hi - lo) over the rows given (per ``keys``); 0.0 when hi = lo."""
    aggs = [F.min(col).alias("_lo"), F.max(col).alias("_hi")]
    if keys:
        df = df.join(df.groupBy(*keys).agg(*aggs), keys)
    else:
        df = df.crossJoin(F.broadcast(df.agg(*aggs)))
    span = F.col("_hi") - F.col("_lo")
    return (df.withColumn(out, F.when(span == 0, F.lit(0.0))
                          .otherwise((F.col(col) - F.col("_lo")) / span).cast("double"))
            .drop("_lo", "_hi"))


def heat_layer(cell_values: DataFrame, value_col: str = "count", q: float = HOT_QUANTILE, keys=None) -> DataFrame:
    """Hot cells (value >= q-quantile), their centre and min-max weight."""
    hot = at_least_quantile(cell_values, value_col, q, keys)
    return with_centre(min_max_scale(hot, value_col, keys=keys))


def layer_center(layer: DataFrame) -> DataFrame:
    """Unweighted mean of the layer's cell centres."""
    return layer.agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"), F.count(F.lit(1)).alias("cells"))


def density_layer(cell_counts: DataFrame) -> DataFrame:
    """Every cell with its count and centre; no cut, no scaling."""
    return with_centre(cell_counts)


def od_flow_layer(od: DataFrame, n: int = 50) -> DataFrame:
    """Top ``n`` routes with endpoint centres, line weight 2 + count / max * 5 and a label."""
    top = top_routes(od, n).drop("rank")
    top = with_centre(top, "start_h3_index", "start_lat", "start_lng")
    top = with_centre(top, "end_h3_index", "end_lat", "end_lng")
    top = top.crossJoin(F.broadcast(top.agg(F.max("count").alias("_m"))))
    return top.select(
        *OD, "count", "start_lat", "start_lng", "end_lat", "end_lng",
        (F.lit(2.0) + F.col("count") / F.col("_m") * F.lit(5.0)).alias("weight"),
        F.concat(F.lit("Count: "), F.col("count").cast("string")).alias("tooltip"),
    )


def route_layer_center(flow: DataFrame) -> DataFrame:
    """Mean of both endpoint centres over the layer's routes."""
    return flow.agg(
        F.try_divide(F.sum("start_lat") + F.sum("end_lat"), 2 * F.count(F.lit(1))).alias("lat"),
        F.try_divide(F.sum("start_lng") + F.sum("end_lng"), 2 * F.count(F.lit(1))).alias("lng"),
    )
