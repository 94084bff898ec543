"""Mergeable per-cell and per-trip state, so new points update tables instead of recomputing them.

Each table holds partial aggregates that combine by addition, minimum or
maximum, so merging a batch is a union with the stored rows of the keys the
batch touches, then one group-by:

* cell counts and windowed cell counts: sums of counts;
* cell features: per measure a sum and a count of present values, and the
  count of rows with a trip id; means are read off as sum / count;
* trip state: the trip's first and last located point in heading order (as
  ordered structs, so min / max merge them) and its point count.  A batch
  that moves a trip's endpoint takes the trip's old point count off its old
  route and adds the new count to the new route, so the route table is
  merged from a small delta instead of being rebuilt from all trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpsflow.operators.trips import CELL, TRIP, order_value
from gpsflow.sources.tracks import MEASURES

OD = ["start_h3_index", "end_h3_index"]
WINDOW = "15 minutes"

CELL_COUNT_SCHEMA = T.StructType([T.StructField(CELL, T.StringType()), T.StructField("count", T.LongType())])
WINDOW_COUNT_SCHEMA = T.StructType([T.StructField(CELL, T.StringType()),
                                    T.StructField("window_start", T.TimestampNTZType()),
                                    T.StructField("count", T.LongType())])
CELL_SUMS_SCHEMA = T.StructType(
    [T.StructField(CELL, T.StringType())]
    + [f for c in MEASURES for f in (T.StructField(f"{c}_sum", T.DoubleType()), T.StructField(f"{c}_n", T.LongType()))]
    + [T.StructField("demand", T.LongType())])
_END = T.StructType([T.StructField("missing", T.BooleanType()), T.StructField("value", T.DoubleType()),
                     T.StructField("point_id", T.LongType()), T.StructField("cell", T.StringType())])
TRIP_STATE_SCHEMA = T.StructType([T.StructField(TRIP, T.LongType()), T.StructField("first", _END),
                                  T.StructField("last", _END), T.StructField("points", T.LongType())])
ROUTE_SCHEMA = T.StructType([T.StructField(OD[0], T.StringType()), T.StructField(OD[1], T.StringType()),
                             T.StructField("count", T.LongType())])


def merge_counts(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Add new counts to stored ones by key."""
    return stored.unionByName(new).groupBy(*keys).agg(F.sum("count").cast("long").alias("count"))


def cell_counts(cells: DataFrame) -> DataFrame:
    return cells.where(F.col(CELL).isNotNull()).groupBy(CELL).agg(F.count(F.lit(1)).alias("count"))


def window_counts(cells: DataFrame, length: str = WINDOW) -> DataFrame:
    """Rows per (cell, window of fix time); rows without ts or cell are left out."""
    return (cells.where(F.col(CELL).isNotNull() & F.col("ts").isNotNull())
            .groupBy(CELL, F.window("ts", length).start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("count")))


def cell_sums(cells: DataFrame) -> DataFrame:
    """Per cell: sum and count of each present measure, and rows with a trip id."""
    aggs = []
    for c in MEASURES:
        v = F.nanvl(F.col(c), F.lit(None).cast("double"))
        aggs += [F.sum(v).alias(f"{c}_sum"), F.count(v).alias(f"{c}_n")]
    return cells.where(F.col(CELL).isNotNull()).groupBy(CELL).agg(*aggs, F.count(TRIP).alias("demand"))


def merge_cell_sums(stored: DataFrame, new: DataFrame) -> DataFrame:
    aggs = [F.sum(c).cast(stored.schema[c].dataType).alias(c) for c in stored.columns if c != CELL]
    return stored.unionByName(new).groupBy(CELL).agg(*aggs)


def features_from_sums(sums: DataFrame) -> DataFrame:
    """The cell feature table (means, demand, then any further columns) from stored sums."""
    more = [c for c in sums.columns if c not in CELL_SUMS_SCHEMA.names]
    return sums.select(CELL, *[(F.col(f"{c}_sum") / F.col(f"{c}_n")).alias(c) for c in MEASURES],
                       F.col("demand").cast("long").alias("demand"), *more)


def trip_state(cells: DataFrame, order_by: str = "azm") -> DataFrame:
    """Per trip: first and last located point in trip order, and all its rows."""
    v = order_value(order_by)
    end = F.when(F.col(CELL).isNotNull(),
                 F.struct(v.isNull().alias("missing"), v.cast("double").alias("value"),
                          F.col("point_id").alias("point_id"), F.col(CELL).alias("cell")))
    return (cells.where(F.col(TRIP).isNotNull()).groupBy(TRIP)
            .agg(F.min(end).alias("first"), F.max(end).alias("last"), F.count(F.lit(1)).alias("points")))


def merge_trip_state(stored_touched: DataFrame, new: DataFrame) -> DataFrame:
    return (stored_touched.unionByName(new).groupBy(TRIP)
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 F.sum("points").cast("long").alias("points")))


def _routes_of(state: DataFrame, sign: int) -> DataFrame:
    return (state.where(F.col("first").isNotNull())
            .select(F.col("first.cell").alias(OD[0]), F.col("last.cell").alias(OD[1]),
                    (F.col("points") * F.lit(sign)).cast("long").alias("count")))


def refresh_routes(routes: DataFrame, state: DataFrame, batch_cells: DataFrame,
                   order_by: str = "azm") -> tuple[DataFrame, DataFrame]:
    """Merge a batch of points into (route table, trip state); returns both new tables.

    Only trips the batch touches are read from the stored state.
    """
    new = trip_state(batch_cells, order_by)
    touched = new.select(TRIP)
    old = state.join(touched, TRIP, "left_semi")
    merged = merge_trip_state(old, new)
    delta = _routes_of(old, -1).unionByName(_routes_of(merged, 1))
    new_routes = merge_counts(routes, delta, OD).where(F.col("count") != 0)
    new_state = state.join(touched, TRIP, "left_anti").unionByName(merged)
    return new_routes, new_state
