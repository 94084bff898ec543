"""Cells, trip order, trip endpoints and enriched tracks.

A trip is every point sharing a non-NULL ``randomized_id``.  Trip order is by
heading by default (azimuth ascending, missing last, ties by ``point_id``), as
the project orders trips; ``order_by="ts"`` orders by fix time instead.

One trip id can hold a large share of all rows (a shared device), so nothing
here puts a whole trip into one task:

* endpoints are a ``min_by`` / ``max_by`` aggregation, combined map-side;
* positions within a trip and previous points come from a global
  range-partitioned sort, so one trip spreads over many partitions (see
  ``with_previous``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gpsflow.functions.hexgrid import DEFAULT_RES, with_cell
from gpsflow.session import shared_folder
from gpsflow.sources.tracks import nan_to_null

TRIP = "randomized_id"
CELL = "h3_index"


def with_cells(df: DataFrame, res: int = DEFAULT_RES, out: str = CELL) -> DataFrame:
    """Add the resolution-``res`` cell of (lat, lng); NULL when either is NULL or NaN."""
    return with_cell(df, "lat", "lng", res, out)


def order_value(order_by: str) -> Column:
    c = F.col(order_by)
    return F.nanvl(c, F.lit(None).cast("double")) if order_by == "azm" else c


def order_key(order_by: str = "azm") -> Column:
    """Sort key of trip order: value ascending, missing last, ties by point_id."""
    v = order_value(order_by)
    return F.struct(v.isNull().alias("missing"), v.alias("value"), F.col("point_id").alias("point_id"))


def trip_endpoints(cells: DataFrame, order_by: str = "azm") -> DataFrame:
    """First and last located cell of each trip in trip order.

    ``cells`` holds point_id, randomized_id, the order column and h3_index.
    One row per non-NULL trip with at least one located point.
    """
    key = order_key(order_by)
    return (cells.where(F.col(TRIP).isNotNull() & F.col(CELL).isNotNull())
            .groupBy(TRIP)
            .agg(F.min_by(CELL, key).alias("start_h3_index"), F.max_by(CELL, key).alias("end_h3_index")))


def attach_endpoints(points: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Put each trip's start and end cell on its points; other points keep NULLs.

    A many-to-one left join on the trip id.  Adaptive execution broadcasts the
    endpoint table when its measured size allows and splits a hot trip's
    partition otherwise.
    """
    return points.join(endpoints, TRIP, "left").select(*points.columns, "start_h3_index", "end_h3_index")


def enrich_tracks(points: DataFrame, res: int = DEFAULT_RES, order_by: str = "azm") -> DataFrame:
    """Points with h3_index, start_h3_index and end_h3_index; every input row kept."""
    cells = with_cells(points, res)
    return attach_endpoints(cells, trip_endpoints(cells, order_by))


def trip_point_counts(points: DataFrame) -> DataFrame:
    """Rows per non-NULL trip (pre-aggregated map-side)."""
    return points.where(F.col(TRIP).isNotNull()).groupBy(TRIP).agg(F.count(F.lit(1)).alias("points"))


def with_previous(points: DataFrame, order_by: str = "azm", columns=("azm",)) -> DataFrame:
    """Every point of a trip with ``seq``, its 1-based place in trip order, and ``previous``.

    ``previous`` is a struct of the trip id and ``columns`` of the trip's point
    before this one, NULL on the first.  Rows with NULL trip id are left out.

    No step groups a trip into one task, however large the trip: a global sort
    spreads it over as many partitions as it needs, rows look back inside their
    own partition, and one row per partition carries over what the partitions
    before it end with.  The sorted rows are checkpointed, since sorting again
    could draw other partition bounds.
    """
    shared_folder(points.sparkSession)
    ordered = (nan_to_null(points).where(F.col(TRIP).isNotNull())
               .orderBy(TRIP, F.asc_nulls_last(order_by), "point_id")
               .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    here = F.struct(TRIP, *[c for c in columns if c != TRIP])
    last_trip_start = -F.max(F.struct(F.col(TRIP), (-F.col("_row")).alias("_minus")))["_minus"]
    ends = ordered.groupBy("_part").agg(F.max_by(here, "_row").alias("_end"),
                                        (F.max("_row") - last_trip_start + 1).alias("_tail"))
    seen = F.sum("_tail").over(Window.partitionBy(f"_end.{TRIP}").orderBy("_part"))
    by_part = Window.orderBy("_part")
    carried = (ends.withColumn("_seen", seen)
               .select("_part", F.lag("_end").over(by_part).alias("_carried"), F.lag("_seen").over(by_part).alias("_seen")))
    in_part = Window.partitionBy("_part").orderBy("_row")
    looked = ordered.join(F.broadcast(carried), "_part").withColumn("_before", F.lag(here).over(in_part))
    opens = F.when(~F.col(f"_before.{TRIP}").eqNullSafe(F.col(TRIP)), F.col("_row"))
    start = F.max(opens).over(in_part.rowsBetween(Window.unboundedPreceding, 0))
    before = F.coalesce("_before", "_carried")
    earlier = F.when(F.col(f"_carried.{TRIP}") == F.col(TRIP), F.col("_seen")).otherwise(0)
    return looked.select(*points.columns, (F.col("_row") - start + 1 + earlier).cast("long").alias("seq"),
                         F.when(before[TRIP] == F.col(TRIP), before).alias("previous"))


def trip_sequence(points: DataFrame, order_by: str = "azm") -> DataFrame:
    """point_id, randomized_id and the point's place ``seq`` in trip order."""
    return with_previous(points.select(*dict.fromkeys(["point_id", TRIP, order_by])), order_by, ()).select("point_id", TRIP, "seq")


def heading_change(points: DataFrame, order_by: str = "azm") -> DataFrame:
    """azm_prev and |azm - azm_prev| for every input row (NULL for NULL trips and first points)."""
    rows = points.select(*dict.fromkeys(["point_id", TRIP, "azm", order_by]))
    before = F.col("previous.azm")
    changed = with_previous(rows, order_by).select("point_id", before.alias("azm_prev"), F.abs(F.col("azm") - before).alias("azm_diff"))
    none = F.lit(None).cast("double")
    return changed.unionByName(rows.where(F.col(TRIP).isNull()).select("point_id", none.alias("azm_prev"), none.alias("azm_diff")))


def trip_cell_counts(cells: DataFrame) -> DataFrame:
    """Dwell: points per (trip, cell), both non-NULL."""
    return (cells.where(F.col(TRIP).isNotNull() & F.col(CELL).isNotNull())
            .groupBy(TRIP, CELL).agg(F.count(F.lit(1)).alias("count")))
