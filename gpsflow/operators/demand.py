"""Observed demand per cell, cell features and quantile thresholds.

Quantiles are exact and linearly interpolated (``percentile``), taken over
cells or routes rather than points.  The exact aggregate keeps one entry per
distinct value, which stays small for integer counts; the ``approx_*``
variants use ``percentile_approx`` for very many distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gpsflow.operators.trips import CELL, TRIP
from gpsflow.sources.tracks import MEASURES

HOT_QUANTILE = 0.6
RARE_QUANTILE = 0.05


def cell_demand(cells: DataFrame) -> DataFrame:
    """Rows per non-NULL cell (rows with NULL trip id included)."""
    return cells.where(F.col(CELL).isNotNull()).groupBy(CELL).agg(F.count(F.lit(1)).alias("count"))


def cell_features(cells: DataFrame) -> DataFrame:
    """Per cell: means of the five measures (NULL/NaN skipped) and demand = rows with a trip id."""
    aggs = [F.avg(F.nanvl(F.col(c), F.lit(None).cast("double"))).alias(c) for c in MEASURES]
    return (cells.where(F.col(CELL).isNotNull()).groupBy(CELL)
            .agg(*aggs, F.count(TRIP).alias("demand")))


def normalize_cell_id(col):
    return F.lower(F.trim(col, F.lit(" \t\r\n")))


def cell_value_sum(forecasts: DataFrame, value_col: str = "predicted_demand") -> DataFrame:
    """Sum of a value per run and (trimmed, lower-cased) cell; 0.0 when no value remains."""
    v = F.nanvl(F.col(value_col), F.lit(None).cast("double"))
    return (forecasts.withColumn(CELL, normalize_cell_id(F.col(CELL)))
            .groupBy("run_id", CELL)
            .agg(F.coalesce(F.sum(v), F.lit(0.0)).alias("value")))


def quantile_of(df: DataFrame, col: str, q: float) -> DataFrame:
    """One row: q, n and the exact interpolated quantile of ``col``."""
    return df.agg(
        F.lit(q).alias("q"),
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col(col).cast("double"), F.lit(q)).alias("threshold"),
    )


def quantile_thresholds(cell_counts: DataFrame, route_counts: DataFrame,
                        hot_q: float = HOT_QUANTILE, rare_q: float = RARE_QUANTILE) -> DataFrame:
    return (quantile_of(cell_counts, "count", hot_q).select(F.lit("cell_count").alias("measure"), "*")
            .unionByName(quantile_of(route_counts, "count", rare_q).select(F.lit("route_count").alias("measure"), "*")))


def at_least_quantile(df: DataFrame, col: str, q: float, keys=None) -> DataFrame:
    """Rows whose ``col`` is >= the interpolated q-quantile (over all rows, or per ``keys``)."""
    if keys:
        thr = df.groupBy(*keys).agg(F.percentile(F.col(col).cast("double"), F.lit(q)).alias("_thr"))
        return df.join(thr, keys).where(F.col(col) >= F.col("_thr")).drop("_thr")
    thr = df.agg(F.percentile(F.col(col).cast("double"), F.lit(q)).alias("_thr"))
    return df.crossJoin(F.broadcast(thr)).where(F.col(col) >= F.col("_thr")).drop("_thr")


def at_most_quantile(df: DataFrame, col: str, q: float) -> DataFrame:
    thr = df.agg(F.percentile(F.col(col).cast("double"), F.lit(q)).alias("_thr"))
    return df.crossJoin(F.broadcast(thr)).where(F.col(col) <= F.col("_thr")).drop("_thr")


def hot_cells(cell_counts: DataFrame, q: float = HOT_QUANTILE) -> DataFrame:
    return at_least_quantile(cell_counts, "count", q)


APPROX_ACCURACY = 10000  # rank error of an approximate quantile: one part in so many
SKETCH_BITS = 14  # log2 of a distinct-count sketch's registers: standard error 0.8%, small groups exact


def _with_cut(df: DataFrame, col: str, q: float, keys=None) -> DataFrame:
    """Add a value near the q-quantile, over all rows or per ``keys``, and its exact place among them.

    The approximate quantile is always one of the values, the interpolated one
    mostly lies between two.  Its place tells on which side of it the value is.
    """
    def attach(rows, found):
        return rows.join(found, keys) if keys else rows.crossJoin(F.broadcast(found))

    keys = keys or []
    cut = attach(df, df.groupBy(*keys).agg(F.percentile_approx(F.col(col).cast("double"), q, APPROX_ACCURACY).alias("_cut")))
    place = cut.groupBy(*keys).agg(F.first("_cut").alias("_cut"), (F.lit(q) * (F.count(col) - 1)).alias("_place"),
                                   F.count_if(F.col(col) < F.col("_cut")).alias("_first"),
                                   (F.count_if(F.col(col) <= F.col("_cut")) - 1).alias("_last"))
    return attach(df, place)


def approx_at_least_quantile(df: DataFrame, col: str, q: float, keys=None) -> DataFrame:
    """Rows whose ``col`` is at least about the interpolated q-quantile."""
    fits = (F.col(col) > F.col("_cut")) | ((F.col(col) == F.col("_cut")) & (F.col("_last") >= F.col("_place") - 1e-9))
    return _with_cut(df, col, q, keys).where(fits).select(*df.columns)


def approx_at_most_quantile(df: DataFrame, col: str, q: float) -> DataFrame:
    """Rows whose ``col`` is at most about the interpolated q-quantile."""
    fits = (F.col(col) < F.col("_cut")) | ((F.col(col) == F.col("_cut")) & (F.col("_first") <= F.col("_place") + 1e-9))
    return _with_cut(df, col, q).where(fits).select(*df.columns)


def approx_cell_trip_counts(cells: DataFrame) -> DataFrame:
    """Exact points and approximately distinct trips per cell (never above points)."""
    return (cells.where(F.col(CELL).isNotNull()).groupBy(CELL)
            .agg(F.count(F.lit(1)).alias("points"), F.hll_sketch_estimate(F.hll_sketch_agg(TRIP, SKETCH_BITS)).alias("_trips"))
            .select(CELL, "points", F.least(F.coalesce("_trips", F.lit(0)), F.col("points")).cast("long").alias("trips")))


def cell_demand_by_hour(cells: DataFrame) -> DataFrame:
    """Rows per cell and hour of day (0-23) of fix time: the daily demand profile of each cell.

    Rows without a cell or a fix time are left out.
    """
    return (cells.where(F.col(CELL).isNotNull() & F.col("ts").isNotNull())
            .groupBy(CELL, F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("count")))


def forecast_vs_observed(forecasts: DataFrame, cell_counts: DataFrame) -> DataFrame:
    """Per forecast run and cell: predicted demand (summed as in ``cell_value_sum``) beside observed points.

    observed is the cell's point count, 0 for a forecast cell where no point
    fell; error = predicted - observed.  Both sides are aggregated before the
    join, so it is keyed by cell with one row per cell on the observed side.
    """
    predicted = cell_value_sum(forecasts).withColumnRenamed("value", "predicted")
    observed = cell_counts.select(CELL, F.col("count").alias("observed"))
    return (predicted.join(observed, CELL, "left")
            .select("run_id", CELL, "predicted",
                    F.coalesce(F.col("observed"), F.lit(0)).cast("long").alias("observed"))
            .withColumn("error", F.col("predicted") - F.col("observed")))
