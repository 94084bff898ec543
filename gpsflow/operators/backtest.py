"""Forecast runs judged by the points that fell into the time window they predicted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gpsflow.operators.demand import normalize_cell_id
from gpsflow.operators.trips import CELL

EVERYWHERE = "*"  # stands for all cells together


def _points_before(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` (h3_index, ts, ...) with ``before``: how many of ``counts`` lie in the cell before that time.

    Running sums within each cell and hour, plus the sum of the cell's earlier
    hours: no task holds more of a busy cell than one hour's distinct times.
    """
    rows = counts.unionByName(asked, allowMissingColumns=True).withColumn("_hour", F.date_trunc("hour", "ts"))
    hours = rows.groupBy(CELL, "_hour").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("_n"))
    past = Window.partitionBy(CELL).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(CELL, "_hour", F.coalesce(F.sum("_n").over(past), F.lit(0)).alias("_earlier"))
    # at one time, the questions come before the points
    here = Window.partitionBy(CELL, "_hour").orderBy("ts", F.col("n").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_here", F.coalesce(F.sum("n").over(here), F.lit(0))).where("n IS NULL")
            .join(hours, [CELL, "_hour"]).select(*asked.columns, (F.col("_earlier") + F.col("_here")).alias("before")))


def time_counts(cells: DataFrame) -> DataFrame:
    """Points per cell and fix time, and per fix time over all cells (h3_index "*")."""
    placed = cells.where(F.col(CELL).isNotNull() & F.col("ts").isNotNull())
    return (placed.groupingSets([["ts"], ["ts", CELL]], "ts", CELL).agg(F.count("*").alias("n"))
            .select(F.coalesce(CELL, F.lit(EVERYWHERE)).alias(CELL), "ts", "n"))


def forecast_backtest(forecasts: DataFrame, horizons: DataFrame, counts: DataFrame) -> DataFrame:
    """Per run with a horizon: predicted and observed points of its cells, bias, mean squared error, points missed.

    ``counts`` is a stored :func:`time_counts` table.  Points in a window are
    those before its end less those before its start, so overlapping windows
    never read a point twice.  Cells without any predicted value are left out.
    """
    def minutes(c):
        return F.make_dt_interval(mins=F.col(c).cast("int"))

    runs = (forecasts.groupBy("run_id").agg(F.min("made_at").alias("made_at")).join(horizons, "run_id")
            .withColumn("window_start", F.col("made_at") + minutes("lead_minutes"))
            .withColumn("window_end", F.col("window_start") + minutes("horizon_minutes"))
            .select("run_id", "window_start", "window_end"))
    predicted = (forecasts.groupBy("run_id", normalize_cell_id(F.col(CELL)).alias(CELL))
                 .agg(F.sum("predicted_demand").alias("p")).where("p IS NOT NULL"))
    wanted = predicted.unionByName(runs.select("run_id", F.lit(EVERYWHERE).alias(CELL)), allowMissingColumns=True)
    ends = F.explode(F.array(F.struct(F.col("window_start").alias("ts"), F.lit(-1).alias("sign")),
                             F.struct(F.col("window_end").alias("ts"), F.lit(1).alias("sign"))))
    asked = wanted.join(runs, "run_id").select("run_id", CELL, "p", ends.alias("end")).select("run_id", CELL, "p", "end.*")
    seen = (_points_before(counts, asked).groupBy("run_id", CELL)
            .agg(F.first("p").alias("p"), F.greatest(F.sum(F.col("before") * F.col("sign")), F.lit(0)).alias("o")))
    cell, error = F.col(CELL) != EVERYWHERE, F.col("p") - F.col("o")
    observed = F.coalesce(F.sum(F.when(cell, F.col("o"))), F.lit(0))
    scores = seen.groupBy("run_id").agg(
        F.count_if(cell).alias("cells"), F.coalesce(F.sum("p"), F.lit(0.0)).alias("predicted"), observed.alias("observed"),
        F.avg(error).alias("bias"), F.avg(error * error).alias("mse"),
        (F.sum(F.when(~cell, F.col("o"))) - observed).alias("missed"))
    return runs.join(scores, "run_id")
