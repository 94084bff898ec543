"""Spreading a fleet of drivers over cells in proportion to demand.

The project's rule, per forecast run: keep rows with predicted demand strictly
above the plan's threshold, share the fleet in proportion (dividing first),
round half to even, raise to the plan's floor, then take one driver from each
of the ``excess`` largest allocations still above the floor -- one pass only,
so the total need not equal the fleet.

Run totals are grouped aggregates joined back on ``run_id``; no window spans a
whole run.  The trim ranks only rows above the floor: such a row has a share of
at least 0.5, so fewer than ``2 * total_drivers`` rows per run are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gpsflow.operators.trips import CELL

KEEP = ["forecast_id", "run_id", CELL, "predicted_demand"]


def with_plan(forecasts: DataFrame, plans: DataFrame) -> DataFrame:
    """Attach each run's plan settings; adaptive execution chooses the join by measured size."""
    p = plans.select("plan_id", "total_drivers", "min_drivers_per_cell", "demand_threshold")
    return forecasts.join(p, "plan_id")


def eligible_rows(forecasts: DataFrame, plans: DataFrame) -> DataFrame:
    """Rows with predicted_demand > the plan's threshold (NULL and NaN never), with run total S."""
    v = F.nanvl(F.col("predicted_demand"), F.lit(None).cast("double"))
    rows = with_plan(forecasts, plans).withColumn("predicted_demand", v)
    rows = rows.where(F.col("predicted_demand") > F.col("demand_threshold"))
    totals = rows.groupBy("run_id").agg(F.sum("predicted_demand").alias("_S"))
    return rows.join(totals, "run_id")


def proportional(rows: DataFrame) -> DataFrame:
    """driver_allocation = round_half_even(demand / S * T); 0 in a run whose eligible demand adds up to 0."""
    share = F.coalesce(F.try_divide("predicted_demand", "_S"), F.lit(0.0)) * F.col("total_drivers")
    return rows.withColumn("driver_allocation", F.bround(share, 0).cast("long"))


def apply_floor(rows: DataFrame) -> DataFrame:
    m = F.col("min_drivers_per_cell")
    return rows.withColumn(
        "driver_allocation",
        F.when((m > 0) & (F.col("driver_allocation") < m), m).otherwise(F.col("driver_allocation")),
    )


def trim_excess(rows: DataFrame) -> DataFrame:
    """One pass: the first ``excess`` rows above the floor (largest first) lose one driver."""
    excess = (rows.groupBy("run_id", "total_drivers")
              .agg((F.sum("driver_allocation") - F.first("total_drivers")).alias("_excess"))
              .where(F.col("_excess") > 0).select("run_id", "_excess"))
    above = rows.where(F.col("driver_allocation") > F.col("min_drivers_per_cell")).join(excess, "run_id")
    order = Window.partitionBy("run_id").orderBy(F.desc("driver_allocation"), F.asc(CELL), F.asc("forecast_id"))
    cut = (above.withColumn("_rk", F.row_number().over(order))
           .where(F.col("_rk") <= F.col("_excess")).select("forecast_id", F.lit(1).alias("_minus")))
    return (rows.join(cut, "forecast_id", "left")
            .withColumn("driver_allocation", F.col("driver_allocation") - F.coalesce(F.col("_minus"), F.lit(0)))
            .drop("_minus"))


def allocate_predicted(forecasts: DataFrame, plans: DataFrame) -> DataFrame:
    return proportional(eligible_rows(forecasts, plans)).select(*KEEP, "driver_allocation")


def allocation_floor(forecasts: DataFrame, plans: DataFrame) -> DataFrame:
    return apply_floor(proportional(eligible_rows(forecasts, plans))).select(*KEEP, "driver_allocation")


def allocate_drivers(forecasts: DataFrame, plans: DataFrame) -> DataFrame:
    rows = apply_floor(proportional(eligible_rows(forecasts, plans)))
    return trim_excess(rows).select(*KEEP, "driver_allocation")


def top_allocations(alloc: DataFrame, n: int = 10) -> DataFrame:
    """Per run, the ``n`` rows with the most drivers.

    A window per run: a run lists the cells of one service area, so its size is
    bounded by the grid's extent, not by the volume of points.
    """
    order = Window.partitionBy("run_id").orderBy(F.desc("driver_allocation"), F.asc(CELL), F.asc("forecast_id"))
    return alloc.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= n)


def allocation_shortfall(forecasts: DataFrame, plans: DataFrame, alloc: DataFrame) -> DataFrame:
    runs = with_plan(forecasts.select("run_id", "plan_id").dropDuplicates(["run_id"]), plans) \
        .select("run_id", "plan_id", "total_drivers")
    placed = alloc.groupBy("run_id").agg(F.count(F.lit(1)).alias("cells"),
                                         F.sum("driver_allocation").alias("placed"))
    return (runs.join(placed, "run_id", "left")
            .select("run_id", "plan_id", "total_drivers",
                    F.coalesce("cells", F.lit(0)).cast("long").alias("cells"),
                    F.coalesce("placed", F.lit(0)).cast("long").alias("placed"))
            .withColumn("gap", F.col("total_drivers") - F.col("placed")))


def exact_allocation(forecasts: DataFrame, plans: DataFrame) -> DataFrame:
    """Largest remainders: floor(quota) each, then one more for the R largest remainders."""
    v = F.nanvl(F.col("predicted_demand"), F.lit(None).cast("double"))
    rows = with_plan(forecasts, plans).withColumn("predicted_demand", v)
    rows = rows.where((F.col("predicted_demand") > F.col("demand_threshold")) & (F.col("predicted_demand") > 0))
    rows = rows.join(rows.groupBy("run_id").agg(F.sum("predicted_demand").alias("_S")), "run_id")
    quota = F.col("predicted_demand") / F.col("_S") * F.col("total_drivers")
    rows = rows.withColumn("_quota", quota).withColumn("_base", F.floor("_quota").cast("long")) \
        .withColumn("_rem", F.col("_quota") - F.col("_base"))
    left = rows.groupBy("run_id").agg((F.first("total_drivers") - F.sum("_base")).alias("_R"))
    order = Window.partitionBy("run_id").orderBy(F.desc("_rem"), F.asc(CELL), F.asc("forecast_id"))
    ranked = rows.join(left, "run_id").withColumn("_rk", F.row_number().over(order))
    return ranked.withColumn(
        "driver_allocation", F.col("_base") + F.when(F.col("_rk") <= F.col("_R"), 1).otherwise(0)
    ).select(*KEEP, "driver_allocation")


def allocate_observed(cell_counts: DataFrame, total_drivers: int = 100) -> DataFrame:
    """Observed counts: round_half_even(demand / N * total), no correction."""
    total = cell_counts.agg(F.sum("count").alias("_N"))
    return (cell_counts.crossJoin(F.broadcast(total))
            .select(CELL, F.col("count").alias("demand"),
                    F.bround(F.col("count") / F.col("_N") * F.lit(total_drivers), 0).cast("long")
                    .alias("driver_allocation")))
