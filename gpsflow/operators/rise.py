"""Where demand will rise in the next quarter hour.

Time is counted in quarter hours since 1970.  A forecast uses only rows that had
arrived when its quarter hour began, so replaying a past day gives what drivers
would have been told.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gpsflow.operators.trips import CELL

DAY = 96  # quarter hours
HISTORY_DAYS = 14
INPUTS = ["before", "rate", "hour_rate"]
PRIOR = [0.0, 1.0, 0.0]  # without examples, expect the cell's mean rate


def quarter_of(time: Column) -> Column:
    days = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date"))
    return days * DAY + F.hour(time) * 4 + F.floor(F.minute(time) / 15).cast("int")


def arrivals(cells: DataFrame) -> DataFrame:
    """Rows per cell, quarter hour of fix time (NULL if unknown) and quarter hour of arrival."""
    return (cells.where(F.col(CELL).isNotNull())
            .groupBy(CELL, quarter_of(F.col("ts")).alias("quarter"), quarter_of(F.col("received_at")).alias("arrived"))
            .agg(F.count("*").alias("n")))


def day_inputs(seen: DataFrame, day: int) -> DataFrame:
    """Each known cell and quarter hour of the day that begins at ``day``, with the forecast's inputs.

    before: rows of the quarter hour just past that arrived in time; rate and
    hour_rate: rows per quarter hour over the last days, in all and at this hour.
    """
    past = F.col("quarter").between(day - HISTORY_DAYS * DAY, day - 1)
    known = seen.where(F.col("arrived") < day)
    hour = F.floor(F.pmod("quarter", F.lit(DAY)) / 4)
    rates = known.groupBy(CELL).agg((F.coalesce(F.sum(F.when(past, F.col("n"))), F.lit(0)) / (HISTORY_DAYS * DAY)).alias("rate"))
    hourly = known.where(past).groupBy(CELL, hour.alias("hour")).agg((F.sum("n") / (HISTORY_DAYS * 4)).alias("hour_rate"))
    before = (seen.where(F.col("quarter").between(day - 1, day + DAY - 2) & (F.col("arrived") <= F.col("quarter")))
              .groupBy(CELL, (F.col("quarter") + 1).alias("quarter")).agg(F.sum("n").alias("before")))
    grid = rates.select("*", F.explode(F.sequence(F.lit(day), F.lit(day + DAY - 1))).alias("quarter")).withColumn("hour", hour)
    return (grid.join(hourly, [CELL, "hour"], "left").join(before, [CELL, "quarter"], "left")
            .select(CELL, "quarter", "rate", F.coalesce("before", F.lit(0)).alias("before"),
                    F.coalesce("hour_rate", F.lit(0.0)).alias("hour_rate")))


def fit(seen: DataFrame, day: int) -> list[float]:
    """Least-squares weights of the inputs, learned from the day before ``day`` as it was known when ``day`` began."""
    counted = (seen.where(F.col("quarter").between(day - DAY, day - 1) & (F.col("arrived") < day))
               .groupBy(CELL, "quarter").agg(F.sum("n").alias("n")))
    examples = day_inputs(seen, day - DAY).join(counted, [CELL, "quarter"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    sums = examples.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a in INPUTS for b in [*INPUTS, "n"]]).first()
    table = np.array(sums, dtype=float).reshape(len(INPUTS), -1)
    weights = np.linalg.solve(table[:, :-1] + np.eye(len(INPUTS)), table[:, -1] + PRIOR)
    return [round(float(w), 6) for w in weights]  # sums added in another order give the same weights


def forecast(inputs: DataFrame, weights: list[float], rise: float = 1.0) -> DataFrame:
    """Rows expected in each cell and quarter hour; ``alert`` where they exceed the last quarter hour's by ``rise``."""
    expected = sum(F.col(c) * w for c, w in zip(INPUTS, weights))
    start = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        days=F.floor(F.col("quarter") / DAY).cast("int"), mins=(F.pmod("quarter", F.lit(DAY)) * 15).cast("int"))
    return (inputs.withColumn("forecast", F.round(F.greatest(expected, F.lit(0.0)), 6))
            .select(CELL, start.alias("window_start"), "before", "forecast",
                    (F.col("forecast") - F.col("before") >= rise).alias("alert")))
