"""What dispatchers act on: zones of hot cells, and drivers' moves from one allocation to the next."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gpsflow.functions.distance import EARTH_RADIUS_KM
from gpsflow.functions.hexgrid import cell_centre, cell_id_from_string, neighbours_udf
from gpsflow.operators.components import components
from gpsflow.operators.demand import normalize_cell_id
from gpsflow.operators.trips import CELL


def hot_zones(hot: DataFrame) -> DataFrame:
    """Hot cells (h3_index, count; read several times) with their zone: its least cell, size and total count.

    Hot cells that share a side belong to one zone, through chains of any length.
    """
    beside = F.explode(neighbours_udf()(cell_id_from_string(F.col(CELL))))
    pairs = hot.select(F.col(CELL).alias("a"), beside.alias("b")).withColumn("b", F.lower(F.hex("b")))
    links = pairs.join(hot.select(F.col(CELL).alias("b")), "b", "left_semi").select("a", "b")
    zoned = (hot.join(components(links).withColumnRenamed("node", CELL), CELL, "left")
             .select(CELL, "count", F.coalesce("root", CELL).alias("zone_id")))
    totals = zoned.groupBy("zone_id").agg(F.count("*").alias("zone_cells"), F.sum("count").alias("zone_count"))
    return zoned.join(totals, "zone_id").select(CELL, "count", "zone_id", "zone_cells", "zone_count")


def cheapest_moves(give: np.ndarray, take: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How many to send from each giver to each taker at the least total cost.

    One giver after the other sends along the cheapest path, which may redirect
    what earlier ones sent.  ``u`` and ``v`` are prices that keep every
    remaining cost at zero or more, so the nearest taker is found greedily.
    """
    flow, room = np.zeros(cost.shape, dtype=np.int64), take.copy()
    u, v = np.zeros(len(give)), cost.min(axis=0)
    for first, left in enumerate(give):
        while left and room.any():
            reached, via = np.full(len(give), np.inf), np.full(len(give), -1)
            reached[first] = 0.0
            dist, sender = cost[first] - u[first] - v, np.full(len(take), first)
            done = np.zeros(len(take), dtype=bool)
            while True:
                j = int(np.argmin(np.where(done, np.inf, dist)))
                if room[j]:
                    break
                done[j] = True
                new = np.flatnonzero((flow[:, j] > 0) & np.isinf(reached))
                if len(new):
                    reached[new], via[new] = dist[j], j
                    onward = dist[j] + cost[new] - u[new, None] - v
                    best = onward.argmin(axis=0)
                    shorter = ~done & (onward.min(axis=0) < dist)
                    dist[shorter], sender[shorter] = onward.min(axis=0)[shorter], new[best[shorter]]
            seen = np.isfinite(reached)
            u[seen] += dist[j] - reached[seen]
            v[done] -= dist[j] - dist[done]
            path, end = [], j
            while True:
                path.append((sender[end], end))
                if sender[end] == first:
                    break
                end = via[sender[end]]
            undone = [(path[k][0], path[k + 1][1]) for k in range(len(path) - 1)]
            sent = min([left, room[j], *(flow[e] for e in undone)])
            for e in path:
                flow[e] += sent
            for e in undone:
                flow[e] -= sent
            left -= sent
            room[j] -= sent
    return flow


def _run_moves(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values(CELL)
    givers, takers = cells[cells["change"] < 0], cells[cells["change"] > 0]
    lat1, lng1 = np.radians(givers[["lat", "lng"]].to_numpy()).T[:, :, None]
    lat2, lng2 = np.radians(takers[["lat", "lng"]].to_numpy()).T[:, None, :]
    chord = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lng2 - lng1) / 2) ** 2
    km = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(chord, 1.0)))
    flow = cheapest_moves(-givers["change"].to_numpy(), takers["change"].to_numpy(), km) if km.size else np.zeros(km.shape)
    i, j = np.nonzero(flow)
    return pd.DataFrame({
        "run_id": cells["run_id"].iloc[0], "previous_run_id": cells["previous_run_id"].iloc[0],
        "from_h3_index": givers[CELL].to_numpy()[i], "to_h3_index": takers[CELL].to_numpy()[j],
        "drivers": flow[i, j], "distance_km": km[i, j]})


def driver_moves(allocation: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Moves that turn each run's allocation into that of the plan's next run, with the least distance driven.

    Runs of a plan follow each other by made_at, ties by run_id.  One task
    settles one run: its changed cells are at most twice the plan's fleet.
    """
    drivers = (allocation.groupBy("run_id", normalize_cell_id(F.col(CELL)).alias(CELL))
               .agg(F.sum("driver_allocation").alias("drivers")).where("drivers > 0"))
    runs = (forecasts.groupBy("plan_id", "run_id").agg(F.min("made_at").alias("made_at"))
            .join(drivers.select("run_id").distinct(), "run_id", "left_semi"))
    order = Window.partitionBy("plan_id").orderBy("made_at", "run_id")
    pairs = runs.select("run_id", F.lag("run_id").over(order).alias("previous_run_id")).where("previous_run_id IS NOT NULL")
    now = pairs.join(drivers, "run_id")
    before = pairs.join(drivers.withColumnRenamed("run_id", "previous_run_id"), "previous_run_id")
    changes = (now.unionByName(before.withColumn("drivers", -F.col("drivers")))
               .groupBy("run_id", "previous_run_id", CELL).agg(F.sum("drivers").alias("change")).where("change <> 0"))
    centre = cell_centre(F.col(CELL))
    return (changes.select("*", centre["lat"].alias("lat"), centre["lng"].alias("lng")).groupBy("run_id")
            .applyInPandas(_run_moves, "run_id long, previous_run_id long, from_h3_index string, to_h3_index string, "
                                       "drivers long, distance_km double"))
