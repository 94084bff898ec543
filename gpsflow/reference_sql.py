"""Reference SQL (DuckDB dialect, tables registered as views by name) for queries plain SQL can state.

Used by the tests to check the Spark queries.  Queries that need the hexagon
grid, trip order over skewed trips or model fitting have no entry.  DuckDB
orders NaN above every number, and its isnan() does not see every NaN read
from Parquet, so NaN is recognised by its text form and excluded explicitly
where a comparison must fail on it.
"""

# Points faster than 120 km/h or higher than 2000 m (strict; NULL and NaN never flag).
PHYSICAL_ANOMALIES = """
SELECT point_id, randomized_id,
       CASE WHEN CAST(spd AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE spd END AS spd,
       CASE WHEN CAST(alt AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE alt END AS alt,
       'speed/altitude' AS reason
FROM track_points
WHERE (spd > 120 AND NOT CAST(spd AS VARCHAR) IN ('nan', '-nan')) OR (alt > 2000 AND NOT CAST(alt AS VARCHAR) IN ('nan', '-nan'))
"""

# Fixes that reached the collector more than ten minutes after their device time.
LATE_ARRIVALS = """
SELECT point_id, randomized_id, ts, received_at,
       date_diff('microsecond', ts, received_at) / 1e6 AS delay_seconds
FROM track_points
WHERE ts IS NOT NULL AND received_at - ts > INTERVAL 10 MINUTE
"""

# The first five points in file order, unchanged.
PREVIEW_POINTS = """
SELECT * FROM track_points ORDER BY point_id LIMIT 5
"""

# Sum of forecast demand per run and normalised cell id (0.0 when no value remains).
CELL_VALUE_SUM = """
SELECT run_id,
       lower(trim(h3_index, ' ' || chr(9) || chr(10) || chr(13))) AS h3_index,
       coalesce(sum(CASE WHEN CAST(predicted_demand AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE predicted_demand END), 0.0) AS value
FROM demand_forecasts
GROUP BY 1, 2
"""

# Forecast rows above their plan's demand threshold (strict; NULL and NaN never).
ELIGIBLE_CELLS = """
SELECT f.forecast_id, f.run_id, f.h3_index, f.predicted_demand
FROM demand_forecasts f JOIN fleet_plans p ON f.plan_id = p.plan_id
WHERE f.predicted_demand > p.demand_threshold AND NOT CAST(f.predicted_demand AS VARCHAR) IN ('nan', '-nan')
"""

# Proportional share of each run's fleet over its eligible rows, rounded half to even.
ALLOCATE_PREDICTED = """
WITH eligible AS (
    SELECT f.forecast_id, f.run_id, f.h3_index, f.predicted_demand, p.total_drivers
    FROM demand_forecasts f JOIN fleet_plans p ON f.plan_id = p.plan_id
    WHERE f.predicted_demand > p.demand_threshold AND NOT CAST(f.predicted_demand AS VARCHAR) IN ('nan', '-nan')
), totals AS (
    SELECT run_id, sum(predicted_demand) AS s FROM eligible GROUP BY run_id
)
SELECT e.forecast_id, e.run_id, e.h3_index, e.predicted_demand,
       CAST(round_even(e.predicted_demand / t.s * e.total_drivers, 0) AS BIGINT) AS driver_allocation
FROM eligible e JOIN totals t ON e.run_id = t.run_id
"""

# Per trip: rows, located rows, first and last fix time, span and mean known (non-negative) speed.
TRIP_SUMMARY = """
SELECT randomized_id,
       count(*) AS points,
       count(*) FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL
                        AND CAST(lat AS VARCHAR) NOT IN ('nan', '-nan')
                        AND CAST(lng AS VARCHAR) NOT IN ('nan', '-nan')) AS located_points,
       min(ts) AS first_ts, max(ts) AS last_ts,
       date_diff('microsecond', min(ts), max(ts)) / 1e6 AS span_seconds,
       avg(spd) FILTER (WHERE spd >= 0 AND CAST(spd AS VARCHAR) NOT IN ('nan', '-nan')) AS mean_speed
FROM track_points
WHERE randomized_id IS NOT NULL
GROUP BY randomized_id
"""

QUERIES: dict[str, str] = {
    "physical_anomalies": PHYSICAL_ANOMALIES,
    "late_arrivals": LATE_ARRIVALS,
    "preview_points": PREVIEW_POINTS,
    "cell_value_sum": CELL_VALUE_SUM,
    "eligible_cells": ELIGIBLE_CELLS,
    "allocate_predicted": ALLOCATE_PREDICTED,
    "trip_summary": TRIP_SUMMARY,
}
