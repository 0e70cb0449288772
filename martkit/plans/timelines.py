"""Jobs over each vehicle's timeline: one status per moment, rentals at once, and time between rentals.

The ``*_SQL`` constants state the same results in DuckDB SQL; the tests compare
each job with its constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.operators import timeline
from martkit.sources.tables import load, load_many

# Rows with the whole seconds they cover; 'e' is NULL for a row without limit.
_COVERING_ROWS = """
starts AS (
  SELECT vehicle_id, s, lead(s) OVER (PARTITION BY vehicle_id ORDER BY s) AS following
  FROM (SELECT DISTINCT vehicle_id, CAST(floor(epoch(start_time)) AS BIGINT) AS s FROM vehicle_histories)
), covering AS (
  SELECT DISTINCT h.vehicle_id, h.history_id, h.status, t.s,
    coalesce(CAST(floor(epoch(h.end_time)) AS BIGINT), t.following, 1000000000000) AS e
  FROM vehicle_histories h
  JOIN starts t ON t.vehicle_id = h.vehicle_id AND t.s = CAST(floor(epoch(h.start_time)) AS BIGINT)
)"""

STATUS_TIMELINE_SQL = f"""
WITH {_COVERING_ROWS}, edges AS (
  SELECT vehicle_id, t, lead(t) OVER (PARTITION BY vehicle_id ORDER BY t) AS u
  FROM (SELECT vehicle_id, s AS t FROM covering WHERE e > s UNION SELECT vehicle_id, e FROM covering WHERE e > s)
), shown AS (
  SELECT g.vehicle_id, g.t, g.u, arg_max(struct_pack(v := c.status), (c.s, c.history_id)).v AS status
  FROM edges g JOIN covering c ON c.vehicle_id = g.vehicle_id AND c.s <= g.t AND c.e > g.t
  GROUP BY g.vehicle_id, g.t, g.u
), flagged AS (
  SELECT *, CASE WHEN lag(u) OVER w = t AND lag(status) OVER w IS NOT DISTINCT FROM status THEN 0 ELSE 1 END AS fresh
  FROM shown WINDOW w AS (PARTITION BY vehicle_id ORDER BY t)
), numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY vehicle_id ORDER BY t) AS number FROM flagged
)
SELECT vehicle_id, status, to_timestamp(min(t)) AS start_time,
  CASE WHEN max(u) < 1000000000000 THEN to_timestamp(max(u)) END AS end_time
FROM numbered GROUP BY vehicle_id, number, status
"""


def status_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's log as periods of one status that never overlap, so that hours add up."""
    return timeline.status_timeline(load(spark, tables_dir, "vehicle_histories"))


# Rentals as islands of covered time; a gap of up to {gap} seconds does not end one.
_RENTALS = """
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY vehicle_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM covering WHERE status = 'ONRENT' AND e > s
), islands AS (
  SELECT *, sum(CASE WHEN before IS NULL OR s > before + {gap} THEN 1 ELSE 0 END) OVER (PARTITION BY vehicle_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS number
  FROM ordered
), rentals AS (
  SELECT vehicle_id, min(s) AS s, max(e) AS e FROM islands GROUP BY vehicle_id, number
)"""

PEAK_RENTALS_SQL = f"""
WITH {_COVERING_ROWS}, {_RENTALS.format(gap=0)}, placed AS (
  SELECT l.location_id, r.s, r.e
  FROM rentals r JOIN vehicles v ON v.vehicle_id = r.vehicle_id JOIN locations l ON l.location_id = v.location_id
), days AS (
  SELECT location_id, epoch(DATE '2024-01-01' + CAST(d AS INTEGER)) AS t FROM locations, range(366) AS x(d)
), moments AS (
  SELECT location_id, t FROM days
  UNION SELECT location_id, s FROM placed WHERE s >= epoch(DATE '2024-01-01') AND s < epoch(DATE '2025-01-01')
), changes AS (
  SELECT location_id, t, sum(step) AS step
  FROM (SELECT location_id, s AS t, 1 AS step FROM placed UNION ALL SELECT location_id, e, -1 FROM placed UNION ALL SELECT location_id, t, 0 FROM moments)
  GROUP BY location_id, t
), counts AS (
  SELECT location_id, t, sum(step) OVER (PARTITION BY location_id ORDER BY t) AS n FROM changes
), best AS (
  SELECT c.location_id, DATE '1970-01-01' + CAST(floor(c.t / 86400) AS INTEGER) AS day, max(n) AS n, arg_max(c.t, (n, -c.t)) AS t
  FROM counts c JOIN moments m ON m.location_id = c.location_id AND m.t = c.t GROUP BY 1, 2
)
SELECT l.location_id, l.location_name, b.day, (SELECT count(*) FROM vehicles v WHERE v.location_id = l.location_id) AS fleet_vehicles,
  CAST(b.n AS BIGINT) AS peak_vehicles, to_timestamp(b.t) AS peak_time
FROM best b JOIN locations l ON l.location_id = b.location_id WHERE b.n > 0
"""


def peak_rentals(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Per home location and day, the most vehicles on rent at once, to size its fleet."""
    return timeline.peak_rentals(*load_many(spark, tables_dir, "vehicle_histories", "vehicles", "locations"), year)


RENTAL_TURNAROUND_SQL = f"""
WITH {_COVERING_ROWS}, {_RENTALS.format(gap=1)}, gaps AS (
  SELECT vehicle_id, lead(s) OVER (PARTITION BY vehicle_id ORDER BY s) - e AS gap FROM rentals
)
SELECT l.location_id, l.location_name, count(gap) AS turnarounds, avg(gap) / 3600 AS mean_hours,
  median(gap) / 3600 AS median_hours, max(gap) / 3600.0 AS max_hours
FROM gaps g JOIN vehicles v ON v.vehicle_id = g.vehicle_id JOIN locations l ON l.location_id = v.location_id
GROUP BY l.location_id, l.location_name HAVING count(gap) > 0
"""


def rental_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per home location, how long vehicles stand between rentals, to find slow turnarounds."""
    return timeline.rental_turnaround(*load_many(spark, tables_dir, "vehicle_histories", "vehicles", "locations"))
