"""The fleet report's individual steps, each as a query over the stored tables.

These are the building blocks of :mod:`martkit.plans.fleet` exposed one by
one, with the report pipeline's step semantics (for example, hour buckets that add 0 for
other statuses), so each step can be checked and reused on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import truncate_text as cut_text
from martkit.functions.time import utc_date
from martkit.operators import utilization as U
from martkit.plans import sql_parts as S
from martkit.plans.fleet import UTILIZATION_SHARES_SQL
from martkit.sources.tables import load

_IN_LIST = ", ".join(f"'{s}'" for s in U.STATUS_HOUR_COLUMNS)
_HOURS = f"({S.SECS} / 3600)"


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "vehicle_histories")


DURATION_HOURS_SQL = """
SELECT *, floor(epoch(start_time)) AS unix_start, floor(epoch(end_time)) AS unix_end,
  floor(epoch(end_time)) - floor(epoch(start_time)) AS time_difference,
  (floor(epoch(end_time)) - floor(epoch(start_time))) / 3600 AS in_hour
FROM vehicle_histories
"""


def duration_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with its bounds in epoch seconds, their difference and the hours."""
    return U.duration_columns(_history(spark, tables_dir))


STATUS_BUCKETS_SQL = (
    f"SELECT history_id, vehicle_id, CASE WHEN status IN ({_IN_LIST}) THEN {_HOURS} ELSE 0.0 END "
    f"AS available_utilization_hour, "
    + ", ".join(f"CASE WHEN status = '{s}' THEN {_HOURS} ELSE 0.0 END AS {c}" for s, c in U.STATUS_HOUR_COLUMNS.items())
    + " FROM vehicle_histories"
)


def status_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row's hours in its status column, 0 in the others."""
    return U.status_buckets(_history(spark, tables_dir))


STATUS_HOURS_SQL = (
    f"SELECT vehicle_id, sum(CASE WHEN status IN ({_IN_LIST}) THEN {_HOURS} ELSE 0.0 END) "
    f"AS available_utilization_hour, "
    + ", ".join(f"sum(CASE WHEN status = '{s}' THEN {_HOURS} ELSE 0.0 END) AS {c}" for s, c in
                sorted(U.STATUS_HOUR_COLUMNS.items(), key=lambda kv: U.HOUR_COLUMNS.index(kv[1])))
    + " FROM vehicle_histories GROUP BY vehicle_id"
)


def status_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: sums of the hour buckets (NULL only when every row adds NULL)."""
    return U.status_hours_as_written(_history(spark, tables_dir))


PERCENT_OF_TOTAL_SQL = f"""
WITH t AS ({STATUS_HOURS_SQL})
SELECT vehicle_id, on_rent / NULLIF(available_utilization_hour, 0) * 100 AS on_rent_percent FROM t
"""


def percent_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: on-rent hours as a percentage of available hours (NULL when there are none)."""
    totals = U.status_hours_as_written(_history(spark, tables_dir))
    return totals.select("vehicle_id", U.percent_of_total("on_rent", U.AVAILABLE).alias("on_rent_percent"))


DATE_KEY_SQL = f"SELECT history_id, vehicle_id, {S.utc_date('created_at')} AS created_date FROM vehicle_histories"


def date_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row's UTC recorded date (NULL when ``created_at`` is)."""
    h = _history(spark, tables_dir)
    return h.select("history_id", "vehicle_id", utc_date("created_at").alias("created_date"))


ACTIVE_DATES_SQL = f"""
SELECT DISTINCT vehicle_id, {S.utc_date('created_at')} AS created_date
FROM vehicle_histories WHERE created_at IS NOT NULL
"""


def active_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (vehicle, recorded date) pairs of the log."""
    return U.active_dates(_history(spark, tables_dir))


COLLECT_DATES_SQL = f"""
WITH d AS (
  SELECT vehicle_id, {S.utc_date('created_at')} AS created_date, count(*) AS rows
  FROM vehicle_histories WHERE created_at IS NOT NULL GROUP BY 1, 2
)
SELECT vehicle_id, list({{'created_date': created_date, 'rows': rows}} ORDER BY created_date) AS dates
FROM d GROUP BY vehicle_id
"""


def collect_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: its recorded dates in order with the rows on each (one entry per day)."""
    return U.dates_per_vehicle(_history(spark, tables_dir))


EXPLODE_DATES_SQL = f"""
SELECT vehicle_id, {S.utc_date('created_at')} AS created_date, count(*) AS rows
FROM vehicle_histories WHERE created_at IS NOT NULL GROUP BY 1, 2
"""


def explode_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collected date lists turned back into one row per vehicle and date."""
    lists = U.dates_per_vehicle(_history(spark, tables_dir))
    return lists.select("vehicle_id", F.explode("dates").alias("d")).select("vehicle_id", "d.created_date", "d.rows")


JOIN_TOTALS_TO_DATES_SQL = f"""
WITH s AS ({UTILIZATION_SHARES_SQL}), d AS ({ACTIVE_DATES_SQL})
SELECT s.*, d.created_date FROM s JOIN d USING (vehicle_id)
"""


def join_totals_to_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime hours and shares per vehicle joined to each of its active dates."""
    return U.totals_with_dates(_history(spark, tables_dir))


JOIN_DIMENSIONS_SQL = f"""
WITH d AS ({ACTIVE_DATES_SQL})
SELECT d.created_date, d.vehicle_id, v.vehicle_name, v.license_plate_number, l.location_name
FROM d JOIN vehicles v ON v.vehicle_id = d.vehicle_id JOIN locations l ON l.location_id = v.location_id
"""


def join_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active vehicle dates with the vehicle's name and plate and its home location's name."""
    dates = U.active_dates(_history(spark, tables_dir))
    vehicles = load(spark, tables_dir, "vehicles").select("vehicle_id", "vehicle_name", "license_plate_number", "location_id")
    locations = load(spark, tables_dir, "locations").select("location_id", "location_name")
    joined = dates.join(vehicles, "vehicle_id").join(locations, "location_id")
    return joined.select("created_date", "vehicle_id", "vehicle_name", "license_plate_number", "location_name")


CAST_COLUMNS_SQL = f"""
WITH s AS ({UTILIZATION_SHARES_SQL})
SELECT CAST(vehicle_id AS INTEGER) AS vehicle_id, available_utilization_hour,
  {", ".join(f"TRY_CAST({c} AS DECIMAL(10,4)) AS {c}" for c in U.HOUR_COLUMNS)},
  {", ".join(f"left({S.java_double_text(c)}, 15) AS {c}" for c in U.SHARE_COLUMNS)}
FROM s
"""


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime shares in the report's storage types: int id, decimal hours, share text."""
    return U.cast_shares(U.utilization_shares(_history(spark, tables_dir)))


TRUNCATE_TEXT_SQL = "SELECT vehicle_id, left(vehicle_name, 15) AS vehicle_name FROM vehicles"


def truncate_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle names cut to their first 15 characters."""
    vehicles = load(spark, tables_dir, "vehicles")
    return vehicles.select("vehicle_id", cut_text(F.col("vehicle_name"), 15).alias("vehicle_name"))


SQL_OVER_VIEWS_SQL = f"""
SELECT status, count(*) AS history_rows, sum({S.SECS}) AS seconds
FROM vehicle_histories GROUP BY status
"""

_STATUS_TOTALS = """
WITH timed AS (
  SELECT status, unix_timestamp(end_time) - unix_timestamp(start_time) AS secs FROM {log}
)
SELECT status, count(*) AS history_rows, sum(secs) AS seconds FROM timed GROUP BY status
"""


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and seconds per status, written as Spark SQL over a named DataFrame."""
    return spark.sql(_STATUS_TOTALS, log=_history(spark, tables_dir))
