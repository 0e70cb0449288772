"""Fleet jobs over the vehicle status log, one function per report.

Every function takes the session and a data folder (one ``<table>.parquet``
per table) and returns a DataFrame. Jobs that store their result write below
the session's shared folder and return what they read back.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare each job with its constant.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import corrections as C
from martkit.operators import utilization as U
from martkit.operators.ewma import ewma
from martkit.operators.growth import month_over_month
from martkit.operators.quality import Rule, failed_rules, split_by_rules
from martkit.plans import sql_parts as S
from martkit.session import scratch_path
from martkit.sources import files, jdbc
from martkit.sources.tables import load
from martkit.functions.time import duration_seconds, month_label, utc_date, utc_day_range, utc_year_range

_HOUR_COLS = ",\n  ".join(U.HOUR_COLUMNS)


def _utilization_sql(keys: list[str], key_exprs: list[str], where: str = "") -> str:
    key_list = ", ".join(keys)
    key_sel = ", ".join(f"{e} AS {k}" for k, e in zip(keys, key_exprs))
    return f"""
WITH rows AS (
  SELECT {key_sel}, status, {S.SECS} AS secs FROM vehicle_histories {where}
), state AS (
  SELECT {key_list},
  {S.state_select()}
  FROM rows GROUP BY {key_list}
), hours AS (
  SELECT {key_list},
  {S.hours_select()}
  FROM state
)
SELECT {key_list}, available_utilization_hour,
  {_HOUR_COLS},
  {S.shares_select()}
FROM hours
"""


# ---------------------------------------------------------------------------
# Lifetime shares per vehicle.

UTILIZATION_SHARES_SQL = _utilization_sql(["vehicle_id"], ["vehicle_id"])


def utilization_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle of the log: lifetime hours per status, available hours and four shares."""
    return U.utilization_shares(load(spark, tables_dir, "vehicle_histories"))


# ---------------------------------------------------------------------------
# Per recorded day and month.

DAILY_UTILIZATION_SQL = _utilization_sql(
    ["vehicle_id", "created_date"], ["vehicle_id", S.utc_date("created_at")], "WHERE created_at IS NOT NULL"
)


def daily_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and UTC recorded day, from that day's rows only."""
    return U.daily_utilization(load(spark, tables_dir, "vehicle_histories"))


MONTHLY_VEHICLE_UTILIZATION_SQL = _utilization_sql(
    ["vehicle_id", "month"],
    ["vehicle_id", S.month_text(S.utc_date("created_at"))],
    "WHERE created_at IS NOT NULL",
)


def monthly_vehicle_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and UTC recorded month."""
    return U.monthly_vehicle_utilization(load(spark, tables_dir, "vehicle_histories"))


# ---------------------------------------------------------------------------
# Daily refresh of one day in a day-partitioned store.

DEFAULT_REFRESH_DAY = dt.date(2024, 3, 15)

DAILY_REFRESH_SQL = f"""
SELECT * FROM ({DAILY_UTILIZATION_SQL}) d WHERE created_date = DATE '{DEFAULT_REFRESH_DAY.isoformat()}'
"""


def refresh_day(spark: SparkSession, history: DataFrame, store: str, day: dt.date | str) -> None:
    """Recompute ``day`` of daily utilization and replace only that partition of ``store``.

    The day's rows are selected with a UTC range on ``created_at`` that reaches
    the Parquet scan. The partition is replaced even when the day became empty,
    and rerunning the same day stores the same content.
    """
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    rows = history.where(utc_day_range("created_at", day))
    result = U.daily_utilization(rows).drop("created_date")
    files.replace_partition(spark, result, store, {"created_date": day})


# Stored columns of the day-partitioned daily utilization store (created_date is the partition).
DAILY_STORE_SCHEMA = ", ".join(
    ["vehicle_id bigint", f"{U.AVAILABLE} double"]
    + [f"{c} double" for c in U.HOUR_COLUMNS + U.SHARE_COLUMNS]
    + ["created_date date"]
)


def read_day(spark: SparkSession, store: str, day: dt.date | str) -> DataFrame:
    """The stored rows of one day (none when the day is empty)."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    stored = spark.read.schema(DAILY_STORE_SCHEMA).parquet(store)
    return stored.where(F.col("created_date") == F.lit(day)).select(
        "vehicle_id",
        F.col("created_date").cast("date").alias("created_date"),
        U.AVAILABLE,
        *U.HOUR_COLUMNS,
        *U.SHARE_COLUMNS,
    )


def daily_refresh(spark: SparkSession, tables_dir: str, day: dt.date | str = DEFAULT_REFRESH_DAY) -> DataFrame:
    """Refresh one day into a fresh day-partitioned store and read that day back."""
    store = scratch_path(spark, "daily-utilization")
    refresh_day(spark, load(spark, tables_dir, "vehicle_histories"), store, day)
    return read_day(spark, store, day)


# ---------------------------------------------------------------------------
# Per home location and day.

LOCATION_DAILY_UTILIZATION_SQL = f"""
WITH rows AS (
  SELECT v.location_id, l.location_name, h.vehicle_id, {S.utc_date('h.created_at')} AS created_date,
         h.status, {S.SECS.replace('end_time', 'h.end_time').replace('start_time', 'h.start_time')} AS secs
  FROM vehicle_histories h
  JOIN vehicles v ON v.vehicle_id = h.vehicle_id
  JOIN locations l ON l.location_id = v.location_id
  WHERE h.created_at IS NOT NULL
), state AS (
  SELECT location_id, location_name, created_date, count(DISTINCT vehicle_id) AS vehicles,
  {S.state_select()}
  FROM rows GROUP BY location_id, location_name, created_date
), hours AS (
  SELECT location_id, location_name, created_date, vehicles,
  {S.hours_select(others_add_zero=True)}
  FROM state
)
SELECT location_id, location_name, created_date, vehicles, available_utilization_hour,
  {S.shares_select()}
FROM hours
"""


def location_daily_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per home location and UTC recorded day: active vehicles, available hours, shares."""
    h, v, l = (load(spark, tables_dir, t) for t in ("vehicle_histories", "vehicles", "locations"))
    return U.location_daily_utilization(h, v, l)


# ---------------------------------------------------------------------------
# The scheduled fleet report.

_TEXT = {c: f"left({S.java_double_text('s.' + c)}, 15)" for c in U.SHARE_COLUMNS}

FLEET_REPORT_SQL = f"""
WITH rows AS (
  SELECT vehicle_id, status, {S.SECS} AS secs, {S.utc_date('created_at')} AS created_date
  FROM vehicle_histories
), state AS (
  SELECT vehicle_id,
  {S.state_select()}
  FROM rows GROUP BY vehicle_id
), hours AS (
  SELECT vehicle_id,
  {S.hours_select(others_add_zero=True)}
  FROM state
), s AS (
  SELECT vehicle_id, available_utilization_hour, {_HOUR_COLS},
  {S.shares_select()}
  FROM hours
), dates AS (
  SELECT DISTINCT vehicle_id, created_date FROM rows WHERE created_date IS NOT NULL
)
SELECT d.created_date, CAST(d.vehicle_id AS INTEGER) AS vehicle_id, v.vehicle_name,
  v.license_plate_number, l.location_name, s.available_utilization_hour,
  {", ".join(f"TRY_CAST(s.{c} AS DECIMAL(10,4)) AS {c}" for c in U.HOUR_COLUMNS)},
  {", ".join(f"{_TEXT[c]} AS {c}" for c in U.SHARE_COLUMNS)}
FROM dates d
JOIN s ON s.vehicle_id = d.vehicle_id
JOIN vehicles v ON v.vehicle_id = d.vehicle_id
JOIN locations l ON l.location_id = v.location_id
"""


def run_fleet_report(
    spark: SparkSession,
    read_table: Callable[[str], DataFrame],
    report_path: str,
    warehouse: jdbc.JdbcConnection | None = None,
    warehouse_table: str = "report",
) -> DataFrame:
    """The scheduled job: read the three tables, build the report, publish it twice.

    The report is computed once and stored as one unpartitioned Parquet
    dataset (replacing the previous run's); the warehouse append then reads the
    stored copy instead of recomputing the plan. Any read or write error fails
    the run. Returns the stored report.
    """
    history = read_table("vehicle_histories")
    vehicles = read_table("vehicles")
    locations = read_table("locations")
    report = U.fleet_report(history, vehicles, locations)
    return jdbc.publish_to_sinks(spark, report, report_path, warehouse, warehouse_table)


def fleet_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fleet report from the stored tables, published to a fresh Parquet location."""
    return run_fleet_report(
        spark,
        lambda name: load(spark, tables_dir, name),
        scratch_path(spark, "fleet-report"),
    )


# ---------------------------------------------------------------------------
# Vehicles the report drops.

FLEET_ORPHANS_SQL = """
WITH per AS (
  SELECT vehicle_id, count(*) AS history_rows, count(created_at) AS dated_rows
  FROM vehicle_histories GROUP BY vehicle_id
), r AS (
  SELECT p.vehicle_id,
    CASE WHEN v.vehicle_id IS NULL THEN 'no_vehicle'
         WHEN l.location_id IS NULL THEN 'no_location'
         WHEN p.dated_rows = 0 THEN 'no_date' END AS reason,
    p.history_rows
  FROM per p
  LEFT JOIN vehicles v ON v.vehicle_id = p.vehicle_id
  LEFT JOIN locations l ON l.location_id = v.location_id
)
SELECT vehicle_id, reason, history_rows FROM r WHERE reason IS NOT NULL
"""


def fleet_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose status rows the fleet report drops, with the reason and rows lost."""
    h, v, l = (load(spark, tables_dir, t) for t in ("vehicle_histories", "vehicles", "locations"))
    return U.fleet_orphans(h, v, l)


# ---------------------------------------------------------------------------
# Growth of on-rent hours.

DEFAULT_HOURS_YEAR = 2024

FLEET_HOURS_MOM_GROWTH_SQL = f"""
WITH m AS (
  SELECT {S.month_text(S.utc_date('created_at'))} AS month, sum({S.SECS}) AS secs
  FROM vehicle_histories
  WHERE status = 'ONRENT' AND year({S.utc_date('created_at')}) = {DEFAULT_HOURS_YEAR}
  GROUP BY 1
), h AS (
  SELECT month, CAST(secs AS DOUBLE) / 3600.0 AS on_rent_hours FROM m
)
SELECT month, on_rent_hours,
  {S.growth_select('on_rent_hours')}
FROM h
"""


def fleet_hours_mom_growth(spark: SparkSession, tables_dir: str, year: int = DEFAULT_HOURS_YEAR) -> DataFrame:
    """Month-over-month growth of on-rent hours recorded in ``year`` (UTC)."""
    history = load(spark, tables_dir, "vehicle_histories")
    rows = history.where((F.col("status") == "ONRENT") & utc_year_range("created_at", year))
    monthly = rows.groupBy(month_label(utc_date("created_at")).alias("month")).agg(
        (F.sum(duration_seconds("start_time", "end_time")).cast("double") / F.lit(3600.0)).alias("on_rent_hours")
    )
    return month_over_month(monthly, "on_rent_hours")


# ---------------------------------------------------------------------------
# Cleaning the raw log.

HISTORY_DEDUP_SQL = "SELECT DISTINCT ON (history_id) * FROM vehicle_histories"


def dedup_history(history: DataFrame) -> DataFrame:
    """One row per ``history_id``; copies share the id, so any copy may survive.

    ``dropDuplicates`` on one key aggregates map-side first, so a heavily
    replayed row is reduced before the shuffle.
    """
    return history.dropDuplicates(["history_id"])


def history_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated status log as a new table and read it back."""
    out = scratch_path(spark, "vehicle-histories-dedup")
    files.overwrite_parquet(dedup_history(load(spark, tables_dir, "vehicle_histories")), out)
    return spark.read.parquet(out)


_STATUS_LIST = ", ".join(f"'{s}'" for s in U.STATUS_HOUR_COLUMNS)

HISTORY_QUARANTINE_SQL = f"""
SELECT h.*, list_filter([
  CASE WHEN NOT (end_time IS NOT NULL) THEN 'end_known' END,
  CASE WHEN NOT coalesce(end_time >= start_time, false) THEN 'end_after_start' END,
  CASE WHEN NOT coalesce(status IN ({_STATUS_LIST}), false) THEN 'status_known' END,
  CASE WHEN created_at IS NULL THEN 'recorded' END,
  CASE WHEN NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = h.vehicle_id) THEN 'vehicle_known' END
], lambda x: x IS NOT NULL) AS failed_rules
FROM vehicle_histories h
"""


def history_rules(known_vehicle: str = "_vehicle_known") -> list[Rule]:
    """The status-log checks, in reporting order. Each passes when its condition is true."""
    return [
        Rule("end_known", F.col("end_time").isNotNull()),
        Rule("end_after_start", F.col("end_time") >= F.col("start_time")),
        Rule("status_known", F.col("status").isin(list(U.STATUS_HOUR_COLUMNS))),
        Rule("recorded", F.col("created_at").isNotNull()),
        Rule("vehicle_known", F.col(known_vehicle)),
    ]


def check_history(history: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each log row with ``failed_rules`` (names of failed checks, in rule order)."""
    known = vehicles.select("vehicle_id").distinct().withColumn("_vehicle_known", F.lit(True))
    flagged = history.join(known, "vehicle_id", "left").select(*history.columns, "_vehicle_known")
    flagged = flagged.withColumn("_vehicle_known", F.coalesce(F.col("_vehicle_known"), F.lit(False)))
    return flagged.select(*history.columns, failed_rules(history_rules()).alias("failed_rules"))


def history_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the log into a checked layer and a quarantine; read both back together."""
    h, v = load(spark, tables_dir, "vehicle_histories"), load(spark, tables_dir, "vehicles")
    root = scratch_path(spark, "vehicle-histories-checked")
    split_by_rules(check_history(h, v), root)
    return spark.read.parquet(root).drop("layer")


# ---------------------------------------------------------------------------
# Approximate active vehicles per day.

APPROX_RELATIVE_SD = 0.01


def active_vehicles_per_day_approx(spark: SparkSession, tables_dir: str, rsd: float = APPROX_RELATIVE_SD) -> DataFrame:
    """Estimated distinct vehicles recorded per UTC day (HyperLogLog++ sketches).

    The sketches merge map-side, so a day or vehicle that dominates the log
    costs no more than any other; only fixed-size sketches are shuffled.
    """
    history = load(spark, tables_dir, "vehicle_histories")
    return (
        history.where(F.col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("created_date"))
        .agg(F.approx_count_distinct("vehicle_id", rsd).cast("long").alias("active_vehicles"))
    )


# ---------------------------------------------------------------------------
# Smoothed daily utilization per vehicle.


USED_STATUSES = ("ONRENT", "REPLACEMENT", "OVERDUE")


def daily_utilization_share(history: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: the share of available hours in use; a status without hours counts 0."""
    daily = U.daily_utilization(history)
    used = sum(F.coalesce(F.col(U.STATUS_HOUR_COLUMNS[s]), F.lit(0.0)) for s in USED_STATUSES)
    available = F.nullif(F.col("available_utilization_hour"), F.lit(0.0))
    return daily.select("vehicle_id", "created_date", (used / available * 100).alias("utilization"))


VEHICLE_UTILIZATION_EWMA_SQL = f"""
WITH RECURSIVE d AS (
  SELECT vehicle_id, created_date,
    ({" + ".join(f"coalesce({U.STATUS_HOUR_COLUMNS[s]}, 0)" for s in USED_STATUSES)}) / nullif(available_utilization_hour, 0) * 100 AS utilization,
    row_number() OVER (PARTITION BY vehicle_id ORDER BY created_date) AS rn
  FROM ({DAILY_UTILIZATION_SQL}) daily
), r AS (
  SELECT vehicle_id, rn, created_date, utilization, utilization AS e FROM d WHERE rn = 1
  UNION ALL
  SELECT d.vehicle_id, d.rn, d.created_date, d.utilization,
    CASE WHEN d.utilization IS NULL THEN r.e
         WHEN r.e IS NULL THEN d.utilization
         ELSE 0.2 * d.utilization + 0.8 * r.e END
  FROM r JOIN d ON d.vehicle_id = r.vehicle_id AND d.rn = r.rn + 1
)
SELECT vehicle_id, created_date, utilization, e AS utilization_ewma FROM r
"""


def vehicle_utilization_ewma(spark: SparkSession, tables_dir: str, alpha: float = 0.2) -> DataFrame:
    """EWMA of each vehicle's daily utilization share over its recorded days."""
    daily = daily_utilization_share(load(spark, tables_dir, "vehicle_histories"))
    smoothed = ewma(daily, "utilization", ["created_date"], ["vehicle_id"], alpha=alpha, out="utilization_ewma")
    return smoothed.select("vehicle_id", "created_date", "utilization", "utilization_ewma")


# ---------------------------------------------------------------------------
# A seed table built from literal rows: the status catalog of the report.

STATUS_CATALOG_SCHEMA = "status string, hour_column string, share_column string"

INLINE_TABLE_SQL = f"""
WITH catalog(status, hour_column, share_column) AS (
  VALUES {", ".join(f"('{s}', '{c}', '{next(g for g, m in U.SHARE_GROUPS.items() if c in m)}')" for s, c in U.STATUS_HOUR_COLUMNS.items())}
)
SELECT c.status, c.hour_column, c.share_column, count(h.status) AS history_rows,
  CAST(sum({S.SECS.replace('end_time', 'h.end_time').replace('start_time', 'h.start_time')}) AS DOUBLE) / 3600.0 AS hours
FROM catalog c LEFT JOIN vehicle_histories h ON h.status = c.status
GROUP BY c.status, c.hour_column, c.share_column
"""


def status_catalog(spark: SparkSession) -> DataFrame:
    """The status -> hour column -> share column mapping as a table built from literal rows."""
    rows = [
        (status, col, next(g for g, members in U.SHARE_GROUPS.items() if col in members))
        for status, col in U.STATUS_HOUR_COLUMNS.items()
    ]
    return spark.createDataFrame(rows, STATUS_CATALOG_SCHEMA)


def inline_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The literal status catalog joined to the log: rows and hours recorded per mapped status.

    The catalog has eleven rows by construction, so broadcasting it is safe.
    """
    history = load(spark, tables_dir, "vehicle_histories")
    per_status = history.groupBy("status").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.sum(duration_seconds("start_time", "end_time")).alias("secs"),
    )
    catalog = F.broadcast(status_catalog(spark))
    joined = catalog.join(per_status, "status", "left")
    return joined.select(
        "status",
        "hour_column",
        "share_column",
        F.coalesce(F.col("history_rows"), F.lit(0)).alias("history_rows"),
        (F.col("secs").cast("double") / F.lit(3600.0)).alias("hours"),
    )


# ---------------------------------------------------------------------------
# Hours counted more than once because intervals overlap.

INTERVAL_OVERLAPS_SQL = """
WITH r AS (
  SELECT vehicle_id, history_id, floor(epoch(start_time)) AS s, floor(epoch(end_time)) AS e
  FROM vehicle_histories
  WHERE end_time IS NOT NULL AND floor(epoch(end_time)) >= floor(epoch(start_time))
), p AS (
  SELECT *, max(e) OVER (PARTITION BY vehicle_id ORDER BY s, history_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM r
), c AS (
  SELECT vehicle_id, e - s AS span, greatest(0, e - greatest(s, coalesce(prev_max, s))) AS covered,
         prev_max IS NOT NULL AND s < prev_max AS overlapping
  FROM p
)
SELECT vehicle_id, count(*) AS intervals, sum(span) / 3600.0 AS interval_hours,
  sum(covered) / 3600.0 AS covered_hours, (sum(span) - sum(covered)) / 3600.0 AS double_counted_hours,
  count(*) FILTER (WHERE overlapping) AS overlapping_rows
FROM c GROUP BY vehicle_id
"""


def interval_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: interval hours, hours covered at least once, and hours counted twice."""
    return U.interval_overlaps(load(spark, tables_dir, "vehicle_histories"))


# ---------------------------------------------------------------------------
# Per UTC day with intervals cut at midnight.

DAILY_UTILIZATION_SPLIT_SQL = f"""
WITH r AS (
  SELECT vehicle_id, status, floor(epoch(start_time)) AS s, floor(epoch(end_time)) AS e
  FROM vehicle_histories
  WHERE end_time IS NOT NULL AND floor(epoch(end_time)) > floor(epoch(start_time))
), p AS (
  SELECT vehicle_id, status, DATE '1970-01-01' + CAST(d AS INTEGER) AS day,
    least(e, (d + 1) * 86400) - greatest(s, d * 86400) AS secs
  FROM r, unnest(range(CAST(floor(s / 86400) AS BIGINT), CAST(floor((e - 1) / 86400) AS BIGINT) + 1)) AS t(d)
), state AS (
  SELECT vehicle_id, day,
  {S.state_select()}
  FROM p GROUP BY vehicle_id, day
), hours AS (
  SELECT vehicle_id, day,
  {S.hours_select()}
  FROM state
)
SELECT vehicle_id, day, available_utilization_hour,
  {_HOUR_COLS},
  {S.shares_select()}
FROM hours
"""


def daily_utilization_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and UTC day: hours per status inside the day, and the four shares."""
    return U.daily_utilization_split(load(spark, tables_dir, "vehicle_histories"))


# ---------------------------------------------------------------------------
# Rows recorded late, per recorded day and lateness band.

_LATE = "(floor(epoch(created_at)) - floor(epoch(start_time)))"

LATE_RECORDS_SQL = f"""
SELECT {S.utc_date('created_at')} AS created_date,
  CASE WHEN {_LATE} < 3600 THEN 'on_time' WHEN {_LATE} < 86400 THEN 'up_to_1_day'
       WHEN {_LATE} < 604800 THEN 'up_to_7_days' ELSE 'over_7_days' END AS lateness_band,
  count(*) AS rows, max({_LATE}) / 3600.0 AS max_late_hours
FROM vehicle_histories WHERE created_at IS NOT NULL
GROUP BY 1, 2
"""


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status rows per recorded day and lateness band, to size a refresh's look-back."""
    return U.late_records(load(spark, tables_dir, "vehicle_histories"))


FLEET_STATUS_BOARD_SQL = """
SELECT v.vehicle_id, v.vehicle_name, v.license_plate_number, l.location_name, h.status, h.start_time, h.end_time
FROM vehicles v
LEFT JOIN locations l ON l.location_id = v.location_id
LEFT JOIN (
  SELECT * FROM vehicle_histories
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY start_time DESC, history_id DESC) = 1
) h ON h.vehicle_id = v.vehicle_id
"""


def fleet_status_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle with its home location and latest status, for the dispatch desk.

    The latest log row is picked by partial aggregation, so a vehicle with a
    long log costs no more than one row per task in the shuffle.
    """
    newest = F.max(F.struct("start_time", "history_id", "status", "end_time")).alias("_newest")
    latest = load(spark, tables_dir, "vehicle_histories").groupBy("vehicle_id").agg(newest)
    vehicles = load(spark, tables_dir, "vehicles").join(load(spark, tables_dir, "locations"), "location_id", "left")
    return vehicles.join(latest, "vehicle_id", "left").select(
        "vehicle_id", "vehicle_name", "license_plate_number", "location_name", "_newest.status", "_newest.start_time", "_newest.end_time"
    )


def active_vehicles_any_period(spark: SparkSession, tables_dir: str, lengths: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Estimated number of active vehicles in the week, month or quarter up to any day.

    One sketch per day is stored; every period is answered from the stored
    sketches without rereading the log.
    """
    path = scratch_path(spark, "vehicle-sketches")
    U.daily_vehicle_sketches(load(spark, tables_dir, "vehicle_histories")).write.parquet(path)
    return U.active_vehicles_in_periods(spark.read.schema("day date, sketch binary").parquet(path), lengths)


# ---------------------------------------------------------------------------
# Daily utilization under corrections.

DAILY_UTILIZATION_CORRECTIONS_SQL = f"""
WITH c AS (
  SELECT DISTINCT * FROM history_corrections
  QUALIFY row_number() OVER (PARTITION BY history_id ORDER BY correction_id DESC) = 1
), rows AS (
  SELECT CASE WHEN c.history_id IS NULL THEN h.vehicle_id ELSE c.vehicle_id END AS vehicle_id,
    CASE WHEN c.history_id IS NULL THEN h.status ELSE c.status END AS status,
    CASE WHEN c.history_id IS NULL THEN h.start_time ELSE c.start_time END AS start_time,
    CASE WHEN c.history_id IS NULL THEN h.end_time ELSE c.end_time END AS end_time,
    {S.utc_date('h.created_at')} AS created_date
  FROM vehicle_histories h LEFT JOIN c ON c.history_id = h.history_id
  WHERE h.created_at IS NOT NULL AND (c.action IS NULL OR c.action <> 'withdraw')
), state AS (
  SELECT vehicle_id, created_date,
  {S.state_select(S.SECS)}
  FROM rows WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id, created_date
), hours AS (
  SELECT vehicle_id, created_date,
  {S.hours_select(others_add_zero=True)}
  FROM state
)
SELECT vehicle_id, created_date, available_utilization_hour,
  {S.shares_select()}
FROM hours
"""


def take_corrections(spark: SparkSession, history: DataFrame, corrections: DataFrame, store: str) -> DataFrame:
    """Take corrections into the daily figures stored below ``store`` and return them.

    The first run stores the figures of the log as recorded. Each run adds only
    the differences that new corrections make, in one commit; a rerun adds none.
    """
    daily, differences = f"{store}/daily", f"{store}/differences"
    if not files.committed_versions(spark, daily):
        files.publish_version(spark, C.daily_sums(C.log_rows(history)), daily)
    taken = files.read_all_versions(spark, differences, C.DIFFERENCE_SCHEMA)
    files.publish_version(spark, C.differences(history, corrections, taken), differences)
    taken = files.read_all_versions(spark, differences, C.DIFFERENCE_SCHEMA)
    figures = C.corrected_utilization(files.read_latest_version(spark, daily, C.DAILY_SCHEMA), taken)
    return figures.select(*C.KEYS, U.AVAILABLE, "utilization", "drive_car_utilization", "ops_utilization", "lost_utilization")


def daily_utilization_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily utilization with the depot staff's corrections, without recomputing every day."""
    history, corrections = load(spark, tables_dir, "vehicle_histories"), load(spark, tables_dir, "history_corrections")
    return take_corrections(spark, history, corrections, scratch_path(spark, "corrected-utilization"))
