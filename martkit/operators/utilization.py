"""Time-in-status utilization from a vehicle status log.

Every utilization report here is one aggregation of the same decomposable
state. Per group and per hour column the state is

* ``<col>_secs``: sum of the row seconds of rows with that exact status
  (NULL when none of them has seconds), and
* ``<col>_rows``: the number of rows with that status,

plus the same pair for ``available`` (all eleven statuses together) and
``all_rows``, the number of all rows. The state is a plain sum, so it is computed with Spark's partial (map-side) aggregation,
which keeps a vehicle that owns a large share of the log from landing whole in
one task, and it rolls up exactly (day -> lifetime, vehicle -> location).

Hours are ``secs / 3600`` as double, 0 when no row matches, NULL when matching
rows exist but none has seconds. In the fleet report and the reports by location,
all other rows add 0 to each column, so there hours are NULL only when every row
matches and none has seconds. Shares are ``hours / available * 100``, NULL when
available is 0 or NULL; grouped shares add their members' shares in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.text import truncate_text
from martkit.functions.time import duration_seconds, month_label, utc_date

# Status value (exact text) -> hour column, as the fleet report maps them.
STATUS_HOUR_COLUMNS = {
    "YARD": "idle_in_yard",
    "ONRENT": "on_rent",
    "CLEANING": "cleaning_process",
    "REPLACEMENT": "replacement",
    "DRIVE_CAR": "drive_car",
    "RELOCATION": "relocation",
    "TRANSIT": "transit",
    "PANELSHOP": "panel_shop",
    "MAINTENANCE": "maintenance",
    "PENDING": "pending",
    "OVERDUE": "overdue",
}

# Column order of the hour columns in every report.
HOUR_COLUMNS = [
    "idle_in_yard",
    "on_rent",
    "replacement",
    "drive_car",
    "cleaning_process",
    "relocation",
    "transit",
    "panel_shop",
    "maintenance",
    "pending",
    "overdue",
]

# Share column -> hour columns whose shares it adds, in the order they are added.
SHARE_GROUPS = {
    "utilization": ["on_rent", "replacement", "overdue"],
    "drive_car_utilization": ["drive_car"],
    "ops_utilization": ["cleaning_process", "relocation", "transit", "panel_shop", "maintenance", "pending"],
    "lost_utilization": ["idle_in_yard"],
}

AVAILABLE = "available_utilization_hour"
SHARE_COLUMNS = list(SHARE_GROUPS)
_STATE_NAMES = [*HOUR_COLUMNS, "available"]


def state_columns() -> list[str]:
    """Names of the decomposable state columns, in a fixed order."""
    return [*(f"{n}_{part}" for n in _STATE_NAMES for part in ("secs", "rows")), "all_rows"]


def with_row_seconds(history: DataFrame) -> DataFrame:
    """Adds ``row_secs``: end minus start in whole seconds (NULL when end is NULL)."""
    return history.withColumn("row_secs", duration_seconds("start_time", "end_time"))


def _status_matches(status: Column) -> dict[str, Column]:
    cond = {col: status == F.lit(s) for s, col in STATUS_HOUR_COLUMNS.items()}
    cond["available"] = status.isin(list(STATUS_HOUR_COLUMNS))
    return cond


def status_state_aggs(status: str | Column = "status", secs: str | Column = "row_secs") -> list[Column]:
    """Aggregate expressions producing the state columns from raw rows."""
    status_c = F.col(status) if isinstance(status, str) else status
    secs_c = F.col(secs) if isinstance(secs, str) else secs
    matches = _status_matches(status_c)
    aggs: list[Column] = []
    for name in _STATE_NAMES:
        cond = matches[name]
        aggs.append(F.sum(F.when(cond, secs_c)).alias(f"{name}_secs"))
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{name}_rows"))
    return [*aggs, F.count(F.lit(1)).alias("all_rows")]


def rollup_state_aggs() -> list[Column]:
    """Aggregate expressions that merge already aggregated state columns."""
    return [F.sum(c).alias(c) for c in state_columns()]


def status_state(history: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Group raw status rows (with ``row_secs``) by ``keys`` into state columns."""
    return history.groupBy(*keys).agg(*status_state_aggs())


def _hours(name: str, others_add_zero: bool) -> Column:
    rows = F.col(f"{name}_rows")
    hours = F.col(f"{name}_secs").cast("double") / F.lit(3600.0)
    zero = rows < F.col("all_rows") if others_add_zero else rows == 0
    return F.coalesce(hours, F.when(zero, F.lit(0.0)))


def share(hours: Column, available: Column) -> Column:
    """``hours / available * 100``; NULL when available is 0 or NULL."""
    return F.when(available.isNull() | (available == 0), F.lit(None).cast("double")).otherwise(
        hours / available * F.lit(100.0)
    )


def share_columns(hours: dict[str, Column], available: Column) -> dict[str, Column]:
    out = {}
    for name, members in SHARE_GROUPS.items():
        total = None
        for m in members:
            s = share(hours[m], available)
            total = s if total is None else total + s
        out[name] = total
    return out


def finish(state: DataFrame, keys: Sequence[str], hour_columns: bool = True, others_add_zero: bool = False) -> DataFrame:
    """State columns -> ``keys``, available hours, hour columns and the four shares."""
    hours = {c: _hours(c, others_add_zero) for c in HOUR_COLUMNS}
    available = _hours("available", others_add_zero)
    with_hours = state.select(
        *keys,
        available.alias(AVAILABLE),
        *[hours[c].alias(c) for c in HOUR_COLUMNS],
    )
    shares = share_columns({c: F.col(c) for c in HOUR_COLUMNS}, F.col(AVAILABLE))
    cols = [*keys, AVAILABLE]
    if hour_columns:
        cols += HOUR_COLUMNS
    return with_hours.select(*cols, *[shares[n].alias(n) for n in SHARE_COLUMNS])


def utilization_shares(history: DataFrame) -> DataFrame:
    """Per vehicle over its whole log (repeats included): hours, available hours, shares."""
    rows = with_row_seconds(history.select("vehicle_id", "status", "start_time", "end_time"))
    return finish(status_state(rows, ["vehicle_id"]), ["vehicle_id"])


def _recorded(history: DataFrame) -> DataFrame:
    return with_row_seconds(
        history.where(F.col("created_at").isNotNull()).select(
            "vehicle_id", "status", "start_time", "end_time", utc_date("created_at").alias("created_date")
        )
    )


def daily_utilization(history: DataFrame) -> DataFrame:
    """Per vehicle and UTC recorded day, from that day's rows only (intervals are not split)."""
    keys = ["vehicle_id", "created_date"]
    return finish(status_state(_recorded(history), keys), keys)


def monthly_vehicle_utilization(history: DataFrame) -> DataFrame:
    """Per vehicle and UTC recorded month (``yyyy-MM``)."""
    rows = _recorded(history).withColumn("month", month_label("created_date"))
    keys = ["vehicle_id", "month"]
    return finish(status_state(rows, keys), keys)


def location_daily_utilization(history: DataFrame, vehicles: DataFrame, locations: DataFrame) -> DataFrame:
    """Per home location and UTC recorded day: active vehicles, available hours, shares.

    The log is first reduced to one state row per (vehicle, day) with partial
    aggregation, so the dimension joins and the distinct vehicle count work on
    vehicle-days instead of raw rows.
    """
    per_vehicle_day = status_state(_recorded(history), ["vehicle_id", "created_date"])
    homes = vehicles.select("vehicle_id", "location_id").join(
        locations.select("location_id", "location_name"), "location_id"
    )
    joined = per_vehicle_day.join(homes, "vehicle_id")
    state = joined.groupBy("location_id", "location_name", "created_date").agg(
        F.count("vehicle_id").alias("vehicles"), *rollup_state_aggs()
    )
    keys = ["location_id", "location_name", "created_date", "vehicles"]
    return finish(state, keys, hour_columns=False, others_add_zero=True)


def fleet_report_rows(history: DataFrame) -> DataFrame:
    """Vehicle x recorded date rows carrying the vehicle's lifetime hours and shares.

    One aggregation by (vehicle, UTC day) with map-side combine, including the
    NULL-day group so rows without ``created_at`` still count in the lifetime
    totals; a window over each vehicle's day rows (bounded by calendar days, not
    by log size) then sums the lifetime state, and the NULL-day rows are dropped.
    """
    rows = with_row_seconds(
        history.select(
            "vehicle_id",
            "status",
            "start_time",
            "end_time",
            utc_date("created_at").alias("created_date"),
        )
    )
    per_day = status_state(rows, ["vehicle_id", "created_date"])
    lifetime = Window.partitionBy("vehicle_id")
    totals = per_day.select(
        "vehicle_id",
        "created_date",
        *[F.sum(c).over(lifetime).alias(c) for c in state_columns()],
    ).where(F.col("created_date").isNotNull())
    return finish(totals, ["vehicle_id", "created_date"], others_add_zero=True)


REPORT_COLUMNS = [
    "created_date",
    "vehicle_id",
    "vehicle_name",
    "license_plate_number",
    "location_name",
    AVAILABLE,
    *HOUR_COLUMNS,
    *SHARE_COLUMNS,
]


def cast_report(report: DataFrame) -> DataFrame:
    """The report's storage types: int id, decimal(10,4) hours (NULL on overflow), share text."""
    casts = {
        "vehicle_id": F.col("vehicle_id").try_cast("int"),
        **{c: F.col(c).try_cast("decimal(10,4)") for c in HOUR_COLUMNS},
        **{c: truncate_text(F.col(c), 15) for c in SHARE_COLUMNS},
    }
    return report.select(*[casts.get(c, F.col(c)).alias(c) for c in REPORT_COLUMNS])


def fleet_report(history: DataFrame, vehicles: DataFrame, locations: DataFrame) -> DataFrame:
    """The daily fleet report: 21 columns, one row per vehicle and recorded date.

    Each date repeats the vehicle's lifetime totals. Vehicles unknown to
    ``vehicles`` or whose location is unknown to ``locations`` drop out.
    """
    dims = vehicles.select("vehicle_id", "vehicle_name", "license_plate_number", "location_id").join(
        locations.select("location_id", "location_name"), "location_id"
    )
    report = fleet_report_rows(history).join(dims, "vehicle_id")
    return cast_report(report)


def fleet_orphans(history: DataFrame, vehicles: DataFrame, locations: DataFrame) -> DataFrame:
    """Vehicles of the log that the fleet report drops, with the first reason and rows lost."""
    per_vehicle = history.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.count("created_at").alias("dated_rows"),
    )
    known = vehicles.select("vehicle_id", "location_id", F.lit(True).alias("has_vehicle"))
    places = locations.select("location_id", F.lit(True).alias("has_location"))
    joined = per_vehicle.join(known, "vehicle_id", "left").join(places, "location_id", "left")
    reason = (
        F.when(F.col("has_vehicle").isNull(), F.lit("no_vehicle"))
        .when(F.col("has_location").isNull(), F.lit("no_location"))
        .when(F.col("dated_rows") == 0, F.lit("no_date"))
    )
    return joined.select("vehicle_id", reason.alias("reason"), "history_rows").where(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------
# The fleet report pipeline's single steps, with their own semantics.


def duration_columns(history: DataFrame) -> DataFrame:
    """Adds ``unix_start``, ``unix_end``, ``time_difference`` (seconds) and ``in_hour``."""
    return (
        history.withColumn("unix_start", F.unix_timestamp("start_time"))
        .withColumn("unix_end", F.unix_timestamp("end_time"))
        .withColumn("time_difference", F.col("unix_end") - F.col("unix_start"))
        .withColumn("in_hour", F.col("time_difference") / F.lit(3600))
    )


def status_buckets(history: DataFrame) -> DataFrame:
    """Per row: its hours in its status's column and 0 in the others (unlisted or NULL: 0).

    ``available_utilization_hour`` holds the hours of rows with a listed status.
    """
    rows = duration_columns(history)
    hours = F.col("in_hour")
    status = F.col("status")
    cols = [F.when(status.isin(list(STATUS_HOUR_COLUMNS)), hours).otherwise(F.lit(0.0)).alias(AVAILABLE)]
    cols += [
        F.when(status == F.lit(s), hours).otherwise(F.lit(0.0)).alias(c)
        for s, c in STATUS_HOUR_COLUMNS.items()
    ]
    return rows.select("history_id", "vehicle_id", *cols)


def status_hours_as_written(history: DataFrame) -> DataFrame:
    """Per vehicle: sums of the bucket columns (a sum is NULL only if every row adds NULL)."""
    buckets = status_buckets(history)
    return buckets.groupBy("vehicle_id").agg(
        F.sum(AVAILABLE).alias(AVAILABLE), *[F.sum(c).alias(c) for c in HOUR_COLUMNS]
    )


def percent_of_total(part: str | Column, total: str | Column) -> Column:
    """``part / total * 100``; NULL when the total is 0 or NULL."""
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else total
    return F.try_divide(p, t) * F.lit(100)


def active_dates(history: DataFrame) -> DataFrame:
    """Distinct (vehicle, UTC recorded date) pairs; rows without ``created_at`` are left out."""
    return (
        history.where(F.col("created_at").isNotNull())
        .select("vehicle_id", utc_date("created_at").alias("created_date"))
        .distinct()
    )


def dates_per_vehicle(history: DataFrame) -> DataFrame:
    """Per vehicle: its recorded dates in order, each with how many rows it has.

    The list has one entry per calendar day, however many rows a vehicle
    logs, because rows are counted per (vehicle, day) before collecting.
    """
    per_day = (
        history.where(F.col("created_at").isNotNull())
        .groupBy("vehicle_id", utc_date("created_at").alias("created_date"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_day.groupBy("vehicle_id").agg(
        F.sort_array(F.collect_list(F.struct("created_date", "rows"))).alias("dates")
    )


def totals_with_dates(history: DataFrame) -> DataFrame:
    """Lifetime hours and shares per vehicle, repeated on each of its active dates."""
    return utilization_shares(history).join(active_dates(history), "vehicle_id")


def cast_shares(shares: DataFrame) -> DataFrame:
    """Storage types for per-vehicle shares: int id, decimal(10,4) hours, 15-character share text."""
    casts = {
        "vehicle_id": F.col("vehicle_id").try_cast("int"),
        **{c: F.col(c).try_cast("decimal(10,4)") for c in HOUR_COLUMNS},
        **{c: truncate_text(F.col(c), 15) for c in SHARE_COLUMNS},
    }
    return shares.select(*[casts.get(c, F.col(c)).alias(c) for c in shares.columns])


def interval_overlaps(history: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per vehicle: interval hours, the hours covered at least once, and the hours counted twice.

    Over rows with a known end not before the start (whole seconds, repeats
    included). Intervals are swept in (start, history_id) order: a row covers
    what lies beyond the latest end of the rows before it, and it overlaps when
    it starts before that end. The running maximum is computed per (vehicle,
    start hour) with a window, and the maximum of earlier hours is carried in
    from a per-hour table, so a vehicle with a huge log is spread over many
    window partitions.
    """
    rows = history.select(
        "vehicle_id",
        "history_id",
        F.unix_timestamp("start_time").alias("_s"),
        F.unix_timestamp("end_time").alias("_e"),
    ).where(F.col("_e").isNotNull() & (F.col("_e") >= F.col("_s")))
    rows = rows.withColumn("_bucket", F.floor(F.col("_s") / F.lit(bucket_seconds)))
    before = (
        Window.partitionBy("vehicle_id", "_bucket")
        .orderBy("_s", "history_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = rows.withColumn("_local_max", F.max("_e").over(before))
    bucket_max = rows.groupBy("vehicle_id", "_bucket").agg(F.max("_e").alias("_bucket_max"))
    earlier = Window.partitionBy("vehicle_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = bucket_max.select("vehicle_id", "_bucket", F.max("_bucket_max").over(earlier).alias("_carry"))
    swept = local.join(carry, ["vehicle_id", "_bucket"]).withColumn(
        "_prev_max", F.greatest(F.col("_carry"), F.col("_local_max"))
    )
    span = F.col("_e") - F.col("_s")
    covered = F.greatest(F.lit(0), F.col("_e") - F.greatest(F.col("_s"), F.coalesce(F.col("_prev_max"), F.col("_s"))))
    overlapping = F.col("_prev_max").isNotNull() & (F.col("_s") < F.col("_prev_max"))
    per_vehicle = swept.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.sum(span).alias("_span"),
        F.sum(covered).alias("_covered"),
        F.count_if(overlapping).alias("overlapping_rows"),
    )
    return per_vehicle.select(
        "vehicle_id",
        "intervals",
        (F.col("_span") / F.lit(3600.0)).alias("interval_hours"),
        (F.col("_covered") / F.lit(3600.0)).alias("covered_hours"),
        ((F.col("_span") - F.col("_covered")) / F.lit(3600.0)).alias("double_counted_hours"),
        "overlapping_rows",
    )


def daily_utilization_split(history: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: hours per status inside that day, intervals cut at midnight.

    Over rows with a known end after the start (whole seconds, repeats
    included). Each interval is cut into one piece per UTC day it covers (so
    a row yields as many pieces as days it spans), and a day's hours and
    shares count only the pieces inside it. Days with no interval time are
    absent.
    """
    rows = history.select(
        "vehicle_id",
        "status",
        F.unix_timestamp("start_time").alias("_s"),
        F.unix_timestamp("end_time").alias("_e"),
    ).where(F.col("_e").isNotNull() & (F.col("_e") > F.col("_s")))
    first_day = F.floor(F.col("_s") / F.lit(86400))
    last_day = F.floor((F.col("_e") - F.lit(1)) / F.lit(86400))
    pieces = rows.withColumn("_day", F.explode(F.sequence(first_day, last_day)))
    day_start = F.col("_day") * F.lit(86400)
    inside = F.least(F.col("_e"), day_start + F.lit(86400)) - F.greatest(F.col("_s"), day_start)
    pieces = pieces.select(
        "vehicle_id",
        "status",
        F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
        inside.alias("row_secs"),
    )
    keys = ["vehicle_id", "day"]
    return finish(status_state(pieces, keys), keys)


# Lateness bands of a recorded row (created_at minus start_time), upper bounds in seconds.
LATENESS_BANDS = [("on_time", 3600), ("up_to_1_day", 86400), ("up_to_7_days", 7 * 86400), ("over_7_days", None)]


def late_records(history: DataFrame) -> DataFrame:
    """Per UTC recorded day and lateness band: rows and the latest lateness in hours.

    Lateness is ``created_at - start_time`` in whole seconds; a row recorded
    less than an hour after it started (or before) is on time. The counts tell
    how far back a daily refresh has to reach to pick up late rows.
    """
    lateness = F.unix_timestamp("created_at") - F.unix_timestamp("start_time")
    band = None
    for name, bound in LATENESS_BANDS:
        if bound is None:
            band = band.otherwise(F.lit(name))
        elif band is None:
            band = F.when(F.col("_late") < F.lit(bound), F.lit(name))
        else:
            band = band.when(F.col("_late") < F.lit(bound), F.lit(name))
    rows = history.where(F.col("created_at").isNotNull()).select(
        utc_date("created_at").alias("created_date"), lateness.alias("_late")
    )
    return rows.groupBy("created_date", band.alias("lateness_band")).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.max("_late") / F.lit(3600.0)).alias("max_late_hours"),
    )


def daily_vehicle_sketches(history: DataFrame) -> DataFrame:
    """(day, sketch): per UTC recorded day, a summary of which vehicles have rows, of a few KB whatever their number."""
    days = history.where(F.col("created_at").isNotNull()).select(utc_date("created_at").alias("day"), "vehicle_id")
    return days.groupBy("day").agg(F.hll_sketch_agg("vehicle_id", F.lit(14)).alias("sketch"))


def active_vehicles_in_periods(sketches: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """(days, last_day, active_vehicles) for every period of the given lengths, estimated from daily sketches alone.

    Sketches may be merged more than once without counting anything twice. So a
    period is the merger of two shorter ones of a power of two days that overlap,
    and those are built by doubling. All windows here run over the calendar, one
    row per day.
    """
    def merged(a: Column, b: Column) -> Column:
        return F.coalesce(F.hll_union(a, b), a, b)

    calendar = sketches.agg(F.min("day").alias("a"), F.max("day").alias("b"))
    calendar = calendar.where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    by_day = Window.orderBy("day")
    table, size = calendar.join(sketches, "day", "left").withColumnRenamed("sketch", "_1"), 1
    while 2 * size <= max(lengths):
        table = table.withColumn(f"_{2 * size}", merged(F.col(f"_{size}"), F.lag(f"_{size}", size).over(by_day)))
        size *= 2
    periods = []
    for days in lengths:
        part = 1 << (days.bit_length() - 1)
        sketch = merged(F.col(f"_{part}"), F.lag(f"_{part}", days - part).over(by_day))
        count = F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))
        periods.append(F.struct(F.lit(days).alias("days"), F.col("day").alias("last_day"), count.alias("active_vehicles")))
    return table.select(F.array(*periods).alias("periods")).select(F.inline("periods"))
