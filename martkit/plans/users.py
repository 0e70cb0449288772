"""User jobs: change detection, type 2 merges, layered bronze/silver/gold refresh.

Layers, each a folder below a root:

* ``bronze``      raw feed rows as delivered, partitioned by landing day;
* ``quarantine``  checked rows split into ``layer=clean`` and ``layer=quarantine``;
* ``silver``      versioned snapshots of the type 2 history (``version=N``);
* ``gold``        versioned snapshots of the current-users-per-status table.

Versioned tables are written to a new folder and read through the newest
committed version, so a reader never sees a partial table and a snapshot is
never overwritten while it is being read.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.text import is_blank
from martkit.functions.time import month_label, parse_day, parse_day_or_time, utc_date
from martkit.operators import history as H
from martkit.operators.quality import Rule, failed_rules, rule_counts, split_by_rules
from martkit.plans import sql_parts as S
from martkit.session import checkpointed, scan_partitions, scratch_path
from martkit.sources import files, jdbc
from martkit.sources.tables import SCHEMAS, load

DEFAULT_BATCH_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_AS_OF = dt.datetime(2023, 6, 30, tzinfo=dt.timezone.utc)
KNOWN_STATUSES = ["active", "pending", "inactive", "suspended", "new"]
FEED_COLUMNS = ["user_id", "created_at", "updated_at", "user_status", "deleted_at", "landed_at"]
BRONZE_SCHEMA = SCHEMAS["user_feed"] + ", batch_date date"
GOLD_SCHEMA = "user_status string, users bigint"


# ---------------------------------------------------------------------------
# Reads of the stored history.

CURRENT_USERS_SQL = """
SELECT user_id, id, user_status, updated_at, deleted_at, effective_date
FROM user_history WHERE current_flag = 'Y'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY effective_date DESC, id DESC) = 1
"""


def current_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of each user with at least one ``Y`` row."""
    return H.current_versions(load(spark, tables_dir, "user_history"))


SCD2_DOUBLE_CURRENT_SQL = """
SELECT user_id, count(*) AS open_versions FROM user_history
WHERE current_flag = 'Y' GROUP BY user_id HAVING count(*) >= 2
"""


def scd2_double_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users left with more than one current version."""
    return H.double_current(load(spark, tables_dir, "user_history"))


USERS_AS_OF_SQL = f"""
SELECT user_id, id, user_status, updated_at, deleted_at
FROM user_history
WHERE effective_date <= TIMESTAMPTZ '{DEFAULT_AS_OF.isoformat()}'
  AND (expired_date IS NULL OR expired_date > TIMESTAMPTZ '{DEFAULT_AS_OF.isoformat()}')
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY effective_date DESC, id DESC) = 1
"""


def users_as_of(spark: SparkSession, tables_dir: str, instant: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each user's state at ``instant`` from the type 2 history."""
    return H.as_of(load(spark, tables_dir, "user_history"), instant)


# ---------------------------------------------------------------------------
# Change detection as written.

NEW_RECORDS_SQL = """
SELECT f.* FROM user_feed f
WHERE NOT EXISTS (SELECT 1 FROM user_history h WHERE h.user_id = f.user_id)
"""


def new_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows of users the stored history has never seen."""
    return H.new_records(load(spark, tables_dir, "user_feed"), load(spark, tables_dir, "user_history"))


CHANGED_RECORDS_SQL = """
SELECT f.* FROM user_feed f JOIN user_history s ON f.user_id = s.user_id
WHERE f.updated_at <> s.updated_at
"""


def changed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose updated_at text differs from a stored version of the user, once per version."""
    return H.changed_records(load(spark, tables_dir, "user_feed"), load(spark, tables_dir, "user_history"))


# ---------------------------------------------------------------------------
# Quality rules of the raw feed.


def feed_rules() -> list[Rule]:
    """The feed checks, in reporting order; a rule that cannot be evaluated fails."""
    version_time = parse_day_or_time("updated_at")
    created_time = parse_day_or_time("created_at")
    deleted_day = F.try_to_timestamp(F.col("deleted_at"), F.lit("yyyy-MM-dd"))
    return [
        Rule("user_id_present", ~is_blank("user_id")),
        Rule("updated_at_valid", version_time.isNotNull()),
        Rule("status_known", F.lower(F.trim(F.col("user_status"))).isin(KNOWN_STATUSES)),
        Rule("deleted_at_valid", F.col("deleted_at").isNull() | deleted_day.isNotNull()),
        Rule("not_before_created", F.to_date(version_time) >= F.to_date(created_time)),
    ]


def _valid_time_sql(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d') END)"
    )


_RULES_SQL = {
    "user_id_present": "user_id IS NOT NULL AND trim(user_id) <> ''",
    "updated_at_valid": f"{_valid_time_sql('updated_at')} IS NOT NULL",
    "status_known": "lower(trim(user_status)) IN ('active', 'pending', 'inactive', 'suspended', 'new')",
    "deleted_at_valid": (
        "deleted_at IS NULL OR (regexp_full_match(deleted_at, '\\d{4}-\\d{2}-\\d{2}') "
        "AND try_strptime(deleted_at, '%Y-%m-%d') IS NOT NULL)"
    ),
    "not_before_created": (
        f"CAST({_valid_time_sql('updated_at')} AS DATE) >= CAST({_valid_time_sql('created_at')} AS DATE)"
    ),
}

QUALITY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE coalesce({cond}, false)) AS passed, "
    f"count(*) FILTER (WHERE NOT coalesce({cond}, false)) AS failed FROM user_feed"
    for name, cond in _RULES_SQL.items()
)


def quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passed and failed row counts of each feed rule."""
    return rule_counts(load(spark, tables_dir, "user_feed"), feed_rules())


QUARANTINE_SQL = (
    "SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN NOT coalesce({cond}, false) THEN '{name}' END" for name, cond in _RULES_SQL.items())
    + "], lambda x: x IS NOT NULL) AS failed_rules FROM user_feed"
)


def check_feed(feed: DataFrame) -> DataFrame:
    """Feed rows as delivered with ``failed_rules``."""
    return feed.select(*FEED_COLUMNS, failed_rules(feed_rules()).alias("failed_rules"))


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean rows to the silver input and failing rows to quarantine; read both back."""
    root = scratch_path(spark, "user-feed-checked")
    split_by_rules(check_feed(load(spark, tables_dir, "user_feed")), root)
    return spark.read.parquet(root).select(*FEED_COLUMNS, "failed_rules")


# ---------------------------------------------------------------------------
# Bronze landing.

BRONZE_LAND_SQL = f"SELECT *, {S.utc_date('landed_at')} AS batch_date FROM user_feed"


def land_bronze(feed: DataFrame, root: str) -> None:
    """Store raw rows unchanged, partitioned by UTC landing day; landed days are replaced.

    Rows are range-partitioned on (landing day, landed_at) before the write, into
    as many writers as the feed's size asks for, so each task writes a contiguous run of day folders instead of a file in every day, and
    a day holding a large share of the feed is still split across tasks.
    """
    tagged = feed.select(*FEED_COLUMNS, utc_date("landed_at").alias("batch_date"))
    spread = tagged.repartitionByRange(scan_partitions(feed), "batch_date", "landed_at")
    files.replace_partitions(spread, root, ["batch_date"])


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(root)


def bronze_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the whole feed in a fresh bronze folder and read the stored content back."""
    root = scratch_path(spark, "bronze-user-feed")
    land_bronze(load(spark, tables_dir, "user_feed"), root)
    return read_bronze(spark, root)


# ---------------------------------------------------------------------------
# Gold materialization.

GOLD_MATERIALIZE_SQL = f"""
SELECT user_status, count(*) AS users FROM ({CURRENT_USERS_SQL}) c GROUP BY user_status
"""


def materialize_gold(spark: SparkSession, history: DataFrame, root: str) -> DataFrame:
    """Store current users per status as the next gold version; return the stored table."""
    files.publish_version(spark, H.status_counts(H.current_versions(history)), root)
    return files.read_latest_version(spark, root, GOLD_SCHEMA)


def gold_materialize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the gold table from the stored user history and read it back."""
    return materialize_gold(spark, load(spark, tables_dir, "user_history"), scratch_path(spark, "gold-users"))


# ---------------------------------------------------------------------------
# Type 2 merges.

_FEED_TIME = _valid_time_sql("updated_at")

SCD2_APPLY_SQL = f"""
WITH f AS (
  SELECT *, {_FEED_TIME} AS vt FROM user_feed
), w AS (
  SELECT * FROM f WHERE vt IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY vt DESC, landed_at DESC, user_status DESC NULLS LAST, deleted_at DESC NULLS LAST,
             created_at DESC NULLS LAST, updated_at DESC NULLS LAST) = 1
), s AS (
  SELECT user_id, updated_at AS stored_updated_at FROM user_history
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY effective_date DESC, id DESC) = 1
), a AS (
  SELECT w.* FROM w LEFT JOIN s USING (user_id)
  WHERE s.user_id IS NULL OR {_valid_time_sql('s.stored_updated_at')} IS NULL
     OR w.vt > {_valid_time_sql('s.stored_updated_at')}
)
SELECT h.id, h.user_id, h.created_at, h.updated_at, h.user_status, h.deleted_at,
  CASE WHEN a.user_id IS NOT NULL AND h.current_flag = 'Y' THEN 'N' ELSE h.current_flag END AS current_flag,
  h.effective_date,
  CASE WHEN a.user_id IS NOT NULL AND h.current_flag = 'Y' THEN TIMESTAMPTZ '{DEFAULT_BATCH_TIME.isoformat()}' ELSE h.expired_date END AS expired_date
FROM user_history h LEFT JOIN a ON a.user_id = h.user_id
UNION ALL
SELECT {S.hashed_uuid_sql(["user_id", f"CAST(epoch_us(TIMESTAMPTZ '{DEFAULT_BATCH_TIME.isoformat()}') AS VARCHAR)", "updated_at", "CAST(epoch_us(landed_at) AS VARCHAR)", "user_status", "deleted_at", "created_at"])} AS id,
  user_id, created_at, updated_at, user_status, deleted_at,
  CASE WHEN deleted_at IS NOT NULL THEN 'N' ELSE 'Y' END,
  TIMESTAMPTZ '{DEFAULT_BATCH_TIME.isoformat()}',
  CASE WHEN deleted_at IS NOT NULL THEN TIMESTAMPTZ '{DEFAULT_BATCH_TIME.isoformat()}' END
FROM a
"""


def write_snapshot(spark: SparkSession, snapshot: DataFrame, root: str) -> DataFrame:
    """Store a history snapshot as the next version below ``root`` and read it back."""
    files.publish_version(spark, snapshot.select(*H.HISTORY_COLUMNS), root)
    return files.read_latest_version(spark, root, SCHEMAS["user_history"])


def scd2_apply(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Apply the whole feed as one batch to the stored history; store and return the snapshot."""
    feed = load(spark, tables_dir, "user_feed")
    history = load(spark, tables_dir, "user_history")
    return write_snapshot(spark, H.scd2_apply(history, feed, batch_time), scratch_path(spark, "silver-users"))


BATCH_DAY = "batch_day"


def _committed_steps(spark: SparkSession, root: str) -> list[dt.date]:
    done = []
    for name in files.list_subdirs(spark, root):
        if name.startswith("step=") and files.is_committed(spark, f"{root.rstrip('/')}/{name}"):
            done.append(dt.date.fromisoformat(name[len("step="):]))
    return sorted(done)


def read_changes(spark: SparkSession, root: str, through: dt.date | None = None) -> DataFrame | None:
    """The stored daily changes of committed steps, up to landing day ``through``."""
    steps = _committed_steps(spark, root)
    if through is not None:  # up to the step that holds this day
        steps = steps[: bisect_left(steps, through) + 1]
    if not steps:
        return None
    paths = [f"{root.rstrip('/')}/step={d.isoformat()}" for d in steps]
    schema = SCHEMAS["user_history"] + f", _batch_time timestamp, {BATCH_DAY} date, step date"
    changes = spark.read.schema(schema).option("basePath", root).parquet(*paths)
    if through is not None:
        changes = changes.where(F.col(BATCH_DAY) <= F.lit(through))
    return changes


def snapshot_after_day(spark: SparkSession, history: DataFrame, root: str, day: dt.date | None = None) -> DataFrame:
    """The history as it stood after landing day ``day`` (the last replayed day by default)."""
    changes = read_changes(spark, root, day)
    if changes is None:
        return history.select(*H.HISTORY_COLUMNS)
    return H.apply_changes(history, changes)


def replay_daily(
    spark: SparkSession,
    history: DataFrame,
    feed: DataFrame,
    root: str,
    days_per_step: int | None = 90,
) -> DataFrame:
    """Replay the feed into the history one landing day at a time; return the final snapshot.

    Each landing day's batch is applied at the midnight after it. What every
    day changes is kept as that day's partition (``batch_day=D``) of the step
    that computed it, below ``root``; the snapshot after any day is the history
    with those changes applied (:func:`snapshot_after_day`). A step covers
    ``days_per_step`` landing days (all remaining days if None) and is
    computed in one pass (:func:`martkit.operators.history.scd2_replay_changes`).
    A rerun resumes at the last committed step, which is computed anew, so that
    rows that landed after its run count as well.
    """
    tagged = H.with_daily_batches(feed.select(*FEED_COLUMNS)).withColumn("_day", utc_date("landed_at"))
    done = _committed_steps(spark, root)
    last_day = done[-2] if len(done) > 1 else None
    pending = tagged if last_day is None else tagged.where(F.col("_day") > F.lit(last_day))
    if days_per_step is None:
        hi = pending.agg(F.max("_day").alias("hi")).first()["hi"]
        steps = [hi] if hi is not None else []
    else:
        # Landing days are calendar-bounded, so listing them is small.
        days = [r["_day"] for r in pending.select("_day").distinct().orderBy("_day").collect()]
        steps = [days[min(i + days_per_step, len(days)) - 1] for i in range(0, len(days), days_per_step)]
    if done:
        steps = [done[-1], *(d for d in steps if d > done[-1])]
    lower = last_day
    # The snapshot is carried from step to step, so that each one reads only the changes of the step before.
    current = history.select(*H.HISTORY_COLUMNS) if lower is None else snapshot_after_day(spark, history, root, lower)
    for step_end in steps:
        batch = tagged.where(F.col("_day") <= F.lit(step_end))
        if lower is not None:
            batch = batch.where(F.col("_day") > F.lit(lower))
        changes = H.scd2_replay_changes(current, batch.drop("_day"))
        day = F.date_sub(utc_date("_batch_time"), 1)
        # Sorted by day, so Parquet statistics skip what a snapshot of an earlier day does not need.
        writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
        tagged_changes = changes.withColumn(BATCH_DAY, day).repartitionByRange(writers, BATCH_DAY)
        path = f"{root.rstrip('/')}/step={step_end.isoformat()}"
        tagged_changes.sortWithinPartitions(BATCH_DAY).write.mode("overwrite").parquet(path)
        current = checkpointed(H.apply_changes(current, spark.read.schema(tagged_changes.schema).parquet(path)))
        lower = step_end
    return current


def scd2_apply_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed replayed day by day into the stored history; the final snapshot."""
    feed = load(spark, tables_dir, "user_feed")
    history = load(spark, tables_dir, "user_history")
    return replay_daily(spark, history, feed, scratch_path(spark, "silver-users-daily"))


def scd2_two_step(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """The two-step merge (update merge, then insert merge) of the whole feed; the stored result."""
    feed = load(spark, tables_dir, "user_feed")
    history = load(spark, tables_dir, "user_history")
    merged = H.scd2_two_step(history, feed, batch_time)
    return write_snapshot(spark, merged, scratch_path(spark, "silver-users-two-step"))


# ---------------------------------------------------------------------------
# Bronze -> silver -> gold.



def refresh_layers(
    spark: SparkSession,
    feed: DataFrame,
    seed_history: DataFrame,
    root: str,
    batch_time: dt.datetime = DEFAULT_BATCH_TIME,
) -> DataFrame:
    """Land the feed, quarantine bad rows, merge clean rows into silver, refresh gold.

    Silver starts from the newest stored snapshot (or ``seed_history`` on the
    first run), and the merge is idempotent, so rerunning with the same feed
    stores the same content again. Returns the stored gold table.
    """
    base = root.rstrip("/")
    bronze, checked, silver, gold = (f"{base}/{n}" for n in ("bronze", "quarantine", "silver", "gold"))
    land_bronze(feed, bronze)
    landed = read_bronze(spark, bronze)
    split_by_rules(check_feed(landed), checked)
    # Read with a schema, since a feed without a clean row leaves no folder for them.
    clean = spark.read.schema(SCHEMAS["user_feed"] + ", layer string").parquet(checked).where("layer = 'clean'").select(*FEED_COLUMNS)
    history = (
        files.read_latest_version(spark, silver, SCHEMAS["user_history"])
        if files.committed_versions(spark, silver)
        else seed_history
    )
    snapshot = write_snapshot(spark, H.scd2_apply(history, clean, batch_time), silver)
    return materialize_gold(spark, snapshot, gold)


def layered_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze to silver to gold for users in a fresh folder; the refreshed gold counts."""
    feed = load(spark, tables_dir, "user_feed")
    history = load(spark, tables_dir, "user_history")
    return refresh_layers(spark, feed, history, scratch_path(spark, "user-layers"))


_CLEAN_FEED = (
    "(SELECT * FROM user_feed WHERE "
    + " AND ".join(f"coalesce({cond}, false)" for cond in _RULES_SQL.values())
    + ")"
)

LAYERED_REFRESH_SQL = f"""
WITH snap AS (
{SCD2_APPLY_SQL.replace("FROM user_feed", f"FROM {_CLEAN_FEED} user_feed")}
), cur AS (
  SELECT * FROM snap WHERE current_flag = 'Y'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY effective_date DESC, id DESC) = 1
)
SELECT user_status, count(*) AS users FROM cur GROUP BY user_status
"""


_FEED_LATE = f"(floor(epoch(landed_at)) - floor(epoch({_valid_time_sql('updated_at')})))"

LATE_FEED_RECORDS_SQL = f"""
SELECT {S.utc_date('landed_at')} AS batch_date,
  CASE WHEN {_FEED_LATE} IS NULL THEN 'unreadable' WHEN {_FEED_LATE} < 86400 THEN 'on_time'
       WHEN {_FEED_LATE} < 172800 THEN 'up_to_2_days' WHEN {_FEED_LATE} < 2592000 THEN 'up_to_30_days'
       ELSE 'over_30_days' END AS lateness_band,
  count(*) AS rows, max({_FEED_LATE}) / 3600.0 AS max_late_hours
FROM user_feed GROUP BY 1, 2
"""


def late_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows per landing day and lateness band, to size a replay's look-back."""
    return H.feed_lateness(load(spark, tables_dir, "user_feed"))


HISTORY_REPAIR_SQL = """
WITH h AS (SELECT *, lead(effective_date) OVER (PARTITION BY user_id ORDER BY effective_date, id) AS next_date FROM user_history)
SELECT id, user_id, created_at, updated_at, user_status, deleted_at,
  CASE WHEN deleted_at IS NULL AND next_date IS NULL THEN 'Y' ELSE 'N' END AS current_flag, effective_date,
  CASE WHEN deleted_at IS NOT NULL THEN effective_date ELSE next_date END AS expired_date
FROM h
"""


def history_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the history after faulty merges and store it as a new snapshot."""
    return write_snapshot(spark, H.repair(load(spark, tables_dir, "user_history")), scratch_path(spark, "repaired-users"))


DEFAULT_LAST_MONTH = "2023-12"

USER_RETENTION_SQL = f"""
WITH u AS (
  SELECT * FROM user_history QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY effective_date DESC, id DESC) = 1
), s AS (
  SELECT date_trunc('month', try_strptime(created_at, '%Y-%m-%d')) AS signup,
    CASE WHEN deleted_at IS NOT NULL THEN effective_date AT TIME ZONE 'UTC' END AS lost
  FROM u WHERE regexp_full_match(created_at, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
), g AS (
  SELECT signup, unnest(range(0, date_diff('month', signup, DATE '{DEFAULT_LAST_MONTH}-01') + 1)) AS k
  FROM (SELECT DISTINCT signup FROM s WHERE signup <= DATE '{DEFAULT_LAST_MONTH}-01')
)
SELECT strftime(signup, '%Y-%m') AS signup_month, CAST(k AS INTEGER) AS months_since, count(*) AS users,
  count(*) FILTER (lost IS NULL OR lost >= signup + to_months(CAST(k + 1 AS INTEGER))) AS retained,
  count(*) FILTER (lost IS NULL OR lost >= signup + to_months(CAST(k + 1 AS INTEGER))) / count(*) * 100 AS retention
FROM g JOIN s USING (signup) GROUP BY signup, k
"""


def retention(history: DataFrame, last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Per sign-up month and number of further months up to ``last_month``: users still there.

    Users are reduced to counts per sign-up month and month of loss before
    anything is laid out by month, so the later steps handle months only.
    """
    def months(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day)

    newest = history.groupBy("user_id").agg(F.max(F.struct("effective_date", "id", "created_at", "deleted_at")).alias("_u"))
    signup = parse_day(F.col("_u.created_at"))
    lost = F.when(F.col("_u.deleted_at").isNotNull(), F.greatest(months(utc_date("_u.effective_date")) - months(signup), F.lit(0)))
    last = months(F.lit(f"{last_month}-01").cast("date"))
    counts = newest.groupBy(F.trunc(signup, "month").alias("_month"), lost.alias("_lost")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.where(months(F.col("_month")) <= last)
    sizes = counts.groupBy("_month").agg(F.sum("_n").alias("users"))
    grid = sizes.withColumn("months_since", F.explode(F.sequence(F.lit(0), last - months(F.col("_month")))))
    losses = counts.where("_lost IS NOT NULL").select("_month", F.col("_lost").alias("months_since"), "_n")
    so_far = F.sum(F.coalesce("_n", F.lit(0))).over(Window.partitionBy("_month").orderBy("months_since"))
    kept = grid.join(losses, ["_month", "months_since"], "left").withColumn("retained", F.col("users") - so_far)
    return kept.select(month_label("_month").alias("signup_month"), "months_since", "users", "retained", (F.col("retained") / F.col("users") * 100).alias("retention"))


def user_retention(spark: SparkSession, tables_dir: str, last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Replace the gold table of user retention and read it back."""
    gold = scratch_path(spark, "gold-retention")
    files.overwrite_parquet(retention(load(spark, tables_dir, "user_history"), last_month), gold)
    return spark.read.parquet(gold)


# ---------------------------------------------------------------------------
# The database table of live users.

USERS_TABLE_SYNC_SQL = f"""
WITH s AS (
  SELECT *, {_FEED_TIME} AS vt FROM user_history
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY effective_date DESC, id DESC) = 1
), f AS (
  SELECT *, {_FEED_TIME} AS vt FROM user_feed WHERE {_FEED_TIME} IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY vt DESC, landed_at DESC, user_status DESC NULLS LAST, deleted_at DESC NULLS LAST,
             created_at DESC NULLS LAST, updated_at DESC NULLS LAST) = 1
), state AS (
  SELECT f.user_id, f.created_at, f.updated_at, f.user_status, f.deleted_at
  FROM f LEFT JOIN s ON s.user_id = f.user_id WHERE s.user_id IS NULL OR s.vt IS NULL OR f.vt > s.vt
  UNION ALL
  SELECT s.user_id, s.created_at, s.updated_at, s.user_status, s.deleted_at
  FROM s LEFT JOIN f ON f.user_id = s.user_id WHERE f.user_id IS NULL OR NOT (s.vt IS NULL OR f.vt > s.vt)
)
SELECT user_id, created_at, updated_at, user_status FROM state WHERE deleted_at IS NULL
"""


def sync_live_users(history: DataFrame, feed: DataFrame, conn: jdbc.JdbcConnection, table: str = "live_users") -> DataFrame:
    """Bring the database table of live users in step with the feed and read it back.

    The first run starts from the stored history. All inserts, updates and
    deletes of a feed take effect together or not at all, and taking in the same
    feed again changes nothing.
    """

    def states(rows: DataFrame) -> DataFrame:
        return rows.select(
            "user_id", "created_at", "updated_at", "user_status", parse_day_or_time("updated_at").alias("version_time"), F.col("deleted_at").isNotNull().alias("removed")
        )

    newest = H.newest_changes(feed.withColumn("_batch_time", F.lit(0)))
    first = states(H.latest_versions(history))
    jdbc.sync_table(states(newest), conn, table, "user_id", "version_time", "removed", {"user_id": "VARCHAR(255)"}, first)
    stored = jdbc.read_table(history.sparkSession, conn, table)
    return stored.select("user_id", "created_at", "updated_at", "user_status")


# ---------------------------------------------------------------------------
# What each change altered.

FEED_WITH_STATE_THEN_SQL = """
WITH f AS (SELECT *, row_number() OVER () AS n FROM user_feed), v AS (
  SELECT f.n, h.id, h.updated_at, h.user_status, h.deleted_at
  FROM f JOIN user_history h ON h.user_id = f.user_id AND h.effective_date <= f.landed_at
    AND (h.expired_date IS NULL OR h.expired_date > f.landed_at)
  QUALIFY row_number() OVER (PARTITION BY f.n ORDER BY h.effective_date DESC, h.id DESC) = 1
)
SELECT f.user_id, f.created_at, f.updated_at, f.user_status, f.deleted_at, f.landed_at, v.id AS version_id,
  v.updated_at AS stored_updated_at, v.user_status AS stored_user_status, v.deleted_at AS stored_deleted_at
FROM f LEFT JOIN v ON v.n = f.n
"""

VERSION_COLUMNS = {"id": "version_id", "updated_at": "stored_updated_at", "user_status": "stored_user_status", "deleted_at": "stored_deleted_at"}


def feed_with_state_then(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered change beside the stored version that was valid when it landed, to audit what it altered."""
    feed, history = load(spark, tables_dir, "user_feed"), load(spark, tables_dir, "user_history")
    return H.with_version_then(feed, history, "landed_at", VERSION_COLUMNS)


# ---------------------------------------------------------------------------
# The history from the source's change log.

USER_HISTORY_FROM_LOG_SQL = """
WITH c AS (
  SELECT * FROM user_changes WHERE operation IN ('insert', 'update', 'delete')
  QUALIFY row_number() OVER (PARTITION BY change_seq) = 1
), settings AS (
  SELECT *,
    CASE WHEN operation <> 'update' OR list_contains(changed_columns, 'user_status')
      THEN {'v': CASE WHEN operation <> 'delete' THEN user_status END} END AS s,
    CASE WHEN operation <> 'update' OR list_contains(changed_columns, 'location_id')
      THEN {'v': CASE WHEN operation <> 'delete' THEN location_id END} END AS l
  FROM c
), versions AS (
  SELECT change_seq, user_id, operation, changed_at,
    last_value(s IGNORE NULLS) OVER w AS s, last_value(l IGNORE NULLS) OVER w AS l,
    lead(change_seq) OVER w AS following, lead(changed_at) OVER w AS expired_date
  FROM settings WINDOW w AS (PARTITION BY user_id ORDER BY change_seq)
)
SELECT change_seq, user_id, s.v AS user_status, l.v AS location_id,
  CASE WHEN following IS NULL THEN 'Y' ELSE 'N' END AS current_flag, changed_at AS effective_date, expired_date
FROM versions WHERE operation <> 'delete'
"""

LOG_HISTORY_SCHEMA = "change_seq bigint, user_id string, user_status string, location_id bigint, current_flag string, effective_date timestamp, expired_date timestamp"


def user_history_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every user's full history, built from the source's change log, in the silver layer and read it back."""
    root = scratch_path(spark, "silver-user-log")
    files.publish_version(spark, H.history_from_log(load(spark, tables_dir, "user_changes")), root)
    return files.read_latest_version(spark, root, LOG_HISTORY_SCHEMA)
