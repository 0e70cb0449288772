"""The bronze-to-silver merge's individual steps, each as a query over the user tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.time import utc_day_range, utc_instant
from martkit.operators import history as H
from martkit.operators.cleaning import pad_missing_columns as pad_columns
from martkit.plans import sql_parts as S
from martkit.plans.users import CHANGED_RECORDS_SQL, DEFAULT_BATCH_TIME, NEW_RECORDS_SQL, _valid_time_sql
from martkit.session import scratch_path
from martkit.sources import files
from martkit.sources.tables import load

DEFAULT_BATCH_DAY = dt.date(2024, 3, 15)
_T = f"TIMESTAMPTZ '{DEFAULT_BATCH_TIME.isoformat()}'"
_ID_PARTS = [
    "user_id", "created_at", "updated_at", "user_status", "deleted_at", "CAST(epoch_us(landed_at) AS VARCHAR)", "CAST(copy AS VARCHAR)",
]


def _numbered_sql(source: str) -> str:
    equal = "user_id, created_at, updated_at, user_status, deleted_at, landed_at"
    return f"SELECT *, row_number() OVER (PARTITION BY {equal}) AS copy FROM ({source}) src"


def _prepared_sql(source: str) -> str:
    ident = S.hashed_uuid_sql([*_ID_PARTS, f"CAST(epoch_us({_T}) AS VARCHAR)"])
    return f"""SELECT {ident} AS id, user_id, created_at, updated_at, user_status, deleted_at,
  CASE WHEN deleted_at IS NOT NULL THEN 'N' ELSE 'Y' END AS current_flag,
  {_T} AS effective_date,
  CASE WHEN deleted_at IS NOT NULL THEN {_T} END AS expired_date
FROM ({_numbered_sql(source)}) numbered"""


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "user_feed")


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "user_history")


READ_OR_SEED_SQL = "SELECT * FROM user_history"


def read_or_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored silver table, seeded from the history on the first run.

    The first read finds nothing and falls back to the seed, which is then
    stored; the second read returns the stored table.
    """
    path = scratch_path(spark, "silver-seeded")
    seed = _history(spark, tables_dir)
    first = files.read_or_seed(spark, path, seed)
    files.write_if_absent(first, path)
    return files.read_or_seed(spark, path, seed.where(F.lit(False)))


PAD_MISSING_COLUMNS_SQL = """
SELECT CAST(NULL AS VARCHAR) AS id, user_id, created_at, updated_at, user_status, deleted_at,
  CAST(NULL AS VARCHAR) AS current_flag, CAST(NULL AS TIMESTAMPTZ) AS effective_date,
  CAST(NULL AS TIMESTAMPTZ) AS expired_date, landed_at
FROM user_feed
"""


def pad_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows lined up with the history's columns, the missing ones as typed NULLs."""
    return pad_columns(_feed(spark, tables_dir), _history(spark, tables_dir).schema)


FILTER_BATCH_DAY_SQL = f"SELECT * FROM user_feed WHERE {S.utc_date('landed_at')} = DATE '{DEFAULT_BATCH_DAY.isoformat()}'"


def filter_batch_day(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_BATCH_DAY) -> DataFrame:
    """The feed rows that landed on one UTC day (possibly none)."""
    return _feed(spark, tables_dir).where(utc_day_range("landed_at", day))


ROW_COUNT_SQL = "SELECT count(*) AS rows FROM user_feed"


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of feed rows, as a one-row table."""
    return _feed(spark, tables_dir).agg(F.count(F.lit(1)).alias("rows"))


UNION_CHANGES_SQL = f"({NEW_RECORDS_SQL}) UNION ALL ({CHANGED_RECORDS_SQL})"


def union_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New records followed by changed records, duplicates kept."""
    feed, history = _feed(spark, tables_dir), _history(spark, tables_dir)
    return H.new_records(feed, history).unionByName(H.changed_records(feed, history))


SURROGATE_KEY_SQL = f"SELECT {S.hashed_uuid_sql(_ID_PARTS)} AS id, * EXCLUDE (copy) FROM ({_numbered_sql('SELECT * FROM user_feed')})"


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with an id derived from its values; repeated rows are numbered, so each has its own."""
    feed = _feed(spark, tables_dir)
    return H.numbered_copies(feed).select(H.content_id().alias("id"), *feed.columns)


SCD2_PREPARE_SQL = _prepared_sql("SELECT * FROM user_feed")


def scd2_prepare(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Feed rows as history versions: id, flag from deletion, effective and expiry times."""
    return H.prepare_versions(_feed(spark, tables_dir), utc_instant(batch_time))


EXPIRE_DELETED_SQL = _prepared_sql(NEW_RECORDS_SQL)


def expire_deleted(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """New users' rows as versions, expired at the batch time when they arrive deleted."""
    t = utc_instant(batch_time)
    fresh = H.new_records(_feed(spark, tables_dir), _history(spark, tables_dir))
    return H.expire_deleted(H.prepare_versions(fresh, t), t)


MERGE_UPDATE_SQL = f"""
WITH c AS ({CHANGED_RECORDS_SQL}), f AS (
  SELECT *, {_valid_time_sql('updated_at')} AS vt FROM c
), w AS (
  SELECT * FROM f WHERE vt IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY vt DESC, landed_at DESC, user_status DESC NULLS LAST, deleted_at DESC NULLS LAST,
             created_at DESC NULLS LAST, updated_at DESC NULLS LAST) = 1
)
SELECT h.id, h.user_id, h.created_at, h.updated_at, h.user_status, h.deleted_at,
  CASE WHEN w.user_id IS NOT NULL AND h.updated_at <> w.updated_at
       THEN (CASE WHEN w.deleted_at IS NOT NULL THEN 'N' ELSE 'Y' END) ELSE h.current_flag END AS current_flag,
  h.effective_date,
  CASE WHEN w.user_id IS NOT NULL AND h.updated_at <> w.updated_at
       THEN (CASE WHEN w.deleted_at IS NOT NULL THEN {_T} END) ELSE h.expired_date END AS expired_date
FROM user_history h LEFT JOIN w ON w.user_id = h.user_id
"""


def merge_update(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """The update merge alone: stored rows of changed users take the flag and expiry of the newest change."""
    feed, history = _feed(spark, tables_dir), _history(spark, tables_dir)
    return H.merge_update(history, H.rows_with_other_versions(feed, history), utc_instant(batch_time))


_OTHER_VERSIONS_SQL = """SELECT f.* FROM user_feed f
WHERE EXISTS (SELECT 1 FROM user_history h WHERE h.user_id = f.user_id AND h.updated_at <> f.updated_at)"""

MERGE_INSERT_SQL = f"""
WITH v AS ({_prepared_sql(f"({NEW_RECORDS_SQL}) UNION ALL ({_OTHER_VERSIONS_SQL})")})
SELECT * FROM user_history
UNION ALL
SELECT * FROM v WHERE id NOT IN (SELECT id FROM user_history)
"""


def merge_insert(spark: SparkSession, tables_dir: str, batch_time: dt.datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """The insert merge alone: new and changed rows as versions, appended when their id is new."""
    feed, history = _feed(spark, tables_dir), _history(spark, tables_dir)
    t = utc_instant(batch_time)
    changes = H.new_records(feed, history).unionByName(H.rows_with_other_versions(feed, history))
    return H.merge_insert(history, H.prepare_versions(changes, t))
