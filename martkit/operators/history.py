"""Type 2 history of users: change detection, current and as-of views, and merges.

The stored history has one row per version: ``id``, the five source strings,
``current_flag`` (``Y``/``N``), ``effective_date`` and ``expired_date``.
Merges return the next snapshot as a DataFrame; callers write it to a new
location (never over the snapshot being read).

Hot users are handled the same way everywhere: per-user work is first reduced
with partial aggregation (``max`` of a struct picks a row), and joins against
the large history are one-row-per-user on the other side, which adaptive
execution can split when one user holds many versions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.time import parse_day_or_time, utc_instant
from martkit.operators.long_series import in_blocks, running
from martkit.operators.periods import FOREVER, winning_periods
from martkit.operators.skew import expand_counts
from martkit.session import checkpointed

SOURCE_COLUMNS = ["user_id", "created_at", "updated_at", "user_status", "deleted_at"]
HISTORY_COLUMNS = ["id", *SOURCE_COLUMNS, "current_flag", "effective_date", "expired_date"]


def hashed_uuid(*cols: Column) -> Column:
    """A UUID-formatted id derived from ``cols``: the same inputs always give the same id.

    Pass strings or integers (timestamps as epoch microseconds) so the text
    hashed does not depend on how a timestamp is printed.
    """
    parts = [F.coalesce(c.cast("string"), F.lit("\\N")) for c in cols]
    h = F.md5(F.concat_ws("\u0001", *parts))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


# ---------------------------------------------------------------------------
# Reads of the stored history.


def _latest(rows: DataFrame, pick: Sequence[str]) -> DataFrame:
    """Per user: the row with the latest ``effective_date``, ties by the greatest ``id``."""
    best = F.max(F.struct("effective_date", "id", *pick)).alias("_best")
    return rows.groupBy("user_id").agg(best).select("user_id", "_best.id", *[f"_best.{c}" for c in pick], "_best.effective_date")


def latest_versions(history: DataFrame) -> DataFrame:
    """Each user's stored version with the latest effective_date (ties: greatest id), whatever its flag."""
    return _latest(history, ["created_at", "updated_at", "user_status", "deleted_at"])


def current_versions(history: DataFrame) -> DataFrame:
    """Per user with a ``Y`` row: that row with the latest effective_date (ties: greatest id)."""
    current = history.where(F.col("current_flag") == F.lit("Y"))
    latest = _latest(current, ["user_status", "updated_at", "deleted_at"])
    return latest.select("user_id", "id", "user_status", "updated_at", "deleted_at", "effective_date")


def double_current(history: DataFrame) -> DataFrame:
    """Users with two or more ``Y`` rows, with how many."""
    return (
        history.where(F.col("current_flag") == F.lit("Y"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("open_versions"))
        .where(F.col("open_versions") >= 2)
    )


def as_of(history: DataFrame, instant: dt.datetime | str) -> DataFrame:
    """Each user's version valid at ``instant`` (UTC): effective <= T < expired (or open)."""
    t = utc_instant(instant)
    valid = history.where(
        (F.col("effective_date") <= t) & (F.col("expired_date").isNull() | (F.col("expired_date") > t))
    )
    latest = _latest(valid, ["user_status", "updated_at", "deleted_at"])
    return latest.select("user_id", "id", "user_status", "updated_at", "deleted_at")


def with_version_then(rows: DataFrame, history: DataFrame, at: str, columns: dict[str, str]) -> DataFrame:
    """``rows``, each with the version of its user that was valid at the time in column ``at``.

    ``columns`` maps the version's columns to new names; they are NULL if no
    version was valid. The version is the one that :func:`as_of` gives for that
    instant. The history is first turned into periods that don't overlap. Each
    row then takes the last period that began before it, in one pass over rows
    and periods sorted by user and time, so that a user with most rows is spread
    over many tasks.
    """
    began, ended = F.unix_micros("effective_date"), F.coalesce(F.unix_micros("expired_date"), F.lit(FOREVER))
    version = F.struct(*[F.col(c).alias(name) for c, name in columns.items()])
    spans = history.select(F.col("user_id").alias("series"), version.alias("value"), began.alias("s"), ended.alias("e"), F.col("id").alias("tie")).where("e > s")
    periods = winning_periods(in_blocks(spans, ["series"], "s"))
    valid = periods.select(F.col("series").alias("user_id"), F.col("s").alias("_t"), F.struct("s", "e", "value").alias("_version"), F.lit(None).cast(rows.schema.simpleString()).alias("_row"))
    asked = rows.select("user_id", F.unix_micros(at).alias("_t"), F.lit(None).cast(valid.schema["_version"].dataType).alias("_version"), F.struct(*rows.columns).alias("_row"))
    merged = running(in_blocks(asked.unionByName(valid), ["user_id"], "_t"), ["user_id"], "_t", {"_then": F.col("_version")}, inclusive=True)
    then = F.when(F.col("_then.e") > F.col("_t"), F.col("_then.value"))
    found = merged.where("_row is not null").select("_row", then.alias("_value"))
    return found.select("_row.*", *[F.col(f"_value.{name}").alias(name) for name in columns.values()])


def status_counts(current: DataFrame) -> DataFrame:
    """Users per status of their current version (status as stored; NULL is a group)."""
    return current.groupBy("user_status").agg(F.count(F.lit(1)).alias("users"))


# ---------------------------------------------------------------------------
# Change detection of the two-step bronze-to-silver merge.


def new_records(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Feed rows (repeats kept) whose user_id occurs nowhere in the history."""
    known = history.select("user_id").distinct()
    return feed.join(known, "user_id", "left_anti").select(*feed.columns)


def changed_records(feed: DataFrame, history: DataFrame) -> DataFrame:
    """One feed row per stored version of the same user with a different ``updated_at`` text.

    Equivalent to the pairwise join ``feed JOIN history USING (user_id) WHERE
    f.updated_at <> s.updated_at`` but without building the pairs: for each
    distinct feed row the number of differing versions is the user's
    non-NULL versions minus those with the same text, and the row is then
    repeated that many times, spread over tasks.
    """
    versions = history.where(F.col("updated_at").isNotNull())
    per_text = versions.groupBy("user_id", "updated_at").agg(F.count(F.lit(1)).alias("_same"))
    per_user = per_text.groupBy("user_id").agg(F.sum("_same").alias("_versions"))
    distinct_feed = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    dated = distinct_feed.where(F.col("updated_at").isNotNull())
    joined = dated.join(per_user, "user_id").join(per_text, ["user_id", "updated_at"], "left")
    differing = F.col("_versions") - F.coalesce(F.col("_same"), F.lit(0))
    counted = joined.withColumn("_n", F.col("_copies") * differing)
    return expand_counts(counted, "_n").select(*feed.columns)


def rows_with_other_versions(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Feed rows, each once, whose user has a stored version with a different ``updated_at`` text.

    Some version differs exactly when the user's least or greatest text does.
    """
    texts = history.groupBy("user_id").agg(F.min("updated_at").alias("_least"), F.max("updated_at").alias("_greatest"))
    differs = (F.col("updated_at") != F.col("_least")) | (F.col("updated_at") != F.col("_greatest"))
    return feed.join(texts, "user_id").where(differs).select(*feed.columns)


# ---------------------------------------------------------------------------
# The intended merge: close superseded versions and insert the newest change.

_VT = "_version_time"
_BT = "_batch_time"


def newest_changes(batch: DataFrame) -> DataFrame:
    """Per (user_id, batch time): the newest change with a readable ``updated_at``.

    Newest = latest version time, then latest ``landed_at``, then greatest
    (``user_status``, ``deleted_at``) with NULL lowest.
    """
    timed = batch.withColumn(_VT, parse_day_or_time("updated_at")).where(F.col(_VT).isNotNull())
    pick = F.max(
        F.struct(
            F.col(_VT),
            F.col("landed_at"),
            F.col("user_status"),
            F.col("deleted_at"),
            F.col("created_at"),
            F.col("updated_at"),
        )
    ).alias("_w")
    won = timed.groupBy("user_id", _BT).agg(pick)
    return won.select(
        "user_id",
        _BT,
        F.col(f"_w.{_VT}").alias(_VT),
        "_w.landed_at",
        "_w.created_at",
        "_w.updated_at",
        "_w.user_status",
        "_w.deleted_at",
    )


def applying_changes(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Per user and batch, the newest change, kept when it is newer than the user's latest version by then.

    The latest version is the one with the latest effective_date. That is the
    stored one until a batch applies at that date or later, and then the change
    that applied last. As applied changes only get newer, the latter is a running
    maximum over the user's batches from that date on.
    """
    winners = newest_changes(batches)
    stored_latest = history.groupBy("user_id").agg(
        F.max(F.struct("effective_date", "id", "updated_at")).alias("_latest")
    ).select("user_id", F.col("_latest.effective_date").alias("_stored_date"), parse_day_or_time(F.col("_latest.updated_at")).alias("_stored_time"))
    ranked = winners.join(stored_latest, "user_id", "left")
    after = F.coalesce(F.col(_BT) >= F.col("_stored_date"), F.lit(True))
    earlier = Window.partitionBy("user_id", "_after").orderBy(_BT).rowsBetween(Window.unboundedPreceding, -1)
    last_applied = F.when(F.col("_after"), F.max(_VT).over(earlier))
    ranked = ranked.withColumn("_after", after).withColumn("_prior", F.greatest("_stored_time", last_applied))
    return ranked.where(F.col("_prior").isNull() | (F.col(_VT) > F.col("_prior")))


def _version_id() -> Column:
    return hashed_uuid(
        F.col("user_id"),
        F.unix_micros(F.col(_BT)),
        F.col("updated_at"),
        F.unix_micros(F.col("landed_at")),
        F.col("user_status"),
        F.col("deleted_at"),
        F.col("created_at"),
    )


def scd2_replay(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Apply a sequence of change batches, in batch-time order, in one pass.

    ``batches`` holds feed rows plus ``_batch_time``: the load time T of the
    batch each row belongs to. Applying the batches one after another gives
    the same snapshot as this single pass because, per user, a batch's newest
    change applies exactly when its version time is later than every earlier
    applied (or stored latest) version time, which is a running maximum over
    the user's batches. Per user:

    * the stored version with the latest effective_date sets the start time;
    * each applying change becomes a version effective at its T; it is open
      (``Y``, no expiry) until the next applying change closes it at that T,
      or closed at once (``N``, expired T) when ``deleted_at`` is set;
    * the user's stored open versions close at the first applying T.

    Closed rows never change, stale changes do nothing, and replaying the
    same batches on the result changes nothing.
    """
    # The applying changes (at most one per user and batch) feed both the new
    # versions and the closing of stored ones; keep one computed copy.
    applied = checkpointed(applying_changes(history, batches))
    chain = Window.partitionBy("user_id").orderBy(_BT)
    deleted = F.col("deleted_at").isNotNull()
    next_time = F.lead(_BT).over(chain)
    inserted = applied.select(
        _version_id().alias("id"),
        *SOURCE_COLUMNS,
        F.when(deleted | next_time.isNotNull(), F.lit("N")).otherwise(F.lit("Y")).alias("current_flag"),
        F.col(_BT).alias("effective_date"),
        F.when(deleted, F.col(_BT)).otherwise(next_time).alias("expired_date"),
    )
    first_applied = applied.groupBy("user_id").agg(F.min(_BT).alias("_closes_at"))
    marked = history.join(first_applied, "user_id", "left")
    closes = F.col("_closes_at").isNotNull() & (F.col("current_flag") == F.lit("Y"))
    kept = marked.select(
        "id",
        *SOURCE_COLUMNS,
        F.when(closes, F.lit("N")).otherwise(F.col("current_flag")).alias("current_flag"),
        "effective_date",
        F.when(closes, F.col("_closes_at")).otherwise(F.col("expired_date")).alias("expired_date"),
    )
    return kept.unionByName(inserted)


def scd2_replay_changes(history: DataFrame, batches: DataFrame) -> DataFrame:
    """The version rows each batch changes, for a sequence of batches, in one pass.

    Same rule as :func:`scd2_replay`. Returns history rows plus
    ``_batch_time`` (the load time of the batch that wrote them): an applying
    change's new version as inserted, each version it closes (``N``, expired
    at that time), and the user's stored open versions at the first applying
    batch. The snapshot after batch T is the stored history with, per version
    id, its latest change up to T applied.
    """
    applied = applying_changes(history, batches)
    deleted = F.col("deleted_at").isNotNull()
    version_id = _version_id()
    chain = applied.select(
        version_id.alias("id"),
        *SOURCE_COLUMNS,
        F.col(_BT),
        deleted.alias("_deleted"),
        F.lead(_BT).over(Window.partitionBy("user_id").orderBy(_BT)).alias("_next"),
    )
    chain = checkpointed(chain)
    opened = chain.select(
        "id",
        *SOURCE_COLUMNS,
        F.when(F.col("_deleted"), F.lit("N")).otherwise(F.lit("Y")).alias("current_flag"),
        F.col(_BT).alias("effective_date"),
        F.when(F.col("_deleted"), F.col(_BT)).alias("expired_date"),
        F.col(_BT),
    )
    closed_later = chain.where(~F.col("_deleted") & F.col("_next").isNotNull()).select(
        "id",
        *SOURCE_COLUMNS,
        F.lit("N").alias("current_flag"),
        F.col(_BT).alias("effective_date"),
        F.col("_next").alias("expired_date"),
        F.col("_next").alias(_BT),
    )
    first_applied = chain.groupBy("user_id").agg(F.min(_BT).alias("_closes_at"))
    stored_closed = (
        history.where(F.col("current_flag") == F.lit("Y"))
        .join(first_applied, "user_id")
        .select(
            "id",
            *SOURCE_COLUMNS,
            F.lit("N").alias("current_flag"),
            "effective_date",
            F.col("_closes_at").alias("expired_date"),
            F.col("_closes_at").alias(_BT),
        )
    )
    return opened.unionByName(closed_later).unionByName(stored_closed)


def apply_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """The snapshot: stored rows with, per version id, the latest of ``changes`` applied."""
    stored = history.select(*HISTORY_COLUMNS, F.lit(None).cast("timestamp").alias(_BT))
    both = stored.unionByName(changes.select(*HISTORY_COLUMNS, _BT))
    fields = [c for c in HISTORY_COLUMNS if c != "id"]
    # NULL batch times (the stored rows) sort lowest, so any change wins over them.
    latest = both.groupBy("id").agg(F.max(F.struct(F.col(_BT), *[F.col(c) for c in fields])).alias("_v"))
    return latest.select("id", *[F.col(f"_v.{c}").alias(c) for c in fields])


def scd2_apply(history: DataFrame, batch: DataFrame, batch_time: dt.datetime | str) -> DataFrame:
    """Apply one batch of changes at load time ``batch_time`` (UTC); see :func:`scd2_replay`."""
    return scd2_replay(history, batch.withColumn(_BT, utc_instant(batch_time)))


def with_daily_batches(feed: DataFrame) -> DataFrame:
    """Tags each feed row with its daily batch: T = the midnight (UTC) after its landing day."""
    day_start = F.floor(F.unix_timestamp("landed_at") / F.lit(86400)) * F.lit(86400)
    return feed.withColumn(_BT, F.timestamp_seconds(day_start + F.lit(86400)))


def repair(history: DataFrame) -> DataFrame:
    """``history`` with flags and expiry set anew, so that a user's versions follow one another.

    Each version ends where the user's next one (by ``effective_date``, then
    ``id``) begins; the last stays open. Deleted versions end at once. The next
    version is sought within the same day first, then among the first versions
    of the user's days, so one user's many versions spread over tasks.
    """
    day = F.to_date("effective_date")
    in_day = Window.partitionBy("user_id", "_day").orderBy("effective_date", "id")
    rows = history.withColumn("_day", day).withColumn("_next", F.lead("effective_date").over(in_day))
    days = history.groupBy("user_id", day.alias("_on")).agg(F.min("effective_date").alias("_first"))
    later = F.lead("_first").over(Window.partitionBy("user_id").orderBy("_on"))
    days = days.select(F.col("user_id").alias("_user"), "_on", later.alias("_later"))
    same = F.col("user_id").eqNullSafe(F.col("_user")) & F.col("_day").eqNullSafe(F.col("_on"))
    deleted = F.col("deleted_at").isNotNull()
    end = F.when(deleted, F.col("effective_date")).otherwise(F.coalesce("_next", "_later"))
    fixed = rows.join(days, same, "left").withColumn("expired_date", end)
    flag = F.when(deleted | F.col("expired_date").isNotNull(), F.lit("N")).otherwise(F.lit("Y"))
    return fixed.withColumn("current_flag", flag).select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------------------
# The two-step merge: an update merge, then an insert merge.


_COPY = "_copy"


def numbered_copies(batch: DataFrame) -> DataFrame:
    """``batch`` with ``_copy``, which numbers equal rows from 1."""
    counted = batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return expand_counts(counted, "_copies", number=_COPY).drop("_copies")


def content_id(*more: Column) -> Column:
    """An id from a numbered row's source values, landing time and copy number, and from ``more``."""
    return hashed_uuid(*[F.col(c) for c in SOURCE_COLUMNS], F.unix_micros(F.col("landed_at")), F.col(_COPY), *more)


def prepare_versions(batch: DataFrame, batch_time: Column) -> DataFrame:
    """Adds the history columns to raw rows: id, flag from deletion, effective and expiry times.

    ``current_flag`` is ``Y`` unless ``deleted_at`` is set; ``expired_date`` is
    the batch time for deleted rows. Ids follow from the row, its copy number
    and the batch time, so repeated rows and repeated runs get ids of their own.
    """
    deleted = F.col("deleted_at").isNotNull()
    return numbered_copies(batch.select(*SOURCE_COLUMNS, "landed_at")).select(
        content_id(F.unix_micros(batch_time)).alias("id"),
        *SOURCE_COLUMNS,
        F.when(deleted, F.lit("N")).otherwise(F.lit("Y")).alias("current_flag"),
        batch_time.alias("effective_date"),
        F.when(deleted, batch_time).alias("expired_date"),
    )


def expire_deleted(versions: DataFrame, batch_time: Column) -> DataFrame:
    """Sets ``expired_date`` to the batch time on versions that arrive already deleted."""
    return versions.withColumn(
        "expired_date", F.when(F.col("deleted_at").isNotNull(), batch_time).otherwise(F.col("expired_date"))
    )


def merge_update(history: DataFrame, changes: DataFrame, batch_time: Column) -> DataFrame:
    """The update merge: stored rows of a changed user whose ``updated_at`` differs
    take the change's ``current_flag`` and ``expired_date``.

    A merge takes one source row per target row; where several changes of a
    user match, the newest (as in :func:`newest_changes`) is used.
    """
    newest = newest_changes(changes.withColumn(_BT, batch_time)).select(
        "user_id",
        F.col("updated_at").alias("_src_updated_at"),
        F.when(F.col("deleted_at").isNotNull(), F.lit("N")).otherwise(F.lit("Y")).alias("_src_flag"),
        F.when(F.col("deleted_at").isNotNull(), batch_time).alias("_src_expired"),
    )
    matched = history.join(newest, "user_id", "left")
    hit = F.col("_src_updated_at").isNotNull() & (F.col("updated_at") != F.col("_src_updated_at"))
    return matched.select(
        "id",
        *SOURCE_COLUMNS,
        F.when(hit, F.col("_src_flag")).otherwise(F.col("current_flag")).alias("current_flag"),
        "effective_date",
        F.when(hit, F.col("_src_expired")).otherwise(F.col("expired_date")).alias("expired_date"),
    )


def merge_insert(history: DataFrame, versions: DataFrame) -> DataFrame:
    """The insert merge on ``id``: versions whose id the history lacks are appended."""
    ids = history.select("id")
    fresh = versions.join(ids, "id", "left_anti").select(*HISTORY_COLUMNS)
    return history.select(*HISTORY_COLUMNS).unionByName(fresh)


def scd2_two_step(history: DataFrame, batch: DataFrame, batch_time: dt.datetime | str) -> DataFrame:
    """The two-step merge over the stored history.

    1. New users (anti join) and changed rows (``updated_at`` text differs
       from any stored version of the user) are prepared as versions, one per
       feed row, and unioned.
    2. Update merge (:func:`merge_update`): an ordinary update therefore
       leaves the old row current, and a stored row can be reopened.
    3. Insert merge on the ids (:func:`merge_insert`): prepared rows are
       appended, unless a run at the same batch time has stored them already.
    """
    t = utc_instant(batch_time)
    if "landed_at" not in batch.columns:
        raise ValueError("the batch needs landed_at to pick the newest change")
    src = batch.select(*SOURCE_COLUMNS, "landed_at")
    fresh = expire_deleted(prepare_versions(new_records(src, history), t), t)
    changed_rows = rows_with_other_versions(src, history)
    changed = prepare_versions(changed_rows, t)
    updated = merge_update(history, changed_rows, t)
    return merge_insert(updated, fresh.unionByName(changed))


# Lateness bands of a landed change (landed_at minus its version time), upper bounds in seconds.
FEED_LATENESS_BANDS = [("on_time", 86400), ("up_to_2_days", 2 * 86400), ("up_to_30_days", 30 * 86400), ("over_30_days", None)]


def feed_lateness(feed: DataFrame) -> DataFrame:
    """Per UTC landing day and lateness band: feed rows and the latest lateness in hours.

    Lateness is ``landed_at`` minus the change's version time (``updated_at``
    read as a date or date and time, in the session time zone); rows whose
    ``updated_at`` cannot be read fall in the band ``unreadable``. The counts
    tell how far back a replay has to reach to pick up late changes.
    """
    late = F.unix_timestamp("landed_at") - F.unix_timestamp(parse_day_or_time("updated_at"))
    band = F.when(F.col("_late").isNull(), F.lit("unreadable"))
    for name, bound in FEED_LATENESS_BANDS:
        band = band.otherwise(F.lit(name)) if bound is None else band.when(F.col("_late") < F.lit(bound), F.lit(name))
    day = F.date_from_unix_date(F.floor(F.unix_timestamp("landed_at") / F.lit(86400)).cast("int"))
    rows = feed.select(day.alias("batch_date"), late.alias("_late"))
    return rows.groupBy("batch_date", band.alias("lateness_band")).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.max("_late") / F.lit(3600.0)).alias("max_late_hours"),
    )


# ---------------------------------------------------------------------------
# The history from the source's numbered change log.

LOG_COLUMNS = ["user_status", "location_id"]


def history_from_log(changes: DataFrame) -> DataFrame:
    """Every user's versions from numbered changes, one per insert or update, in order of ``change_seq``.

    An insert sets both columns, an update those it names, and a delete clears
    them; a version holds what was last set. It expires with the user's next
    change. The last setting and the next change are looked up across blocks of
    the log, so the shared guest account is spread over many tasks. Repeated rows
    count once, and other operations are ignored.
    """
    operation, seq = F.col("operation"), F.col("change_seq")
    log = changes.where(operation.isin("insert", "update", "delete")).dropDuplicates(["change_seq"])
    log = in_blocks(log.select("change_seq", "user_id", "operation", "changed_columns", *LOG_COLUMNS, "changed_at"), ["user_id"], "change_seq")

    def setting(column: str) -> Column:
        value = F.when(operation != "delete", F.col(column)).alias("value")
        return F.when((operation != "update") | F.array_contains("changed_columns", column), F.struct(seq, value))

    log = running(log, ["user_id"], "change_seq", {f"_{c}": setting(c) for c in LOG_COLUMNS}, inclusive=True)
    log = running(log, ["user_id"], "change_seq", {"_next": F.struct(seq, "changed_at")}, ahead=True)
    return log.where(operation != "delete").select(
        "change_seq",
        "user_id",
        *[F.col(f"_{c}.value").alias(c) for c in LOG_COLUMNS],
        F.when(F.col("_next").isNull(), "Y").otherwise("N").alias("current_flag"),
        F.col("changed_at").alias("effective_date"),
        F.col("_next.changed_at").alias("expired_date"),
    )
