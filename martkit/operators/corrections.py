"""Daily utilization kept right under corrections, by signed differences.

The stored daily figures are plain sums, so a corrected log row changes them by
what it adds now minus what it added before. Each run stores one difference for
what a row no longer adds and one for what it adds instead. A day's figures are
its stored sums plus its differences; days without any are read as stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.time import duration_seconds, utc_date
from martkit.operators.utilization import AVAILABLE, SHARE_GROUPS, STATUS_HOUR_COLUMNS

KEYS = ["vehicle_id", "created_date"]
SUMS = ["log_rows", "open_rows", "available", *SHARE_GROUPS]
DAILY_SCHEMA = "vehicle_id bigint, created_date date, " + ", ".join(f"{c} bigint" for c in SUMS)
DIFFERENCE_SCHEMA = "history_id bigint, correction_id bigint, vehicle_id bigint, created_date date, status string, seconds bigint, copies bigint"


def _group_of(status: str) -> str:
    return next(group for group, members in SHARE_GROUPS.items() if STATUS_HOUR_COLUMNS[status] in members)


def daily_sums(rows: DataFrame) -> DataFrame:
    """Sums per vehicle and day of (vehicle_id, created_date, status, seconds, copies), where copies may be negative."""
    listed, copies = F.col("status").isin(list(STATUS_HOUR_COLUMNS)), F.col("copies")
    timed = F.coalesce("seconds", F.lit(0)) * copies

    def total(condition, value):
        return F.sum(F.when(condition, value).otherwise(0))

    groups = {g: [s for s in STATUS_HOUR_COLUMNS if _group_of(s) == g] for g in SHARE_GROUPS}
    return rows.where("vehicle_id is not null and created_date is not null").groupBy(*KEYS).agg(
        F.sum(copies).alias("log_rows"),
        total(listed & F.col("seconds").isNull(), copies).alias("open_rows"),
        total(listed, timed).alias("available"),
        *[total(F.col("status").isin(statuses), timed).alias(group) for group, statuses in groups.items()],
    )


def log_rows(history: DataFrame) -> DataFrame:
    """The log's rows as :func:`daily_sums` takes them."""
    return history.select(
        "history_id", "vehicle_id", utc_date("created_at").alias("created_date"), "status", duration_seconds("start_time", "end_time").alias("seconds"), F.lit(1).cast("long").alias("copies")
    )


def differences(history: DataFrame, corrections: DataFrame, taken: DataFrame) -> DataFrame:
    """What new corrections change, given the differences ``taken`` before.

    Per log row the greatest ``correction_id`` counts, for all its copies.
    Corrections of unknown rows do nothing, and so do those already taken in.
    ``withdraw`` removes the row; anything else replaces its vehicle, status and
    times, NULLs included.
    """
    newest = corrections.groupBy("history_id").agg(F.max(F.struct("correction_id", "action", "vehicle_id", "status", "start_time", "end_time")).alias("new"))
    latest = taken.groupBy("history_id").agg(F.max(F.struct("correction_id", "copies", "vehicle_id", "status", "seconds")).alias("old"))
    pending = newest.join(latest, "history_id", "left").where("old is null or new.correction_id > old.correction_id")
    # Copies of a log row are equal, so one stands for all.
    logged = log_rows(history).join(pending.select("history_id"), "history_id", "left_semi").groupBy("history_id").agg(F.first(F.struct("vehicle_id", "created_date", "status", "seconds")).alias("log"), F.count("*").alias("n"))
    both = logged.join(pending, "history_id")
    first = F.col("old").isNull()
    before = F.struct(
        F.lit(None).cast("long").alias("correction_id"),
        *[F.when(first, F.col(f"log.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in ("vehicle_id", "status", "seconds")],
        (-F.when(first, F.col("n")).otherwise(F.col("old.copies"))).alias("copies"),
    )
    after = F.struct(
        F.col("new.correction_id").alias("correction_id"),
        F.col("new.vehicle_id").alias("vehicle_id"),
        F.col("new.status").alias("status"),
        duration_seconds("new.start_time", "new.end_time").alias("seconds"),
        F.when(F.col("new.action") == "withdraw", 0).otherwise(F.col("n")).alias("copies"),
    )
    changes = both.select("history_id", F.col("log.created_date").alias("created_date"), F.explode(F.array(before, after)).alias("c"))
    return changes.select("history_id", "c.correction_id", "c.vehicle_id", "created_date", "c.status", "c.seconds", "c.copies")


def corrected_utilization(daily: DataFrame, taken: DataFrame, columns: Sequence[str] = tuple(SHARE_GROUPS)) -> DataFrame:
    """Available hours and shares per vehicle and day, from stored sums and differences.

    Days that lost their last row are gone. A status without any seconds counts
    as 0; available hours are NULL only if every row has a listed status and lacks
    seconds.
    """
    changes = daily_sums(taken).select(*KEYS, F.struct(*SUMS).alias("change"))
    sums = daily.join(changes, KEYS, "full").select(*KEYS, *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"change.{c}", F.lit(0))).alias(c) for c in SUMS]).where("log_rows > 0")
    hours = F.when(F.col("open_rows") < F.col("log_rows"), F.col("available") / F.lit(3600.0))
    return sums.select(*KEYS, hours.alias(AVAILABLE), *[F.try_divide(F.col(g) * F.lit(100.0), F.col("available")).alias(g) for g in columns])
