"""Type 2 history merges: a small sample, laws, and a day-by-day brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martkit.functions.time import parse_day_or_time
from martkit.operators import history as H
from martkit.plans.users import replay_daily, snapshot_after_day
from martkit.session import scratch_path
from martkit.sources.tables import SCHEMAS, load
from tests.conftest import tables

UTC = dt.timezone.utc
T = dt.datetime(2025, 1, 1, tzinfo=UTC)
OLD = dt.datetime(2024, 2, 1, tzinfo=UTC)


def _history(spark, rows):
    return spark.createDataFrame(
        [(f"id-{u}-{i}", u, c, up, s, d, flag, OLD, None) for i, (u, c, up, s, d, flag) in enumerate(rows)],
        SCHEMAS["user_history"],
    )


def _feed(spark, rows):
    return spark.createDataFrame(
        [(u, c, up, s, d, land) for u, c, up, s, d, land in rows], SCHEMAS["user_feed"]
    )


# Users and changes made up for the test: one still current, one that returns after leaving, one who is
# promoted, one who leaves, one whose change repeats what is stored, and one who is new.
STORED = [
    ("ana", "2021-05-10", "2023-03-01", "pending", None, "Y"),
    ("ben", "2020-11-20", "2023-06-15", "active", None, "Y"),
    ("cleo", "2022-08-01", "2023-01-09", "suspended", "2023-01-09", "N"),
    ("dov", "2019-04-04", "2022-12-31", "active", None, "Y"),
    ("eva", "2018-02-17", "2023-09-09", "active", None, "Y"),
]
LANDED = dt.datetime(2024, 7, 2, 3, tzinfo=UTC)
ARRIVED = [
    ("cleo", "2022-08-01", "2024-06-30", "active", None, LANDED),
    ("ana", "2021-05-10", "2024-07-01", "active", None, LANDED),
    ("dov", "2019-04-04", "2024-07-01", "inactive", "2024-07-01", LANDED),
    ("eva", "2018-02-17", "2023-09-09", "active", None, LANDED),
    ("fay", "2024-07-01", "2024-07-01", "new", None, LANDED),
]


def _summary(df):
    return Counter((r["user_id"], r["updated_at"], r["current_flag"], r["expired_date"] is not None) for r in df.collect())


UNTOUCHED = {("ben", "2023-06-15", "Y", False): 1, ("eva", "2023-09-09", "Y", False): 1}
CHANGED = {
    ("ana", "2023-03-01", "N", True): 1,
    ("ana", "2024-07-01", "Y", False): 1,
    ("cleo", "2024-06-30", "Y", False): 1,
    ("dov", "2022-12-31", "N", True): 1,
    ("dov", "2024-07-01", "N", True): 1,
    ("fay", "2024-07-01", "Y", False): 1,
}


def test_merge_closes_what_a_change_supersedes(spark):
    out = H.scd2_apply(_history(spark, STORED), _feed(spark, ARRIVED), T)
    # The version that cleo left with was closed before and stays as it was.
    assert _summary(out) == Counter(UNTOUCHED | CHANGED | {("cleo", "2023-01-09", "N", False): 1})


def test_two_step_merge_leaves_superseded_versions_current(spark):
    out = H.scd2_two_step(_history(spark, STORED), _feed(spark, ARRIVED), T)
    # Its update step writes the new state's flag on the stored version: only dov's deletion closes one.
    stored = {("cleo", "2023-01-09", "Y", False): 1, ("ana", "2023-03-01", "Y", False): 1}
    changed = {row: n for row, n in CHANGED.items() if row[:2] != ("ana", "2023-03-01")}
    assert _summary(out) == Counter(UNTOUCHED | changed | stored)


def test_change_detection_tells_new_changed_and_repeated(spark):
    stored, arrived = _history(spark, STORED), _feed(spark, ARRIVED)
    assert [r["user_id"] for r in H.new_records(arrived, stored).collect()] == ["fay"]
    assert {r["user_id"] for r in H.changed_records(arrived, stored).collect()} == {"ana", "cleo", "dov"}


def test_stale_update_replay_and_null_rows(spark):
    # Users "u" and "v" and their changes are made up for the test.
    silver = _history(spark, [("u", "2020-01-01", "2024-03-01", "active", None, "Y")])
    feed = _feed(spark, [
        ("u", "2020-01-01", "2024-01-01", "inactive", None, LANDED),      # stale: older than stored
        ("u", "2020-01-01", None, "inactive", None, LANDED),              # unreadable version time
        ("u", "2020-01-01", "", "inactive", None, LANDED),
        ("v", "2020-01-01", "2024-05-01", "new", None, LANDED),
        ("v", "2020-01-01", "2024-05-01", "new", None, LANDED),           # a copy in the same batch
        ("v", "2020-01-01", "2024-05-01 10:00:00", "active", None, LANDED),  # newer by time of day
    ])
    out = H.scd2_apply(silver, feed, T)
    rows = {(r["user_id"], r["updated_at"]): r for r in out.collect()}
    assert set(rows) == {("u", "2024-03-01"), ("v", "2024-05-01 10:00:00")}
    assert rows[("u", "2024-03-01")]["current_flag"] == "Y"
    again = H.scd2_apply(out, feed, T)
    assert _summary(again) == _summary(out)


def test_one_current_row_per_user_after_apply_on_clean_history(spark):
    history = load(spark, tables("sf0.01"), "user_history")
    feed = load(spark, tables("sf0.01"), "user_feed")
    clean = history.where(F.col("current_flag") == "N").unionByName(H.current_versions(history).join(
        history, ["user_id", "id", "user_status", "updated_at", "deleted_at", "effective_date"]).select(*history.columns))
    out = H.scd2_apply(clean, feed, T)
    assert H.double_current(out).count() == 0
    assert out.select("id").distinct().count() == out.count()


def _naive(x):
    return x.astimezone(UTC).replace(tzinfo=None) if x is not None and x.tzinfo is not None else x


def _python_replay(history_rows, feed_rows, through=None):
    """Day-by-day loop: apply each landing day's newest change per user at the next midnight."""
    versions = [{k: _naive(v) if isinstance(v, dt.datetime) else v for k, v in r.items()} for r in history_rows]
    feed_rows = [{k: _naive(v) if isinstance(v, dt.datetime) else v for k, v in r.items()} for r in feed_rows]

    def vt(text):
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
            try:
                if text is not None and len(text) == len(dt.datetime(2000, 1, 1).strftime(fmt)):
                    return dt.datetime.strptime(text, fmt)
            except ValueError:
                pass
        return None

    days = sorted({r["landed_at"].date() for r in feed_rows})
    days = [d for d in days if through is None or d <= through]
    for day in days:
        t = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        batch = [r for r in feed_rows if r["landed_at"].date() == day and vt(r["updated_at"])]
        best = {}
        for r in batch:
            key = (vt(r["updated_at"]), r["landed_at"], (r["user_status"] is not None, r["user_status"] or ""),
                   (r["deleted_at"] is not None, r["deleted_at"] or ""))
            if r["user_id"] not in best or key > best[r["user_id"]][0]:
                best[r["user_id"]] = (key, r)
        for user, (_, r) in best.items():
            mine = [v for v in versions if v["user_id"] == user]
            if mine:
                latest = max(mine, key=lambda v: (v["effective_date"], v["id"]))
                stored = vt(latest["updated_at"])
                if stored is not None and not vt(r["updated_at"]) > stored:
                    continue
            for v in mine:
                if v["current_flag"] == "Y":
                    v["current_flag"], v["expired_date"] = "N", t
            deleted = r["deleted_at"] is not None
            versions.append({
                "id": f"new-{user}-{t.isoformat()}", "user_id": user, "created_at": r["created_at"],
                "updated_at": r["updated_at"], "user_status": r["user_status"], "deleted_at": r["deleted_at"],
                "current_flag": "N" if deleted else "Y", "effective_date": t, "expired_date": t if deleted else None,
            })
    return Counter(
        (v["user_id"], v["updated_at"], v["user_status"], v["current_flag"], v["effective_date"], v["expired_date"])
        for v in versions
    )


def _as_counter(df):
    return Counter(
        (r["user_id"], r["updated_at"], r["user_status"], r["current_flag"], r["effective_date"], r["expired_date"])
        for r in df.collect()
    )


@pytest.mark.parametrize("days_per_step", [None, 7])
def test_daily_replay_matches_day_by_day_loop(spark, days_per_step):
    history = load(spark, tables("sf0.001"), "user_history")
    feed = load(spark, tables("sf0.001"), "user_feed")
    expected = _python_replay([r.asDict() for r in history.collect()], [r.asDict() for r in feed.collect()])
    out = replay_daily(spark, history, feed, scratch_path(spark, "replay"), days_per_step=days_per_step)
    assert _as_counter(out) == expected


@pytest.mark.parametrize("days_per_step", [None, 1, 3])
def test_stored_versions_dated_after_the_batch(spark, days_per_step):
    # Made-up users whose latest stored version takes effect in the middle of the replay.
    stored = [
        (f"id{i}", user, "2023-01-01", updated, "active", None, "Y", dt.datetime(2024, 3, day, 12, tzinfo=UTC), None)
        for i, (user, updated, day) in enumerate([("a", "2024-02-01", 5), ("a", "2024-01-01", 1), ("b", "unreadable", 4), ("c", "2024-03-09", 6)])
    ]
    feed = [
        (user, "2023-01-01", updated, status, None, dt.datetime(2024, 3, day, 3, tzinfo=UTC))
        for user in "abcd"
        for day, updated, status in [(1, "2024-02-20", "s1"), (2, "2024-02-10", "s2"), (4, "2024-02-15", "s3"), (6, "2024-02-05", "s4"), (7, "2024-02-06", "s5"), (9, "2024-02-04", "s6")]
    ]
    history, changes = spark.createDataFrame(stored, SCHEMAS["user_history"]), spark.createDataFrame(feed, SCHEMAS["user_feed"])
    expected = _python_replay([r.asDict() for r in history.collect()], [r.asDict() for r in changes.collect()])
    out = replay_daily(spark, history, changes, scratch_path(spark, "replay-dated"), days_per_step=days_per_step)
    assert _as_counter(out) == expected


def test_daily_replay_resumes_after_last_finished_step(spark):
    history = load(spark, tables("sf0.001"), "user_history")
    feed = load(spark, tables("sf0.001"), "user_feed")
    root = scratch_path(spark, "replay-resume")
    days = sorted(r[0] for r in feed.select(F.to_date("landed_at")).distinct().collect())
    cut = days[len(days) // 2]
    # A first run that stopped halfway: only the early days had arrived.
    replay_daily(spark, history, feed.where(F.to_date("landed_at") <= F.lit(cut)), root, days_per_step=5)
    resumed = replay_daily(spark, history, feed, root, days_per_step=5)
    fresh = replay_daily(spark, history, feed, scratch_path(spark, "replay-fresh"))
    assert _as_counter(resumed) == _as_counter(fresh)


def test_version_time_parsing(spark):
    df = spark.createDataFrame([("2024-02-30",), ("0000-00-00",), ("2024-01-05 10:11:12",), ("2024-01-05",), ("",)], "t string")
    got = [r[0] for r in df.select(parse_day_or_time("t")).collect()]
    assert got[0] is None and got[1] is None and got[4] is None
    assert got[2] == dt.datetime(2024, 1, 5, 10, 11, 12) and got[3] == dt.datetime(2024, 1, 5)


def test_snapshot_after_any_day_matches_the_loop_stopped_there(spark):
    history = load(spark, tables("sf0.001"), "user_history")
    feed = load(spark, tables("sf0.001"), "user_feed")
    root = scratch_path(spark, "replay-days")
    replay_daily(spark, history, feed, root, days_per_step=30)
    days = sorted(r[0] for r in feed.select(F.to_date("landed_at")).distinct().collect())
    h_rows, f_rows = [r.asDict() for r in history.collect()], [r.asDict() for r in feed.collect()]
    for day in (days[0], days[len(days) // 3], days[-1]):
        assert _as_counter(snapshot_after_day(spark, history, root, day)) == _python_replay(h_rows, f_rows, day)


def test_resumed_replay_applies_rows_that_landed_later_the_same_day(spark):
    # Made-up changes: gus lands in the morning, hal in the evening after that day's run, ida a day later.
    day = [dt.datetime(2024, 7, 2, 3, tzinfo=UTC), dt.datetime(2024, 7, 2, 20, tzinfo=UTC), dt.datetime(2024, 7, 3, 3, tzinfo=UTC)]
    rows = [(u, "2024-07-01", "2024-07-01", "new", None, at) for u, at in zip(("gus", "hal", "ida"), day, strict=True)]
    history, root = _history(spark, STORED), scratch_path(spark, "replay-late")
    replay_daily(spark, history, _feed(spark, rows[:1]), root, days_per_step=1)
    resumed = replay_daily(spark, history, _feed(spark, rows), root, days_per_step=1)
    whole = replay_daily(spark, history, _feed(spark, rows), scratch_path(spark, "replay-whole"), days_per_step=1)
    assert _summary(resumed) == _summary(whole)
    assert {"gus", "hal", "ida"} <= {r["user_id"] for r in resumed.collect()}


def test_two_step_merge_adds_each_feed_row_once_per_run_with_its_own_id(spark):
    history, feed = load(spark, tables("odd"), "user_history"), load(spark, tables("odd"), "user_feed")
    before, arrived = history.count(), feed.count()
    once = H.scd2_two_step(history, feed, T)
    twice = H.scd2_two_step(once, feed, dt.datetime(2030, 1, 1, tzinfo=UTC))
    assert once.count() <= before + arrived
    assert twice.count() <= once.count() + arrived
    added = twice.join(history.select("id").distinct(), "id", "left_anti")
    assert added.count() == added.select("id").distinct().count() > 0


def test_expire_deleted_sets_the_batch_time_on_deleted_versions_only(spark):
    # Made-up versions without an expiry yet.
    rows = [("1", "kim", None), ("2", "lou", "2024-05-01")]
    versions = spark.createDataFrame(rows, "id string, user_id string, deleted_at string").withColumn("expired_date", F.lit(None).cast("timestamp"))
    out = H.expire_deleted(versions, F.lit(dt.datetime(2024, 6, 1)))
    assert {r["user_id"]: r["expired_date"] for r in out.collect()} == {"kim": None, "lou": dt.datetime(2024, 6, 1)}
