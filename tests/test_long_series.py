"""Jobs that look along series of any length against plain loops, on made-up rows cut into many blocks."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from martkit.operators import history, utilization
from martkit.plans import fleet
from martkit.sources.tables import SCHEMAS, load
from tests.conftest import tables

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _at(hours):
    return None if hours is None else T0 + dt.timedelta(hours=hours)


def test_each_change_gets_the_version_of_its_time(spark):
    pick = random.Random(3)
    # User "u1" holds most rows, versions overlap, and some start at the same time.
    users = ["u1"] * 6 + ["u2", "u3"]
    versions = []
    for i in range(90):
        begin = pick.randrange(60)
        end = pick.choice([None, begin + pick.randrange(30), begin])
        versions.append((f"id{i:02}", pick.choice(users), "c", f"v{i}", "s", None, "Y", _at(begin), _at(end)))
    feed = [(pick.choice([*users, "new"]), "c", str(i % 40), None, None, _at(pick.randrange(80))) for i in range(150)]
    rows = spark.createDataFrame(feed, SCHEMAS["user_feed"]).repartition(4)
    stored = spark.createDataFrame(versions, SCHEMAS["user_history"])
    found = history.with_version_then(rows, stored, "landed_at", {"id": "version_id", "updated_at": "was"})
    wanted = []
    for row in feed:
        valid = [v for v in versions if v[1] == row[0] and v[7] <= row[5] and (v[8] is None or v[8] > row[5])]
        version = max(valid, key=lambda v: (v[7], v[0]), default=None)
        wanted.append((row[0], row[2], row[5].replace(tzinfo=None), version and version[0], version and version[3]))
    got = [(r.user_id, r.updated_at, r.landed_at, r.version_id, r.was) for r in found.collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_history_from_log_equals_a_loop(spark):
    pick = random.Random(4)
    log = []
    for seq in range(300):
        operation = pick.choice(["insert", "update", "update", "update", "delete", "comment"])
        named = pick.choice([None, [], ["user_status"], ["location_id"], ["location_id", "user_status"]])
        log.append((seq * 3, pick.choice(["GUEST"] * 5 + ["a", "b"]), operation, named, pick.choice(["x", "y", None]), pick.choice([1, 2, None]), _at(pick.randrange(9)), T0))
    found = history.history_from_log(spark.createDataFrame(log + log[:40], SCHEMAS["user_changes"]).repartition(5))
    wanted, state, latest = {}, {}, {}
    for seq, user, operation, named, status, location, at, _ in log:
        if operation == "comment":
            continue
        if user in latest and latest[user] in wanted:
            wanted[latest[user]][3:] = ["N", at.replace(tzinfo=None)]
        latest[user] = seq
        values = dict(state.get(user, {"user_status": None, "location_id": None}))
        new = {"user_status": status, "location_id": location}
        for column in new:
            if operation == "insert" or (operation == "update" and column in (named or [])):
                values[column] = new[column]
        if operation == "delete":
            state.pop(user, None)
            continue
        state[user] = values
        wanted[seq] = [user, values["user_status"], values["location_id"], "Y", None]
    assert {r.change_seq: [r.user_id, r.user_status, r.location_id, r.current_flag, r.expired_date] for r in found.collect()} == wanted


def test_active_vehicles_stay_close_to_the_exact_number(spark):
    log = load(spark, tables("sf0.1"), "vehicle_histories")
    days = log.where("created_at is not null").select(F.to_date("created_at").alias("day"), "vehicle_id").distinct().toPandas()
    found = fleet.active_vehicles_any_period(spark, tables("sf0.1"), (1, 7, 90)).toPandas()
    assert len(found) == 3 * ((days.day.max() - days.day.min()).days + 1)
    errors = []
    for r in found[found.last_day.map(lambda d: d.day in (1, 15))].itertuples():
        first = r.last_day - dt.timedelta(days=r.days - 1)
        exact = days[(days.day >= first) & (days.day <= r.last_day)].vehicle_id.nunique()
        errors.append(abs(r.active_vehicles - exact) / max(exact, 1))
    assert max(errors) < 0.05
    nothing = utilization.active_vehicles_in_periods(spark.createDataFrame([], "day date, sketch binary"), (7,))
    assert nothing.count() == 0


def _utilization(df):
    return sorted(tuple(None if v is None else round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_corrections_in_several_runs_equal_a_full_recomputation(spark, tmp_path):
    pick = random.Random(6)
    log = [(i, pick.choice([100, 100, 1, 2]), pick.choice(["ONRENT", "YARD", "TRANSIT", "SOLD", None]), _at(pick.randrange(40)), _at(pick.choice([None, 50, 60])), _at(pick.choice([None, 3, 30, 60]))) for i in range(80)]
    log += log[:9]
    fixes = [
        (i, pick.randrange(90), pick.choice(["replace", "replace", "withdraw"]), pick.choice([1, 2, 3, None]), pick.choice(["ONRENT", "PENDING", None]), _at(pick.choice([None, 1])), _at(pick.choice([None, 9])), T0)
        for i in range(120)
    ]
    fixes = [(*f[:3], None, None, None, None, T0) if f[2] == "withdraw" else f for f in fixes]
    rows = spark.createDataFrame(log, SCHEMAS["vehicle_histories"])
    for upto in (40, 40, 120):
        known = spark.createDataFrame(fixes[:upto] + fixes[: upto // 4], SCHEMAS["history_corrections"])
        found = fleet.take_corrections(spark, rows, known, f"{tmp_path}/store")
        newest = {f[1]: f for f in fixes[:upto]}
        corrected = [(h[0], *newest[h[0]][3:7], h[5]) if h[0] in newest else h for h in log if newest.get(h[0], (0, 0, ""))[2] != "withdraw"]
        corrected = [h for h in corrected if h[1] is not None]
        anew = fleet.take_corrections(spark, spark.createDataFrame(corrected, SCHEMAS["vehicle_histories"]), known.limit(0), f"{tmp_path}/anew{random.random()}")
        assert _utilization(found) == _utilization(anew)
