"""Storage layouts: one-day replacement, bronze reruns, versioned tables, quarantine laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martkit.operators.quality import rule_counts
from martkit.plans import fleet, users
from martkit.session import scratch_path
from martkit.sources import files
from martkit.sources.tables import load
from tests.conftest import tables


def test_refresh_replaces_only_its_day_and_clears_an_emptied_day(spark):
    history = load(spark, tables("sf0.01"), "vehicle_histories")
    store = scratch_path(spark, "daily-store")
    days = [dt.date(2024, 3, 14), dt.date(2024, 3, 15), dt.date(2024, 3, 16)]
    for d in days:
        fleet.refresh_day(spark, history, store, d)
    before = {d: fleet.read_day(spark, store, d).count() for d in days}
    assert all(n > 0 for n in before.values())
    # Rerunning a day gives the same content.
    fleet.refresh_day(spark, history, store, days[1])
    assert fleet.read_day(spark, store, days[1]).count() == before[days[1]]
    # A day whose rows disappeared is emptied; the neighbours stay as they were.
    fleet.refresh_day(spark, history.where(F.lit(False)), store, days[1])
    assert fleet.read_day(spark, store, days[1]).count() == 0
    assert fleet.read_day(spark, store, days[0]).count() == before[days[0]]
    assert fleet.read_day(spark, store, days[2]).count() == before[days[2]]


def test_bronze_rerun_keeps_one_copy(spark):
    feed = load(spark, tables("sf0.01"), "user_feed")
    root = scratch_path(spark, "bronze")
    users.land_bronze(feed, root)
    users.land_bronze(feed.where(F.to_date("landed_at") < F.lit(dt.date(2024, 1, 1))), root)
    assert users.read_bronze(spark, root).count() == feed.count()


def test_versioned_table_reads_newest_committed(spark):
    root = scratch_path(spark, "versions")
    files.publish_version(spark, spark.range(3), root)
    files.publish_version(spark, spark.range(5), root)
    assert files.committed_versions(spark, root) == [1, 2]
    assert files.read_latest_version(spark, root).count() == 5


def test_quarantine_laws(spark):
    folder = tables("odd")
    feed = load(spark, folder, "user_feed")
    split = users.quarantine(spark, folder)
    assert split.count() == feed.count()
    counts = {r["rule"]: (r["passed"], r["failed"]) for r in rule_counts(feed, users.feed_rules()).collect()}
    for rule, (passed, failed) in counts.items():
        assert passed + failed == feed.count()
        assert split.where(F.array_contains("failed_rules", rule)).count() == failed


def test_layered_refresh_rerun_changes_nothing(spark):
    folder = tables("sf0.001")
    feed, history = load(spark, folder, "user_feed"), load(spark, folder, "user_history")
    root = scratch_path(spark, "layers")
    first = sorted(users.refresh_layers(spark, feed, history, root).collect())
    second = sorted(users.refresh_layers(spark, feed, history, root).collect())
    assert first == second
    silver = files.committed_versions(spark, f"{root}/silver")
    snap = [spark.read.parquet(f"{root}/silver/version={v}") for v in silver]
    assert sorted(snap[0].collect()) == sorted(snap[1].collect())


def test_refresh_of_a_day_without_rows_reads_back_empty(spark):
    history = load(spark, tables("sf0.001"), "vehicle_histories")
    store = scratch_path(spark, "empty-day-store")
    fleet.refresh_day(spark, history, store, dt.date(1999, 1, 1))
    assert fleet.read_day(spark, store, dt.date(1999, 1, 1)).count() == 0
