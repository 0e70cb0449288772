"""Utilization on a small fleet built here (every edge case once) and laws on stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.operators import utilization as U
from martkit.plans import fleet
from martkit.sources.tables import SCHEMAS, load
from tests.conftest import tables

UTC = dt.timezone.utc


def ts(month, day, h=0, m=0, s=0):
    return dt.datetime(2024, month, day, h, m, s, tzinfo=UTC)


# A made-up fleet: locations 10 and 20; vehicle 4 points to location 99; vehicle 7 has no history.
HISTORY = [
    (1, 1, "ONRENT", ts(1, 1), ts(1, 1, 6), ts(1, 1)),
    (2, 1, "YARD", ts(1, 1, 6), ts(1, 1, 8), ts(1, 1, 6)),
    (3, 1, "CLEANING", ts(1, 2), ts(1, 2, 1), ts(1, 2)),
    (4, 1, "DRIVE_CAR", ts(1, 2, 1), ts(1, 2, 2), ts(1, 2, 1)),
    (5, 2, "SOLD", ts(1, 1), ts(1, 1, 5), ts(1, 1)),
    (6, 3, "ONRENT", ts(1, 1), None, ts(1, 1)),
    (7, 4, "ONRENT", ts(1, 1), ts(1, 1, 1), ts(1, 1)),
    (8, 5, "ONRENT", ts(1, 1), ts(1, 1, 1), None),
    (9, 6, "YARD", ts(1, 1), ts(1, 1, 0, 0, 1), ts(1, 1)),
    (10, 6, "ONRENT", ts(1, 1, 0, 0, 1), ts(1, 4, 11, 20), ts(1, 1, 0, 0, 1)),
    (11, 8, "ONRENT", ts(1, 1), ts(1, 1, 1), ts(1, 1)),
]
VEHICLES = [(i, f"car {i}", f"PL-{i}", 99 if i == 4 else (10 if i % 2 else 20)) for i in range(1, 8)]
LOCATIONS = [(10, "North"), (20, "South")]


@pytest.fixture(scope="module")
def frames(spark):
    return (
        spark.createDataFrame(HISTORY, SCHEMAS["vehicle_histories"]),
        spark.createDataFrame(VEHICLES, SCHEMAS["vehicles"]),
        spark.createDataFrame(LOCATIONS, SCHEMAS["locations"]),
    )


def test_fleet_report_rows_and_text(frames):
    h, v, l = frames
    rows = {(r["vehicle_id"], r["created_date"]): r for r in U.fleet_report(h, v, l).collect()}
    assert set(rows) == {(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 2)), (2, dt.date(2024, 1, 1)),
                         (3, dt.date(2024, 1, 1)), (6, dt.date(2024, 1, 1))}
    one = rows[(1, dt.date(2024, 1, 2))]
    assert one["available_utilization_hour"] == 10.0
    assert (one["utilization"], one["drive_car_utilization"], one["ops_utilization"], one["lost_utilization"]) == (
        "60.0", "10.0", "10.0", "20.0")
    two = rows[(2, dt.date(2024, 1, 1))]
    assert two["available_utilization_hour"] == 0.0 and two["utilization"] is None
    three = rows[(3, dt.date(2024, 1, 1))]
    assert three["available_utilization_hour"] is None and three["on_rent"] is None
    six = rows[(6, dt.date(2024, 1, 1))]
    assert six["utilization"] == "99.999666666666"
    assert six["lost_utilization"] == "3.3333333333333"  # the cut removes the exponent
    assert str(six["idle_in_yard"]) == "0.0003"


def test_open_rentals_add_nothing_beside_other_rows(spark, frames):
    _, v, l = frames
    rows = [(1, 1, "ONRENT", ts(1, 1), None, ts(1, 1)), (2, 1, "YARD", ts(1, 1), ts(1, 1, 2), ts(1, 1)), (3, 2, "ONRENT", ts(1, 1), None, ts(1, 1)), (4, 2, "SOLD", ts(1, 1), None, ts(1, 1))]
    h = spark.createDataFrame(rows, SCHEMAS["vehicle_histories"])
    report = {r["vehicle_id"]: r for r in U.fleet_report(h, v, l).collect()}
    assert (report[1]["on_rent"], report[1]["utilization"], report[1]["lost_utilization"]) == (0, "0.0", "100.0")
    assert (report[2]["available_utilization_hour"], report[2]["on_rent"], report[2]["utilization"]) == (0.0, 0, None)
    places = {r["location_id"]: r for r in U.location_daily_utilization(h, v, l).collect()}
    assert (places[10]["utilization"], places[10]["lost_utilization"]) == (0.0, 100.0)
    assert places[20]["available_utilization_hour"] == 0.0 and places[20]["utilization"] is None


def test_daily_shares_from_that_days_rows(frames):
    h, _, _ = frames
    rows = {(r["vehicle_id"], r["created_date"]): r for r in U.daily_utilization(h).collect()}
    first = rows[(1, dt.date(2024, 1, 1))]
    assert first["available_utilization_hour"] == 8.0
    assert (first["utilization"], first["lost_utilization"]) == (75.0, 25.0)
    second = rows[(1, dt.date(2024, 1, 2))]
    assert (second["drive_car_utilization"], second["ops_utilization"]) == (50.0, 50.0)
    assert (5, None) not in rows


def test_orphans_reasons(frames):
    h, v, l = frames
    got = {r["vehicle_id"]: (r["reason"], r["history_rows"]) for r in U.fleet_orphans(h, v, l).collect()}
    assert got == {4: ("no_location", 1), 5: ("no_date", 1), 8: ("no_vehicle", 1)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_shares_add_up_to_100(spark, sf):
    shares = fleet.utilization_shares(spark, tables(sf))
    total = sum(F.coalesce(F.col(c), F.lit(0.0)) for c in U.SHARE_COLUMNS)
    defined = shares.where(F.col(U.AVAILABLE).isNotNull() & (F.col(U.AVAILABLE) != 0))
    defined = defined.where(F.greatest(*[F.col(c).isNull() for c in U.HOUR_COLUMNS]) == F.lit(False))
    off = defined.where(F.abs(total - F.lit(100.0)) > F.lit(1e-6)).count()
    assert off == 0


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_daily_hours_add_to_lifetime_when_every_row_is_dated(spark, sf):
    history = load(spark, tables(sf), "vehicle_histories").where(F.col("created_at").isNotNull())
    daily = U.daily_utilization(history).groupBy("vehicle_id").agg(
        *[F.sum(c).alias(c) for c in U.HOUR_COLUMNS]
    )
    life = U.utilization_shares(history).select("vehicle_id", *U.HOUR_COLUMNS)
    joined = daily.alias("d").join(life.alias("l"), "vehicle_id")
    bad = joined.where(
        F.greatest(*[F.abs(F.coalesce(F.col(f"d.{c}"), F.lit(0.0)) - F.coalesce(F.col(f"l.{c}"), F.lit(0.0)))
                     for c in U.HOUR_COLUMNS]) > F.lit(1e-6)
    ).count()
    assert bad == 0
    assert daily.count() == life.count()


def test_fleet_report_vehicles_plus_orphans_cover_the_log(spark):
    folder = tables("odd")
    report = fleet.fleet_report(spark, folder).select("vehicle_id").distinct().count()
    orphans = fleet.fleet_orphans(spark, folder).count()
    logged = load(spark, folder, "vehicle_histories").select("vehicle_id").distinct().count()
    assert report + orphans == logged


def test_active_vehicles_estimates_within_bounds(spark):
    folder = tables("sf0.1")
    est = {r[0]: r[1] for r in fleet.active_vehicles_per_day_approx(spark, folder).collect()}
    history = load(spark, folder, "vehicle_histories").where(F.col("created_at").isNotNull())
    exact = {r[0]: r[1] for r in history.groupBy(F.to_date("created_at")).agg(F.countDistinct("vehicle_id")).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86400])
def test_interval_overlaps_against_union_of_intervals(spark, bucket_seconds):
    # Made-up intervals of one vehicle: nested, chained, spanning many buckets, a copy, a reversed row.
    spans = [(0, 7200), (600, 1200), (7000, 9000), (20000, 20000), (20000, 30000), (25000, 26000), (25000, 26000)]
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(i if i < 6 else 5, 9, "ONRENT", base + dt.timedelta(seconds=a), base + dt.timedelta(seconds=b), base)
            for i, (a, b) in enumerate(spans)]
    rows.append((99, 9, "ONRENT", base + dt.timedelta(seconds=50), base, base))
    df = spark.createDataFrame(rows, SCHEMAS["vehicle_histories"])
    got = U.interval_overlaps(df, bucket_seconds=bucket_seconds).collect()[0]
    covered = set()
    for a, b in spans:
        covered.update(range(a, b))
    total = sum(b - a for a, b in spans)
    assert got["intervals"] == len(spans)
    assert got["interval_hours"] == pytest.approx(total / 3600)
    assert got["covered_hours"] == pytest.approx(len(covered) / 3600)
    assert got["double_counted_hours"] == pytest.approx((total - len(covered)) / 3600)
    assert got["overlapping_rows"] == 4


def test_split_days_cut_at_midnight(frames):
    h, _, _ = frames
    rows = {(r["vehicle_id"], r["day"]): r for r in U.daily_utilization_split(h).collect()}
    # Vehicle 6 is on rent from Jan 1 00:00:01 to Jan 4 11:20: four days, cut at each midnight.
    assert [rows[(6, dt.date(2024, 1, d))]["on_rent"] for d in (1, 2, 3, 4)] == pytest.approx(
        [(86400 - 1) / 3600, 24.0, 24.0, (11 * 3600 + 1200) / 3600]
    )
    assert rows[(6, dt.date(2024, 1, 1))]["idle_in_yard"] == pytest.approx(1 / 3600)
    assert (3, dt.date(2024, 1, 1)) not in rows  # open interval


def test_split_hours_add_to_interval_hours(spark):
    history = load(spark, tables("odd"), "vehicle_histories")
    split = U.daily_utilization_split(history).groupBy("vehicle_id").agg(F.sum(U.AVAILABLE).alias("split"))
    spans = (
        history.select("vehicle_id", "status", (F.unix_timestamp("end_time") - F.unix_timestamp("start_time")).alias("d"))
        .where((F.col("d") > 0) & F.col("status").isin(list(U.STATUS_HOUR_COLUMNS)))
        .groupBy("vehicle_id").agg((F.sum("d") / 3600.0).alias("whole"))
    )
    joined = split.join(spans, "vehicle_id", "left").fillna(0.0, ["whole"])
    assert joined.where(F.abs(F.col("split") - F.col("whole")) > 1e-6).count() == 0
