"""Timelines against second-by-second models on made-up logs, and against their SQL on the stored tables."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from martkit.operators import timeline
from martkit.plans import timelines
from martkit.sources.tables import SCHEMAS
from tests.conftest import tables
from tests.oracle import assert_same

CASES = [
    (timelines.status_timeline, timelines.STATUS_TIMELINE_SQL),
    (timelines.peak_rentals, timelines.PEAK_RENTALS_SQL),
    (timelines.rental_turnaround, timelines.RENTAL_TURNAROUND_SQL),
]
T0 = dt.datetime(2024, 2, 28, 23, 59, 0, tzinfo=dt.timezone.utc)
LENGTH = 400


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement(spark, folder, job, sql):
    assert_same(job(spark, tables(folder)), sql, tables(folder))


def _at(second):
    return None if second is None else T0 + dt.timedelta(seconds=second)


def _log(seed):
    """A made-up log: vehicle 1 has most rows and much overlap, some rows lack an end or end too early."""
    pick = random.Random(seed)
    rows = []
    for i in range(260):
        s = pick.randrange(LENGTH)
        e = pick.choice([s + pick.randrange(1, 12), s + pick.randrange(1, 12), s + pick.randrange(150), s - 3, s, None])
        rows.append((i, pick.choice([1, 1, 1, 1, 2, 3]), pick.choice(["ONRENT", "ONRENT", "YARD", "PENDING", None]), s, e))
    return rows + rows[:20]


def _covering(rows):
    """Per vehicle, (start, id, end, status) of the rows that cover time."""
    found = {}
    for i, v, status, s, e in set(rows):
        later = [r[3] for r in rows if r[1] == v and r[3] > s]
        e = e if e is not None else min(later, default=10**6)
        if e > s:
            found.setdefault(v, []).append((s, i, e, status))
    return found


@pytest.fixture(scope="module", params=[1, 2])
def log(spark, request):
    rows = _log(request.param)
    df = spark.createDataFrame([(i, v, c, _at(s), _at(e), None) for i, v, c, s, e in rows], SCHEMAS["vehicle_histories"])
    return rows, df.repartition(3)


def test_timeline_equals_a_model_by_seconds(log):
    rows, df = log
    seconds = {}
    for vehicle, covering in _covering(rows).items():
        for t in range(2 * LENGTH):
            running = [r for r in covering if r[0] <= t < r[2]]
            if running:
                seconds[vehicle, t] = max(running, key=lambda r: r[:2])[3]
    periods = sorted((r.vehicle_id, r.start_time, r.end_time, r.status) for r in timeline.status_timeline(df).collect() if r.end_time) + [
        (r.vehicle_id, r.start_time, None, r.status) for r in timeline.status_timeline(df).collect() if not r.end_time
    ]
    naive = T0.replace(tzinfo=None)
    found, ends = {}, {}
    for vehicle, start, end, status in periods:
        begin = int((start - naive).total_seconds())
        until = int((end - naive).total_seconds()) if end else 2 * LENGTH
        ends[vehicle, until] = status
        for t in range(begin, until):
            assert (vehicle, t) not in found
            found[vehicle, t] = status
    assert found == seconds
    # Neighbouring periods differ in status, so each is as long as can be.
    assert not any((v, s) in ends and ends[v, s] == c for v, s, c in [(v, int((a - naive).total_seconds()), c) for v, a, _, c in periods])


def test_the_log_is_swept_once(log):
    """Periods at the edges of blocks and all others are read from one stored result."""
    plan = timeline.status_timeline(log[1])._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" not in plan


def _rented(covering):
    return {t for s, _, e, status in covering if status == "ONRENT" for t in range(s, min(e, 90_000))}


def test_peaks_and_turnarounds_equal_a_plain_loop(spark, log):
    rows, df = log
    vehicles = spark.createDataFrame([(1, "a", None, 7), (2, "b", None, 7), (3, "c", None, 8), (4, "d", None, 7)], SCHEMAS["vehicles"])
    locations = spark.createDataFrame([(7, "North"), (8, None), (9, "Empty")], SCHEMAS["locations"])
    rented = {v: _rented(c) for v, c in _covering(rows).items()}
    peaks = {(r.location_id, r.day): r for r in timeline.peak_rentals(df, vehicles, locations).collect()}
    for location, fleet in [(7, [1, 2, 4]), (8, [3])]:
        for day, span in [(dt.date(2024, 2, 28), range(60)), (dt.date(2024, 2, 29), range(60, 2 * LENGTH))]:
            counts = [sum(t in rented.get(v, ()) for v in fleet) for t in span]
            if max(counts):
                found = peaks[location, day]
                assert (found.peak_vehicles, found.fleet_vehicles) == (max(counts), len(fleet))
                assert found.peak_time == _at(span[counts.index(max(counts))]).replace(tzinfo=None)
            else:
                assert (location, day) not in peaks
    gaps = {7: [], 8: []}
    for vehicle, location in [(1, 7), (2, 7), (3, 8)]:
        times = sorted(rented[vehicle])
        gaps[location] += [b - a - 1 for a, b in zip(times, times[1:], strict=False) if b - a > 2]
    found = {r.location_id: r for r in timeline.rental_turnaround(df, vehicles, locations).collect()}
    for location, wanted in gaps.items():
        r = found[location]
        assert (r.turnarounds, r.max_hours) == (len(wanted), max(wanted) / 3600)
        assert r.median_hours == pytest.approx(statistics.median(wanted) / 3600)
        assert r.mean_hours == pytest.approx(statistics.mean(wanted) / 3600)
