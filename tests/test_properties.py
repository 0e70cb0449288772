"""Property tests on generated rows (all made up by Hypothesis) against small Python models."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martkit.operators import utilization as U
from martkit.operators.quality import rule_counts
from martkit.operators.skew import expand_counts
from martkit.plans.users import check_feed, feed_rules
from martkit.sources.tables import SCHEMAS

UTC = dt.timezone.utc
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

months = st.lists(
    st.tuples(st.integers(1, 12), st.one_of(st.none(), st.integers(-500, 500))),
    min_size=1, max_size=12, unique_by=lambda t: t[0],
)


def _growth_model(rows):
    out = {}
    prev_seen = False
    prev = None
    for month, value in sorted(rows):
        if not prev_seen:
            out[month] = (None, None, 0.0)
        else:
            delta = None if value is None or prev is None else value - prev
            rate = None if delta is None or prev == 0 else delta / prev
            out[month] = (delta, rate, None if rate is None else rate * 100)
        prev_seen, prev = True, value
    return out


statuses = st.sampled_from([*U.STATUS_HOUR_COLUMNS, "SOLD", "onrent", None])
log_rows = st.lists(
    st.tuples(st.integers(1, 3), statuses, st.integers(0, 10_000), st.one_of(st.none(), st.integers(0, 10_000))),
    min_size=1, max_size=40,
)


@SETTINGS
@given(log_rows)
def test_shares_add_to_100_and_hours_match_model(spark, rows):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    data = [
        (i, v, s, base + dt.timedelta(seconds=a), None if d is None else base + dt.timedelta(seconds=a + d), base)
        for i, (v, s, a, d) in enumerate(rows)
    ]
    got = {r["vehicle_id"]: r for r in U.utilization_shares(spark.createDataFrame(data, SCHEMAS["vehicle_histories"])).collect()}
    for vid in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == vid]
        listed = [r for r in mine if r[1] in U.STATUS_HOUR_COLUMNS]
        secs = [r[3] for r in listed if r[3] is not None]
        expected_available = 0.0 if not listed else (sum(secs) / 3600.0 if secs else None)
        assert got[vid]["available_utilization_hour"] == (
            None if expected_available is None else pytest.approx(expected_available)
        )
        hours_known = all(got[vid][c] is not None for c in U.HOUR_COLUMNS)
        if expected_available and hours_known:
            assert sum(got[vid][c] for c in U.SHARE_COLUMNS) == pytest.approx(100.0)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abcdef"), st.integers(0, 40)), min_size=1, max_size=20))
def test_expand_counts_gives_each_row_its_count(spark, rows):
    df = spark.createDataFrame(rows, "k string, n long")
    got = Counter(r["k"] for r in expand_counts(df, "n", chunk=7).collect())
    expected = Counter()
    for k, n in rows:
        expected[k] += n
    assert got == +expected


texts = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "2024-02-30", "0000-00-00", "2024-01-05", "2024-01-05 10:11:12", "2023-12-31", "5/1/2024"]),
)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["U1", " ", "", "u2"])), texts, texts,
                          st.one_of(st.none(), st.sampled_from(["active", " Active", "gone", "NEW "])), texts),
                min_size=1, max_size=25))
def test_clean_plus_quarantined_is_the_input(spark, rows):
    landed = dt.datetime(2024, 3, 1, tzinfo=UTC)
    data = [(u, c if c is not None else "2024-01-01", up, s, d, landed) for u, c, up, s, d in rows]
    feed = spark.createDataFrame(data, SCHEMAS["user_feed"])
    checked = check_feed(feed).collect()
    assert len(checked) == len(data)
    counts = {r["rule"]: r for r in rule_counts(feed, feed_rules()).collect()}
    for rule, r in counts.items():
        assert r["passed"] + r["failed"] == len(data)
        assert r["failed"] == sum(rule in row["failed_rules"] for row in checked)


day_offsets = st.integers(0, 6)
feed_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.one_of(st.none(), st.sampled_from(["", "2024-01-01", "2024-01-03", "2024-01-05 08:00:00", "2023-12-30"])),
        st.sampled_from(["active", "inactive", None]),
        st.booleans(),
        day_offsets,
        st.integers(0, 3),
    ),
    min_size=1, max_size=15,
)


@SETTINGS
@given(feed_rows)
def test_daily_replay_matches_day_by_day_loop(spark, rows):
    from martkit.plans.users import replay_daily
    from martkit.session import scratch_path
    from tests.test_history import _as_counter, _python_replay

    # Made-up users "a" and "b" are stored; "c" is new. Changes land over a week.
    old = dt.datetime(2023, 6, 1, tzinfo=UTC)
    history = spark.createDataFrame(
        [
            ("h-a", "a", "2020-01-01", "2024-01-02", "active", None, "Y", old, None),
            ("h-b", "b", "2020-01-01", "2023-12-31", "pending", None, "Y", old, None),
            ("h-b0", "b", "2020-01-01", "2023-01-01", "new", None, "N", old, old),
        ],
        SCHEMAS["user_history"],
    )
    feed = spark.createDataFrame(
        [
            (u, "2020-01-01", up, status, up if deleted and up else None,
             dt.datetime(2024, 1, 1, 2, tzinfo=UTC) + dt.timedelta(days=d, hours=h))
            for u, up, status, deleted, d, h in rows
        ],
        SCHEMAS["user_feed"],
    )
    expected = _python_replay([r.asDict() for r in history.collect()], [r.asDict() for r in feed.collect()])
    got = replay_daily(spark, history, feed, scratch_path(spark, "replay-prop"))
    assert _as_counter(got) == expected


sale_rows = st.lists(
    st.tuples(st.integers(0, 30), st.sampled_from(["2024-01-01", "2024-01-02", "2024-01-03"]),
              st.one_of(st.none(), st.integers(-5, 50)), st.integers(1, 3)),
    min_size=1, max_size=20, unique_by=lambda t: t[0],
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(sale_rows, st.integers(1, 8), st.booleans())
def test_day_neighbours_match_sorted_days(spark, rows, bucket_ids, following):
    from martkit.operators.smoothing import day_neighbours

    # Made-up sales; each id appears `copies` times, as whole copies.
    data = [(i, dt.date.fromisoformat(d), None if r is None else Decimal(r), "store", None)
            for i, d, r, copies in rows for _ in range(copies)]
    sales = spark.createDataFrame(data, "sale_id long, sale_date date, revenue decimal(12,2), channel string, store_code string")
    got = Counter()
    for r in day_neighbours(sales, following=following, bucket_ids=bucket_ids).collect():
        got[(r["sale_id"], None if r["neighbour"] is None else float(r["neighbour"]))] += r["_n"]
    expected = Counter()
    for day in {row[1] for row in data}:
        ordered = sorted((row for row in data if row[1] == day), key=lambda row: row[0])
        for k, row in enumerate(ordered):
            j = k + 1 if following else k - 1
            other = ordered[j][2] if 0 <= j < len(ordered) else None
            expected[(row[0], None if other is None else float(other))] += 1
    assert +got == expected


intervals = st.lists(st.tuples(st.integers(1, 2), st.integers(0, 500), st.integers(-20, 300)), min_size=1, max_size=20)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(intervals, st.sampled_from([7, 60, 1000]))
def test_interval_overlaps_match_brute_force(spark, rows, bucket_seconds):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    data = [(i, v, "ONRENT", base + dt.timedelta(seconds=s), base + dt.timedelta(seconds=s + d), base)
            for i, (v, s, d) in enumerate(rows)]
    got = {r["vehicle_id"]: r for r in U.interval_overlaps(
        spark.createDataFrame(data, SCHEMAS["vehicle_histories"]), bucket_seconds=bucket_seconds).collect()}
    for vid in {v for v, _, _ in rows}:
        # Swept in (start, history id) order, as the job does.
        spans = sorted([(s, s + d, i) for i, (v, s, d) in enumerate(rows) if v == vid and d >= 0], key=lambda t: (t[0], t[2]))
        if not spans:
            assert vid not in got
            continue
        covered, total, overlapping, reach = set(), 0, 0, None
        for a, b, _ in spans:
            covered.update(range(a, b))
            total += b - a
            overlapping += reach is not None and a < reach
            reach = b if reach is None else max(reach, b)
        r = got[vid]
        assert r["intervals"] == len(spans)
        assert r["interval_hours"] == pytest.approx(total / 3600)
        assert r["covered_hours"] == pytest.approx(len(covered) / 3600)
        assert r["overlapping_rows"] == overlapping
