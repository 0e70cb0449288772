"""The as-written smoothers on small rows built here, including copies and bucket edges."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from martkit.operators.skew import expand_counts

SCHEMA = "sale_id long, sale_date date, revenue decimal(12,2), channel string, store_code string"


def _sales(spark, rows):
    import datetime as dt

    return spark.createDataFrame(
        [(i, dt.date.fromisoformat(d), None if r is None else Decimal(str(r)), "store", None) for i, d, r in rows],
        SCHEMA,
    )


def _blend(x, n):
    if n is None:
        return None if x is None else float(x)
    if x is None:
        return None
    return float(Decimal("0.2") * Decimal(str(x)) + Decimal("0.8") * (Decimal("0.2") * Decimal(str(n))))


# A made-up sales ledger: a prior-year row, two sales on one day, an id gap, a zero.
FIXTURE = [
    (1, "2021-12-31", 50),
    (2, "2022-01-10", 100),
    (3, "2022-01-10", 200),
    (4, "2022-02-05", 450),
    (6, "2022-04-01", 0),
    (7, "2022-05-01", 80),
]


def _brute_next(rows):
    by_day = {}
    for r in rows:
        by_day.setdefault(r[1], []).append(r)
    out = Counter()
    for day_rows in by_day.values():
        day_rows.sort(key=lambda r: (r[0], (r[2] is not None, r[2] or 0)))
        for i, r in enumerate(day_rows):
            nxt = day_rows[i + 1][2] if i + 1 < len(day_rows) else None
            out[(r[0], r[2] if r[2] is None else float(r[2]), _blend(r[2], nxt))] += 1
    return out


def test_expand_counts_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 7), ("b", 0), ("c", 1), ("d", 25)], "k string, n long")
    got = Counter(r["k"] for r in expand_counts(df, "n", chunk=3).collect())
    assert got == Counter({"a": 7, "c": 1, "d": 25})
