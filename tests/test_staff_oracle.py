"""Staff jobs against their DuckDB statements, plus the approximate profile's rank bound."""

from __future__ import annotations

import numpy as np
import pytest

from martkit.plans import staff
from tests.conftest import tables
from tests.oracle import assert_same, duckdb_frame

CASES = [
    ("employee_cleaning", staff.employee_cleaning, staff.EMPLOYEE_CLEANING_SQL),
    ("job_title_filter", staff.job_title_filter, staff.JOB_TITLE_FILTER_SQL),
    ("salary_above", staff.salary_above, staff.SALARY_ABOVE_SQL),
    ("null_counts", staff.null_counts, staff.NULL_COUNTS_SQL),
    ("describe_numeric", staff.describe_numeric, staff.DESCRIBE_NUMERIC_SQL),
    ("mark_above_mean", staff.mark_above_mean, staff.MARK_ABOVE_MEAN_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, sf, name, job, sql):
    folder = tables(sf)
    assert_same(job(spark, folder), sql, folder)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approximate_quartiles_within_rank_bound(spark, sf):
    folder = tables(sf)
    got = {r["column"]: r for r in staff.describe_numeric_approx(spark, folder).collect()}
    exact = {r["column"]: r for r in staff.describe_numeric(spark, folder).collect()}
    values = duckdb_frame("SELECT employee_id, salary FROM employees", folder)
    for column in ("employee_id", "salary"):
        col = np.sort(values[column].dropna().to_numpy(dtype=float))
        n = len(col)
        for key in ("count", "mean", "std", "min", "max"):
            assert got[column][key] == pytest.approx(exact[column][key], rel=1e-12)
        for key, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            v = got[column][key]
            assert v in set(col)
            lo = np.searchsorted(col, v, side="left")
            hi = np.searchsorted(col, v, side="right")
            target = q * n
            # Some rank held by the value lies within 0.01 n of q n.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
