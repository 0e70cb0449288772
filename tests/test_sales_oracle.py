"""Sales jobs against their DuckDB statements over the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest

from martkit.plans import sales_steps
from martkit.sources.tables import load
from tests.conftest import tables


def test_ordered_ledger_comes_sorted_by_date_and_id(spark):
    rows = [(r["sale_date"], r["sale_id"]) for r in sales_steps.order_rows(spark, tables("odd")).collect()]
    stored = [(r["sale_date"], r["sale_id"]) for r in load(spark, tables("odd"), "sale_records").collect()]
    assert rows == sorted(stored) != stored
