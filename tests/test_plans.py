"""Plan shapes: filters reach the scan, columns are pruned, no row-at-a-time Python."""

from __future__ import annotations

from martkit.plans import fleet, staff
from tests.conftest import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_refresh_day_filter_reaches_the_scan(spark):
    from martkit.functions.time import utc_day_range
    from martkit.operators.utilization import daily_utilization
    from martkit.sources.tables import load

    history = load(spark, tables("sf0.001"), "vehicle_histories")
    plan = _plan(daily_utilization(history.where(utc_day_range("created_at", "2024-03-15"))))
    assert "GreaterThanOrEqual(created_at,2024-03-15" in plan and "LessThan(created_at,2024-03-16" in plan


def test_threshold_filter_reaches_the_scan(spark):
    assert "GreaterThan(salary,150000)" in _plan(staff.salary_above(spark, tables("sf0.001")))


def test_lifetime_shares_read_four_columns_in_one_aggregation(spark):
    plan = _plan(fleet.utilization_shares(spark, tables("sf0.001")))
    assert "ReadSchema: struct<vehicle_id:bigint,status:string,start_time:timestamp,end_time:timestamp>" in plan
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan


def test_fleet_report_has_no_single_partition_window(spark):
    from martkit.operators.utilization import fleet_report_rows
    from martkit.sources.tables import load

    plan = _plan(fleet_report_rows(load(spark, tables("sf0.001"), "vehicle_histories")))
    assert "SinglePartition" not in plan
