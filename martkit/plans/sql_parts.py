"""Shared fragments of the DuckDB statements that the tests compare the jobs with.

DuckDB's own functions are used on purpose: each statement is an
independent statement of each result, not a copy of the Spark plan.
"""

from __future__ import annotations

from martkit.operators.utilization import HOUR_COLUMNS, SHARE_GROUPS, STATUS_HOUR_COLUMNS

# Whole seconds between the interval bounds, each cut to the second.
SECS = "(floor(epoch(end_time)) - floor(epoch(start_time)))"


def utc_date(col: str) -> str:
    """UTC calendar date of a timestamp column, whatever DuckDB's time zone."""
    return f"(DATE '1970-01-01' + CAST(floor(epoch({col}) / 86400) AS INTEGER))"


def month_text(date_expr: str) -> str:
    return f"strftime({date_expr}, '%Y-%m')"


_IN_LIST = ", ".join(f"'{s}'" for s in STATUS_HOUR_COLUMNS)


def state_select(secs: str = "secs", status: str = "status") -> str:
    parts = []
    for s, c in STATUS_HOUR_COLUMNS.items():
        parts.append(f"sum(CASE WHEN {status} = '{s}' THEN {secs} END) AS {c}_secs")
        parts.append(f"count(*) FILTER (WHERE {status} = '{s}') AS {c}_rows")
    parts.append(f"sum(CASE WHEN {status} IN ({_IN_LIST}) THEN {secs} END) AS available_secs")
    parts.append(f"count(*) FILTER (WHERE {status} IN ({_IN_LIST})) AS available_rows")
    parts.append("count(*) AS all_rows")
    return ",\n  ".join(parts)


def hours_expr(name: str, others_add_zero: bool = False) -> str:
    if others_add_zero:
        nothing = f"{name}_rows = all_rows AND {name}_secs IS NULL"
        return f"CASE WHEN {nothing} THEN NULL ELSE CAST(coalesce({name}_secs, 0) AS DOUBLE) / 3600.0 END"
    return f"CASE WHEN {name}_rows = 0 THEN 0.0 ELSE CAST({name}_secs AS DOUBLE) / 3600.0 END"


def hours_select(others_add_zero: bool = False) -> str:
    cols = [f"{hours_expr('available', others_add_zero)} AS available_utilization_hour"]
    cols += [f"{hours_expr(c, others_add_zero)} AS {c}" for c in HOUR_COLUMNS]
    return ",\n  ".join(cols)


def share_expr(hours: str, available: str = "available_utilization_hour") -> str:
    return f"(CASE WHEN {available} IS NULL OR {available} = 0 THEN NULL ELSE {hours} / {available} * 100.0 END)"


def shares_select() -> str:
    out = []
    for name, members in SHARE_GROUPS.items():
        out.append(" + ".join(share_expr(m) for m in members) + f" AS {name}")
    return ",\n  ".join(out)


def java_double_text(x: str) -> str:
    """Text of a double as the JVM prints it (E-notation below 1e-3 and from 1e7)."""
    s = f"CAST(abs({x}) AS VARCHAR)"
    ip = f"split_part({s}, '.', 1)"
    fp = f"split_part({s}, '.', 2)"
    digits_big = f"rtrim({ip} || {fp}, '0')"
    lz = f"(length({fp}) - length(ltrim({fp}, '0')))"
    digits_small = f"rtrim(ltrim({fp}, '0'), '0')"
    plain_digits = f"(CASE WHEN {ip} <> '0' THEN {digits_big} ELSE {digits_small} END)"
    plain_exp = f"(CASE WHEN {ip} <> '0' THEN length({ip}) - 1 ELSE -({lz} + 1) END)"
    plain_mant = (
        f"(substr({plain_digits}, 1, 1) || '.' || "
        f"CASE WHEN length({plain_digits}) > 1 THEN substr({plain_digits}, 2) ELSE '0' END)"
    )
    e_mant_raw = f"split_part({s}, 'e', 1)"
    e_mant = f"(CASE WHEN contains({e_mant_raw}, '.') THEN {e_mant_raw} ELSE {e_mant_raw} || '.0' END)"
    e_exp = f"CAST(split_part({s}, 'e', 2) AS INTEGER)"
    sci = (
        f"(CASE WHEN contains({s}, 'e') THEN {e_mant} || 'E' || CAST({e_exp} AS VARCHAR) "
        f"ELSE {plain_mant} || 'E' || CAST({plain_exp} AS VARCHAR) END)"
    )
    sign = f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END)"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN {x} = 0 THEN (CASE WHEN CAST({x} AS VARCHAR) LIKE '-%' THEN '-0.0' ELSE '0.0' END) "
        f"WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN CAST({x} AS VARCHAR) "
        f"ELSE {sign} || {sci} END)"
    )


def growth_select(value: str, month: str = "month", by: str = "", delta: bool = True) -> str:
    """Month-over-month columns over a monthly CTE, per the shared growth rules."""
    part = f"PARTITION BY {by} " if by else ""
    w = f"OVER ({part}ORDER BY {month})"
    prev = f"lag({value}) {w}"
    first = f"lag({month}) {w} IS NULL"
    rate = f"(CAST({value} - {prev} AS DOUBLE) / NULLIF(CAST({prev} AS DOUBLE), 0))"
    cols = []
    if delta:
        cols.append(f"{value} - {prev} AS delta")
    cols.append(f"{rate} AS mom_growth_rate")
    cols.append(f"CASE WHEN {first} THEN 0.0 ELSE {rate} * 100.0 END AS mom_growth_percentage")
    return ",\n  ".join(cols)


def hashed_uuid_sql(parts: list[str]) -> str:
    """DuckDB form of the history's hashed version ids (same text, same md5)."""
    joined = ", ".join(f"coalesce({p}, '\\N')" for p in parts)
    h = f"md5(concat_ws(chr(1), {joined}))"
    return (
        f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
        f"|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12))"
    )
