"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    return table.to_pandas(date_as_object=True)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.floating, float)):
        f = float(v)
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}") if v != 0 else 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime().isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df: pd.DataFrame, digits: int = 10) -> Counter:
    out = Counter()
    for rec in df.itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def spark_rows(sdf, digits: int = 10) -> tuple[list[str], Counter]:
    pdf = sdf.toPandas()
    return list(pdf.columns), rows_of(pdf, digits)


def assert_same(sdf, sql: str, tables_dir: str, digits: int = 10) -> None:
    cols, got = spark_rows(sdf, digits)
    expected_df = duckdb_frame(sql, tables_dir)
    assert cols == list(expected_df.columns), (cols, list(expected_df.columns))
    expected = rows_of(expected_df, digits)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(expected.values())} expected\n"
            f"missing: {missing}\nextra: {extra}"
        )
