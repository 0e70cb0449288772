"""Exact quantiles against numpy, with a value repeated a great many times."""

from __future__ import annotations

import numpy as np
import pytest

from martkit.operators.profiling import exact_quantiles


@pytest.mark.parametrize("parts", [1, 4, 13])
def test_exact_quantiles_match_numpy(spark, parts):
    rnd = np.random.default_rng(3)
    # Made-up values: one value holds a third of the rows, plus NULLs.
    a = np.concatenate([np.full(700, 42.0), rnd.normal(0, 100, 1400)])
    b = rnd.integers(0, 50, 2100).astype(float)
    rows = [(float(x), None if i % 17 == 0 else float(y)) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double")
    got = exact_quantiles(df, ["a", "b"], (0.0, 0.25, 0.5, 0.75, 1.0), num_partitions=parts)
    for name, col in (("a", a), ("b", np.array([r[1] for r in rows if r[1] is not None]))):
        expected = np.quantile(col, [0.0, 0.25, 0.5, 0.75, 1.0], method="linear")
        assert got[name] == pytest.approx(list(expected), rel=1e-12, abs=1e-12)


def test_empty_column_gives_null_quantiles(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    assert exact_quantiles(df, ["a"]) == {"a": [None, None, None]}


def test_nan_counts_as_missing(spark):
    from martkit.operators.profiling import describe_numeric, null_counts

    # Made-up measurements with a NULL and a NaN.
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "x double")
    assert {r["column"]: r["nulls"] for r in null_counts(df).collect()} == {"x": 2}
    row = describe_numeric(df).collect()[0]
    assert (row["count"], row["mean"], row["min"], row["max"], row["p50"]) == (2, 2.0, 1.0, 3.0, 2.0)
