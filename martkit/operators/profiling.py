"""Profiling: missing values per column and summary statistics of numeric columns.

Each profile is one aggregation over the data (every column in the same pass)
whose single result row is then turned into one row per column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.session import scan_partitions, shared_dir

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
QUARTILES = (0.25, 0.5, 0.75)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


_FLOATING = (T.FloatType, T.DoubleType)


def _floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, _FLOATING)


def _value(df: DataFrame, column: str):
    """The column as double, with NaN read as missing for floating-point columns."""
    x = F.col(column).cast("double")
    return F.nanvl(x, F.lit(None).cast("double")) if _floating(df, column) else x


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column`` and ``nulls`` (rows where the value is missing).

    Missing is NULL, and for floating-point columns also NaN; empty or blank
    text is a value.
    """
    def missing(c: str):
        return F.col(c).isNull() | F.isnan(F.col(c)) if _floating(df, c) else F.col(c).isNull()

    counts = df.agg(*[F.count_if(missing(c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(df.columns)]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.column", "e.nulls")


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float] = QUARTILES,
    num_partitions: int | None = None,
) -> dict[str, list[float | None]]:
    """Exact quantiles (linear interpolation at ``q * (n - 1)``) of several columns.

    No task ever holds a whole column: the values of all columns are range
    partitioned and sorted by (column, value, row id) -- the row id splits a
    value that repeats a great many times -- and checkpointed. Each partition
    reports how many values of each column it holds (one row per partition
    and column), which locates every wanted rank; a second pass returns only
    the values at those ranks.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n_parts = num_partitions or scan_partitions(df)
    entries = F.explode(
        F.array(*[F.struct(F.lit(i).alias("c"), F.col(name).cast("double").alias("v")) for i, name in enumerate(columns)])
    )
    values = df.select(entries.alias("e")).select("e.c", "e.v").where(F.col("v").isNotNull() & ~F.isnan("v"))
    values = values.withColumn("tb", F.monotonically_increasing_id())
    frozen = values.repartitionByRange(n_parts, "c", "v", "tb").sortWithinPartitions("c", "v", "tb").checkpoint(eager=True)

    def count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        totals: dict[int, int] = {}
        for pdf in batches:
            for c, k in pdf["c"].value_counts().items():
                totals[int(c)] = totals.get(int(c), 0) + int(k)
        if totals:
            yield pd.DataFrame({"pid": [pid] * len(totals), "c": list(totals), "k": list(totals.values())})

    # One row per (partition, column): partition metadata, not data.
    counts = sorted(
        (r["pid"], r["c"], r["k"])
        for r in frozen.mapInPandas(count_runs, "pid int, c int, k long").collect()
    )
    before: dict[tuple[int, int], tuple[int, int]] = {}
    seen: dict[int, int] = {}
    for pid, c, k in counts:
        before[(pid, c)] = seen.get(c, 0), k
        seen[c] = seen.get(c, 0) + k
    wanted: dict[int, list[tuple[int, int]]] = {}
    ranks: dict[int, set[int]] = {}
    for c, n in seen.items():
        for q in quantiles:
            pos = q * (n - 1)
            ranks.setdefault(c, set()).update({math.floor(pos), math.ceil(pos)})
    for (pid, c), (start, k) in before.items():
        for r in ranks.get(c, ()):
            if start <= r < start + k:
                wanted.setdefault(pid, []).append((c, r - start))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        targets = wanted.get(pid, [])
        if not targets:
            return
        offsets: dict[int, int] = {}
        found = []
        for pdf in batches:
            for c in pdf["c"].unique():
                part = pdf[pdf["c"] == c]
                base = offsets.get(int(c), 0)
                for cc, off in targets:
                    if cc == int(c) and base <= off < base + len(part):
                        found.append((int(c), off, float(part["v"].iloc[off - base])))
                offsets[int(c)] = base + len(part)
        if found:
            yield pd.DataFrame(found, columns=["c", "off", "v"]).assign(pid=pid)

    picked = {}
    for r in frozen.mapInPandas(pick, "c int, off long, v double, pid int").collect():
        picked[(r["c"], before[(r["pid"], r["c"])][0] + r["off"])] = r["v"]
    out: dict[str, list[float | None]] = {}
    for i, name in enumerate(columns):
        n = seen.get(i, 0)
        row = []
        for q in quantiles:
            if n == 0:
                row.append(None)
                continue
            pos = q * (n - 1)
            lo, hi = picked[(i, math.floor(pos))], picked[(i, math.ceil(pos))]
            row.append(lo + (hi - lo) * (pos - math.floor(pos)))
        out[name] = row
    return out


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    approximate: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of numeric columns.

    Exact quartiles interpolate linearly between order statistics (position
    ``q * (n - 1)``) and come from :func:`exact_quantiles`. With
    ``approximate=True`` they come from Spark's quantile sketch
    (``percentile_approx``) in the same single aggregation, with a rank error of
    at most ``n / accuracy``.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = _value(df, c)
        aggs += [
            F.count(x).alias(f"count{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
        if approximate:
            aggs.append(F.percentile_approx(F.col(c), list(QUARTILES), accuracy).alias(f"q{i}"))
    stats = df.agg(*aggs)
    if not approximate:
        exact = exact_quantiles(df, cols)
        stats = stats.select(
            "*",
            *[
                F.array(*[F.lit(v).cast("double") for v in exact[c]]).alias(f"q{i}")
                for i, c in enumerate(cols)
            ],
        )
    entries = []
    for i, c in enumerate(cols):
        q = F.col(f"q{i}")
        entries.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"count{i}").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"std{i}").alias("std"),
                F.col(f"min{i}").alias("min"),
                q[0].cast("double").alias("p25"),
                q[1].cast("double").alias("p50"),
                q[2].cast("double").alias("p75"),
                F.col(f"max{i}").alias("max"),
            )
        )
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
