"""Cleaning transforms: name and value normalization, derived columns, mean flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.text import normalize_name, normalize_value


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case column names with each space turned into ``_``; collisions are rejected."""
    names = [normalize_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalizing: {names}")
    return df.toDF(*names)


def string_columns(df: DataFrame) -> list[str]:
    """Names of the string-typed columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def normalize_string_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Apply :func:`normalize_value` to every string column (or to ``columns``)."""
    targets = set(columns if columns is not None else string_columns(df))
    return df.select(*[normalize_value(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def column_mean(df: DataFrame, column: str) -> DataFrame:
    """One-row frame with the mean of the non-NULL values of ``column``."""
    return df.agg(F.avg(column).alias("_mean"))


def _with_mean(df: DataFrame, column: str) -> DataFrame:
    # The mean is a single row, so broadcasting it is safe at any input size.
    return df.crossJoin(F.broadcast(column_mean(df, column)))


def flag_above_mean(df: DataFrame, column: str, out: str) -> DataFrame:
    """``out`` = 1 when ``column`` is strictly above its mean, else 0 (NULL gives 0)."""
    above: Column = F.col(column) > F.col("_mean")
    flagged = _with_mean(df, column).withColumn(out, F.when(above, F.lit(1)).otherwise(F.lit(0)))
    return flagged.drop("_mean")


def mark_above_mean(df: DataFrame, column: str, out: str) -> DataFrame:
    """``out`` = 1.0 when ``column`` is strictly above its mean, NULL otherwise."""
    above: Column = F.col(column) > F.col("_mean")
    marked = _with_mean(df, column).withColumn(out, F.when(above, F.lit(1.0)))
    return marked.drop("_mean")


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (NULL never matches)."""
    return df.where(F.col(column) == F.lit(value))


def filter_greater(df: DataFrame, column: str, threshold) -> DataFrame:
    """Rows whose ``column`` is strictly above ``threshold`` (NULL never matches)."""
    return df.where(F.col(column) > F.lit(threshold))


def pad_missing_columns(df: DataFrame, schema: T.StructType, keep_extra: bool = True) -> DataFrame:
    """Columns of ``schema`` missing from ``df`` added as typed NULLs, in schema order.

    Columns of ``df`` that the schema lacks follow at the end when ``keep_extra``.
    """
    present = set(df.columns)
    cols = [F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    wanted = {f.name for f in schema.fields}
    if keep_extra:
        cols += [F.col(c) for c in df.columns if c not in wanted]
    return df.select(*cols)
