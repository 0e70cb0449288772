"""Helpers that keep hot keys and repeated rows from landing in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def expand_counts(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK, number: str | None = None) -> DataFrame:
    """One output row per unit of ``count_col`` (rows with count 0 vanish).

    With ``number``, that column numbers the rows made from one row, from 1.

    Each row is first cut into chunks of at most ``chunk`` units (one chunk for
    almost every row), the chunks are hash-partitioned on the row and chunk
    number, and only then expanded. A row repeated a great many times is thus
    produced by many tasks, and the input is computed once (single path, one
    shuffle of the compact rows).
    """
    units = F.col(count_col).cast("long")
    n_chunks = F.ceil(units / F.lit(chunk)).cast("long")
    chunks = df.where(units > 0).withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    size = F.least(F.lit(chunk).cast("long"), units - F.col("_chunk") * F.lit(chunk))
    out = spread.withColumn("_unit", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    if number:
        out = out.withColumn(number, F.col("_chunk") * F.lit(chunk) + F.col("_unit"))
    return out.drop("_chunk", "_unit")
