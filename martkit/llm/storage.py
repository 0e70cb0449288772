"""Intermediate tables that several steps of one operator read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage: later steps reread files that outlive any executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def light(ids: DataFrame, rows: int = 4_000_000) -> DataFrame:
    """A stored table of ids, marked for broadcast if it has at most so many rows.

    A join then leaves the texts on its other side where they are. Larger tables
    are joined as Spark sees fit.
    """
    return F.broadcast(ids) if ids.limit(rows + 1).count() <= rows else ids
