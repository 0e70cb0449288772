"""Parquet layouts: overwrite, write-once, partition replacement and versioned tables.

Write errors are never swallowed: every writer raises, so a scheduled run
fails instead of reporting success over a missing output.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"^version=(\d+)$")


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the dataset at ``path`` with ``df`` (unpartitioned unless asked)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_if_absent(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` only if nothing is stored at ``path`` yet (first run bootstrap)."""
    df.write.mode("ignore").format(fmt).save(path)


def read_or_seed(spark: SparkSession, path: str, seed: DataFrame, fmt: str = "parquet") -> DataFrame:
    """The table stored at ``path``, or ``seed`` when nothing is stored there yet.

    Only a missing path falls back to the seed; any other read error is raised.
    """
    try:
        return spark.read.format(fmt).schema(seed.schema).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return seed
        raise


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Dynamic partition overwrite: only partitions present in ``df`` are replaced."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _sql_literal(value) -> str:
    import datetime as dt

    if isinstance(value, dt.datetime):
        return f"TIMESTAMP'{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("'", "''")
    return f"'{text}'"


def replace_partition(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition: Mapping[str, object],
) -> None:
    """Replace exactly one partition of a partitioned Parquet store, even with no rows.

    A static ``INSERT OVERWRITE ... PARTITION`` clears the partition before
    writing, so a day whose result became empty keeps no stale rows, and a
    rerun of the same day gives the same stored content. Other partitions are
    not touched. ``df`` holds the data columns (no partition columns).
    """
    table = f"martkit_store_{uuid.uuid4().hex[:10]}"
    data_cols = [f for f in df.schema.fields if f.name not in partition]
    part_types = {k: _partition_type(v) for k, v in partition.items()}
    ddl = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols]
        + [f"`{k}` {t}" for k, t in part_types.items()]
    )
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table} ({ddl}) USING parquet "
        f"PARTITIONED BY ({', '.join(f'`{k}`' for k in partition)}) LOCATION '{location}'"
    )
    view = f"{table}_rows"
    df.select(*[f.name for f in data_cols]).createOrReplaceTempView(view)
    try:
        spec = ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in partition.items())
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
        # Dropping an external (LOCATION) table removes only the catalog entry.
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _partition_type(value) -> str:
    import datetime as dt

    if isinstance(value, dt.datetime):
        return "timestamp"
    if isinstance(value, dt.date):
        return "date"
    if isinstance(value, int):
        return "bigint"
    return "string"


# ----------------------------------------------------------------------------
# Versioned tables: each refresh writes a new complete version; readers pick the
# newest committed one, so nobody ever sees a half-written table.


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write committed (has ``_SUCCESS``)."""
    fs, hroot = _hadoop_fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        m = _VERSION_DIR.match(name)
        if m and status.isDirectory() and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def all_versions(spark: SparkSession, root: str) -> list[int]:
    fs, hroot = _hadoop_fs(spark, root)
    if not fs.exists(hroot):
        return []
    return sorted(
        int(m.group(1))
        for s in fs.listStatus(hroot)
        if (m := _VERSION_DIR.match(s.getPath().getName()))
    )


def publish_version(spark: SparkSession, df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version below ``root`` and return its number.

    The write goes to a folder no reader uses yet; Spark's commit writes
    ``_SUCCESS`` last, and readers only consider committed versions.
    """
    existing = all_versions(spark, root)
    version = (existing[-1] + 1) if existing else 1
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/version={version}")
    return version


def read_latest_version(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """The newest committed version below ``root``."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version below {root}")
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/version={versions[-1]}")


def read_all_versions(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all committed versions below ``root``, for tables whose versions add to each other."""
    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root.rstrip('/')}/version={v}" for v in versions])


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(spark._jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())
