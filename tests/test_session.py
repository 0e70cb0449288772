"""The shared folder: read from the session, a private one only when none is set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martkit.session import scan_partitions, shared_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    master = "local[2]"

    def __init__(self, current=None):
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = f"{path}/app-1"


class _Session:
    def __init__(self, value=None, current=None):
        self.conf = _Conf(value)
        self.sparkContext = _Context(current)


def test_configured_folder_is_used():
    session = _Session("s3a://shared/checkpoints")
    assert shared_dir(session) == "s3a://shared/checkpoints"
    assert session.sparkContext.current == "s3a://shared/checkpoints/app-1"


def test_context_folder_is_used_when_the_setting_is_absent():
    session = _Session(None, "hdfs:///ckpt/app-7")
    assert shared_dir(session) == "hdfs:///ckpt"


def test_private_folder_only_when_nothing_is_set_and_stable_afterwards():
    session = _Session()
    first = shared_dir(session)
    assert session.sparkContext.current.startswith(first)
    assert shared_dir(session) == first


def test_a_cluster_needs_a_shared_folder():
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        session = _Session(None)
        session.sparkContext.master = master
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            shared_dir(session)


def test_partitions_follow_the_stored_size_without_a_job(spark, tmp_path):
    spark.range(100_000).write.parquet(f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t").groupBy((F.col("id") % 7).alias("k")).count()
    spark.sparkContext.setJobGroup("planning", "count partitions")
    assert scan_partitions(table) == 8
    assert scan_partitions(table, partition_bytes=1000) > 50
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setJobGroup("", "")
    # Rows made on the way have no known size.
    assert scan_partitions(spark.createDataFrame([(1,)], "a int")) == 8
