"""Turn a folder of raw documents into sharded training text.

Each stage takes the documents that its predecessor kept and returns those it
keeps itself, with the same columns; the last one adds the shard and the
position in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import contamination, jaccard_join, language_id, mixing, sharding
from martkit.llm.queries import DOMAIN_TARGETS, domain_labels
from martkit.llm.storage import light, stored


#: Languages the training text is for.
LANGUAGES = ("de", "en", "es", "fr")


def keep_wanted_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in one of ``LANGUAGES``; others go, and so do texts without a letter.

    Without any labelled text nothing can be told apart, so nothing goes.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    return language_id.identify(docs, model).where(F.col("lang_pred").isin(*LANGUAGES)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = jaccard_join.near_duplicates(docs, "doc_id")
    copies = light(stored(groups.where("component_id <> doc_id").select("doc_id"), "copies"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return contamination.decontaminate(docs, "doc_id", "text", items, "item_id", "text")


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the domain weights ask for. Toxic text goes and junk is thinned out."""
    mixed = mixing.mix_to_targets(docs, "doc_id", "text", domain_labels(spark, folder), DOMAIN_TARGETS, "clean")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*docs.columns)


def assign_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard, out of 24, and slot."""
    return sharding.assign_shards(docs, "doc_id", 24)


STAGES = [
    ("language", keep_wanted_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", remove_benchmark_leaks),
    ("domain mix", mix_domains),
    ("shards", assign_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
