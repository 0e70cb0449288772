"""The corpus operators with production parameters, over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import (
    contamination,
    jaccard_join,
    language_id,
    licenses,
    mixing,
    neighbours,
    page_text,
    repeated_text,
    sharding,
    surrogates,
    token_files,
)
from martkit.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents spread over 24 shards whose row counts differ by at most one."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    docs = _table(spark, folder, "documents").select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.assign_shards(docs, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, folder, "documents")
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = neighbours.usable_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return neighbours.search(vectors, vectors.where("id % 100 = 0"), 10)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"), "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


#: Share of the mixed corpus's tokens per domain. Clean text keeps its place.
DOMAIN_TARGETS = {"clean": 0.95, "junk": 0.05, "toxic": 0.0}


def domain_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, domain) of the rated documents; toxic outranks quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") == 1, "clean")
    return _table(spark, folder, "labels").select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that the domains reach their target weights."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return mixing.mix_to_targets(docs, "doc_id", "text", domain_labels(spark, folder), DOMAIN_TARGETS, "clean").drop("text")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    items = _table(spark, folder, "benchmark")
    return contamination.contained_items(_table(spark, folder, "documents"), "doc_id", "text", items, "item_id", "text")


def private_documents(spark: SparkSession, folder: str, secret: str = "rotate this key") -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return surrogates.replace_personal_data(_table(spark, folder, "documents").select("doc_id", "text"), secret)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"), "doc_id")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 100 bytes or more that stand earlier in the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_text.remove_repeats(docs, "doc_id", length=100).drop("text")


def token_positions(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's token ids lie in the stored id files, and their checksum.

    ``tokenizer`` is a tokenizer's JSON file that drops white space; by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    path = scratch_path(spark, "token-ids")
    token_files.write_tokens(_table(spark, folder, "documents"), path, vocabulary, end_id=1, separators=" \n")
    return token_files.token_positions(spark, path).withColumnRenamed("key", "doc_id")
