"""Find benchmark items inside documents by MinHash containment, and remove them.

An item counts as contained when a document holds at least ``threshold`` of its
word shingles. Comparing whole MinHash signatures fails when a short item sits
in a long document, so containment is searched instead: each item is sketched by
its smallest shingle hashes, and a document is a candidate when it holds one of
them. Items are partitioned by size, and each partition has a sketch just long
enough that the shingles an item may miss can't be the whole sketch. So no
contained item is lost. Candidates are verified on all their shingles.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5


def with_shingles(df: DataFrame, text: str) -> DataFrame:
    """``df`` with ``_shingles``: hashes of its runs of five words, lower-cased and without punctuation.

    A text of fewer words is one shingle; one without words has none.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), r"[^\p{L}\p{N}]++", " ")), " ")
    # Exploding a single element keeps Spark from splitting the text anew for every shingle.
    rows = df.select("*", F.explode(F.array(words)).alias("_words"))
    at: Column = F.sequence(F.lit(0), F.greatest(F.size("_words") - SHINGLE, F.lit(0)))
    runs = F.transform(at, lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE)]))
    return rows.withColumn("_shingles", F.when(F.get("_words", F.lit(0)) != "", runs).otherwise(F.array().cast("array<bigint>"))).drop("_words")


def item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """(item, hash): the smallest shingle hashes of each item of (item, shingles).

    Items whose sizes share a power of two form a partition with one sketch length.
    """
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles"))))
    missed = F.floor((1 - threshold) * largest + F.lit(1e-9)).cast("int")
    return items.select("item", F.explode(F.slice(F.array_sort("shingles"), F.lit(1), missed + 1)).alias("hash"))


def contained_items(docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, threshold: float = 0.8) -> DataFrame:
    """(``key``, ``item_key``, n_shingles, containment) of every item that a document contains.

    Repeated items and documents are reported for each of their ids. NULL or
    empty texts contain nothing and are contained in nothing. Rows without an
    id can't be reported.
    """
    asked = with_shingles(items.select(F.col(f"`{item_key}`").alias("item"), F.col(f"`{item_text}`").alias("text")), "text")
    asked = asked.select("item", F.array_distinct("_shingles").alias("shingles")).where("item is not null and size(shingles) > 0").distinct()
    sketches = item_sketches(asked, threshold)
    held = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text")).where("doc is not null")
    shingles = with_shingles(held, "text").select("doc", F.explode("_shingles").alias("hash"))
    candidates = shingles.join(sketches, "hash").select("doc", "item").distinct()
    wanted = candidates.join(asked, "item")
    verified = with_shingles(held.join(candidates.select("doc").distinct(), "doc", "left_semi"), "text").select("doc", "_shingles").join(wanted, "doc")
    size = F.size("shingles")
    share = F.size(F.array_intersect("shingles", "_shingles")) / size
    found = verified.select(F.col("doc").alias(key), F.col("item").alias(item_key), size.alias("n_shingles"), share.alias("containment"))
    return found.where(F.col("containment") >= threshold).distinct()


def decontaminate(docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain an item. Rows without an id stay."""
    found = contained_items(docs, key, text, items, item_key, item_text, threshold)
    return docs.join(found.select(key).distinct(), key, "left_anti").select(*[f"`{c}`" for c in docs.columns])
