"""Find license notices in texts by diagonal voting.

Every run of ``GRAM`` words of a text is hashed and joined to the positions of
the same run in known notices. A copied notice shows as many matches on one
diagonal (position in the text minus position in the notice); an inserted or
missing word shifts to a neighbouring diagonal. Matches are counted per
diagonal, neighbouring diagonals are merged, and a merged span counts when it
holds enough of the notice in not too many words.

Short license names are found on their own, at every place they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.text_hashing import byte_classes, hash_runs, hash_text_words, hash_words, text_blocks

GRAM = 3
# Words are runs of digits, letters and non-ASCII characters.
IN_WORD = byte_classes(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))

# License names that count wherever their words stand next to each other.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Wording of common license notices, with the label each one gives.
NOTICES = [
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    ("cc-by-4.0", "Licensed under CC BY 4.0."),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0."),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
]


def _notice_grams(notices: list[tuple[str, str]]) -> list[tuple[int, int, int, int]]:
    """(notice, its number of word runs, position, hash) of every word run of the notices."""
    rows = []
    for i, (_, text) in enumerate(notices):
        grams = hash_runs(hash_text_words(text, IN_WORD), GRAM).view(np.int64)
        rows += [(i, len(grams), at, int(gram)) for at, gram in enumerate(grams)]
    return rows


def name_counts(df: DataFrame, names: dict[str, str] = NAMES) -> DataFrame:
    """Per row of (id, text): its number of words, and where license names stand in it."""
    labels = sorted(set(names.values()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = [(hash_text_words(name, IN_WORD), labels.index(label)) for name, label in names.items()]
        for batch in batches:
            for block in text_blocks(batch):
                words, n = hash_words(block, IN_WORD), block.last - block.first
                places, kinds = [], []
                for phrase, label in phrases:
                    last = max(0, len(words.hashes) - len(phrase) + 1)
                    here = np.ones(last, bool)
                    for k, word in enumerate(phrase):
                        here &= words.hashes[k : k + last] == word
                    at = np.flatnonzero(here)
                    at = at[words.rows[at] == words.rows[at + len(phrase) - 1]]
                    places.append(at)
                    kinds.append(np.full(len(at), label))
                at, kind = np.concatenate(places), np.concatenate(kinds)
                row = words.rows[at]
                first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
                np.minimum.at(first, row, at - words.bounds[row])
                np.maximum.at(last, row, at - words.bounds[row])
                found: list[list[str]] = [[] for _ in range(n)]
                for r, label in sorted(set(zip(row.tolist(), kind.tolist(), strict=True))):
                    found[r].append(labels[label])
                none = last < 0
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(block.first, n),
                        pa.array(np.diff(words.bounds).astype(np.int64)),
                        pa.array(np.bincount(row, minlength=n).astype(np.int64)),
                        pa.array(first, mask=none),
                        pa.array(last, mask=none),
                        pa.array(found, pa.list_(pa.string())),
                    ],
                    ["id", "n_words", "n_base", "first_word", "last_word", "base"],
                )

    return df.mapInArrow(count, "id long, n_words long, n_base long, first_word long, last_word long, base array<string>")


def notice_spans(df: DataFrame, notices: list[tuple[str, str]] = NOTICES, slack: int = 4, coverage: float = 0.75) -> DataFrame:
    """Spans of (id, text) rows that hold a notice: (id, label, first_word, last_word, score).

    ``slack`` is the largest step between merged diagonals; ``coverage`` the
    least share of the notice's word runs that a span must hold.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                words = hash_words(block, IN_WORD)
                runs = hash_runs(words.hashes, GRAM)
                whole = np.flatnonzero(words.rows[: len(runs)] == words.rows[GRAM - 1 :]) if len(runs) else np.zeros(0, np.int64)
                row = words.rows[whole]
                ids = batch.column("id").slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(whole - words.bounds[row]), pa.array(runs[whole].view(np.int64))], ["id", "at", "gram"])

    spark = df.sparkSession
    known = spark.createDataFrame(_notice_grams(notices), "notice int, size int, notice_at int, gram long")
    labels = spark.createDataFrame([(i, label) for i, (label, _) in enumerate(notices)], "notice int, label string")
    # The notices are a short fixed list.
    hits = df.mapInArrow(grams, "id long, at long, gram long").join(F.broadcast(known), "gram")
    votes = hits.groupBy("id", "notice", "size", (F.col("at") - F.col("notice_at")).alias("diagonal")).agg(
        F.collect_set("notice_at").alias("held"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    along = Window.partitionBy("id", "notice").orderBy("diagonal")
    fresh = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > slack, F.lit(True))
    spans = votes.withColumn("fresh", fresh.cast("int")).withColumn("span", F.sum("fresh").over(along))
    spans = spans.groupBy("id", "notice", "size", "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("held"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    score = F.col("held") / F.col("size")
    short = F.col("last") - F.col("first") < F.col("size") + F.lit(4 * slack)
    return spans.where((score >= coverage) & short).join(F.broadcast(labels), "notice").select(
        "id", "label", F.col("first").alias("first_word"), (F.col("last") + GRAM - 1).alias("last_word"), score.alias("score")
    )


def scan_licenses(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """One row per document with its license names, notices and a score from 0 to 1.

    The score is the best share of a notice found; a license name counts as
    1. A NULL or empty text has no words and no labels. ``key`` is a unique
    integer id.
    """
    rows = df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    notices = notice_spans(rows).groupBy("id").agg(F.collect_set("label").alias("more"), F.max("score").alias("best"))
    joined = name_counts(rows).join(notices, "id", "left")
    labels = F.array_sort(F.array_distinct(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))))
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
    return joined.select(
        F.col("id").alias(key), "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), score.alias("score"),
    )
