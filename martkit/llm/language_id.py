"""Predict the language of texts from known words, backing off to character n-grams.

The model holds how often each language uses each word and each character
n-gram. A word seen in training is scored by its log frequency per language.
An unseen word is scored by its character n-grams of the greatest length at
which any is known, tried from long to short.

The model is learned from about ``TRAINING_TEXTS`` texts of each language, taken
by a hash of the row, so its size doesn't grow with the corpus. Words and n-grams
are kept by 64-bit hashes. Words seen once in training are left to their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from martkit.llm.text_hashing import mix

NGRAMS = (5, 4, 3, 2, 1)
TRAINING_TEXTS = 5_000
BLOCK_CHARS = 1 << 18
UNKNOWN = "und"


class Model(NamedTuple):
    """Per level, words first and then n-grams from long to short: sorted hashes, and their log frequency in each language."""

    languages: list[str]
    keys: list[np.ndarray]
    scores: list[np.ndarray]

    def find(self, level: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's row in the level's scores, and whether it was seen in training."""
        keys = self.keys[level]
        if not len(keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return at, keys[at] == hashes


def _letters(points: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter."""
    table = np.bincount(points, minlength=1) > 0
    found = np.flatnonzero(table)
    table[found] = [chr(c).isalpha() for c in found]
    return table[points]


def _word_pieces(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts, each word's begin, end and hash, and its text's index."""
    lowered = [t.lower() for t in texts]
    points = np.frombuffer("\n".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.zeros(len(points) + 2, bool)
    inside[1:-1] = _letters(points)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = edges[::2], edges[1::2]
    starts = np.cumsum([0] + [len(t) + 1 for t in lowered])
    row = np.searchsorted(starts, begin, "right") - 1
    # Sum of position-dependent letter values; the same word gives the same sum wherever it stands.
    factor = np.cumprod(np.full(len(points) + 1, 0x9E3779B97F4A7C15, np.uint64))
    inverse = np.cumprod(np.full(len(points) + 1, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(points.astype(np.uint64) + np.uint64(1)) * factor[:-1])])
    return points, begin, end, mix((sums[end] - sums[begin]) * inverse[begin]), row


def _ngrams(points: np.ndarray, begin: np.ndarray, end: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each n-gram of the given words, and the word's index. Words are padded with a space."""
    size = end - begin + 2
    count = np.maximum(size - n + 1, 0)
    word = np.repeat(np.arange(len(begin)), count)
    offset = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
    hashes = np.zeros(len(word), np.uint64)
    for k in range(n):
        at = begin[word] - 1 + offset + k
        letter = np.where((at >= begin[word]) & (at < end[word]), points[np.clip(at, 0, len(points) - 1)], 32)
        hashes = mix(hashes + letter.astype(np.uint64) + np.uint64(1))
    return hashes, word


def _blocks(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts of a column in blocks of bounded length, each with its first row; NULL counts as empty."""
    first, block, size = 0, [], 0
    for i in range(len(column)):
        block.append(column[i].as_py() or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield first, block
            first, block, size = i + 1, [], 0
    if block:
        yield first, block


def _totals(chunks: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of all chunks with their summed counts."""
    hashes, group = np.unique(np.concatenate([c[0] for c in chunks]), return_inverse=True)
    return hashes, np.bincount(group, np.concatenate([c[1] for c in chunks]), len(hashes)).astype(np.int64)


def _training_rows(df: DataFrame, text: str, language: str) -> DataFrame:
    """(lang, text) of about ``TRAINING_TEXTS`` rows of each language, or all if there are fewer."""
    labelled = df.where(F.col(language).isNotNull())
    shares = {r[0]: min(1.0, TRAINING_TEXTS / r[1]) for r in labelled.groupBy(language).count().collect()}  # one row per language
    if not shares:
        return labelled.select(F.col(language).alias("lang"), F.col(text).alias("text"))
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col(language))
    place = F.pmod(F.xxhash64(*[f"`{c}`" for c in df.columns]), F.lit(1 << 30)) / float(1 << 30)
    return labelled.where(place < share).select(F.col(language).alias("lang"), F.col(text).alias("text"))


def train(df: DataFrame, text: str = "text", language: str = "lang") -> Model:
    """Count words and n-grams per language over the training rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, int], list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for first, block in _blocks(batch.column("text")):
                points, begin, end, hashes, row = _word_pieces(block)
                for lang in set(langs[first : first + len(block)]):
                    own = np.flatnonzero(langs[first + row] == lang)
                    words, at, times = np.unique(hashes[own], return_index=True, return_counts=True)
                    found = own[at]
                    totals.setdefault((lang, 0), []).append((words, times))
                    for k, n in enumerate(NGRAMS, 1):
                        grams, word = _ngrams(points, begin[found], end[found], n)
                        totals.setdefault((lang, k), []).append(_totals([(grams, times[word])]))
        for (lang, k), chunks in totals.items():
            hashes, times = _totals(chunks)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(hashes), pa.string()), pa.array(np.full(len(hashes), k, np.int32)), pa.array(hashes.view(np.int64)), pa.array(times)],
                ["lang", "level", "hash", "n"],
            )

    counted = _training_rows(df, text, language).mapInArrow(count, "lang string, level int, hash long, n long").groupBy("lang", "level", "hash").agg(F.sum("n").alias("n"))
    found = counted.where("level > 0 or n > 1").toArrow()  # bounded by the number of training texts
    languages, lang = np.unique(np.array(found["lang"].to_pylist(), str), return_inverse=True)
    level, hashes, times = found["level"].to_numpy(), found["hash"].to_numpy().view(np.uint64), found["n"].to_numpy()
    keys, scores = [], []
    for k in range(1 + len(NGRAMS)):
        own = np.flatnonzero(level == k)
        known, at = np.unique(hashes[own], return_inverse=True)
        table = np.zeros((len(known), len(languages)))
        table[at, lang[own]] = times[own]
        keys.append(known)
        scores.append(np.log((table + 0.1) / (table.sum(0) + 0.1 * max(1, len(table)))).astype(np.float32))
    return Model(languages.tolist(), keys, scores)


def _score_words(model: Model, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Log score of each text in each language, and its number of words."""
    points, begin, end, hashes, row = _word_pieces(texts)
    words, at, word = np.unique(hashes, return_index=True, return_inverse=True)
    begin, end = begin[at], end[at]
    each = np.zeros((len(words), len(model.languages)))
    place, known = model.find(0, words)
    each[known] = model.scores[0][place[known]]
    unseen = np.flatnonzero(~known)
    for k, n in enumerate(NGRAMS, 1):
        if not len(unseen):
            break
        grams, owner = _ngrams(points, begin[unseen], end[unseen], n)
        place, hit = model.find(k, grams)
        place, owner = place[hit], owner[hit]
        times = np.bincount(owner, minlength=len(unseen))
        for j in range(len(model.languages)):
            total = np.bincount(owner, model.scores[k][place, j], len(unseen))
            each[unseen, j] += total / np.maximum(times, 1)
        unseen = unseen[times == 0]
    totals = np.stack([np.bincount(row, each[word, j], len(texts)) for j in range(len(model.languages))], 1)
    return totals, np.bincount(row, minlength=len(texts))


def identify(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the share of the best language from 0 to 1.

    A NULL text, or one without any letter, gets ``und`` and score 0, as does
    every text when the model was trained on no rows. Existing columns of
    those names are replaced.
    """
    kept = df.select(*[f"`{c}`" for c in df.columns if c.lower() not in ("lang_pred", "score")])
    shared = df.sparkSession.sparkContext.broadcast(tuple(model))  # bounded by the number of training texts

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        for batch in batches:
            names, best = [], []
            for _, block in _blocks(batch.column(text)):
                if model.languages:
                    totals, words = _score_words(model, block)
                    top = totals.argmax(1)
                    share = 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)
                    names += [model.languages[j] if n else UNKNOWN for j, n in zip(top, words, strict=True)]
                    best += list(np.where(words > 0, share, 0.0))
                else:
                    names += [UNKNOWN] * len(block)
                    best += [0.0] * len(block)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(best, pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(predict, StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
