"""Mine hard negatives: rows of another label that score just below an anchor's positives.

Vectors hold integers and are scored by their inner product. To avoid scoring
all rows, each vector is turned by a random rotation and written as one-bit
codes: the signs of its coordinates, with the alignment (inner product) of code
and vector. What a code leaves over is turned and coded again. The anchor is
rounded to a few bits per coordinate, so that its product with a code is a sum
of popcounts. By the Cauchy-Schwarz inequality the uncoded rest can change the
score by no more than the product of two lengths. This gives every row an
interval that surely holds its score; only rows whose interval reaches the
wanted scores are scored in integers, so the result is exact.

Anchors meet the rows in blocks: a task holds one block of each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.storage import stored

CODES = 3
PLANES = 6
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 2048
PAIRS = 1 << 20  # scored at once within a task
LIMIT = 1 << 24  # largest component; keeps scores exact in 64 bits for up to 2**15 components


class Codes(NamedTuple):
    """One-bit codes of each vector, their alignments, the length of what they leave over, and the vector's own length."""

    bits: np.ndarray
    alignment: np.ndarray
    rest: np.ndarray
    length: np.ndarray


def _rotations(dimensions: int, seed: int = 29) -> Iterator[np.ndarray]:
    """Random rotations, the same in every task. Each one follows on those before."""
    random = np.random.default_rng(seed)
    for _ in range(CODES):
        yield np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]


def _words(signs: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    packed = np.packbits(signs, axis=-1)
    padding = [(0, 0)] * (signs.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.pad(packed, padding).view(np.uint64)


def encode(vectors: np.ndarray) -> Codes:
    n, d = vectors.shape
    rest, bits, alignment = vectors.astype(float), [], []
    length = np.sqrt((rest**2).sum(1))
    for rotation in _rotations(d):
        rest = rest @ rotation
        signs = np.where(rest >= 0, 1.0, -1.0) / math.sqrt(d)
        aligned = (rest * signs).sum(1)
        rest = rest - aligned[:, None] * signs
        bits.append(_words(signs > 0))
        alignment.append(aligned)
    return Codes(np.stack(bits), np.stack(alignment), np.sqrt((rest**2).sum(1)), length)


def estimates(codes: Codes, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score of each anchor (row) with each coded vector (column), and how far it can be off."""
    d = anchors.shape[1]
    turned, score = anchors.astype(float), np.zeros((len(anchors), len(codes.length)))
    size = np.sqrt((turned**2).sum(1))
    error = size[:, None] * codes.rest
    for rotation, bits, alignment in zip(_rotations(d), codes.bits, codes.alignment, strict=True):
        turned = turned @ rotation
        low = turned.min(1)
        step = np.maximum((turned.max(1) - low) / ((1 << PLANES) - 1), 1e-12)
        levels = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
        # Sum of the levels where the code has a one, plane by plane.
        total = np.zeros(score.shape)
        for plane in range(PLANES):
            mask = _words((levels >> plane) & 1 == 1)
            for word in range(mask.shape[1]):
                total += np.bitwise_count(mask[:, word, None] & bits[:, word]) * float(1 << plane)
        ones = np.bitwise_count(bits).sum(1)
        product = step[:, None] * (2 * total - levels.sum(1)[:, None]) + low[:, None] * (2.0 * ones - d)
        score += alignment * product / math.sqrt(d)
        rounding = np.sqrt(((turned - low[:, None] - levels * step[:, None]) ** 2).sum(1))
        error += rounding[:, None] * np.abs(alignment)
    return score, error + 1e-9 * (1 + size[:, None] * codes.length)


def _ranked(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -math.inf


def _blocks(vectors: np.ndarray, anchors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor's row with the least and greatest score that every vector can have."""
    codes, step = encode(vectors), max(1, PAIRS // max(1, len(vectors)))
    for begin in range(0, len(anchors), step):
        score, error = estimates(codes, anchors[begin : begin + step])
        yield from zip(range(begin, begin + len(score)), score - error, score + error, strict=True)


def _positives(rows: pd.DataFrame, anchors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best rows of each anchor's own label within one block."""
    vectors, asked = np.stack(rows["vector"].to_numpy()), np.stack(anchors["vector"].to_numpy())
    ids, labels, found = rows["id"].to_numpy(), rows["label"].to_numpy(), []
    for a, low, high in _blocks(vectors, asked):
        anchor = anchors["id"].iat[a]
        own = np.flatnonzero((labels == anchors["label"].iat[a]) & (ids != anchor))
        own = own[high[own] >= _kth_largest(low[own], k)]
        scores = vectors[own] @ asked[a]
        best = _ranked(scores, ids[own], k)
        found.append(pd.DataFrame({"anchor": anchor, "id": ids[own[best]], "score": scores[best]}))
    return pd.concat(found)


def _negatives(rows: pd.DataFrame, anchors: pd.DataFrame, k: int, percent: tuple[int, int]) -> pd.DataFrame:
    """The best rows of other labels within one block, for each anchor and positive, whose score lies in the positive's band."""
    vectors, asked = np.stack(rows["vector"].to_numpy()), np.stack(anchors["vector"].to_numpy())
    ids, labels, found = rows["id"].to_numpy(), rows["label"].to_numpy(), []
    for a, low, high in _blocks(vectors, asked):
        others = np.flatnonzero(labels != anchors["label"].iat[a])
        low, high, known = low[others], high[others], np.full(len(others), False)
        scores = np.zeros(len(others), np.int64)
        for positive, target in zip(anchors["positives"].iat[a], anchors["scores"].iat[a], strict=True):
            target = int(target)
            least, most = -(-percent[0] * target // 100), percent[1] * target // 100
            sure = low[(low >= least) & (high <= most)]
            reach = np.flatnonzero((high >= max(least, _kth_largest(sure, k))) & (low <= most))
            new = reach[~known[reach]]
            scores[new], known[new] = vectors[others[new]] @ asked[a], True
            fit = reach[(scores[reach] >= least) & (scores[reach] <= most)]
            best = fit[_ranked(scores[fit], ids[others[fit]], k)]
            found.append(pd.DataFrame({"anchor": anchors["id"].iat[a], "positive": int(positive), "target": target, "id": ids[others[best]], "score": scores[best]}))
    return pd.concat(found)


def _meet(rows: DataFrame, anchors: DataFrame, blocks: int, search, schema: str) -> DataFrame:
    """``search`` over every block of rows with every block of anchors of the same vector length."""
    anchor_blocks = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))
    spread = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))))
    asked = anchors.withColumn("anchor_block", F.pmod(F.xxhash64("id"), F.lit(anchor_blocks)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    keys = ["length", "block", "anchor_block"]
    names = [part.split()[0] for part in schema.split(", ")]

    def both(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        return search(rows, anchors) if len(rows) and len(anchors) else pd.DataFrame({n: [] for n in names})

    return spread.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(both, schema)


def mine(df: DataFrame, is_anchor: Column, key: str, vector: str, label: str, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    The positives of an anchor are the rows of its label that score best with
    it. For each of them come the best rows of other labels whose score is
    between ``percent`` of the positive's. Ties go to the smaller id. Anchors
    are the rows for which ``is_anchor``, over the columns of ``df``, is true.

    ``vector`` holds integers. Rows without an id, label or vector, and those
    whose vector holds NULL, take no part; vectors meet only others of the same
    length. An id stands for one row. An empty table gives no rows.
    """
    rows = df.select(
        F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<long>").alias("vector"), F.col(f"`{label}`").cast("string").alias("label"), is_anchor.alias("is_anchor")
    ).where("id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
    rows = rows.withColumn("length", F.size("vector"))
    outside = F.exists("vector", lambda x: F.abs(x) > LIMIT)
    rows = rows.withColumn("vector", F.when(outside, F.raise_error(F.lit(f"a component is beyond {LIMIT}"))).otherwise(F.col("vector")))
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))

    near = _meet(rows, anchors, blocks, lambda r, a: _positives(r, a, positives), "anchor long, id long, score long")
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    chosen = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("id").alias("positives"), F.collect_list("score").alias("scores"))

    anchors = stored(anchors.join(chosen, "id"), "positives")
    found = _meet(rows, anchors, blocks, lambda r, a: _negatives(r, a, negatives, percent), "anchor long, positive long, target long, id long, score long")
    best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return found.select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        F.col("target").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
