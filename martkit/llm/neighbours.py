"""Approximate nearest neighbours by counting collisions in query-centred windows.

Vectors are projected on random lines, one sorted array per line. Around each
query a window grows on every line at once (virtual rehashing: the same arrays
serve every radius). A vector that falls into the windows of enough lines is
verified by its true distance. The search ends when enough verified vectors
lie within the current radius.

The table is cut into blocks of rows and the queries into blocks as well, so a
task holds one block of each; the best of every block are merged at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A vector at the search radius falls into a window of this half width, in radii, on 83 % of lines.
HALF_WIDTH = 1.36
GROWTH = 1.3


class LineIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray, lines: int, seed: int = 17):
        n = len(vectors)
        self.vectors = vectors
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1], lines))
        shadows = vectors @ self.axes
        order = np.argsort(shadows, 0, kind="stable")
        ranked = np.take_along_axis(shadows, order, 0)
        self.low, self.span = ranked[0], max(float((ranked[-1] - ranked[0]).max()), 1e-12) * 1.001
        # Line j covers [2j, 2j + 1], so that one search serves all lines.
        self.shift = 2.0 * np.arange(lines)
        self.ranked = ((ranked - self.low) / self.span + self.shift).T.ravel()
        self.begin = n * np.arange(lines)
        # Each vector's place on each line; small integers compare fastest.
        self.places = np.empty((lines, n), np.min_scalar_type(n))
        np.put_along_axis(self.places, order.T, np.arange(n)[None], 1)
        self.radii = [self.span / 64]
        self.last_step = 0

    def _edge(self, at: np.ndarray, side: str) -> np.ndarray:
        edge = np.searchsorted(self.ranked, np.clip((at - self.low) / self.span, -0.5, 1.4) + self.shift, side)
        return (edge - self.begin).astype(self.places.dtype)[:, None]

    def _collisions(self, center: np.ndarray, radius: float) -> np.ndarray:
        """On how many lines each vector lies in the window around ``center``."""
        left, right = self._edge(center - HALF_WIDTH * radius, "left"), self._edge(center + HALF_WIDTH * radius, "right")
        return ((self.places >= left) & (self.places < right)).sum(0, dtype=np.uint16)

    def nearest(self, query: np.ndarray, k: int, threshold: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of all vectors verified at the first radius that holds ``k`` of them.

        Once a radius holds enough, every larger one does. So the search may begin
        at any radius, and it begins where the last one ended: queries of one block
        mostly end at similar radii.
        """
        center, distance = query @ self.axes, np.full(len(self.vectors), np.inf)
        others = np.ones(len(self.vectors), bool)
        if skip >= 0:
            others[skip] = False
        available = int(others.sum())

        def verified(step: int) -> tuple[np.ndarray, bool]:
            while step >= len(self.radii):
                self.radii.append(self.radii[-1] * GROWTH)
            rows = np.flatnonzero(others & (self._collisions(center, self.radii[step]) >= threshold))
            new = rows[np.isinf(distance[rows])]
            apart = self.vectors[new]
            apart -= query
            apart *= apart
            distance[new] = np.sqrt(apart.sum(1))
            return rows, len(rows) == available or (distance[rows] <= self.radii[step]).sum() >= min(k, available)

        step = self.last_step
        rows, enough = verified(step)
        if enough:
            while step and (fewer := verified(step - 1))[1]:
                rows, step = fewer[0], step - 1
        while not enough:
            step += 1
            rows, enough = verified(step)
        self.last_step = step
        rows = rows[np.isfinite(distance[rows])]
        return rows, distance[rows]


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, vector) as doubles, without vectors that are NULL, empty, all zero or hold NULL or non-finite numbers."""
    values = F.col("vector")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    return rows.where(rows.id.isNotNull() & values.isNotNull()).where(sound & F.exists(values, lambda x: x != 0))


def search(
    vectors: DataFrame, queries: DataFrame, k: int = 10, lines: int = 64, threshold: float = 0.7, block_rows: int = 2048, query_rows: int = 4096
) -> DataFrame:
    """Each query's ``k`` nearest vectors by Euclidean distance, its own id left out.

    Both tables come from :func:`usable_vectors` and must share one vector
    length. Returns (query_id, rank, vec_id, score), nearest first, ties to
    the smaller id; fewer than ``k`` rows only where there are fewer vectors.
    """
    blocks = max(1, math.ceil(vectors.count() / block_rows))
    query_blocks = max(1, math.ceil(queries.count() / query_rows))
    # Every block of vectors meets every block of queries.
    data = vectors.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    asked = queries.select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("query_block"))

    def search_block(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(data) and len(asked):
            ids = data["id"].to_numpy()
            index = LineIndex(np.stack(data["vector"].to_numpy()).astype(float), lines)
            at = {int(i): row for row, i in enumerate(ids)}
            for query_id, query in zip(asked["id"], asked["vector"], strict=True):
                rows, distance = index.nearest(np.asarray(query, float), k, math.ceil(threshold * lines), at.get(int(query_id), -1))
                if len(rows) > k:  # only the k nearest and their ties need sorting
                    near = distance <= np.partition(distance, k - 1)[k - 1]
                    rows, distance = rows[near], distance[near]
                best = np.lexsort((ids[rows], distance))[:k]
                found["query_id"].append(np.full(len(best), query_id))
                found["vec_id"].append(ids[rows[best]])
                found["score"].append(distance[best])
        return pd.DataFrame({name: np.concatenate(parts) if parts else [] for name, parts in found.items()})

    keys = ["block", "query_block"]
    best = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search_block, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
