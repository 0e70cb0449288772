"""Hard negatives against a plain scan of all scores, and the bounds of the estimates."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import hard_negatives
from martkit.llm.hard_negatives import encode, estimates, mine


def _vectors(n, d, seed=5):
    random = np.random.default_rng(seed)
    centres = random.standard_normal((6, d)) * 60
    return np.floor(centres[random.integers(0, 6, n)] + random.standard_normal((n, d)) * 40).astype(np.int64)


def _plain(rows, anchors, positives=5, negatives=3):
    found = []
    for a, vector, label in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(np.dot(v, vector)), i, other) for i, v, other in rows if i != a and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            found += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("d", [3, 64, 100])
def test_scores_lie_within_their_bounds(d):
    vectors = np.concatenate([_vectors(300, d), np.zeros((1, d), np.int64)])
    score, error = estimates(encode(vectors), vectors[:40])
    exact = vectors[:40] @ vectors.T
    assert (np.abs(score - exact) <= error).all()
    lengths = np.outer(np.linalg.norm(vectors[:40], axis=1), np.linalg.norm(vectors, axis=1))
    assert error.mean() < 0.3 * lengths.mean()


def test_mined_rows_equal_a_plain_scan(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 70)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 9)
    vectors = _vectors(400, 16)
    vectors[100:140] = vectors[7]  # copies, which tie
    vectors[150] = 0
    rows = [(i, v.tolist(), i % 4) for i, v in enumerate(vectors)] + [(900 + i, v.tolist(), i % 2) for i, v in enumerate(_vectors(30, 5))]
    odd = [(1000, None, 1), (1001, [1, None], 1), (1002, [1] * 16, None), (None, [1] * 16, 1), (1003, [], 1)]
    df = spark.createDataFrame([(i, v, c, "x", 0) for i, v, c in rows + odd], "vec_id long, vector array<long>, label long, anchor string, block int").repartition(4)
    found = mine(df, F.col("vec_id") % 10 == 0, "vec_id", "vector", "label")
    assert sorted(map(tuple, found.collect())) == _plain(rows, {i for i, _, _ in rows if i % 10 == 0})


def test_empty_table_and_lonely_anchor(spark):
    schema = "vec_id long, vector array<long>, label long"
    assert mine(spark.createDataFrame([], schema), F.lit(True), "vec_id", "vector", "label").count() == 0
    assert mine(spark.createDataFrame([(1, [1, 2], 1)], schema), F.lit(True), "vec_id", "vector", "label").count() == 0
