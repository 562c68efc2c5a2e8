"""Nearest vectors against comparing every pair."""

import math

import numpy as np
from pyspark.sql import functions as F

from lakeward.llm.vectors import nearest_vectors

COLUMNS = "vec_id bigint, embedding array<float>, label int, score string, shard int"


def every_pair(rows, k):
    """The k best of all other rows for each id that 5 divides."""
    good = {(i, tuple(v)) for i, v, *_ in rows if i is not None and v and None not in v and all(map(math.isfinite, v)) and any(v)}
    width = max(len(v) for _, v in good)
    good = sorted((i, np.array(v + (0.0,) * (width - len(v)), np.float32).astype(float)) for i, v in good)
    out = {}
    for i, q in good:
        if i % 5 == 0:
            ranked = sorted((-math.fsum(q * v), j) for j, v in good if j != i)[:k]
            out[i] = [(j, round(-s, 9)) for s, j in ranked]
    return out


def result(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, round(r.score, 9)))
    return out


def clustered(n, width, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, width)) * 3
    return [(i, (centres[i % 12] + rng.normal(size=width) * rng.uniform(0.2, 1)).tolist(), 1, "s", 0) for i in range(n)]


def test_exact_with_factor_one(spark):
    rows = clustered(900, 6)
    for tree_bytes in (8 << 20, 5_000):  # one tree, and many shards
        got = result(nearest_vectors(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 5 == 0, 7, 1.0, tree_bytes))
        assert got == every_pair(rows, 7)


def test_odd_vectors(spark):
    rows = [(i, [1.0, 2.0], 1, None, None) for i in range(40)]  # many copies
    rows += [(50, None, 1, None, 1), (55, [], 1, None, 1), (60, [0.0, 0.0], 1, None, 1), (65, [1.0, None], 1, None, 1), (70, [float("nan"), 1.0], 1, None, 1),
             (75, [float("inf"), 1.0], 1, None, 1), (None, [1.0, 1.0], 1, None, 1), (80, [2.0], 1, None, 1), (85, [-1.0, 0.5, 3.0], 1, None, 1), (90, [2.0, 1.0], 1, None, 1)]
    rows += rows[:3] + rows[-2:]
    got = result(nearest_vectors(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 5 == 0, 6))
    assert got == every_pair(rows, 6)


def test_default_factor_finds_nearly_all(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist(), 1, "s", 0) for i, v in enumerate(rng.normal(size=(3000, 32)))]
    got = result(nearest_vectors(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 5 == 0, 20, tree_bytes=200_000))
    want = every_pair(rows, 20)
    found = [len(set(got[i]) & set(want[i])) / 20 for i in want]
    assert len(got) == len(want) and np.mean(found) >= 0.9


def test_few_and_none(spark):
    asked = F.col("vec_id") % 5 == 0
    assert nearest_vectors(spark.createDataFrame([(5, [1.0], 1, "s", 0)], COLUMNS), asked).count() == 0
    assert nearest_vectors(spark.createDataFrame([], COLUMNS), asked).count() == 0
