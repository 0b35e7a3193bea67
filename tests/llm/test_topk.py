"""Top-k search against scoring every pair."""

from __future__ import annotations

import math
import random

import pytest

from chainsignals.llm import topk
from chainsignals.llm.topk import best_products

KINDS = "vec_id long, embedding array<double>, dims string, score string"


def slow_best(rows, queries, k, scale):
    whole = lambda v: [math.floor(scale * x) for x in v]
    usable = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    good = [(i, whole(v)) for i, v in rows if i is not None and usable(v)]
    found = []
    for q, v in dict(sorted(((q, v) for q, v in queries if q is not None and v is not None), reverse=True)).items():
        if q is None or not usable(v):
            continue
        v = whole(v)
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in good if i != q and len(w) == len(v))
        found += [(q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)]
    return sorted(found)


def check(spark, rows, queries, k, scale):
    frame = lambda data: spark.createDataFrame([(i, v, "x", "y") for i, v in data], KINDS)
    found = best_products(frame(rows), frame(queries), k, scale)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == slow_best(rows, queries, k, scale)


@pytest.mark.parametrize(("k", "scale", "spread"), [(5, 256, 0.3), (1, 1, 1000.0), (40, 3, 1.0)])
def test_best_rows_equal_scoring_every_pair(spark, k, scale, spread, monkeypatch):
    monkeypatch.setattr(topk, "QUERIES", 30)
    rng = random.Random(k)
    rows = [(i, [rng.gauss(0, spread) for _ in range(16)]) for i in range(900)]
    rows += [(1000 + i, rows[3][1]) for i in range(100)]
    check(spark, rows, rows[:100], k, scale)


def test_odd_vectors(spark):
    same = [0.5, -0.25, 0.125]
    rows = [(i, same) for i in (9, 4, 7, 1, 3, 3)]
    rows += [(20, None), (21, []), (22, [0.5, None, 1.0]), (23, [math.nan, 1.0, 1.0]), (24, [math.inf, 0.0, 0.0]), (None, same)]
    rows += [(30, [0.0, 0.0, 0.0]), (31, [1.0]), (32, [-3.0]), (33, [1e6, -1e6, 1e6]), (34, [-1e-9, 0.0, 0.0])]
    check(spark, rows, [r for r in rows if r[0] != 22] + [(9, [0.5, -0.5, 1.0])], 5, 256)
    check(spark, rows, [], 5, 256)
    check(spark, [], rows[:1], 5, 256)
    check(spark, [(1, [0.0]), (2, [0.0]), (3, [0.0])], [(1, [0.0]), (2, [0.0])], 1, 1)
