import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from unioncat.llm import hard_negatives
from unioncat.llm.hard_negatives import grow_tree, mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, every, n=5):
    usable = [(i, [math.floor(256 * x) for x in v], k) for i, v, k in rows if None not in (i, v, k) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, u, label in usable:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(u, v)), i, k == label) for i, v, k in usable if i != a)
        for p, i, _ in [x for x in scored if x[2]][:n]:
            found = [(s, j) for s, j, same in scored if not same and 80 * -p <= 100 * -s <= 100 * -p][:n]
            out += [(a, i, r + 1, j, -p, -s) for r, (s, j) in enumerate(found)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in a few dense clusters, with ties, and rows that take no part."""
    rng = np.random.default_rng(7)
    middles = rng.normal(size=(6, 8))
    made = [(i, [round(float(x), 2) for x in middles[i % 6] + 0.1 * rng.normal(size=8)], int(rng.integers(3))) for i in range(400)]
    made += [(400 + i, made[i][1], 2) for i in range(40)]
    odd = [(500, None, 1), (510, [0.1] * 8, None), (520, [0.1, None, *[0.2] * 6], 1), (530, [math.nan] * 8, 1), (540, [math.inf] * 8, 0), (550, [], 1), (560, [0.5, 0.5], 1), (None, [1.0] * 8, 1), (570, [0.0] * 8, 9)]
    return made + odd


@pytest.mark.parametrize("limit", [32 << 20, 1500])
def test_against_all_pairs(spark, rows, monkeypatch, limit):
    """Also with so small a limit that anchors come in several passes."""
    monkeypatch.setattr(hard_negatives, "PASS_BYTES", limit)
    monkeypatch.setattr(hard_negatives, "TREE", 12)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns({c: F.lit("other") for c in ("id", "tree", "rank", "vector", "row")})
    assert sorted(map(tuple, mine_negatives(df, every=10).collect())) == plain(rows, 10)


def test_little_or_nothing(spark):
    assert mine_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine_negatives(spark.createDataFrame([(0, None, 1), (1, [1.0], 1)], SCHEMA)).count() == 0
    twice = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (4, [0.9, 0.0], 2), (4, [0.9, 0.0], 2)]
    found = mine_negatives(spark.createDataFrame(twice, SCHEMA)).collect()
    assert [(r["anchor_id"], r["positive_id"], r["rank"], r["negative_id"]) for r in found] == [(0, 3, 1, 4), (0, 3, 2, 4)]


def test_bounds_hold(rows):
    """Scores lie within edge length times norm of the parent's, and near anchors save scoring."""
    vectors = np.array([v for _, v, _ in rows[:200]]) * 256 // 1
    parent, edge = grow_tree(vectors)
    above = np.where((parent >= 0)[:, None], vectors[parent], 0)
    gap = np.abs((vectors - above) @ vectors.T)
    assert (gap <= edge[:, None] * np.linalg.norm(vectors, axis=1) + 1e-6).all()
    tree = hard_negatives.Tree(np.arange(200), np.zeros(200), vectors, parent, edge)
    top = vectors @ vectors.T
    everyone = np.ones(200, bool)
    scored = 0
    for i, near, exact in hard_negatives.near_scores(tree, vectors, lambda i: (np.sort(top[i])[-5], np.inf, everyone)):
        assert set(np.flatnonzero(top[i] >= np.sort(top[i])[-5])) <= set(near) and (exact == top[i][near]).all()
        scored += len(near)
    assert scored < 0.7 * 200 * 200
