"""Hard negatives equal those of comparing all pairs, and cover trees those of a plain scan."""

import math

import numpy as np
import pytest

from tripwise.llm import cover_tree, negatives


@pytest.mark.parametrize("n", [1, 2, 900])
def test_search_equals_scan(n):
    rng = np.random.default_rng(n)
    middles = rng.normal(size=(9, 6)) * 80
    x = np.floor(middles[rng.integers(9, size=n)] + rng.normal(size=(n, 6)) * 9)
    x[: n // 3] = x[0]
    rows, tree = cover_tree.build(x)
    assert sorted(rows) == list(range(n))
    allowed = rng.random(n) < 0.8
    for i in range(60):
        query = np.floor(middles[i % 9] + rng.normal(size=6) * 20) * (i != 5)
        scores = x @ query
        low, high = np.sort(rng.choice(scores, 2)) if i % 2 else (-np.inf, np.inf)
        ids, found = cover_tree.search(tree, query, allowed, rows, low, high, 7)
        expected = sorted((-scores[r], r) for r, ok in zip(rows, allowed, strict=True) if ok and low <= scores[r] <= high)[:7]
        assert [(-s, r) for s, r in zip(found, ids, strict=True)] == expected


def expected(rows, is_anchor):
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]

    def ranked(others, v):
        return sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in others)

    out = []
    for i in sorted({i for i, *_ in kept if is_anchor(i)}):
        label, v = min((label, v) for j, label, v in kept if j == i)
        positives = ranked([(j, w) for j, other, w in kept if j != i and other == label], v)[:5]
        rest = ranked([(j, w) for j, other, w in kept if j != i and other != label], v)
        for p, j in positives:
            inside = [(n, s) for s, n in rest if -30 * p <= -100 * s <= -90 * p][:10]
            out += [(i, j, rank, n, -p, -s) for rank, (n, s) in enumerate(inside, 1)]
    return sorted(out)


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 50)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(4, 5))
    rows = [(i, int(rng.integers(3)), (middles[i % 4] + rng.normal(size=5) * 0.4).tolist()) for i in range(400)]
    rows += [(400 + i, i % 2, rows[8][2]) for i in range(150)]
    rows += [(600, None, [1.0] * 5), (610, 1, None), (620, 1, [1.0, None]), (630, 1, [math.nan] * 5), (None, 1, [1.0] * 5), (640, 0, []), (650, 2, [1.0, -2.0]), (660, 77, [0.5] * 5)]
    rows += [rows[10], (10, 2, rows[3][2])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "id long, label int, vector array<double>, x int")
    got = negatives.mine(df, "id % 10 = 0")
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, lambda i: i % 10 == 0)


def test_no_rows(spark):
    df = spark.createDataFrame([], "id long, label int, vector array<float>")
    assert negatives.mine(df, "id % 10 = 0").count() == 0
