"""Bounds on distances leave the clusters as rounds that measure every distance give them."""

import hashlib
import math

import numpy as np

from tripwise.llm import clusters


def expected(rows, k, rounds, width, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if i is not None and v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in start]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, centroids)]
    return sorted((i, *nearest(v)[::-1]) for i, v in kept), centroids


def test_equals_measuring_all(spark):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(5, 4)) * 3
    rows = [(i, (middles[i % 5] + rng.normal(size=4)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(100)] + [rows[4], rows[4]]
    rows += [(500, None), (501, []), (502, [1.0, None, 2.0, 3.0]), (503, [1.0, math.nan, 2.0, 3.0]), (504, [math.inf] * 4), (None, [1.0] * 4), (505, [-0.0, 0.0, 1e-300, -1e-300])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "id long, vector array<double>, cluster int")
    for k, rounds in ((7, 6), (1, 2), (1000, 1)):
        found = clusters.find(df, k=k, rounds=rounds, width=4)
        assigned, centroids = expected(rows, k, rounds, 4, 64)
        got = found.assigned.collect()
        assert sorted((r.id, r.cluster, r.distance) for r in got) == assigned
        assert found.centroids == centroids
        if k == 7:
            assert sum(r.measured for r in got) < 0.7 * 7 * 7 * len(got)


def test_no_rows(spark):
    found = clusters.find(spark.createDataFrame([], "id long, vector array<float>"))
    assert found.assigned.count() == 0 and found.centroids == []
