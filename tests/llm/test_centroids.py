"""Clusters against comparing every vector with every centroid, on made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from emberline.llm import centroids

VECTORS = "vec_id long, embedding array<float>, cluster string, id int"


def plain(rows, size, clusters, rounds, scale=256, seed="2"):
    points = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centers = [p for _, p in sorted(points, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    for turn in range(rounds + 1):
        near = [min((sum((x - y) ** 2 for x, y in zip(p, c)), k) for k, c in enumerate(centers)) for _, p in points]
        if turn < rounds:
            for k in range(len(centers)):
                mine = [p for (_, p), (_, c) in zip(points, near) if c == k]
                if mine:
                    centers[k] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted((i, k, d) for (i, _), (d, k) in zip(points, near)), centers


@pytest.mark.parametrize("size, clusters, rounds, spread", [(4, 6, 5, 1.0), (3, 9, 8, 0.02), (2, 5, 0, 1.0), (5, 3, 3, 900.0)])
def test_equals_plain_search(spark, monkeypatch, size, clusters, rounds, spread):
    monkeypatch.setattr(centroids, "BLOCK", 50)
    rng = random.Random(size)
    middles = [[rng.gauss(0, spread) for _ in range(size)] for _ in range(7)]
    # Eighths are exact as floats, and coarse enough for ties.
    rows = [(i, [round((m + rng.gauss(0, spread / 2)) * 8) / 8 if spread >= 1 else round(m * 1024) / 1024 for m in rng.choice(middles)]) for i in range(500)]
    rows += [(600, None), (601, []), (602, [1.0] * (size + 1)), (603, [None] + [1.0] * (size - 1)), (604, [float("nan")] * size), (605, [float("inf")] * size)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], VECTORS).repartition(4)
    members, about = centroids.cluster_vectors(table, size=size, clusters=clusters, rounds=rounds)
    want, centers = plain(rows, size, clusters, rounds)
    assert sorted((r.vec_id, r["cluster"], r.distance) for r in members.collect()) == want
    assert [c["center"] for c in about] == centers
    assert [c["inertia"] for c in about] == [sum(d for _, k, d in want if k == c) for c in range(len(centers))]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (1, [1.0, 2.0], "x", 1), (None, [5.0, 2.0], "x", 1)], VECTORS)
    members, about = centroids.cluster_vectors(table, size=2)
    assert members.count() == 3 and len(about) == 3 and sum(c["inertia"] for c in about) == 0
    members, about = centroids.cluster_vectors(table.limit(0), size=2)
    assert members.collect() == [] and about == []


def test_a_heap_above_the_drift_is_left_alone():
    block = centroids.Block(np.array([[0, 0], [1, 0], [40, 0], [100, 0]], np.int16), 2)
    centers = np.array([[0.0, 0.0], [100.0, 0.0]])
    block.advance(centers, np.zeros(2))
    before = block.heaps.copy()
    assert not block.advance(centers + [[0, 0], [-4, 0]], np.array([4.0, 4.0])).any()
    assert all(a is b for a, b in zip(block.heaps, before))
    won = block.advance(centers + [[0, 0], [-50, 0]], np.array([50.0, 50.0]))
    assert block.heaps[1] is not before[1] and block.owner.tolist() == [0, 0, 1, 1] and won.tolist() == [[-40, 0, -1], [40, 0, 1]]
