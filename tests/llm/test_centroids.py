"""Centroid clustering against distances to all centroids."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from orderflow.llm import centroids

VECTORS = "vec_id long, embedding array<float>, cluster int, distance string"


def brute_force(rows, k, rounds, scale):
    values = np.array([[math.floor(scale * x) for x in v] for _, v in rows])
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())
    centers = values[order[:k]].copy()
    distances = lambda: ((values[:, None] - centers) ** 2).sum(-1)
    for _ in range(rounds):
        nearest = distances().argmin(1)
        for c in set(nearest):
            centers[c] = values[nearest == c].sum(0) // (nearest == c).sum()
    found = distances()
    return {(rows[i][0], int(found[i].argmin()), int(found[i].min())) for i in range(len(rows))}, centers


@pytest.mark.parametrize("k", [1, 2, 9])
def test_clusters(spark, k):
    rng = random.Random(k)
    rows = [(i, [rng.choice((-2, 0, 3)) + rng.randint(0, 8) / 8 for _ in range(3)]) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]  # one very common vector
    odd = [(-1, None), (-2, [1.0, None, 2.0]), (-3, [1.0, math.inf, 2.0]), (-4, [math.nan] * 3), (-5, [1.0, 2.0]), (-6, []), (-7, [1e30, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows + odd], VECTORS)
    found, centers = centroids.cluster_vectors(table, k, 3, 3, 8)
    expected, expected_centers = brute_force(rows, k, 3, 8)
    assert {tuple(r) for r in found.collect()} == expected
    assert (centers == expected_centers).all()


def test_search_skips_far_centroids():
    rng = np.random.default_rng(0)
    centers = np.concatenate([rng.integers(0, 9, (20, 4)), rng.integers(0, 9, (20, 4)) + 10_000])
    vectors = centers[rng.integers(0, 40, 500)] + rng.integers(0, 3, (500, 4))
    search = centroids.OrchardSearch(centers)
    best, distance = search.nearest(vectors)
    all_distances = ((vectors[:, None] - centers) ** 2).sum(-1)
    assert (best == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()
    assert search.compared < 500 * 30


def test_fewer_vectors_than_centroids(spark):
    table = spark.createDataFrame([(1, [0.5, 0.0], 0, ""), (2, [5.0, 5.0], 0, "")], VECTORS)
    found, centers = centroids.cluster_vectors(table, 5, 2, 2, 2)
    assert len(centers) == 2 and {r.distance for r in found.collect()} == {0}
    none, _ = centroids.cluster_vectors(table.where("false"), 5, 2, 2, 2)
    assert none.collect() == []
