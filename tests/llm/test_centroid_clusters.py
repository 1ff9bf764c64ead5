"""Clusters around centroids, against measuring every vector in every round; all vectors are made up for the test."""

import hashlib

import numpy as np

from strata.llm import centroid_clusters as module
from strata.llm.centroid_clusters import Block, _drifts, centroid_clusters, squared_distances

ROWS = "vec_id long, vector array<long>, distance string"


def brute_force(rows, clusters, rounds):
    vectors = np.array([v for _, v in rows], np.int64)
    named = [i for i, (vec_id, _) in enumerate(rows) if vec_id is not None]
    named.sort(key=lambda i: (hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), rows[i][1]))
    centroids = vectors[named[:clusters]].copy()
    for _ in range(rounds):
        own = squared_distances(vectors, centroids).argmin(axis=1)
        for k in set(own.tolist()):
            centroids[k] = vectors[own == k].sum(axis=0) // (own == k).sum()
    distances = squared_distances(vectors, centroids)
    own, distance = distances.argmin(axis=1), distances.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return [(rows[i][0], int(k), int(distance[i]), int(distance[own == k].sum()), int(distance.sum()), digest[k]) for i, k in enumerate(own)]


def test_clusters_equal_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.integers(-4, 5, 3) * 10 + rng.integers(0, 2)).tolist()) for i in range(400)]
    rows += [rows[7], rows[7], (None, [1, 2, 3]), (7, [50, 50, 50])]
    odd = [(900, None), (901, [1, 2]), (902, [1, None, 3]), (903, [1 << 40, 0, 0]), (904, [])]
    frame = spark.createDataFrame([(*row, "clash") for row in rows + odd], ROWS)
    got = centroid_clusters(frame, "vec_id", "vector", dimensions=3, clusters=5, rounds=6)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(brute_force(rows, 5, 6), key=repr)


def test_few_equal_and_no_vectors(spark):
    rows = [(1, [5, 5]), (2, [5, 5]), (3, [5, 5])]
    frame = spark.createDataFrame([(*row, "") for row in rows], ROWS)
    got = centroid_clusters(frame, "vec_id", "vector", dimensions=2)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows, 8, 10))
    assert centroid_clusters(frame.where("vec_id = 1"), "vec_id", "vector", dimensions=2).count() == 1
    assert centroid_clusters(frame, "vec_id", "vector", dimensions=3).count() == 0


def test_only_vectors_with_a_spent_gap_are_measured_again():
    rng = np.random.default_rng(2)
    middles = np.array([[0, 0], [10_000, 0], [0, 10_000]])
    vectors = np.repeat(middles, 200, axis=0) + rng.integers(-500, 500, (600, 2))
    block, drift, centroids = Block(vectors, 3), np.zeros(3), middles + 100
    assert block.place(centroids, drift) == 600
    for _ in range(20):
        moved = centroids + rng.integers(-300, 300, (3, 2))
        drift, centroids = drift + _drifts(centroids, moved), moved
        block = Block.from_columns(2, *block.columns())
        assert block.place(centroids, drift) < 600
        assert (block.own == squared_distances(vectors, centroids).argmin(axis=1)).all()
        assert (block.sums == [vectors[block.own == k].sum(axis=0) for k in range(3)]).all()
