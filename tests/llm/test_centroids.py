"""Clusters of integer vectors against a plain version in Python, on made-up vectors."""

import hashlib
import math
import random

import numpy as np

from tessera.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, seed):
    kept = {}
    for vec_id, vector in rows:
        if vector and len(vector) == 64 and all(x is not None and math.isfinite(x) for x in vector):
            kept[vec_id] = [math.floor(256 * float(np.float32(x))) for x in vector]
    order = sorted(kept, key=lambda vec_id: hashlib.sha256(f"{seed}:{vec_id}".encode()).hexdigest())
    centres = [kept[vec_id] for vec_id in order[:clusters]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres)) for i, v in kept.items()}

    for _ in range(rounds):
        found = assign()
        for k in range(len(centres)):
            own = [kept[i] for i, (_, number) in found.items() if number == k]
            if own:
                centres[k] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (k, d, hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest()) for i, (d, k) in assign().items()}


def test_clusters_equal_brute_force(spark):
    rng = random.Random(4)
    middles = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in middles[i % 5]]) for i in range(200)]
    rows += [(300 + i, rows[7][1]) for i in range(30)]
    rows += [(400, None), (401, []), (402, [1.0] * 63), (403, [None] + [1.0] * 63), (404, [math.nan] + [1.0] * 63), (405, [math.inf] * 64)]
    table = spark.createDataFrame([(*row, "other") for row in rows], SCHEMA).repartition(5)
    found = centroids.cluster_vectors(table, 12, 3, 2).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found} == plain_clusters(rows, 12, 3, 2)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for row in found:
        assert row.cluster_inertia == sum(r.distance for r in found if r.cluster == row.cluster)


def test_nearest_centroid_breaks_ties_by_number():
    rng = np.random.default_rng(3)
    vectors, centres = rng.integers(-3, 3, (500, 64)), rng.integers(-3, 3, (20, 64))
    centres[15] = centres[3]
    number, distance = centroids.nearest(vectors, centres)
    exact = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (number == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_transform_keeps_distances_and_goes_from_coarse_to_fine():
    walsh = centroids.walsh_matrix(64)
    assert (walsh @ walsh.T == 64 * np.eye(64)).all()
    assert ((np.diff(walsh, axis=1) != 0).sum(axis=1) == np.arange(64)).all()


def test_few_or_no_vectors(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(i, [float(i)] * 64, None) for i in range(3)]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.distance for r in found} == {0} and len({r.cluster for r in found}) == 3
