"""Ward merges against a sequential Lance-Williams run, cuts, k-means, PCA."""

import math
import random

import numpy as np

from tessera.operators import clustering as cl


def sequential_ward(points):
    """Lance-Williams Ward update on unsquared distances, one merge at a time."""
    names = sorted(points)
    active = {n: ([n], 1) for n in names}
    d = {(a, b): math.dist(points[a], points[b]) for a in names for b in names if a < b}
    heights = []
    while len(active) > 1:
        (i, j), h = min(((k, v) for k, v in d.items()), key=lambda kv: kv[1])
        heights.append(h)
        ni, nj = active[i][1], active[j][1]
        new = min(i, j)
        for k in list(active):
            if k in (i, j):
                continue
            nk = active[k][1]
            dik = d[tuple(sorted((i, k)))]
            djk = d[tuple(sorted((j, k)))]
            d[tuple(sorted((new, k)))] = ((ni + nk) * dik + (nj + nk) * djk - nk * h) / (ni + nj + nk)
        gone = max(i, j)
        active[new] = (active[i][0] + active[j][0], ni + nj)
        del active[gone]
        d = {k: v for k, v in d.items() if gone not in k}
    return heights


def frames(spark, points):
    names = sorted(points)
    terms = spark.createDataFrame([(n,) for n in names], "term string")
    dist = spark.createDataFrame(
        [(a, b, float(math.dist(points[a], points[b]))) for a in names for b in names if a < b], "a string, b string, dist double")
    return terms, dist


def test_ward_matches_sequential(spark):
    random.seed(3)
    points = {f"t{i:02d}": (random.random() * 10, random.random() * 10) for i in range(14)}
    terms, dist = frames(spark, points)
    got = [r.height for r in cl.ward_linkage(spark, dist, terms).orderBy("step").collect()]
    expected = sequential_ward(points)
    assert len(got) == 13
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got, expected))
    assert got == sorted(got)


def test_cut_of_four_points(spark):
    points = {"a": (1,), "b": (2,), "c": (6,), "d": (13,)}
    terms, dist = frames(spark, points)
    merges = cl.ward_linkage(spark, dist, terms)
    assert [round(r.height, 9) for r in merges.orderBy("step").collect()] == [1.0, round(17 / 3, 9), round(40 / 3, 9)]
    assert sorted(map(tuple, cl.cut_tree(merges, terms, 2).collect())) == [("a", 1), ("b", 1), ("c", 1), ("d", 2)]


def test_kmeans_is_a_local_optimum_and_pca_orders_variance(spark):
    random.seed(5)
    points = {f"t{i:02d}": (random.gauss(0 if i < 6 else 8, 1), random.gauss(0, 1)) for i in range(12)}
    terms, dist = frames(spark, points)
    index = cl.term_index(spark, terms)
    feats = cl.distance_rows(dist, index, 12)
    labels = {r.term: r.cluster for r in cl.kmeans_terms(feats).collect()}
    x = {r.term: np.array(r.features.toArray()) for r in feats.collect()}
    assert set(labels.values()) == {0, 1}
    means = {c: np.mean([x[t] for t in x if labels[t] == c], axis=0) for c in (0, 1)}
    for t, c in labels.items():
        assert np.sum((x[t] - means[c]) ** 2) <= np.sum((x[t] - means[1 - c]) ** 2) + 1e-9
    pcs = cl.principal_projection(feats).collect()
    assert np.var([r.pc1 for r in pcs]) >= np.var([r.pc2 for r in pcs])


def test_ward_rejects_missing_distances(spark):
    import pytest

    terms = spark.createDataFrame([("a",), ("b",), ("c",)], "term string")
    dist = spark.createDataFrame([("a", "b", 1.0)], "a string, b string, dist double")
    with pytest.raises(ValueError):
        cl.ward_linkage(spark, dist, terms)
