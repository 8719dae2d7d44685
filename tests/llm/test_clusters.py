"""Vector clusters against k-means in plain whole numbers. All vectors are invented."""

import hashlib
import math
import random

import numpy as np
import pytest

from feedlens.llm.clusters import cluster_vectors, updated_dots

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, dims, k, rounds):
    vectors = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    name = lambda row: (row[0] is None, hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1])
    centroids = [v for _, v in sorted(vectors, key=name)[:k]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in vectors]
    for _ in range(rounds):
        nearest = assigned()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, m) in zip(vectors, nearest) if m == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    nearest = assigned()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, n, d, sum(e for e, m in nearest if m == n), sum(e for e, _ in nearest), digests[n]) for (i, _), (d, n) in zip(vectors, nearest)]


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_clusters_equal_plain_k_means(spark, rounds):
    r = random.Random(5)
    near = lambda c: [c + r.gauss(0, 0.3) for _ in range(4)]
    rows = [(i, near(r.choice([-1, 0, 2]))) for i in range(300)]
    rows += [rows[3]] * 40 + [(3, rows[4][1]), (None, near(1)), (900, None), (901, []), (902, near(0)[:3]), (903, [0.1, None, 0.1, 0.1]),
                              (904, [0.1, float("nan"), 0.1, 0.1]), (905, [float("inf")] * 4), (906, [-0.0] * 4)]
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    table = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(3)
    got = cluster_vectors(table, dims=4, k=5, rounds=rounds)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, plain_clusters(rows, 4, 5, rounds)))


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)
    assert [(r.cluster, r.distance, r.inertia) for r in cluster_vectors(table, dims=2).collect()] == [(0, 0, 0)] * 2
    assert cluster_vectors(table.limit(0), dims=2).count() == 0
    with pytest.raises(Exception, match="must lie within"):
        cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0], "x")], SCHEMA), dims=2)


def test_products_follow_moved_components():
    r = np.random.default_rng(2)
    vectors, old = r.integers(-99, 99, (50, 6)), r.integers(-99, 99, (3, 6))
    new = old + r.integers(-9, 9, (3, 6)) * (r.random((3, 6)) < 0.4)
    assert (updated_dots(vectors, vectors @ old.T, new - old) == vectors @ new.T).all()
