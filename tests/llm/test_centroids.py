"""Clusters against a plain version of the same rounds, also over odd vectors."""

import hashlib
import math
import random
import struct

from strata.llm.centroids import BLOCK, cluster_vectors

COLUMNS = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
SCHEMA = "vec_id long, embedding array<float>, cluster int"


def single(x):
    """The nearest number that a float column can hold."""
    return struct.unpack("f", struct.pack("f", x))[0]


def plain(rows, k, rounds, seed, dims, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        of = [[] for _ in centroids]
        for _, v in kept:
            of[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(of, centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = [sum(d for _, c, d in found if c == n) for n in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), digests[c]) for i, c, d in found)


def test_clusters_match_the_plain_version(spark):
    rng = random.Random(5)
    rows = [(i, [single(rng.gauss(i % 3 / 8, 0.1)) for _ in range(4)], 1) for i in range(300)]
    rows += [rows[0], rows[7], (400, None, 1), (401, [], 1), (402, [0.5] * 3, 1), (403, [0.5, None, 0.5, 0.5], 1),
             (404, [0.5, float("nan"), 0.0, 0.0], 1), (405, [float("inf")] * 4, 1), (406, [-1.5, 0.0, 9.25, 0.0], 1), (407, [0.0] * 4, 1)]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), k=7, rounds=3, dims=4)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == plain(rows, 7, 3, 2, 4, 256)


def test_few_vectors_ties_and_none(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [0.0, 1.0], 1), (None, [0.0, 1.0], 1)]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=9, rounds=2, dims=2).collect()
    assert {r.vec_id for r in got} == {1, 2, None} and {r.distance for r in got} == {0}
    same = [(i, [0.25, 0.25], 1) for i in range(BLOCK + 5)]  # all centroids are equal: the first takes every vector
    got = cluster_vectors(spark.createDataFrame(same, SCHEMA).coalesce(1), k=3, rounds=2, dims=2)
    assert [tuple(r) for r in got.groupBy("cluster", "distance").count().collect()] == [(0, 0, BLOCK + 5)]
    none = cluster_vectors(spark.createDataFrame(rows, SCHEMA).limit(0))
    assert none.columns == COLUMNS and none.count() == 0
    huge = cluster_vectors(spark.createDataFrame([(1, [3e38, 0.0], 1)], SCHEMA), dims=2)
    assert huge.count() == 0
