"""Dimension-sharded clustering against a plain version in exact integers."""

from __future__ import annotations

import hashlib
import math
import random

from streamtally.llm.clustering import cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster int, block string, shard int"


def plain(rows, k, rounds, dims, seed=3):
    kept = [(i, [math.floor(1024 * c) for c in x]) for i, x in rows
            if x is not None and len(x) == dims and all(c is not None and abs(c) < 2**17 for c in x)]
    key = lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest() if r[0] is not None else "", r[1])
    centroids = [x for _, x in sorted(kept, key=key)[:k]]
    near = lambda x: min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, x in kept:
            groups[near(x)[1]].append(x)
        centroids = [[sum(c) // len(g) for c in zip(*g, strict=True)] if g else old for g, old in zip(groups, centroids, strict=True)]
    return sorted(((i, *reversed(near(x))) for i, x in kept), key=str), centroids


def made_up_vectors():
    rng = random.Random(1)
    centers = [[rng.uniform(-3, 3) for _ in range(5)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.5) for c in rng.choice(centers)]) for i in range(300)]
    rows += [(i, [0.5] * 5) for i in range(300, 420)]  # a group of equal vectors
    rows += [(7, rows[7][1])] * 3 + [(None, [1.0] * 5), (None, [2.0] * 5)]
    return rows + [(500, None), (501, []), (502, [1.0] * 4), (503, [1.0, None, 1.0, 1.0, 1.0]),
                   (504, [float("nan")] * 5), (505, [float("inf")] * 5), (506, [1e30] * 5)]


def run(spark, rows, k, rounds, **how):
    vectors = spark.createDataFrame([(i, x, 1, "b", 2) for i, x in rows], SCHEMA)
    assigned, centroids = cluster_vectors(vectors, k, rounds, 5, width=2, **how)
    return sorted(map(tuple, assigned.collect()), key=str), [r.centroid for r in centroids.orderBy("cluster").collect()]


def test_clusters_equal_plain_version(spark):
    rows = made_up_vectors()
    assert run(spark, rows, 6, 4) == plain(rows, 6, 4, 5)


def test_few_and_no_vectors(spark):
    assert run(spark, [(1, [1.0] * 5), (2, [9.0] * 5), (3, None)], 8, 2) == plain([(1, [1.0] * 5), (2, [9.0] * 5)], 8, 2, 5)
    assert run(spark, [(3, None)], 8, 2) == ([], [])


def test_no_table_is_left(spark):
    run(spark, made_up_vectors()[:50], 2, 1)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("vector_pieces")]
