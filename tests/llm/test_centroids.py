"""Centroid clustering against a plain re-computation."""

import hashlib
import math
import random

import numpy as np
import pytest

from galena.llm import centroids

ROW = "vec_id long, embedding array<float>, cluster string, shard int, vector int"


def plain(rows, components, clusters, updates):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((r for r in kept if r[0] is not None), key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centres, points = np.array([v for _, v in first[:clusters]]), np.array([v for _, v in kept])
    for step in range(updates + 1):
        squares = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        for c in range(len(centres)) if step < updates else ():
            if (nearest == c).any():
                centres[c] = points[nearest == c].sum(axis=0) // (nearest == c).sum()
    distance = squares.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centres]
    return sorted(((i or -1, int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()), digests[c])
                   for (i, _), c, d in zip(kept, nearest, distance)))


@pytest.mark.parametrize("shards", [1, 3])
def test_clusters_equal_the_plain_algorithm(spark, monkeypatch, shards):
    monkeypatch.setattr(centroids, "GROUP_VALUES", 70)
    draw = random.Random(5)
    rows = [(i, [float(np.float32(draw.gauss(i % 4, 0.7))) for _ in range(7)]) for i in range(150)]
    rows += [(200 + i, [0.5] * 7) for i in range(60)]                       # one vector many times
    rows += [(3, rows[3][1]), (3, rows[9][1]), (None, rows[5][1])]          # repeated and missing keys
    whole = list(rows)
    rows += [(300, None), (301, []), (302, [1.0] * 6), (303, [1.0] * 6 + [None]), (304, [math.nan] * 7), (305, [math.inf] * 7)]
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], ROW).repartition(5)
    got = centroids.cluster(table, components=7, clusters=5, updates=3, shards=shards).collect()
    assert sorted((r[0] or -1, *r[1:]) for r in got) == plain(whole, 7, 5, 3)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0]), (2, [5.0, 5.0])], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.distance) for r in centroids.cluster(two, components=2).collect()} == {(1, 0), (2, 0)}
    none = centroids.cluster(two.limit(0), components=2)
    assert none.count() == 0 and none.columns == centroids.cluster(two, components=2).columns


def test_components_too_large_for_exact_distances_are_refused(spark):
    table = spark.createDataFrame([(1, [1e30])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="must be below"):
        centroids.cluster(table, components=1).collect()
