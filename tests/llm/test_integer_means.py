import hashlib
import math
import random

import numpy as np

from somnolake.llm.integer_means import SortedCentroids, cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, point int, cluster string"


def plain_means(rows, k, rounds=3):
    """Lloyd's algorithm with every distance computed."""
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    start = sorted(points, key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p for _, p in start[:k]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    closest = lambda p: min((square(p, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _i, p in points:
            members.setdefault(closest(p)[1], []).append(p)
        for n, own in members.items():
            centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    found = [(i, *closest(p)[::-1]) for i, p in points]
    total = {n: sum(d for _, c, d in found if c == n) for n in range(k)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, total[c], sum(total.values()), digest[c]) for i, c, d in found)


def test_same_as_computing_every_distance(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 7, 1) / 3 for _ in range(8)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 420)] + [(420 + i, [rng.choice([0.0, 1 / 64])] * 8) for i in range(40)]
    odd = [None, [], [1.0] * 7, [1.0] * 9, [1.0] * 7 + [None], [1.0] * 7 + [math.nan], [1.0] * 7 + [-math.inf], [3e9] + [0.0] * 7]
    vectors = spark.createDataFrame([(i, v, 1, 2, "x") for i, v in rows + [(900 + i, v) for i, v in enumerate(odd)]], SCHEMA)
    for k in (1, 5, 16):
        assert sorted(map(tuple, cluster_vectors(vectors, k=k, size=8).collect())) == plain_means(rows, k)


def test_ties_and_unseen_centroids():
    rng = np.random.default_rng(1)
    for size, k in ((1, 9), (2, 30), (5, 12)):
        centroids, vectors = rng.integers(-4, 5, (k, size)), rng.integers(-9, 10, (500, size))
        distance = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        number, best = SortedCentroids(centroids).nearest(vectors)
        assert (number == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    rows = [(None, [1.0, 2.0]), (None, [1.0, 2.0]), (3, [5.0, 5.0])]
    vectors = spark.createDataFrame([(i, v, 1, 2, "x") for i, v in rows], SCHEMA)
    found = cluster_vectors(vectors, size=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found) == [(0, 1, 0), (0, 1, 0), (3, 0, 0)]
    assert cluster_vectors(vectors.limit(0), size=2).count() == 0
