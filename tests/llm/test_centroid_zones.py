import hashlib
import random

import numpy as np

from boundshift.llm import centroid_zones


def plain_clusters(rows, clusters, rounds, scale, seed):
    """The same clusters with plain Python numbers."""
    place = [(i, [int(np.floor(x * scale)) for x in v]) for i, v in rows]
    first = sorted(place, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in first]

    def assign():
        apart = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in place]
        return [(d.index(min(d)), min(d)) for d in apart]

    for _ in range(rounds):
        of = assign()
        for c in range(len(centroids)):
            own = [v for (_, v), (k, _) in zip(place, of) if k == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    return centroids, sorted((i, c, d) for (i, _), (c, d) in zip(place, assign()))


def test_same_clusters_as_plain_python(spark):
    dice = random.Random(2)
    middles = [[dice.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [dice.gauss(m, 0.2) for m in dice.choice(middles)]) for i in range(1500)]
    rows += [(i, rows[0][1]) for i in range(1500, 2200)]  # a third of all vectors are equal
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumnRenamed("embedding", "place")
    got = centroid_zones.clustered(vectors, "vec_id", "place", 6, clusters=7, rounds=4, scale=100, seed="3")
    centroids, members = plain_clusters(rows, 7, 4, 100, "3")
    assert got.centroids == centroids
    assert sorted(map(tuple, got.members.collect())) == members
    assert got.inertia == [sum(d for _, c, d in members if c == k) for k in range(7)]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    bits = 3
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * 3), axis=-1).reshape(-1, 3)
    keys = centroid_zones.hilbert_keys(grid, bits)
    walk = grid[sorted(range(len(grid)), key=keys.__getitem__)]
    assert len(set(keys)) == len(grid)
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_box_keeps_every_nearest_centroid():
    numbers = np.random.default_rng(1)
    for _ in range(200):
        rows, centroids = numbers.integers(-9, 9, (20, 3)), numbers.integers(-30, 30, (6, 3))
        nearest = ((rows[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert set(nearest) <= set(centroid_zones.candidates(rows.min(axis=0), rows.max(axis=0), centroids))


def test_odd_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 1.0]), (2, None), (3, []), (4, [1.0]), (5, [nan, 0.0]), (6, [inf, 0.0]), (7, [None, 0.0]), (1, [0.0, 1.0]), (None, [0.5, 0.5])]
    vectors = spark.createDataFrame(rows, "id long, cluster array<float>")
    got = centroid_zones.clustered(vectors, "id", "cluster", 2)
    assert sorted((r["id"] or 0) for r in got.members.collect()) == [0, 1, 1] and got.inertia == [0, 0, 0]
    empty = centroid_zones.clustered(vectors.limit(0), "id", "cluster", 2)
    assert empty.centroids == [] and empty.members.collect() == []
