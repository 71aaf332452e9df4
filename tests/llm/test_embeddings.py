"""Operators on embeddings against brute-force versions.

All vectors here are made up for the tests.
"""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditflow.llm import clustering, neighbours, whitening
from auditflow.llm.vectors import fixed_point

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id bigint, embedding array<float>, id string, vector string, cluster int"
ODD = [None, [], [0.0] * 8, [None] + [1.0] * 7, [NAN] + [1.0] * 7, [INF] + [1.0] * 7]


def table(spark, vectors, first_id=0):
    """Vectors with further columns whose names clash with the operators' own."""
    return spark.createDataFrame(
        [(first_id + i, None if v is None else [None if c is None else float(c) for c in v],
          "x", None, 7) for i, v in enumerate(vectors)], SCHEMA)


def made_up(count, width=8, seed=1):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(5, width))
    vectors = centres[random.integers(0, 5, count)] + 0.4 * random.normal(size=(count, width))
    vectors[count // 2] = vectors[count // 3]  # a repeated vector
    return vectors.astype(np.float32)


def brute_force(ids, vectors, query, k):
    vectors = vectors.astype(float)
    target = vectors[ids.index(query)]
    scores = vectors @ target / np.linalg.norm(vectors, axis=1) / np.linalg.norm(target)
    rows = sorted((-round(s, 12), i) for s, i in zip(scores, ids) if i != query)
    return [i for _, i in rows[:k]]


def test_neighbours_equal_brute_force_for_nearly_all(spark, monkeypatch):
    vectors = made_up(6000, 16)
    monkeypatch.setattr(neighbours, "GROUP_VECTORS", 2500)
    monkeypatch.setattr(neighbours, "GROUP_QUERIES", 50)
    rows = table(spark, [*vectors, *ODD])
    got = {}
    for r in neighbours.nearest_neighbours(rows, rows.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 6000, 50))
    hits = 0
    for query, found in got.items():
        assert sorted(found) == [1, 2, 3, 4, 5]
        ids = [found[rank][0] for rank in range(1, 6)]
        hits += len(set(ids) & set(brute_force(list(range(6000)), vectors, query, 5)))
        a, b = vectors[query].astype(float), vectors[ids[0]].astype(float)
        assert found[1][1] == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-14)
    assert hits / (5 * len(got)) > 0.95


def test_neighbours_of_few_repeated_and_tied_vectors(spark):
    vectors = [[1, 0], [2, 0], [0, 1], [0, -1], [-1, 0], [1, 0, 0], [3, 0, 0], [1e-30, 0]]
    rows = table(spark, vectors)
    rows = rows.union(rows.where("vec_id in (0, 2)"))  # repeated rows
    got = neighbours.nearest_neighbours(rows, rows.where("vec_id in (0, 5)"), k=9).collect()
    assert [(r.rank, r.vec_id) for r in sorted(got, key=lambda r: r.rank) if r.query_id == 0] == [
        (1, 1), (2, 7), (3, 2), (4, 2), (5, 3), (6, 4)]
    assert [(r.rank, r.vec_id, r.score) for r in got if r.query_id == 5] == [(1, 6, 1.0)]
    empty = rows.limit(0)
    assert neighbours.nearest_neighbours(empty, empty).collect() == []
    assert neighbours.nearest_neighbours(rows, empty).collect() == []


def test_whitening_equals_an_eigendecomposition(spark):
    vectors = made_up(500)
    vectors[:, 7] = vectors[:, 6] + 0.05 * vectors[:, 0]  # nearly dependent
    steps = table(spark, [*vectors, *ODD]).withColumn("embedding", fixed_point(F.col("embedding"), 64, 1_000_000))
    got = whitening.whiten(steps.where("vec_id <> 502"), components=6).collect()  # without the zero vector
    x = (np.floor(64 * vectors.astype(float)) + 1_000_000).astype(np.int64)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 500 * 6
    out = np.zeros((500, 6))
    for r in got:
        out[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 500 and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.deviation == sum((500 * int(v) - int(s)) ** 2 for v, s in zip(x[r.vec_id], x.sum(axis=0)))
    want = (x - x.mean(axis=0)) @ axes[:, :6] / np.sqrt(values[:6])
    assert np.allclose(out * np.sign((out * want).sum(axis=0)), want, atol=1e-7)


def test_whitening_of_constant_dimensions_and_of_too_few_vectors(spark):
    rows = [(i, [5, i, 2 * i, i * i]) for i in range(20)] + [(30, None), (31, [1, 2]), (32, [])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<bigint>")
    got = whitening.whiten(vectors).collect()
    assert {r.component for r in got} == {1, 2} and len(got) == 40
    assert max(r.identity_error for r in got) < 1e-6
    for few in (vectors.limit(0), vectors.where("vec_id = 3"), vectors.where("vec_id = 30")):
        assert whitening.whiten(few).collect() == []


def test_deviations_beyond_64_bits_are_exact():
    fitted = whitening.Whitening(10 ** 10, [3, -4], np.eye(2), np.ones(2), 1.0)
    for x in (7, 10 ** 9):
        assert fitted.deviations(np.array([[x, 1]])) == [(10 ** 10 * x - 3) ** 2 + (10 ** 10 + 4) ** 2]


def plain_clusters(points, ids, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centroids = [points[i] for i in order[:clusters]]
    for step in range(rounds + 1):
        distances = [[sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids] for p in points]
        nearest = [own.index(min(own)) for own in distances]
        if step < rounds:
            for number in set(nearest):
                own = [p for p, c in zip(points, nearest) if c == number]
                centroids[number] = [sum(column) // len(own) for column in zip(*own)]
    return nearest, [min(own) for own in distances], centroids


@pytest.mark.parametrize("scale", [4, 64, 10 ** 7])
def test_clusters_equal_plain_rounds(spark, scale):
    vectors = made_up(700)
    rows = table(spark, [*vectors, *ODD]).where("vec_id <> 702")
    steps = rows.withColumn("embedding", fixed_point(F.col("embedding"), scale))
    got = clustering.cluster_vectors(steps, clusters=6, rounds=4, dimension=8).collect()
    points = np.floor(vectors.astype(float) * scale).astype(np.int64).tolist()
    nearest, distances, centroids = plain_clusters(points, list(range(700)), 6, 4)
    assert len(got) == 700
    for r in got:
        own = [d for d, c in zip(distances, nearest) if c == r.cluster]
        assert (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) == (
            nearest[r.vec_id], distances[r.vec_id], sum(own), sum(distances), centroids[r.cluster])


def test_clusters_of_few_equal_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1, 1]), (2, [1, 1]), (3, [5, 5]), (4, [1]), (5, None), (None, [1, 1]),
                                  (6, [None, 1])], "vec_id bigint, embedding array<bigint>")
    got = clustering.cluster_vectors(rows, dimension=2).collect()
    assert {r.vec_id: r.distance for r in got} == {1: 0, 2: 0, 3: 0}
    assert len({r.cluster for r in got if r.vec_id < 3}) == 1
    assert clustering.cluster_vectors(rows.limit(0), dimension=2).collect() == []
