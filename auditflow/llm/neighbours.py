"""Nearest vectors by cosine, found by counting collisions of single projections.

Every vector is projected onto a few dozen random directions, and the
projections on each direction form a sorted array.  A search opens a window
around the query's own projection in every array and counts in how many
windows a vector lies.  Windows grow step by step with the radius they stand
for (virtual rehashing: the arrays stay as they are, only the windows widen).
Vectors counted often enough are compared exactly.  The search ends when the
k-th best vector lies within the present radius, because a vector that near
collides often enough with a known probability: ``MISS`` bounds the share of
neighbours lost at the very edge.  If the largest radius is reached first, all
vectors left are compared, so every query gets its k neighbours.

Vectors and queries are dealt into groups of bounded size, and each pair of
groups is searched by itself; the k best of every query are merged.  Work grows
with queries times vectors, at a rate that falls the nearer the neighbours are:
on vectors without any structure a search must look at most of them.

Vectors that are null or zero, that hold null or non-finite components, and rows
without an id take no part.  Only vectors of the query's length are compared.
Rows with the query's id are never its neighbours; other repeated rows each take
a rank of their own.  Of several queries of one id the smallest vector asks.
Ties go to the smaller id.  An empty table gives an empty result.  Only the id
and vector columns are read.
"""

from __future__ import annotations

from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditflow.llm.vectors import is_finite, matrix
from auditflow.llm.workers import ship_package

PROJECTIONS = 40
WINDOW = 1.0  # half the width of a window, for radius one
MISS = 0.03
RADII = tuple(0.25 * 1.25 ** step for step in range(10))  # unit vectors are at most 2 apart
GROUP_VECTORS = 1 << 16
GROUP_QUERIES = 1 << 14
LEAST_GROUP = 1 << 12  # smaller groups cost more than they gain from running side by side


@lru_cache(maxsize=1)
def collision_threshold() -> int:
    """The most collisions that a vector at the radius reaches in all but ``MISS`` of the cases.

    Its projection differs from the query's by a normal variable whose
    deviation is the radius, independently in every direction.
    """
    inside = 2 * NormalDist().cdf(WINDOW) - 1
    missed, probability = 0.0, (1 - inside) ** PROJECTIONS
    for count in range(PROJECTIONS):
        missed += probability
        if missed > MISS:
            return count
        probability *= (PROJECTIONS - count) / (count + 1) * inside / (1 - inside)
    return PROJECTIONS


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors times a power of two each, so that squares neither overflow nor vanish."""
    exponents = np.frexp(np.abs(vectors).max(axis=1))[1]
    return np.ldexp(vectors, -exponents[:, None])


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row with the query; equal rows get equal numbers wherever they stand."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(axis=1) / lengths


class CollisionIndex:
    """Vectors of one length in sorted arrays of single projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, _scaled(vectors)
        self.unit = self.vectors / np.linalg.norm(self.vectors, axis=1, keepdims=True)
        self.directions = np.random.default_rng(0).standard_normal((vectors.shape[1], PROJECTIONS))
        projected = (self.unit @ self.directions).T.astype(np.float32)
        self.order = np.argsort(projected, axis=1).astype(np.int32)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int):
        """For each query the rows of its k nearest vectors and their cosines."""
        queries = _scaled(queries)
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        centres = unit @ self.directions
        reach = np.array(RADII) * WINDOW
        # Window ends by direction, query and radius.
        lows, highs = (np.stack([np.searchsorted(own, centre[:, None] + sign * reach, side)
                                 for own, centre in zip(self.sorted, centres.T)], axis=1)
                       for sign, side in ((-1, "left"), (1, "right")))
        for at, own_id in enumerate(ids):
            found = self._nearest(unit[at], lows[at].T.tolist(), highs[at].T.tolist(), k,
                                  self.ids == own_id)
            scores = cosines(self.vectors[found], queries[at])
            best = np.lexsort((self.ids[found], -scores))[:k]
            yield found[best], scores[best]

    def _nearest(self, query: np.ndarray, lows: list, highs: list, k: int,
                 excluded: np.ndarray) -> np.ndarray:
        """Rows that hold the k nearest vectors, ties and rounding included."""
        counts = np.zeros(len(self.ids), np.int64)
        compared = excluded.copy()
        rows, scores, kth = np.zeros(0, np.int64), np.zeros(0), -np.inf
        before = None
        for radius, low, high in zip(RADII, lows, highs):
            if before is None:
                parts = [own[a:b] for own, a, b in zip(self.order, low, high)]
            else:  # only what the windows have gained
                parts = [part for own, a, b, c, d in zip(self.order, low, high, *before)
                         for part in (own[a:c], own[d:b])]
            before = low, high
            counts += np.bincount(np.concatenate(parts), minlength=len(counts))
            rows, scores, kth = self._compared(
                query, np.flatnonzero((counts >= collision_threshold()) & ~compared),
                compared, rows, scores, k)
            if 2 - 2 * kth <= radius * radius:
                return rows
        return self._compared(query, np.flatnonzero(~compared), compared, rows, scores, k)[0]

    def _compared(self, query, new, compared, rows, scores, k):
        compared[new] = True
        rows = np.concatenate([rows, new])
        scores = np.concatenate([scores, self.unit[new] @ query])
        if len(rows) < k:
            return rows, scores, -np.inf
        kth = np.partition(scores, -k)[-k]
        near = scores >= kth - 1e-12
        return rows[near], scores[near], kth


def _groups(rows: DataFrame, most: int, parallel: int) -> int:
    count = rows.count()
    return max(-(-count // most), min(parallel, count // LEAST_GROUP), 1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k nearest of ``vectors`` for each query: (query_id, rank, vec_id, score).

    Both tables have the named columns; the score is the cosine.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col)
        return rows.where(F.col(id_col).isNotNull() & is_finite(vector)
                          & F.exists(vector, lambda c: c != 0)).select(
            F.col(id_col).cast("bigint").alias("id"), vector.cast("array<double>").alias("vector"),
            F.size(vector).alias("length"))

    rows = usable(vectors)
    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector")).withColumn(
        "length", F.size("vector"))
    parallel = vectors.sparkSession.sparkContext.defaultParallelism
    vector_groups = _groups(rows, GROUP_VECTORS, parallel)
    query_groups = _groups(asked, GROUP_QUERIES, 1)

    def pairs(own: DataFrame, name: str, groups: int, other: str, others: int) -> DataFrame:
        dealt = own.withColumn(name, F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast(
            "array<bigint>"))).groupBy("length", "v", "q")

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        out: list = [[], [], []]
        if own.num_rows and asked.num_rows:
            index = CollisionIndex(own["id"].to_numpy(), matrix(own["vector"]))
            ids = asked["id"].to_numpy()
            for query, (found, scores) in zip(ids, index.search(ids, matrix(asked["vector"]), k)):
                for column, values in zip(out, (np.full(len(found), query), index.ids[found], scores)):
                    column.append(values)
        return pa.table([pa.array(np.concatenate(values) if values else [], kind) for values, kind in
                         zip(out, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    ship_package(vectors.sparkSession)
    found = pairs(rows, "v", vector_groups, "q", query_groups).cogroup(
        pairs(asked, "q", query_groups, "v", vector_groups)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
