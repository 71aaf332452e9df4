"""Centroid clustering that rescans only vectors whose assignment may change.

A vector keeps its centroid as long as the gap between its distance to the
second-nearest centroid and that to its own stays positive.  When centroids
move, the gap shrinks by no more than the drift of the own centroid plus the
largest drift of the others.  Every cluster therefore keeps a heap of its
vectors' gaps, offset by the drift the cluster had accumulated when they were
measured: only the vectors at the top whose gap has expired are popped,
compared with all centroids again and pushed onto the heap of the nearest.

The heaps cover one batch of vectors each and live in the rows of a stored
table (cluster and offset gap), which every round replaces.  New centroids come
from the old sums and the vectors that changed their cluster.

Vectors are integers (see ``vectors.fixed_point``), so distances, sums and
centroids are exact.  Vectors that are null, hold nulls or have another length
than ``dimension``, and rows without an id, take no part; repeated rows count
each for itself; ties go to the centroid of the smaller number.  With fewer
vectors than ``clusters`` there are fewer centroids, and an empty table gives an
empty result.  Distances beyond 64 bits stop the job with an error.  Only the id
and vector columns are read.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.llm.staging import StagedTable
from auditflow.llm.vectors import largest_component, matrix
from auditflow.llm.workers import map_batches

# Gaps and drifts are rounded to the safe side by this share.
_SLACK = 1e-12
_STATE = "vec_id bigint, point array<bigint>, cluster int, previous int, gap double, distance bigint"


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer points and centroids, as a matrix."""
    largest = largest_component(points, centroids)
    bound = 4 * points.shape[1] * largest ** 2
    if bound < 1 << 53:  # every number on the way is an exact double
        a, b = points.astype(np.float64), centroids.astype(np.float64)
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    if bound >= 1 << 63:
        raise OverflowError(f"components up to {largest} give distances beyond 64 bits")
    return np.stack([((points - own) ** 2).sum(axis=1) for own in centroids], axis=1)


def first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The points with the smallest SHA-256 of ``seed:vec_id``, in that order."""
    chosen = (points.withColumn("draw", F.sha2(F.concat(F.lit(f"{seed}:"), "vec_id"), 256))
              .orderBy("draw", "point").limit(clusters).select("point"))
    return np.array([row.point for row in chosen.collect()], np.int64)  # one small row a cluster


def _assigned(rows: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """The state after comparing each vector whose gap has expired with all centroids.

    ``drift`` is what each cluster has accumulated so far.
    """
    def run(batches):
        for batch in batches:
            points = matrix(batch.column("point"), np.int64)
            before = batch.column("cluster").to_numpy(zero_copy_only=False)
            cluster = before.copy()
            gaps = batch.column("gap").to_numpy(zero_copy_only=False).copy()
            heaps: list[list[tuple[float, int]]] = []
            for number in range(len(centroids)):
                own = np.flatnonzero(before == number)
                heaps.append(list(zip(gaps[own].tolist(), own.tolist())))
                heapify(heaps[-1])
            expired = np.flatnonzero(before < 0).tolist()  # not assigned yet
            for heap, limit in zip(heaps, drift.tolist()):
                while heap and heap[0][0] <= limit:
                    expired.append(heappop(heap)[1])
            if expired:
                distances = squared_distances(points[expired], centroids)
                nearest = distances.argmin(axis=1)
                cluster[expired] = nearest
                upper = np.sqrt(distances[np.arange(len(expired)), nearest])
                distances[np.arange(len(expired)), nearest] = np.iinfo(np.int64).max
                lower = np.sqrt(distances.min(axis=1))
                fresh = lower * (1 - _SLACK) - upper * (1 + _SLACK) + drift[nearest]
                for row, number, gap in zip(expired, nearest.tolist(), fresh.tolist()):
                    heappush(heaps[number], (gap, row))
            for heap in heaps:
                for gap, row in heap:
                    gaps[row] = gap
            distance = ((points - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.record_batch(
                [batch.column("vec_id"), batch.column("point"), pa.array(cluster, pa.int32()),
                 pa.array(before, pa.int32()), pa.array(gaps), pa.array(distance)],
                ["vec_id", "point", "cluster", "previous", "gap", "distance"])

    return map_batches(rows, run, _STATE)


def _changes(rows: DataFrame) -> DataFrame:
    """What the vectors that changed their cluster add to its sums, by position.

    Position -1 holds the number of vectors.
    """
    def run(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            points = matrix(batch.column(0), np.int64)
            points = np.column_stack([np.ones(len(points), np.int64), points])
            for column, sign in ((1, 1), (2, -1)):
                cluster = batch.column(column).to_numpy(zero_copy_only=False)
                for number in np.unique(cluster[cluster >= 0]).tolist():
                    sums[number] = sums.get(number, 0) + sign * points[cluster == number].sum(axis=0)
        for number, total in sums.items():
            yield pa.record_batch(
                [pa.array([number] * len(total), pa.int32()),
                 pa.array(range(-1, len(total) - 1), pa.int32()), pa.array(total)],
                ["cluster", "position", "total"])

    moved = rows.where("cluster <> previous").select("point", "cluster", "previous")
    return (map_batches(moved, run, "cluster int, position int, total bigint")
            .groupBy("cluster", "position").agg(F.sum("total").alias("total")))


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimension: int = 64,
                    seed: int = 1, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Nearest centroid of every integer vector after ``rounds`` updates of the centroids.

    Returns rows (vec_id, cluster, distance, cluster_inertia, inertia,
    centroid), where distances are squared, an inertia is their sum over the
    cluster or over all vectors, and the centroid is an array of integers.
    """
    points = vectors.select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("point"),
        F.lit(-1).alias("cluster"), F.lit(-1).alias("previous"), F.lit(0.0).alias("gap")
    ).where(F.col("vec_id").isNotNull() & (F.size("point") == dimension)
            & F.forall("point", lambda c: c.isNotNull()))
    centroids = first_centroids(points, clusters, seed)
    drift = np.zeros(len(centroids))
    sums = [[0] * (dimension + 1) for _ in centroids]
    table = StagedTable(_assigned(points, centroids, drift), "clusters")
    for _ in range(rounds if len(centroids) else 0):
        for row in _changes(table.rows).collect():  # one number a cluster and position
            sums[row.cluster][row.position + 1] += row.total
        updated = np.array([[total // count for total in totals] if count else old
                            for (count, *totals), old in zip(sums, centroids.tolist())], np.int64)
        moved = np.sqrt(((updated - centroids).astype(np.float64) ** 2).sum(axis=1))
        others = np.array([np.delete(moved, i).max(initial=0) for i in range(len(moved))])
        drift = drift + (moved + others) * (1 + _SLACK)
        centroids = updated
        following = StagedTable(_assigned(table.rows, centroids, drift), "clusters")
        table.delete()
        table = following
    inertia = {row.cluster: row.total for row in table.rows.groupBy("cluster").agg(
        F.sum("distance").alias("total")).collect()}
    every = sum(inertia.values())
    totals = vectors.sparkSession.createDataFrame(
        [(number, total, every, centroids[number].tolist()) for number, total in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return table.rows.select("vec_id", "cluster", "distance").join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
