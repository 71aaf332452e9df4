"""Whitening components of embeddings by shifted Cholesky QR.

The centred vectors form a tall matrix whose R factor has the covariance's
eigenvectors as right singular vectors.  R comes from three distributed passes:
each adds up the Gram matrix of the rows, takes its Cholesky factor and
orthogonalises the rows by triangular solves with all factors so far.  The first
factor is shifted, which keeps it defined for nearly dependent dimensions; the
following passes remove what the shift and rounding left.  Unlike an
eigendecomposition of the covariance, this keeps small components accurate.
Only one Gram matrix travels, never the vectors.

Vectors are integers (see ``vectors.fixed_point``), so their sums and the mean
are exact.  Vectors that are null, empty or hold nulls take no part, nor do those
of another length than the most frequent one (of equally frequent ones the
largest).  Components without variance are left out: a table of equal vectors,
or of one, has none and gives an empty result, like an empty table.  Repeated
rows count each for itself.  Only the id and vector columns are read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.llm.vectors import largest_component, matrix
from auditflow.llm.workers import map_batches

PASSES = 3


def _usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    vector = F.col(vector_col)
    return vectors.where(vector.isNotNull() & (F.size(vector) > 0)
                         & F.forall(vector, lambda c: c.isNotNull()))


@dataclass
class Whitening:
    """What turns integer vectors into uncorrelated components of variance one."""

    count: int
    sums: list[int]
    components: np.ndarray  # unit eigenvectors, one a column, by falling variance
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less the mean; whole parts are subtracted exactly, before rounding."""
        whole = [total // self.count for total in self.sums]
        rest = [total % self.count / self.count for total in self.sums]
        return (vectors - np.array(whole, np.int64)).astype(np.float64) - np.array(rest)

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.variances))

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Exact squared distance of ``count * vector`` from the sums, for each vector."""
        largest = largest_component(vectors) * self.count + max(map(abs, self.sums))
        if largest >= 1 << 62:
            return [sum((self.count * int(x) - total) ** 2 for x, total in zip(row, self.sums))
                    for row in vectors]
        apart = self.count * vectors - np.array(self.sums, np.int64)
        if largest_component(apart) ** 2 * vectors.shape[1] < 1 << 63:
            return (apart * apart).sum(axis=1).tolist()
        return [sum(x * x for x in row) for row in apart.tolist()]


def gram(rows: DataFrame, transform: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum of the outer products of all transformed rows.  ``rows`` has one vector column."""
    above = np.triu_indices(width)

    def run(batches):
        total = np.zeros((width, width))
        for batch in batches:
            part = transform(matrix(batch.column(0), np.int64))
            total += part.T @ part
        yield pa.record_batch([pa.array(np.arange(len(above[0]))), pa.array(total[above])],
                              ["cell", "total"])

    out = np.zeros((width, width))
    for row in (map_batches(rows, run, "cell bigint, total double")
                .groupBy("cell").agg(F.sum("total").alias("total")).collect()):
        out[above[0][row.cell], above[1][row.cell]] = row.total
    return out + np.triu(out, 1).T


def _solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The rows times the inverse of an upper triangular factor, by substitution."""
    out = np.empty(rows.shape, order="F")
    for at in range(len(factor)):
        out[:, at] = (rows[:, at] - out[:, :at] @ factor[:at, at]) / factor[at, at]
    return out


def _cholesky(gram_matrix: np.ndarray, shifted: bool) -> np.ndarray:
    """Upper triangular factor; shifted if asked for or if there is none otherwise."""
    if not shifted:
        try:
            return np.linalg.cholesky(gram_matrix).T
        except np.linalg.LinAlgError:
            pass
    width = len(gram_matrix)
    shift = 11 * width * (width + 1) * np.finfo(float).eps * np.trace(gram_matrix)
    return np.linalg.cholesky(gram_matrix + shift * np.eye(width)).T


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding") -> Whitening | None:
    """Whitening of a table's integer vectors; None if they don't vary."""
    rows = _usable(vectors, vector_col).select(F.col(vector_col).alias("vector"))
    sums = (rows.select(F.size("vector").alias("length"), F.posexplode("vector"))
            .groupBy("length", "pos").agg(F.count("*").alias("n"), F.sum("col").alias("total")))
    width = sums.where("pos = 0").orderBy(F.desc("n"), F.desc("length")).select("length").first()
    if width is None:
        return None
    width = width[0]
    sums = sums.where(F.col("length") == width).orderBy("pos").collect()  # one row a dimension
    fitted = Whitening(sums[0].n, [row.total for row in sums], np.eye(width), np.ones(width), 0.0)
    rows = rows.where(F.size("vector") == width)
    factors: list[np.ndarray] = []

    def orthogonalised(part: np.ndarray) -> np.ndarray:
        part = fitted.centred(part)
        for factor in factors:
            part = _solved(part, factor)
        return part

    for step in range(PASSES):
        found = gram(rows, orthogonalised, width)
        if not found.any():
            return None
        factors.append(_cholesky(found, shifted=step == 0))
    product = np.eye(width)
    for factor in factors:
        product = factor @ product
    _, singular, components = np.linalg.svd(product)
    kept = singular > singular[0] * max(fitted.count, width) * np.finfo(float).eps
    variances = singular ** 2 / fitted.count
    return Whitening(fitted.count, fitted.sums, components[kept].T, variances[kept],
                     float(variances.sum()))


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The first whitened components of every usable vector, one row each.

    Returns (vec_id, component from 1, n vectors fitted, deviation, whitened,
    explained, identity_error).  ``deviation`` is the exact squared distance of
    n times the vector from the sum of all; ``explained`` the component's share
    of the variance; ``identity_error`` the largest difference between the
    covariance of all whitened vectors, measured in a pass of its own, and the
    identity.
    """
    names = "vec_id bigint, deviation decimal(38,0), whitened array<double>"
    rows = _usable(vectors, vector_col).select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"))
    fitted = fit_whitening(vectors, vector_col)
    if fitted is None:
        fitted = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 1.0)
    fitted.components = fitted.components[:, :components]
    fitted.variances = fitted.variances[:components]
    width = len(fitted.variances)
    rows = rows.where(F.size("vector") == len(fitted.sums))
    error = 0.0
    if width:
        covariance = gram(rows.select("vector"), fitted.whitened, width) / fitted.count
        error = float(np.abs(covariance - np.eye(width)).max())

    def run(batches):
        for batch in batches:
            vectors = matrix(batch.column(1), np.int64)
            whitened = fitted.whitened(vectors)
            yield pa.record_batch(
                [batch.column(0), pa.array(fitted.deviations(vectors), pa.decimal128(38, 0)),
                 pa.FixedSizeListArray.from_arrays(pa.array(whitened.ravel()), width).cast(
                     pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"])

    explained = F.array(*[F.lit(float(share)) for share in fitted.variances / fitted.total_variance])
    return map_batches(rows, run, names).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("bigint").alias("n"),
        "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"))
