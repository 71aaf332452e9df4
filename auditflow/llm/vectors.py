"""Embedding columns: which vectors are usable, fixed-point form, NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and every component is a finite number."""
    infinity = F.lit(float("inf"))
    return vector.isNotNull() & F.forall(
        vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < infinity))


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """Components as integers: ``floor(scale * c) + offset``, with c as double.

    Null for vectors that aren't finite.  Sums of integers are exact, so results
    don't depend on the order in which partitions are added up.
    """
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * float(scale)) + offset)
    return F.when(is_finite(vector), steps)


def matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """A list column of vectors of one length as a matrix, one row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return values.reshape(len(column), -1 if len(column) else 0)


def largest_component(*vectors: np.ndarray) -> int:
    """The largest absolute value in integer matrices; 0 if they are empty."""
    return max(max(int(own.max(initial=0)), -int(own.min(initial=0))) for own in vectors)
