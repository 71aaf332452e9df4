"""Lookups in dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_known(df: DataFrame, keys: DataFrame, key: str, out: str) -> DataFrame:
    """Add boolean ``out``: does ``df.key`` equal some value in ``keys``?

    The planner picks the join by the size of the distinct keys in bytes.
    Null keys are never known.
    """
    known = keys.where(F.col(key).isNotNull()).select(key).distinct() \
        .withColumn(out, F.lit(True))
    return (df.join(known, on=key, how="left")
              .withColumn(out, F.coalesce(F.col(out), F.lit(False))))
