"""Ordered scans per key that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(pos)`` sends every row of a key to
one task, so a client or host that holds a third of all rows would make one
task do a third of the work.  The scans here split each key's rows into
buckets of consecutive positions.  Each bucket is scanned as its own window
partition; what a bucket needs from the buckets before it arrives through a
per-bucket summary, one row per (key, bucket), which is small next to the
data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max_with_carry(df: DataFrame, keys: list[str], bucket: str,
                           order: list[str], value: Column, out: str,
                           include_current: bool) -> DataFrame:
    """Add ``out`` = max of ``value`` over the key's earlier rows.

    Rows are ordered by ``bucket`` and then ``order`` within each key; all
    rows of a bucket share one ``bucket`` value and buckets are compared as
    numbers.  ``value`` may be null on rows that do not count (the max
    ignores nulls), and may be a struct, compared field by field.  With
    ``include_current`` the row itself takes part.
    """
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if include_current else -1)
    scanned = (df.withColumn("_scan_value", value)
                 .withColumn("_scan_local", F.max("_scan_value").over(in_bucket)))
    summary = (scanned.groupBy(*keys, bucket)
               .agg(F.max("_scan_value").alias("_scan_bucket_max")))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = (summary
             .withColumn("_scan_carry", F.max("_scan_bucket_max").over(earlier))
             .drop("_scan_bucket_max"))
    joined = scanned.join(carry, on=[*keys, bucket], how="left")
    return (joined
            .withColumn(out, F.coalesce("_scan_local", "_scan_carry"))
            .drop("_scan_value", "_scan_local", "_scan_carry"))
