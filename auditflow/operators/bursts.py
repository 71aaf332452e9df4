"""Bursts of failed logins from one client host (password guessing).

A burst is a maximal run of a client's failures, in time order, where each
failure is at most ``gap`` after the one before it; failures at the same
time fall in the same burst.  Equivalently, a distinct failure time ``t``
opens a burst when the client has no failure in ``[t - gap, t)``, and every
failure belongs to the latest opening at or before it.

Both steps are ordered scans per client.  To keep a client that sends a
third of all rows from landing in one task, its timeline is cut into
buckets at least ``gap`` wide: the failure before ``t`` within ``gap`` is
then either earlier in the same bucket or the last failure of the previous
bucket, and the latest opening comes from the bucket scan with a carry from
earlier buckets (see ``scan.running_max_with_carry``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.time import seconds_between
from auditflow.functions.routes import is_failed_login, is_valid
from auditflow.operators.scan import running_max_with_carry

DEFAULT_GAP_SECONDS = 300
DEFAULT_MIN_ATTEMPTS = 20
# Buckets are at least an hour wide, so per-bucket summaries stay small.
MIN_BUCKET_SECONDS = 3600


def _bucket_of(ts: str, width_seconds: int):
    epoch = seconds_between("TIMESTAMP_NTZ'1970-01-01 00:00:00'", ts)
    return F.floor(epoch / F.lit(width_seconds)).cast("long")


def failure_runs(failures: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """All runs of each client's failures, whatever their size.

    ``failures`` holds ``request_id``, ``client_ip`` and ``ts``; repeated
    copies of a request are allowed and count once.  Returns client_ip,
    burst_start, burst_end and attempts.

    The rows are shuffled by (client, time bucket).  De-duplication, the
    per-time counts and the ordered scans all group by keys that include both,
    so they reuse that partitioning.  Each of the two per-bucket summaries scans
    and shuffles the failures again.
    """
    width = max(int(gap_seconds), MIN_BUCKET_SECONDS)
    keyed = (failures.select("request_id", "client_ip", "ts",
                             _bucket_of("ts", width).alias("_b"))
             .repartition("client_ip", "_b"))
    points = (keyed.distinct().groupBy("client_ip", "_b", "ts")
              .agg(F.count(F.lit(1)).alias("n")))
    last_in_bucket = (points.groupBy("client_ip", "_b")
                      .agg(F.max("ts").alias("_prev_bucket_last"))
                      .withColumn("_b", F.col("_b") + 1))
    in_bucket = Window.partitionBy("client_ip", "_b").orderBy("ts")
    previous = F.coalesce(F.lag("ts").over(in_bucket), F.col("_prev_bucket_last"))
    opens = (points.join(last_in_bucket, on=["client_ip", "_b"], how="left")
             .withColumn("_prev", previous)
             .withColumn("_opens", F.col("_prev").isNull()
                         | (seconds_between("_prev", "ts") > F.lit(gap_seconds))))
    started = running_max_with_carry(
        opens, ["client_ip"], "_b", ["ts"],
        F.when(F.col("_opens"), F.col("ts")), "burst_start", include_current=True)
    return (started.groupBy("client_ip", "burst_start")
            .agg(F.max("ts").alias("burst_end"),
                 F.sum("n").cast("long").alias("attempts")))


def failure_rows(requests: DataFrame) -> DataFrame:
    """request_id, client_ip and ts of failed logins, copies included."""
    return requests.where(is_valid() & is_failed_login()).select("request_id", "client_ip", "ts")


def login_bursts(requests: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
                 min_attempts: int = DEFAULT_MIN_ATTEMPTS) -> DataFrame:
    """Bursts with at least ``min_attempts`` failures."""
    runs = failure_runs(failure_rows(requests), gap_seconds)
    return runs.where(F.col("attempts") >= min_attempts).select(
        "client_ip", "burst_start", "burst_end", "attempts")
