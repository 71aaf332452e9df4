"""Streaming detection of failed-login bursts, revised by late rows.

A late failure can lengthen a burst or join two bursts into one, so the
stored result must be revisable.  The job keeps two stored tables:

* ``points``: every failed login seen, once per request_id, partitioned by
  day of its time;
* ``runs``: every run of each client (bursts of any size), as versions: each
  micro-batch stores the runs it changed and marks those that are gone.

For each micro-batch of new failures, only the runs a new failure can
touch are recomputed: a failure at ``t`` can only change runs that reach
within ``gap`` of ``t``.  Those runs' points plus the new ones are
re-sessionized with the same skew-safe operator as the batch job, and the
results replace the touched runs.  Runs further away are provably
unaffected (distinct runs are more than ``gap`` apart), so no stale run is
left behind.  A replayed micro-batch reads the versions before its own and
de-duplicates failures by request_id, so it gives the same tables.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType, LongType, StringType, StructField, StructType, TimestampNTZType)

from auditflow.functions.time import seconds_between
from auditflow.operators.bursts import (
    DEFAULT_GAP_SECONDS, DEFAULT_MIN_ATTEMPTS, MIN_BUCKET_SECONDS,
    failure_runs)
from auditflow.operators.requests import failed_logins
from auditflow.plans.tables import (
    balanced, latest_rows, next_version, partition_filter, write_version)
from auditflow.schema import BURSTS
from auditflow.sources import stream_requests
from auditflow.sources.fs import delete_own, exists
from auditflow.streaming.common import start

POINTS = StructType([
    StructField("request_id", LongType()),
    StructField("client_ip", StringType()),
    StructField("ts", TimestampNTZType()),
    StructField("day", DateType()),
])

RUN_KEYS = ["client_ip", "burst_start"]


def _time_bucket(ts_expr: str, width: int):
    epoch = seconds_between("TIMESTAMP_NTZ'1970-01-01 00:00:00'", ts_expr)
    return F.floor(epoch / F.lit(width)).cast("long")


def _literal(ts: datetime) -> Column:
    """A time without a zone; Python datetimes would be read in the session's zone."""
    return F.expr(f"TIMESTAMP_NTZ'{ts.isoformat(sep=' ')}'")


def _touched_runs(spark: SparkSession, new: DataFrame, low: datetime, high: datetime,
                  points_path: str, runs_path: str, version: int, gap_seconds: int, width: int):
    """Stored runs within ``gap`` of a new failure, and the points to redo.

    Returns (touched runs, region): the region holds the touched runs'
    stored points plus the new failures.
    """
    # Runs a new failure can touch, matched on (client, time bucket) so a
    # busy client's runs and failures are never paired all against all.
    # Literal time bounds let the Parquet scan skip row groups of runs that
    # end too early or start too late to meet any new failure.  A run only
    # ever grows, so its newest version passes whenever an older one does.
    slack = timedelta(seconds=int(gap_seconds))
    runs = latest_rows(spark, runs_path, BURSTS, RUN_KEYS, before=version,
                       where=(F.col("burst_end") >= _literal(low - slack))
                       & (F.col("burst_start") <= _literal(high + slack)))
    reach = runs.withColumn("_tb", F.explode(F.sequence(
        _time_bucket(f"burst_start - INTERVAL {int(gap_seconds)} SECONDS", width),
        _time_bucket(f"burst_end + INTERVAL {int(gap_seconds)} SECONDS", width))))
    probes = new.select("client_ip", "ts", _time_bucket("ts", width).alias("_tb"))
    near = ((F.col("p.ts") >= F.col("r.burst_start") - F.expr(f"INTERVAL {int(gap_seconds)} SECONDS"))
            & (F.col("p.ts") <= F.col("r.burst_end") + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")))
    touched = (reach.alias("r").join(
        probes.alias("p"),
        (F.col("r.client_ip") == F.col("p.client_ip")) & (F.col("r._tb") == F.col("p._tb")) & near)
        .select("r.client_ip", "r.burst_start", "r.burst_end")
        .distinct().persist())

    # Points of the touched runs, read only from the days those runs cover.
    days = (touched.select(F.explode(F.sequence(F.col("burst_start").cast("date"),
                                                F.col("burst_end").cast("date"))).alias("day"))
            .unionByName(new.select("day")).distinct())
    stored = spark.read.schema(POINTS).parquet(points_path).where(partition_filter(days, ["day"]))
    spans = touched.withColumn("_tb", F.explode(F.sequence(
        _time_bucket("burst_start", width), _time_bucket("burst_end", width))))
    in_span = (stored.withColumn("_tb", _time_bucket("ts", width)).alias("s").join(
        spans.alias("t"),
        (F.col("s.client_ip") == F.col("t.client_ip")) & (F.col("s._tb") == F.col("t._tb"))
        & F.col("s.ts").between(F.col("t.burst_start"), F.col("t.burst_end")), "left_semi"))
    region = (in_span.select("request_id", "client_ip", "ts")
              .unionByName(new.select("request_id", "client_ip", "ts")))
    return touched, region


def revise_runs(spark: SparkSession, new_failures: DataFrame, points_path: str,
                runs_path: str, gap_seconds: int = DEFAULT_GAP_SECONDS,
                version: int | None = None) -> None:
    """Fold new failures (request_id, client_ip, ts) into the stored runs.

    ``version`` numbers the change; by default it follows the last one.
    """
    version = next_version(spark, runs_path) if version is None else version
    width = max(int(gap_seconds), MIN_BUCKET_SECONDS)
    new = new_failures.select("request_id", "client_ip", "ts",
                              F.col("ts").cast("date").alias("day")).persist()
    low, high = new.agg(F.min("ts"), F.max("ts")).collect()[0]
    if low is None:
        new.unpersist()
        return
    balanced(new, ["day"]).write.mode("append").partitionBy("day").parquet(points_path)

    touched = None
    region = new.select("request_id", "client_ip", "ts")
    if exists(spark, runs_path):
        touched, region = _touched_runs(spark, new, low, high, points_path, runs_path,
                                        version, gap_seconds, width)
    revised = failure_runs(region, gap_seconds).persist()
    gone = None if touched is None else touched.join(revised, RUN_KEYS, "left_anti")
    write_version(revised, runs_path, version, removed=gone)
    revised.unpersist()
    if touched is not None:
        touched.unpersist()
    new.unpersist()


def stream_login_bursts(spark: SparkSession, source: str, state_path: str,
                        checkpoint: str, gap_seconds: int = DEFAULT_GAP_SECONDS,
                        max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the stored runs current as request files arrive.

    Failed logins are de-duplicated by request_id in the query's state, so
    a copy in a later file, or after a restart, is not counted again.
    Read the result with ``read_login_bursts``.
    """
    requests = stream_requests(spark, source, max_files_per_trigger)
    failures = failed_logins(requests)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch belongs to the stream's own session, where adaptive
        # execution is off.  Staging it and reading it back with the caller's
        # session lets the joins, scans and writes below plan adaptively.
        staged = f"{state_path}/_batch-{batch_id}"
        batch.write.mode("overwrite").parquet(staged)
        new = spark.read.schema(batch.schema).parquet(staged)
        revise_runs(spark, new, f"{state_path}/points", f"{state_path}/runs", gap_seconds,
                    batch_id)
        delete_own(spark, staged)

    writer = failures.writeStream.outputMode("append").foreachBatch(deliver)
    return start(writer, checkpoint, trigger)


def read_login_bursts(spark: SparkSession, state_path: str,
                      min_attempts: int = DEFAULT_MIN_ATTEMPTS) -> DataFrame:
    """Stored bursts with at least ``min_attempts`` failures."""
    runs = latest_rows(spark, f"{state_path}/runs", BURSTS, RUN_KEYS)
    return runs.where(F.col("attempts") >= min_attempts)
