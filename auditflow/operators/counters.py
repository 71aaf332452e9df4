"""The service's counters: total, per route, per day, per hour.

The service keeps three counters: ``requests`` (every handled request),
``errors`` (declared but never increased, so always 0) and ``failed_logins``
(every ``POST /login`` that carries a client address).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.functions.routes import HANDLED_ROUTES
from auditflow.functions.time import day_of
from auditflow.operators.requests import flagged_handled

def zero():
    """A BIGINT zero."""
    return F.lit(0).cast("long")


def counter_columns() -> list:
    """Aggregate expressions over flagged handled requests."""
    return [F.count(F.lit(1)).alias("requests"),
            zero().alias("errors"),
            F.coalesce(F.sum("failed"), zero()).cast("long").alias("failed_logins")]


def service_counters(requests: DataFrame) -> DataFrame:
    """One row (requests, errors, failed_logins) over all requests.

    A global aggregate always returns one row, so empty input gives
    (0, 0, 0).  The plan is one de-duplication shuffle keyed by request_id
    and one tiny shuffle of one partial row per partition.
    """
    return flagged_handled(requests).agg(*counter_columns())


def route_counters(spark: SparkSession, requests: DataFrame) -> DataFrame:
    """Requests and failed logins per route, always all three routes."""
    counted = (flagged_handled(requests, "method", "path")
               .groupBy("method", "path")
               .agg(F.count(F.lit(1)).alias("requests"),
                    F.coalesce(F.sum("failed"), zero()).cast("long").alias("failed_logins")))
    routes = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("method"), F.lit(p).alias("path")) for m, p in HANDLED_ROUTES])))
    # Both sides hold at most three rows.
    return (F.broadcast(routes).join(counted, on=["method", "path"], how="left")
            .select("method", "path",
                    F.coalesce("requests", zero()).alias("requests"),
                    F.coalesce("failed_logins", zero()).alias("failed_logins")))


def daily_counters(requests: DataFrame) -> DataFrame:
    """Counters per calendar day of the request time (UTC, as stored)."""
    return (flagged_handled(requests, "ts")
            .groupBy(day_of("ts").alias("day"))
            .agg(*counter_columns()))


def hourly_counters(handled: DataFrame) -> DataFrame:
    """Counters per tumbling one-hour window of request time.

    Takes flagged handled requests (``ts`` and ``failed``), already one per
    request, so it serves batch and streaming inputs alike.
    """
    return (handled.groupBy(F.window("ts", "1 hour").alias("w"))
            .agg(*counter_columns())
            .select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"),
                    "requests", "errors", "failed_logins"))
