"""Failed logins per client host: totals, rankings, heavy hitters, estimates.

Clients are exact ``client_ip`` strings: no trimming, case folding or
address normalisation, because the service logs the host exactly as it saw
it.  One host can send a large share of all rows, so every grouping by
client is an aggregate with a map-side partial step: a hot client becomes
one partial row per input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.routes import is_failed_login, is_handled, is_valid
from auditflow.functions.time import day_of
from auditflow.operators.requests import failed_logins, one_per_request


def failed_logins_by_client(requests: DataFrame) -> DataFrame:
    """client_ip, failures, first_ts and last_ts of each failing client."""
    return (failed_logins(requests)
            .groupBy("client_ip")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def failed_logins_by_node(requests: DataFrame) -> DataFrame:
    """Failures and distinct failing clients per process host and UTC day.

    Shows which processes were targeted.  Nodes are exact strings; rows
    with a null node never occur in the request log.
    """
    picked = requests.where(is_valid() & is_failed_login())
    once = one_per_request(picked.select("request_id", "ts", "client_ip", "node"))
    return (once.groupBy(day_of("ts").alias("day"), "node")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.countDistinct("client_ip").alias("clients")))


def failures_per_client(requests: DataFrame) -> DataFrame:
    return failed_logins(requests).groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("failures"))


def top_failing_clients(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with the most failures, ranked 1..k.

    Ties go to the smaller client string in binary (UTF-8 byte) order, which
    is how Spark compares strings.  ``orderBy().limit(k)`` plans as a
    per-partition top-k followed by a merge of at most k rows per
    partition, so nothing is globally sorted; the final window sees k rows.
    """
    top = (failures_per_client(requests)
           .orderBy(F.col("failures").desc(), F.col("client_ip").asc())
           .limit(k))
    ranking = Window.orderBy(F.col("failures").desc(), F.col("client_ip").asc())
    return top.select(F.row_number().over(ranking).cast("int").alias("rank"),
                      "client_ip", "failures")


def heavy_hitter_clients(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Clients that send at least ``share`` of all failed logins.

    The per-client counts come from one scan and one aggregate whose partial
    step runs before the shuffle; the total is a scalar subquery over the
    same counts, which Spark evaluates from the reused exchange.  Counts
    are exact, so the reported set is exactly the clients at or above the
    threshold and each estimate equals the true count.
    """
    counts = failures_per_client(requests)
    total = counts.select(F.sum("failures")).scalar()
    return (counts.where(F.col("failures") >= F.lit(share) * total)
            .select("client_ip", F.col("failures").alias("failures_estimate")))


def approx_distinct_clients_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Handled requests and an estimate of distinct client hosts per day.

    ``approx_count_distinct`` is HyperLogLog++: fixed memory per day however
    many hosts there are, mergeable across partitions.  With rsd=0.01 the
    standard error is 1%, so the estimate stays within 5% with wide margin,
    and small counts are exact in practice (linear counting).
    """
    picked = requests.where(is_valid() & is_handled())
    once = one_per_request(picked.select("request_id", "ts", "client_ip"))
    return (once.groupBy(day_of("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.approx_count_distinct("client_ip", rsd).cast("long")
                  .alias("clients_estimate")))
