"""How late request rows reach the log store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.routes import is_valid
from auditflow.functions.time import day_of, seconds_between
from auditflow.operators.requests import one_per_request

QUANTILES = (0.5, 0.9, 0.99, 0.999)
# percentile_approx keeps a Greenwald-Khanna summary per partition; with this
# accuracy the rank error is at most N / 10000, well inside 0.001 * N.
ACCURACY = 10_000


def approx_arrival_delay_quantiles(requests: DataFrame,
                                   quantiles: tuple[float, ...] = QUANTILES,
                                   accuracy: int = ACCURACY) -> DataFrame:
    """Estimated quantiles of ``received_at - ts`` in seconds.

    One row per quantile, or no rows on empty input.  Each estimate is an
    actual delay value and the estimates never decrease with q.
    """
    once = one_per_request(requests.where(is_valid())
                           .select("request_id", "ts", "received_at"))
    delays = once.select(seconds_between("ts", "received_at").alias("delay"))
    summary = delays.agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("delay", list(quantiles), accuracy).alias("estimates"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (summary.where(F.col("requests") > 0)
            .select(F.explode(F.arrays_zip(qs.alias("q"), F.col("estimates").alias("e")))
                    .alias("z"), "requests")
            .select(F.col("z.q").alias("q"), "requests",
                    F.col("z.e").alias("delay_estimate")))


def late_arrivals_by_node(requests: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Requests that arrived late, per node and day of the request.

    One row per (node, day) with a late request: node, day, requests and
    late_requests.  Copies of a request count once.
    """
    late = F.when(seconds_between("ts", "received_at") > late_after_seconds, 1).otherwise(0)
    once = one_per_request(requests.where(F.col("ts").isNotNull()).select(
        "request_id", "node", day_of("ts").alias("day"), late.alias("late")))
    return (once.groupBy("node", "day")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("late").alias("late_requests"))
            .where(F.col("late_requests") > 0))
