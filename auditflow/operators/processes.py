"""Service processes and the requests each one served.

Every restart loses a process's in-memory counters, so the totals the
service itself ever saw are per process.  A process runs on its node from
its ``started_at`` until the node's next start; of two starts at the same
time, the one with the larger ``start_id`` wins and the other gets an empty
lifetime.  A request belongs to the process on its node with the latest
start at or before the request time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditflow.operators.counters import counter_columns, zero
from auditflow.operators.requests import flagged_handled

# Range-join bucket: lifetimes are cut into calendar days so a request joins
# only the lifetimes that overlap its day.  From the day of the last start on,
# each node runs one process, so all later days are one bucket and a request
# with a clock far ahead adds none.
_BUCKET = "_day"


def process_lifetimes(process_starts: DataFrame) -> DataFrame:
    """start_id, node, started_at and ended_at (null while still running)."""
    order = Window.partitionBy("node").orderBy("started_at", "start_id")
    return (process_starts.where(F.col("start_id").isNotNull()
                                 & F.col("node").isNotNull()
                                 & F.col("started_at").isNotNull())
            .select("start_id", "node", "started_at",
                    F.lead("started_at").over(order).alias("ended_at")))


def assign_to_processes(requests: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Join each request, of a table or a stream, to the process that served it (inner join).

    Both sides are keyed by (node, day): each lifetime is repeated once per
    day it covers, so a request meets only the few lifetimes of its day.  The
    planner picks the join by the size of the lifetimes in bytes.
    """
    last_day = F.lit(lifetimes.agg(F.max("started_at").cast("date")).first()[0]).cast("date")
    in_range = ((F.col("r.ts") >= F.col("p.started_at"))
                & (F.col("p.ended_at").isNull() | (F.col("r.ts") < F.col("p.ended_at"))))
    days = lifetimes.withColumn(_BUCKET, F.explode(F.sequence(
        F.col("started_at").cast("date"), F.coalesce(F.col("ended_at").cast("date"), last_day))))
    keyed = requests.withColumn(_BUCKET, F.least(F.col("ts").cast("date"), last_day))
    joined = keyed.alias("r").join(
        days.alias("p"),
        (F.col("r.node") == F.col("p.node"))
        & (F.col(f"r.{_BUCKET}") == F.col(f"p.{_BUCKET}")) & in_range, "inner")
    return joined.select("r.*", F.col("p.start_id").alias("start_id"))


def per_process_counters(requests: DataFrame, process_starts: DataFrame) -> DataFrame:
    """Counters each process held over its lifetime, zeros included."""
    lifetimes = process_lifetimes(process_starts)
    handled = flagged_handled(requests, "ts", "node")
    assigned = assign_to_processes(handled, lifetimes)
    counted = assigned.groupBy("start_id").agg(*counter_columns())
    return with_all_processes(counted, lifetimes)


def with_all_processes(counted: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """One row per process, zero counters where nothing was assigned."""
    return (lifetimes.join(counted, on="start_id", how="left")
            .select("start_id", "node", "started_at",
                    F.coalesce("requests", zero()).alias("requests"),
                    zero().alias("errors"),
                    F.coalesce("failed_logins", zero()).alias("failed_logins")))
