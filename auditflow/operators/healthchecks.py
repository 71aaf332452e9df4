"""Spells in which a service process answered no health check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.routes import is_valid
from auditflow.functions.time import day_of, seconds_between
from auditflow.operators.scan import running_max_with_carry

DEFAULT_MAX_GAP_SECONDS = 300


def healthcheck_gaps(requests: DataFrame, process_starts: DataFrame,
                     max_gap_seconds: float = DEFAULT_MAX_GAP_SECONDS) -> DataFrame:
    """Successive health checks of a node that lie more than ``max_gap_seconds`` apart.

    Columns: node, gap_start, gap_end and restarts, the number of starts of
    that node after ``gap_start`` and up to ``gap_end``.  The time before a
    node's first health check and after its last is no gap.

    Only distinct times matter, so copies of a request fall away with them.
    Each node's times are scanned day by day, so a busy node spreads over
    many tasks.
    """
    checks = (requests.where(is_valid() & (F.col("method") == "GET")
                             & (F.col("path") == "/healthcheck"))
              .select("node", "ts").distinct()
              .withColumn("_day", F.unix_date(day_of("ts"))))
    followed = running_max_with_carry(checks, ["node"], "_day", ["ts"], F.col("ts"),
                                      "gap_start", include_current=False)
    gaps = (followed.withColumnRenamed("ts", "gap_end")
            .where(seconds_between("gap_start", "gap_end") > F.lit(max_gap_seconds))
            .select("node", "gap_start", "gap_end"))
    # A gap meets only the starts of the days it covers.
    days = gaps.withColumn("_day", F.explode(F.sequence(day_of("gap_start"), day_of("gap_end"))))
    starts = process_starts.select("node", "started_at", day_of("started_at").alias("_day"))
    return (days.join(starts, ["node", "_day"], "left")
            .groupBy("node", "gap_start", "gap_end")
            .agg(F.count_if((F.col("started_at") > F.col("gap_start"))
                            & (F.col("started_at") <= F.col("gap_end"))).alias("restarts")))
