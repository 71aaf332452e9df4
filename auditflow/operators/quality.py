"""Data-quality report on the raw request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.routes import is_handled, is_login_route, is_valid
from auditflow.functions.time import seconds_between
from auditflow.operators.joins import mark_known

# Rule names, in report order.
RULES = ("rows", "repeated_rows", "null_ts", "null_method", "null_path",
         "late_rows", "unhandled", "login_without_client", "unknown_node")

LATE_AFTER_SECONDS = 3600


def request_log_checks(requests: DataFrame, process_starts: DataFrame,
                       late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """How many raw rows break each input rule; always one row per rule.

    One pass: each row gets 0/1 flags, rows are summed per request_id (one
    shuffle keyed by request_id, partial sums before it), then summed
    again into a single row that is unpivoted into the nine rules.
    """
    valid = is_valid()
    flags = {
        "null_ts": F.col("ts").isNull(),
        "null_method": F.col("method").isNull(),
        "null_path": F.col("path").isNull(),
        "late_rows": F.col("ts").isNotNull()
                     & (seconds_between("ts", "received_at") > late_after_seconds),
        "unhandled": valid & ~is_handled(),
        "login_without_client": valid & is_login_route() & F.col("client_ip").isNull(),
        "unknown_node": ~F.col("_known_node"),
    }
    marked = mark_known(requests, process_starts.select("node"), "node", "_known_node")
    flagged = marked.select(
        "request_id",
        *[F.when(cond, 1).otherwise(0).alias(name) for name, cond in flags.items()])
    per_request = flagged.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.sum(name).alias(name) for name in flags])
    totals = per_request.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count(F.lit(1))).alias("repeated_rows"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in flags])
    stacked = ", ".join(f"'{rule}', CAST({rule} AS BIGINT)" for rule in RULES)
    return totals.selectExpr(f"stack({len(RULES)}, {stacked}) AS (rule, row_count)")
