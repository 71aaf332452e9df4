"""Reports over the raw stderr lines the service processes wrote.

The log shipper can send a line more than once; copies share a ``line_id``
and are identical, so each report counts a line once.  Every report derives
its small per-line fields (level, status, parsed audit fields) before the
de-duplication shuffle, so multi-kilobyte lines are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.audit import LEVEL_PREFIX, parse_audit_columns
from auditflow.functions.loglines import (
    access_status, is_missing_client_crash, log_level)
from auditflow.functions.time import day_of
from auditflow.operators.requests import one_per_key


def _one_per_line(lines: DataFrame) -> DataFrame:
    """One row per line_id; copies of a line are identical."""
    return one_per_key(lines, "line_id")


def classify_warning_lines(lines: DataFrame) -> DataFrame:
    """Every 'WARNING:' line once, parsed, with a boolean ``is_audit``.

    Columns: line_id, node, shipped_at, logger, ts, client_ip (set for
    audit records), line (kept only for lines that are not records) and
    is_audit.
    """
    warnings = lines.where(F.col("line").startswith(LEVEL_PREFIX))
    parsed = parse_audit_columns(warnings)
    return _one_per_line(parsed.select(
        "line_id", "node", "shipped_at", "logger", "ts", "client_ip",
        F.when(~F.col("is_audit"), F.col("line")).alias("line"), "is_audit"))


def split_audit_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse 'WARNING:' lines into audit records and quarantine the rest.

    Returns (records, quarantine).  Records: line_id, node, logger, ts,
    client_ip.  Quarantine: line_id, node, shipped_at, line for every
    'WARNING:' line that is not a well-formed audit record.  Lines with any
    other start are neither.  The prefix filter reaches the Parquet scan.
    """
    once = classify_warning_lines(lines)
    records = once.where("is_audit").select("line_id", "node", "logger", "ts", "client_ip")
    quarantine = once.where(~F.col("is_audit")).select("line_id", "node", "shipped_at", "line")
    return records, quarantine


def parse_audit_lines(lines: DataFrame) -> DataFrame:
    """Structured audit records parsed from the raw lines."""
    return split_audit_lines(lines)[0]


def audit_log_failures_by_day(lines: DataFrame, logger_name: str = "auth") -> DataFrame:
    """Failures and distinct clients per day, from the audit lines written."""
    records = parse_audit_lines(lines).where(F.col("logger") == F.lit(logger_name))
    return (records.groupBy(day_of("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.countDistinct("client_ip").alias("clients")))


def log_level_counts(lines: DataFrame) -> DataFrame:
    """Lines per (node, level); unknown or missing levels are 'OTHER'."""
    leveled = lines.select("line_id", "node", log_level(F.col("line")).alias("level"))
    return (_one_per_line(leveled).groupBy("node", "level")
            .agg(F.count(F.lit(1)).alias("lines")))


def log_status_counts(lines: DataFrame) -> DataFrame:
    """Access-log responses per (node, HTTP status)."""
    statuses = (lines.where(F.col("line").startswith("INFO:"))
                .select("line_id", "node", access_status(F.col("line")).alias("status"))
                .where(F.col("status").isNotNull()))
    return (_one_per_line(statuses).groupBy("node", "status")
            .agg(F.count(F.lit(1)).alias("lines")))


def login_crash_counts(lines: DataFrame) -> DataFrame:
    """Login crashes on a missing client address, and all lines, per node."""
    marked = lines.select(
        "line_id", "node",
        F.when(is_missing_client_crash(F.col("line")), 1).otherwise(0).alias("crash"))
    return (_one_per_line(marked).groupBy("node")
            .agg(F.sum("crash").cast("long").alias("crashes"),
                 F.count(F.lit(1)).alias("lines")))
