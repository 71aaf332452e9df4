"""Audit records of failed logins, as the login handler writes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.audit import DEFAULT_LOGGER, audit_line, audit_message, ts_iso


def audit_records(failures: DataFrame) -> DataFrame:
    """request_id, ts_iso, client_ip and message of each failure.

    A null ``ts`` would turn the message into null; it breaks the
    input rules of ``failures``, so it stops the job instead.
    """
    checked_ts = F.when(F.col("ts").isNotNull(), F.col("ts")).otherwise(
        F.raise_error(F.lit("audit record without a request time")))
    iso = ts_iso(checked_ts)
    return failures.select(
        "request_id", iso.alias("ts_iso"), "client_ip",
        audit_message(iso, F.col("client_ip")).alias("message"))


def audit_lines(failures: DataFrame, logger_name: str = DEFAULT_LOGGER) -> DataFrame:
    """One ``line`` per failure, prefixed with level and logger name."""
    records = audit_records(failures)
    return records.select("request_id", audit_line(F.col("message"), logger_name).alias("line"))
