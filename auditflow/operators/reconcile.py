"""Audit lines written versus failed logins recorded in the request log.

Each failed login should leave exactly one audit line whose ``TS`` and
``IP`` are the request's time and client.  Identical attempts leave
identical lines, so the two sides are matched as multisets on
(ts, client_ip): per key, the failures expected and the lines written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.audit import DEFAULT_LOGGER, audit_line, audit_message, ts_iso
from auditflow.operators.logs import parse_audit_lines
from auditflow.operators.requests import failed_logins


def expected_and_written(requests: DataFrame, lines: DataFrame, logger_name: str) -> DataFrame:
    """Failed logins and audit lines per ts and client_ip: ts, client_ip, expected, written."""
    expected = (failed_logins(requests).groupBy("ts", "client_ip")
                .agg(F.count(F.lit(1)).alias("expected")))
    written = (parse_audit_lines(lines).where(F.col("logger") == F.lit(logger_name))
               .groupBy("ts", "client_ip").agg(F.count(F.lit(1)).alias("written")))
    zero = F.lit(0).cast("long")
    return (expected.join(written, on=["ts", "client_ip"], how="full")
            .select("ts", "client_ip",
                    F.coalesce("expected", zero).alias("expected"),
                    F.coalesce("written", zero).alias("written")))


def restored_records(requests: DataFrame, lines: DataFrame,
                     logger_name: str = DEFAULT_LOGGER) -> DataFrame:
    """The complete audit log: each failed login once, and lines of unknown logins.

    Columns: ts, client_ip, source ('written' as far as there are audit
    lines, 'restored' for lost ones) and line.  Lines written twice count once.
    """
    both = expected_and_written(requests, lines, logger_name)
    records = F.when(F.col("expected") > 0, F.col("expected")).otherwise(F.col("written"))
    line = audit_line(audit_message(ts_iso("ts"), F.col("client_ip")), logger_name)
    return both.select("ts", "client_ip", "written", F.explode(
        F.sequence(F.lit(1).cast("long"), records)).alias("number")).select(
        "ts", "client_ip",
        F.when(F.col("number") <= F.col("written"), "written").otherwise("restored").alias("source"),
        line.alias("line"))


def reconcile_audit_log(requests: DataFrame, lines: DataFrame,
                        logger_name: str = DEFAULT_LOGGER) -> DataFrame:
    """One row per (ts, client_ip) where written and expected lines differ.

    Columns: ts, client_ip, expected (failed logins in the request log),
    written (audit records in the service log), missing (expected lines
    never written), extra (lines with no failed login), status ('missing'
    or 'extra').  Only lines of the logger ``logger_name`` count.  Keys
    include the time, so a busy client spreads over many keys.
    """
    zero = F.lit(0).cast("long")
    both = expected_and_written(requests, lines, logger_name)
    return (both.where(F.col("expected") != F.col("written"))
            .select("ts", "client_ip", "expected", "written",
                    F.greatest(F.col("expected") - F.col("written"), zero).alias("missing"),
                    F.greatest(F.col("written") - F.col("expected"), zero).alias("extra"),
                    F.when(F.col("expected") > F.col("written"), "missing")
                     .otherwise("extra").alias("status")))
