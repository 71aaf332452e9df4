"""Named streaming reports over a folder of tables.

Each function streams the table's files through its job with an
``availableNow`` trigger into fresh folders under the session's checkpoint
folder, waits until all input is processed, and returns the stored result.
Input is taken in micro-batches of at most ``FILES_PER_TRIGGER`` files, so a
long run saves its progress on the way.  The number of state partitions is
the session's ``spark.sql.shuffle.partitions`` at the first start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditflow.session import new_output_dir
from auditflow.sources import read_process_starts, table_path
from auditflow.streaming.audit import (
    read_audit_table, stream_audit_log as audit_log_job,
    stream_parse_audit_lines as parse_job)
from auditflow.streaming.bursts import read_login_bursts, stream_login_bursts as bursts_job
from auditflow.streaming.clients import (
    read_failed_logins_by_client, stream_failed_logins_by_client as clients_job)
from auditflow.streaming.common import run_to_end
from auditflow.streaming.counters import (
    read_hourly_counters, stream_counters as counters_job,
    stream_hourly_counters as hourly_job, stream_process_counters as process_job)
from auditflow.streaming.unhandled import (
    read_unhandled_requests, stream_unhandled_requests as unhandled_job)

FILES_PER_TRIGGER = 512


def stream_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last snapshot of the streaming service counters."""
    out = new_output_dir(spark, "stream_counters")
    run_to_end(counters_job(spark, table_path(tables_dir, "request_log"),
                            f"{out}/counters", f"{out}/checkpoint",
                            max_files_per_trigger=FILES_PER_TRIGGER))
    return spark.read.parquet(f"{out}/counters")


def stream_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit lines the streaming job wrote, read back."""
    out = new_output_dir(spark, "stream_audit_log")
    run_to_end(audit_log_job(spark, table_path(tables_dir, "request_log"),
                             f"{out}/lines", f"{out}/checkpoint",
                             max_files_per_trigger=FILES_PER_TRIGGER))
    return spark.read.text(f"{out}/lines").withColumnRenamed("value", "line")


def stream_hourly_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly counters after streaming the whole request log."""
    out = new_output_dir(spark, "stream_hourly_counters")
    run_to_end(hourly_job(spark, table_path(tables_dir, "request_log"),
                          f"{out}/hourly", f"{out}/checkpoint",
                          max_files_per_trigger=FILES_PER_TRIGGER))
    return read_hourly_counters(spark, f"{out}/hourly")


def stream_process_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-process counters after streaming the whole request log."""
    out = new_output_dir(spark, "stream_process_counters")
    starts = read_process_starts(spark, table_path(tables_dir, "process_starts"))
    run_to_end(process_job(spark, table_path(tables_dir, "request_log"), starts,
                           f"{out}/processes", f"{out}/checkpoint",
                           max_files_per_trigger=FILES_PER_TRIGGER))
    return spark.read.parquet(f"{out}/processes")


def stream_parse_audit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored audit records after streaming the whole service log."""
    out = new_output_dir(spark, "stream_parse_audit_lines")
    run_to_end(parse_job(spark, table_path(tables_dir, "log_lines"),
                         f"{out}/records", f"{out}/quarantine", f"{out}/checkpoint",
                         max_files_per_trigger=FILES_PER_TRIGGER))
    return read_audit_table(spark, f"{out}/records")


def stream_failed_logins_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-client failure totals after streaming the whole request log."""
    out = new_output_dir(spark, "stream_failed_logins_by_client")
    run_to_end(clients_job(spark, table_path(tables_dir, "request_log"),
                           f"{out}/clients", f"{out}/checkpoint",
                           max_files_per_trigger=FILES_PER_TRIGGER))
    return read_failed_logins_by_client(spark, f"{out}/clients")


def stream_unhandled_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counts of unmatched requests after streaming the whole request log."""
    out = new_output_dir(spark, "stream_unhandled_requests")
    run_to_end(unhandled_job(spark, table_path(tables_dir, "request_log"),
                             f"{out}/requests", f"{out}/checkpoint",
                             max_files_per_trigger=FILES_PER_TRIGGER))
    return read_unhandled_requests(spark, f"{out}/requests")


def stream_login_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bursts after streaming the whole request log."""
    out = new_output_dir(spark, "stream_login_bursts")
    run_to_end(bursts_job(spark, table_path(tables_dir, "request_log"),
                          f"{out}/state", f"{out}/checkpoint",
                          max_files_per_trigger=FILES_PER_TRIGGER))
    return read_login_bursts(spark, f"{out}/state")
