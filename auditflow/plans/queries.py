"""Named report queries over a folder of tables.

Each function takes a session and a folder holding the tables as
``<name>.parquet`` (``request_log``, ``log_lines``, ``service_log``,
``process_starts``) and returns the report as a DataFrame.  Jobs that store an output write it to a
fresh folder under the session's checkpoint folder and return what they
stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditflow.operators import (
    anomalies, audit as audit_ops, bursts, clients, counters, delays, healthchecks, lockouts, logs,
    networks, processes, quality, reconcile, requests as request_ops, silence, templates, tracebacks)
from auditflow.plans import jobs
from auditflow.session import new_output_dir
from auditflow.sources import (
    read_log_lines, read_process_starts, read_requests, table_path)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_requests(spark, table_path(tables_dir, "request_log"))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_lines(spark, table_path(tables_dir, "log_lines"))


def _login_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log that covers the logins of the request log, with whole tracebacks."""
    return read_log_lines(spark, table_path(tables_dir, "service_log"))


def _starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_process_starts(spark, table_path(tables_dir, "process_starts"))


def read_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw request log read with the fixed request schema."""
    return _requests(spark, tables_dir)


def handled_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that reach one of the three routes, once each."""
    return request_ops.handled_requests(_requests(spark, tables_dir))


def failed_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed login with its time and client host."""
    return request_ops.failed_logins(_requests(spark, tables_dir))


def service_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total counters, stored as the one-row counters table and read back."""
    out = new_output_dir(spark, "service_counters")
    jobs.write_counters(counters.service_counters(_requests(spark, tables_dir)), out)
    return spark.read.parquet(out)


def audit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timestamp text and audit message of each failed login."""
    return audit_ops.audit_records(request_ops.failed_logins(_requests(spark, tables_dir)))


def write_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append audit lines to a text folder; return the lines written."""
    out = new_output_dir(spark, "audit_log")
    return jobs.write_audit_log(spark, _requests(spark, tables_dir), out)


def route_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and failed logins per route."""
    return counters.route_counters(spark, _requests(spark, tables_dir))


def daily_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters per UTC day, folded into a stored daily table."""
    out = new_output_dir(spark, "daily_counters")
    return jobs.update_daily_counters(spark, _requests(spark, tables_dir),
                                      f"{out}/ledger", f"{out}/daily")


def unhandled_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched requests per exact (method, path)."""
    return request_ops.unhandled_requests(_requests(spark, tables_dir))


def request_log_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each input rule of the request log."""
    return quality.request_log_checks(_requests(spark, tables_dir),
                                      _starts(spark, tables_dir))


def failed_logins_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures, first and last attempt per client host."""
    return clients.failed_logins_by_client(_requests(spark, tables_dir))


def failed_logins_by_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures and distinct failing clients per process host and day."""
    return clients.failed_logins_by_node(_requests(spark, tables_dir))


def top_failing_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten clients with the most failed logins."""
    return clients.top_failing_clients(_requests(spark, tables_dir), 10)


def heavy_hitter_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients sending at least 1% of all failed logins."""
    return clients.heavy_hitter_clients(_requests(spark, tables_dir), 0.01)


def approx_distinct_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handled requests and estimated distinct clients per day."""
    return clients.approx_distinct_clients_daily(_requests(spark, tables_dir))


def approx_arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated arrival-delay quantiles of request rows."""
    return delays.approx_arrival_delay_quantiles(_requests(spark, tables_dir))


def late_arrivals_by_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that reached the log store over an hour late, per node and day."""
    return delays.late_arrivals_by_node(_requests(spark, tables_dir))


def healthcheck_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of over 300 s in which a node answered no health check."""
    return healthchecks.healthcheck_gaps(_requests(spark, tables_dir),
                                         _starts(spark, tables_dir))


def login_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of at least 20 failed logins, at most 300 s apart."""
    return bursts.login_bursts(_requests(spark, tables_dir))


def per_process_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters each service process held over its lifetime."""
    return processes.per_process_counters(_requests(spark, tables_dir),
                                          _starts(spark, tables_dir))


def ingest_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored request table: valid rows once each; invalid rows quarantined."""
    out = new_output_dir(spark, "request_table")
    return jobs.ingest_request_log(spark, _requests(spark, tables_dir),
                                   f"{out}/requests", f"{out}/quarantine")


def parse_audit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit records parsed from the service log; malformed ones quarantined.

    Lines are parsed once and stored as one table partitioned by
    ``is_audit``: the ``is_audit=false`` partition is the quarantine of
    malformed 'WARNING:' lines.  Returns the stored records.
    """
    out = new_output_dir(spark, "audit_lines")
    jobs.store_warning_lines(logs.classify_warning_lines(_lines(spark, tables_dir)), out)
    return jobs.read_audit_records(spark, out)


def audit_log_failures_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily failures and distinct clients from the 'auth' audit lines."""
    return logs.audit_log_failures_by_day(_lines(spark, tables_dir), "auth")


def log_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines per node and level."""
    return logs.log_level_counts(_lines(spark, tables_dir))


def log_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log responses per node and HTTP status."""
    return logs.log_status_counts(_lines(spark, tables_dir))


def login_crash_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login crashes on a missing client address per node."""
    return logs.login_crash_counts(_lines(spark, tables_dir))


def group_tracebacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event per multi-line traceback in the service log."""
    return tracebacks.group_tracebacks(_login_lines(spark, tables_dir))


def reconcile_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit lines missing or extra relative to the failed logins."""
    return reconcile.reconcile_audit_log(_requests(spark, tables_dir),
                                         _login_lines(spark, tables_dir))


def restore_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit log with lost lines restored and double ones dropped, stored."""
    out = new_output_dir(spark, "restored_audit_log")
    return jobs.restore_audit_log(_requests(spark, tables_dir), _login_lines(spark, tables_dir),
                                  f"{out}/records", f"{out}/text")


def audit_silence_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells in which a node lost most of its audit lines."""
    return silence.audit_silence_spells(_requests(spark, tables_dir),
                                        _login_lines(spark, tables_dir))


def failing_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks behind at least 1% of all failed logins."""
    return networks.failing_networks(_requests(spark, tables_dir))


def failure_rate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with far more failed logins than usual for that hour of the week."""
    return anomalies.failure_rate_anomalies(_requests(spark, tables_dir))


def lockout_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locks that five failed logins within 300 s would have started, 900 s long."""
    return lockouts.lockout_replay(_requests(spark, tables_dir))


def log_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message templates of the stderr lines, with their counts and times."""
    return templates.log_templates(_lines(spark, tables_dir))
