"""Streaming jobs: late files, repeated deliveries, stop and restart.

The request table is split into files that arrive in two phases: first the
even request_ids in two files, then the odd ones (whose times overlap the
first phase, so they arrive late) together with copies of even rows.  Each
job runs to the end of phase one, is stopped, and is restarted from the
same checkpoint after phase two; the final stored result must equal the
batch operator over the whole table.
"""

import os
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from auditflow.operators.bursts import failure_runs
from auditflow.operators.counters import hourly_counters, service_counters
from auditflow.operators.audit import audit_lines
from auditflow.operators.logs import parse_audit_lines
from auditflow.operators.processes import per_process_counters
from auditflow.operators.requests import failed_logins, flagged_handled
from auditflow.sources import read_log_lines, read_process_starts, read_requests, table_path
from auditflow.streaming.audit import read_audit_table, stream_audit_log, stream_parse_audit_lines
from auditflow.streaming.bursts import read_login_bursts, stream_login_bursts
from auditflow.operators.clients import failed_logins_by_client
from auditflow.streaming.clients import (
    read_failed_logins_by_client, stream_failed_logins_by_client)
from auditflow.streaming.common import run_to_end
from auditflow.streaming.counters import (
    read_hourly_counters, stream_counters, stream_hourly_counters, stream_process_counters)

from tests.helpers import requests_df, sorted_rows, t


def _write_phases(source_table: str, src: str, id_col: str):
    table = pq.read_table(source_table)
    even = table.filter(pc.equal(pc.bit_wise_and(table[id_col], 1), 0))
    odd = table.filter(pc.equal(pc.bit_wise_and(table[id_col], 1), 1))
    half = even.num_rows // 2
    os.makedirs(src)
    phase_one = [even.slice(0, half), even.slice(half)]
    phase_two = [pa.concat_tables([odd, even.slice(0, 500)])]
    return phase_one, phase_two


def _drop(src, tables, start):
    for i, tbl in enumerate(tables, start):
        pq.write_table(tbl, os.path.join(src, f"part-{i:03d}.parquet"))


def run_two_phases(spark, scratch, source_table, id_col, start_job):
    src = os.path.join(scratch, "src")
    phase_one, phase_two = _write_phases(source_table, src, id_col)
    _drop(src, phase_one, 0)
    run_to_end(start_job(src))
    _drop(src, phase_two, len(phase_one))
    run_to_end(start_job(src))


@pytest.fixture(scope="module")
def tables(sf001):
    return sf001


def test_stream_counters(spark, scratch, tables):
    snapshots = []
    out, ckpt = f"{scratch}/counters", f"{scratch}/ckpt"

    def job(src):
        return stream_counters(spark, src, out, ckpt, max_files_per_trigger=1,
                               on_batch=lambda df, _: snapshots.extend(tuple(r) for r in df.collect()))

    run_two_phases(spark, scratch, table_path(tables, "request_log"), "request_id", job)
    batch = service_counters(read_requests(spark, table_path(tables, "request_log")))
    assert sorted_rows(spark.read.parquet(out)) == sorted_rows(batch)
    assert len(snapshots) >= 3
    for before, after in zip(snapshots, snapshots[1:]):
        assert all(a >= b for a, b in zip(after, before))


def test_stream_audit_log(spark, scratch, tables):
    out, ckpt = f"{scratch}/lines", f"{scratch}/ckpt"
    run_two_phases(spark, scratch, table_path(tables, "request_log"), "request_id",
                   lambda src: stream_audit_log(spark, src, out, ckpt, max_files_per_trigger=1))
    batch = audit_lines(failed_logins(read_requests(spark, table_path(tables, "request_log"))))
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == sorted(r.line for r in batch.collect())


def test_stream_hourly_counters(spark, scratch, tables):
    out, ckpt = f"{scratch}/hourly", f"{scratch}/ckpt"
    run_two_phases(spark, scratch, table_path(tables, "request_log"), "request_id",
                   lambda src: stream_hourly_counters(spark, src, out, ckpt,
                                                      max_files_per_trigger=1))
    requests = read_requests(spark, table_path(tables, "request_log"))
    batch = hourly_counters(flagged_handled(requests, "ts"))
    assert sorted_rows(read_hourly_counters(spark, out)) == sorted_rows(batch)


def test_stream_process_counters(spark, scratch, tables):
    out, ckpt = f"{scratch}/processes", f"{scratch}/ckpt"
    starts = read_process_starts(spark, table_path(tables, "process_starts"))
    run_two_phases(spark, scratch, table_path(tables, "request_log"), "request_id",
                   lambda src: stream_process_counters(spark, src, starts, out, ckpt,
                                                       max_files_per_trigger=1))
    batch = per_process_counters(read_requests(spark, table_path(tables, "request_log")), starts)
    assert sorted_rows(spark.read.parquet(out)) == sorted_rows(batch)


def test_stream_parse_audit_lines(spark, scratch, tables):
    out = f"{scratch}/records"
    run_two_phases(spark, scratch, table_path(tables, "log_lines"), "line_id",
                   lambda src: stream_parse_audit_lines(spark, src, out, f"{scratch}/q",
                                                        f"{scratch}/ckpt",
                                                        max_files_per_trigger=1))
    batch = parse_audit_lines(read_log_lines(spark, table_path(tables, "log_lines")))
    assert sorted_rows(read_audit_table(spark, out)) == sorted_rows(batch)


def test_stream_failed_logins_by_client(spark, scratch, tables):
    out, ckpt = f"{scratch}/clients", f"{scratch}/ckpt"
    run_two_phases(spark, scratch, table_path(tables, "request_log"), "request_id",
                   lambda src: stream_failed_logins_by_client(spark, src, out, ckpt,
                                                              max_files_per_trigger=1))
    batch = failed_logins_by_client(read_requests(spark, table_path(tables, "request_log")))
    assert sorted_rows(read_failed_logins_by_client(spark, out)) == sorted_rows(batch)


def test_stream_login_bursts_revises_runs(spark, scratch, tables):
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    run_two_phases(spark, scratch, table_path(tables, "request_log"), "request_id",
                   lambda src: stream_login_bursts(spark, src, state, ckpt,
                                                   max_files_per_trigger=1))
    requests = read_requests(spark, table_path(tables, "request_log"))
    runs = failure_runs(failed_logins(requests), 300)
    stored = read_login_bursts(spark, state, min_attempts=1)
    assert sorted_rows(stored) == sorted_rows(runs)
    bursts = runs.where("attempts >= 20")
    assert sorted_rows(read_login_bursts(spark, state)) == sorted_rows(bursts)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_burst_grows_past_midnight(spark, scratch, zone):
    # Made-up failures of one client: 25 before midnight, then four that go on past it.
    first = [(i, t("2024-01-01 23:50:00") + timedelta(seconds=20 * i)) for i in range(25)]
    later = [(100 + i, t("2024-01-01 23:59:00") + timedelta(minutes=2 * i)) for i in range(4)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for batch in (first, later):
            rows = [(i, ts, "POST", "/login", "10.0.0.1") for i, ts in batch]
            requests_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
            run_to_end(stream_login_bursts(spark, f"{scratch}/in", f"{scratch}/state",
                                           f"{scratch}/ckpt"))
        got = sorted_rows(read_login_bursts(spark, f"{scratch}/state"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [("10.0.0.1", t("2024-01-01 23:50:00"), t("2024-01-02 00:05:00"), 29)]


def test_named_reports_take_several_batches(spark, scratch, tables, monkeypatch):
    from auditflow.streaming import queries
    monkeypatch.setattr(queries, "FILES_PER_TRIGGER", 1)
    raw = read_requests(spark, table_path(tables, "request_log"))
    raw.repartition(3).write.parquet(f"{scratch}/request_log.parquet")
    assert sorted_rows(queries.stream_login_bursts(spark, scratch)) == sorted_rows(
        failure_runs(failed_logins(raw), 300).where("attempts >= 20"))
    assert sorted_rows(queries.stream_failed_logins_by_client(spark, scratch)) == sorted_rows(
        failed_logins_by_client(raw))
