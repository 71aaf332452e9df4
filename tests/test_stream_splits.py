"""Streaming results do not depend on how the input is split into files."""

import os
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from auditflow.operators.audit import audit_lines
from auditflow.operators.bursts import failure_runs
from auditflow.operators.counters import service_counters
from auditflow.operators.requests import failed_logins
from auditflow.schema import REQUEST_LOG
from auditflow.streaming.audit import stream_audit_log
from auditflow.streaming.bursts import read_login_bursts, stream_login_bursts
from auditflow.streaming.common import run_to_end
from auditflow.streaming.counters import stream_counters

from tests.helpers import sorted_rows

ROUTES = [("GET", "/healthcheck"), ("POST", "/register"), ("POST", "/login"),
          ("POST", "/login"), ("POST", "/login"), ("GET", "/login"), ("POST", "/Login"),
          ("HEAD", "/healthcheck"), (None, "/login"), ("POST", None)]
# Made-up client hosts, including odd spellings the service can see.
CLIENTS = ["203.0.113.7", "203.0.113.7", "10.0.0.1", "2001:DB8::A", " 10.0.0.1", "",
           None, "testclient", "10.0.0.2,10.0.0.3"]


def _rows(rng, n):
    start = datetime(2024, 1, 1)
    rows = []
    for request_id in range(1, n + 1):
        method, path = rng.choice(ROUTES)
        ts = start + timedelta(seconds=rng.randint(0, 4 * 3600),
                               microseconds=rng.choice([0, rng.randint(0, 999999)]))
        if rng.random() < 0.02:
            ts = None
        rows.append((request_id, ts, method, path, rng.choice(CLIENTS),
                     "api-1", (ts or start) + timedelta(seconds=rng.randint(0, 9000))))
    rows += [rng.choice(rows) for _ in range(n // 10)]
    rng.shuffle(rows)
    return rows


def _table(rows):
    names = [f.name for f in REQUEST_LOG.fields]
    schema = pa.schema([("request_id", pa.int64()), ("ts", pa.timestamp("us")),
                        ("method", pa.string()), ("path", pa.string()),
                        ("client_ip", pa.string()), ("node", pa.string()),
                        ("received_at", pa.timestamp("us"))])
    return pa.table({name: [r[i] for r in rows] for i, name in enumerate(names)}, schema=schema)


def test_any_split_gives_the_batch_answer(spark, scratch):
    rng = random.Random(11)
    rows = _rows(rng, 1500)
    batch = spark.createDataFrame(rows, REQUEST_LOG)
    want_counters = sorted_rows(service_counters(batch))
    want_lines = sorted(r.line for r in audit_lines(failed_logins(batch)).collect())
    want_runs = sorted_rows(failure_runs(failed_logins(batch), 300).where("attempts >= 20"))
    assert want_runs and want_counters[0][2] > 0
    for attempt in range(3):
        base = os.path.join(scratch, f"split-{attempt}")
        src = os.path.join(base, "src")
        os.makedirs(src)
        cuts = sorted(rng.sample(range(1, len(rows)), rng.randint(1, 6)))
        pieces = [rows[a:b] for a, b in zip([0] + cuts, cuts + [len(rows)])]
        stop_after = rng.randint(1, len(pieces))
        jobs = [
            lambda: stream_counters(spark, src, f"{base}/counters", f"{base}/c1",
                                    max_files_per_trigger=rng.randint(1, 3)),
            lambda: stream_audit_log(spark, src, f"{base}/lines", f"{base}/c2",
                                     max_files_per_trigger=1),
            lambda: stream_login_bursts(spark, src, f"{base}/bursts", f"{base}/c3",
                                        max_files_per_trigger=2),
        ]
        for i, piece in enumerate(pieces):
            pq.write_table(_table(piece), os.path.join(src, f"part-{i:03d}.parquet"))
            if i + 1 in (stop_after, len(pieces)):
                for job in jobs:
                    run_to_end(job())
        assert sorted_rows(spark.read.parquet(f"{base}/counters")) == want_counters
        assert sorted(r.value for r in spark.read.text(f"{base}/lines").collect()) == want_lines
        got_runs = read_login_bursts(spark, f"{base}/bursts")
        assert sorted_rows(got_runs) == want_runs
