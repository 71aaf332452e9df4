"""Audit text rendering and parsing round-trip exactly."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from auditflow.functions.audit import audit_line, audit_message, ts_iso
from auditflow.operators.logs import parse_audit_lines


def _times():
    rng = random.Random(5)
    fixed = [datetime(2024, 3, 10, 2, 30), datetime(2024, 11, 3, 1, 30, 0, 500000),
             datetime(2024, 2, 29, 23, 59, 59, 999999), datetime(2024, 1, 1),
             datetime(2024, 1, 1, 0, 0, 0, 1), datetime(2023, 12, 31, 23, 59, 59, 100000),
             datetime(1999, 12, 31, 23, 59, 59, 10)]
    start = datetime(2000, 1, 1)
    drawn = [start + timedelta(seconds=rng.randint(0, 40 * 365 * 86400),
                               microseconds=rng.choice([0, rng.randint(0, 999999)]))
             for _ in range(3000)]
    return fixed + drawn


def test_ts_iso_matches_python_isoformat(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    times = _times()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)],
                               "i bigint, ts timestamp_ntz")
    try:
        for zone in ("UTC", "America/New_York", "Australia/Lord_Howe"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = {r.i: r.iso for r in df.select("i", ts_iso("ts").alias("iso")).collect()}
            assert got == {i: t.isoformat() for i, t in enumerate(times)}, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_rendered_lines_parse_back(spark):
    rng = random.Random(9)
    # Made-up client strings, including empty, padded and odd ones.
    clients = ["10.0.0.1", "", " 10.0.0.2 ", "2001:db8::1", "a,b", "näive", "x MSG=y"]
    times = _times()
    rows = [(i, f"api-{i % 3}", t, rng.choice(clients), rng.choice(["auth", "auth.v2", "x"]))
            for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "line_id bigint, node string, shipped_at timestamp_ntz, "
                                     "client_ip string, logger string")
    lines = df.withColumnRenamed("shipped_at", "ts")
    rendered = lines.select(
        "line_id", "node", F.col("ts").alias("shipped_at"),
        F.concat(F.lit("WARNING:"), F.col("logger"), F.lit(":"),
                 audit_message(ts_iso("ts"), F.col("client_ip"))).alias("line"))
    parsed = {r.line_id: (r.node, r.logger, r.ts, r.client_ip)
              for r in parse_audit_lines(rendered).collect()}
    assert parsed == {i: (node, logger, t, client) for i, node, t, client, logger in rows}
    default = lines.select(audit_line(audit_message(ts_iso("ts"), F.col("client_ip")))
                           .alias("line")).first().line
    assert default.startswith("WARNING:auth:TS=")
