"""The command-line runner."""

from auditflow.__main__ import main, reports


def test_every_report_is_listed():
    names = set(reports())
    assert {"service_counters", "login_bursts", "stream_counters", "group_tracebacks"} <= names
    assert not any(name.startswith("_") for name in names)


def test_writes_a_report(spark, scratch, sf001):
    out = f"{scratch}/routes"
    assert main(["route_counters", sf001, "--out", out]) == 0
    rows = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert [r[:2] for r in rows] == [("GET", "/healthcheck"), ("POST", "/login"),
                                     ("POST", "/register")]
