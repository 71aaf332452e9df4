"""Route matching, counters and audit text on hand-built edge cases."""

from auditflow.operators.audit import audit_lines, audit_records
from auditflow.operators.counters import route_counters, service_counters
from auditflow.operators.requests import (
    failed_logins, handled_requests, unhandled_requests)

from tests.helpers import requests_df, sorted_rows, t

# Made-up requests, one per edge case of route matching and audit text.
EDGE = [
    (1, t("2024-01-01 00:00:00"), "GET", "/healthcheck", "192.0.2.1"),
    (2, t("2024-01-01 00:00:01"), "POST", "/register", None),
    (3, t("2024-01-01 00:00:02.120000"), "POST", "/login", "192.0.2.2"),
    (4, t("2024-01-01 00:00:02.120000"), "POST", "/login", "192.0.2.2"),
    (5, t("2024-03-10 02:30:00"), "POST", "/login", "2001:db8::1"),
    (6, t("2024-01-01 00:00:04"), "POST", "/login", None),
    (7, t("2024-01-01 00:00:05"), "GET", "/login", "192.0.2.3"),
    (8, t("2024-01-01 00:00:06"), "POST", "/unknown", "192.0.2.3"),
    (9, t("2024-01-01 00:00:07"), "POST", "/login/", "192.0.2.3"),
    (10, t("2024-01-01 00:00:08"), "POST", "/Login", "192.0.2.3"),
    (11, t("2024-01-01 00:00:09"), "post", "/login", "192.0.2.3"),
    (12, t("2024-01-01 00:00:10"), "POST", " /login", "192.0.2.3"),
    (13, None, "POST", "/login", "192.0.2.4"),
    (14, t("2024-01-01 00:00:11"), None, "/login", "192.0.2.4"),
    (15, t("2024-01-01 00:00:12"), "POST", None, "192.0.2.4"),
    # A repeated delivery of request 3.
    (3, t("2024-01-01 00:00:02.120000"), "POST", "/login", "192.0.2.2"),
    (16, t("2024-01-01 00:00:13.000001"), "POST", "/login", " 10.0.0.5,10.0.0.6 "),
    (17, t("2024-01-01 00:00:14"), "HEAD", "/healthcheck", ""),
    (18, t("2024-01-01 00:00:15"), "POST", "/login", ""),
]

LINE = "WARNING:auth:TS={} LVL=WARNING EP=/login IP={} MSG=Tentativa de login malsucedida"


def test_handled_and_failed(spark):
    df = requests_df(spark, EDGE)
    assert sorted(r.request_id for r in handled_requests(df).collect()) == [1, 2, 3, 4, 5, 6, 16, 18]
    assert sorted(r.request_id for r in failed_logins(df).collect()) == [3, 4, 5, 16, 18]


def test_service_counters(spark):
    row = service_counters(requests_df(spark, EDGE)).collect()
    assert [tuple(r) for r in row] == [(8, 0, 5)]


def test_empty_input_gives_zero_row(spark):
    empty = requests_df(spark, [])
    assert [tuple(r) for r in service_counters(empty).collect()] == [(0, 0, 0)]
    assert audit_lines(failed_logins(empty)).count() == 0
    assert sorted_rows(route_counters(spark, empty)) == sorted(
        [("GET", "/healthcheck", 0, 0), ("POST", "/register", 0, 0), ("POST", "/login", 0, 0)])


def test_route_counters(spark):
    got = sorted_rows(route_counters(spark, requests_df(spark, EDGE)))
    assert got == sorted([("GET", "/healthcheck", 1, 0), ("POST", "/register", 1, 0),
                          ("POST", "/login", 6, 5)])


def test_audit_lines_exact_text(spark):
    lines = sorted(r.line for r in audit_lines(failed_logins(requests_df(spark, EDGE))).collect())
    assert lines == sorted([
        LINE.format("2024-01-01T00:00:02.120000", "192.0.2.2"),
        LINE.format("2024-01-01T00:00:02.120000", "192.0.2.2"),
        LINE.format("2024-03-10T02:30:00", "2001:db8::1"),
        LINE.format("2024-01-01T00:00:13.000001", " 10.0.0.5,10.0.0.6 "),
        LINE.format("2024-01-01T00:00:15", ""),
    ])


def test_audit_text_ignores_session_time_zone(spark):
    df = requests_df(spark, EDGE)
    utc = sorted_rows(audit_records(failed_logins(df)))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kolkata", "Pacific/Chatham"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert sorted_rows(audit_records(failed_logins(df))) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_unhandled_reasons(spark):
    got = {(r.method, r.path): (r.reason, r.requests, r.clients)
           for r in unhandled_requests(requests_df(spark, EDGE)).collect()}
    assert got[("GET", "/login")] == ("wrong_method", 1, 1)
    assert got[("POST", "/unknown")] == ("no_route", 1, 1)
    assert got[("POST", "/Login")] == ("no_route", 1, 1)
    assert got[("post", "/login")] == ("wrong_method", 1, 1)
    assert got[("HEAD", "/healthcheck")] == ("wrong_method", 1, 1)
    assert len(got) == 7
