"""Parsing and classifying raw service log lines."""

from datetime import datetime

from auditflow.operators.logs import (
    audit_log_failures_by_day, log_level_counts, log_status_counts,
    login_crash_counts, split_audit_lines)
from auditflow.operators.tracebacks import group_tracebacks

from tests.helpers import sorted_rows

LINES_DDL = "line_id bigint, node string, shipped_at timestamp_ntz, line string"
AT = datetime(2024, 1, 1)
MSG = " LVL=WARNING EP=/login IP={} MSG=Tentativa de login malsucedida"


def lines_df(spark, lines, node="api-1"):
    return spark.createDataFrame([(i, node, AT, line) for i, line in lines], LINES_DDL)


def test_audit_records_and_quarantine(spark):
    # Made-up log lines covering each parsing rule.
    lines = [
        (1, "WARNING:auth:TS=2024-01-01T00:00:02.120000" + MSG.format("192.0.2.2")),
        (2, "WARNING:auth:TS=2024-03-10T02:30:00" + MSG.format("2001:db8::1") + " \t\r"),
        (3, "WARNING:auth.v2:TS=2024-02-29T23:59:59.000000" + MSG.format("")),
        (4, "WARNING:auth:TS=2024-02-30T00:00:00" + MSG.format("10.0.0.1")),
        (5, "WARNING:auth:TS=2024-01-01T00:00:00.12345" + MSG.format("10.0.0.1")),
        (6, "WARNING:a:b:TS=2024-01-01T00:00:00" + MSG.format("10.0.0.1")),
        (7, "WARNING::TS=2024-01-01T00:00:00" + MSG.format("10.0.0.1")),
        (8, "warning:auth:TS=2024-01-01T00:00:00" + MSG.format("10.0.0.1")),
        (9, "WARNING:auth:TS=2024-01-01T00:00:00" + MSG.format("10.0.0.1") + "\n"),
        (10, "INFO:     10.0.0.1:5000 - \"GET /healthcheck HTTP/1.1\" 200 OK"),
        (11, "WARNING:auth:TS=2024-01-01 00:00:00" + MSG.format("10.0.0.1")),
        (12, "WARNING:root:TS=2024-01-01T24:00:00" + MSG.format("10.0.0.1")),
        (1, "WARNING:auth:TS=2024-01-01T00:00:02.120000" + MSG.format("192.0.2.2")),
    ]
    records, quarantine = split_audit_lines(lines_df(spark, lines))
    assert sorted_rows(records) == [
        (1, "api-1", "auth", datetime(2024, 1, 1, 0, 0, 2, 120000), "192.0.2.2"),
        (2, "api-1", "auth", datetime(2024, 3, 10, 2, 30), "2001:db8::1"),
        (3, "api-1", "auth.v2", datetime(2024, 2, 29, 23, 59, 59), ""),
    ]
    assert sorted(r.line_id for r in quarantine.collect()) == [4, 5, 6, 7, 9, 11, 12]


def test_failures_by_day_counts_empty_client(spark):
    # Made-up audit lines over two days.
    lines = [
        (1, "WARNING:auth:TS=2024-01-01T00:00:02" + MSG.format("")),
        (2, "WARNING:auth:TS=2024-01-01T10:00:02" + MSG.format("10.0.0.1")),
        (3, "WARNING:auth:TS=2024-01-01T11:00:02" + MSG.format("10.0.0.1")),
        (4, "WARNING:other:TS=2024-01-01T11:00:02" + MSG.format("10.0.0.9")),
        (5, "WARNING:auth:TS=2024-01-02T00:00:00.000001" + MSG.format("10.0.0.1")),
    ]
    got = sorted_rows(audit_log_failures_by_day(lines_df(spark, lines), "auth"))
    assert got == [(datetime(2024, 1, 1).date(), 3, 2), (datetime(2024, 1, 2).date(), 1, 1)]


def test_levels_statuses_and_crashes(spark):
    # Made-up access, crash and noise lines.
    lines = [
        (1, "INFO:     10.0.0.1:1 - \"GET /healthcheck HTTP/1.1\" 200 OK"),
        (2, "INFO:     10.0.0.1:1 - \"POST /login HTTP/1.1\" 500"),
        (3, "INFO:     10.0.0.1:1 - \"GET /x\" y\" 404 Not Found \r"),
        (4, "INFO:     10.0.0.1:1 - \"GET /x HTTP/1.1\" 2000 OK"),
        (5, "INFO:     10.0.0.1:1 - \"GET /x HTTP/1.1\" 200 OK\" tail"),
        (6, "  INFO: indented"),
        (7, "info: lower"),
        (8, ""),
        (9, "AttributeError: 'NoneType' object has no attribute 'host'  "),
        (10, " AttributeError: 'NoneType' object has no attribute 'host'"),
        (11, "CRITICAL:x"),
        (12, "ERROR:    Exception in ASGI application"),
        (9, "AttributeError: 'NoneType' object has no attribute 'host'  "),
    ]
    df = lines_df(spark, lines)
    levels = {r.level: r.lines for r in log_level_counts(df).collect()}
    assert levels == {"INFO": 5, "OTHER": 5, "CRITICAL": 1, "ERROR": 1}
    statuses = {r.status: r.lines for r in log_status_counts(df).collect()}
    assert statuses == {200: 1, 500: 1, 404: 1}
    assert sorted_rows(login_crash_counts(df)) == [("api-1", 1, 12)]


def test_tracebacks(spark):
    # Made-up tracebacks, one cut off, with another node's line in between.
    rows = [
        (1, "api-1", "ERROR:    Exception in ASGI application"),
        (2, "api-1", "Traceback (most recent call last):"),
        (3, "api-2", "INFO: other node in between"),
        (4, "api-1", "  File \"/srv/app/main.py\", line 28, in login"),
        (5, "api-1", "    client_ip = request.client.host"),
        (6, "api-1", "AttributeError: 'NoneType' object has no attribute 'host'"),
        (7, "api-1", "Traceback (most recent call last):"),
        (8, "api-1", "Traceback (most recent call last):"),
        (9, "api-1", "  File \"x\", line 1"),
        (10, "api-1", "ValueError: boom"),
        (10, "api-1", "ValueError: boom"),
        (11, "api-1", "  stray indented line"),
    ]
    df = spark.createDataFrame([(i, n, AT, line) for i, n, line in rows], LINES_DDL)
    got = {r.line_id: (r.frames, r.first_frame, r.last_frame, r.error_line, r.error_type)
           for r in group_tracebacks(df, bucket_lines=3).collect()}
    assert got == {
        2: (1, "File \"/srv/app/main.py\", line 28, in login",
            "File \"/srv/app/main.py\", line 28, in login",
            "AttributeError: 'NoneType' object has no attribute 'host'", "AttributeError"),
        7: (0, None, None, None, None),
        8: (1, "File \"x\", line 1", "File \"x\", line 1", "ValueError: boom", "ValueError"),
    }


def test_frames_and_kinds_of_error_lines(spark):
    # Made-up tracebacks, each followed by another kind of line.
    frames = ['  File "a.py", line 1, in f', "    call()", "", '  File "b.py", line 2, in g', "    raise X"]
    ends = {"KeyboardInterrupt": "KeyboardInterrupt", "a.b.Error:": "a.b.Error", "E: x: y": "E",
            "two words: x": None, "http://x": None, "INFO": None, "ERROR:    x": None, "E x": None}
    rows = [line for end in ends for line in ["Traceback (most recent call last):", *frames, end + " \r"]]
    df = spark.createDataFrame([(i, "api-1", AT, line) for i, line in enumerate(rows)], LINES_DDL)
    got = sorted(group_tracebacks(df, bucket_lines=4).collect(), key=lambda r: r.line_id)
    assert [(r.error_line, r.error_type) for r in got] == [
        (end if kind else None, kind) for end, kind in ends.items()]
    assert {(r.frames, r.first_frame, r.last_frame) for r in got} == {
        (2, 'File "a.py", line 1, in f', 'File "b.py", line 2, in g')}


def test_cut_off_traceback_has_no_error_line(spark):
    # Made-up log: the first traceback is cut off before its error line.
    lines = ["Traceback (most recent call last):", '  File "a.py", line 1, in f',
             'INFO:     10.0.0.1:1 - "GET /healthcheck HTTP/1.1" 200',
             "Traceback (most recent call last):", '  File "b.py", line 2, in g', "ValueError: x"]
    df = spark.createDataFrame([(i, "api-1", datetime(2024, 1, 1), line)
                                for i, line in enumerate(lines)],
                               "line_id bigint, node string, shipped_at timestamp_ntz, line string")
    got = {r.line_id: (r.frames, r.error_line) for r in group_tracebacks(df).collect()}
    assert got == {0: (1, None), 3: (1, "ValueError: x")}
