"""Reports on small request logs, with the expected rows written out.

All requests and process starts here are made up for the tests.
"""

from auditflow.operators.clients import failed_logins_by_node
from auditflow.operators.quality import request_log_checks
from auditflow.streaming.common import run_to_end
from auditflow.streaming.unhandled import read_unhandled_requests, stream_unhandled_requests

from tests.helpers import requests_df, sorted_rows, t

DAY = t("2024-01-01 10:00:00")
NEXT = t("2024-01-02 00:00:00")


def test_failed_logins_by_node(spark):
    rows = requests_df(spark, [
        (1, DAY, "POST", "/login", "10.0.0.1", "api-1"), (1, DAY, "POST", "/login", "10.0.0.1", "api-1"),
        (2, DAY, "POST", "/login", "10.0.0.1", "api-1"), (3, DAY, "POST", "/login", "", "api-1"),
        (4, NEXT, "POST", "/login", "10.0.0.1", "api-1"), (5, DAY, "POST", "/login", "10.0.0.2", "api-2"),
        (6, DAY, "POST", "/login", None, "api-2"), (7, DAY, "GET", "/login", "10.0.0.2", "api-2"),
        (8, None, "POST", "/login", "10.0.0.2", "api-2")])
    assert sorted_rows(failed_logins_by_node(rows)) == [
        (DAY.date(), "api-1", 3, 2), (DAY.date(), "api-2", 1, 1), (NEXT.date(), "api-1", 1, 1)]


def test_every_input_rule(spark):
    starts = spark.createDataFrame([(1, "api-1", DAY, None)],
                                   "start_id bigint, node string, started_at timestamp_ntz, reason string")
    rows = requests_df(spark, [
        (1, DAY, "GET", "/healthcheck", None, "api-1", DAY), (1, DAY, "GET", "/healthcheck", None, "api-1", DAY),
        (2, None, "GET", "/healthcheck", None, "api-1", DAY), (3, DAY, None, "/login", None, "api-1", DAY),
        (4, DAY, "POST", None, None, "api-1", DAY),
        (5, DAY, "POST", "/login", None, "api-1", t("2024-01-01 11:00:00")),  # just in time
        (6, DAY, "POST", "/register", None, "api-1", t("2024-01-01 11:00:00.000001")),
        (7, DAY, "POST", "/Login", "10.0.0.1", "api-9", DAY)])
    assert {r.rule: r.row_count for r in request_log_checks(rows, starts).collect()} == {
        "rows": 8, "repeated_rows": 1, "null_ts": 1, "null_method": 1, "null_path": 1, "late_rows": 1,
        "unhandled": 1, "login_without_client": 1, "unknown_node": 1}


def test_stream_of_unhandled_requests(spark, scratch):
    files = [[(1, DAY, "GET", "/login", "10.0.0.1"), (2, DAY, "GET", "/admin", None)],
             [(1, DAY, "GET", "/login", "10.0.0.1"), (3, DAY, "GET", "/login", "10.0.0.2"),
              (4, DAY, "POST", "/login", "10.0.0.2"), (5, NEXT, "GET", "/login", "10.0.0.1")]]
    for rows in files:
        requests_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/requests")
        run_to_end(stream_unhandled_requests(spark, f"{scratch}/requests", f"{scratch}/table",
                                             f"{scratch}/checkpoint"))
    assert sorted_rows(read_unhandled_requests(spark, f"{scratch}/table")) == [
        ("GET", "/admin", "no_route", 1, 0), ("GET", "/login", "wrong_method", 3, 2)]
