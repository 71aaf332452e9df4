"""Assigning requests to the service process that served them."""

from auditflow.operators.joins import mark_known
from auditflow.operators.processes import (
    assign_to_processes, per_process_counters, process_lifetimes)
from auditflow.sources import read_process_starts, read_requests, table_path

from tests.helpers import requests_df, sorted_rows, t

STARTS_DDL = "start_id bigint, node string, started_at timestamp_ntz, reason string"


def test_lifetimes_ties_and_unknown_nodes(spark):
    # Made-up process starts and requests around their boundaries.
    starts = spark.createDataFrame([
        (1, "api-1", t("2024-01-01 00:00:00"), "deploy"),
        (2, "api-1", t("2024-01-02 00:00:00"), "crash"),
        (3, "api-1", t("2024-01-02 00:00:00"), None),     # same time: larger id wins
        (4, "api-2", t("2024-01-01 12:00:00"), "deploy"),
    ], STARTS_DDL)
    rows = [
        (1, t("2023-12-31 23:59:59"), "GET", "/healthcheck", "10.0.0.1", "api-1"),  # before
        (2, t("2024-01-01 00:00:00"), "POST", "/login", "10.0.0.1", "api-1"),
        (3, t("2024-01-01 23:59:59.999999"), "POST", "/login", None, "api-1"),
        (4, t("2024-01-02 00:00:00"), "POST", "/login", "10.0.0.2", "api-1"),
        (4, t("2024-01-02 00:00:00"), "POST", "/login", "10.0.0.2", "api-1"),
        (5, t("2024-03-01 00:00:00"), "POST", "/register", None, "api-1"),
        (6, t("2024-01-05 00:00:00"), "GET", "/healthcheck", None, "api-9"),        # unknown
        (7, t("2024-01-05 00:00:00"), "GET", "/nope", None, "api-2"),               # unhandled
        (8, t("2024-01-01 12:00:00"), "POST", "/login", "", "api-2"),
    ]
    want = [
        (1, "api-1", t("2024-01-01 00:00:00"), 2, 0, 1),
        (2, "api-1", t("2024-01-02 00:00:00"), 0, 0, 0),
        (3, "api-1", t("2024-01-02 00:00:00"), 2, 0, 1),
        (4, "api-2", t("2024-01-01 12:00:00"), 1, 0, 1),
    ]
    requests = requests_df(spark, rows)
    assert sorted_rows(per_process_counters(requests, starts)) == want


def test_a_clock_far_ahead_costs_nothing(spark):
    # Made-up requests, one with a wrong clock.
    starts = spark.createDataFrame([(i, f"api-{i}", t("2024-01-01 00:00:00"), None) for i in range(50)],
                                   STARTS_DDL)
    requests = requests_df(spark, [(1, t("2024-01-03 00:00:00"), "GET", "/healthcheck", None, "api-1"),
                                   (2, t("9999-12-31 00:00:00"), "GET", "/healthcheck", None, "api-1")])
    days = process_lifetimes(starts)
    assert assign_to_processes(requests, days).count() == 2
    counters = per_process_counters(requests, starts)
    assert {r.start_id: r.requests for r in counters.collect()} == {i: 2 * (i == 1) for i in range(50)}


def test_joins_do_not_depend_on_broadcasts(spark, sf001):
    requests = read_requests(spark, table_path(sf001, "request_log"))
    starts = read_process_starts(spark, table_path(sf001, "process_starts"))
    key = "spark.sql.autoBroadcastJoinThreshold"
    # Made-up requests from a known and an unknown node.
    two = requests_df(spark, [(1, t("2024-01-01 00:00:00"), "GET", "/healthcheck", None, "api-1"),
                              (2, t("2024-01-01 00:00:00"), "GET", "/healthcheck", None, "api-x")])
    counters = []
    for threshold in ("-1", "10m"):
        spark.conf.set(key, threshold)
        try:
            counters.append(sorted_rows(per_process_counters(requests, starts)))
            marked = mark_known(two, starts.select("node"), "node", "known").collect()
        finally:
            spark.conf.unset(key)
        assert sorted((r.request_id, r.known) for r in marked) == [(1, True), (2, False)]
    assert counters[0] == counters[1]
    assert sum(r[3] for r in counters[0]) > 0
