"""Burst detection against a brute-force sessionizer."""

import random
from datetime import timedelta

from auditflow.operators.bursts import failure_runs, login_bursts
from auditflow.operators.requests import failed_logins
from auditflow.sources import read_requests, table_path

from tests.helpers import requests_df, sorted_rows, t


def brute_force(failures, gap_seconds, min_attempts):
    """Sort each client's times and cut wherever the step exceeds the gap."""
    by_client = {}
    for client, ts in failures:
        by_client.setdefault(client, []).append(ts)
    out = []
    for client, times in by_client.items():
        times.sort()
        start = prev = times[0]
        count = 1
        for ts in times[1:]:
            if (ts - prev).total_seconds() > gap_seconds:
                if count >= min_attempts:
                    out.append((client, start, prev, count))
                start, count = ts, 0
            count += 1
            prev = ts
        if count >= min_attempts:
            out.append((client, start, prev, count))
    return sorted(out, key=repr)


def test_edges_of_the_gap(spark):
    # Made-up failures of one client around the gap boundary.
    base = t("2024-01-01 00:58:00")
    times = [base, base + timedelta(seconds=300),            # exactly gap: same burst
             base + timedelta(seconds=300),                   # tie
             base + timedelta(seconds=600, microseconds=1)]   # just over: new burst
    rows = [(i, ts, "POST", "/login", "198.51.100.7") for i, ts in enumerate(times)]
    got = sorted_rows(login_bursts(requests_df(spark, rows), 300, 1))
    assert got == [("198.51.100.7", base, base + timedelta(seconds=300), 3),
                   ("198.51.100.7", times[3], times[3], 1)]


def test_random_timelines_with_a_hot_client(spark):
    rng = random.Random(7)
    rows, failures = [], []
    start = t("2024-01-01 00:00:00")
    request_id = 0
    # One made-up client with a long, dense timeline crossing many buckets,
    # plus several sparse ones; some times repeat exactly.
    for client, n, spread in [("203.0.113.7", 3000, 40), ("10.0.0.1", 200, 400),
                              ("10.0.0.2", 50, 90), ("2001:db8::a", 120, 310)]:
        ts = start
        for _ in range(n):
            ts = ts + timedelta(seconds=rng.choice([0, rng.randint(1, spread)]),
                                microseconds=rng.randint(0, 999999))
            request_id += 1
            rows.append((request_id, ts, "POST", "/login", client))
            failures.append((client, ts))
    # Repeated deliveries and rows that are not failures.
    rows += rows[:50]
    rows.append((10**9, start, "POST", "/login", None))
    rng.shuffle(rows)
    df = requests_df(spark, rows)
    for gap, min_attempts in [(300, 20), (60, 2), (3600, 1), (1, 1)]:
        got = sorted_rows(login_bursts(df, gap, min_attempts))
        assert got == brute_force(failures, gap, min_attempts), (gap, min_attempts)


def test_matches_brute_force_on_table(spark, sf001):
    requests = read_requests(spark, table_path(sf001, "request_log"))
    failures = [(r.client_ip, r.ts) for r in failed_logins(requests).collect()]
    got = sorted_rows(login_bursts(requests))
    assert got == brute_force(failures, 300, 20)
    assert len(got) > 0


def test_runs_cover_every_failure(spark, sf001):
    requests = read_requests(spark, table_path(sf001, "request_log"))
    failures = failed_logins(requests)
    runs = failure_runs(failures, 300)
    assert runs.agg({"attempts": "sum"}).collect()[0][0] == failures.count()


def test_times_far_from_1970(spark):
    # Made-up failures after 2038.
    rows = [(i, t("2039-05-01 10:00:00") + timedelta(seconds=i), "POST", "/login", "10.0.0.1")
            for i in range(20)]
    assert sorted_rows(login_bursts(requests_df(spark, rows))) == [
        ("10.0.0.1", t("2039-05-01 10:00:00"), t("2039-05-01 10:00:19"), 20)]


def test_delay_of_seventy_years(spark):
    from auditflow.operators.delays import late_arrivals_by_node
    # Made-up requests: one late by decades, one by exactly an hour, one repeated.
    rows = [(1, t("1950-01-01 00:00:00"), "GET", "/healthcheck", None, "a", t("2024-01-01 00:00:00")),
            (2, t("2024-01-01 00:00:00"), "GET", None, None, "a", t("2024-01-01 01:00:00")),
            (3, t("2024-01-01 00:00:00"), "GET", "/x", None, "b", t("2024-01-01 01:00:01")),
            (3, t("2024-01-01 00:00:00"), "GET", "/x", None, "b", t("2024-01-01 01:00:01"))]
    assert sorted_rows(late_arrivals_by_node(requests_df(spark, rows))) == [
        ("a", t("1950-01-01 00:00:00").date(), 1, 1), ("b", t("2024-01-01 00:00:00").date(), 1, 1)]
