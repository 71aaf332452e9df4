"""Lockout replays and log templates, against plain versions.

All requests and log lines here are made up for the tests.
"""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from auditflow.operators.lockouts import lockout_replay
from auditflow.operators.templates import log_templates

from tests.helpers import requests_df, sorted_rows, t

START = t("2024-01-01 00:00:00")


def logins(spark, rows):
    """Failed logins (ts, client_ip), each delivered twice."""
    return requests_df(spark, [(i, ts, "POST", "/login", ip) for i, (ts, ip) in enumerate(rows) for _ in range(2)])


def plain_locks(rows, most, window, lock):
    """Locks by the rule, one failure after the other."""
    times = defaultdict(list)
    for ts, ip in rows:
        times[ip].append(ts)
    out = []
    for ip, own in times.items():
        counted, until = [], None
        for ts in sorted(own):
            if until is not None and ts < until:
                out[-1][3] += 1
                continue
            counted = [*counted, ts][-most:]
            if len(counted) == most and ts - counted[0] <= timedelta(seconds=window):
                until = ts + timedelta(seconds=lock)
                out.append([ip, ts, until, 0])
                counted = []
    return sorted(map(tuple, out), key=repr)


@pytest.mark.parametrize("most, window, lock, bucket", [
    (5, 300, 900, 86_400), (3, 20, 50, 1), (3, 20, 50, 200), (1, 0, 7, 10), (4, 0, 30, 40), (2, 90, 5, 100)])
def test_locks_equal_the_rule_whatever_the_buckets(spark, most, window, lock, bucket):
    rng = random.Random(most * 1000 + window)
    rows = []
    for client in range(40):
        ts = START - timedelta(seconds=rng.randrange(100))
        for _ in range(rng.choice([1, 4, 60, 300])):
            ts += timedelta(seconds=rng.choice([0, 0, 1, 2, 7, 20, 0.000001, rng.choice([50, 900, 4000])]))
            rows.append((ts, f"10.0.0.{client}"))
    rng.shuffle(rows)
    want = plain_locks(rows, most, window, lock)
    assert len(want) > 20
    assert sorted_rows(lockout_replay(logins(spark, rows), most, window, lock, bucket)) == want


def test_a_lock_refuses_failures_in_the_next_bucket(spark):
    late = t("2024-01-01 23:59:00")
    rows = [(late + timedelta(seconds=i), "") for i in range(5)] + [
        (late + timedelta(seconds=s), "") for s in (100, 903, 904, 905, 906, 907)]
    got = sorted_rows(lockout_replay(logins(spark, rows)))
    first = late + timedelta(seconds=4)
    assert got == [("", first, first + timedelta(seconds=900), 2)]


def test_no_locks_without_failures(spark):
    assert lockout_replay(requests_df(spark, [])).collect() == []
    assert lockout_replay(requests_df(spark, [(1, START, "POST", "/login", None), (2, None, "POST", "/login", "x")]),
                          max_failures=1).collect() == []
    with pytest.raises(ValueError):
        lockout_replay(requests_df(spark, []), lock_seconds=0)


def test_templates_keep_words_that_many_lines_share(spark):
    texts = ["user 17 in", "user  18\tin", " user 19 out\r", "user 17", "", " \t", "In 17", "a\xa0b <*>"]
    rows = [(i, "api-1", START + timedelta(seconds=i), text) for i, text in enumerate(texts) for _ in range(2)]
    lines = spark.createDataFrame(rows, "line_id bigint, node string, shipped_at timestamp_ntz, line string")

    def at(second):
        return START + timedelta(seconds=second)

    assert sorted_rows(log_templates(lines, 0.25)) == sorted([
        ("user 17 in", 1, at(0), at(0)), ("user <*> in", 1, at(1), at(1)), ("user <*> <*>", 1, at(2), at(2)),
        ("user 17", 1, at(3), at(3)), ("", 2, at(4), at(5)), ("<*> 17", 1, at(6), at(6)),
        ("<*> <*>", 1, at(7), at(7))], key=repr)
    assert log_templates(lines.limit(0)).collect() == []
    with pytest.raises(ValueError):
        log_templates(lines, 0)
