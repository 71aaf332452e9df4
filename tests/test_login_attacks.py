"""Networks, unusual hours and lost audit lines, against plain versions.

All requests and log lines here are made up for the tests.
"""

import ipaddress
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from auditflow.functions.addresses import address_digits
from auditflow.operators import silence
from auditflow.operators.anomalies import failure_rate_anomalies
from auditflow.operators.networks import failing_networks
from auditflow.operators.reconcile import reconcile_audit_log, restored_records
from auditflow.plans import jobs

from tests.helpers import requests_df, sorted_rows, t

LINES_DDL = "line_id bigint, node string, shipped_at timestamp_ntz, line string"
START = t("2024-01-01 00:00:00")


def logins(spark, rows):
    """Failed logins (ts, client_ip, node), each delivered twice."""
    return requests_df(spark, [(i, ts, "POST", "/login", ip, node)
                               for i, (ts, ip, node) in enumerate(rows) for _ in range(2)])


def warning(ts, ip, logger="auth"):
    return (f"WARNING:{logger}:TS={ts.isoformat()} LVL=WARNING EP=/login IP={ip} "
            "MSG=Tentativa de login malsucedida")


def test_addresses_in_every_spelling(spark):
    texts = ["192.0.2.1", " 10.0.0.255 ", "01.2.3.4", "1.2.3", "256.1.1.1", "1.2.3.4.5", "::", "::1", "1::",
             "2001:DB8::8:800:200C:417A", "2001:db8:0:0:8:800:200c:417a", "::ffff:192.0.2.7",
             "::FFFF:c000:207", "64:ff9b::192.0.2.33", "::1.2.3.4", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:8",
             "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1::2::3", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9", ":1:2", "1:",
             ":::", "12345::", "fe80::1%eth0", "::1.2.3", "::01.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", "testclient", "",
             "1.2.3.4, 5.6.7.8", "g::", "1:2:3:4::5:6:7:8", "0:0:0:0:0:0:0:0", "::1\n", None]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    got = {r.i: r.digits for r in rows.select("i", address_digits(F.col("text")).alias("digits")).collect()}
    for i, text in enumerate(texts):
        try:
            want = ipaddress.ip_address((text or "").strip(" "))
            want = (getattr(want, "ipv4_mapped", None) or want).packed.hex()
            want = None if "%" in text else want
        except ValueError:
            want = None
        assert got[i] == want, text


def plain_networks(addresses, share):
    known = [a.ipv4_mapped or a if a.version == 6 else a for a in map(ipaddress.ip_address, addresses)]
    left, out = list(range(len(known))), set()
    for v4, v6 in ((32, 128), (24, 64), (16, 48), (8, 32)):
        nets = [ipaddress.ip_network((a, v4 if a.version == 4 else v6), strict=False) for a in known]
        own = Counter(nets[i] for i in left)
        found = {net for net, n in own.items() if n >= share * len(known)}
        for net in found:
            inside = [a for a, other in zip(known, nets) if other == net]
            out.add((str(net), len(inside), own[net], len(set(inside))))
        left = [i for i in left if nets[i] not in found]
    return out


@pytest.mark.parametrize("share", [0.0, 0.01, 0.05, 0.4])
def test_failing_networks_equal_a_plain_count(spark, share):
    rng = random.Random(1)
    made_up = [f"10.1.{rng.randrange(4)}.{rng.randrange(256)}" for _ in range(200)]
    made_up += [f"203.0.113.{rng.randrange(256)}" for _ in range(60)] + ["198.51.100.7"] * 50
    made_up += [f"2001:db8:{rng.randrange(3):x}:{rng.randrange(2)}::{rng.randrange(999):x}" for _ in range(150)]
    made_up += ["2001:0DB8:0:0:0:0:0:1", "2001:db8::1", "::ffff:198.51.100.7", "::", "0:0:1::", "1:0:0:2::"]
    rows = logins(spark, [(START, ip, "api-1") for ip in [*made_up, "unknown", ""]])
    got = {tuple(r) for r in failing_networks(rows, share).collect()}
    assert got == plain_networks(made_up, share)


def test_no_networks_without_addresses(spark):
    assert failing_networks(logins(spark, [(START, "unknown", "api-1")])).collect() == []
    assert failing_networks(requests_df(spark, [])).collect() == []


def test_unusual_hours_equal_plain_medians(spark):
    rng = random.Random(2)
    times = []
    for hour in range(24 * 7 * 5):
        daily_peak = 12 if hour % 24 == 9 else rng.randrange(3)
        surge = 30 if hour in (100, 500) else 0
        times += [START + timedelta(hours=hour, seconds=i) for i in range(daily_peak + surge)]
    times.append(t("2023-10-01 01:30:00"))  # a lone week before
    rows = logins(spark, [(ts, "10.0.0.1", "api-1") for ts in times])
    counts = Counter(ts.replace(minute=0, second=0) for ts in times)
    weeks = {(hour - timedelta(days=hour.weekday())).date() for hour in counts}
    slots = defaultdict(list)
    every = [datetime.combine(week, datetime.min.time()) + timedelta(hours=h) for week in weeks for h in range(168)]
    for hour in every:
        slots[hour.weekday(), hour.hour].append(counts[hour])
    want = set()
    for hour in every:
        own = slots[hour.weekday(), hour.hour]
        apart = median(abs(n - median(own)) for n in own)
        if counts[hour] > median(own) + 6 * max(apart, 1):
            want.add((hour, counts[hour], float(median(own)), float(apart)))
    assert {tuple(r) for r in failure_rate_anomalies(rows).collect()} == want
    assert {START + timedelta(hours=100), START + timedelta(hours=500)} <= {row[0] for row in want}
    assert failure_rate_anomalies(requests_df(spark, [])).collect() == []


def plain_spells(steps, least):
    """Spells of (ts, failures, lost) steps by the definition, over all runs."""
    score = [2 * lost - failures for _, failures, lost in steps]
    runs = {}
    for a in range(len(steps)):
        for b in range(a, len(steps)):
            runs[a, b] = sum(score[a:b + 1])
    good = [(a, b) for (a, b), own in runs.items()
            if own > 0 and all(runs[a, i] > 0 for i in range(a, b)) and all(runs[i, b] > 0 for i in range(a + 1, b + 1))]
    return {(steps[a][0], steps[b][0], sum(s[1] for s in steps[a:b + 1]), sum(s[2] for s in steps[a:b + 1]))
            for a, b in good if runs[a, b] >= least
            and not any(c <= a and b <= d and (a, b) != (c, d) for c, d in good)}


@pytest.mark.parametrize("bucket_seconds", [3, 10, 10 ** 6])
def test_spells_equal_the_definition_whatever_the_buckets(spark, monkeypatch, bucket_seconds):
    rng = random.Random(3)
    nodes = {}
    for number in range(60):
        chance = rng.choice([0.2, 0.5, 0.6])
        nodes[f"api-{number}"] = [(START + timedelta(seconds=second), n, sum(rng.random() < chance for _ in range(n)))
                                  for second in range(40) if (n := rng.randrange(4))]
    rows = spark.createDataFrame([(node, *step) for node, steps in nodes.items() for step in steps],
                                 "node string, ts timestamp_ntz, failures bigint, lost bigint")
    monkeypatch.setattr(silence, "lost_lines", lambda *_: rows)
    got = defaultdict(set)
    for node, *spell in silence.audit_silence_spells(None, None, min_score=2, bucket_seconds=bucket_seconds).collect():
        got[node].add(tuple(spell))
    for node, steps in nodes.items():
        assert got[node] == plain_spells(steps, 2)


def test_spells_from_requests_and_lines(spark):
    times = [START + timedelta(minutes=i) for i in range(20)]
    rows = logins(spark, [(ts, "10.0.0.1", "api-1") for ts in times] + [(times[0], "10.0.0.1", "api-2")])
    lines = [(i, "api-1", ts, warning(ts, "10.0.0.1", "other" if i == 8 else "auth"))
             for i, ts in enumerate(times) if not 5 <= i < 12 or i == 8]
    got = silence.audit_silence_spells(rows, spark.createDataFrame(lines, LINES_DDL))
    assert sorted_rows(got) == [("api-1", times[5], times[11], 7, 7)]
    assert silence.audit_silence_spells(requests_df(spark, []), spark.createDataFrame([], LINES_DDL)).collect() == []


def test_differences_and_the_restored_log(spark, scratch):
    a, b, c = (START + timedelta(seconds=i) for i in range(3))
    rows = logins(spark, [(a, "10.0.0.1", "api-1"), (a, "10.0.0.1", "api-2"), (b, "", "api-1"), (c, "x", "api-1")])
    texts = [warning(a, "10.0.0.1"), warning(b, ""), warning(b, "") + " \r", warning(c, "y"),
             warning(c, "x", "other"), "WARNING:auth:TS=cut"]
    lines = spark.createDataFrame([(i, "api-1", a, text) for i, text in enumerate(texts) for _ in range(2)], LINES_DDL)
    assert sorted_rows(reconcile_audit_log(rows, lines)) == [
        (a, "10.0.0.1", 2, 1, 1, 0, "missing"), (b, "", 1, 2, 0, 1, "extra"),
        (c, "x", 1, 0, 1, 0, "missing"), (c, "y", 0, 1, 0, 1, "extra")]
    want = [(a, "10.0.0.1", "restored", warning(a, "10.0.0.1")), (a, "10.0.0.1", "written", warning(a, "10.0.0.1")),
            (b, "", "written", warning(b, "")), (c, "x", "restored", warning(c, "x")),
            (c, "y", "written", warning(c, "y"))]
    assert sorted_rows(restored_records(rows, lines)) == want
    for _ in range(2):  # a second run replaces the first
        stored = jobs.restore_audit_log(rows, lines, f"{scratch}/records", f"{scratch}/text")
        assert sorted_rows(stored) == want
        assert sorted(r.value for r in spark.read.text(f"{scratch}/text").collect()) == sorted(row[3] for row in want)
