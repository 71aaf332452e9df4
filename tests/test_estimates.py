"""Approximate reports stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from auditflow.functions.time import seconds_between
from auditflow.operators.clients import (
    approx_distinct_clients_daily, failures_per_client, heavy_hitter_clients)
from auditflow.operators.delays import approx_arrival_delay_quantiles
from auditflow.operators.requests import handled_requests, one_per_request
from auditflow.sources import read_requests, table_path

from tests.conftest import data_dir


def _requests(spark, scale):
    return read_requests(spark, table_path(data_dir(scale), "request_log"))


def test_distinct_clients_within_bound(spark):
    for scale in ("sf0.01", "odd"):
        requests = _requests(spark, scale)
        exact = {r.day: (r.requests, r.clients) for r in handled_requests(requests)
                 .groupBy(F.col("ts").cast("date").alias("day"))
                 .agg(F.count("*").alias("requests"),
                      F.countDistinct("client_ip").alias("clients")).collect()}
        got = approx_distinct_clients_daily(requests).collect()
        assert len(got) == len(exact)
        for row in got:
            n, true = exact[row.day]
            assert row.requests == n
            if true < 20:
                assert abs(row.clients_estimate - true) <= 1
            else:
                assert abs(row.clients_estimate - true) <= 0.05 * true


def test_delay_quantiles_rank_bound(spark):
    requests = _requests(spark, "sf0.01")
    once = one_per_request(requests.where("ts IS NOT NULL AND method IS NOT NULL "
                                          "AND path IS NOT NULL"))
    delays = sorted(r.d for r in once.select(seconds_between("ts", "received_at")
                                             .alias("d")).collect())
    n = len(delays)
    got = approx_arrival_delay_quantiles(requests).orderBy("q").collect()
    assert [r.q for r in got] == [0.5, 0.9, 0.99, 0.999]
    previous = -math.inf
    for row in got:
        assert row.requests == n
        assert row.delay_estimate >= previous
        previous = row.delay_estimate
        ranks = [i + 1 for i, d in enumerate(delays) if abs(d - row.delay_estimate) < 1e-9]
        assert ranks, "estimate is not an actual delay"
        assert min(abs(r - row.q * n) for r in ranks) <= 0.001 * n + 1


def test_heavy_hitters_bounds(spark):
    requests = _requests(spark, "sf0.01")
    counts = {r.client_ip: r.failures for r in failures_per_client(requests).collect()}
    total = sum(counts.values())
    for share in (0.01, 0.05, 0.2):
        got = {r.client_ip: r.failures_estimate
               for r in heavy_hitter_clients(requests, share).collect()}
        for client, f in counts.items():
            if f >= share * total:
                assert client in got
            if f < share * total / 2:
                assert client not in got
        for client, estimate in got.items():
            assert counts[client] <= estimate <= counts[client] + 0.001 * total


def test_empty_inputs(spark):
    empty = _requests(spark, "sf0.01").limit(0)
    assert approx_arrival_delay_quantiles(empty).count() == 0
    assert heavy_hitter_clients(empty).count() == 0
    assert approx_distinct_clients_daily(empty).count() == 0
