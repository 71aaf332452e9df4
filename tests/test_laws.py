"""Relations that must hold between the reports on the same input."""

import pytest
from pyspark.sql import functions as F

from auditflow.operators.audit import audit_lines
from auditflow.operators.clients import failed_logins_by_client, top_failing_clients
from auditflow.operators.counters import daily_counters, route_counters, service_counters
from auditflow.operators.logs import log_level_counts, login_crash_counts
from auditflow.operators.processes import per_process_counters
from auditflow.operators.quality import request_log_checks
from auditflow.operators.requests import failed_logins, handled_requests, unhandled_requests
from auditflow.sources import read_log_lines, read_process_starts, read_requests, table_path

from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return data_dir(request.param)


def _sum(df, col):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).collect()[0][0]


def test_counter_laws(spark, tables):
    requests = read_requests(spark, table_path(tables, "request_log"))
    starts = read_process_starts(spark, table_path(tables, "process_starts"))
    total = service_counters(requests).collect()[0]
    assert total.errors == 0
    assert 0 <= total.failed_logins <= total.requests
    assert handled_requests(requests).count() == total.requests
    assert failed_logins(requests).count() == total.failed_logins
    assert audit_lines(failed_logins(requests)).count() == total.failed_logins
    routes = route_counters(spark, requests)
    assert _sum(routes, "requests") == total.requests
    assert _sum(routes, "failed_logins") == total.failed_logins
    daily = daily_counters(requests)
    assert (_sum(daily, "requests"), _sum(daily, "failed_logins")) == \
        (total.requests, total.failed_logins)
    valid_ids = (requests.where("ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL")
                 .select("request_id").distinct().count())
    assert _sum(unhandled_requests(requests), "requests") + total.requests == valid_ids
    assert _sum(per_process_counters(requests, starts), "requests") <= total.requests
    assert _sum(failed_logins_by_client(requests), "failures") == total.failed_logins
    checks = {r.rule: r.row_count for r in request_log_checks(requests, starts).collect()}
    assert checks["rows"] == requests.count()
    assert checks["unhandled"] >= _sum(unhandled_requests(requests), "requests")


def test_ranking_laws(spark, tables):
    requests = read_requests(spark, table_path(tables, "request_log"))
    top = top_failing_clients(requests, 10).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(a.failures >= b.failures for a, b in zip(top, top[1:]))
    by_client = failed_logins_by_client(requests)
    assert by_client.where("first_ts > last_ts").count() == 0


def test_log_laws(spark, tables):
    lines = read_log_lines(spark, table_path(tables, "log_lines"))
    distinct_ids = lines.select("line_id").distinct().count()
    assert _sum(log_level_counts(lines), "lines") == distinct_ids
    assert login_crash_counts(lines).where("crashes > lines").count() == 0
    assert _sum(login_crash_counts(lines), "lines") == distinct_ids
