"""Gaps between the health checks of a node."""

from auditflow.operators.healthchecks import healthcheck_gaps

from tests.helpers import requests_df, sorted_rows, t


def test_gaps_and_restarts(spark):
    # Made-up health checks and process starts around the limits.
    checks = [
        ("2024-01-01 23:50:00", "api-1"), ("2024-01-01 23:55:00", "api-1"),  # exactly the limit
        ("2024-01-02 00:00:00.000001", "api-1"),                             # just over it
        ("2024-01-05 00:00:00", "api-1"),
        ("2024-01-01 00:00:00", "api-2"),
        ("2024-01-01 00:00:00", "api-9"), ("2024-01-01 01:00:00", "api-9"),
    ]
    rows = [(i, t(ts), "GET", "/healthcheck", None, node) for i, (ts, node) in enumerate(checks)]
    rows += [rows[1], (50, t("2024-01-03 00:00:00"), "get", "/healthcheck", None, "api-1"),
             (51, None, "GET", "/healthcheck", None, "api-1")]
    starts = spark.createDataFrame([
        (1, "api-1", t("2024-01-02 00:00:00.000001"), None),  # at the end of one, start of the next
        (2, "api-1", t("2024-01-03 00:00:00"), "crash"),
        (3, "api-1", t("2024-01-05 00:00:00"), "deploy"),
        (4, "api-1", t("2024-01-05 00:00:01"), "deploy"),
        (5, "api-2", t("2024-01-01 00:30:00"), "deploy"),
    ], "start_id bigint, node string, started_at timestamp_ntz, reason string")
    want = [
        ("api-1", t("2024-01-01 23:55:00"), t("2024-01-02 00:00:00.000001"), 1),
        ("api-1", t("2024-01-02 00:00:00.000001"), t("2024-01-05 00:00:00"), 2),
        ("api-9", t("2024-01-01 00:00:00"), t("2024-01-01 01:00:00"), 0),
    ]
    assert sorted_rows(healthcheck_gaps(requests_df(spark, rows), starts)) == want
