"""Stored outputs: ingest, counters table, audit text folder, daily table."""

import os
from datetime import date

from pyspark.sql import functions as F

from auditflow.operators.counters import daily_counters
from auditflow.plans.jobs import (
    ingest_request_log, update_daily_counters, write_audit_log, write_counters)
from auditflow.operators.counters import service_counters
from auditflow.sources import read_requests, table_path

from tests.helpers import requests_df, sorted_rows


def test_ingest_is_idempotent_and_quarantines(spark, scratch, sf001):
    raw = read_requests(spark, table_path(sf001, "request_log"))
    first = sorted_rows(ingest_request_log(spark, raw, f"{scratch}/t", f"{scratch}/q"))
    again = sorted_rows(ingest_request_log(spark, raw, f"{scratch}/t", f"{scratch}/q"))
    assert first == again
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))
    valid = raw.where("ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL")
    assert len(ids) == valid.select("request_id").distinct().count()
    invalid = raw.count() - valid.count()
    assert spark.read.parquet(f"{scratch}/q").count() == invalid > 0


def test_counters_table_is_replaced(spark, scratch, sf001):
    raw = read_requests(spark, table_path(sf001, "request_log"))
    path = f"{scratch}/counters"
    write_counters(spark.createDataFrame([(1, 0, 1)], "requests bigint, errors bigint, "
                                         "failed_logins bigint"), path)
    write_counters(service_counters(raw), path)
    assert sorted_rows(spark.read.parquet(path)) == sorted_rows(service_counters(raw))


def test_audit_log_appends_and_returns_this_run(spark, scratch, sf001):
    raw = read_requests(spark, table_path(sf001, "request_log"))
    out = f"{scratch}/audit"
    first = write_audit_log(spark, raw, out).count()
    second = write_audit_log(spark, raw, out, "auth.v2")
    assert second.count() == first
    assert second.where(~F.col("line").startswith("WARNING:auth.v2:")).count() == 0
    assert spark.read.text(out).count() == 2 * first


def test_daily_table_revised_only_where_late_rows_land(spark, scratch, sf001):
    raw = read_requests(spark, table_path(sf001, "request_log"))
    late_day = date(2024, 2, 15)
    on_day = F.col("ts").cast("date") == F.lit(late_day)
    ledger, daily = f"{scratch}/ledger", f"{scratch}/daily"
    update_daily_counters(spark, raw.where(~on_day | F.col("ts").isNull()), ledger, daily)
    before = sorted(os.listdir(f"{daily}/version=0"))
    # The late rows of one day, delivered together with copies of earlier rows.
    late = raw.where(on_day).unionByName(raw.where(~on_day).limit(300))
    result = update_daily_counters(spark, late, ledger, daily)
    assert sorted_rows(result) == sorted_rows(daily_counters(raw))
    assert sorted(os.listdir(f"{daily}/version=0")) == before
    assert [r.day for r in spark.read.parquet(f"{daily}/version=1").collect()] == [late_day]
    # Running the same batch again changes nothing.
    again = update_daily_counters(spark, late, ledger, daily)
    assert sorted_rows(again) == sorted_rows(daily_counters(raw))


def test_versions_replace_remove_and_survive_a_stop(spark, scratch):
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    from auditflow.plans.tables import copy_latest, latest_rows, next_version, write_version
    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])
    path = f"{scratch}/table"
    assert next_version(spark, path) == 0
    # Made-up rows.
    write_version(spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], schema), path, 0)
    updates = spark.createDataFrame([("a", 10), ("d", 4)], schema)
    gone = spark.createDataFrame([("c",)], "k string")
    write_version(updates, path, 1, removed=gone)
    want = [("a", 10), ("b", 2), ("d", 4)]
    assert sorted_rows(latest_rows(spark, path, schema, ["k"])) == want
    assert sorted_rows(latest_rows(spark, path, schema, ["k"], before=1)) == [
        ("a", 1), ("b", 2), ("c", 3)]
    # A run that stopped half-way left part of its version; repeating it mends that.
    for name in os.listdir(f"{path}/version=1"):
        if name.endswith(".parquet"):
            os.remove(f"{path}/version=1/{name}")
            break
    write_version(updates, path, 1, removed=gone)
    assert sorted_rows(latest_rows(spark, path, schema, ["k"])) == want
    copy_latest(spark, path, f"{scratch}/copy", schema, ["k"])
    assert sorted_rows(latest_rows(spark, f"{scratch}/copy", schema, ["k"])) == want
    assert next_version(spark, f"{scratch}/copy") == 2


def test_ingest_without_valid_rows(spark, scratch):
    raw = requests_df(spark, [(1, None, "GET", "/healthcheck", None)])
    table = ingest_request_log(spark, raw, f"{scratch}/t", f"{scratch}/q")
    assert table.columns == raw.columns and table.count() == 0
