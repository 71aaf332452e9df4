"""Selecting and de-duplicating request rows.

The proxy can deliver a request more than once; its copies are identical
rows with the same ``request_id``.  Every operator counts a request once.
Filters run before the de-duplication: copies are identical, so filtering
first gives the same answer while shuffling fewer rows and letting the
filter reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions.routes import (
    ROUTE_PATHS, is_failed_login, is_handled, is_valid)


def valid_requests(requests: DataFrame) -> DataFrame:
    """Rows with a time, a method and a path; the others are unusable."""
    return requests.where(is_valid())


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Rows missing the time, the method or the path (quarantined rows)."""
    return requests.where(~is_valid())


def one_per_request(requests: DataFrame) -> DataFrame:
    """Keep one row per ``request_id``.

    Copies of a request are identical rows, so in batch the whole
    (already narrowed) row is de-duplicated: that plans as a hash aggregate
    with a partial step before the shuffle, while de-duplicating on the id
    alone would carry the other columns through ``first()``, which forces
    a sort-based aggregate once a string column is involved.  A stream
    de-duplicates on the id alone, so its state holds only the ids.
    """
    return one_per_key(requests, "request_id")


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for inputs whose rows sharing a key are identical."""
    if df.isStreaming:
        return df.dropDuplicates([key])
    return df.distinct()


def handled_requests(requests: DataFrame) -> DataFrame:
    """Requests that reach one of the three routes, once each."""
    cols = ["request_id", "ts", "method", "path", "client_ip"]
    return one_per_request(requests.where(is_valid() & is_handled()).select(*cols))


def failed_logins(requests: DataFrame) -> DataFrame:
    """Every failed login with its time and client host, once per request."""
    picked = requests.where(is_valid() & is_failed_login())
    return one_per_request(picked.select("request_id", "ts", "client_ip"))


def flagged_handled(requests: DataFrame, *extra: str) -> DataFrame:
    """Handled requests, once each, with a 0/1 ``failed`` flag.

    Only ``request_id``, ``failed`` and the ``extra`` columns are carried
    through the de-duplication shuffle.
    """
    picked = requests.where(is_valid() & is_handled())
    flagged = picked.select(
        "request_id", *extra,
        F.when(F.col("client_ip").isNotNull() & (F.col("path") == "/login"), 1)
         .otherwise(0).alias("failed"))
    return one_per_request(flagged)


def unhandled_rows(requests: DataFrame) -> DataFrame:
    """Valid requests that match no route, once each."""
    picked = requests.where(is_valid() & ~is_handled())
    return one_per_request(picked.select("request_id", "method", "path", "client_ip"))


def unhandled_reason() -> Column:
    """'wrong_method' for a route path used with another method, else 'no_route'."""
    return F.when(F.col("path").isin(*ROUTE_PATHS), "wrong_method").otherwise("no_route")


def unhandled_requests(requests: DataFrame) -> DataFrame:
    """What reaches the service without matching a route, per exact pair.

    ``clients`` counts distinct non-null client strings, compared exactly.
    """
    counted = unhandled_rows(requests).groupBy("method", "path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("client_ip").alias("clients"))
    return counted.select("method", "path", unhandled_reason().alias("reason"),
                          "requests", "clients")
