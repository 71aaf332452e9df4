"""Streaming per-client failed-login totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    LongType, StringType, StructField, StructType, TimestampNTZType)

from auditflow.operators.requests import failed_logins
from auditflow.plans.tables import latest_rows, write_version
from auditflow.sources import stream_requests
from auditflow.streaming.common import start

STORED = StructType([
    StructField("client_ip", StringType()),
    StructField("failures", LongType()),
    StructField("first_ts", TimestampNTZType()),
    StructField("last_ts", TimestampNTZType()),
])


def stream_failed_logins_by_client(spark: SparkSession, source: str, table_path: str,
                                   checkpoint: str, max_files_per_trigger: int | None = None,
                                   trigger: dict | None = None) -> StreamingQuery:
    """Failures, first and last attempt per client, current as files arrive.

    Failed logins are de-duplicated by request_id in state; the per-client
    aggregate (partial before its shuffle, so a busy client is cheap) runs
    in update mode, and each micro-batch stores the clients it changed as a
    version of its own.
    """
    failures = failed_logins(stream_requests(spark, source, max_files_per_trigger))
    per_client = failures.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))

    def deliver(changed: DataFrame, batch_id: int) -> None:
        write_version(changed, table_path, batch_id)

    writer = per_client.writeStream.outputMode("update").foreachBatch(deliver)
    return start(writer, checkpoint, trigger)


def read_failed_logins_by_client(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_rows(spark, table_path, STORED, ["client_ip"])
