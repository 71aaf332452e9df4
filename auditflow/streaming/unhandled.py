"""Streaming counts of requests that match no route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from auditflow.operators.requests import unhandled_reason, unhandled_rows
from auditflow.plans.tables import latest_rows, write_version
from auditflow.sources import stream_requests
from auditflow.streaming.common import start

STORED = StructType([
    StructField("method", StringType()),
    StructField("path", StringType()),
    StructField("client_ip", StringType()),
    StructField("requests", LongType()),
])


def stream_unhandled_requests(spark: SparkSession, source: str, table_path: str,
                              checkpoint: str, max_files_per_trigger: int | None = None,
                              trigger: dict | None = None) -> StreamingQuery:
    """Unmatched requests per exact (method, path), current as files arrive.

    Requests are counted once each, per client: that keeps the number of
    distinct clients exact without a growing set in any row of state.  Each
    micro-batch stores the counts it changed as a version of its own.
    """
    unhandled = unhandled_rows(stream_requests(spark, source, max_files_per_trigger))
    per_client = unhandled.groupBy("method", "path", "client_ip").agg(
        F.count(F.lit(1)).alias("requests"))

    def deliver(changed: DataFrame, batch_id: int) -> None:
        write_version(changed, table_path, batch_id)

    writer = per_client.writeStream.outputMode("update").foreachBatch(deliver)
    return start(writer, checkpoint, trigger)


def read_unhandled_requests(spark: SparkSession, table_path: str) -> DataFrame:
    """method, path, reason, requests and clients of the stored counts."""
    stored = latest_rows(spark, table_path, STORED, ["method", "path", "client_ip"])
    return (stored.groupBy("method", "path")
            .agg(F.sum("requests").alias("requests"), F.count("client_ip").alias("clients"))
            .select("method", "path", unhandled_reason().alias("reason"), "requests", "clients"))
