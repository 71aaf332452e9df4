"""Streaming counters: service totals, hourly windows, per-process totals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditflow.operators.counters import counter_columns, hourly_counters
from auditflow.operators.processes import (
    assign_to_processes, process_lifetimes, with_all_processes)
from auditflow.operators.requests import flagged_handled
from auditflow.plans.jobs import write_counters
from auditflow.plans.tables import latest_rows, overwrite, write_version
from auditflow.schema import HOURLY_COUNTERS
from auditflow.sources import stream_requests
from auditflow.sources.fs import exists
from auditflow.streaming.common import start

BatchCallback = Callable[[DataFrame, int], None]


def stream_counters(spark: SparkSession, source: str, counters_path: str,
                    checkpoint: str, on_batch: BatchCallback | None = None,
                    max_files_per_trigger: int | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep the one-row counters table current as request files arrive.

    The query de-duplicates handled requests by request_id (state), keeps
    the running totals (state), and emits the complete one-row total every
    micro-batch.  Each snapshot replaces the stored row, so replaying a
    micro-batch after a failure is harmless.  ``on_batch`` receives every
    snapshot as well.
    """
    if not exists(spark, counters_path):
        zero = F.lit(0).cast("long")
        write_counters(spark.range(1).select(zero.alias("requests"), zero.alias("errors"),
                                             zero.alias("failed_logins")), counters_path)
    requests = stream_requests(spark, source, max_files_per_trigger)
    totals = flagged_handled(requests).agg(*counter_columns())

    def deliver(snapshot: DataFrame, batch_id: int) -> None:
        snapshot = snapshot.persist()  # else each use computes the stateful batch again
        write_counters(snapshot, counters_path)
        if on_batch is not None:
            on_batch(snapshot, batch_id)
        snapshot.unpersist()

    writer = totals.writeStream.outputMode("complete").foreachBatch(deliver)
    return start(writer, checkpoint, trigger)


def stream_hourly_counters(spark: SparkSession, source: str, table_path: str,
                           checkpoint: str, max_files_per_trigger: int | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Counters per one-hour window of request time, late rows included.

    Update mode emits the new totals of every window a micro-batch changed;
    those rows are stored as a version of their own.  Window state is never
    dropped, so a row however late still counts.
    """
    requests = stream_requests(spark, source, max_files_per_trigger)
    windows = hourly_counters(flagged_handled(requests, "ts"))

    def deliver(changed: DataFrame, batch_id: int) -> None:
        write_version(changed, table_path, batch_id)

    writer = windows.writeStream.outputMode("update").foreachBatch(deliver)
    return start(writer, checkpoint, trigger)


def read_hourly_counters(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_rows(spark, table_path, HOURLY_COUNTERS, ["window_start"])


def stream_process_counters(spark: SparkSession, source: str,
                            process_starts: DataFrame, table_path: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            trigger: dict | None = None) -> StreamingQuery:
    """Per-process counters, current as request files arrive.

    ``process_starts`` is a static table joined to the stream.  The complete
    per-process totals are at most one row per process, and each snapshot
    replaces the stored table, with zeros for processes that served nothing.  The process
    starts are read as they are when the query starts; restart the query
    to pick up new processes.
    """
    lifetimes = process_lifetimes(process_starts)
    requests = stream_requests(spark, source, max_files_per_trigger)
    assigned = assign_to_processes(flagged_handled(requests, "ts", "node"), lifetimes)
    totals = assigned.groupBy("start_id").agg(*counter_columns())

    def deliver(snapshot: DataFrame, batch_id: int) -> None:
        overwrite(with_all_processes(snapshot, lifetimes).repartition(1), table_path)

    writer = totals.writeStream.outputMode("complete").foreachBatch(deliver)
    return start(writer, checkpoint, trigger)
