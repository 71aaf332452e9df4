"""Streaming audit output: audit lines from requests, records from logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditflow.functions.audit import DEFAULT_LOGGER, LEVEL_PREFIX, parse_audit_columns
from auditflow.operators.audit import audit_lines
from auditflow.operators.requests import failed_logins
from auditflow.schema import AUDIT_RECORDS, LOG_LINES
from auditflow.sources import stream_log_lines, stream_requests
from auditflow.streaming.common import start


def stream_audit_log(spark: SparkSession, source: str, out: str, checkpoint: str,
                     logger_name: str = DEFAULT_LOGGER,
                     max_files_per_trigger: int | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append one audit line per failed login as request files arrive.

    Failed logins are de-duplicated by request_id with checkpointed state,
    and the text file sink commits each micro-batch exactly once through
    its own log, so a restart neither loses nor repeats a line.  A late row
    is written when it arrives.
    """
    requests = stream_requests(spark, source, max_files_per_trigger)
    lines = audit_lines(failed_logins(requests), logger_name).select("line")
    writer = lines.writeStream.format("text").outputMode("append").option("path", out)
    return start(writer, checkpoint, trigger)


def stream_parse_audit_lines(spark: SparkSession, source: str, table_path: str,
                             quarantine_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Parse shipped 'WARNING:' lines into the stored audit table.

    Lines are de-duplicated by line_id in state.  Each micro-batch writes
    its records and its quarantined lines into folders named after the
    batch id, replacing them if the batch is replayed, so both outputs stay
    exact across failures and restarts.
    """
    lines = stream_log_lines(spark, source, max_files_per_trigger)
    parsed = parse_audit_columns(lines.where(F.col("line").startswith(LEVEL_PREFIX)))
    once = parsed.select(
        "line_id", "node", "shipped_at", "logger", "ts", "client_ip", "is_audit",
        F.when(~F.col("is_audit"), F.col("line")).alias("line")).dropDuplicates(["line_id"])

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        (batch.where("is_audit").select(*[f.name for f in AUDIT_RECORDS.fields])
         .write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}"))
        (batch.where(~F.col("is_audit")).select(*[f.name for f in LOG_LINES.fields])
         .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}"))
        batch.unpersist()

    writer = once.writeStream.outputMode("append").foreachBatch(deliver)
    return start(writer, checkpoint, trigger)


def read_audit_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored audit records, without the batch folders' column."""
    return (spark.read.parquet(table_path)
            .select(*[f.name for f in AUDIT_RECORDS.fields]))
