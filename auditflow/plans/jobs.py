"""Batch jobs with stored outputs.

Each job takes its input as a DataFrame or a path, and the folders it
writes to as arguments.  None of them deletes anything it did not create.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType)

from auditflow.functions.audit import DEFAULT_LOGGER, audit_line
from auditflow.functions.routes import is_handled, is_valid
from auditflow.functions.time import day_of
from auditflow.operators.audit import audit_records
from auditflow.operators.counters import counter_columns
from auditflow.operators.reconcile import restored_records
from auditflow.operators.requests import (
    failed_logins, flagged_handled, invalid_requests, one_per_request, valid_requests)
from auditflow.plans.tables import (
    balanced, latest_rows, next_version, overwrite, partition_filter, read_or_empty,
    write_version)
from auditflow.schema import AUDIT_RECORDS, DAILY_COUNTERS, REQUEST_LOG
from auditflow.sources.fs import data_files

REQUEST_COLUMNS = [field.name for field in REQUEST_LOG.fields]


# Stored 'WARNING:' lines, partitioned by is_audit.
WARNING_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("node", StringType()),
    StructField("shipped_at", TimestampNTZType()),
    StructField("logger", StringType()),
    StructField("ts", TimestampNTZType()),
    StructField("client_ip", StringType()),
    StructField("line", StringType()),
    StructField("is_audit", BooleanType()),
])


def store_warning_lines(classified: DataFrame, path: str) -> None:
    """Store parsed 'WARNING:' lines, split into records and quarantine.

    One write, partitioned by ``is_audit``, so the lines are parsed once.
    """
    overwrite(classified, path, ["is_audit"])


def read_audit_records(spark: SparkSession, path: str) -> DataFrame:
    """The audit records stored by ``store_warning_lines``."""
    stored = spark.read.schema(WARNING_LINES).parquet(path)
    return stored.where(F.col("is_audit")).select(
        *[field.name for field in AUDIT_RECORDS.fields])


def read_quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """The malformed 'WARNING:' lines stored by ``store_warning_lines``."""
    stored = spark.read.schema(WARNING_LINES).parquet(path)
    return stored.where(~F.col("is_audit")).select("line_id", "node", "shipped_at", "line")


def write_counters(counters: DataFrame, path: str) -> None:
    """Store the one-row counters table, replacing its previous value."""
    overwrite(counters.coalesce(1), path)


def write_audit_log(spark: SparkSession, requests: DataFrame, path: str,
                    logger_name: str = DEFAULT_LOGGER) -> DataFrame:
    """Append one audit text line per failed login to the folder ``path``.

    Lines of earlier runs stay in place.  Returns the lines this run wrote,
    read back from the files it added.
    """
    return append_audit_lines(spark, audit_records(failed_logins(requests)), path, logger_name)


def append_audit_lines(spark: SparkSession, audit: DataFrame, path: str,
                       logger_name: str = DEFAULT_LOGGER) -> DataFrame:
    """Append the prefixed line of each audit record to the text folder ``path``.

    ``audit`` holds audit records (at least a ``message`` column).  Returns
    the lines this run wrote, read back from the files it added.
    """
    before = data_files(spark, path)
    lines = audit.select(audit_line(F.col("message"), logger_name).alias("line"))
    lines.write.mode("append").text(path)
    added = sorted(data_files(spark, path) - before)
    if not added:
        return spark.createDataFrame([], "line string")
    return spark.read.text(added).withColumnRenamed("value", "line")


def restore_audit_log(requests: DataFrame, lines: DataFrame, records_path: str, text_path: str,
                      logger_name: str = DEFAULT_LOGGER) -> DataFrame:
    """Write the complete audit log, as a table and as text with one line a record.

    Both are replaced on every run.  Returns the stored table.
    """
    overwrite(restored_records(requests, lines, logger_name), records_path)
    stored = requests.sparkSession.read.parquet(records_path)
    stored.select("line").write.mode("overwrite").text(text_path)
    return stored


def ingest_request_log(spark: SparkSession, requests: DataFrame, table_path: str,
                       quarantine_path: str) -> DataFrame:
    """Write the stored request table: valid rows, one per request_id.

    Rows without a time, method or path go to ``quarantine_path``.  Both
    outputs are replaced on every run, so a rerun gives the same table.
    The table is partitioned by the request's day so later jobs read only
    the days they need.
    """
    overwrite(invalid_requests(requests), quarantine_path)
    clean = one_per_request(valid_requests(requests)).withColumn("day", day_of("ts"))
    overwrite(balanced(clean, ["day"]), table_path, ["day"])
    return spark.read.schema(REQUEST_LOG).parquet(table_path).select(*REQUEST_COLUMNS)


# The ledger of counted requests behind the daily table: one row per handled
# request, partitioned by its day.
LEDGER = StructType([
    StructField("request_id", LongType()),
    StructField("failed", IntegerType()),
    StructField("day", DateType()),
])


def update_daily_counters(spark: SparkSession, requests: DataFrame,
                          ledger_path: str, daily_path: str) -> DataFrame:
    """Fold a batch of request rows into the stored daily counters table.

    ``requests`` may be the whole log or only new files, late rows
    included.  A request counts on the day of its ``ts``, once, however
    often it is delivered: the ledger keeps the request_ids already counted
    per day, and since the copies of a request share its ``ts``, a copy can
    only collide within its own day.  Only the days that gain new requests
    are recounted and written; copies of counted requests change nothing.

    The daily table is written before the ledger grows.  If the job stops
    in between, a rerun finds the same new requests, recounts the same days
    to the same values and then records them, so a rerun is always safe.
    """
    batch = (flagged_handled(requests, "ts")
             .select("request_id", F.col("failed").cast("int").alias("failed"),
                     day_of("ts").alias("day")))
    # The days a batch can touch, from a cheap scan: de-duplication does not
    # change which days occur.
    batch_days = (requests.where(is_valid() & is_handled())
                  .select(day_of("ts").alias("day")))
    ledger = read_or_empty(spark, ledger_path, LEDGER)
    fresh = batch.join(ledger.where(partition_filter(batch_days, ["day"])),
                       on=["day", "request_id"], how="left_anti").persist()
    recounted = (ledger.where(partition_filter(fresh, ["day"])).unionByName(fresh)
                 .groupBy("day").agg(*counter_columns()))
    write_version(recounted, daily_path, next_version(spark, daily_path))
    balanced(fresh, ["day"]).write.mode("append").partitionBy("day").parquet(ledger_path)
    fresh.unpersist()
    return read_daily_counters(spark, daily_path)


def read_daily_counters(spark: SparkSession, daily_path: str) -> DataFrame:
    return latest_rows(spark, daily_path, DAILY_COUNTERS, ["day"])
