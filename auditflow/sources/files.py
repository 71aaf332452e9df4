"""Parquet sources with fixed schemas.

Each reader takes a path: a folder of Parquet files, one file, or a glob.
Schemas are never inferred.  Filters and projections applied later reach the
Parquet scan through Catalyst (pushed filters, pruned read schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditflow.schema import LOG_LINES, PROCESS_STARTS, REQUEST_LOG
from auditflow.sources.fs import is_file


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Request log rows: request_id, ts, method, path, client_ip, node, received_at."""
    return spark.read.schema(REQUEST_LOG).parquet(path)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Shipped stderr lines: line_id, node, shipped_at, line."""
    return spark.read.schema(LOG_LINES).parquet(path)


def read_process_starts(spark: SparkSession, path: str) -> DataFrame:
    """One row per start of a service process: start_id, node, started_at, reason."""
    return spark.read.schema(PROCESS_STARTS).parquet(path)


def _stream_path(spark: SparkSession, path: str) -> str:
    """File streams watch a folder or glob; a single file becomes a glob."""
    if not any(ch in path for ch in "*?[{") and is_file(spark, path):
        head, _, name = path.rstrip("/").rpartition("/")
        return f"{head}/{name[:-1]}[{name[-1]}]"
    return path


def stream_requests(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Request files as a stream, in arrival (modification time) order."""
    reader = spark.readStream.schema(REQUEST_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def stream_log_lines(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Shipped log files as a stream, in arrival order."""
    reader = spark.readStream.schema(LOG_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))
