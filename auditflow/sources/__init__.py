"""Readers of the service's raw data, batch and streaming."""

from auditflow.sources.files import (
    read_log_lines, read_process_starts, read_requests, stream_log_lines,
    stream_requests, table_path)

__all__ = ["read_log_lines", "read_process_starts", "read_requests",
           "stream_log_lines", "stream_requests", "table_path"]
