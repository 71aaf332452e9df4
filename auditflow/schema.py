"""Fixed schemas of the inputs and outputs.

Inputs are always read with these schemas, never inferred: a new or renamed
column in a file cannot silently change a job, and streaming sources need a
schema up front anyway.
"""

from pyspark.sql.types import (
    DateType, LongType, StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


REQUEST_LOG = _schema(
    ("request_id", LongType()),
    ("ts", TimestampNTZType()),
    ("method", StringType()),
    ("path", StringType()),
    ("client_ip", StringType()),
    ("node", StringType()),
    ("received_at", TimestampNTZType()),
)

LOG_LINES = _schema(
    ("line_id", LongType()),
    ("node", StringType()),
    ("shipped_at", TimestampNTZType()),
    ("line", StringType()),
)

PROCESS_STARTS = _schema(
    ("start_id", LongType()),
    ("node", StringType()),
    ("started_at", TimestampNTZType()),
    ("reason", StringType()),
)


AUDIT_RECORDS = _schema(
    ("line_id", LongType()),
    ("node", StringType()),
    ("logger", StringType()),
    ("ts", TimestampNTZType()),
    ("client_ip", StringType()),
)

DAILY_COUNTERS = _schema(
    ("day", DateType()),
    ("requests", LongType()),
    ("errors", LongType()),
    ("failed_logins", LongType()),
)


HOURLY_COUNTERS = _schema(
    ("window_start", TimestampNTZType()),
    ("window_end", TimestampNTZType()),
    ("requests", LongType()),
    ("errors", LongType()),
    ("failed_logins", LongType()),
)

BURSTS = _schema(
    ("client_ip", StringType()),
    ("burst_start", TimestampNTZType()),
    ("burst_end", TimestampNTZType()),
    ("attempts", LongType()),
)


