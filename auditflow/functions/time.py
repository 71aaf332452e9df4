"""Zone-free time arithmetic on TIMESTAMP_NTZ columns.

Functions such as ``timestampdiff`` and ``date_format`` pass a
TIMESTAMP_NTZ through the session time zone, which moves wall-clock times
that fall in a daylight-saving gap.  These helpers avoid that: subtracting
two TIMESTAMP_NTZ values gives a zone-free day-time interval, and casting
one to DATE takes its calendar date as stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: str, end: str) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    interval = f"({end} - {start})"
    return F.expr(
        f"CAST(CAST(extract(DAY FROM {interval}) AS BIGINT) * 86400"
        f" + extract(HOUR FROM {interval}) * 3600"
        f" + extract(MINUTE FROM {interval}) * 60 + extract(SECOND FROM {interval})"
        " AS DOUBLE)")


def day_of(ts: str) -> Column:
    """Calendar date of a TIMESTAMP_NTZ as stored (the UTC day)."""
    return F.col(ts).cast("date")
