"""Rendering and parsing of the audit warning the login handler writes.

Line format, as the service emits it through Python's default logging
format (``LEVEL:logger:message``)::

    WARNING:<logger>:TS=<ts_iso> LVL=WARNING EP=/login IP=<client> MSG=Tentativa de login malsucedida

``ts_iso`` is the naive UTC time in ISO-8601 with microseconds, where the
fraction is left out entirely on a whole second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditflow.functions.text import strip_trailing

# Fixed parts of the audit message, in the order they appear in the line.
MESSAGE_PREFIX = "TS="
MESSAGE_MIDDLE = " LVL=WARNING EP=/login IP="
MESSAGE_SUFFIX = " MSG=Tentativa de login malsucedida"
LEVEL_PREFIX = "WARNING:"
DEFAULT_LOGGER = "auth"

# A full audit line: logger without ':', a yyyy-MM-ddTHH:mm:ss time with an
# optional six-digit fraction, and any client text (possibly empty).  \A and
# \z anchor the whole string; (?s) lets the client text hold any character.
AUDIT_LINE_PATTERN = (
    r"(?s)\AWARNING:([^:]+):TS="
    r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{6})?)"
    r" LVL=WARNING EP=/login IP=(.*) MSG=Tentativa de login malsucedida\z"
)


def ts_iso(ts: Column | str) -> Column:
    """ISO-8601 text of a TIMESTAMP_NTZ, with no zone and no conversion.

    Built from the zone-free string cast instead of ``date_format``, which
    goes through the session time zone and would move times that fall in a
    daylight-saving gap.  The cast prints ``yyyy-MM-dd HH:mm:ss`` and the
    fraction without trailing zeros; the fraction is padded back to six
    digits, and left out when the time is a whole second.
    """
    text = F.col(ts).cast("string") if isinstance(ts, str) else ts.cast("string")
    head = F.regexp_replace(F.substring(text, 1, 19), " ", "T")
    fraction = F.when(F.length(text) > 19,
                      F.concat(F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0")))
    return F.concat(head, F.coalesce(fraction, F.lit("")))


def audit_message(ts_iso_col: Column, client_ip: Column) -> Column:
    """The message text the handler logs for one failed login."""
    return F.concat(F.lit(MESSAGE_PREFIX), ts_iso_col, F.lit(MESSAGE_MIDDLE),
                    client_ip, F.lit(MESSAGE_SUFFIX))


def audit_line(message: Column, logger_name: str = DEFAULT_LOGGER) -> Column:
    """The full stderr line: level, logger name and message."""
    return F.concat(F.lit(LEVEL_PREFIX + logger_name + ":"), message)


def parse_audit_columns(df, line_col: str = "line"):
    """Add ``logger``, ``ts`` and ``client_ip`` parsed from an audit line.

    Rows whose line is not a well-formed audit record get null ``ts``.
    Returns the DataFrame with an extra boolean column ``is_audit``.
    """
    stripped = strip_trailing(F.col(line_col))
    matches = stripped.rlike(AUDIT_LINE_PATTERN)
    out = (df
           .withColumn("_stripped", stripped)
           .withColumn("_matches", matches)
           .withColumn("logger", F.when(F.col("_matches"),
                       F.regexp_extract("_stripped", AUDIT_LINE_PATTERN, 1)))
           .withColumn("_ts_text", F.when(F.col("_matches"),
                       F.regexp_extract("_stripped", AUDIT_LINE_PATTERN, 2)))
           .withColumn("client_ip", F.when(F.col("_matches"),
                       F.regexp_extract("_stripped", AUDIT_LINE_PATTERN, 3)))
           .withColumn("ts", F.expr("try_cast(_ts_text AS TIMESTAMP_NTZ)"))
           .withColumn("is_audit", F.col("_matches") & F.col("ts").isNotNull()))
    return out.drop("_stripped", "_matches", "_ts_text")
