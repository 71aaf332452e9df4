"""Classification of raw stderr lines of the service processes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditflow.functions.text import strip_trailing

# Log levels of Python's logging module, as they open a line in the default
# ``LEVEL:logger:message`` format and in uvicorn's ``LEVEL:     ...`` format.
LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
OTHER_LEVEL = "OTHER"

# The last line of the traceback the login handler raises when a request
# carries no client address.
MISSING_CLIENT_CRASH = "AttributeError: 'NoneType' object has no attribute 'host'"

TRACEBACK_HEADER = "Traceback (most recent call last):"


def log_level(line: Column) -> Column:
    """Level of a line: the word before the first ':' for a known level.

    Case-sensitive and with no leading spaces; anything else is 'OTHER'.
    """
    expr = F.lit(OTHER_LEVEL)
    for level in reversed(LOG_LEVELS):
        expr = F.when(line.startswith(level + ":"), F.lit(level)).otherwise(expr)
    return expr


def access_status(line: Column) -> Column:
    """HTTP status of an access line, or null for any other line.

    An access line, after stripping trailing blanks, starts with 'INFO:',
    contains ' - "', and the text after the last '" ' opens with exactly
    three ASCII digits followed by a space or the end of the line.
    """
    stripped = strip_trailing(line)
    tail = F.substring_index(stripped, '" ', -1)
    is_access = (stripped.startswith("INFO:")
                 & stripped.contains(' - "')
                 & (F.instr(stripped, '" ') > 0)
                 & tail.rlike(r"\A[0-9]{3}( |\z)"))
    return F.when(is_access, F.substring(tail, 1, 3).cast("int"))


def is_missing_client_crash(line: Column) -> Column:
    """True for the final traceback line of a login without a client."""
    return strip_trailing(line) == F.lit(MISSING_CLIENT_CRASH)
