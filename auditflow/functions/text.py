"""Small text helpers for raw log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_trailing(line: Column) -> Column:
    r"""Remove trailing spaces, tabs and carriage returns, nothing else.

    Leading whitespace, newlines and non-ASCII spaces are kept.  ``\z``
    anchors at the true end of the string; ``$`` would also match before a
    final newline.
    """
    return F.regexp_replace(line, r"[ \t\r]+\z", "")
