"""Multi-line Python tracebacks in the service log, one event each.

A process writes a traceback as consecutive lines: the header
``Traceback (most recent call last):``, a body of indented or empty lines with
the frames, and an unindented line that names the exception.  Lines of one
process are ordered by ``line_id``.  A line belongs to a traceback when the
closest line before it on the same node that is no body line is a header.  The
first line after the body is the error line if it starts like one: a name
without spaces, alone or before a colon, that is no log level.  Otherwise the
traceback was cut off.  Of a chained exception every header is an event.

Finding "the closest line before" is an ordered scan per node.  Lines are
bucketed by ``line_id`` so a busy node is spread over many tasks
(``scan.running_max_with_carry``).  Frames are counted, and only the first
and last are kept, so an event never gathers an unbounded list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions.loglines import LOG_LEVELS, OTHER_LEVEL, TRACEBACK_HEADER, log_level
from auditflow.functions.text import strip_trailing
from auditflow.operators.requests import one_per_key
from auditflow.operators.scan import running_max_with_carry

BUCKET_LINES = 100_000


def group_tracebacks(lines: DataFrame, bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """One row per traceback.

    Columns: node, line_id (of the header), ts (header shipped_at), frames
    (number of ``File`` lines), first_frame, last_frame, error_line,
    error_type (the exception's name) and error_ts.
    """
    # Lines that open with a log level are never part of a traceback, so
    # their text stays behind.
    text = F.when(log_level(F.col("line")) == OTHER_LEVEL, strip_trailing(F.col("line")))
    bucket = F.floor(F.col("line_id") / F.lit(bucket_lines)).cast("long")
    keyed = (lines.select("line_id", "node", "shipped_at", text.alias("text"),
                          bucket.alias("_b"))
             .repartition("node", "_b"))
    marked = (one_per_key(keyed, "line_id")
              .withColumn("_body", F.coalesce(F.col("text").rlike(r"\A(?:[ \t]|\z)"), F.lit(False)))
              .withColumn("_header", F.coalesce(F.col("text") == TRACEBACK_HEADER, F.lit(False))))
    anchor = F.when(~F.col("_body"),
                    F.struct(F.col("line_id").alias("id"), F.col("_header").alias("is_header")))
    scanned = running_max_with_carry(marked, ["node"], "_b", ["line_id"], anchor,
                                     "_anchor", include_current=False)
    name = F.substring_index("text", ":", 1)
    is_error = (~F.col("_body") & F.col("text").rlike(r"\A[^ \t:]*(?:\z|:\z|: )")
                & ~name.isin(*LOG_LEVELS))
    frame = F.when(F.col("_body") & F.col("text").startswith('  File "'),
                   F.struct("line_id", F.ltrim("text").alias("text")))
    error = F.when(is_error, F.struct(F.col("text").alias("line"), name.alias("type"),
                                      F.col("shipped_at").alias("ts")))
    # A header opens its own event, whatever it ends.
    event = F.when(F.col("_header"), F.col("line_id")).when(
        F.col("_anchor.is_header"), F.col("_anchor.id"))
    start = F.when(F.col("_header"), F.struct("node", F.col("shipped_at").alias("ts")))
    return (scanned.select(event.alias("line_id"), start.alias("start"), frame.alias("frame"),
                           error.alias("error"))
            .where(F.col("line_id").isNotNull()).groupBy("line_id")
            .agg(F.max("start").alias("start"), F.count("frame").alias("frames"),
                 F.min("frame").alias("first"), F.max("frame").alias("last"),
                 F.max("error").alias("error"))
            .select("start.node", "line_id", "start.ts", "frames", F.col("first.text").alias("first_frame"),
                    F.col("last.text").alias("last_frame"), F.col("error.line").alias("error_line"),
                    F.col("error.type").alias("error_type"), F.col("error.ts").alias("error_ts")))
