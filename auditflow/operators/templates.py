"""Message templates of raw log lines.

The words that many lines share at the same position are the fixed text of a
message; all others are taken for values such as times, hosts and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.operators.requests import one_per_key

DEFAULT_SHARE = 0.001
VALUE = "<*>"


def log_templates(lines: DataFrame, share: float = DEFAULT_SHARE) -> DataFrame:
    """Lines per template, with the first and last time one was shipped.

    Columns: template, lines, first_shipped_at, last_shipped_at.  Words are
    separated by spaces, tabs and carriage returns.  A word is fixed at a
    position if at least ``share`` of all lines hold it there; elsewhere the
    template has ``<*>``.  Lines without words have the empty template.

    The fixed words are at most the mean number of words a line has, divided by
    ``share``, however long the log is, so they reach every task as one value.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    once = one_per_key(lines.select("line_id", "shipped_at", "line"), "line_id").select(
        "shipped_at", F.filter(F.split("line", r"[ \t\r]+"), lambda word: word != "").alias("words"))
    # Every line has an empty word at position 0, so the largest count is that of all lines.
    counts = (once.select(F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("position", "word"))
              .groupBy("position", "word").agg(F.count(F.lit(1)).alias("n")))
    least = F.lit(str(share)).cast("decimal(18,15)") * counts.agg(F.max("n")).scalar()
    fixed = (counts.where(F.col("n") >= least)
             .groupBy("position").agg(F.collect_list("word").alias("words"))
             .agg(F.map_from_entries(F.collect_list(F.struct("position", "words")))).scalar())

    def shown(word, index):
        return F.when(F.array_contains(F.element_at("fixed", index + 1), word), word).otherwise(VALUE)

    return (once.withColumn("fixed", fixed)
            .groupBy(F.array_join(F.transform("words", shown), " ").alias("template"))
            .agg(F.count(F.lit(1)).alias("lines"), F.min("shipped_at").alias("first_shipped_at"),
                 F.max("shipped_at").alias("last_shipped_at")))
