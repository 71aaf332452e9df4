"""Spells in which a node lost most of its audit lines.

Every failed login scores 1 if its audit line was lost and -1 if it was
written.  A spell is a stretch of a node's failures, in time order, that
scores more than any shorter stretch inside it and lies in no longer one of
that kind: it begins and ends where loss sets in and lets up, and a few lines
written meanwhile don't split it.

All such stretches come from one pass that keeps a stack of candidates.  A
node's failures are cut into time buckets that are scanned side by side.  What
leaves a bucket are the few stretches that failures outside it could still join,
and the sums between them; a second pass over those, node by node, joins them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.audit import DEFAULT_LOGGER
from auditflow.functions.time import seconds_between
from auditflow.operators.requests import one_per_request, valid_requests
from auditflow.functions.routes import is_failed_login
from auditflow.operators.logs import parse_audit_lines

DEFAULT_MIN_SCORE = 4
BUCKET_SECONDS = 3600

_STEPS = ("node string, bucket bigint, place bigint, spell_start timestamp_ntz, "
          "spell_end timestamp_ntz, failures bigint, lost bigint, done boolean")


def lost_lines(requests: DataFrame, lines: DataFrame, logger_name: str = DEFAULT_LOGGER) -> DataFrame:
    """Failed logins and lost audit lines per node and time: node, ts, failures, lost."""
    failed = one_per_request(valid_requests(requests).where(is_failed_login())
                             .select("request_id", "node", "ts", "client_ip"))
    keys = ["node", "ts", "client_ip"]
    expected = failed.groupBy(*keys).agg(F.count(F.lit(1)).alias("expected"))
    written = (parse_audit_lines(lines).where(F.col("logger") == logger_name)
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("written")))
    lost = F.greatest(F.col("expected") - F.coalesce("written", F.lit(0)), F.lit(0))
    return (expected.join(written, keys, "left").groupBy("node", "ts")
            .agg(F.sum("expected").alias("failures"), F.sum(lost).alias("lost")))


def _joined(steps: DataFrame, keys: list[str], min_score: int, last: bool) -> DataFrame:
    """Maximal stretches of each group of steps, which come in order.

    With ``last`` all of them are done.  Otherwise those that steps outside
    the group could still join stay open and return with the sums between them.
    """
    grouped = len(keys)

    def stretches(units: Iterator[tuple]) -> tuple[list[list], int, int]:
        """[failures and lost before, and up to the end, start, end, link] of each stretch; totals."""
        found: list[list] = []
        failures = lost = 0
        for start, end, own_failures, own_lost in units:
            new = [failures, lost, failures + own_failures, lost + own_lost, start, end, -1]
            failures, lost = new[2], new[3]
            if 2 * own_lost <= own_failures:
                continue
            while True:
                before = 2 * new[1] - new[0]
                at = len(found) - 1
                while at >= 0 and 2 * found[at][1] - found[at][0] >= before:
                    at = found[at][6]
                if at < 0 or 2 * found[at][3] - found[at][2] >= 2 * new[3] - new[2]:
                    break
                new[0], new[1], new[4] = found[at][0], found[at][1], found[at][4]
                del found[at:]
            new[6] = at
            found.append(new)
        return found, failures, lost

    def rows(key: tuple, units: Iterator[tuple]) -> Iterator[tuple]:
        found, failures, lost = stretches(units)
        # Nothing outside joins a stretch if the score falls back to its start after
        # it, and was as high as at its end before it.
        lowest, closed = 2 * lost - failures, []
        for own in reversed(found):
            closed.append(lowest <= 2 * own[1] - own[0])
            lowest = min(lowest, 2 * own[1] - own[0])
        highest, place, before = 0, 0, (0, 0)
        for own, after in zip(found, reversed(closed)):
            score = 2 * own[3] - own[2]
            done = last or after and highest >= score
            highest = max(highest, score)
            held = own[2] - own[0], own[3] - own[1]
            if done:
                if 2 * held[1] - held[0] >= min_score:
                    yield *key, -1, own[4], own[5], *held, True
                continue
            yield *key, place, None, None, own[0] - before[0], own[1] - before[1], False
            yield *key, place + 1, own[4], own[5], *held, False
            place, before = place + 2, (own[2], own[3])
        if not last:
            yield *key, place, None, None, failures - before[0], lost - before[1], False

    def batch(out: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.timestamp("us"), pa.timestamp("us"), pa.int64(),
                 pa.int64(), pa.bool_())
        names = [field.split(" ")[0] for field in _STEPS.split(", ")]
        return pa.record_batch([pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from itertools import groupby

        steps = (row for part in batches for row in zip(*(column.to_pylist() for column in part.columns)))
        out: list[tuple] = []
        for key, own in groupby(steps, key=lambda row: row[:grouped]):
            key = (key + (0,))[:2]
            out.extend(rows(key, (row[2:] for row in own)))
            if len(out) > 10_000:
                yield batch(out)
                out = []
        yield batch(out)

    return (steps.repartition(*keys).sortWithinPartitions("node", "bucket", "place", "spell_start")
            .select("node", "bucket", "spell_start", "spell_end", "failures", "lost")
            .mapInArrow(run, _STEPS))


def audit_silence_spells(requests: DataFrame, lines: DataFrame, logger_name: str = DEFAULT_LOGGER,
                         min_score: int = DEFAULT_MIN_SCORE,
                         bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per spell that scores at least ``min_score``.

    Columns: node, spell_start, spell_end, failures (its failed logins) and
    lost (those without an audit line).  Spells of a node never overlap.
    """
    epoch = seconds_between("TIMESTAMP_NTZ'1970-01-01 00:00:00'", "ts")
    steps = lost_lines(requests, lines, logger_name).select(
        "node", F.floor(epoch / bucket_seconds).alias("bucket"), F.lit(0).alias("place"),
        F.col("ts").alias("spell_start"), F.col("ts").alias("spell_end"), "failures", "lost")
    in_buckets = _joined(steps, ["node", "bucket"], min_score, last=False)
    across = _joined(in_buckets.where("NOT done"), ["node"], min_score, last=True)
    # A spell of one bucket can lie inside one that crosses buckets.
    earlier = Window.partitionBy("node").orderBy("spell_start", F.desc("spell_end")).rowsBetween(
        Window.unboundedPreceding, -1)
    return (in_buckets.where("done").union(across)
            .withColumn("_covered", F.max("spell_end").over(earlier))
            .where(F.col("_covered").isNull() | (F.col("_covered") < F.col("spell_end")))
            .select("node", "spell_start", "spell_end", "failures", "lost"))
