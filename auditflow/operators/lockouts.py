"""Replay of past failed logins under a lockout rule.

A client is locked once its counted failures reach a limit within a window.
While it is locked its failures are refused and don't count, so every lock
depends on the one before it.

To keep a client with a large share of all failures out of a single task, its
timeline is cut into buckets.  The only thing a bucket needs from earlier ones
is the end of a lock that reaches into it.  So a first scan works out, for every
such end, when the bucket's own last lock would end.  Those few rows are followed
from bucket to bucket, and a second scan replays each bucket from its true start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.time import seconds_between
from auditflow.operators.requests import one_per_request
from auditflow.operators.bursts import failure_rows

DEFAULT_MAX_FAILURES = 5
DEFAULT_WINDOW_SECONDS = 300
DEFAULT_LOCK_SECONDS = 900
# A day is long next to a lock, so few failures lie where an earlier lock can end.
BUCKET_SECONDS = 86_400

_MICROS = 1_000_000
_LONG_AGO = -(1 << 62)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Client, bucket and the other columns, as integers, of each run of rows that share both."""
    held: list[pa.RecordBatch] = []

    def key(rows: pa.RecordBatch) -> tuple:
        return rows.column(0)[0].as_py(), rows.column(1)[0].as_py()

    def group() -> tuple:
        columns = (np.concatenate([rows.column(i).cast(pa.int64()).to_numpy(zero_copy_only=False) for rows in held])
                   for i in range(2, held[0].num_columns))
        return *key(held[0]), *columns

    for batch in batches:
        if not batch.num_rows:
            continue
        client, bucket = batch.column(0), batch.column(1)
        changes = pc.or_(pc.not_equal(client[1:], client[:-1]), pc.not_equal(bucket[1:], bucket[:-1]))
        cuts = np.flatnonzero(changes.to_numpy(zero_copy_only=False)) + 1
        for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            rows = batch.slice(start, end - start)
            if held and key(held[0]) != key(rows):
                yield group()
                held = []
            held.append(rows)
    if held:
        yield group()


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema)


def lockout_replay(requests: DataFrame, max_failures: int = DEFAULT_MAX_FAILURES,
                   window_seconds: int = DEFAULT_WINDOW_SECONDS, lock_seconds: int = DEFAULT_LOCK_SECONDS,
                   bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per lock: client_ip, locked_at, locked_until and refused.

    A lock starts at a client's failure that is the last of ``max_failures``
    counted ones within ``window_seconds``, and ends just before
    ``locked_until``.  ``refused`` counts the failures it refused.  Failures at
    the same time are taken one by one.

    A task holds the times of one client's failures in one bucket.
    """
    if max_failures < 1 or window_seconds < 0 or lock_seconds <= 0:
        raise ValueError("a lock needs at least one failure, no negative window and some length")
    # A lock then reaches no further than into the next bucket.
    width_seconds = max(bucket_seconds, window_seconds + lock_seconds)
    width, window, lock = (n * _MICROS for n in (width_seconds, window_seconds, lock_seconds))

    def locks_at(times: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Failures from ``start`` on that can start a lock, and the first time each of them needs."""
        last = np.arange(max_failures - 1, len(times))
        first = times[:len(last)]
        fits = (times[last] - first <= window) & (times[last] >= start)
        return last[fits], first[fits]

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For locks that end up to ``free_at``: the end of the last lock in the bucket."""
        def rows() -> Iterator[tuple]:
            for client, bucket, times in _groups(batches):
                at, first = locks_at(times, bucket * width)
                if not len(at):
                    continue
                until = times[at] + lock
                following = np.searchsorted(first, until)
                own = np.arange(len(at))
                final = np.where(following < len(at), following, own)
                while not np.array_equal(final, final[final]):
                    final = final[final]
                reach = np.searchsorted(first, bucket * width + lock) + 1
                first, end = first[:reach], until[final][:reach]
                kept = np.append(end[1:] != end[:-1], True)
                for free_at, own_end in zip(first[kept].tolist(), end[kept].tolist()):
                    yield client, bucket, free_at, own_end
        return _batches(rows(), pa.schema([("client_ip", pa.string()), ("bucket", pa.int64()),
                                           ("free_at", pa.int64()), ("own_end", pa.int64())]))

    def carried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buckets that an earlier lock reaches into, and its end."""
        def rows() -> Iterator[tuple]:
            reached, end = None, _LONG_AGO
            for client, bucket, free_at, own_end in _groups(batches):
                at = np.searchsorted(free_at, end if reached == (client, bucket) else _LONG_AGO)
                if at < len(free_at):
                    end = int(own_end[at])
                    reached = client, bucket + 1
                    if end > (bucket + 1) * width - window:
                        yield *reached, end
        return _batches(rows(), pa.schema([("client_ip", pa.string()), ("bucket", pa.int64()),
                                           ("free_at", pa.int64())]))

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Locks with the failures they refuse in each bucket."""
        def rows() -> Iterator[tuple]:
            for client, bucket, times, free_at in _groups(batches):
                start, free = bucket * width, int(free_at[0])
                refused = np.searchsorted(times, free) - np.searchsorted(times, start)
                if refused > 0:
                    yield client, free - lock, int(refused)
                at, first = locks_at(times, start)
                number = np.searchsorted(first, free)
                while number < len(at):
                    free = int(times[at[number]]) + lock
                    yield client, free - lock, int(np.searchsorted(times, free) - at[number] - 1)
                    number = np.searchsorted(first, free)
        return _batches(rows(), pa.schema([("client_ip", pa.string()), ("locked_at", pa.timestamp("us")),
                                           ("refused", pa.int64())]))

    epoch = seconds_between("TIMESTAMP_NTZ'1970-01-01 00:00:00'", "ts")
    # Failures at the end of a bucket can also count towards a lock in the next one.
    buckets = F.array_distinct(F.array(F.floor(epoch / width_seconds),
                                       F.floor((epoch + window_seconds) / width_seconds)))
    failures = one_per_request(failure_rows(requests).withColumn("bucket", F.explode(buckets))
                               .repartition("client_ip", "bucket"))
    # Most clients fail too rarely to be locked; their rows stay out of the scans.
    enough = F.count(F.lit(1)).over(Window.partitionBy("client_ip", "bucket")) >= max_failures
    failures = failures.select("client_ip", "bucket", "ts", enough.alias("enough"))
    own_ends = (failures.where("enough").select("client_ip", "bucket", "ts")
                .sortWithinPartitions("client_ip", "bucket", "ts")
                .mapInArrow(ends, "client_ip string, bucket bigint, free_at bigint, own_end bigint"))
    reached = (own_ends.repartition("client_ip").sortWithinPartitions("client_ip", "bucket", "free_at")
               .mapInArrow(carried, "client_ip string, bucket bigint, free_at bigint"))
    parts = (failures.join(reached, ["client_ip", "bucket"], "left")
             .where("enough OR free_at IS NOT NULL")
             .select("client_ip", "bucket", "ts", F.coalesce("free_at", F.lit(_LONG_AGO)).alias("free_at"))
             .repartition("client_ip", "bucket").sortWithinPartitions("client_ip", "bucket", "ts")
             .mapInArrow(replay, "client_ip string, locked_at timestamp_ntz, refused bigint"))
    return (parts.groupBy("client_ip", "locked_at").agg(F.sum("refused").alias("refused"))
            .select("client_ip", "locked_at",
                    (F.col("locked_at") + F.make_dt_interval(secs=F.lit(lock_seconds))).alias("locked_until"),
                    "refused"))
