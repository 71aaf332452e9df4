"""Exact duplicates through an index of live digests behind cuckoo filters.

The digest space is cut into buckets.  Each bucket keeps its live digests
and, in front of them, a cuckoo filter: 16-bit marks in two possible places,
which can be inserted and deleted.  A digest that the filter does not know is
new; a hit is verified against the bucket's stored digests.  When a mark
finds no place the filter doubles and is filled again from the stored keys.

An index is a table (digest, keep_id, group_size): one row per live text with
the largest document id and the number of its copies.  It can be updated with
later loads of documents and with texts that are withdrawn.

Texts are equal when their UTF-8 bytes are, which SHA-256 digests decide.
Null counts as the empty text, repeated rows as copies, a null id as smaller
than any other, and an empty table gives an empty index.  Copies are summed up before they are shuffled, so a
text that a third of all rows hold sends a few rows to its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.llm.staging import staged
from auditflow.llm.workers import map_batches

# Buckets follow from the first two digest bytes; one bucket of the largest
# corpora still fits a task's memory many times over.
BUCKET_BYTES = 2
OUTPUT_ROWS = 10_000  # index rows that wait to be written together
SLOTS = 4
MOST_MOVES = 200

_STORED, _WITHDRAWN, _ADDED = 0, 1, 2


class CuckooFilter:
    """Marks of digests that can be inserted, looked up and deleted."""

    def __init__(self, buckets: int = 8):
        self._mask = buckets - 1  # a power of two less one
        self._marks: list[list[int]] = [[] for _ in range(buckets)]

    @property
    def buckets(self) -> int:
        return self._mask + 1

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[-2:], "little")
        first = int.from_bytes(digest[-10:-2], "little") & self._mask
        return mark, first, self._other(first, mark)

    def _other(self, place: int, mark: int) -> int:
        return place ^ (((mark + 1) * 0x5BD1E995) & self._mask)

    def __contains__(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        return mark in self._marks[first] or mark in self._marks[second]

    def insert(self, digest: bytes) -> bool:
        """Whether the mark, after moving others if need be, found a place."""
        mark, first, second = self._places(digest)
        for place in (first, second):
            if len(self._marks[place]) < SLOTS:
                self._marks[place].append(mark)
                return True
        place = second
        for move in range(MOST_MOVES):
            slots = self._marks[place]
            slots[move % SLOTS], mark = mark, slots[move % SLOTS]
            place = self._other(place, mark)
            if len(self._marks[place]) < SLOTS:
                self._marks[place].append(mark)
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Take out one mark of a digest that was inserted."""
        mark, first, second = self._places(digest)
        self._marks[first if mark in self._marks[first] else second].remove(mark)


class LiveDigests:
    """One bucket of the index: a cuckoo filter and the digests behind it."""

    def __init__(self):
        self.filter = CuckooFilter()
        self.stored: dict[bytes, list[int | None]] = {}

    def add(self, digest: bytes, doc_id: int | None, copies: int) -> None:
        if digest in self.filter:
            live = self.stored.get(digest)
            if live is not None:  # else the filter took it for another digest
                if live[0] is None or doc_id is not None and doc_id > live[0]:
                    live[0] = doc_id
                live[1] += copies
                return
        self.stored[digest] = [doc_id, copies]
        if not self.filter.insert(digest):
            self._grow()

    def withdraw(self, digest: bytes) -> None:
        if digest in self.filter and self.stored.pop(digest, None) is not None:
            self.filter.delete(digest)

    def _grow(self) -> None:
        buckets = self.filter.buckets
        while True:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            if all(map(self.filter.insert, self.stored)):
                return


def digests(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, digest): SHA-256 of every whole text, as 32 bytes."""
    return documents.select(
        F.col(id_col).alias("doc_id"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"))


_CHANGES = "digest binary, doc_id bigint, copies bigint, kind int"
_INDEX = "digest binary, keep_id bigint, group_size bigint"


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies within each batch as one row."""
    for batch in batches:
        if batch.num_rows:
            table = pa.table({"digest": batch.column(1), "doc_id": batch.column(0)})
            grouped = table.group_by("digest").aggregate(
                [("doc_id", "max"), ("doc_id", "count", pc.CountOptions(mode="all"))])
            yield pa.record_batch(
                [grouped["digest"].combine_chunks(), grouped["doc_id_max"].combine_chunks(),
                 grouped["doc_id_count"].combine_chunks(),
                 pa.array(np.full(grouped.num_rows, _ADDED, np.int32))],
                ["digest", "doc_id", "copies", "kind"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply a partition's changes, which come sorted by bucket and kind."""
    bucket, live, done = None, LiveDigests(), []

    def flushed() -> pa.RecordBatch:
        keys = [key for own in done for key in own.stored]
        values = [value for own in done for value in own.stored.values()]
        return pa.record_batch([pa.array(keys, pa.binary()),
                                pa.array([v[0] for v in values], pa.int64()),
                                pa.array([v[1] for v in values], pa.int64())],
                               ["digest", "keep_id", "group_size"])

    for batch in batches:
        for digest, doc_id, copies, kind in zip(*(c.to_pylist() for c in batch.columns)):
            if digest[:BUCKET_BYTES] != bucket:
                done.append(live)
                if sum(len(own.stored) for own in done) >= OUTPUT_ROWS or len(done) >= OUTPUT_ROWS:
                    yield flushed()
                    done = []
                bucket, live = digest[:BUCKET_BYTES], LiveDigests()
            if kind == _WITHDRAWN:
                live.withdraw(digest)
            else:
                live.add(digest, doc_id, copies)
    done.append(live)
    yield flushed()


def update_index(added: DataFrame, index: DataFrame | None = None,
                 withdrawn: DataFrame | None = None) -> DataFrame:
    """The index after a load of documents.

    ``added`` has rows (doc_id, digest) as ``digests`` returns them, ``index``
    is the table of an earlier call and ``withdrawn`` has a ``digest`` column
    of texts to forget before the load is added.
    """
    changes = map_batches(added.select("doc_id", "digest"), _summed, _CHANGES)
    if index is not None:
        changes = changes.union(index.select(
            "digest", F.col("keep_id"), F.col("group_size"), F.lit(_STORED)))
    if withdrawn is not None:
        changes = changes.union(withdrawn.select(
            "digest", F.lit(0).cast("bigint"), F.lit(0).cast("bigint"), F.lit(_WITHDRAWN)))
    bucket = F.substring("digest", 1, BUCKET_BYTES)
    return map_batches(changes.repartition(bucket).sortWithinPartitions(bucket, "kind"),
                       _index, _INDEX)


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Rows (doc_id, digest, keep_id, group_size), one per document.

    ``keep_id`` is the largest id among the documents of equal text.
    """
    marked = staged(digests(documents, id_col, text_col), "digests")
    return marked.join(staged(update_index(marked), "live-digests"), "digest").select(
        "doc_id", "digest", "keep_id", "group_size")
