"""Benchmark passages in documents, found by greedy string tiling.

Runs of a few words that a document shares with a benchmark item are seeds.
Documents and items that share enough seeds are compared by tiling: the
longest common passage that is not marked yet is found by running Karp-Rabin
hashes, bisecting the length, then marked on both sides, and so on until no
passage of seed length is left.  Marks do not depend on order, so an item is
recognised when its passages stand rearranged or apart.  The document holds
the item when the marks cover enough of the item's words.

Documents are first screened against a bitmap of all seeds, whose size is
fixed whatever the size of the benchmark; it only saves work.

Words are compared lower-cased, without punctuation.  Null texts count as
empty; items shorter than a seed match nothing; repeated items and documents
are compared each for itself; an empty table on either side gives an empty
result.  Only the id and text columns are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.llm.pieces import utf8_values
from auditflow.llm.staging import staged
from auditflow.llm.word_hashes import BASE, run_hashes, word_hashes
from auditflow.llm.workers import map_batches

SEED_WORDS = 5
LEAST_COVERAGE = 0.8
BITMAP_BITS = 23  # the bitmap takes 1 MB


def _runs(sequence: np.ndarray, length: int) -> np.ndarray:
    """Rolling hash of every run of ``length`` seeds, from running sums."""
    powers = np.ones(len(sequence), np.uint64)
    powers[1:] = BASE
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sequence * powers, dtype=np.uint64)])
    # Shift every run to the same power instead of dividing by its own.
    return (sums[length:] - sums[:-length]) * powers[::-1][length - 1:]


def covered_words(places: np.ndarray, seeds: np.ndarray, item: np.ndarray,
                  seed_words: int = SEED_WORDS) -> int:
    """How many words of an item greedy tiling finds in a document.

    ``seeds`` are the document's seeds at the word positions ``places``, in
    order; ``item`` holds the seeds of the item at every position.
    """
    apart = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.diff(places) != 1)])
    free_text = np.ones(int(places[-1]) + seed_words, bool)
    free_item = np.ones(len(item) + seed_words - 1, bool)

    def free(marks: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        used = np.concatenate([np.zeros(1, np.int64), np.cumsum(~marks)])
        return used[starts + length + seed_words - 1] == used[starts]

    def common(length: int) -> list[tuple[int, int]]:
        """Free starts, in seeds of document and item, of equal runs of ``length`` seeds."""
        if length > min(len(seeds), len(item)):
            return []
        own = np.arange(len(seeds) - length + 1)
        own = own[(apart[own] == apart[own + length - 1]) & free(free_text, places[own], length)]
        theirs = np.arange(len(item) - length + 1)
        theirs = theirs[free(free_item, theirs, length)]
        # Runs are hashed to the same power within each sequence length.
        pad = max(len(seeds), len(item))
        a = _runs(np.resize(np.concatenate([seeds, np.zeros(pad - len(seeds), np.uint64)]), pad),
                  length)[own]
        b = _runs(np.resize(np.concatenate([item, np.zeros(pad - len(item), np.uint64)]), pad),
                  length)[theirs]
        where: dict[int, list[int]] = {}
        for value, start in zip(b.tolist(), theirs.tolist()):
            where.setdefault(value, []).append(start)
        hits = np.flatnonzero(np.isin(a, b))
        return [(int(own[i]), where[int(a[i])]) for i in hits]

    longest = min(len(seeds), len(item))
    while longest:
        low, high = 0, longest
        while low < high:  # a common run of some length implies all shorter ones
            middle = (low + high + 1) // 2
            if common(middle):
                low = middle
            else:
                high = middle - 1
        longest = low
        if not longest:
            break
        words = longest + seed_words - 1
        for start, choices in common(longest):
            place = int(places[start])
            if not free_text[place:place + words].all():
                continue
            for other in choices:
                if free_item[other:other + words].all() and np.array_equal(
                        seeds[start:start + longest], item[other:other + longest]):
                    free_text[place:place + words] = False
                    free_item[other:other + words] = False
                    break
    return int((~free_item).sum())


def _seed_lists(rows: DataFrame, seed_words: int, bitmap: np.ndarray | None) -> DataFrame:
    """Rows (id, words, places, seeds): the runs of each text that the bitmap knows."""

    def run(batches):
        for batch in batches:
            words, places, seeds = [], [], []
            for hashes in word_hashes(utf8_values(batch.column(1))):
                own = run_hashes(hashes, seed_words)
                at = np.arange(len(own), dtype=np.int32)
                if bitmap is not None:
                    bit = own >> np.uint64(64 - BITMAP_BITS)
                    at = at[(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)) & 1) > 0]
                words.append(len(hashes))
                places.append(at)
                seeds.append(own[at].astype(np.int64))
            found = pa.record_batch(
                [batch.column(0), pa.array(words, pa.int64()),
                 pa.array(places, pa.list_(pa.int32())), pa.array(seeds, pa.list_(pa.int64()))],
                ["id", "words", "places", "seeds"])
            yield found.filter(pa.array([len(own) > 0 for own in places], pa.bool_()))

    return map_batches(rows, run, "id bigint, words bigint, places array<int>, seeds array<bigint>")


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """One bit for the leading bits of every seed, gathered as a fixed number of octets."""
    bit = F.shiftrightunsigned("seed", 64 - BITMAP_BITS)
    octets = (seeds.select(F.shiftright(bit, 3).alias("at"),
                           F.expr(f"shiftleft(1, cast(shiftrightunsigned(seed, {64 - BITMAP_BITS})"
                                  " & 7 as int))").alias("bit"))
              .groupBy("at").agg(F.bit_or("bit").alias("octet")))
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for at, octet in octets.collect():  # at most as many rows as the bitmap has octets
        bitmap[at] = octet
    return bitmap


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, seed_words: int = SEED_WORDS,
                      least_coverage: float = LEAST_COVERAGE, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Rows (doc_id, item_id, coverage) of the documents that hold a benchmark item.

    ``benchmark`` has rows (item_id, text); ``coverage`` is the share of the
    item's words that the tiles cover.
    """
    items = staged(_seed_lists(benchmark.where("item_id IS NOT NULL").select("item_id", "text"),
                               seed_words, None), "benchmark-seeds")
    item_seeds = items.select(F.col("id").alias("item_id"), "words",
                              F.explode("seeds").alias("seed"))
    texts = staged(_seed_lists(documents.select(id_col, text_col), seed_words,
                               _bitmap(item_seeds)), "document-seeds")
    # A tile covers at most seed_words words for each seed position in it.
    shared = (texts.select(F.col("id").alias("doc_id"),
                           F.explode(F.array_distinct("seeds")).alias("seed"))
              .join(item_seeds, "seed").groupBy("doc_id", "item_id")
              .agg(F.count("*").alias("shared"), F.first("words").alias("words"))
              .where(F.col("shared") * seed_words >= F.col("words") * least_coverage))
    compared = (shared.select("doc_id", "item_id", "words")
                .join(texts.select(F.col("id").alias("doc_id"), "places", "seeds"), "doc_id")
                .join(items.select(F.col("id").alias("item_id"), F.col("seeds").alias("item")),
                      "item_id")
                .select("doc_id", "item_id", "words", "places", "seeds", "item"))

    def run(batches):
        for batch in batches:
            coverage = []
            for words, *lists in zip(batch.column(2).to_pylist(), *batch.columns[3:]):
                places, seeds, item = (own.values.to_numpy() for own in lists)
                coverage.append(covered_words(places, seeds.astype(np.uint64),
                                              item.astype(np.uint64), seed_words) / words)
            yield pa.record_batch([*batch.columns[:2], pa.array(coverage, pa.float64())],
                                  ["doc_id", "item_id", "coverage"])

    return map_batches(compared, run, "doc_id bigint, item_id bigint, coverage double").where(
        F.col("coverage") >= least_coverage)
